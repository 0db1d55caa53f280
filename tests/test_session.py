from orderlens.session import recommended_settings


def test_partitions_scale_with_input():
    small = recommended_settings(10 * 1024**2, 8)
    large = recommended_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
