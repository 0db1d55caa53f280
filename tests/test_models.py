from pyspark.sql import functions as F

from orderlens import jobs
from tests.conftest import data_dir, rows_of


def test_segments_cover_every_customer_and_repeat(spark):
    d = data_dir("sf0.01")
    seg = jobs.customer_segments(spark, d)
    summary = jobs.customer_summary(spark, d).where("total_revenue IS NOT NULL AND last_order_date IS NOT NULL")
    assert seg.count() == summary.count()
    assert sorted(r.segment for r in seg.select("segment").distinct().collect()) == [0, 1, 2, 3]
    assert rows_of(seg) == rows_of(jobs.customer_segments(spark, d))
    means = [r.m for r in seg.groupBy("segment").agg(F.avg("monetary").alias("m")).orderBy("segment").collect()]
    assert means == sorted(means, reverse=True)


def test_anomaly_model_keeps_every_order_with_an_amount(spark):
    d = data_dir("sf0.01")
    scored = jobs.amount_anomaly_model(spark, d)
    staged = jobs.stage_orders(spark, d).where("order_amount IS NOT NULL")
    assert scored.count() == staged.count()
