from orderlens.__main__ import DATA_QUALITY_EXIT, main
from tests.conftest import data_dir
from tests.edge_rows import CUSTOMERS_CSV, ORDERS_CSV


def test_report_command_writes_the_report(spark, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["report", "customer_summary", "--source", data_dir("sf0.001"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() == 499


def test_full_refresh_command_reports_bad_data_apart(spark, tmp_path):
    (tmp_path / "o.csv").write_text(ORDERS_CSV, encoding="utf-8")
    (tmp_path / "c.csv").write_text(CUSTOMERS_CSV, encoding="utf-8")
    args = ["full-refresh", "--orders", str(tmp_path / "o.csv"), "--customers", str(tmp_path / "c.csv"),
            "--warehouse", str(tmp_path / "w")]
    assert main(args, spark) == DATA_QUALITY_EXIT
    clean = tmp_path / "clean.csv"
    clean.write_text("\n".join(ORDERS_CSV.splitlines()[:6]) + "\n", encoding="utf-8")
    args[2] = str(clean)
    assert main(args, spark) == 0
