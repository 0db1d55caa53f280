import datetime as dt

import pytest

from orderlens import enrich_orders, stage_customers, stage_orders
from orderlens.plans.checks import suite_report
from orderlens.sources.raw import CUSTOMER_TEXT_COLUMNS, ORDER_TEXT_COLUMNS, read_csv_text
from tests.edge_rows import CUSTOMERS_CSV, ORDERS_CSV


@pytest.fixture()
def raw(spark, tmp_path):
    (tmp_path / "orders.csv").write_text(ORDERS_CSV, encoding="utf-8")
    (tmp_path / "customers.csv").write_text(CUSTOMERS_CSV, encoding="utf-8")
    return (read_csv_text(spark, str(tmp_path / "orders.csv"), ORDER_TEXT_COLUMNS),
            read_csv_text(spark, str(tmp_path / "customers.csv"), CUSTOMER_TEXT_COLUMNS))


def test_staging_types_and_normalization(raw):
    stg = stage_orders(raw[0], False, loaded_at=dt.datetime(2024, 1, 1, 6))
    row = stg.where("order_id = '3'").first()
    assert row.status == "completed" and row.order_amount == 1.01
    assert row.order_date == dt.date(2023, 5, 3)
    bad = stg.where("order_id = '6'").first()
    assert bad.order_date is None and bad.order_amount is None
    assert stg.select("loaded_at").distinct().count() == 1
    assert [f.name for f in stg.schema.fields] == [
        "order_id", "customer_id", "order_date", "status", "order_amount", "country_code", "loaded_at"]


def test_customer_staging_keeps_every_line(raw):
    stg = stage_customers(raw[1])
    assert stg.count() == 12
    assert stg.columns == ["customer_id", "full_name", "email", "signup_date", "tier", "loaded_at"]
    assert stg.where("customer_id = 'K3'").first().full_name == ""


def test_strict_parsers(spark):
    # Made-up raw texts exercising each parsing rule.
    rows = [("2023-02-30", "12.345"), ("2023/01/03", "1,299.00"), ("2023-1-3", "$45.10"),
            (" 2023-01-03", " 7.50 "), ("2024-02-29", "-5"), ("2023-01-03\n", "1e3"),
            ("03/01/2023", "\t7.00"), ("2023-12-31", "+3.5")]
    df = spark.createDataFrame(rows, "order_date string, amount_usd string") \
        .selectExpr("'1' AS order_id", "'K' AS customer_id", "order_date", "'completed' AS status",
                    "amount_usd", "'NO' AS country_code")
    got = [(r.order_date and str(r.order_date), r.order_amount) for r in stage_orders(df, False).collect()]
    assert got == [(None, 12.345), (None, None), (None, None), (None, 7.5), ("2024-02-29", -5.0),
                   (None, None), (None, None), ("2023-12-31", 3.5)]


def test_status_keeps_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([(" PENDING ",), ("\tcompleted",), ("completed\u00a0",), (None,)], "status string") \
        .selectExpr("'1' AS order_id", "'K' AS customer_id", "'2023-01-01' AS order_date", "status",
                    "'1.00' AS amount_usd", "'NO' AS country_code")
    got = [r.status for r in stage_orders(df, False).collect()]
    assert got == ["pending", "\tcompleted", "completed\u00a0", None]


