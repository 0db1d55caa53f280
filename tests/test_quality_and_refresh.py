import datetime as dt

import pytest
from pyspark.sql import functions as F
from orderlens.plans.checks import suite_samples
from orderlens.sources.raw import RawInputs
from orderlens.sources.tables import TableStore
from tests.edge_rows import CUSTOMERS_CSV, ORDERS_CSV


@pytest.fixture()
def raw_csv(spark, tmp_path):
    orders = tmp_path / "orders.csv"
    customers = tmp_path / "customers.csv"
    orders.write_text(ORDERS_CSV, encoding="utf-8")
    customers.write_text(CUSTOMERS_CSV, encoding="utf-8")
    return RawInputs(spark, str(orders), str(customers), fmt="csv")


@pytest.fixture()
def clean_csv(spark, tmp_path):
    # Orders 1 to 5 alone pass every check.
    orders = tmp_path / "clean_orders.csv"
    orders.write_text("\n".join(ORDERS_CSV.splitlines()[:6]) + "\n", encoding="utf-8")
    customers = tmp_path / "customers.csv"
    customers.write_text(CUSTOMERS_CSV, encoding="utf-8")
    return RawInputs(spark, str(orders), str(customers), fmt="csv")


def test_overwrite_replaces_schema(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "w"))
    store.overwrite(spark.range(3), "t")
    out = store.overwrite(spark.range(2).withColumn("x", F.lit("a")), "t")
    assert out.rows_written == 2 and out.table.columns == ["id", "x"]


def test_csv_files_with_reordered_headers_are_refused(spark, tmp_path):
    from orderlens.sources.raw import ORDER_TEXT_COLUMNS, read_csv_text

    # Made-up lines under two column orders.
    (tmp_path / "a.csv").write_text("order_id,customer_id,order_date,status,amount_usd,country_code\n1,C1,2023-01-01,completed,1.00,US\n")
    (tmp_path / "b.csv").write_text("customer_id,order_id,order_date,status,amount_usd,country_code\nC2,2,2023-01-01,completed,1.00,US\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv_text(spark, str(tmp_path), ORDER_TEXT_COLUMNS).collect()


def test_csv_round_trip_keeps_text_and_spaces_and_reads_empty_as_null(spark, tmp_path):
    from orderlens.sources.raw import read_csv_text

    # Made-up lines: an empty string, a NULL, surrounding spaces, a comma and a line break inside a field.
    rows = [("1", "", " a ", "x,y"), ("2", None, "b", "line\nbreak")]
    df = spark.createDataFrame(rows, "id string, empty string, spaced string, quoted string")
    path = str(tmp_path / "round_trip")
    (df.write.option("header", True).option("quoteAll", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).option("emptyValue", '""').csv(path))
    back = read_csv_text(spark, path, ("id", "empty", "spaced", "quoted"), multi_line=True)
    # Raw inputs treat an empty field as NULL, quoted or not.
    want = [("1", None, " a ", "x,y"), ("2", None, "b", "line\nbreak")]
    assert sorted(tuple(r) for r in back.collect()) == want


def test_generic_transform_steps_store_and_return(spark, tmp_path):
    from orderlens import stage_customers, stage_orders
    from orderlens.sources.tables import transform_csv_into, transform_tables_into

    (tmp_path / "orders.csv").write_text(ORDERS_CSV, encoding="utf-8")
    (tmp_path / "customers.csv").write_text(CUSTOMERS_CSV, encoding="utf-8")
    store = TableStore(spark, str(tmp_path / "w"))
    orders = transform_csv_into(spark, stage_orders, str(tmp_path / "orders.csv"), store, "stg_orders")
    customers = transform_csv_into(spark, stage_customers, str(tmp_path / "customers.csv"), store, "stg_customers")
    assert (orders.rows_written, customers.rows_written) == (15, 12)
    from orderlens import enrich_orders

    enriched = transform_tables_into(enrich_orders, [orders.table, customers.table], store, "int_orders_enriched")
    assert enriched.rows_written == enriched.table.count() == 11
