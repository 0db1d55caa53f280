from pyspark.sql import functions as F

from orderlens.plans import audits, history
from orderlens.sources.raw import RawInputs
from orderlens.sources.tables import CatalogTableStore, TableStore
from tests.conftest import data_dir, rows_of


def test_quarantine_writes_both_tables_from_one_split(spark, tmp_path):
    raw = RawInputs.in_folder(spark, data_dir("sf0.001")).orders()
    store = TableStore(spark, str(tmp_path / "w"))
    counts = {r.reason: r.lines for r in audits.write_quarantine(raw, store).collect()}
    split = audits.quarantine_orders(raw)
    accepted = store.read("stg_orders_accepted")
    quarantined = store.read("orders_quarantine")
    assert accepted.count() == split.where("accepted").count()
    assert quarantined.count() == split.where("NOT accepted").count()
    assert accepted.count() + quarantined.count() == raw.count()
    assert "loaded_at" in accepted.columns and "reasons" in quarantined.columns
    want = {r.reason: r.n for r in split.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == want


def test_quarantine_writes_to_catalog_tables(spark, tmp_path):
    raw = RawInputs.in_folder(spark, data_dir("sf0.001")).orders()
    spark.sql("CREATE DATABASE IF NOT EXISTS quarantine_test")
    catalog, folder = CatalogTableStore(spark, "quarantine_test"), TableStore(spark, str(tmp_path / "w"))
    assert rows_of(audits.write_quarantine(raw, catalog)) == rows_of(audits.write_quarantine(raw, folder))
    for name in ("stg_orders_accepted", "orders_quarantine"):
        assert catalog.read(name).columns == folder.read(name).columns
        assert rows_of(catalog.read(name)) == rows_of(folder.read(name))


def test_tier_history_extends_like_a_full_rebuild(spark):
    raw = RawInputs.in_folder(spark, data_dir("sf0.01"))
    customers, ledger = raw.customers(), raw.ledger()
    files = [r.file_id for r in ledger.where("kind = 'customers'").orderBy("arrived_at", "file_id").collect()]
    cut = files[: len(files) // 2]
    early = customers.where(F.col("file_id").isin(cut))
    late = customers.where(~F.col("file_id").isin(cut))
    extended = history.extend_tier_history(history.customer_tier_history(early, ledger), late, ledger)
    assert rows_of(extended) == rows_of(history.customer_tier_history(customers, ledger))


def test_tier_history_closes_open_version(spark):
    # Made-up customer lines in three files.
    ledger = spark.createDataFrame(
        [(1, "a", "customers", "2024-01-01 00:00:00"), (2, "b", "customers", "2024-02-01 00:00:00"),
         (3, "c", "customers", "2024-03-01 00:00:00")], "file_id long, file_name string, kind string, arrived_at string"
    ).withColumn("arrived_at", F.to_timestamp("arrived_at"))
    lines = spark.createDataFrame(
        [("K1", "gold", 1), ("K2", "silver", 1), ("K1", "gold", 2), ("K1", "silver", 3), ("K2", None, 3)],
        "customer_id string, tier string, file_id long")
    first = history.customer_tier_history(lines.where("file_id = 1"), ledger)
    out = history.extend_tier_history(first, lines.where("file_id > 1"), ledger)
    got = sorted((r.customer_id, r.tier or "", str(r.valid_from)[:10], str(r.valid_to)[:10], r.is_current)
                 for r in out.collect())
    assert got == [("K1", "gold", "2024-01-01", "2024-03-01", False), ("K1", "silver", "2024-03-01", "None", True),
                   ("K2", "", "2024-03-01", "None", True), ("K2", "silver", "2024-01-01", "2024-03-01", False)]
