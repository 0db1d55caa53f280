"""Hand-worked rows for restated months, tier changes, erased customers and repaired lines."""

import datetime as dt

import pytest

from orderlens.plans.erasure import erase_customers
from orderlens.plans.repair import repair_quarantine
from orderlens.plans.restatement import revenue_restatement
from orderlens.plans.tier_effects import tier_change_effect
from orderlens.sources.raw import CUSTOMER_TEXT_COLUMNS, LEDGER_SCHEMA, ORDER_TEXT_COLUMNS, RawInputs, raw_schema
from orderlens.sources.tables import TableStore


def files(spark, arrivals, kind="orders"):
    rows = [(i, f"f{i}", kind, dt.datetime.fromisoformat(a)) for i, a in arrivals.items()]
    return spark.createDataFrame(rows, LEDGER_SCHEMA)


def order(order_id, day, amount, file_id, status="completed", customer="A"):
    return (order_id, customer, day, status, amount, "US", file_id)


def orders(spark, rows):
    return spark.createDataFrame(rows, raw_schema(ORDER_TEXT_COLUMNS))


def test_month_as_reported_and_as_known_now(spark):
    # The report on January falls on February 1st, 06:00.
    ledger = files(spark, {1: "2024-01-20", 2: "2024-02-01 06:00:00", 3: "2024-02-01 06:00:01", 4: "2024-04-01"})
    lines = [
        order("kept", "2024-01-05", "0.0000004", 1), order("kept", "2024-01-05", "0.0000004", 1),
        order("corrected", "2024-01-06", "10", 1), order("corrected", "2024-01-06", "12", 4),
        order("cancelled", "2024-01-07", "5", 2), order("cancelled", "2024-01-07", "5", 3, "cancelled"),
        order("late", "2024-01-08", "100", 3), order("moved", "2024-01-09", "7", 1), order("moved", "2024-03-09", "7", 4),
        order("void", "2024-01-09", "0", 1), order(None, "2024-01-09", "1", 1),
    ]
    got = [tuple(r) for r in revenue_restatement(orders(spark, lines), ledger).orderBy("month").collect()]
    assert got == [(dt.date(2024, 1, 1), 4, 22.0000004, 3, 112.0000004, 100.0),
                   # Reported on April 1st, when file 4 had just landed.
                   (dt.date(2024, 3, 1), 1, 7.0, 1, 7.0, 0.0)]


def test_overlapping_windows_count_an_order_for_each_change(spark):
    ledger = files(spark, {1: "2024-01-01", 2: "2024-01-11", 3: "2024-01-14"}, "customers") \
        .union(files(spark, {9: "2024-01-18"}))
    people = [("A", "n", "l", None, None, t, f) for t, f in (("silver", 1), ("gold", 2), (None, 3))] + [("B", "n", "l", None, None, "gold", 1)]
    lines = [order(str(d), f"2024-01-{d:02d}", "1.5", 9) for d in (5, 6, 10, 11, 13, 14, 15, 16, 18)] + [order("b", "2024-01-12", "9", 9, customer="B")]
    got = tier_change_effect(orders(spark, lines), spark.createDataFrame(people, raw_schema(CUSTOMER_TEXT_COLUMNS)), ledger, days=5)
    # Windows: 6th to 10th and 11th to 15th; 9th to 13th and 14th to 18th.
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("gold", None, 1, 3, 4.5, 4, 6.0), ("silver", "gold", 1, 2, 3.0, 4, 6.0)]
    shorter = tier_change_effect(orders(spark, lines), spark.createDataFrame(people, raw_schema(CUSTOMER_TEXT_COLUMNS)), ledger, days=6)
    assert [r.to_tier for r in shorter.collect()] == ["gold"]


@pytest.fixture
def shop(spark, tmp_path):
    lines = [order("1", "2024-01-05", "3", 1, customer=c) for c in ("A", " a\t", "A", "B", None, "AB")]
    people = [(c, "n", "l", None, None, "gold", 1) for c in ("A", "a ", "B", "AB", None)]
    orders(spark, lines).write.parquet(str(tmp_path / "raw_orders.parquet"))
    spark.createDataFrame(people, raw_schema(CUSTOMER_TEXT_COLUMNS)).write.parquet(str(tmp_path / "raw_customers.parquet"))
    return RawInputs.in_folder(spark, str(tmp_path))


class StoppingStore(TableStore):
    left = [0]

    def overwrite(self, df, name):
        self.left[0] -= 1
        if self.left[0] == 0:
            raise KeyboardInterrupt
        return super().overwrite(df, name)


def test_recovered_lines_are_added_once_and_equal_lines_stay_two(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    wide = order("1", "05/01/2024", "\t$1,299.00 ", 1, "COMPLETED ")
    lines = [wide, wide, order("2", "2024/01/05", "-$5", 1), order("3", "30/02/2024", "1,29", 1), order("4", "2024-01-05", "7", 1)]
    assert repair_quarantine(orders(spark, lines), store).where("recovered").count() == 3
    assert repair_quarantine(orders(spark, lines), store).count() == 0
    repair_quarantine(orders(spark, [*lines, order("5", "2024/01/06", "8", 2)]), store)
    staged = sorted((r.order_id, str(r.order_date), r.status, r.order_amount) for r in store.read("stg_orders").collect())
    assert staged == [("1", "2024-01-05", "completed", 1299.0)] * 2 + [
        ("2", "2024-01-05", "completed", -5.0), ("4", "2024-01-05", "completed", 7.0), ("5", "2024-01-06", "completed", 8.0)]
    assert [(r.order_id, r.reasons) for r in store.read("orders_quarantine").collect()] == [("3", ["bad_amount", "bad_date"])]
