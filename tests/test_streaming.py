"""Streaming jobs over small landed files that the tests write themselves.

All ids, names and amounts are made up for the tests.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlens.plans.staging import stage_customers, stage_orders
from orderlens.streaming import aggregates, ingest
from tests.conftest import rows_of

ORDER_FIELDS = ["order_id", "customer_id", "order_date", "status", "amount_usd", "country_code"]
UTC = dt.timezone.utc


class Landing:
    def __init__(self, spark, root):
        self.spark, self.root, self.ledger_rows, self.lines = spark, root, [], []

    def land(self, file_id, rows, arrived_at):
        """Write one landed file and record it in the ledger, modification time in arrival order."""
        records = [dict(zip(ORDER_FIELDS, r), file_id=file_id) for r in rows]
        schema = pa.schema([(f, pa.string()) for f in ORDER_FIELDS] + [("file_id", pa.int64())])
        os.makedirs(self.root, exist_ok=True)
        path = os.path.join(self.root, f"orders_{file_id:06d}.parquet")
        pq.write_table(pa.Table.from_pylist(records, schema), path)
        stamp = 1_000_000_000 + len(self.ledger_rows)
        os.utime(path, (stamp, stamp))
        self.ledger_rows.append((file_id, f"landing/orders/orders_{file_id:06d}.csv", "orders", arrived_at))
        self.lines += [tuple(r) + (file_id,) for r in rows]

    def ledger(self):
        return self.spark.createDataFrame(self.ledger_rows, "file_id BIGINT, file_name STRING, kind STRING, "
                                                            "arrived_at TIMESTAMP")

    def raw(self):
        return self.spark.createDataFrame(self.lines, ", ".join(f"{f} STRING" for f in ORDER_FIELDS)
                                          + ", file_id BIGINT")


def t(day, hour=12):
    return dt.datetime(2024, 1, day, hour, tzinfo=UTC)


@pytest.fixture()
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def test_ingest_takes_each_file_once_across_restarts(spark, landing, tmp_path):
    landing.land(1, [("1", "K1", "2024-01-01", "completed", "10.00", "NO"),
                     ("2", "K2", "2024-01-01", "pending", "0", "NO")], t(1))
    landing.land(2, [("3", "K1", "2024-01-02", "completed", "5.50", "NO")], t(2))
    table, ck = str(tmp_path / "stg"), str(tmp_path / "ck")
    first = ingest.ingest_orders(spark, landing.root, table, ck, files_per_batch=1)
    assert first.table.count() == 2 and first.batches.count() == 2
    landing.land(3, [("4", "K3", "2024-01-03", "completed", "1.00", "SE"),
                     ("4", "K3", "2024-01-03", "completed", "1.00", "SE")], t(3))
    again = ingest.ingest_orders(spark, landing.root, table, ck, files_per_batch=1)
    want = stage_orders(landing.raw())
    assert rows_of(again.table) == rows_of(want)
    idle = ingest.ingest_orders(spark, landing.root, table, ck, files_per_batch=1)
    assert idle.table.count() == want.count() == 4
    assert sorted(r.rows_appended for r in idle.batches.collect()) == [1, 1, 2]


def test_first_seen_line_per_order_survives_restart(spark, landing, tmp_path):
    landing.land(1, [("A", "K1", "2024-01-01", "pending", "5.00", "NO"),
                     ("A", "K1", "2024-01-01", "completed", "5.00", "NO"),
                     (None, "K9", "2024-01-01", "completed", "1.00", "NO")], t(1))
    landing.land(2, [("A", "K1", "2024-01-01", "cancelled", "5.00", "NO"),
                     ("B", "K2", "2024-01-02", "completed", "0", "NO")], t(2))
    table, ck = str(tmp_path / "first"), str(tmp_path / "ck")
    aggregates.first_seen_orders(spark, landing.root, landing.ledger(), table, ck, files_per_batch=1)
    landing.land(3, [("B", "K2", "2024-01-02", "refunded", "3.00", "NO"),
                     ("C", "K3", "2024-01-03", "completed", "2.00", "NO")], t(3))
    out = aggregates.first_seen_orders(spark, landing.root, landing.ledger(), table, ck, files_per_batch=1)
    got = sorted((r.order_id, r.status, r.order_amount, r.file_id) for r in out.collect())
    assert got == [("A", "completed", 5.0, 1), ("B", "completed", 0.0, 2), ("C", "completed", 2.0, 3)]


def test_daily_revenue_counts_late_lines_apart(spark, landing, tmp_path):
    landing.land(1, [("1", "K1", "2024-01-01", "completed", "10.00", "NO"),
                     ("2", "K1", "2024-01-01", " COMPLETED ", "2.50", "NO")], t(2))
    # 2024-01-01 ends at midnight; three days later is 2024-01-05 00:00 UTC.
    landing.land(2, [("3", "K2", "2024-01-01", "completed", "4.00", "NO"),
                     ("4", "K2", "2024-01-04", "completed", "1.00", "NO")], t(5, 0) + dt.timedelta(seconds=1))
    out = aggregates.daily_revenue(spark, landing.root, landing.ledger(), str(tmp_path / "d"),
                                   str(tmp_path / "ck"), files_per_batch=1)
    got = sorted((str(r.order_date), r.completed_orders, r.revenue, r.late_dropped) for r in out.collect())
    assert got == [("2024-01-01", 2, 12.5, 1), ("2024-01-04", 1, 1.0, 0)]


def test_customer_totals_and_file_quality(spark, landing, tmp_path):
    landing.land(1, [("1", "K1", "2024-01-01", "completed", "10.00", "NO"),
                     ("2", None, "2024-01-02", "completed", "1.00", "NO"),
                     ("3", "K2", "2024-01-05", "pending", "3.00", "NO")], t(2))
    landing.land(2, [("4", "K1", "2024-01-03", "completed", "n/a", "NO"),
                     (None, "K2", "2024-01-04", "shipped", "2.00", "NO"),
                     ("6", "K1", "2024-01-09", "pending", "2.00", "NO")], t(3))
    totals = aggregates.customer_totals(spark, landing.root, str(tmp_path / "c"), str(tmp_path / "ck1"),
                                        drop_invalid_amounts=False, files_per_batch=1)
    got = sorted(((r.customer_id or ""), r.completed_orders, r.revenue, str(r.last_order_date))
                 for r in totals.collect())
    assert got == [("", 1, 1.0, "2024-01-02"), ("K1", 2, 10.0, "2024-01-09")]
    quality = aggregates.file_quality(spark, landing.root, landing.ledger(), str(tmp_path / "q"),
                                      str(tmp_path / "ck2"), files_per_batch=1, on_alert=lambda rows: None)
    got = sorted((r.file_id, r.lines, r.null_order_id, r.null_customer_id, r.unknown_status, r.null_amount,
                  r.cumulative_violations) for r in quality.collect())
    assert got == [(1, 3, 0, 1, 0, 0, 1), (2, 3, 1, 0, 1, 1, 4)]
    hours = aggregates.arrivals_by_hour(spark, landing.root, landing.ledger(), str(tmp_path / "h"),
                                        str(tmp_path / "ck3"), files_per_batch=1)
    assert sorted((r.files, r.lines) for r in hours.collect()) == [(1, 3), (1, 3)]


def test_file_missing_from_the_ledger_is_taken_up_by_a_later_run(spark, landing, tmp_path):
    landing.land(1, [("1", "K1", "2024-01-01", "completed", "10.00", "NO")], t(1))
    landing.land(2, [("2", "K1", "2024-01-01", "completed", "2.00", "NO")], t(1))
    late_row = landing.ledger_rows.pop()
    args = spark, landing.root
    with pytest.raises(Exception, match="missing from the ledger"):
        aggregates.daily_revenue(*args, landing.ledger(), str(tmp_path / "d"), str(tmp_path / "ck"), files_per_batch=1)
    landing.ledger_rows.append(late_row)
    out = aggregates.daily_revenue(*args, landing.ledger(), str(tmp_path / "d"), str(tmp_path / "ck"), files_per_batch=1)
    assert [(r.completed_orders, r.revenue) for r in out.collect()] == [(2, 12.0)]


def test_first_seen_orders_loses_no_id_when_files_come_out_of_order(spark, landing, tmp_path):
    # The file taken first arrived last.
    landing.land(1, [("A", "K1", "2024-01-01", "completed", "1.00", "NO")], t(9))
    landing.land(2, [("B", "K1", "2024-01-01", "completed", "2.00", "NO")], t(1))
    landing.land(3, [("C", "K1", "2024-01-01", "completed", "3.00", "NO")], t(5))
    out = aggregates.first_seen_orders(spark, landing.root, landing.ledger(), str(tmp_path / "f"), str(tmp_path / "ck"),
                                       files_per_batch=1)
    assert sorted(r.order_id for r in out.collect()) == ["A", "B", "C"]


def test_many_small_files_make_one_batch(spark, landing, tmp_path):
    for i in range(260):
        landing.land(i, [(str(i), "K1", "2024-01-01", "completed", "1.00", "NO")], t(1))
    run = ingest.ingest_orders(spark, landing.root, str(tmp_path / "stg"), str(tmp_path / "ck"))
    assert [r.rows_appended for r in run.batches.collect()] == [260]


def test_seen_order_ids_are_kept_in_the_table_alone(spark, landing, tmp_path):
    landing.land(1, [("A", "K1", "2024-01-01", "completed", "1.00", "NO")], t(1))
    landing.land(2, [("A", "K1", "2024-01-01", "refunded", "1.00", "NO")], t(2))
    out = aggregates.first_seen_orders(spark, landing.root, landing.ledger(), str(tmp_path / "f"), str(tmp_path / "ck"),
                                       files_per_batch=1)
    assert [(r.order_id, r.status) for r in out.collect()] == [("A", "completed")]
    assert not os.path.exists(tmp_path / "ck" / "state")


def test_pending_date_counts_once_the_customer_completes_an_order(spark, landing, tmp_path):
    landing.land(1, [("1", "K1", "2024-01-09", "pending", "1.00", "NO"), ("2", "K2", "2024-01-09", "pending", "1.00", "NO")], t(1))
    landing.land(2, [("3", "K1", "2024-01-02", "completed", "2.50", "NO")], t(2))
    out = aggregates.customer_totals(spark, landing.root, str(tmp_path / "c"), str(tmp_path / "ck"), files_per_batch=1)
    assert [(r.customer_id, r.completed_orders, r.revenue, str(r.last_order_date)) for r in out.collect()] == [
        ("K1", 1, 2.5, "2024-01-09")]
    assert not os.path.exists(tmp_path / "ck" / "state")
