"""Amount drift per file, against exact distributions."""

import bisect
import datetime as dt
import random

import pytest

from orderlens import jobs
from orderlens.plans.drift import REPORT, watch_amounts
from orderlens.plans.staging import typed_orders
from orderlens.sources.raw import LEDGER_SCHEMA, ORDER_TEXT_COLUMNS, RawInputs, raw_schema
from orderlens.sources.tables import TableStore
from tests.conftest import data_dir


def exact_distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(bisect.bisect_right(a, x) / len(a) - bisect.bisect_right(b, x) / len(b)) for x in {*a, *b})


def assert_exact(report, ledger, amounts, baseline_files, max_distance=0.2):
    """``ledger`` lists (arrived_at, file_id); ``amounts`` maps a file to its amounts."""
    rows, order = {r.file_id: r for r in report}, [f for _, f in sorted(ledger)]
    assert len(report) == len(rows) == len(order)
    for i, file_id in enumerate(order):
        own, before = amounts.get(file_id, []), [x for f in order[max(0, i - baseline_files):i] for x in amounts.get(f, [])]
        row = rows[file_id]
        assert (row.amounts, row.baseline_amounts) == (len(own), len(before))
        if own and before:
            assert row.distance == pytest.approx(exact_distance(own, before), abs=0.02)
        else:
            assert row.distance is None
        assert row.alert == (row.distance is not None and row.distance > max_distance)


class StoppingStore(TableStore):
    def append(self, df, name):
        if name == REPORT:
            raise KeyboardInterrupt
        return super().append(df, name)


def test_a_planted_shift_raises_an_alert_and_a_stop_changes_nothing(spark, tmp_path):
    draw = random.Random(3)
    amounts = {f: [round(draw.lognormvariate(3, 1), 2) for _ in range(1500)] for f in range(8)}
    amounts[5] = [3 * x for x in amounts[5]]
    amounts[2], amounts[6] = [], [10.0] * 40
    arrived = {f: dt.datetime(2024, 1, 1 + (f * 3) % 8) for f in range(8)}
    lines = [("1", "A", None, None, str(x), None, f) for f, values in amounts.items() for x in [*values, "n/a"]]
    orders = spark.createDataFrame(lines, raw_schema(ORDER_TEXT_COLUMNS))
    ledger = spark.createDataFrame([(f, "f", "orders", t) for f, t in arrived.items()] + [(99, "f", "customers", dt.datetime(2024, 1, 2))], LEDGER_SCHEMA)
    store = TableStore(spark, str(tmp_path))
    first = sorted(map(tuple, watch_amounts(orders, ledger.where("arrived_at < '2024-01-04'"), store, baseline_files=3).collect()), key=str)
    with pytest.raises(KeyboardInterrupt):
        watch_amounts(orders, ledger.where("arrived_at < '2024-01-06'"), StoppingStore(spark, str(tmp_path)), baseline_files=3)
    report = watch_amounts(orders, ledger, store, baseline_files=3).collect()
    assert_exact(report, [(t, f) for f, t in arrived.items()], amounts, 3)
    assert {r.file_id for r in report if r.alert} >= {5, 6}
    assert set(first) <= set(map(tuple, report)) and watch_amounts(orders, ledger, store, baseline_files=3).count() == 8


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_files_match_exact_distances(spark, scale):
    raw = RawInputs.in_folder(spark, data_dir(scale))
    amounts = {}
    for r in typed_orders(raw.orders()).where("order_amount IS NOT NULL").select("file_id", "order_amount").collect():
        amounts.setdefault(r.file_id, []).append(r.order_amount)
    ledger = [(r.arrived_at, r.file_id) for r in raw.ledger().where("kind = 'orders'").collect()]
    assert_exact(jobs.file_amount_drift(spark, data_dir(scale)).collect(), ledger, amounts, 20)
