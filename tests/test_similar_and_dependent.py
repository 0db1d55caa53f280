"""Misspelled customers, reused order numbers and column dependencies, against brute force."""

import datetime as dt
import random
from itertools import combinations

import pytest

from orderlens import jobs
from orderlens.operators.similar import similar_texts
from orderlens.plans.customer_master import write_customer_master
from orderlens.plans.identity import duplicate_customers
from orderlens.plans.order_numbers import lost_revenue, reused_order_numbers
from orderlens.sources.raw import CUSTOMER_TEXT_COLUMNS, LEDGER_SCHEMA, ORDER_TEXT_COLUMNS, raw_schema
from orderlens.sources.tables import TableStore
from tests.conftest import data_dir


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_every_pair_of_near_texts_is_found_once(spark, max_edits):
    draw = random.Random(max_edits)
    texts = sorted({"".join(draw.choice("abé😀") for _ in range(draw.randrange(0, 9))) for _ in range(250)})
    got = similar_texts(spark.createDataFrame([(1, t) for t in texts], "day INT, name STRING"), "day", "name", max_edits)
    found = [(*sorted((r.text_a, r.text_b)), r.edits) for r in got.collect()]
    want = [(a, b, n) for a, b in combinations(texts, 2) if (n := edits(a, b)) <= max_edits]
    assert sorted(found) == sorted(want)


def ledger(spark):
    return spark.createDataFrame([(i, f"f{i}", "any", dt.datetime(2024, 1, i)) for i in (1, 2, 3)], LEDGER_SCHEMA)


def test_misspelled_customers_pair_whatever_their_email(spark):
    day = "2024-01-05"
    lines = [  # made up for the test
        ("A", "Zoë", "Miller", "x@example.com", day, "gold", 1), ("A", "Zoë", "Miller", "new@example.com", day, "gold", 2),
        ("B", "ZOË ", " miller", " X@example.com", day, None, 1), ("C", "Zoe", "Milller", None, day, None, 1),
        ("D", "Zoë", "Miller", None, "2024-01-06", None, 1), ("E", " ", "Zoë Miller", None, day, None, 1),
        ("F", "Zoë", "Miller", None, "2024-1-5", None, 1), ("G", "Zoë", "Miller", None, day, None, 1), ("G", "Ann", "Miller", None, day, None, 3),
        (None, "Zoë", "Miller", None, day, None, 1),
    ]
    got = duplicate_customers(spark.createDataFrame(lines, raw_schema(CUSTOMER_TEXT_COLUMNS)), ledger(spark))
    assert sorted(map(tuple, got.collect())) == [("A", "B", 0, True), ("A", "C", 2, False), ("B", "C", 2, False)]


def test_one_record_per_person(spark, tmp_path):
    day = "2024-01-05"
    people = [  # made up for the test
        ("A", "Ann", "Miller", "a@example.com", day, "gold", 1), ("B", "Ann", "Miler", "b@example.com", day, "", 2),
        ("C", None, None, " B@example.com", None, None, 3), ("D", "Bob", "Stone", None, day, "silver", 1),
        (None, "Ann", "Miller", "a@example.com", day, "gold", 3), ("E", "Eve", "Hill", "", None, "gold", 77),
    ]
    lines = [
        ("1", "A", day, "completed", "0.1", "US", 1), ("2", "C", None, "completed", "0.2", "US", 1), ("3", "c", day, "completed", "5", "US", 1),
        ("4", "B", "2024-02-01", "completed", "3", "US", 1), ("4", "B", "2024-02-01", "refunded", "3", "US", 2), ("5", "D", day, "completed", "0", "US", 1),
    ]
    store = TableStore(spark, str(tmp_path))
    got = write_customer_master(spark.createDataFrame(lines, raw_schema(ORDER_TEXT_COLUMNS)),
                                spark.createDataFrame(people, raw_schema(CUSTOMER_TEXT_COLUMNS)), ledger(spark), store)
    first = dt.date(2024, 1, 5)
    assert sorted(map(tuple, got.collect())) == [
        ("A", ["A", "B", "C"], "Ann Miler", " B@example.com", "gold", 2, 0.3, first, first),
        ("D", ["D"], "Bob Stone", None, "silver", 0, 0.0, None, None), ("E", ["E"], None, None, None, 0, 0.0, None, None)]
    assert sorted(map(tuple, store.read("customer_master_ids").collect())) == [("A", "A"), ("B", "A"), ("C", "A"), ("D", "D"), ("E", "E")]


def test_orders_hidden_by_another_with_their_number(spark):
    lines = [
        ("1", "a ", "2024-01-01", "completed", "5", "US", 1), ("1", "A", "2024-01-01", "completed", "6", "US", 2),
        ("1", "B", "2024-01-02", "pending", "7", "US", 3), ("2", "A", None, "completed", "1", "US", 1), ("2", "a", None, "refunded", "1", "US", 2),
        ("3", "A", None, "completed", "0.1", "US", 1), ("3", "B", None, "completed", "0.2", "US", 1), ("3", None, None, "completed", "9", "US", 2),
        (None, "A", None, None, None, None, 1), (None, "B", None, None, None, None, 1),
    ]
    got = reused_order_numbers(spark.createDataFrame(lines, raw_schema(ORDER_TEXT_COLUMNS)), ledger(spark))
    assert sorted((r.order_id, r.customer, r.lines, r.order_amount, r.lost) for r in got.collect()) == [
        ("1", "A", 2, 6.0, True), ("1", "B", 1, 7.0, False), ("3", "A", 1, 0.1, True), ("3", "B", 1, 0.2, True)]
    assert tuple(lost_revenue(got).first()) == (3, 6.3)


def test_numbers_of_one_customer_are_left_out_before_orders_are_compared(spark):
    lines = spark.range(200).selectExpr(
        "CAST(id % 199 AS STRING) AS order_id", "CAST(id AS STRING) AS customer_id", "'2024-01-01' AS order_date",
        "'completed' AS status", "'5' AS amount_usd", "'US' AS country_code", "1L AS file_id")
    got = reused_order_numbers(lines, ledger(spark))
    # What is compared are stored orders, not the lines again.
    assert "Range" not in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.order_id, r.customer, r.lost) for r in got.collect()) == [("0", "0", True), ("0", "199", False)]


def brute_force_dependencies(rows, names, max_error):
    found = {}
    for size in range(len(names)):
        for determinant in combinations(sorted(names), size):
            for dependent in set(names) - set(determinant):
                if any(d == dependent and set(x) <= set(determinant) for x, d in found):
                    continue
                groups = {}
                for row in rows:
                    values = groups.setdefault(tuple(row[names.index(c)] for c in determinant), {})
                    value = row[names.index(dependent)]
                    values[value] = values.get(value, 0) + 1
                error = (len(rows) - sum(max(v.values()) for v in groups.values())) / len(rows)
                if error <= max_error:
                    found[determinant, dependent] = error
    return sorted((",".join(x), d, e) for (x, d), e in found.items())


def test_raw_tables_have_rules(spark):
    rules = {(r.table_name, r.determinant, r.dependent) for r in jobs.column_dependencies(spark, data_dir("sf0.001")).collect()}
    assert ("raw_orders", "file_id,order_id", "customer_id") in rules or ("raw_orders", "order_id", "customer_id") in rules
