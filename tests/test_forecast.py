"""The demand forecast on planted orders and on held-out weeks."""

import datetime as dt

import pytest

from orderlens.plans.forecast import completed_demand, demand_forecast, forecast_errors, reported_shares
from orderlens.sources.raw import LEDGER_SCHEMA, ORDER_TEXT_COLUMNS, RawInputs, raw_schema
from tests.conftest import data_dir

FIRST, DAYS = dt.date(2024, 1, 1), 120


@pytest.fixture(scope="module")
def shop(spark):
    """20 orders a day in one country, 4 in another, twice that on Saturdays; half of them arrive three days late."""
    files = [(i, f"f{i}", "orders", dt.datetime(2024, 1, 1, 23) + dt.timedelta(days=i)) for i in range(DAYS)]
    lines = []
    for i in range(DAYS):
        day = FIRST + dt.timedelta(days=i)
        for country, n in (("US", 20), (" de", 4)):
            for k in range(n * (2 if day.weekday() == 5 else 1)):
                if i + 3 * (k % 2) < DAYS:
                    lines.append((f"{i}-{country}-{k}", "A", str(day), "Completed ", "1", country, i + 3 * (k % 2)))
    lines += [("0-US-0", "A", str(FIRST), "refunded", "1", "US", 50), (None, "A", str(FIRST), "completed", "1", "US", 1)]
    return spark.createDataFrame(lines, raw_schema(ORDER_TEXT_COLUMNS)), spark.createDataFrame(files, LEDGER_SCHEMA)


def test_days_not_fully_reported_do_not_lower_the_forecast(spark, shop):
    rows = {(r.country, r.day): r.expected_orders for r in demand_forecast(*shop, days=7).collect()}
    assert len(rows) == 14 and min(d for _, d in rows) == FIRST + dt.timedelta(days=DAYS)
    for (country, day), expected in rows.items():
        actual = {"US": 20, "DE": 4}[country] * (2 if day.weekday() == 5 else 1)
        assert expected == pytest.approx(actual, rel=0.12)


def test_shares_follow_the_delays(spark, shop):
    counts = completed_demand(*shop).selectExpr("day", "date_diff(reported, day) AS delay", "1L AS orders")
    shares = {r.age: r.share for r in reported_shares(counts, FIRST + dt.timedelta(days=DAYS - 1), 200).collect()}
    assert shares[0] == shares[2] == pytest.approx(0.5, abs=0.01) and shares[3] == shares[200] == 1


def test_one_country_and_no_orders(spark, shop):
    orders, ledger = shop
    assert demand_forecast(orders.where("country_code = 'US'"), ledger, days=2).count() == 2
    assert demand_forecast(orders.where("file_id = 0"), ledger.where("file_id = 0"), days=2).count() == 4
    assert demand_forecast(orders.limit(0), ledger).count() == demand_forecast(orders, ledger.limit(0)).count() == 0


def test_beats_last_week_on_held_out_weeks(spark):
    raw = RawInputs.in_folder(spark, data_dir("sf0.1"))
    errors = forecast_errors(raw.orders(), raw.ledger(), dt.datetime(2025, 7, 1)).first()
    assert errors.forecast_error < errors.last_week_error
