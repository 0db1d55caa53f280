"""Cohort revenue worked out by hand on rows made up for the test."""

import datetime as dt

from orderlens.plans.analytics import cohort_revenue_curve


def test_cohort_revenue_runs_on_and_can_fall(spark):
    rows = [("K1", "2023-12-31", 10.0, True), ("K1", "2024-02-01", -4.0, True), ("K1", "2024-02-09", 1.5, True),
            ("K2", "2023-12-01", None, True), ("K2", "2024-01-05", None, True), ("K2", "2023-11-01", 9.0, False),
            ("K3", "2024-01-31", 2.0, True), ("K3", None, 7.0, True)]
    enriched = spark.createDataFrame([(c, d and dt.date.fromisoformat(d), a, done) for c, d, a, done in rows],
                                     "customer_id string, order_date date, order_amount double, is_completed boolean")
    got = sorted((str(r.cohort_month), r.months_since, r.revenue, r.cumulative_revenue)
                 for r in cohort_revenue_curve(enriched).collect())
    assert got == [("2023-12-01", 0, 10.0, 10.0), ("2023-12-01", 1, 0.0, 10.0), ("2023-12-01", 2, -2.5, 7.5),
                   ("2024-01-01", 0, 2.0, 2.0)]
