"""Money, ranks and samples that hold on any plan and for any size of amount."""

import datetime as dt
from orderlens.plans.analytics import revenue_concentration
from orderlens.plans.audits import layer_reconciliation

ENRICHED = ("order_id string, customer_id string, full_name string, tier string, order_date date, "
            "order_amount double, is_completed boolean")


def test_concentration_of_tiny_and_huge_revenues(spark):
    rows = [("A", 0.0000004), ("B", 0.0000004)]
    tiny = revenue_concentration(spark.createDataFrame(rows, "customer_id string, total_revenue double"), (0.5, 1.0))
    assert [tuple(r) for r in tiny.collect()] == [(0.5, 1, 4e-07, 0.5), (1.0, 2, 8e-07, 1.0)]
    huge = revenue_concentration(spark.createDataFrame(rows + [("C", 2e12), ("D", None)], "customer_id string, total_revenue double"), (0.3,))
    assert [r.revenue for r in huge.collect()] == [2e12]
    none = revenue_concentration(spark.createDataFrame([], "customer_id string, total_revenue double"), (0.3,))
    assert [tuple(r) for r in none.collect()] == [(0.3, 0, 0.0, None)]
