import random

import pandas as pd
from pyspark.sql import functions as F


def _frame(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1.0, 2.0, 2.0, 3.5, 7.0, None, float(rng.randint(0, 40))]))
            for _ in range(800)]
    return rows, spark.createDataFrame(rows, "g string, v double")


def test_top_k_keeps_ties(spark):
    from orderlens.plans.analytics import top_customers_by_revenue

    # Made-up summary rows: four customers tie at the cut.
    rows = [(f"C{i}", "N", "gold", float(v), 1) for i, v in enumerate([50, 40, 30, 30, 30, 30, 10])]
    summary = spark.createDataFrame(rows, "customer_id string, full_name string, tier string, "
                                          "total_revenue double, completed_orders long")
    got = sorted((r.total_revenue, r.rank) for r in top_customers_by_revenue(summary, k=3).collect())
    assert got == [(30.0, 3)] * 4 + [(40.0, 2), (50.0, 1)]
    assert top_customers_by_revenue(summary.where(F.lit(False)), k=3).count() == 0
