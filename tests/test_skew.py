"""A customer holding a third of all orders gives the same results on every join path."""

import re

import pytest
from pyspark.sql import functions as F

from orderlens import enrich_orders, stage_customers, stage_orders
from orderlens.plans import analytics, audits


def _inputs(spark):
    # Made-up feed: customer H places a third of all orders; 300 others share the rest.
    n = 30_000
    orders = spark.range(n).select(
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("H")).otherwise(F.concat(F.lit("C"), (F.col("id") % 300).cast("string")))
        .alias("customer_id"),
        F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 90).cast("int")), "yyyy-MM-dd")
        .alias("order_date"),
        F.when(F.col("id") % 5 == 0, F.lit("pending")).otherwise(F.lit("completed")).alias("status"),
        F.format_number((F.col("id") % 997) / 7 + 1, 2).alias("amount_usd"),
        F.lit("US").alias("country_code"),
    ).withColumn("amount_usd", F.regexp_replace("amount_usd", ",", ""))
    customers = spark.range(300).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"), F.lit("A").alias("first_name"),
        F.lit("B").alias("last_name"), F.lit("a@example.com").alias("email"),
        F.lit("2023-01-01").alias("signup_date"), F.lit("gold").alias("tier"),
    ).unionByName(spark.createDataFrame([("H", "Desk", None, "h@example.com", "2023-01-01", "gold")],
                                        "customer_id string, first_name string, last_name string, "
                                        "email string, signup_date string, tier string"))
    return orders, customers


@pytest.mark.parametrize("report", [
    analytics.running_revenue,
    analytics.cohort_revenue_curve,
    analytics.order_gaps,
    analytics.daily_revenue,
])
def test_joined_rows_are_dealt_out_again_before_grouping(spark, report):
    # Only then can Spark split a customer with very many orders over several tasks in the join.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        orders, customers = _inputs(spark)
        plan = report(enrich_orders(stage_orders(orders), stage_customers(customers)))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    after_join, joined, _ = plan.partition("SortMergeJoin")
    assert joined and re.search(r"Exchange hashpartitioning\((\w+#\w+, )*customer_id#", after_join)


def test_orphan_orders_join_plain_inputs(spark):
    orders, customers = _inputs(spark)
    orphans = audits.orphan_orders(stage_orders(orders), customers.union(customers).where("customer_id != 'H'"))
    assert orphans.count() == 10_000
    # Grouping one side first would keep Spark from splitting customer H.
    assert "Aggregate" not in orphans._jdf.queryExecution().executedPlan().toString()
