"""Enriched orders: completed and pending orders with their customer's name and tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.staging import (
    ENRICHED_STATUSES,
    STAGED_CUSTOMERS_SQL,
    STAGED_ORDERS_SQL,
    TYPED_ORDERS_SQL,
)

def customer_attributes(stg_customers: DataFrame) -> DataFrame:
    """The customer columns enrichment needs, pruned before the join."""
    return stg_customers.select("customer_id", "full_name", "tier")


def pair_with_customers(orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Each order line with every customer line of exactly the same id (inner equi-join).

    A customer line repeated n times yields n rows; unmatched and NULL ids drop.
    The join strategy is Spark's: a size-checked broadcast when the customer side
    is small, otherwise a sort-merge join whose hot keys adaptive execution splits.
    """
    customers = customer_attributes(stg_customers).withColumnRenamed("customer_id", "_customer")
    # Joined by an expression, not the column itself.  Spark would else count on each customer's
    # rows being in one task for a later groupBy, and so could not split a customer with very many orders.
    same = F.concat(F.col("customer_id"), F.lit("")) == F.concat(F.col("_customer"), F.lit(""))
    # Spark derives no NULL check for the columns from such a key; stated, it reaches the scans.
    return orders.where(F.col("customer_id").isNotNull()) \
        .join(customers.where(F.col("_customer").isNotNull()), same, "inner").drop("_customer")


def enrich_orders(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Completed and pending staged orders joined to their customers, with ``is_completed``."""
    kept = stg_orders.where(F.col("status").isin(*ENRICHED_STATUSES))
    paired = pair_with_customers(kept, stg_customers)
    return paired.select(
        "order_id",
        "customer_id",
        "full_name",
        "tier",
        "order_date",
        "status",
        "order_amount",
        "country_code",
        (F.col("status") == "completed").alias("is_completed"),
    )


def enriched_sql(staged_orders_sql: str = STAGED_ORDERS_SQL) -> str:
    """Reference SQL (DuckDB) for enriched orders over a given staged-orders query."""
    return f"""
SELECT o.order_id, o.customer_id, c.full_name, c.tier, o.order_date, o.status,
       o.order_amount, o.country_code, o.status = 'completed' AS is_completed
FROM ({staged_orders_sql}) AS o
JOIN ({STAGED_CUSTOMERS_SQL}) AS c ON o.customer_id = c.customer_id
WHERE o.status IN ('completed', 'pending')
"""


ENRICHED_ORDERS_SQL = enriched_sql()
ENRICHED_ORDERS_ALL_AMOUNTS_SQL = enriched_sql(TYPED_ORDERS_SQL)
