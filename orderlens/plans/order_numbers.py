"""Order numbers that were given to orders of different customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_sum, to_double
from orderlens.functions.text import strip_white_space
from orderlens.plans.audits import ORDER_VERSION_ORDER, with_arrival
from orderlens.plans.staging import typed_orders, typed_orders_sql
from orderlens.sources.tables import CatalogTableStore, TableStore, materialize


def reused_order_numbers(raw_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """The orders that share their number with an order of another customer.

    Tables that keep one version per order number hold the latest line only.
    ``lost`` marks the orders that such a table no longer shows.  Spellings of a
    customer id that differ in case or surrounding white space are one customer.
    """
    customer = F.upper(strip_white_space(F.col("customer_id")))
    lines = with_arrival(raw_orders.where(F.col("order_id").isNotNull()), ledger).withColumn("customer", customer)
    # Most numbers have one customer, which is told from two short columns; only the lines of the others go on.
    shared = lines.groupBy("order_id").agg(F.min("customer").alias("first"), F.max("customer").alias("last")) \
        .where(F.col("first") != F.col("last"))
    orders = materialize(lines.join(shared, "order_id", "left_semi").groupBy("order_id", "customer").agg(
        F.max(F.struct(*ORDER_VERSION_ORDER)).alias("latest"), F.count(F.lit(1)).alias("lines")))
    numbers = orders.groupBy("order_id").agg(F.max("latest").alias("kept")) \
        .select("order_id", F.upper(strip_white_space(F.col("kept.customer_id"))).alias("kept_customer"))
    reused = orders.where(F.col("customer").isNotNull()).join(numbers, "order_id") \
        .withColumn("lost", ~F.col("customer").eqNullSafe(F.col("kept_customer")))
    typed = typed_orders(reused.select("order_id", "customer", "lines", "lost", "latest.*"), extra=("customer", "lines", "lost"))
    return typed.select("order_id", "customer", "lines", "order_date", "status", "order_amount", "lost")


def lost_revenue(reused: DataFrame) -> DataFrame:
    """One row: the completed orders among the lost ones, and their exact revenue."""
    completed = F.col("lost") & (F.col("status") == "completed")
    revenue = exact_sum(F.when(completed, F.col("order_amount")))
    return reused.agg(F.count_if(completed).alias("lost_orders"), to_double(F.coalesce(revenue, F.lit(0))).alias("lost_revenue"))


def report_reused_numbers(raw_orders: DataFrame, ledger: DataFrame, store: TableStore | CatalogTableStore) -> DataFrame:
    """Store the affected orders and, as ``lost_order_revenue``, what the lost ones were worth; return the former."""
    reused = store.overwrite(reused_order_numbers(raw_orders, ledger), "reused_order_numbers").table
    store.overwrite(lost_revenue(reused), "lost_order_revenue")
    return reused


# Reference SQL (DuckDB).
REUSED_ORDER_NUMBERS_SQL = f"""
WITH ranked AS (
  SELECT o.*, upper(regexp_replace(customer_id, '^[\\s\\x{{85}}\\p{{Z}}]+|[\\s\\x{{85}}\\p{{Z}}]+$', '', 'g')) AS customer,
         (f.arrived_at, o.file_id) AS landed
  FROM raw_orders AS o JOIN ingest_files AS f USING (file_id) WHERE order_id IS NOT NULL),
placed AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, customer) AS lines,
         row_number() OVER (PARTITION BY order_id, customer ORDER BY landed DESC, status DESC NULLS LAST, amount_usd DESC NULLS LAST,
           customer_id DESC NULLS LAST, order_date DESC NULLS LAST, country_code DESC NULLS LAST) AS place,
         first_value(customer) OVER (PARTITION BY order_id ORDER BY landed DESC, status DESC NULLS LAST, amount_usd DESC NULLS LAST,
           customer_id DESC NULLS LAST, order_date DESC NULLS LAST, country_code DESC NULLS LAST) AS kept
  FROM ranked),
reused AS (SELECT order_id FROM ranked GROUP BY order_id HAVING count(DISTINCT customer) > 1)
SELECT order_id, customer, lines, order_date, status, order_amount, customer IS DISTINCT FROM kept AS lost
FROM ({typed_orders_sql(", customer, lines, kept", source="(SELECT * FROM placed WHERE place = 1 AND customer IS NOT NULL)")}) AS t
WHERE order_id IN (SELECT order_id FROM reused)
"""
