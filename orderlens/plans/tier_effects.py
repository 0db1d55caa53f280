"""What customers order before and after their tier changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact, to_double
from orderlens.functions.time import utc_date
from orderlens.plans.audits import LATEST_ORDERS_SQL, latest_orders
from orderlens.plans.history import CUSTOMER_TIER_HISTORY_SQL, tier_changes
from orderlens.plans.staging import valid_amount


def tier_change_effect(raw_orders: DataFrame, raw_customers: DataFrame, ledger: DataFrame, days: int = 90) -> DataFrame:
    """Completed orders and revenue in the ``days`` before and from each tier change, per kind of change.

    Changes too recent for a whole window after them are left out; their orders
    are still to come.

    A window's total is the difference of two running totals, so orders are
    never paired with changes.  Orders are summed per customer and day first:
    a customer's rows are then bounded by days, however many orders there are.
    """
    last_day = ledger.where(F.col("kind") == "orders").agg(utc_date(F.max("arrived_at")).alias("last_day"))
    day = utc_date(F.col("changed_at"))
    changes = tier_changes(raw_customers, ledger).withColumn("day", day)
    # One row, so joining it costs nothing.
    changes = changes.join(F.broadcast(last_day), F.date_add("day", days - 1) <= F.col("last_day"))

    orders = latest_orders(raw_orders, ledger).where(
        (F.col("status") == "completed") & valid_amount(F.col("order_amount")) & F.col("order_date").isNotNull())
    orders = orders.join(changes.select("customer_id").distinct(), "customer_id", "left_semi")
    daily = orders.groupBy("customer_id", F.col("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(exact(F.col("order_amount"))).alias("revenue"))

    # Running totals are read on three days: how each counts towards the window before and the one after.
    reads = F.explode(F.array(*[
        F.struct(F.date_add("day", shift).alias("day"), F.lit(before).alias("before"), F.lit(after).alias("after"))
        for shift, before, after in ((-days - 1, -1, 0), (-1, 1, -1), (days - 1, 0, 1))
    ]))
    lookups = changes.select("customer_id", "from_tier", "to_tier", reads.alias("read")) \
        .select("customer_id", "from_tier", "to_tier", "read.*")
    both = daily.withColumn("is_read", F.lit(False)).unionByName(lookups.withColumn("is_read", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("day", "is_read").rowsBetween(Window.unboundedPreceding, 0)
    totals = both.withColumns({m: F.coalesce(F.sum(m).over(so_far), F.lit(0)) for m in ("orders", "revenue")}).where("is_read")

    def over(measure: str, window: str) -> Column:
        return F.sum(F.when(F.col(window) == 1, F.col(measure)).when(F.col(window) == -1, -F.col(measure)))

    return totals.groupBy("from_tier", "to_tier").agg(
        F.count_if(F.col("after") == 1).alias("changes"),
        over("orders", "before").alias("orders_before"), to_double(over("revenue", "before")).alias("revenue_before"),
        over("orders", "after").alias("orders_after"), to_double(over("revenue", "after")).alias("revenue_after"),
    )


# Reference SQL (DuckDB) for windows of 90 days: every order is paired with every change.
TIER_CHANGE_EFFECT_SQL = f"""
WITH history AS (
  SELECT *, row_number() OVER w AS place, lag(tier) OVER w AS from_tier
  FROM ({CUSTOMER_TIER_HISTORY_SQL}) AS h WHERE customer_id IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from, valid_to NULLS LAST, tier NULLS FIRST)),
changes AS (
  SELECT customer_id, from_tier, tier AS to_tier, (valid_from AT TIME ZONE 'UTC')::DATE AS day FROM history
  WHERE place > 1 AND (valid_from AT TIME ZONE 'UTC')::DATE + 89 <=
        (SELECT max(arrived_at AT TIME ZONE 'UTC')::DATE FROM ingest_files WHERE kind = 'orders')),
orders AS (SELECT * FROM ({LATEST_ORDERS_SQL}) AS o WHERE status = 'completed' AND order_amount <> 0),
paired AS (
  SELECT c.from_tier, c.to_tier, o.order_amount::DECIMAL(38, 10) AS amount,
         o.order_date >= c.day - 90 AND o.order_date < c.day AS before,
         o.order_date >= c.day AND o.order_date < c.day + 90 AS after
  FROM changes AS c LEFT JOIN orders AS o ON o.customer_id = c.customer_id)
SELECT k.from_tier, k.to_tier, k.changes, orders_before, revenue_before, orders_after, revenue_after
FROM (SELECT from_tier, to_tier, count(*) AS changes FROM changes GROUP BY ALL) AS k
JOIN (SELECT from_tier, to_tier, count(*) FILTER (WHERE before) AS orders_before,
             coalesce(sum(amount) FILTER (WHERE before), 0)::DOUBLE AS revenue_before,
             count(*) FILTER (WHERE after) AS orders_after,
             coalesce(sum(amount) FILTER (WHERE after), 0)::DOUBLE AS revenue_after
      FROM paired GROUP BY ALL) AS p
  ON k.from_tier IS NOT DISTINCT FROM p.from_tier AND k.to_tier IS NOT DISTINCT FROM p.to_tier
"""
