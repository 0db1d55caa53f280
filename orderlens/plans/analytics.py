"""Revenue and customer analytics over enriched orders and the customer summary.

Inputs follow the models: "completed rows" are enriched rows with
``is_completed``, repeats included as enrichment gives them.  Money is summed
exactly (see ``orderlens.functions.money``).  Per-customer windows run only
after grouping to (customer, day), so their partitions are bounded by the
number of days, never by a customer's share of all orders.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact, exact_sum, month_start, parse_iso_date, to_double
from orderlens.operators.ranking import (
    cumulative_by_value,
    nearest_rank_percentiles,
    null_safe_join,
)
from orderlens.plans.enrichment import pair_with_customers
from orderlens.sources.tables import materialize


def completed_rows(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_completed"))


def _revenue(col: str = "order_amount"):
    return to_double(exact_sum(F.col(col))).alias("revenue")


def revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Completed orders, exact revenue and distinct customers per staged country code."""
    return completed_rows(enriched).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        _revenue(),
        F.count_distinct("customer_id").alias("customers"),
    )


def revenue_by_tier(summary: DataFrame) -> DataFrame:
    """Customers, completed orders, exact revenue and mean revenue per customer, per tier."""
    grouped = summary.groupBy("tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("completed_orders").cast("long").alias("completed_orders"),
        exact_sum(F.col("total_revenue")).alias("_revenue"),
        F.count("total_revenue").alias("_with_revenue"),
    )
    revenue = to_double(F.col("_revenue"))
    return grouped.select(
        "tier", "customers", "completed_orders", revenue.alias("revenue"),
        F.when(F.col("_with_revenue") > 0, revenue / F.col("_with_revenue")).alias("avg_revenue_per_customer"),
    )


def daily_revenue(enriched: DataFrame) -> DataFrame:
    """Completed orders, exact revenue and distinct customers per order date."""
    return completed_rows(enriched).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        _revenue(),
        F.count_distinct("customer_id").alias("customers"),
    )


def monthly_revenue_rollup(enriched: DataFrame) -> DataFrame:
    """Completed orders and revenue per (month, tier), per month, and in total.

    ``level`` 0 is (month, tier), 1 is the month subtotal, 2 the grand total;
    it tells a subtotal from a genuine NULL month or tier.
    """
    rows = completed_rows(enriched).withColumn("month", month_start(F.col("order_date")))
    rolled = rows.rollup("month", "tier").agg(
        F.count(F.lit(1)).alias("completed_orders"),
        _revenue(),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "month", "tier", "completed_orders", "revenue")


def top_customers_by_revenue(summary: DataFrame, k: int = 100) -> DataFrame:
    """Summary rows ranked 1..k by revenue (rank = 1 + rows with more revenue); ties at k kept.

    The k-th largest revenue comes from a bounded top-k; rows at or above it
    are exactly those ranked k or better, and only they are ranked.
    """
    with_revenue = materialize(summary.where(F.col("total_revenue").isNotNull()))
    kth = with_revenue.select("total_revenue").orderBy(F.col("total_revenue").desc()).limit(k) \
        .agg(F.min("total_revenue")).scalar()
    top = with_revenue.where(F.col("total_revenue") >= kth)
    ranks = cumulative_by_value(top, [], "total_revenue", descending=True) \
        .select("total_revenue", (F.col("before") + 1).cast("int").alias("rank"))
    return top.join(ranks, "total_revenue").select(
        "customer_id", "full_name", "tier", "total_revenue", "completed_orders", "rank")


def customer_rank_in_tier(summary: DataFrame) -> DataFrame:
    """Dense revenue rank (highest first) and revenue share within each tier.

    Ranks come from range-partitioned cumulative counts over distinct (tier,
    revenue) values, joined back on both: no step groups all rows of a tier
    together, however few tiers there are.
    """
    with_revenue = materialize(summary.where(F.col("total_revenue").isNotNull()))
    revenue = exact(F.col("total_revenue"))
    per_value = with_revenue.select("tier", "total_revenue").distinct()
    ranks = cumulative_by_value(per_value, ["tier"], "total_revenue", weight=F.lit(1).cast("long"),
                                descending=True).select("tier", "total_revenue",
                                                        F.col("through").cast("int").alias("tier_rank"))
    totals = with_revenue.groupBy("tier").agg(to_double(F.sum(revenue)).alias("_tier_total"))
    joined = null_safe_join(null_safe_join(with_revenue, ranks, ["tier", "total_revenue"]), totals, ["tier"])
    return joined.select(
        "customer_id", "full_name", "tier", "total_revenue", "tier_rank",
        F.when(F.col("_tier_total") != 0, F.col("total_revenue") / F.col("_tier_total")).alias("tier_share"),
    )


def _customer_days(enriched: DataFrame) -> DataFrame:
    """Completed, dated rows grouped to (customer_id, order_date)."""
    return (
        completed_rows(enriched)
        .where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("order_amount")).alias("_day_revenue"))
    )


def order_gaps(enriched: DataFrame) -> DataFrame:
    """Days since the customer's previous completed order date, per (customer, date)."""
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return _customer_days(enriched).select(
        "customer_id", "order_date", "orders",
        F.datediff("order_date", F.lag("order_date").over(w)).cast("int").alias("days_since_previous"),
    )


def running_revenue(enriched: DataFrame) -> DataFrame:
    """Each customer's exact cumulative completed revenue by order date."""
    day = F.coalesce(F.col("_day_revenue"), F.lit(0).cast("decimal(28,6)"))
    w = Window.partitionBy("customer_id").orderBy("order_date") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _customer_days(enriched).select(
        "customer_id", "order_date",
        to_double(day).alias("day_revenue"),
        to_double(F.sum(day).over(w)).alias("cumulative_revenue"),
    )


def _customer_months(enriched: DataFrame) -> DataFrame:
    """Distinct (customer_id, month) of completed, dated rows, with the customer's first month."""
    months = (completed_rows(enriched).where(F.col("order_date").isNotNull())
              .select("customer_id", month_start(F.col("order_date")).alias("month")).distinct())
    return months.withColumn("first_month", F.min("month").over(Window.partitionBy("customer_id")))


def new_vs_returning_customers(enriched: DataFrame) -> DataFrame:
    """Per month: active customers, those in their first month, and returning ones."""
    m = _customer_months(enriched)
    return m.groupBy("month").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count(F.when(F.col("month") == F.col("first_month"), F.lit(1))).alias("new_customers"),
    ).withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))


def cohort_retention(enriched: DataFrame) -> DataFrame:
    """Customers of each first-month cohort active 0, 1, 2, ... months later."""
    m = _customer_months(enriched).withColumnRenamed("first_month", "cohort_month")
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = m.groupBy("cohort_month", months_since.cast("int").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = m.where(F.col("month") == F.col("cohort_month")).groupBy("cohort_month") \
        .agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def cohort_revenue_curve(enriched: DataFrame) -> DataFrame:
    """Revenue of each first-month cohort 0, 1, 2, ... months later, and its running total."""
    zero = F.lit(0).cast("decimal(28,6)")
    # One row per customer and month, so a customer with very many orders is a small group.
    months = completed_rows(enriched).where(F.col("order_date").isNotNull()) \
        .groupBy("customer_id", month_start(F.col("order_date")).alias("month")) \
        .agg(F.coalesce(exact_sum(F.col("order_amount")), zero).alias("_revenue")) \
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    months_since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    curve = months.groupBy("cohort_month", months_since.cast("int").alias("months_since")).agg(F.sum("_revenue").alias("_revenue"))
    so_far = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, 0)
    return curve.select("cohort_month", "months_since", to_double(F.col("_revenue")).alias("revenue"),
                        to_double(F.sum("_revenue").over(so_far)).alias("cumulative_revenue"))


def status_mix_by_month(stg_orders: DataFrame) -> DataFrame:
    """Staged lines per (month, status) and each status's share of the month."""
    counted = (stg_orders.where(F.col("order_date").isNotNull())
               .groupBy(month_start(F.col("order_date")).alias("month"), "status")
               .agg(F.count(F.lit(1)).alias("lines")))
    # One row per (month, status) present: a month has a handful of statuses.
    w = Window.partitionBy("month")
    return counted.withColumn("share", F.col("lines") / F.sum("lines").over(w))


def cancellation_rate_by_tier(stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Share of orders (every status) cancelled or refunded, per customer tier."""
    paired = pair_with_customers(stg_orders, stg_customers)
    return paired.groupBy("tier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("status") == "cancelled", F.lit(1))).alias("cancelled"),
        F.count(F.when(F.col("status") == "refunded", F.lit(1))).alias("refunded"),
    ).withColumn("cancel_rate", (F.col("cancelled") + F.col("refunded")) / F.col("orders"))


def order_value_percentiles(enriched: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of completed amounts per tier."""
    rows = completed_rows(enriched).where(F.col("order_amount").isNotNull())
    pct = nearest_rank_percentiles(rows, ["tier"], "order_amount", [50, 90, 99])
    return pct.select("tier", F.col("amounts").cast("long").alias("amounts"), "p50", "p90", "p99")


def rfm_scores(summary: DataFrame, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary scores 1..5: ``1 + floor(5 * W / N)``.

    W counts rows with a strictly worse value (more days since the last order,
    fewer completed orders, less revenue); equal values score equally.
    """
    base = summary.where(F.col("total_revenue").isNotNull() & F.col("last_order_date").isNotNull()).select(
        "customer_id", "full_name", "tier",
        F.datediff(F.lit(as_of), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("completed_orders").alias("frequency"),
        F.col("total_revenue").alias("monetary"),
    )
    base = materialize(base)
    n = base.agg(F.count(F.lit(1))).scalar()

    def worse(value, descending):
        return cumulative_by_value(base, [], value, descending=descending) \
            .select(value, F.col("before").alias(f"_w_{value}"))

    scored = base.join(worse("recency_days", True), "recency_days")
    scored = scored.join(worse("frequency", False), "frequency")
    scored = scored.join(worse("monetary", False), "monetary")

    def score(value):
        return (F.floor(F.col(f"_w_{value}") * 5 / n) + 1).cast("int")

    return scored.select(
        "customer_id", "full_name", "tier", "recency_days", "frequency", "monetary",
        score("recency_days").alias("r_score"), score("frequency").alias("f_score"),
        score("monetary").alias("m_score"),
    )


def revenue_concentration(summary: DataFrame, fractions=(0.01, 0.1, 0.5)) -> DataFrame:
    """Share of all revenue from the top 1%, 10% and 50% of customers by revenue.

    Customers above the value at each cut count in full; of those that share
    it, as many as are still missing, so ties do not matter.  Three values and
    their sums reach the driver, where one product per cut stays exact.
    """
    with_revenue = materialize(summary.where(F.col("total_revenue").isNotNull()))
    n, total = with_revenue.agg(F.count(F.lit(1)), exact_sum(F.col("total_revenue"))).first()
    sizes = [math.ceil(Decimal(str(f)) * n) for f in fractions]
    at_cut = F.array(*map(F.lit, sizes or [0]))
    cum = cumulative_by_value(with_revenue, [], "total_revenue", descending=True)
    cuts = cum.where(F.exists(at_cut, lambda m: (F.col("before") < m) & (F.col("through") >= m))) \
        .select("total_revenue", "before", "through").distinct().collect()
    above = with_revenue.agg(F.lit(0), *[exact_sum(F.when(F.col("total_revenue") > c.total_revenue, F.col("total_revenue"))) for c in cuts]).first()[1:]
    rows = []
    with localcontext(prec=80):
        for fraction, size in zip(fractions, sizes):
            revenue = next(((over or 0) + Decimal(repr(c.total_revenue)) * (size - c.before)
                            for c, over in zip(cuts, above) if c.before < size <= c.through), Decimal(0))
            rows.append((float(fraction), size, float(revenue), float(revenue) / float(total) if total else None))
    return summary.sparkSession.createDataFrame(rows, "top_fraction DOUBLE, customers BIGINT, revenue DOUBLE, share DOUBLE")


def rolling_7day_revenue(enriched: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last order date: day and trailing 7-day totals.

    The calendar spine has one row per day of the data's date span, so the
    ordered window over it is bounded by the span, not by the order count.
    """
    days = (completed_rows(enriched).where(F.col("order_date").isNotNull())
            .groupBy("order_date").agg(F.count(F.lit(1)).alias("_n"),
                                       exact_sum(F.col("order_amount")).alias("_rev")))
    bounds = days.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = spine.join(days, "order_date", "left").select(
        "order_date",
        F.coalesce("_n", F.lit(0)).cast("long").alias("day_orders"),
        F.coalesce("_rev", F.lit(0).cast("decimal(28,6)")).alias("_rev"),
    )
    w = Window.orderBy("order_date").rowsBetween(-6, Window.currentRow)
    return filled.select(
        "order_date", "day_orders", to_double(F.col("_rev")).alias("day_revenue"),
        F.sum("day_orders").over(w).cast("long").alias("rolling_orders"),
        to_double(F.sum("_rev").over(w)).alias("rolling_revenue"),
    )


def signup_to_first_order(enriched: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Days from a customer's earliest valid signup date to their first completed order."""
    first = (completed_rows(enriched).where(F.col("order_date").isNotNull())
             .groupBy("customer_id").agg(F.min("order_date").alias("first_order_date")))
    signup = (raw_customers.select("customer_id", parse_iso_date(F.col("signup_date")).alias("signup"))
              .where(F.col("signup").isNotNull()).groupBy("customer_id").agg(F.min("signup").alias("signup")))
    return first.join(signup, "customer_id").select(
        "customer_id", "signup", "first_order_date",
        F.datediff("first_order_date", "signup").cast("int").alias("days"))


# Reference SQL (DuckDB) for the analytics, with default parameters.
def _reference_sql() -> dict[str, str]:
    from orderlens.plans.enrichment import ENRICHED_ORDERS_SQL as E
    from orderlens.plans.staging import STAGED_CUSTOMERS_SQL as SC
    from orderlens.plans.staging import STAGED_ORDERS_SQL as S
    from orderlens.plans.summary import CUSTOMER_SUMMARY_SQL as C

    money = "CAST(sum(CAST(order_amount AS DECIMAL(18, 6))) AS DOUBLE)"
    done = f"(SELECT * FROM ({E}) AS e WHERE is_completed)"
    dated = f"(SELECT * FROM {done} AS d WHERE order_date IS NOT NULL)"
    months = f"""(SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
                 FROM {dated} AS x)"""
    cm = f"""(SELECT m.*, min(month) OVER (PARTITION BY customer_id) AS first_month FROM {months} AS m)"""
    return {
        "revenue_by_country": f"""
SELECT country_code, count(*) AS completed_orders, {money} AS revenue,
       count(DISTINCT customer_id) AS customers
FROM {done} AS d GROUP BY country_code""",
        "revenue_by_tier": f"""
SELECT tier, count(*) AS customers, CAST(sum(completed_orders) AS BIGINT) AS completed_orders,
       CAST(sum(CAST(total_revenue AS DECIMAL(28, 6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(total_revenue AS DECIMAL(28, 6))) AS DOUBLE) / nullif(count(total_revenue), 0)
           AS avg_revenue_per_customer
FROM ({C}) AS c GROUP BY tier""",
        "daily_revenue": f"""
SELECT order_date, count(*) AS completed_orders, {money} AS revenue,
       count(DISTINCT customer_id) AS customers
FROM {done} AS d GROUP BY order_date""",
        "monthly_revenue_rollup": f"""
SELECT CAST(CASE grouping(month, tier) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       month, tier, count(*) AS completed_orders, {money} AS revenue
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, tier, order_amount FROM {done} AS d) AS x
GROUP BY ROLLUP (month, tier)""",
        "top_customers_by_revenue": f"""
SELECT * FROM (
  SELECT customer_id, full_name, tier, total_revenue, completed_orders,
         CAST(rank() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS rank
  FROM ({C}) AS c WHERE total_revenue IS NOT NULL) AS r
WHERE rank <= 100""",
        "customer_rank_in_tier": f"""
SELECT customer_id, full_name, tier, total_revenue,
       CAST(dense_rank() OVER (PARTITION BY tier ORDER BY total_revenue DESC) AS INTEGER) AS tier_rank,
       total_revenue / nullif(CAST(sum(CAST(total_revenue AS DECIMAL(28, 6))) OVER (PARTITION BY tier)
                                   AS DOUBLE), 0) AS tier_share
FROM ({C}) AS c WHERE total_revenue IS NOT NULL""",
        "order_gaps": f"""
SELECT customer_id, order_date, orders,
       CAST(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS INTEGER)
           AS days_since_previous
FROM (SELECT customer_id, order_date, count(*) AS orders FROM {dated} AS d GROUP BY ALL) AS g""",
        "running_revenue": f"""
SELECT customer_id, order_date, CAST(day AS DOUBLE) AS day_revenue,
       CAST(sum(day) OVER (PARTITION BY customer_id ORDER BY order_date) AS DOUBLE) AS cumulative_revenue
FROM (SELECT customer_id, order_date,
             coalesce(sum(CAST(order_amount AS DECIMAL(18, 6))), 0) AS day
      FROM {dated} AS d GROUP BY ALL) AS g""",
        "new_vs_returning_customers": f"""
SELECT month, count(*) AS active_customers,
       count(*) FILTER (WHERE month = first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE month = first_month) AS returning_customers
FROM {cm} AS m GROUP BY month""",
        "cohort_retention": f"""
WITH m AS {cm},
a AS (SELECT first_month AS cohort_month,
             CAST((year(month) - year(first_month)) * 12 + month(month) - month(first_month) AS INTEGER)
                 AS months_since,
             count(*) AS active_customers
      FROM m GROUP BY ALL),
s AS (SELECT first_month AS cohort_month, count(*) AS cohort_size FROM m WHERE month = first_month GROUP BY ALL)
SELECT cohort_month, months_since, active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)""",
        "cohort_revenue_curve": f"""
WITH d AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
                  CAST(order_amount AS DECIMAL(18, 6)) AS amount
           FROM ({E}) AS e WHERE is_completed AND order_date IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort_month FROM d GROUP BY ALL),
g AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
             coalesce(sum(amount), 0) AS revenue
      FROM d JOIN c USING (customer_id) GROUP BY ALL)
SELECT cohort_month, months_since, CAST(revenue AS DOUBLE) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS DOUBLE) AS cumulative_revenue
FROM g""",
        "status_mix_by_month": f"""
SELECT month, status, lines, lines / sum(lines) OVER (PARTITION BY month) AS share
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status, count(*) AS lines
      FROM ({S}) AS s WHERE order_date IS NOT NULL GROUP BY ALL) AS g""",
        "cancellation_rate_by_tier": f"""
SELECT tier, count(*) AS orders,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'refunded') AS refunded,
       (count(*) FILTER (WHERE status = 'cancelled') + count(*) FILTER (WHERE status = 'refunded'))
           / count(*) AS cancel_rate
FROM ({S}) AS o JOIN ({SC}) AS c USING (customer_id) GROUP BY tier""",
        "order_value_percentiles": f"""
SELECT tier, max(n) AS amounts,
       min(order_amount) FILTER (WHERE cum * 100 >= n * 50) AS p50,
       min(order_amount) FILTER (WHERE cum * 100 >= n * 90) AS p90,
       min(order_amount) FILTER (WHERE cum * 100 >= n * 99) AS p99
FROM (SELECT tier, order_amount,
             count(*) OVER (PARTITION BY tier ORDER BY order_amount
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             count(*) OVER (PARTITION BY tier) AS n
      FROM {done} AS d WHERE order_amount IS NOT NULL) AS r
GROUP BY tier""",
        "rfm_scores": f"""
WITH b AS (
  SELECT customer_id, full_name, tier,
         CAST(DATE '2026-01-01' - last_order_date AS INTEGER) AS recency_days,
         completed_orders AS frequency, total_revenue AS monetary
  FROM ({C}) AS c WHERE total_revenue IS NOT NULL AND last_order_date IS NOT NULL),
n AS (SELECT count(*) AS n FROM b)
SELECT customer_id, full_name, tier, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary ASC) - 1) / n) AS INTEGER) AS m_score
FROM b, n""",
        "revenue_concentration": f"""
WITH r AS (SELECT CAST(total_revenue AS DECIMAL(28, 6)) AS v,
                  row_number() OVER (ORDER BY total_revenue DESC) AS pos
           FROM ({C}) AS c WHERE total_revenue IS NOT NULL),
     s AS (SELECT count(*) AS n, sum(v) AS t FROM r),
     f AS (SELECT * FROM (VALUES (0.01), (0.1), (0.5)) AS t(top_fraction))
SELECT CAST(f.top_fraction AS DOUBLE) AS top_fraction, CAST(ceil(f.top_fraction * s.n) AS BIGINT) AS customers,
       CAST(coalesce((SELECT sum(v) FROM r WHERE pos <= ceil(f.top_fraction * s.n)), 0) AS DOUBLE) AS revenue,
       CAST(coalesce((SELECT sum(v) FROM r WHERE pos <= ceil(f.top_fraction * s.n)), 0) AS DOUBLE)
           / nullif(CAST(s.t AS DOUBLE), 0) AS share
FROM f, s""",
        "rolling_7day_revenue": f"""
WITH d AS (SELECT order_date, count(*) AS n, sum(CAST(order_amount AS DECIMAL(18, 6))) AS rev
           FROM {dated} AS x GROUP BY order_date),
     spine AS (SELECT CAST(g AS DATE) AS order_date
               FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM d) AS b,
                    generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(g)),
     f AS (SELECT s.order_date, coalesce(d.n, 0) AS n, coalesce(d.rev, 0) AS rev
           FROM spine s LEFT JOIN d USING (order_date))
SELECT order_date, CAST(n AS BIGINT) AS day_orders, CAST(rev AS DOUBLE) AS day_revenue,
       CAST(sum(n) OVER w AS BIGINT) AS rolling_orders, CAST(sum(rev) OVER w AS DOUBLE) AS rolling_revenue
FROM f WINDOW w AS (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""",
        "signup_to_first_order": f"""
WITH f AS (SELECT customer_id, min(order_date) AS first_order_date FROM {dated} AS d GROUP BY customer_id),
     s AS (SELECT customer_id, min(try_cast(signup_date AS DATE)) AS signup FROM raw_customers
           WHERE length(signup_date) = 10 AND regexp_full_match(signup_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND try_cast(signup_date AS DATE) IS NOT NULL
           GROUP BY customer_id)
SELECT customer_id, signup, first_order_date, CAST(first_order_date - signup AS INTEGER) AS days
FROM f JOIN s USING (customer_id)""",
    }


_SQL = _reference_sql()
REVENUE_BY_COUNTRY_SQL = _SQL["revenue_by_country"]
REVENUE_BY_TIER_SQL = _SQL["revenue_by_tier"]
DAILY_REVENUE_SQL = _SQL["daily_revenue"]
MONTHLY_REVENUE_ROLLUP_SQL = _SQL["monthly_revenue_rollup"]
TOP_CUSTOMERS_BY_REVENUE_SQL = _SQL["top_customers_by_revenue"]
CUSTOMER_RANK_IN_TIER_SQL = _SQL["customer_rank_in_tier"]
ORDER_GAPS_SQL = _SQL["order_gaps"]
RUNNING_REVENUE_SQL = _SQL["running_revenue"]
NEW_VS_RETURNING_CUSTOMERS_SQL = _SQL["new_vs_returning_customers"]
COHORT_RETENTION_SQL = _SQL["cohort_retention"]
COHORT_REVENUE_CURVE_SQL = _SQL["cohort_revenue_curve"]
STATUS_MIX_BY_MONTH_SQL = _SQL["status_mix_by_month"]
CANCELLATION_RATE_BY_TIER_SQL = _SQL["cancellation_rate_by_tier"]
ORDER_VALUE_PERCENTILES_SQL = _SQL["order_value_percentiles"]
RFM_SCORES_SQL = _SQL["rfm_scores"]
REVENUE_CONCENTRATION_SQL = _SQL["revenue_concentration"]
ROLLING_7DAY_REVENUE_SQL = _SQL["rolling_7day_revenue"]
SIGNUP_TO_FIRST_ORDER_SQL = _SQL["signup_to_first_order"]
