"""How later files restate what was first reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import exact_sum, to_double
from orderlens.functions.time import month_start
from orderlens.operators.dedupe import latest_per_key
from orderlens.plans.audits import with_arrival
from orderlens.plans.staging import typed_orders, typed_orders_sql, valid_amount

_MICROS_PER_HOUR = 3_600_000_000


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def revenue_restatement(raw_orders: DataFrame, ledger: DataFrame, report_hour: int = 6) -> DataFrame:
    """Completed revenue per month as first reported and as known now.

    A month is reported at ``report_hour`` UTC on the first day of the next one,
    from the latest version of every order that had arrived by then.

    All reports fall on the same hour of a month, so versions that arrive
    between two reports are reduced to the latest one first.  What remains of an
    order is at most one version per month, and a version was the known one from
    the report after its arrival until the report after the next version's.
    """
    arrived = with_arrival(raw_orders.where(F.col("order_id").isNotNull()), ledger)
    shifted = F.unix_micros("arrived_at") - F.lit(report_hour * _MICROS_PER_HOUR + 1)
    first_report = _month_number(F.date_from_unix_date(F.floor(shifted / F.lit(24 * _MICROS_PER_HOUR)).cast("int"))) + 1
    versions = latest_per_key(
        arrived.withColumn("known_from", first_report), ("order_id", "known_from"),
        order=("arrived_at", "file_id", "status", "amount_usd", "customer_id", "order_date", "country_code"),
        payload=("order_date", "status", "amount_usd"),
    )
    order = Window.partitionBy("order_id").orderBy("known_from")
    typed = typed_orders(versions.withColumns({
        "replaced_from": F.lead("known_from").over(order), "first_known": F.first("known_from").over(order),
    }), extra=("known_from", "replaced_from", "first_known"))
    report = _month_number(F.col("order_date")) + 1
    is_current = F.col("replaced_from").isNull()
    was_reported = (F.col("known_from") <= report) & (is_current | (F.col("replaced_from") > report))
    counted = typed.where((F.col("status") == "completed") & F.col("order_date").isNotNull() & valid_amount(F.col("order_amount"))) \
        .where(is_current | was_reported)

    def revenue(fits: Column) -> Column:
        return to_double(F.coalesce(exact_sum(F.when(fits, F.col("order_amount"))), F.lit(0)))

    return counted.groupBy(month_start(F.col("order_date")).alias("month")).agg(
        F.count_if(was_reported).alias("reported_orders"), revenue(was_reported).alias("reported_revenue"),
        F.count_if(is_current).alias("current_orders"), revenue(is_current).alias("current_revenue"),
        revenue(is_current & (F.col("first_known") > report)).alias("late_revenue"),
    )


# Reference SQL (DuckDB): every month's report is taken from the versions known by then.
REVENUE_RESTATEMENT_SQL = f"""
WITH lines AS (
  SELECT t.*, f.arrived_at AT TIME ZONE 'UTC' AS arrived
  FROM ({typed_orders_sql(", status AS raw_status, amount_usd, order_date AS raw_date")}) AS t JOIN ingest_files AS f USING (file_id)
  WHERE order_id IS NOT NULL),
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS month FROM lines WHERE order_date IS NOT NULL),
views AS (
  SELECT month, (month + INTERVAL 1 MONTH) + INTERVAL 6 HOUR AS known_at, TRUE AS reported FROM months
  UNION ALL SELECT month, TIMESTAMP '9999-01-01', FALSE FROM months),
owners AS (SELECT DISTINCT order_id, date_trunc('month', order_date)::DATE AS month FROM lines WHERE order_date IS NOT NULL),
versions AS (
  SELECT v.month AS view_month, v.reported, v.known_at, l.*,
         min(arrived) OVER (PARTITION BY l.order_id) AS first_arrival,
         row_number() OVER (PARTITION BY v.month, v.reported, l.order_id
           ORDER BY arrived DESC, file_id DESC, raw_status DESC NULLS LAST, amount_usd DESC NULLS LAST,
                    customer_id DESC NULLS LAST, raw_date DESC NULLS LAST, country_code DESC NULLS LAST) AS place
  FROM views AS v JOIN owners AS o USING (month) JOIN lines AS l ON l.order_id = o.order_id AND l.arrived <= v.known_at),
counted AS (
  SELECT *, first_arrival > (view_month + INTERVAL 1 MONTH) + INTERVAL 6 HOUR AS late FROM versions
  WHERE place = 1 AND status = 'completed' AND date_trunc('month', order_date)::DATE = view_month AND order_amount <> 0)
SELECT view_month AS month,
       count(*) FILTER (WHERE reported) AS reported_orders,
       coalesce(sum(order_amount::DECIMAL(38, 10)) FILTER (WHERE reported), 0)::DOUBLE AS reported_revenue,
       count(*) FILTER (WHERE NOT reported) AS current_orders,
       coalesce(sum(order_amount::DECIMAL(38, 10)) FILTER (WHERE NOT reported), 0)::DOUBLE AS current_revenue,
       coalesce(sum(order_amount::DECIMAL(38, 10)) FILTER (WHERE NOT reported AND late), 0)::DOUBLE AS late_revenue
FROM counted GROUP BY view_month
"""
