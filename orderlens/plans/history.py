"""Slowly changing history of customer tiers, dated by file arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import null_safe_join
from orderlens.plans.audits import with_arrival


def customer_tier_history(raw_customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per run of consecutive lines with the same tier, per customer.

    Lines are ordered by file arrival, then file id, then tier (NULL first).
    Lines are first reduced to distinct (customer, file, tier), which cannot
    change any run, so a customer with very many repeated lines still makes a
    group bounded by its files and tiers.
    """
    return tier_runs(with_arrival(raw_customers.select("customer_id", "tier", "file_id"), ledger))


def numbered_runs(lines: DataFrame) -> DataFrame:
    """Runs of equal tiers per customer: ``customer_id, _run, tier, valid_from``, runs numbered in order."""
    lines = lines.select("customer_id", "tier", "file_id", "arrived_at").distinct()
    w = Window.partitionBy("customer_id").orderBy(
        "arrived_at", "file_id", F.col("tier").asc_nulls_first())
    prev = F.lag(F.struct("tier")).over(w)
    starts = lines.withColumn("_start", prev.isNull() | ~prev["tier"].eqNullSafe(F.col("tier")))
    runs = starts.withColumn(
        "_run", F.sum(F.col("_start").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.where("_start").select("customer_id", "_run", "tier", F.col("arrived_at").alias("valid_from"))


def tier_runs(lines: DataFrame) -> DataFrame:
    """Runs of equal tiers per customer from ``customer_id, tier, file_id, arrived_at`` lines."""
    per_run = numbered_runs(lines)
    rw = Window.partitionBy("customer_id").orderBy("_run")
    return per_run.select(
        "customer_id", "tier", "valid_from",
        F.lead("valid_from").over(rw).alias("valid_to"),
        F.lead("_run").over(rw).isNull().alias("is_current"),
    )


def tier_changes(raw_customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every change of a known customer's tier: ``customer_id, from_tier, to_tier, changed_at``."""
    lines = raw_customers.where(F.col("customer_id").isNotNull()).select("customer_id", "tier", "file_id")
    before = F.lag(F.struct("tier")).over(Window.partitionBy("customer_id").orderBy("_run"))
    runs = numbered_runs(with_arrival(lines, ledger)).withColumn("_before", before).where(F.col("_before").isNotNull())
    return runs.select("customer_id", F.col("_before.tier").alias("from_tier"), F.col("tier").alias("to_tier"),
                       F.col("valid_from").alias("changed_at"))


# Reference SQL (DuckDB) for the tier history over raw lines.
CUSTOMER_TIER_HISTORY_SQL = """
WITH o AS (
  SELECT c.customer_id, c.tier, c.file_id, f.arrived_at,
         lag(c.tier) OVER w AS prev_tier, row_number() OVER w AS rn
  FROM raw_customers c JOIN ingest_files f USING (file_id)
  WINDOW w AS (PARTITION BY c.customer_id ORDER BY f.arrived_at, c.file_id, c.tier NULLS FIRST)),
s AS (
  SELECT *, (rn = 1 OR prev_tier IS DISTINCT FROM tier) AS start,
         sum(CASE WHEN rn = 1 OR prev_tier IS DISTINCT FROM tier THEN 1 ELSE 0 END)
             OVER (PARTITION BY customer_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
  FROM o)
SELECT customer_id, tier, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY customer_id ORDER BY run) AS valid_to,
       lead(run) OVER (PARTITION BY customer_id ORDER BY run) IS NULL AS is_current
FROM s WHERE start
"""


def extend_tier_history(history: DataFrame, new_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """The history after newly arrived customer lines, closing open versions whose tier changed.

    Only customers with new lines are recomputed: their open version stands in
    as a line at its ``valid_from`` ahead of the new lines, so an unchanged tier
    extends it and a new tier closes it.  Closed versions and other customers'
    rows are kept as they are.  New lines must have arrived after the history.
    """
    arrived = with_arrival(new_lines.select("customer_id", "tier", "file_id"), ledger)
    touched = arrived.select("customer_id").distinct()
    mine = null_safe_join(history, touched, ["customer_id"], "left_semi")
    others = null_safe_join(history, touched, ["customer_id"], "left_anti")
    open_version = mine.where("is_current").select(
        "customer_id", "tier", F.lit(None).cast("long").alias("file_id"), F.col("valid_from").alias("arrived_at"))
    recomputed = tier_runs(open_version.unionByName(arrived))
    return others.unionByName(mine.where(~F.col("is_current"))).unionByName(recomputed)
