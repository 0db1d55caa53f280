"""Scheduled jobs: each reads the raw inputs from a folder and returns its result.

Every function takes ``(spark, source_dir)`` plus keyword parameters with
defaults.  ``source_dir`` holds ``raw_orders``, ``raw_customers`` and
``ingest_files`` as Parquet (see ``orderlens.sources.raw.RawInputs``).  Jobs that
store tables write them under a fresh folder of the session's shared checkpoint
directory and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import dependencies, quality
from orderlens.plans import (
    analytics,
    approximate,
    audits,
    checks,
    customer_master as masters,
    drift,
    enrichment,
    erasure,
    forecast,
    history,
    identity,
    incremental,
    models,
    order_numbers,
    refresh,
    repair,
    restatement,
    staging,
    summary,
    tier_effects,
)
from orderlens.sources.raw import RawInputs
from orderlens.sources.tables import TableStore, materialize, scratch_location


def _raw(spark: SparkSession, source_dir: str) -> RawInputs:
    return RawInputs.in_folder(spark, source_dir)


def _staged(spark, source_dir, drop_invalid_amounts=True):
    return staging.stage_orders(_raw(spark, source_dir).orders(), drop_invalid_amounts)


def _customers(spark, source_dir):
    return staging.stage_customers(_raw(spark, source_dir).customers())


def _enriched(spark, source_dir, drop_invalid_amounts=True):
    return enrichment.enrich_orders(_staged(spark, source_dir, drop_invalid_amounts),
                                    _customers(spark, source_dir))


def _summary(spark, source_dir, drop_invalid_amounts=True):
    return summary.customer_summary(_enriched(spark, source_dir, drop_invalid_amounts))


# -- the four models -------------------------------------------------------

def stage_orders(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Staged orders: typed and normalized raw order lines."""
    return _staged(spark, source_dir, drop_invalid_amounts)


def stage_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged customers: full name built, columns fixed."""
    return _customers(spark, source_dir)


def enrich_orders(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Completed and pending orders with their customer's name and tier."""
    return _enriched(spark, source_dir, drop_invalid_amounts)


def customer_summary(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Per-customer order counts, revenue, average order value and date range."""
    return _summary(spark, source_dir, drop_invalid_amounts)


# -- quality ---------------------------------------------------------------

def quality_suite(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """The nine-check report over staged orders and the customer summary."""
    return checks.suite_report(_staged(spark, source_dir, drop_invalid_amounts),
                               _summary(spark, source_dir, drop_invalid_amounts))


def _suite_violations(spark, source_dir, position, drop_invalid_amounts=True):
    rule = next(r for r in checks.SUITE if r.position == position)
    if rule.table_name == checks.STG_ORDERS:
        table = _staged(spark, source_dir, drop_invalid_amounts).drop("loaded_at")
    else:
        table = _summary(spark, source_dir, drop_invalid_amounts)
    return quality.violations(table, rule)


def check_order_id_not_null(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Staged order rows without an order id."""
    return _suite_violations(spark, source_dir, 1, drop_invalid_amounts)


def check_order_id_unique(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Order ids on more than one staged row, with their counts."""
    return _suite_violations(spark, source_dir, 2, drop_invalid_amounts)


def check_order_customer_not_null(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Staged order rows without a customer id."""
    return _suite_violations(spark, source_dir, 3, drop_invalid_amounts)


def check_order_status_allowed(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Staged order rows with a status outside the four known ones; NULL passes."""
    return _suite_violations(spark, source_dir, 4, drop_invalid_amounts)


def check_order_amount_not_null(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Staged order rows whose amount is missing or did not parse."""
    return _suite_violations(spark, source_dir, 5, drop_invalid_amounts)


def check_summary_key_not_null(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Summary rows without a customer id."""
    return _suite_violations(spark, source_dir, 6, drop_invalid_amounts)


def check_summary_key_unique(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Customer ids on more than one summary row, with their counts."""
    return _suite_violations(spark, source_dir, 7, drop_invalid_amounts)


def check_revenue_not_null(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Summary rows without revenue."""
    return _suite_violations(spark, source_dir, 8, drop_invalid_amounts)


def check_revenue_positive(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Summary rows whose revenue is zero or negative; NULL passes."""
    return _suite_violations(spark, source_dir, 9, drop_invalid_amounts)


def check_order_amount_positive(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Staged order rows whose amount is zero or negative; NULL passes."""
    table = _staged(spark, source_dir, drop_invalid_amounts).drop("loaded_at")
    return quality.violations(table, checks.AMOUNT_POSITIVE)


def check_order_date_parsed(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True):
    """Staged order rows whose date is missing or did not parse, with the raw text."""
    raw = _raw(spark, source_dir).orders().withColumn("raw_order_date", F.col("order_date"))
    typed = staging.typed_orders(raw, extra=("raw_order_date",))
    if drop_invalid_amounts:
        typed = typed.where(staging.valid_amount(F.col("order_amount")))
    return typed.where(F.col("order_date").isNull())


def violation_samples(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Up to five violating rows of each failing check, as JSON text."""
    # Nine samples read these two tables, so both are stored first.
    stg = materialize(_staged(spark, source_dir, drop_invalid_amounts))
    enriched = enrichment.enrich_orders(stg, _customers(spark, source_dir))
    return checks.suite_samples(spark, stg, materialize(summary.customer_summary(enriched)))


# -- full refresh ----------------------------------------------------------

def _refresh(spark, source_dir, drop_invalid_amounts):
    store = TableStore(spark, scratch_location(spark, "full-refresh"))
    return refresh.full_refresh(_raw(spark, source_dir), store,
                                drop_invalid_amounts=drop_invalid_amounts, raise_on_failure=False)


def full_refresh(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Rebuild the four tables, run the gate (reporting, not raising), return the stored summary."""
    return _refresh(spark, source_dir, drop_invalid_amounts).summary


def rows_written_report(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Rows stored in each of the four tables by a full refresh."""
    result = _refresh(spark, source_dir, drop_invalid_amounts)
    return refresh.rows_written_frame(spark, result)


def incremental_refresh(spark: SparkSession, source_dir: str, days: int = 180) -> DataFrame:
    """Bring the four tables up to date in two runs, the second for the files of the last ``days``; return the stored summary."""
    raw, store = _raw(spark, source_dir), TableStore(spark, scratch_location(spark, "incremental"))
    last = raw.ledger().agg(F.max("arrived_at")).first()[0]
    if last is not None:
        incremental.IncrementalRefresh(raw, store, until=last - dt.timedelta(days=days)).run(raise_on_failure=False)
    return incremental.IncrementalRefresh(raw, store).run(raise_on_failure=False).summary


def erase_customers(spark: SparkSession, source_dir: str,
                    customer_ids: tuple[str, ...] = ("C0000000001", "C0000000007")) -> DataFrame:
    """Erase customers from the raw lines and the tables of a full refresh; return what was removed per table."""
    raw, store = _raw(spark, source_dir), TableStore(spark, scratch_location(spark, "erasure"))
    refresh.full_refresh(raw, store, raise_on_failure=False)
    return erasure.erase_customers(raw, store, customer_ids)


def repair_quarantined_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read quarantined order lines again, stage those that can be recovered, and return all of them."""
    return repair.repair_quarantine(_raw(spark, source_dir).orders(), TableStore(spark, scratch_location(spark, "repair")))


# -- audits ----------------------------------------------------------------

def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids and customer ids on more than one raw line."""
    raw = _raw(spark, source_dir)
    return audits.duplicate_keys(raw.orders(), raw.customers())


def quarantine_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order line, accepted or quarantined with its reasons."""
    return audits.quarantine_orders(_raw(spark, source_dir).orders())


def unparseable_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw date and amount texts that fail to parse, with counts."""
    return audits.unparseable_values(_raw(spark, source_dir).orders())


def orphan_orders(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Completed and pending staged orders whose customer id matches no customer."""
    raw = _raw(spark, source_dir)
    return audits.orphan_orders(staging.stage_orders(raw.orders(), drop_invalid_amounts), raw.customers())


def conflicting_customer_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids whose raw lines disagree."""
    return audits.conflicting_customer_records(_raw(spark, source_dir).customers())


def latest_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current record per customer, from the latest-arrived file."""
    raw = _raw(spark, source_dir)
    return audits.latest_customers(raw.customers(), raw.ledger())


def latest_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current version per order id, from the latest-arrived file."""
    raw = _raw(spark, source_dir)
    return audits.latest_orders(raw.orders(), raw.ledger())


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines delivered more than once, identical in every column."""
    return audits.exact_duplicate_rows(_raw(spark, source_dir).orders())


def status_normalization_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw status text and what staging makes of it."""
    return audits.status_normalization_audit(_raw(spark, source_dir).orders())


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs, distinct values and lengths per raw text column."""
    raw = _raw(spark, source_dir)
    return audits.column_profile(raw.orders(), raw.customers())


def customer_key_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order customer ids that match a customer only after trimming and case folding."""
    raw = _raw(spark, source_dir)
    return audits.customer_key_variants(raw.orders(), raw.customers())


def late_arriving_orders(spark: SparkSession, source_dir: str, max_days: int = 7) -> DataFrame:
    """Order lines whose file landed more than ``max_days`` after the order date."""
    raw = _raw(spark, source_dir)
    return audits.late_arriving_orders(raw.orders(), raw.ledger(), max_days)


def file_ingest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed orders file: lines and defect counts."""
    raw = _raw(spark, source_dir)
    return audits.file_ingest_report(raw.orders(), raw.ledger())


def layer_reconciliation(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Rows, completed rows and revenue at each layer."""
    raw = _raw(spark, source_dir)
    # Each layer is stored for the ones after it.
    stg = materialize(staging.stage_orders(raw.orders(), drop_invalid_amounts).drop("loaded_at"))
    enriched = materialize(enrichment.enrich_orders(stg, staging.stage_customers(raw.customers())))
    return audits.layer_reconciliation(raw.orders(), stg, enriched, summary.customer_summary(enriched))


def check_staged_customer_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids on more than one staged customer line."""
    return audits.check_staged_customer_unique(_customers(spark, source_dir))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with no order line under their exact id."""
    raw = _raw(spark, source_dir)
    return audits.customers_without_orders(raw.orders(), raw.customers())


# -- analytics -------------------------------------------------------------

def revenue_by_country(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Completed orders, revenue and customers per country code."""
    return analytics.revenue_by_country(_enriched(spark, source_dir, drop_invalid_amounts))


def revenue_by_tier(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Customers, completed orders and revenue per tier, from the summary."""
    return analytics.revenue_by_tier(_summary(spark, source_dir, drop_invalid_amounts))


def daily_revenue(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Completed orders, revenue and customers per order date."""
    return analytics.daily_revenue(_enriched(spark, source_dir, drop_invalid_amounts))


def monthly_revenue_rollup(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Completed orders and revenue per month and tier, with subtotals and a total."""
    return analytics.monthly_revenue_rollup(_enriched(spark, source_dir, drop_invalid_amounts))


def top_customers_by_revenue(spark: SparkSession, source_dir: str, k: int = 100,
                             drop_invalid_amounts: bool = True) -> DataFrame:
    """The top-k customers by revenue, ties at the cut kept."""
    return analytics.top_customers_by_revenue(_summary(spark, source_dir, drop_invalid_amounts), k)


def customer_rank_in_tier(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Each customer's dense revenue rank and share within their tier."""
    return analytics.customer_rank_in_tier(_summary(spark, source_dir, drop_invalid_amounts))


def order_gaps(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Days between a customer's consecutive completed order dates."""
    return analytics.order_gaps(_enriched(spark, source_dir, drop_invalid_amounts))


def running_revenue(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Each customer's cumulative completed revenue by date."""
    return analytics.running_revenue(_enriched(spark, source_dir, drop_invalid_amounts))


def new_vs_returning_customers(spark: SparkSession, source_dir: str,
                               drop_invalid_amounts: bool = True) -> DataFrame:
    """Active customers per month, split into new and returning."""
    return analytics.new_vs_returning_customers(_enriched(spark, source_dir, drop_invalid_amounts))


def cohort_retention(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """First-month cohorts and how many stay active in later months."""
    return analytics.cohort_retention(_enriched(spark, source_dir, drop_invalid_amounts))


def cohort_revenue_curve(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Revenue of first-month cohorts by months since, with running totals."""
    return analytics.cohort_revenue_curve(_enriched(spark, source_dir, drop_invalid_amounts))


def status_mix_by_month(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Staged lines per month and status, with shares."""
    return analytics.status_mix_by_month(_staged(spark, source_dir, drop_invalid_amounts))


def cancellation_rate_by_tier(spark: SparkSession, source_dir: str,
                              drop_invalid_amounts: bool = True) -> DataFrame:
    """Share of orders cancelled or refunded per tier."""
    return analytics.cancellation_rate_by_tier(_staged(spark, source_dir, drop_invalid_amounts),
                                               _customers(spark, source_dir))


def order_value_percentiles(spark: SparkSession, source_dir: str,
                            drop_invalid_amounts: bool = True) -> DataFrame:
    """Exact median, p90 and p99 of completed amounts per tier."""
    return analytics.order_value_percentiles(_enriched(spark, source_dir, drop_invalid_amounts))


def rfm_scores(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Recency, frequency and monetary scores for every summarized customer."""
    return analytics.rfm_scores(_summary(spark, source_dir, drop_invalid_amounts))


def revenue_concentration(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Share of revenue from the top 1%, 10% and 50% of customers."""
    return analytics.revenue_concentration(_summary(spark, source_dir, drop_invalid_amounts))


def rolling_7day_revenue(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Daily completed revenue with a trailing seven-day total."""
    return analytics.rolling_7day_revenue(_enriched(spark, source_dir, drop_invalid_amounts))


def signup_to_first_order(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Days from signup to first completed order."""
    return analytics.signup_to_first_order(_enriched(spark, source_dir, drop_invalid_amounts),
                                           _raw(spark, source_dir).customers())


# -- approximate aggregates and samples ---------------------------------------

def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str,
                                       drop_invalid_amounts: bool = True) -> DataFrame:
    """Estimated distinct ordering customers per month."""
    return approximate.approx_distinct_customers_by_month(_staged(spark, source_dir, drop_invalid_amounts))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str,
                                 drop_invalid_amounts: bool = True) -> DataFrame:
    """Approximate median, p90 and p99 of completed amounts per tier."""
    return approximate.approx_order_value_quantiles(_enriched(spark, source_dir, drop_invalid_amounts))


def approx_top_customers(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Customers with at least 1% of all completed lines, with estimated counts."""
    return approximate.approx_top_customers(_staged(spark, source_dir, drop_invalid_amounts))


def sample_orders_by_tier(spark: SparkSession, source_dir: str, seed: int = 42,
                          drop_invalid_amounts: bool = True) -> DataFrame:
    """Stratified random sample of enriched orders by tier."""
    return approximate.sample_orders_by_tier(_enriched(spark, source_dir, drop_invalid_amounts), seed)


def approx_distinct_order_ids_by_arrival_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and estimated distinct order ids per month of file arrival."""
    raw = _raw(spark, source_dir)
    return approximate.approx_distinct_order_ids_by_arrival_month(raw.orders(), raw.ledger())


# -- identity and history ----------------------------------------------------

def customer_identity_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids grouped into entities through shared email addresses."""
    return identity.customer_identity_links(_raw(spark, source_dir).customers())


def duplicate_customers(spark: SparkSession, source_dir: str, max_edits: int = 2) -> DataFrame:
    """Pairs of customer ids that look like one person by name and signup day."""
    raw = _raw(spark, source_dir)
    return identity.duplicate_customers(raw.customers(), raw.ledger(), max_edits)


def customer_tier_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier history per customer with validity intervals from file arrivals."""
    raw = _raw(spark, source_dir)
    return history.customer_tier_history(raw.customers(), raw.ledger())


# -- models ---------------------------------------------------------------------

def customer_segments(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Behaviour segments of summarized customers."""
    return models.customer_segments(_summary(spark, source_dir, drop_invalid_amounts))


def repeat_purchase_model(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Per customer, the chance of another completed order within 90 days of the cutoff."""
    return models.repeat_purchase_model(_enriched(spark, source_dir, drop_invalid_amounts)).predictions


def tier_prediction(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Predicted tiers for customers without a valid one."""
    return models.tier_prediction(_staged(spark, source_dir, drop_invalid_amounts),
                                  _customers(spark, source_dir)).predictions


def demand_forecast(spark: SparkSession, source_dir: str, days: int = 28) -> DataFrame:
    """Expected completed orders per country and day for the coming weeks."""
    raw = _raw(spark, source_dir)
    return forecast.demand_forecast(raw.orders(), raw.ledger(), days)


def amount_anomaly_model(spark: SparkSession, source_dir: str, drop_invalid_amounts: bool = True) -> DataFrame:
    """Order amounts scored against normal amounts for the customer and country."""
    return models.amount_anomaly_model(_staged(spark, source_dir, drop_invalid_amounts))


def quarantine_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines per quarantine reason."""
    return audits.quarantine_reason_counts(audits.quarantine_orders(_raw(spark, source_dir).orders()))


def order_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of status changes between an order's consecutive versions."""
    raw = _raw(spark, source_dir)
    return audits.order_status_transitions(raw.orders(), raw.ledger())


def refund_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from an order's first completed version to its first later refund or cancellation."""
    raw = _raw(spark, source_dir)
    return audits.refund_lag(raw.orders(), raw.ledger())


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed revenue per month as first reported and as known now."""
    raw = _raw(spark, source_dir)
    return restatement.revenue_restatement(raw.orders(), raw.ledger())


def tier_change_effect(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Completed orders and revenue before and after customers change tier."""
    raw = _raw(spark, source_dir)
    return tier_effects.tier_change_effect(raw.orders(), raw.customers(), raw.ledger(), days)


def reused_order_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that share their number with another customer's order, stored with the revenue they hide."""
    raw, store = _raw(spark, source_dir), TableStore(spark, scratch_location(spark, "order-numbers"))
    return order_numbers.report_reused_numbers(raw.orders(), raw.ledger(), store)


def column_dependencies(spark: SparkSession, source_dir: str, max_error: float = 0.01) -> DataFrame:
    """Which columns of the raw order and customer lines determine others."""
    raw = _raw(spark, source_dir)
    found = [dependencies.column_dependencies(table, max_error).select(F.lit(name).alias("table_name"), "*")
             for name, table in (("raw_orders", raw.orders()), ("raw_customers", raw.customers()))]
    return found[0].union(found[1])


def file_amount_drift(spark: SparkSession, source_dir: str, baseline_files: int = 20, max_distance: float = 0.2) -> DataFrame:
    """Each landed orders file's amounts against those of the files before it, with an alert on a shift."""
    raw, store = _raw(spark, source_dir), TableStore(spark, scratch_location(spark, "drift"))
    return drift.watch_amounts(raw.orders(), raw.ledger(), store, baseline_files, max_distance)


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per real person, stored beside the table that gives each customer id its master id."""
    raw, store = _raw(spark, source_dir), TableStore(spark, scratch_location(spark, "customer-master"))
    return masters.write_customer_master(raw.orders(), raw.customers(), raw.ledger(), store)
