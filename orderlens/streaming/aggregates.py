"""Streaming aggregates over landed order files.

* ``daily_revenue``: per-batch partial totals per order day, added into the
  stored day totals; lateness is judged per line from its file's arrival.
* ``first_seen_orders``: the first line per order id.  The stored lines are
  the record of ids seen, so a restart never admits a second line.
* ``customer_totals``: per-batch totals per customer, added into the stored
  ones; only customers with new lines are written.
* ``file_quality``: per-file violation counts with a running total in arrival
  order, alerting on files with violations.
* ``arrivals_by_hour``: files and lines per arrival hour, added per batch.
"""

from __future__ import annotations

import logging
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from orderlens.functions import exact, to_double
from orderlens.functions.money import MONEY_SCALE
from orderlens.functions.time import day_end_micros, utc_hour
from orderlens.plans.staging import (
    ALLOWED_STATUSES,
    ENRICHED_STATUSES,
    stage_orders,
    typed_orders,
    valid_amount,
)
from orderlens.sources.tables import materialize
from orderlens.streaming.landing import (
    ORDER_LINE_SCHEMA,
    landed_lines,
    run_available,
    with_arrival,
)
from orderlens.streaming.sinks import BatchAppendTable, KeyedTable, add_counts

log = logging.getLogger(__name__)

_MICROS_PER_DAY = 86_400_000_000
# One digit less than sums have, so that adding two of them keeps every decimal.
_MONEY = DecimalType(37, MONEY_SCALE)


# -- daily revenue with a lateness bound ---------------------------------------

DAILY_STATE_SCHEMA = StructType([
    StructField("order_date", DateType()), StructField("completed_orders", LongType()),
    StructField("revenue", _MONEY), StructField("late_dropped", LongType()),
])


def daily_partials(lines_with_arrival: DataFrame, allowed_lateness_days: int = 3,
                   drop_invalid_amounts: bool = True) -> DataFrame:
    """Per order day in one batch: on-time completed lines, their exact revenue, and late lines."""
    staged = typed_orders(lines_with_arrival, extra=("arrived_at",))
    if drop_invalid_amounts:
        staged = staged.where(valid_amount(F.col("order_amount")))
    done = staged.where((F.col("status") == "completed") & F.col("order_date").isNotNull())
    deadline = day_end_micros(F.col("order_date")) + F.lit(allowed_lateness_days * _MICROS_PER_DAY)
    late = F.unix_micros("arrived_at") > deadline
    return done.groupBy("order_date").agg(
        F.count(F.when(~late, F.lit(1))).alias("completed_orders"),
        F.sum(F.when(~late, exact(F.col("order_amount")))).cast(_MONEY).alias("revenue"),
        F.count(F.when(late, F.lit(1))).alias("late_dropped"),
    )


def daily_revenue(spark: SparkSession, landing_dir: str, ledger: DataFrame, table_root: str, checkpoint: str,
                  allowed_lateness_days: int = 3, drop_invalid_amounts: bool = True,
                  files_per_batch: int | None = None) -> DataFrame:
    """Completed revenue per order day, lines arriving too late after the day counted apart."""
    table = KeyedTable(spark, table_root, DAILY_STATE_SCHEMA, "order_date")
    stream = landed_lines(spark, landing_dir, ORDER_LINE_SCHEMA, files_per_batch=files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partial = materialize(daily_partials(with_arrival(batch, ledger), allowed_lateness_days, drop_invalid_amounts))
        # Days without new lines are neither read into the sums nor written again.
        table.write(add_counts(table.read(before=batch_id, keys=partial), partial, ["order_date"],
                               ["completed_orders", "revenue", "late_dropped"]), batch_id)

    run_available(stream, checkpoint, on_batch)
    return table.read().select("order_date", "completed_orders", to_double(F.col("revenue")).alias("revenue"),
                               "late_dropped")


# -- first-seen line per order id ---------------------------------------------

_LINE_FIELDS = ("status", "amount_usd", "customer_id", "order_date", "country_code")
FIRST_SEEN_SCHEMA = (
    "order_id STRING, customer_id STRING, order_date DATE, status STRING, order_amount DOUBLE, "
    "country_code STRING, file_id BIGINT"
)


def first_seen_orders(spark: SparkSession, landing_dir: str, ledger: DataFrame, table_root: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """The first line to arrive for each order id, staged but never dropped for its amount.

    A batch appends the least line, by (arrival, file id, line text), of each id
    that no earlier batch stored.  No id is lost when files are taken out of
    arrival order.  A batch that is run again compares with the batches before
    it only, so no second line is ever admitted.
    """
    table = BatchAppendTable(spark, table_root, FIRST_SEEN_SCHEMA)
    stream = landed_lines(spark, landing_dir, ORDER_LINE_SCHEMA, files_per_batch=files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = with_arrival(batch.where(F.col("order_id").isNotNull()), ledger).groupBy("order_id").agg(
            F.min(F.struct("arrived_at", "file_id", *_LINE_FIELDS)).alias("first"))
        new = firsts.join(table.read(before=batch_id).select("order_id"), "order_id", "left_anti")
        table.write(typed_orders(new.select("order_id", "first.*").drop("arrived_at")), batch_id)

    run_available(stream, checkpoint, on_batch)
    return table.read().drop("batch_id")


# -- running totals per customer -----------------------------------------------

CUSTOMER_TOTALS_SCHEMA = StructType([
    StructField("customer_id", StringType()), StructField("completed_orders", LongType()),
    StructField("revenue", _MONEY), StructField("last_order_date", DateType()),
])


def customer_totals(spark: SparkSession, landing_dir: str, table_root: str, checkpoint: str,
                    drop_invalid_amounts: bool = True, files_per_batch: int | None = None) -> DataFrame:
    """Completed lines, exact revenue and last order date per customer id, kept current."""
    table = KeyedTable(spark, table_root, CUSTOMER_TOTALS_SCHEMA, "customer_id")
    stream = landed_lines(spark, landing_dir, ORDER_LINE_SCHEMA, files_per_batch=files_per_batch)
    completed = F.col("status") == "completed"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partial = materialize(stage_orders(batch, drop_invalid_amounts).groupBy("customer_id").agg(
            F.count(F.when(completed, F.lit(1))).alias("completed_orders"),
            F.sum(F.when(completed, exact(F.col("order_amount")))).cast(_MONEY).alias("revenue"),
            F.max(F.when(F.col("status").isin(*ENRICHED_STATUSES), F.col("order_date"))).alias("last_order_date"),
        ))
        totals = table.read(before=batch_id, keys=partial).unionByName(partial).groupBy("customer_id").agg(
            F.sum("completed_orders").alias("completed_orders"), F.sum("revenue").cast(_MONEY).alias("revenue"),
            F.max("last_order_date").alias("last_order_date"))
        table.write(totals, batch_id)

    run_available(stream, checkpoint, on_batch)
    # Customers with pending lines only are stored for the date those may give later.
    return table.read().where(F.col("completed_orders") > 0).select("customer_id", "completed_orders", to_double(F.col("revenue")).alias("revenue"),
                               "last_order_date")


# -- per-file quality counts -----------------------------------------------------

FILE_QUALITY_SCHEMA = (
    "file_id BIGINT, arrived_at TIMESTAMP, lines BIGINT, null_order_id BIGINT, null_customer_id BIGINT, "
    "unknown_status BIGINT, null_amount BIGINT, cumulative_violations BIGINT"
)


def _log_alerts(rows) -> None:
    for r in rows:
        log.warning("file %s has %s violation(s)", r["file_id"], r["violations"])


def file_quality(spark: SparkSession, landing_dir: str, ledger: DataFrame, table_root: str, checkpoint: str,
                 files_per_batch: int | None = None, on_alert: Callable = _log_alerts) -> DataFrame:
    """Row-level violations per landed file, with a running total in arrival order."""
    table = BatchAppendTable(spark, table_root, FILE_QUALITY_SCHEMA)
    stream = landed_lines(spark, landing_dir, ORDER_LINE_SCHEMA, files_per_batch=files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        typed = with_arrival(typed_orders(batch), ledger)
        per_file = typed.groupBy("file_id", "arrived_at").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("order_id").isNull(), F.lit(1))).alias("null_order_id"),
            F.count(F.when(F.col("customer_id").isNull(), F.lit(1))).alias("null_customer_id"),
            F.count(F.when(F.col("status").isNotNull() & ~F.col("status").isin(*ALLOWED_STATUSES),
                           F.lit(1))).alias("unknown_status"),
            F.count(F.when(F.col("order_amount").isNull(), F.lit(1))).alias("null_amount"),
        ).withColumn("violations", F.col("null_order_id") + F.col("null_customer_id")
                     + F.col("unknown_status") + F.col("null_amount"))
        # Running totals never decrease, so the largest earlier one is the total so far.
        earlier = table.read(before=batch_id).agg(
            F.coalesce(F.max("cumulative_violations"), F.lit(0)).cast("long")).first()[0]
        # One short row per file of the batch, which the file source lists as well.
        w = Window.orderBy("arrived_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
        out = per_file.withColumn("cumulative_violations", F.sum("violations").over(w) + F.lit(earlier)).cache()
        alerts = out.where(F.col("violations") > 0).select("file_id", "violations").collect()
        if alerts:
            on_alert(alerts)
        table.write(out.drop("violations"), batch_id)
        out.unpersist()

    run_available(stream, checkpoint, on_batch)
    return table.read().select(*[c.split()[0] for c in FILE_QUALITY_SCHEMA.split(", ")])


# -- arrivals per hour --------------------------------------------------------------

ARRIVALS_SCHEMA = StructType([
    StructField("arrival_hour", TimestampType()), StructField("files", LongType()), StructField("lines", LongType()),
])


def arrivals_by_hour(spark: SparkSession, landing_dir: str, ledger: DataFrame, table_root: str, checkpoint: str,
                     files_per_batch: int | None = None) -> DataFrame:
    """Order files and lines landed per UTC hour of arrival.

    A file lands in exactly one batch, so per-batch distinct file counts add up exactly.
    """
    table = KeyedTable(spark, table_root, ARRIVALS_SCHEMA, "arrival_hour")
    stream = landed_lines(spark, landing_dir, ORDER_LINE_SCHEMA, files_per_batch=files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        lines = with_arrival(batch.select("file_id"), ledger)
        partial = materialize(lines.groupBy(utc_hour(F.col("arrived_at")).alias("arrival_hour")).agg(
            F.count_distinct("file_id").alias("files"), F.count(F.lit(1)).alias("lines")))
        table.write(add_counts(table.read(before=batch_id, keys=partial), partial, ["arrival_hour"], ["files", "lines"]),
                    batch_id)

    run_available(stream, checkpoint, on_batch)
    return table.read()
