"""Incremental staging: each landed file is staged once and appended."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.plans.staging import stage_customers, stage_orders
from orderlens.streaming.landing import (
    CUSTOMER_LINE_SCHEMA,
    ORDER_LINE_SCHEMA,
    landed_lines,
    run_available,
)
from orderlens.streaming.sinks import BatchAppendTable

log = logging.getLogger(__name__)

BATCH_LOG_SCHEMA = "batch_id BIGINT, rows_appended BIGINT"


@dataclass
class IngestRun:
    table: DataFrame
    batches: DataFrame


def _ingest(spark, stream, stage, table_root, checkpoint) -> IngestRun:
    table = BatchAppendTable(spark, table_root)
    batch_log = BatchAppendTable(spark, table_root.rstrip("/") + "_batches")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(stage(batch), batch_id)
        # Counted from the batch's stored files (Parquet footers), so a replay reports the same number.
        rows = table.read_batch(batch_id).count()
        log.info("batch %s appended %s rows to %s", batch_id, rows, table_root)
        batch_log.write(batch.sparkSession.createDataFrame([(batch_id, rows)], BATCH_LOG_SCHEMA), batch_id)

    run_available(stream, checkpoint, on_batch)
    return IngestRun(table.read().drop("batch_id"), batch_log.read().drop("batch_id"))


def ingest_orders(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    drop_invalid_amounts: bool = True,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> IngestRun:
    """Stage newly landed order files and append them to the staged orders table.

    ``loaded_at`` is one instant per micro-batch.  Returns the whole table and
    the rows appended per batch.
    """
    stream = landed_lines(spark, landing_dir, ORDER_LINE_SCHEMA, fmt, files_per_batch)
    return _ingest(spark, stream, lambda b: stage_orders(b, drop_invalid_amounts), table_root, checkpoint)


def ingest_customers(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> IngestRun:
    """Stage newly landed customer files and append them to the staged customers table."""
    stream = landed_lines(spark, landing_dir, CUSTOMER_LINE_SCHEMA, fmt, files_per_batch)
    return _ingest(spark, stream, stage_customers, table_root, checkpoint)
