"""Tier history kept current as customer files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from orderlens.plans.history import extend_tier_history
from orderlens.streaming.landing import CUSTOMER_LINE_SCHEMA, landed_lines, run_available
from orderlens.streaming.sinks import KeyedTable

TIER_HISTORY_SCHEMA = StructType([
    StructField("customer_id", StringType()), StructField("tier", StringType()),
    StructField("valid_from", TimestampType()), StructField("valid_to", TimestampType()),
    StructField("is_current", BooleanType()),
])


def tier_history(spark: SparkSession, landing_dir: str, ledger: DataFrame, table_root: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Extend the stored tier history with each batch of landed customer files."""
    table = KeyedTable(spark, table_root, TIER_HISTORY_SCHEMA, "customer_id")
    stream = landed_lines(spark, landing_dir, CUSTOMER_LINE_SCHEMA, files_per_batch=files_per_batch)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        known = table.read(before=batch_id, keys=batch.select("customer_id").distinct())
        table.write(extend_tier_history(known, batch, ledger), batch_id)

    run_available(stream, checkpoint, on_batch)
    return table.read()
