"""Spark settings suited to these jobs, sized from the input volume.

The library never changes a session it is given; a job's launcher can apply
these when it builds the session.
"""

from __future__ import annotations

# Target bytes of shuffle data per reduce task; adaptive execution coalesces
# smaller partitions and splits skewed ones around this size.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def recommended_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for reading about ``input_bytes`` of raw input on ``total_cores`` task slots.

    * Shuffle partitions: enough for ~128 MB each, at least twice the slots.
    * Adaptive execution with skew-join splitting and partition coalescing:
      the customer join and per-customer aggregates meet a very hot key.
    * Broadcast threshold left at a size the planner measures.
    * RocksDB state store for the streaming dedupe and running totals, whose
      state grows with the number of order ids and customers.
    * Checkpoint files removed when their DataFrames are no longer referenced.
    """
    partitions = max(2 * total_cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
