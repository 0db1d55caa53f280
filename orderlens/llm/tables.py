"""Stored intermediate tables and running totals over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize, scratch_location


def stored_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet under the session's shared checkpoint folder and read back.

    The files carry exact sizes, so Spark broadcasts the table in a later join
    when, and only when, it is under the broadcast threshold.
    """
    path = scratch_location(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, order: Sequence[Column], values: dict[str, str]) -> DataFrame:
    """Add, per row, the sums of numeric columns over all earlier rows of the whole table.

    ``values`` maps new column names to the columns they add up; NULL adds
    nothing.  Rows are spread over ranges of ``order``, summed within each
    range, and shifted by the totals of the ranges before, one row per range,
    so no task sees more than its range.  Rows equal in ``order`` follow each
    other in any order.  The result is stored once and safe to branch.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(
        *[F.sum(source).alias(f"_sum_{name}") for name, source in values.items()]
    ).select("_range", *[
        F.coalesce(F.sum(f"_sum_{name}").over(earlier_ranges), F.lit(0)).alias(f"_offset_{name}") for name in values
    ])
    local = ranged.withColumns({
        name: F.coalesce(F.sum(source).over(before), F.lit(0)) for name, source in values.items()
    })
    # One row per range: as many as there are shuffle partitions.
    joined = local.join(F.broadcast(offsets), "_range")
    return materialize(joined.withColumns({
        name: F.col(name) + F.col(f"_offset_{name}") for name in values
    }).drop("_range", *[f"_offset_{name}" for name in values]))
