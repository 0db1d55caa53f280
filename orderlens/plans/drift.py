"""Shifts in the order amounts from file to file.

Each file's amounts are kept as one mergeable quantile sketch, so comparing a
new file with those before it reads no old order lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ranking import cumulative_by_value
from orderlens.plans.staging import typed_orders
from orderlens.sources.tables import CatalogTableStore, TableStore

SKETCHES = "file_amount_sketches"
REPORT = "file_amount_drift"
# Ranks from a sketch of this size are off by about 0.004 at most, and shares are compared at steps of 0.0025.
SKETCH_SIZE = 800
_STEPS = 400


def amount_sketches(raw_orders: DataFrame, files: DataFrame) -> DataFrame:
    """Per file its number of ``amounts`` and their ``sketch``, NULL for a file without any."""
    amounts = typed_orders(raw_orders).select("file_id", "order_amount").where(F.col("order_amount").isNotNull())
    sketches = amounts.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("amounts"), F.kll_sketch_agg_double("order_amount", SKETCH_SIZE).alias("sketch"))
    return files.select("file_id", "arrived_at").join(sketches, "file_id", "left").fillna(0, "amounts")


def greatest_difference(a: Column, b: Column) -> Column:
    """The greatest difference between the shares at or below any value in two sketches; NULL if one is NULL."""
    shares = F.array(*[F.lit(i / _STEPS) for i in range(_STEPS + 1)])

    def marks(sketch: Column, step: int) -> Column:
        return F.transform(F.kll_sketch_get_quantile_double(sketch, shares), lambda x: F.struct(x.alias("value"), F.lit(step).alias("step")))

    def advance(state: Column, mark: Column) -> Column:
        # Equal values count together, so a difference is taken only where the value changes.
        greatest = F.when(mark.value == state.value, state.greatest).otherwise(F.greatest(state.greatest, F.abs(state.ahead)))
        return F.struct(mark.value.alias("value"), (state.ahead + mark.step).alias("ahead"), greatest.alias("greatest"))

    # Going up through the values of both, how many steps of one share lie ahead of the other.
    start = F.struct(F.lit(None).cast("double").alias("value"), F.lit(0).alias("ahead"), F.lit(0).alias("greatest"))
    return F.aggregate(F.array_sort(F.concat(marks(a, 1), marks(b, -1))), start, advance, lambda state: state.greatest / F.lit(_STEPS))


def compare_with_earlier(sketches: DataFrame, new: DataFrame, baseline_files: int, max_distance: float) -> DataFrame:
    """Each of the ``new`` files against all amounts of the ``baseline_files`` that arrived just before it."""
    arrival = F.struct("arrived_at", "file_id")
    places = cumulative_by_value(sketches.select(arrival.alias("arrival")), [], "arrival") \
        .select("arrival.file_id", F.col("before").alias("place"))
    placed = sketches.join(places, "file_id")
    targets = placed.join(new.select("file_id"), "file_id", "left_semi")
    # Every file is part of the baselines of the files just after it.
    earlier = placed.where(F.col("amounts") > 0).select(
        F.explode(F.sequence(F.col("place") + 1, F.col("place") + baseline_files)).alias("place"), "amounts", "sketch")
    baselines = earlier.join(targets.select("place"), "place", "left_semi").groupBy("place").agg(
        F.sum("amounts").alias("baseline_amounts"), F.kll_merge_agg_double("sketch").alias("baseline"))
    compared = targets.join(baselines, "place", "left").fillna(0, "baseline_amounts") \
        .withColumn("distance", greatest_difference(F.col("sketch"), F.col("baseline")))
    return compared.select("file_id", "arrived_at", "amounts", "baseline_amounts", "distance",
                           F.coalesce(F.col("distance") > max_distance, F.lit(False)).alias("alert"))


def watch_amounts(raw_orders: DataFrame, ledger: DataFrame, store: TableStore | CatalogTableStore,
                  baseline_files: int = 20, max_distance: float = 0.2) -> DataFrame:
    """Compare all order files that landed since the last run; return the report on all files so far.

    Both tables hold one row per file and get only rows they lack.  A run that
    was stopped anywhere is therefore finished by the next one, without
    taking a file twice.
    """
    files = ledger.where("kind = 'orders'")

    def lacking(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(store.read(name).select("file_id"), "file_id", "left_anti") if store.exists(name) else rows

    landed = lacking(files, SKETCHES)
    lines = raw_orders.join(landed.select("file_id"), "file_id", "left_semi")
    sketches = store.append(amount_sketches(lines, landed), SKETCHES).table
    report = compare_with_earlier(sketches, lacking(sketches, REPORT), baseline_files, max_distance)
    return store.append(report, REPORT).table
