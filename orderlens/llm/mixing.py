"""Mixing sources to target weights without repeating any source too often.

Weights share out the words of the mix.  A source whose share would repeat it
more than ``max_epochs`` times is held there, and what it leaves is shared
among the others by weight, until no source is above its limit.  Filling water
into vessels of different heights ends at the same levels, so the limits are
found from one ordering of the sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import running_totals, stored_table
from orderlens.llm.words import text_or_empty, word_count, words_of
from orderlens.sources.tables import materialize


def cycled_weights(docs: DataFrame, weights: list[float], source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the given weights in turn over the sources by code point, NULL last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn % len(weights) + 1).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: int) -> DataFrame:
    """``source``, ``source_size``, ``target`` (words, double) and ``full`` (held at its limit).

    ``sizes`` has ``source`` and ``size`` per row.  The targets add up to the
    size of all sources together.  Sources missing from ``weights`` weigh zero.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = weights.select(F.col("source").alias("_source"), "weight")
    joined = totals.join(known, totals.source.eqNullSafe(known["_source"]), "left").drop("_source") \
        .withColumns({"weight": F.coalesce("weight", F.lit(0.0)), "limit": (F.col("source_size") * max_epochs).cast("double")})
    # The level at which a source fills up; the lowest fill up first.
    level = F.when(F.col("weight") > 0, F.col("limit") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.orderBy("level", F.col("source").asc_nulls_last())
    filled = joined.withColumn("level", level).withColumns({
        "limits_before": F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "weights_from": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        "total": F.sum("source_size").over(Window.partitionBy()).cast("double"),
    }).withColumn("full", (F.col("weight") > 0) & (F.col("limits_before") + F.col("level") * F.col("weights_from") <= F.col("total")))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(Window.partitionBy())
    held = F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(Window.partitionBy()), F.lit(0.0))
    share = F.try_divide((F.col("total") - held) * F.col("weight"), open_weight)
    return filled.select("source", "source_size",
                         F.when(F.col("full"), F.col("limit")).otherwise(F.coalesce(share, F.lit(0.0))).alias("target"), "full")


def _draw(row_id: Column, text: Column, seed: int) -> Column:
    """A row's place in the random order; the text keeps rows apart that share an id or have none."""
    return F.xxhash64(F.lit(seed), row_id, text)


def mix_plan(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: its size and target, how often all of it is taken, and where a last part ends.

    ``whole`` counts full repetitions.  For the rest of the target, documents
    are taken in a seeded random order up to the document (``cut_draw``,
    ``cut_id``) that would pass it, of which ``cut_words`` words are taken.
    """
    sizes = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).alias("source"),
                                    word_count(F.col(text_col)).alias("size"),
                                    _draw(F.col(id_col).cast("long"), F.col(text_col), seed).alias("draw")))
    targets = stored_table(source_targets(sizes, weights, max_epochs), "mix-targets")
    whole = F.when(F.col("full"), F.lit(max_epochs)).otherwise(F.floor(F.try_divide(F.col("target"), F.col("source_size"))))
    plan = targets.withColumn("whole", F.coalesce(whole, F.lit(0)).cast("int")) \
        .withColumn("part", F.greatest(F.lit(0), F.least(
            F.col("source_size") - 1, F.floor(F.col("target") - F.col("whole") * F.col("source_size")))))
    order = [F.col("source").asc_nulls_last(), F.col("draw"), F.col("doc_id").asc_nulls_first()]
    placed = running_totals(sizes, order, {"before": "size"})
    base = placed.groupBy("source").agg(F.min("before").alias("base")).withColumnRenamed("source", "_source")
    begins = stored_table(plan.join(base, plan.source.eqNullSafe(base["_source"])).drop("_source"), "mix-begins")
    sought = begins.select(F.col("source").alias("_source"), (F.col("base") + F.col("part")).alias("_cut"))
    cut = placed.join(sought, placed.source.eqNullSafe(sought["_source"])) \
        .where((F.col("before") <= F.col("_cut")) & (F.col("_cut") < F.col("before") + F.col("size"))) \
        .select("_source", F.col("draw").alias("cut_draw"), F.col("doc_id").alias("cut_id"), (F.col("_cut") - F.col("before")).alias("cut_words"))
    return stored_table(begins.join(cut, begins.source.eqNullSafe(cut["_source"]), "left").select(
        "source", "source_size", "target", "whole", "cut_draw", "cut_id", "cut_words"), "mix-plan")


def with_mix(docs: DataFrame, plan: DataFrame, seed: int = 0,
             id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add a struct ``_mix`` to every row: its ``size``, ``source_size``, ``target``, ``whole`` and ``part``.

    The mix takes all words of a row ``whole`` times, then its first ``part``
    words once more.  ``seed`` must be the plan's.  The same input, plan and
    seed always give the same mix.  Rows without words are never taken.  Rows
    of one source that repeat both id and text are drawn together.
    """
    p = plan.select(F.struct("*").alias("_plan"))
    size, draw, row_id = word_count(F.col(text_col)), _draw(F.col(id_col).cast("long"), F.col(text_col), seed), F.col(id_col).cast("long")
    joined = docs.join(p, docs[source_col].eqNullSafe(p["_plan.source"]), "left").withColumn("_size", size)
    cut = F.struct(F.col("_plan.cut_draw").alias("d"), F.col("_plan.cut_id").alias("i"))
    own = F.struct(draw.alias("d"), row_id.alias("i"))
    part = F.when(F.col("_plan.cut_draw").isNull(), F.lit(0)).when(own < cut, F.col("_size")) \
        .when(own == cut, F.col("_plan.cut_words")).otherwise(F.lit(0))
    return joined.withColumn("_mix", F.struct(
        F.col("_size").alias("size"), F.col("_plan.source_size").alias("source_size"), F.col("_plan.target").alias("target"),
        F.col("_plan.whole").alias("whole"), F.least("_size", part).cast("long").alias("part"))).drop("_plan", "_size")


def mixed_documents(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 0,
                    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row as often as the mix takes it, with the columns of ``docs``.

    The one document per source that is taken in part comes with its first
    words, joined by spaces.
    """
    # The documents' own columns stay apart from those added on the way.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"),
                       docs[text_col].alias("text"), docs[source_col].alias("source"))
    plan = mix_plan(rows, weights, max_epochs, seed, "id", "text", "source")
    mixed = with_mix(rows, plan, seed, "id", "text", "source")
    cut = F.concat_ws(" ", F.slice(words_of(F.col("text")), 1, F.col("_mix.part").cast("int")))
    last = F.when(F.col("_mix.part") == F.col("_mix.size"), F.col("text")).otherwise(cut)
    copies = F.concat(F.array_repeat(F.lit(False), F.col("_mix.whole")),
                      F.when(F.col("_mix.part") > 0, F.array(F.lit(True))).otherwise(F.array().cast("array<boolean>")))
    taken = mixed.where(F.col("_mix.size") > 0).withColumn("_last", F.explode(copies))
    text = F.when(F.col("_last"), last).otherwise(F.col("text"))
    return taken.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
