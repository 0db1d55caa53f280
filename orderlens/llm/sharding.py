"""Shards of near-equal size that keep copies of a text together.

Texts are ordered by their hash and the order is cut into contiguous shards.
The cuts follow the smallest capacity that lets every shard take whole groups
of copies until the next would not fit: the capacity is searched for by
repeated narrowing, each candidate checked greedily against running totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import running_totals
from orderlens.llm.words import text_or_empty
from orderlens.sources.tables import materialize

# Capacities checked in one pass over the groups.
TRIALS = 64


def _greedy_cuts(groups: DataFrame, capacities: list[int], shards: int) -> list[list[int]]:
    """Per capacity, the running totals at which successive shards end when each is filled greedily."""
    ends = [[0] for _ in capacities]
    for _ in range(shards):
        # The last group that still fits ends the shard.
        row = groups.agg(*[F.max(F.when(F.col("end") <= e[-1] + c, F.col("end"))) for e, c in zip(ends, capacities)]).first()
        for e, end in zip(ends, row):
            e.append(max(e[-1], end or 0))
    return ends


def smallest_capacity(groups: DataFrame, total: int, largest: int, shards: int) -> list[int]:
    """The cuts of the smallest capacity for which ``shards`` contiguous shards hold all groups.

    ``groups`` has ``end``, the running total up to and with each group.  The
    result gives the running total at which each shard ends.
    """
    low = max(-(-total // shards), largest)
    high = low + largest  # a greedily filled shard is short of its capacity by less than one group
    cuts: list[int] = []
    while True:
        step = max(1, -(-(high - low + 1) // TRIALS))
        trials = list(range(low, high + 1, step))
        if trials[-1] != high:
            trials.append(high)
        ends = _greedy_cuts(groups, trials, shards)
        fits = next(i for i, e in enumerate(ends) if e[-1] == total)
        cuts = ends[fits]
        if step == 1 or fits == 0:
            return cuts[1:]
        low, high = trials[fits - 1] + 1, trials[fits]


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every row a shard so that shard sizes are near equal and equal texts share a shard.

    A row's ``size`` is its UTF-8 bytes plus one; a NULL text counts as empty
    but is a group of its own.  A group larger than an even share of what is
    left gets a shard to itself.  Returns ``doc_id, size, text_crc32, shard``
    and ``slot``, the row's place in its shard from 0 (by text hash, then id,
    NULL ids first).  Repeated rows each get a slot.  Other columns are ignored;
    an empty table gives no rows.
    """
    text = F.col(text_col)
    rows = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        (F.octet_length(text_or_empty(text)) + 1).cast("long").alias("size"),
        F.crc32(text_or_empty(text).cast("binary")).alias("text_crc32"),
        F.coalesce(F.unhex(F.sha2(text, 256)), F.lit(b"")).alias("text_hash"),
    ))
    sizes = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    # Only the largest groups can outgrow an even share: at most one per shard.
    largest = sizes.orderBy(F.desc("size"), "text_hash").limit(shards).collect()
    alone: list[bytes] = []
    left = total
    while largest and len(alone) < shards - 1 and largest[0]["size"] * (shards - len(alone)) > left:
        group = largest.pop(0)
        alone.append(bytes(group["text_hash"]))
        left -= group["size"]
    own = F.lit(len(alone))
    for i, text_hash in reversed(list(enumerate(alone))):
        own = F.when(F.col("text_hash") == F.lit(text_hash), F.lit(i)).otherwise(own)
    order = [F.col(c) for c in ("own", "text_hash")] + [F.col("doc_id").asc_nulls_first()]
    placed = running_totals(rows.withColumns({"own": own, "one": F.lit(1).cast("long")}), order,
                            {"bytes_before": "size", "rows_before": "one"})
    shared = placed.where(F.col("own") == len(alone))
    groups = materialize(shared.groupBy("text_hash").agg((F.max(F.col("bytes_before") + F.col("size")) - (total - left)).alias("end")))
    cuts = smallest_capacity(groups, left, largest[0]["size"], shards - len(alone)) if largest else []
    before = F.col("bytes_before") - (total - left)
    shard = F.col("own") + sum((F.when(before >= c, 1).otherwise(0) for c in cuts[:-1]), F.lit(0))
    placed = placed.withColumn("shard", shard.cast("int"))
    first = {r.shard: r.first for r in placed.groupBy("shard").agg(F.min("rows_before").alias("first")).collect()}
    offset = F.lit(0).cast("long")
    for s, n in first.items():
        offset = F.when(F.col("shard") == s, F.lit(n)).otherwise(offset)
    return placed.select("doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - offset).alias("slot"))
