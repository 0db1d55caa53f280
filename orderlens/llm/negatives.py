"""Hard negatives for contrastive training: near vectors that carry another label.

An anchor's positives are its nearest rows with the same label.  A hard negative
scores almost as high as the positive but has another label; one that scores
higher is more likely a wrong label than a good negative.

Anchors are grouped by direction.  For each group the candidates are sorted
once, by the highest score the angle to the group allows.  Every member walks
that list and stops where nothing further down can enter its result, so results
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.tables import materialize

LONGEST = (1 << 63) - 1
# Anchors that walk a list together.
MEMBERS = 128
FIRST_STEP, LONGEST_STEP = 256, 4096

MATCHES = "anchor_id {id}, anchor long, cap long, cap_id {id}, id {id}, score long"


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact; those beyond a long are held at its ends."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    if largest < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], dtype=object) @ np.array([[int(x) for x in row] for row in b], dtype=object).T
    return np.clip(exact, -LONGEST, LONGEST).astype(np.int64)


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt((rows * rows).sum(axis=1))
    return rows / np.where(norms > 0, norms, 1)[:, None], norms


def _first(query: np.ndarray, score: np.ndarray, row: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the first ``k`` matches of each query: higher scores first, then smaller ids."""
    order = np.lexsort([ids[row], -score, query])
    begins = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - begins < k]


class Candidates:
    """One block of rows that anchors are compared with."""

    def __init__(self, table: pa.Table, width: int):
        self.ids, self.labels, self.vectors = table.column("id").to_numpy(), table.column("label").to_numpy(), _matrix(table, width)
        self.units, self.norms = _unit(self.vectors)
        # Ids as ranks, so that ties are settled alike for every type of id.
        self.rank = np.unique(self.ids, return_inverse=True)[1]

    def walk(self, anchors: pa.Table, width: int, same_label: bool, k: int, share: tuple[int, int]):
        """The first ``k`` rows under each cap of each anchor: (anchor's position, cap's position, row, score)."""
        vectors = _matrix(anchors, width)
        units, norms = _unit(vectors)
        labels, own = anchors.column("label").to_numpy(), anchors.column("id").to_numpy()
        offsets = anchors.column("caps").combine_chunks().offsets.to_numpy()
        member = np.repeat(np.arange(len(vectors)), np.diff(offsets))
        cap = anchors.column("caps").combine_chunks().flatten().to_numpy().astype(np.int64)
        # ``share[0] * cap <= share[1] * score``, rounded up to the next whole score.
        floor = np.array([-LONGEST if c == LONGEST else -(-share[0] * int(c) // share[1]) for c in cap], np.int64)

        # The shared list: no member can score higher than its norm times the bound.
        centre = _unit(units.mean(axis=0, keepdims=True))[0][0]
        spread = np.arccos(np.clip(units @ centre, -1, 1)).max(initial=0)
        angle = np.arccos(np.clip(self.units @ centre, -1, 1))
        bound = self.norms * (np.cos(np.maximum(0, angle - spread)) + 1e-7)
        order = np.argsort(-bound, kind="stable")
        bound = bound[order]

        least = floor.copy()
        found = [np.zeros(0, np.int64)] * 3
        at, step = 0, FIRST_STEP
        while at < len(order):
            # Rounding is far below one for whole numbers this size, so a tie is never cut off.
            open_ = np.flatnonzero((norms[member] * bound[at] + 1 >= least) & (floor <= cap))
            if len(open_) == 0:
                break
            rows = order[at:at + step]
            walking, place = np.unique(member[open_], return_inverse=True)
            scores = _scores(vectors[walking], self.vectors[rows])
            allowed = (labels[walking][:, None] == self.labels[rows]) == same_label
            allowed &= own[walking][:, None] != self.ids[rows]
            scores = scores[place]
            q, r = np.nonzero(allowed[place] & (scores >= least[open_][:, None]) & (scores <= cap[open_][:, None]))
            found = [np.concatenate(x) for x in zip(found, (open_[q], scores[q, r], rows[r]))]
            kept = _first(*found, self.rank, k)
            found = [x[kept] for x in found]
            full = np.flatnonzero(np.bincount(found[0], minlength=len(cap)) == k)
            # Matches are in order, so the last one of a full query is its least.
            least[full] = found[1][np.searchsorted(found[0], full, side="right") - 1]
            at, step = at + step, min(2 * step, LONGEST_STEP)
        return member[found[0]], found[0], found[2], found[1]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    lists = table.column("vector").combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.flatten().to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(lists), width))
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values
    return out


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, pa.Table]]:
    """Consecutive rows of one block and group, candidates (group -1) whole and anchors in bounded parts."""
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        block, group = batch.column("block").to_numpy(), batch.column("group").to_numpy()
        starts = np.flatnonzero(np.diff(block, prepend=block[:1] - 1) | np.diff(group, prepend=group[:1] - 1))
        for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
            key = (block[begin], group[begin])
            if held and (key != now or group[begin] >= 0 and sum(map(len, held)) >= MEMBERS):
                yield *now, pa.Table.from_batches(held)
                held = []
            now = key
            held.append(batch.slice(begin, end - begin))
    if held:
        yield *now, pa.Table.from_batches(held)


def _matches(rows: DataFrame, anchors: DataFrame, blocks: int, width: int, same_label: bool, k: int, share: tuple[int, int]) -> DataFrame:
    """The first ``k`` rows of every block for every anchor and cap.

    Anchors are sent to all blocks.  A task holds one block of candidates and
    reads the anchors past it, group by group.
    """
    none = F.lit(None)
    candidates = rows.select(
        F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)).alias("block"), F.lit(-1).alias("group"), none.cast("long").alias("anchor"),
        "id", "label", "vector", none.cast("array<long>").alias("caps"), none.cast(anchors.schema["cap_ids"].dataType).alias("cap_ids"))
    asked = anchors.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "group", "anchor", "id", "label", "vector", "caps", "cap_ids")
    laid_out = candidates.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = block = None
        for number, group, table in _runs(batches):
            if group < 0:
                held, block = number, Candidates(table, width)
            # A block may have no candidates at all.
            if group < 0 or number != held:
                continue
            for begin in range(0, len(table), MEMBERS):
                part = table.slice(begin, MEMBERS)
                member, cap, row, score = block.walk(part, width, same_label, k, share)
                names = ("anchor_id", "anchor", "cap", "cap_id", "id", "score")
                columns = (part.column("id").take(member), part.column("anchor").take(member),
                           part.column("caps").combine_chunks().flatten().take(pa.array(cap)),
                           part.column("cap_ids").combine_chunks().flatten().take(pa.array(cap)),
                           pa.array(block.ids[row], part.schema.field("id").type), pa.array(score))
                yield from pa.table(dict(zip(names, columns))).to_batches()

    return laid_out.mapInArrow(compare, MATCHES.format(id=rows.schema["id"].dataType.simpleString()))


def anchor_groups(anchors: DataFrame, width: int, sample: int = 20_000, group_size: int = 64) -> DataFrame:
    """Add ``group``: anchors of one group point in similar directions.

    Group centres are fitted to at most ``sample`` anchors (those with the least
    hashes); every anchor then joins its nearest centre.  Groups only decide how
    soon a walk may stop, never what it finds.
    """
    drawn = anchors.orderBy("anchor").limit(sample).select("vector").toArrow()
    units = _unit(_matrix(drawn, width))[0]
    if len(units) == 0:
        return anchors.withColumn("group", F.lit(0))
    centres = units[::group_size]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _unit(sums)[0]

    def join_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_unit(_matrix(pa.Table.from_batches([batch]), width))[0] @ centres.T).argmax(axis=1)
            yield batch.append_column("group", pa.array(nearest, pa.int32()))

    return anchors.mapInArrow(join_nearest, anchors.schema.simpleString()[len("struct<"):-1] + ",group:int")


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 5, least_share: tuple[int, int] = (80, 100), scale: int = 256, block_rows: int = 65_536,
) -> DataFrame:
    """For every anchor and positive, the nearest rows of other labels that score no higher than the positive.

    Components are rounded down to whole multiples of ``1 / scale``; a score is
    the whole inner product.  Higher scores come first, ties by smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label
    (fewer where there are fewer).  Its negatives for one of them are the first
    ``negatives`` rows of other labels whose score lies between the positive's
    and ``least_share`` (numerator, denominator) of it.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; a positive without such rows has none.

    Rows without an id or label, without a vector, or with a NULL or non-finite
    component take no part.  Identical rows count once; rows that share an
    anchor's id are never compared with it.  Shorter vectors are filled up with
    zeros.  Other columns are not read, except by ``is_anchor``.

    Candidates are compared in blocks of about ``block_rows`` that share no
    task, whatever labels or vectors repeat.
    """
    def is_finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = vectors.where(
        F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.forall(vector_column, is_finite)
    ).select(
        F.col(id_column).alias("id"), F.xxhash64(label_column).alias("label"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = materialize(rows.dropDuplicates(["id", "label", "vector"]))
    total, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(-(-total // block_rows), min(total, vectors.sparkSession.sparkContext.defaultParallelism), 1)
    width = width or 0

    anchors = rows.where("is_anchor").select(F.xxhash64("id", "label", "vector").alias("anchor"), "id", "label", "vector")
    id_list = f"array<{rows.schema['id'].dataType.simpleString()}>"
    anchors = materialize(anchor_groups(anchors, width))
    open_ended = anchors.withColumns({"caps": F.array(F.lit(LONGEST)), "cap_ids": F.array(F.lit(None)).cast(id_list)})

    first = Window.partitionBy("anchor_id", "anchor").orderBy(F.desc("score"), "id")
    near = _matches(rows, open_ended, blocks, width, True, positives, (0, 1))
    near = near.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives)
    caps = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "score", "id"))).alias("p")).select(
        "anchor", F.col("p.score").alias("caps"), F.col("p.id").alias("cap_ids"))
    known = materialize(anchors.join(caps, "anchor"))

    under = Window.partitionBy("anchor_id", "anchor", "cap_id", "cap").orderBy(F.desc("score"), "id")
    found = _matches(rows, known, blocks, width, False, negatives, least_share)
    return found.withColumn("rank", F.row_number().over(under)).where(F.col("rank") <= negatives).select(
        "anchor_id", F.col("cap_id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        F.col("cap").alias("positive_score"), F.col("score").alias("negative_score"))
