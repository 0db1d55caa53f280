"""Near-duplicate documents by SimHash, linked with a generalised pigeonhole search.

A fingerprint has 64 bits.  Bits that tend to agree are put in the same part;
every part ``i`` gets a threshold ``t_i`` of its own (or is left out) such that
the thresholds add up to ``distance - parts + 1``.  Two fingerprints within
``distance`` bits then agree within ``t_i`` bits on at least one part, so
looking up each part's bits with up to ``t_i`` of them flipped finds every
pair.  The thresholds come from a dynamic program over the rows and candidate
pairs each choice is estimated to cost; every candidate is checked on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import stored_table
from orderlens.llm.words import text_or_empty
from orderlens.operators.graph import component_labels
from orderlens.sources.tables import materialize

BITS = 64


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint of a text as an unsigned number.

    A-Z are lower-cased and shingles of consecutive words hashed with XXH64
    (seed 42), repeats included.  A text with fewer words is one shingle; one
    without words has fingerprint zero.
    """
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts = (ends - lengths)[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())]
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = np.array(hashes[at:at + (1 << 16)], dtype=">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes)).tobytes(), "big")


def with_simhash(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) for every row."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("bits", pa.int64())])

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(values.view(np.int64))], schema=schema)

    text = text_or_empty(F.col(text_col))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_hash")) \
        .mapInArrow(fingerprints, "doc_id long, text_hash long, bits long")


def bit_agreement(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for every pair of bits how many have both set."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = np.asarray(batch.column("bits"), dtype=np.int64).astype(">i8").view(np.uint8).reshape(-1, 8)
            for at in range(0, len(values), 1 << 15):
                bits = np.unpackbits(values[at:at + (1 << 15)], axis=1)[:, ::-1].astype(np.float32)
                both += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS), pa.int32()), pa.array(list(both))], ["bit", "both"])

    rows = fingerprints.select("bits").mapInArrow(count, "bit int, both array<double>") \
        .groupBy("bit").agg(*[F.sum(F.col("both")[i]).alias(f"b{i}") for i in range(BITS)]).collect()
    both = np.zeros((BITS, BITS))
    for row in rows:
        both[row.bit] = row[1:]
    return fingerprints.count(), both


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, each grown from its most correlated bits."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(correlation, 0)
    left, found = list(range(BITS)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        chosen = [max(left, key=lambda b: correlation[b, left].max())]
        while len(chosen) < size:
            chosen.append(max((b for b in left if b not in chosen), key=lambda b: correlation[b, chosen].sum()))
        left = [b for b in left if b not in chosen]
        found.append(sorted(chosen))
    return found


def estimated_cost(part: list[int], share: np.ndarray, total: int, threshold: int) -> float:
    """Rows looked up plus candidate pairs expected when ``part`` is searched within ``threshold`` bits."""
    if threshold < 0:
        return 0.0
    differing = np.ones(1)  # chance that two fingerprints differ in 0, 1, ... bits of the part
    for bit in part:
        p = 2 * share[bit] * (1 - share[bit])
        differing = np.convolve(differing, [1 - p, p])
    lookups = 1 + sum(comb(len(part), k) for k in range(threshold + 1))
    return total * lookups + total * total / 2 * differing[:threshold + 1].sum()


def search_plan(both: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """The cheapest parts with their thresholds; they find every pair within ``distance`` bits."""
    total = max(total, 1)  # without rows every plan would cost nothing, also one with thousands of lookups
    share = np.diag(both) / total
    best_cost, best = float("inf"), []
    for count in range(1, distance + 2):
        parts = correlated_parts(both, total, count)
        # For each sum of thresholds so far: its least cost and the thresholds.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in parts:
            step: dict[int, tuple[float, list[int]]] = {}
            for so_far, (cost, chosen) in reached.items():
                for threshold in range(-1, distance + 1):
                    candidate = cost + estimated_cost(part, share, total, threshold)
                    if candidate < step.get(so_far + threshold, (float("inf"),))[0]:
                        step[so_far + threshold] = (candidate, [*chosen, threshold])
            reached = step
        cost, thresholds = reached[distance - count + 1]
        if cost < best_cost:
            best_cost, best = cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]
    return best


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a < b`` of distinct ``bits`` that differ in 1 to ``distance`` places.

    ``fingerprints`` must hold each value once.  A pair may come more than once.
    """
    total, both = bit_agreement(fingerprints)
    entries, lookups = [], []
    for i, (part, threshold) in enumerate(search_plan(both, total, distance)):
        mask = sum(1 << b for b in part)
        entries.append((i, mask, 0))
        for k in range(threshold + 1):
            lookups += [(i, mask, sum(1 << b for b in flipped)) for flipped in combinations(part, k)]

    def keyed(searches: list[tuple[int, int, int]], name: str) -> DataFrame:
        """Each fingerprint once per search: the bits of one part, some of them flipped."""
        search = F.explode(F.array(*[
            F.struct(F.lit(i).alias("part"), F.lit(_signed(mask)).cast("long").alias("mask"),
                     F.lit(_signed(flip)).cast("long").alias("flip")) for i, mask, flip in searches]))
        return fingerprints.select(F.col("bits").alias(name), search.alias("s")).select(
            name, F.col("s.part").alias("part"), F.col(name).bitwiseAND(F.col("s.mask")).bitwiseXOR(F.col("s.flip")).alias("key"))

    pairs = keyed(entries, "a").join(keyed(lookups, "b"), ["part", "key"])
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def _grouped(marked: DataFrame, distance: int) -> DataFrame:
    """``bits``, the ``root`` of their near-duplicate group and the least ``doc_id`` with these bits."""
    # Copies share a fingerprint, so links are sought between distinct ones only.
    distinct = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    labels = component_labels(materialize(fingerprint_links(distinct.select("bits"), distance).distinct()))
    return distinct.join(labels, distinct.bits == labels.id, "left").select("bits", "first_id", F.coalesce("component", "bits").alias("root"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the least id reachable through links.  NULL and empty
    texts have fingerprint zero and link like any other.  Rows repeating an id
    each get their own row; rows with a NULL id are linked but never name a
    component, which is NULL when it has no other id.  Other columns are
    ignored, and an empty table gives no rows.
    """
    marked = materialize(with_simhash(docs, id_col, text_col, shingle_words).drop("text_hash"))
    rooted = _grouped(marked, distance)
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(roots, "root").select("bits", "component_id"))
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, distance: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of every near-duplicate group, all columns kept.

    The document with the least id stays; NULL ids come last, and of different
    texts under one id the one with the least hash stays.  Different texts are
    never taken for each other because they share an id.  Of rows repeating both
    id and text, any one stays.

    Texts are moved once at most: not at all while the list of documents that
    stay is small enough for Spark to broadcast it.
    """
    marked = materialize(with_simhash(docs, id_col, text_col, shingle_words))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    chosen = marked.join(_grouped(marked, distance).select("bits", "root"), "bits").groupBy("root").agg(F.min(order).alias("first"))
    repeats = marked.groupBy("doc_id", "text_hash").agg((F.count(F.lit(1)) > 1).alias("repeats"))
    kept = chosen.select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash")).distinct()
    kept = kept.join(repeats, kept.kept_id.eqNullSafe(repeats.doc_id) & (kept.kept_hash == repeats.text_hash))
    kept = stored_table(kept.select("kept_id", "kept_hash", "repeats"), "kept-documents")

    # The documents' own columns stay apart from those added here.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].cast("long").alias("id"),
                       F.xxhash64(text_or_empty(docs[text_col])).alias("text_hash"))
    matches = rows.id.eqNullSafe(kept.kept_id) & (rows.text_hash == kept.kept_hash)
    once = rows.join(kept.where(~F.col("repeats")), matches, "left_semi")
    several = rows.join(kept.where("repeats"), matches, "left_semi").dropDuplicates(["id", "text_hash"])
    return once.unionByName(several).select("row.*")
