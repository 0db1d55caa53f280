"""Removing passages that already stand in an earlier document.

A window is a run of consecutive words.  Every word that lies in a window which
also occurs in a document with a smaller id is removed.  Most windows occur
once, so a count-min sketch first tells which may occur in several documents.

The sketch does not count every window.  Each window is represented by the
least hash among its short runs of words; equal windows have the same
representative, and neighbouring windows mostly share theirs.  The number of
documents with a representative is at least the number with the window, and
count-min never counts too low, so no repeated window is missed.  Only windows
estimated to be in two documents or more are then grouped exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.words import mixed, text_or_empty, text_slices, window_hashes, word_table

# Words of the short runs that represent a window.
RUN_WORDS = 8
# Cells of the sketch: two rows of 2**26, held as one bit each once merged (16 MB).
ROW_BITS = 26
BLOCK_BITS = 20
ROW_FACTORS = (0xC2B2AE3D27D4EB4F, 0x9FB21C651E98DF25)
WINDOW_BASES = (0x8CB92BA72F3D8DD7, 0xAF251AF3B0F025B5)
RUN_BASE = 0xD1B54A32D192ED03


class _Windows(NamedTuple):
    """All windows of a batch of texts."""

    text: np.ndarray  # index of the text
    start: np.ndarray  # index of the first word in the batch
    first: np.ndarray  # index of each text's first word in the batch
    key: np.ndarray  # representative
    hashes: np.ndarray  # word hashes of the batch


def _windows(texts: pa.Array, size: int) -> _Windows:
    table = word_table(texts)
    run = min(RUN_WORDS, size)
    least = window_hashes(table.hashes, run, RUN_BASE)
    # The least of the runs inside each window, by doubling.
    left, width = size - run + 1, 1
    while width < left:
        step = min(width, left - width)
        least = np.minimum(least[:len(least) - step], least[step:]) if len(least) > step else least[:0]
        width += step
    counts = np.maximum(np.diff(table.first) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + table.first[text]
    return _Windows(text, start, table.first, least[start], table.hashes)


def _cells(keys: np.ndarray, row: int) -> np.ndarray:
    return (mixed(keys, ROW_FACTORS[row]) >> np.uint64(64 - ROW_BITS)) + np.uint64(row << ROW_BITS)


def repeated_cells(rows: DataFrame, size: int) -> np.ndarray:
    """The merged sketch of all texts: one bit per cell, set where it counts two documents or more."""
    schema = pa.schema([("block", pa.int32()), ("once", pa.binary()), ("more", pa.binary())])

    def packed(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        cells, counts = np.unique(np.concatenate([_cells(k, row) for k in keys for row in range(2)]), return_counts=True)
        blocks = cells >> np.uint64(BLOCK_BITS)
        inside = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype("<u4")
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(cells)]
        yield pa.RecordBatch.from_pylist([{
            "block": int(blocks[a]), "once": inside[a:b][counts[a:b] == 1].tobytes(), "more": inside[a:b][counts[a:b] > 1].tobytes(),
        } for a, b in zip(edges, edges[1:]) if a < b], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [], 0
        for batch in batches:
            for piece in text_slices(batch, "text"):
                w = _windows(piece.column("text"), size)
                if not len(w.key):
                    continue
                # Each document counts a representative once.
                new = _changes(w.text, w.key)
                text, key = w.text[new], w.key[new]
                order = np.lexsort((key, text))
                text, key = text[order], key[order]
                keys.append(key[_changes(text, key)])
                held += len(keys[-1])
                if held > 1 << 22:
                    yield from packed(keys)
                    keys, held = [], 0
        if keys:
            yield from packed(keys)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, once, more in zip(*(c.to_pylist() for c in batch.columns)):
                cells = counts.setdefault(block, np.zeros(1 << BLOCK_BITS, np.uint8))
                seen = np.frombuffer(once, "<u4")
                cells[seen] = np.minimum(cells[seen] + 1, 2)
                cells[np.frombuffer(more, "<u4")] = 2
        for block, cells in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([block], pa.int32()), pa.array([np.packbits(cells == 2).tobytes()], pa.binary())], ["block", "bits"])

    merged = rows.select("text").mapInArrow(count, "block int, once binary, more binary") \
        .repartition("block").mapInArrow(merge, "block int, bits binary")
    bits = np.zeros((2 << ROW_BITS) // 8, np.uint8)
    width = (1 << BLOCK_BITS) // 8
    for row in merged.toLocalIterator():
        bits[row.block * width:(row.block + 1) * width] = np.frombuffer(row.bits, np.uint8)
    return bits


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before; the first row does."""
    return np.concatenate([[True], np.logical_or.reduce([c[1:] != c[:-1] for c in columns])])


def _runs(text: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of every run of neighbouring windows of one text."""
    first = np.flatnonzero(_changes(text, start - np.arange(len(start)))) if len(start) else np.zeros(0, np.int64)
    return first, np.diff(np.append(first, len(start)))


SPAN_SCHEMA = pa.schema([("hi", pa.int64()), ("lo", pa.int64()), ("doc_id", pa.int64()), ("tag", pa.int64()),
                         ("starts", pa.binary()), ("windows", pa.int32()), ("known", pa.bool_())])


def candidate_windows(rows: DataFrame, bits: np.ndarray, size: int) -> DataFrame:
    """Windows that may be repeated, with 128-bit hashes.

    Within a batch only the least document of each window is passed on; in the
    others it is repeated for certain (``known``), and such windows are joined
    into runs.  A window found everywhere thus sends one row per batch.

    ``starts`` has every place of the window in the text, as 32-bit integers:
    an earlier document elsewhere may hold it too, and then all of them go.
    """
    sketch = rows.sparkSession.sparkContext.broadcast(bits)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = sketch.value
        for batch in batches:
            for piece in text_slices(batch, "text"):
                w = _windows(piece.column("text"), size)
                maybe = np.ones(len(w.key), bool)
                for row in range(2):
                    cell = _cells(w.key, row).astype(np.int64)
                    maybe &= (marked[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                if not maybe.any():
                    continue
                text, start = w.text[maybe], w.start[maybe]
                hi, lo = (window_hashes(mixed(w.hashes, f), size, b)[start] for f, b in zip(ROW_FACTORS, WINDOW_BASES))
                ids = np.asarray(piece.column("doc_id"), np.int64)
                order = np.lexsort((start, ids[text], lo, hi))
                hi, lo, text, start = hi[order], lo[order], text[order], start[order]
                new = _changes(hi, lo)
                least = ids[text[new]][np.cumsum(new) - 1]
                own = np.flatnonzero(ids[text] == least)
                # One row per window and text, however often the text repeats it.
                begin = np.flatnonzero(_changes(hi[own], lo[own], text[own]))
                known = np.flatnonzero(ids[text] > least)
                known = known[np.lexsort((start[known], text[known]))]
                first, length = _runs(text[known], start[known])
                placed = np.concatenate([own, known[first]])
                edges = np.concatenate([begin, len(own) + np.arange(len(first) + 1)])
                starts = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [
                    None, pa.py_buffer((4 * edges).astype(np.int32)),
                    pa.py_buffer((start[placed] - w.first[text[placed]]).astype("<i4"))])
                sent = placed[edges[:-1]]
                tags = np.asarray(piece.column("tag"), np.int64)
                # Known runs get keys of their own, spread like any other.
                sure = np.arange(len(sent)) >= len(begin)
                place = (text[sent].astype(np.uint64) << np.uint64(32)) + start[sent].astype(np.uint64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(sure, mixed(place + ids[text[sent]].astype(np.uint64)), hi[sent]).view(np.int64)),
                    pa.array(np.where(sure, mixed(place), lo[sent]).view(np.int64)),
                    pa.array(ids[text[sent]]), pa.array(tags[text[sent]]), starts,
                    pa.array(np.concatenate([np.ones(len(begin)), length]).astype(np.int32)), pa.array(sure),
                ], schema=SPAN_SCHEMA)

    return rows.mapInArrow(find, "hi long, lo long, doc_id long, tag long, starts binary, windows int, known boolean")


def _kept_words(words: list[bytes], spans: list[dict], size: int) -> list[bytes]:
    if not spans:
        return words
    starts = np.frombuffer(b"".join(s["starts"] for s in spans), "<i4").astype(np.int64)
    windows = np.repeat([s["windows"] for s in spans], [len(s["starts"]) // 4 for s in spans])
    ends = np.minimum(starts + windows + size - 1, len(words))
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
    return [w for w, covered in zip(words, np.cumsum(edges).tolist()) if not covered]


def with_repeated_spans(docs: DataFrame, size: int, id_col: str, text_col: str) -> DataFrame:
    """Add ``_spans`` to every row: runs of repeated windows as (first words, number of windows)."""
    tag = F.xxhash64(text_or_empty(F.col(text_col)))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), text_or_empty(F.col(text_col)).alias("text"), tag.alias("tag"))
    found = candidate_windows(rows, repeated_cells(rows, size), size)
    repeated = found.withColumn("least", F.min("doc_id").over(Window.partitionBy("hi", "lo"))) \
        .where(F.col("known") | (F.col("doc_id") > F.col("least")))
    spans = repeated.groupBy(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag")) \
        .agg(F.collect_list(F.struct("starts", "windows")).alias("_spans"))
    # The tag tells rows apart that share an id.
    return docs.join(spans, (docs[id_col].cast("long") == spans["_id"]) & (tag == spans["_tag"]), "left").drop("_id", "_tag")


def repeated_word_counts(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc_id, n_words, n_removed`` and ``kept_sha256``, the hash of the words left joined by spaces.

    NULL texts have no words.  Documents with fewer words than a window lose
    none.  Rows sharing an id never remove each other's words, and rows with a
    NULL id neither lose words nor cost others any.  Other columns are ignored;
    an empty table gives no rows.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string())])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "_spans"))):
                words = text.as_py().encode().split()
                kept = _kept_words(words, spans.as_py() or [], size)
                out.append((doc_id.as_py(), len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(F.col(text_col)).alias("text"))
    return with_repeated_spans(rows, size, "doc_id", "text").mapInArrow(
        summarize, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated_spans(docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the texts.

    Texts without a repeated passage stay as they are, white space included.
    Of others the words left are kept with the white space that followed them.
    Texts of which nothing is left are dropped.
    """
    def cut(text: str | None, spans: list[dict] | None) -> str | None:
        if not spans:
            return text
        pieces = re.findall(rb"[^ \t-\r]+[ \t-\r]*", text.encode())
        return b"".join(_kept_words(pieces, spans, size)).decode()

    # The documents' own columns stay apart from those added on the way.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    marked = with_repeated_spans(rows, size, "id", "text")
    # Not to be computed again in the filter below.
    once = F.udf(cut, "string", useArrow=True).asNondeterministic()
    left = marked.withColumn("text", once("text", "_spans")).where(F.col("_spans").isNull() | (F.col("text") != ""))
    return left.select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
