"""Words of a text: runs of characters other than ASCII white space.

The column functions stay in Spark SQL.  ``word_table`` does the same for an
Arrow array of texts with NumPy, giving every word a 64-bit hash without
creating a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array; NULL has none."""
    spaced = F.translate(text_or_empty(text), WHITE_SPACE[1:], " " * (len(WHITE_SPACE) - 1))
    return F.array_remove(F.split(spaced, " "), "")


def word_count(text: Column) -> Column:
    """How many words a text has, as a long; NULL has none."""
    return F.size(words_of(text)).cast("long")


class WordTable(NamedTuple):
    """Words of a batch of texts, in order."""

    hashes: np.ndarray  # one 64-bit hash per word
    first: np.ndarray  # for each text the index of its first word, then the number of words
    data: np.ndarray  # UTF-8 bytes of the batch
    starts: np.ndarray  # where each word begins and ends in ``data``
    ends: np.ndarray


_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITE_SPACE.encode())] = True
_BYTE_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=8)
def _powers(base: int, at_least: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(base, -1, 1 << 64)
    out = []
    for b in (base, inverse):
        p = np.full(at_least, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2**64 for ``i`` below ``n`` (or more)."""
    return _powers(base, 1 << max(16, int(n - 1).bit_length()))


def mixed(h: np.ndarray, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(factor)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def word_table(texts: pa.Array) -> WordTable:
    """Split and hash the words of non-NULL texts; equal words get equal hashes everywhere."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return WordTable(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint8), none, none)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    edges = np.unique(offsets - offsets[0])
    space = _IS_SPACE[data]
    after_break = np.concatenate([[True], space[:-1]])
    after_break[edges[:-1]] = True
    before_break = np.concatenate([space[1:], [True]])
    before_break[edges[1:] - 1] = True
    starts = np.flatnonzero(after_break & ~space)
    ends = np.flatnonzero(before_break & ~space) + 1
    up, down = powers(_BYTE_BASE, len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return WordTable(hashes, np.searchsorted(starts, offsets - offsets[0]), data, starts, ends)


def window_hashes(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words; empty when there are fewer words."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(base, len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[:len(hashes)], out=sums[1:])
    return mixed((sums[size:] - sums[:n]) * down[:n])


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most about ``max_bytes`` of text, whole texts only."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    begin = 0
    filled = np.cumsum(sizes)
    while begin < batch.num_rows:
        done = filled[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(filled, done + max_bytes, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
