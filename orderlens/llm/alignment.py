"""Aligning the tokens of two tokenizers over the same texts.

Two tokenizers cut a text at different places.  Where both end a token at the
same byte, the text can be cut into groups that neither crosses.  Tokens whose
bytes overlap are linked, and how often two ids are linked in the whole corpus
tells which id of one vocabulary stands for which id of the other.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import stored_table
from orderlens.llm.tokens import CACHED_WORDS
from orderlens.llm.words import text_slices

# Text whose links are numbered together: id pairs travel once per slice, not once per document.
SLICE_BYTES = 8 << 20
# Byte-level vocabularies of this kind split texts by this pattern before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters beyond Latin letters and common punctuation.
WIDE = re.compile(r"[^\x00-ɏ‐-‧‰-⁞]")
RUN = 1000


def byte_alphabet() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def is_unusual(text: str) -> bool:
    """Whether a text may hold characters that regex libraries class differently, or very long runs.

    Long runs without a space, or of white space alone, take the fast encoder
    quadratic time.  Every run of twice ``RUN`` characters fills one block of ``RUN``.
    """
    return not text.isascii() and WIDE.search(text) is not None or any(
        text.find(" ", k, k + RUN) < 0 or text[k:k + RUN].isspace() for k in range(0, len(text) - RUN + 1, RUN))


class ByteTokens:
    """Ids of a byte-level BPE file (``tokenizers`` JSON); special tokens inside texts are plain text.

    The merges of such a file are numbered in the order of their ids, so
    ``tiktoken`` gives the same ids, several times faster.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        alphabet = byte_alphabet()
        self.bytes = np.full(self.whole.get_vocab_size(), b"", dtype=object)
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in special else bytes(alphabet[c] for c in token)
        ranks = {self.bytes[i]: i for token, i in vocabulary.items() if token not in special}
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.asarray(self.whole.encode(t, add_special_tokens=False).ids, np.int64) if is_unusual(t)
            else np.asarray(self.fast.encode_ordinary(t), np.int64)
            for t in texts
        ]


class PieceTokens:
    """Ids of a SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = range(self.model.get_piece_size())
        self.bytes = np.full(len(pieces), b"", dtype=object)
        for i in pieces:
            piece = self.model.id_to_piece(i)
            self.bytes[i] = bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
        # If no piece goes on past the end of a word, each word's pieces depend on that word alone.
        self._by_word = not any(re.search("[^▁]▁", self.model.id_to_piece(i)) for i in pieces)
        self._known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(ids, np.int32).tobytes() for ids in self.model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        single = [self._by_word and "  " not in t and t[:1] != " " and t[-1:] != " " for t in texts]
        words = [t.split(" ") if s else [] for t, s in zip(texts, single)]
        if len(self._known) > CACHED_WORDS:
            self._known = {}
        new = list(set().union(*words) - self._known.keys())
        self._known.update(zip(new, self._ids(new)))
        whole = iter(self._ids([t for t, s in zip(texts, single) if not s]))
        ids = (b"".join(map(self._known.__getitem__, w)) if s else next(whole) for w, s in zip(words, single))
        return [np.frombuffer(x, np.int32).astype(np.int64) for x in ids]


@lru_cache(maxsize=1)
def tokenizer_pair(byte_file: str, piece_file: str) -> tuple[ByteTokens, PieceTokens]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteTokens(byte_file), PieceTokens(piece_file)


def _shared_near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of ``a`` the index of a value that ``b`` has too, near its middle; -1 if it has none.

    The middle is looked up in ``b`` by bisection.  Intervals where that fails
    look at twice as many neighbours each time, on both sides.
    """
    middle = (low + high) // 2
    found = np.where(b[np.searchsorted(b, a[middle])] == a[middle], middle, -1)
    reach = 1
    open_ = np.flatnonzero((found < 0) & (high - low > 2))
    while len(open_):
        for sign in (-1, 1):
            near = middle[open_] + sign * reach
            far = np.clip(middle[open_] + sign * (2 * reach - 1), low[open_] + 1, high[open_] - 1)
            sizes = np.maximum((far - near) * sign + 1, 0)
            owner = np.repeat(open_, sizes)
            step = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            at = middle[owner] + sign * (reach + step)
            hit = b[np.searchsorted(b, a[at])] == a[at]
            # Written from far to near, so the nearest hit stays.
            found[owner[hit][::-1]] = at[hit][::-1]
            open_ = open_[found[open_] < 0]
        reach *= 2
        open_ = open_[(middle - low > reach)[open_] | (high - middle > reach)[open_]]
    return found


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Indices of all values of ``a`` that are also in ``b``, by divide and conquer.

    ``a`` and ``b`` rise strictly.  Each interval ``(low, high]`` of indices of
    ``a`` ends at a shared value; it is cut at a shared value near its middle
    and both halves are treated alike, all intervals of one depth at a time.
    Intervals without an inner cut stay whole.
    """
    cuts = [high]
    while len(low):
        wide = high - low > 1
        low, high = low[wide], high[wide]
        middle = _shared_near_middle(a, b, low, high)
        cut = middle >= 0
        cuts.append(middle[cut])
        low, high = np.concatenate([low[cut], middle[cut]]), np.concatenate([middle[cut], high[cut]])
    return np.sort(np.concatenate(cuts))


class _Slice:
    """Numbers the id pairs of the documents of one slice, most of which repeat."""

    def __init__(self, number: int):
        self.number, self.rows, self.links, self.size = number, [], [], 0

    def finish(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        place, pairs = pd.factorize(np.concatenate(self.links))
        counts = np.bincount(place, minlength=len(pairs))
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        ends = np.cumsum([len(x) for x in self.links])
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        links = pa.ListArray.from_arrays(pa.array(offsets), pa.array(rank[place]))
        n = len(self.rows)
        ids = pa.array([r[0] for r in self.rows], schema.field("id").type)
        facts = [pa.array([r[i] for r in self.rows], schema.field(i + 1).type) for i in range(1, 5)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([self.number] * n, pa.int64()), ids, *facts, links,
             pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.int64()))], schema=schema)
        yield pa.RecordBatch.from_arrays(
            [pa.array([self.number], pa.int64()), *[pa.nulls(1, schema.field(i).type) for i in range(1, 7)],
             pa.array([pairs[order]], pa.list_(pa.int64())), pa.array([counts[order]], pa.list_(pa.int64()))], schema=schema)


def _aligned(texts: list[str | None], byte_tokens: ByteTokens, piece_tokens: PieceTokens, digest: bool):
    """For each text its numbers of tokens and groups, its groups as text, and its links as pairs of ids."""
    none = np.zeros(0, np.int64)
    out = [(0, 0, 0, "", none)] * len(texts)
    filled = [i for i, t in enumerate(texts) if t]
    a_ids = byte_tokens.encode([" " + texts[i] for i in filled])
    b_ids = piece_tokens.encode([texts[i] for i in filled])
    same = []
    for place, (i, a, b) in enumerate(zip(filled, a_ids, b_ids)):
        raw = (" " + texts[i]).encode()
        if b"".join(byte_tokens.bytes[a].tolist()) == raw == b"".join(piece_tokens.bytes[b].tolist()):
            same.append(place)
    if not same:
        return out
    a_ids, b_ids = [a_ids[p] for p in same], [b_ids[p] for p in same]
    a_last, b_last = np.cumsum([len(x) for x in a_ids]) - 1, np.cumsum([len(x) for x in b_ids]) - 1
    a, b = np.concatenate(a_ids), np.concatenate(b_ids)
    a_ends, b_ends = np.cumsum(_lengths(byte_tokens)[a]), np.cumsum(_lengths(piece_tokens)[b])

    # Texts follow each other, so the end of each text is a shared end.
    cuts = shared_ends(a_ends, b_ends, np.concatenate([[-1], a_last[:-1]]), a_last)
    b_cuts = np.searchsorted(b_ends, a_ends[cuts])
    # Within a group, the end of either token starts the next link.
    own = np.searchsorted(a_ends, np.delete(b_ends, b_cuts))
    ends_a, ends_b = np.ones(len(a_ends) + len(own), np.int64), np.zeros(len(a_ends) + len(own), np.int64)
    own += np.arange(len(own))
    ends_a[own], ends_b[own] = 0, 1
    a_link = np.flatnonzero(ends_a)
    ends_b[a_link[cuts]] = 1
    links = a[np.cumsum(ends_a) - ends_a] << 32 | b[np.cumsum(ends_b) - ends_b]

    # Groups are written "a,a|b;": each token with the mark behind it, A's tokens before B's.
    closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    closes_a[cuts] = closes_b[b_cuts] = 1
    a_group, b_group = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    written = np.empty(len(a) + len(b), dtype=object)
    written[np.arange(len(a)) + np.concatenate([[0], b_cuts + 1])[a_group]] = _marked(len(byte_tokens.bytes), "|")[closes_a, a]
    written[np.arange(len(b)) + (cuts + 1)[b_group]] = _marked(len(piece_tokens.bytes), ";")[closes_b, b]

    link_last = a_link[a_last]
    group_last = np.searchsorted(cuts, a_last)
    previous = (-1, -1, -1, -1)
    for p, *last in zip(same, a_last.tolist(), b_last.tolist(), group_last.tolist(), link_last.tolist()):
        n_a, n_b, n_groups, _ = (x - y for x, y in zip(last, previous))
        groups = b"".join(written[previous[0] + previous[1] + 2:last[0] + last[1] + 2].tolist())[:-1]
        shown = sha256(groups).hexdigest() if digest else groups.decode()
        out[filled[p]] = (n_a, n_b, n_groups, shown, links[previous[3] + 1:last[3] + 1])
        previous = last
    return out


def _lengths(tokens: ByteTokens | PieceTokens) -> np.ndarray:
    if not hasattr(tokens, "lengths"):
        tokens.lengths = np.array([len(x) for x in tokens.bytes], np.int64)
    return tokens.lengths


@lru_cache(maxsize=4)
def _marked(ids: int, close: str) -> np.ndarray:
    """Every id as text, followed by a comma (row 0) or by ``close`` (row 1)."""
    return np.array([[f"{i}{mark}".encode() for i in range(ids)] for mark in (",", close)], dtype=object)


def align_tokens(
    docs: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text",
    digest: bool = False,
) -> DataFrame:
    """Align a byte-level tokenizer (A) with a SentencePiece model (B) over every text.

    Per row of ``docs``: the id, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``groups`` as text (``a1,a2|b1;a3|b2,b3``: ids of A and B per group in
    order), ``n_links`` between overlapping tokens, ``n_best`` links whose pair
    of ids is the most frequent one for its B id in the whole corpus (ties
    included), and ``count_sum``, the corpus-wide counts of all its links added
    up.  With ``digest`` the column ``groups`` holds the SHA-256 of that text
    instead, in hex, and the long texts are never stored.

    NULL and empty texts, and texts that B does not give back byte for byte,
    have no tokens: their numbers are 0 and ``groups`` is ''.  Repeated rows and
    ids count as often as they occur.  Other columns of ``docs`` are not read.

    Texts are aligned once and stored with their links.  Pairs are counted per
    slice of some megabytes of text before they are shuffled, so a pair that
    occurs everywhere costs one row per slice.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    columns = (f"slice long, id {id_type}, n_a long, n_b long, n_groups long, groups string, links array<int>,"
               " pairs array<long>, pair_links array<long>")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizer_pair(byte_file, piece_file)
        number = TaskContext.get().partitionId() << 32
        current, schema = _Slice(number), None
        for batch in batches:
            schema = schema or pa.schema([
                ("slice", pa.int64()), ("id", batch.schema.field("id").type), ("n_a", pa.int64()), ("n_b", pa.int64()),
                ("n_groups", pa.int64()), ("groups", pa.string()), ("links", pa.list_(pa.int32())),
                ("pairs", pa.list_(pa.int64())), ("pair_links", pa.list_(pa.int64()))])
            for part in text_slices(batch, "text"):
                texts = part.column("text").to_pylist()
                for row_id, (*facts, links) in zip(part.column("id").to_pylist(), _aligned(texts, *tokenizers, digest)):
                    current.rows.append((row_id, *facts))
                    current.links.append(links)
                current.size += part.column("text").nbytes
                if current.size >= SLICE_BYTES:
                    yield from current.finish(schema)
                    number += 1
                    current = _Slice(number)
        if current.rows:
            yield from current.finish(schema)

    aligned = stored_table(source.mapInArrow(align, columns), "aligned-tokens")
    numbered = aligned.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "pair_links")).alias("place", "p"))
    numbered = numbered.select("slice", "place", F.col("p.pairs").alias("pair"), F.col("p.pair_links").alias("n"))
    # One B id has at most as many partners as A has ids, so this window stays small.
    partners = Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF))
    counts = numbered.groupBy("pair").agg(F.sum("n").alias("n")).withColumn("best", F.col("n") == F.max("n").over(partners))
    known = numbered.select("slice", "place", "pair").join(counts, "pair").select(F.col("slice").alias("of"), "place", "n", "best")
    rows = aligned.where("pairs is null").drop("pairs", "pair_links")

    def add_up(left: pa.Table, right: pa.Table) -> pa.Table:
        place = right.column("place").to_numpy()
        values = np.zeros((2, len(place)), np.int64)
        values[0, place] = right.column("best").to_numpy()
        values[1, place] = right.column("n").to_numpy()
        sums = []
        for chunk in left.column("links").chunks:
            offsets = chunk.offsets.to_numpy() - chunk.offsets[0].as_py()
            totals = np.zeros((2, len(offsets) and offsets[-1] + 1), np.int64)
            np.cumsum(values[:, chunk.flatten().to_numpy()], axis=1, out=totals[:, 1:])
            sums.append(np.vstack([np.diff(offsets), np.diff(totals[:, offsets], axis=1)]))
        n_links, n_best, count_sum = np.hstack(sums)
        kept = left.select(["id", "n_a", "n_b", "n_groups", "groups"])
        for name, column in (("n_links", n_links), ("n_best", n_best), ("count_sum", count_sum)):
            kept = kept.append_column(name, pa.array(column, pa.int64()))
        return kept

    out = f"id {id_type}, n_a long, n_b long, n_groups long, groups string, n_links long, n_best long, count_sum long"
    return rows.groupBy("slice").cogroup(known.groupBy("of")).applyInArrow(add_up, out).withColumnRenamed("id", id_column)
