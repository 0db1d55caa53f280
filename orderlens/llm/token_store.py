"""Token ids on disk with direct access to any token.

Ids are kept as directly addressable codes.  The low bits of every id form the
first level; a bitmap marks the ids that have higher bits, and those bits form
the next level, and so on.  A rank directory (marks before every block of 512)
tells where a marked id continues, so one token is read with a few lookups and
nothing around it is decoded.

A store is a Parquet table of segments in document order.  Each segment holds
the codes of whole documents, their ids and lengths, and its place among all
tokens, so readers find a token's segment by a range filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tokens import ENCODED_BYTES, encoder
from orderlens.llm.words import text_or_empty, text_slices

# Bits of each level, lowest first.  Frequent tokens have small ids and stay on
# the first level.
LEVEL_BITS = (10, 6, 16)
RANK_BLOCK = 512
SEGMENT_TOKENS = 1 << 18

LEVEL_TYPE = pa.struct([("bits", pa.int32()), ("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL_TYPE)),
])
SEGMENT_DDL = (
    "part int, segment int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "levels array<struct<bits:int,chunks:binary,more:binary,ranks:binary>>"
)


def _packed(values: np.ndarray, bits: int) -> bytes:
    shifts = np.arange(bits, dtype=np.uint32)
    return np.packbits((values[:, None] >> shifts & np.uint32(1)).astype(np.uint8), bitorder="little").tobytes()


def _unpacked(packed: bytes, bits: int, count: int) -> np.ndarray:
    flat = np.unpackbits(np.frombuffer(packed, np.uint8), count=count * bits, bitorder="little")
    out = np.zeros(count, np.uint32)
    for i in range(bits):
        out |= flat[i::bits].astype(np.uint32) << np.uint32(i)
    return out


def encode_levels(ids: np.ndarray, level_bits: Sequence[int] = LEVEL_BITS) -> list[dict]:
    """The levels of a run of ids below ``2 ** sum(level_bits)``."""
    rest, levels = ids.astype(np.uint32), []
    for bits in level_bits:
        more = rest >> np.uint32(bits) > 0
        marks = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64) if len(more) else more
        levels.append({
            "bits": bits,
            "chunks": _packed(rest & np.uint32((1 << bits) - 1), bits),
            "more": np.packbits(more, bitorder="little").tobytes(),
            "ranks": (np.cumsum(marks) - marks).astype("<u4").tobytes(),
        })
        rest = rest[more] >> np.uint32(bits)
        if not len(rest):
            return levels
    raise ValueError(f"ids need more than {sum(level_bits)} bits")


def decode_levels(levels: Sequence[dict], count: int) -> np.ndarray:
    """All ``count`` ids of a segment."""
    ids, at, shift = np.zeros(count, np.uint32), np.arange(count), 0
    for level in levels:
        ids[at] |= _unpacked(level["chunks"], level["bits"], len(at)) << np.uint32(shift)
        at = at[np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(at), bitorder="little").astype(bool)]
        shift += level["bits"]
    return ids


def token_at(levels: Sequence[dict], index: int) -> int:
    """One id of a segment, read without decoding its neighbours."""
    value = shift = 0
    for level in levels:
        bits = level["bits"]
        first, last = index * bits // 8, ((index + 1) * bits + 7) // 8
        chunk = int.from_bytes(level["chunks"][first:last], "little") >> (index * bits - first * 8)
        value |= (chunk & ((1 << bits) - 1)) << shift
        if not level["more"][index // 8] >> (index % 8) & 1:
            return value
        block = index // RANK_BLOCK
        rank = int.from_bytes(level["ranks"][block * 4:block * 4 + 4], "little")
        marks = int.from_bytes(level["more"][block * RANK_BLOCK // 8:index // 8 + 1], "little")
        index = rank + (marks & ((1 << (index - block * RANK_BLOCK)) - 1)).bit_count()
        shift += bits
    return value


def write_token_store(docs: DataFrame, path: str, tokenizer_path: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, end it with ``end_id``, and write all ids to ``path`` by ascending document id.

    A NULL or empty text has the end id alone.  Rows with a NULL id come
    first; rows sharing an id follow each other, each with its own entry.
    Other columns are ignored.  An empty table gives an empty store.
    """
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), text_or_empty(F.col(text_col)).alias("text")) \
        .repartitionByRange(F.col("id").asc_nulls_first()) \
        .sortWithinPartitions(F.col("id").asc_nulls_first(), F.xxhash64("text")) \
        .withColumn("part", F.spark_partition_id())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int | None] = []
        texts: list[bytes] = []
        part = segment = start = filled = 0

        def flush() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(texts), "<u4")
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": segment, "part_start": start, "n_tokens": len(tokens), "doc_ids": ids,
                "doc_tokens": [len(t) // 4 for t in texts], "levels": encode_levels(tokens),
            }], schema=SEGMENT_SCHEMA)

        for batch in batches:
            for piece in text_slices(batch, "text", ENCODED_BYTES):
                part = piece.column("part")[0].as_py()
                encoded = encoder(tokenizer_path).encode(piece.column("text").to_pylist())
                for doc_id, tokens in zip(piece.column("id").to_pylist(), encoded):
                    ids.append(doc_id)
                    texts.append(tokens + end)
                    filled += len(tokens) // 4 + 1
                    if filled >= SEGMENT_TOKENS:
                        yield flush()
                        segment, start, filled, ids, texts = segment + 1, start + filled, 0, [], []
        if ids:
            yield flush()

    ordered.mapInArrow(encode, SEGMENT_DDL).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of tokens in all segments before each."""
    segments = spark.read.schema(SEGMENT_DDL).parquet(path)
    # One row per written file.
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("_tokens")).select("part", F.coalesce(F.sum("_tokens").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return segments.join(F.broadcast(parts), "part") \
        .withColumn("start", F.col("_before") + F.col("part_start")).drop("_before", "part_start")


def document_checksums(segments: DataFrame) -> DataFrame:
    """Per stored document its first token's place, its length and the CRC-32 of its ids.

    The checksum is over the decoded ids as little-endian unsigned 32-bit
    integers.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                data = memoryview(decode_levels(row["levels"], row["n_tokens"]).astype("<u4").tobytes())
                lengths = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(data[4 * (e - n):4 * e]) for n, e in zip(lengths.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                    pa.array(lengths), pa.array(crcs, pa.int64()),
                ], schema=schema)

    return segments.select("doc_ids", "doc_tokens", "n_tokens", "start", "levels") \
        .mapInArrow(check, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_tokens(segments: DataFrame, positions: Sequence[int]) -> dict[int, int]:
    """The ids at some places among all tokens; places outside the store are left out.

    Each place reads its own segment only, and within it only the token asked for.
    """
    wanted = F.array(*[F.lit(int(p)).cast("long") for p in positions])
    inside = F.filter(wanted, lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))
    schema = pa.schema([("position", pa.int64()), ("token", pa.int64())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [{"position": p, "token": token_at(row["levels"], p - row["start"])} for p in row["places"]], schema=schema)

    found = segments.withColumn("places", inside).where(F.size("places") > 0) \
        .select("places", "start", "levels").mapInArrow(look_up, "position long, token long")
    return {r.position: r.token for r in found.collect()}
