"""Packing tokens into fixed-length sequences that all hold the target mixture.

Sources are served by deficit round-robin.  Every source earns credit for each
token that is packed, in proportion to its share, and is served one quantum of
tokens whenever its credit reaches half a quantum.  The ``c``-th quantum of a
source is therefore due at the moment ``(c + 1/2) / share``.  Ordering all
quanta by that moment gives the same service as a loop over the queues, and a
source's deficit carries over from sequence to sequence and from one range of
sequences to the next, whichever task packs them.

Documents are read as one stream of tokens per source and cut freely, so
quanta are full and sequences too.  What is left of each queue at the end of an
input partition is less than a quantum; a source's ends are joined to further
quanta, due after its others.  At most one short quantum per source remains;
these fill the last sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import running_totals, stored_table
from orderlens.llm.tokens import ENCODED_BYTES, encoder
from orderlens.llm.words import text_or_empty, text_slices
from orderlens.sources.tables import materialize

PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                   ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("at", pa.int64())])
QUANTUM_SCHEMA = pa.schema([("part", pa.int32()), ("source", pa.string()), ("turn", pa.int64()), ("n_tokens", pa.int64()),
                            ("pieces", pa.list_(PIECE)), ("ids", pa.binary())])
PIECE_DDL = "struct<doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,at:bigint>"
QUANTUM_DDL = f"part int, source string, turn bigint, n_tokens bigint, pieces array<{PIECE_DDL}>, ids binary"


class _Queue:
    """The end of one source's token stream that does not fill a quantum yet."""

    def __init__(self) -> None:
        self.turn, self.filled = 0, 0
        self.pieces: list[tuple] = []
        self.ids: list[bytes] = []


def source_quanta(docs: DataFrame, tokenizer_path: str, end_id: int, quantum: int,
                  id_col: str, text_col: str, source_col: str, with_ids: bool = False) -> DataFrame:
    """Cut every source's tokens into quanta of ``quantum`` tokens, within each input partition.

    A row has the pieces of documents in one quantum.  The shorter last quantum
    of each source and partition also carries its token ids; ``with_ids``, all do.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                       text_or_empty(F.col(text_col)).alias("text"), F.spark_partition_id().alias("part"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queues: dict[str | None, _Queue] = {}
        out: list[tuple] = []
        part = 0

        def table() -> pa.RecordBatch:
            columns = [pa.array(list(c), f.type) for c, f in zip(zip(*out), QUANTUM_SCHEMA)]
            return pa.RecordBatch.from_arrays(columns, schema=QUANTUM_SCHEMA)

        for batch in batches:
            for slice_ in text_slices(batch, "text", ENCODED_BYTES):
                part = slice_.column("part")[0].as_py()
                encoded = encoder(tokenizer_path).encode(slice_.column("text").to_pylist())
                for doc_id, source, ids in zip(slice_.column("doc_id").to_pylist(), slice_.column("source").to_pylist(), encoded):
                    ids += end
                    total, start = len(ids) // 4, 0
                    queue = queues.setdefault(source, _Queue())
                    while start < total:
                        length = min(total - start, quantum - queue.filled)
                        taken = ids[4 * start:4 * (start + length)]
                        queue.pieces.append((doc_id, start, length, zlib.crc32(taken), total, queue.filled))
                        queue.filled += length
                        start += length
                        if queue.filled == quantum:
                            whole = b"".join([*queue.ids, taken]) if with_ids else None
                            out.append((part, source, queue.turn, quantum, _pieces(queue.pieces), whole))
                            queue.turn, queue.filled, queue.pieces, queue.ids = queue.turn + 1, 0, [], []
                        else:
                            queue.ids.append(taken)
                if out:
                    yield table()
                    out = []
        for source, queue in queues.items():
            if queue.filled:
                out.append((part, source, queue.turn, queue.filled, _pieces(queue.pieces), b"".join(queue.ids)))
                if len(out) == 4096:
                    yield table()
                    out = []
        if out:
            yield table()

    return rows.mapInArrow(cut, QUANTUM_DDL)


def _pieces(pieces: list[tuple]) -> list[dict]:
    names = [f.name for f in PIECE]
    return [dict(zip(names, p)) for p in pieces]


def _scheduled(quanta: DataFrame, quantum: int, weights: DataFrame | None) -> DataFrame:
    """Quanta with the moment each is due (``due``), their ``turn`` counted over all partitions.

    Ends follow the full quanta of their source as one stream.  An end that
    reaches into the next quantum gives two rows; ``begin`` and ``stop`` tell
    which of its tokens a row stands for.  ``short`` marks a source's last
    quantum if it is not full.
    """
    # Earlier partitions of a source come first in its stream; one row per source and partition.
    stream = Window.partitionBy("source")
    earlier = stream.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    is_end = F.col("ids").isNotNull()
    begun = quanta.groupBy("source", "part").agg(
        F.count_if(~is_end).alias("quanta"), F.sum(F.when(is_end, F.col("n_tokens")).otherwise(0)).alias("rest"),
    ).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"),
        F.coalesce(F.sum("quanta").over(earlier), F.lit(0)).alias("begun"), F.sum("quanta").over(stream).alias("full"),
        F.coalesce(F.sum("rest").over(earlier), F.lit(0)).alias("rest_before"), F.sum("rest").over(stream).alias("rest"),
    ).withColumn("share", F.col("full") + F.col("rest") / quantum)
    if weights is not None:
        given = weights.select(F.col("source").alias("_given"), "weight")
        begun = begun.join(given, begun["_source"].eqNullSafe(given["_given"]), "left") \
            .withColumn("share", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-9))).drop("_given", "weight")
    begun = stored_table(begun, "queue-starts")
    joined = quanta.join(begun, quanta.source.eqNullSafe(begun["_source"]) & (quanta.part == begun["_part"]))
    room = F.when(is_end, quantum - F.col("rest_before") % quantum).otherwise(F.lit(quantum)).cast("long")
    ranges = F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.least("n_tokens", room).alias("stop")),
                     F.struct(room.alias("begin"), F.col("n_tokens").alias("stop")))
    after_full = F.floor((F.col("rest_before") + F.col("r.begin")) / quantum)
    return joined.withColumn("r", F.explode(F.filter(ranges, lambda r: r["begin"] < r["stop"]))).select(
        "part", "source", "pieces", "ids", F.col("turn").alias("own_turn"), "r.begin", "r.stop", "share", (F.col("r.stop") - F.col("r.begin")).alias("n_tokens"),
        F.when(is_end, F.col("full") + after_full).otherwise(F.col("begun") + F.col("turn")).alias("turn"),
        (is_end & (after_full == F.floor(F.col("rest") / quantum))).alias("short"),
    ).withColumn("due", (F.col("turn") + 0.5) / F.col("share")).drop("share")


def _cut_ends(placed: DataFrame, length: int) -> DataFrame:
    """Pieces of the ends, cut again where a quantum or a sequence ends."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                for p in row["pieces"]:
                    done, last = max(row["begin"] - p["at"], 0), min(p["length"], row["stop"] - p["at"])
                    while done < last:
                        at = row["position"] + p["at"] + done - row["begin"]
                        n = min(last - done, length - at % length)
                        first = p["at"] + done
                        ids = row["ids"][4 * first:4 * (first + n)]
                        out.append((p["doc_id"], p["start"] + done, n, zlib.crc32(ids), p["doc_tokens"], at // length, at % length, ids))
                        done += n
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), pa.binary() if i == 7 else pa.int64()) for i, c in enumerate(zip(*out) if out else [[]] * 8)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

    return placed.select("pieces", "ids", "begin", "stop", "position").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096, quantum: int = 256,
         weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text",
         source_col: str = "source", with_ids: bool = False) -> DataFrame:
    """Pack all documents, each ended by ``end_id``, into sequences of ``length`` tokens.

    Every token lies in exactly one piece.  A row is one piece: ``doc_id``,
    ``start`` (tokens of its document before it), ``length``, ``ids_crc32``
    (CRC-32 of its ids as little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  ``with_ids``
    adds ``ids``, the piece's ids in that form: the ``ids`` of a sequence's rows
    by ``offset``, joined, are the sequence.  All sequences are full but the last.  ``length`` must be a multiple of
    ``quantum``.

    ``weights`` (``source``, ``weight``) sets the mixture; without it, each
    source's share of all tokens does, and every source lasts to the end.  A
    source that runs out leaves its share to the others; one that weighs 0 or is
    not listed comes after all others.  NULL is a source of
    its own.  NULL and empty texts consist of the end token.  Repeated rows are
    packed once each.  Other columns are ignored; an empty table gives no rows.
    """
    if length % quantum:
        raise ValueError("the sequence length must be a multiple of the quantum")
    quanta = source_quanta(docs, tokenizer_path, end_id, quantum, id_col, text_col, source_col, with_ids)
    quanta = stored_table(quanta, "token-quanta") if with_ids else materialize(quanta)
    # Ids of full quanta stay where they are until every quantum has its place.
    slim = quanta.withColumn("ids", F.when(F.col("n_tokens") < quantum, F.col("ids")))
    order = [F.col("short"), F.col("due"), F.col("source").asc_nulls_last(), F.col("turn"), F.col("part")]
    placed = running_totals(_scheduled(slim, quantum, weights), order, {"position": "n_tokens"})
    full = placed.where(F.col("ids").isNull()).drop("ids")
    ids = []
    if with_ids:
        tokens = quanta.where(F.col("n_tokens") == quantum).select(
            F.col("part").alias("_part"), F.col("source").alias("_source"), F.col("turn").alias("_turn"), "ids")
        full = full.join(tokens, (full.part == tokens["_part"]) & full.source.eqNullSafe(tokens["_source"]) & (full.own_turn == tokens["_turn"]))
        ids = [F.substring("ids", (4 * F.col("p.at") + 1).cast("int"), (4 * F.col("p.length")).cast("int")).alias("ids")]
    at = F.col("position") + F.col("p.at")
    whole = full.select("position", F.explode("pieces").alias("p"), *["ids" for _ in ids]).select(
        "p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens",
        F.floor(at / length).alias("sequence_id"), (at % length).alias("offset"), *ids)
    return whole.unionByName(_cut_ends(placed.where(F.col("ids").isNotNull()), length).select(*whole.columns))
