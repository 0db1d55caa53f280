"""How many word pieces a text has, without building the pieces.

Every word, led by a space, is cut greedily: the longest piece of the
vocabulary that starts it, then the longest that starts the rest, and so on.
The vocabulary is a trie.  Where a word leaves the trie, the node's failure
link leads to the node of what remains once the pieces certain by then are
taken, and the node holds how many those are.  Each byte is thus read once, and
the length of a word in pieces is a sum over the links followed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import text_or_empty, text_slices, word_table


class PieceCounter:
    """Counts greedy pieces of many words at once."""

    def __init__(self, vocabulary: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        is_piece = [False]
        # Single bytes are always pieces, so no word is left over.
        for piece in [*vocabulary, *(bytes([b]) for b in range(256))]:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    is_piece.append(False)
                node = children[node][byte]
            is_piece[node] = True
        is_piece[0] = False
        failure, popped = [0] * len(children), [0] * len(children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in children[parent].items():
                    below.append(node)
                    if is_piece[node]:
                        popped[node] = 1
                        continue
                    rest, count = failure[parent], popped[parent]
                    while byte not in children[rest]:
                        rest, count = failure[rest], count + popped[rest]
                    failure[node], popped[node] = children[rest][byte], count
            level = below
        edges = sorted((node << 8 | byte, child) for node, c in enumerate(children) for byte, child in c.items())
        self.edges, self.targets = (np.array(c, np.int64) for c in zip(*edges))
        self.failure, self.popped = np.array(failure, np.int64), np.array(popped, np.int64)

    def _step(self, states: np.ndarray, counts: np.ndarray, data: np.ndarray) -> None:
        """Read one byte in every word, following failure links where the trie ends."""
        waiting = np.arange(len(states))
        while len(waiting):
            edge = states[waiting] << 8 | data[waiting]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            found = self.edges[at] == edge
            states[waiting[found]] = self.targets[at[found]]
            waiting = waiting[~found]
            counts[waiting] += self.popped[states[waiting]]
            states[waiting] = self.failure[states[waiting]]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word ``data[start:end]``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first
        begin, length = starts[order], (ends - starts)[order]
        states, counts = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int64)
        self._step(states, counts, np.full(len(begin), ord(" ")))
        for i in range(int(length[0]) if len(length) else 0):
            live = int(np.searchsorted(-length, -i, side="left"))
            self._step(states[:live], counts[:live], data[begin[:live] + i].astype(np.int64))
        while states.any():
            counts += self.popped[states]
            states = self.failure[states]
        out = np.empty_like(counts)
        out[order] = counts
        return out


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a ``.tiktoken`` file, one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def piece_counts(docs: DataFrame, vocabulary: Iterable[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_pieces`` per row.

    NULL and empty texts have none of either.  Repeated rows are counted each.
    Other columns are ignored; an empty table gives no rows.
    """
    counter = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))
    names = ["doc_id", "n_words", "n_pieces"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in text_slices(batch, "text"):
                table = word_table(piece.column("text"))
                # Each distinct word is read once.
                _, at, which = np.unique(table.hashes, return_index=True, return_inverse=True)
                pieces = counter.value.count(table.data, table.starts[at], table.ends[at])[which]
                through = np.concatenate([[0], np.cumsum(pieces)]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    piece.column("doc_id"), pa.array(np.diff(table.first).astype(np.int64)), pa.array(np.diff(through[table.first]))], names)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(F.col(text_col)).alias("text")) \
        .mapInArrow(count, "doc_id long, n_words long, n_pieces long")
