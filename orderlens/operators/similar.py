"""Pairs of short texts a few edits apart, found by the pieces they share.

A text cut into one piece more than the allowed edits keeps at least one piece
whole in every text that near.  Texts are joined on their pieces, so only those
sharing one at a fitting place are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(length: Column, part: int, max_edits: int) -> tuple[Column, Column]:
    """Start (from 0) and size of a piece of a text with ``length`` characters."""
    start, end = (F.floor(length * i / F.lit(max_edits + 1)).cast("int") for i in (part, part + 1))
    return start, end - start


def similar_texts(texts: DataFrame, group: str, text: str, max_edits: int) -> DataFrame:
    """Pairs of different texts of one ``group`` at most ``max_edits`` apart.

    An edit inserts, deletes or replaces one character.  ``texts`` holds each
    (group, text) once, neither NULL.  Returns the group, ``text_a``, ``text_b``
    and ``edits``, each pair once, the shorter text first.
    """
    length, whole = F.char_length(text), F.col(text)
    pieces, probes = [], []
    for part in range(max_edits + 1):
        start, size = _piece(length, part, max_edits)
        pieces.append(F.struct(length.alias("length"), F.lit(part).alias("part"), F.substring(whole, start + 1, size).alias("piece")))
        for longer_by in range(max_edits + 1):
            start, size = _piece(length - longer_by, part, max_edits)
            # Some whole piece has as many edits before it as its number, at most; the others come after it.
            after = max_edits - part
            for shift in range(max(-part, longer_by - after), min(part, longer_by + after) + 1):
                at = start + shift
                fits = (length >= longer_by) & (at >= 0) & (at + size <= length)
                probes.append(F.when(fits, F.struct(
                    (length - longer_by).alias("length"), F.lit(part).alias("part"), F.substring(whole, at + 1, size).alias("piece"))))
    shorter = texts.select(group, whole.alias("text_a"), F.inline(F.array(*pieces)))
    longer = texts.select(group, whole.alias("text_b"), F.inline(F.array_distinct(F.array_compact(F.array(*probes)))))
    edits = F.levenshtein("text_a", "text_b", max_edits)
    # Texts of one length meet both ways round; one is enough.
    once = (F.char_length("text_a") < F.char_length("text_b")) | (F.col("text_a") < F.col("text_b"))
    return shorter.join(longer, [group, "length", "part", "piece"]).where(once) \
        .select(group, "text_a", "text_b", edits.alias("edits")).where(F.col("edits") >= 0).distinct()
