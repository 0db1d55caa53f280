"""Dialogues rendered from every participant's side.

For each participant the dialogue is written once with that speaker as the
assistant and all others as named users.  Only the assistant's own words and
the marker that ends its turn are to be learned; their places are the mask.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import running_totals

BEGIN, END = "<|im_start|>", "<|im_end|>"
# The role that sets a dialogue up; it keeps its name in every rendering.
SETUP_ROLE = "system"

SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32())])
SCHEMA = pa.schema([("conv_id", pa.int64()), ("assistant", pa.string()), ("part", pa.int32()), ("n_turns", pa.int32()),
                    ("text", pa.string()), ("trained", pa.list_(SPAN))])


def _plain(text: str) -> str:
    """Text in which a typed marker does not read as one of ours."""
    return text.replace("<|", "< |")


def _name(speaker: str) -> str:
    """A speaker's name on one line, so that it can't end its header."""
    return " ".join(_plain(speaker).split())


def render(turns: list[tuple[str | None, str | None]], assistant: str) -> tuple[str, list[dict]]:
    """The text of some turns (speaker, words) and the character spans to be learned."""
    out, spans, at = [], [], 0
    for speaker, words in turns:
        words = _plain(words or "")
        who = ("assistant" if speaker == assistant else SETUP_ROLE if speaker == SETUP_ROLE
               else f"user name={_name(speaker)}" if speaker is not None else "user")
        head, body = f"{BEGIN}{who}\n", f"{words}{END}"
        if speaker == assistant:
            spans.append({"start": at + len(head), "length": len(body)})
        out += [head, body, "\n"]
        at += len(head) + len(body) + 1
    return "".join(out), spans


def perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                 text_col: str = "text", part_turns: int | None = None) -> DataFrame:
    """One row per dialogue and participant, with the whole dialogue in one text.

    ``part_turns`` cuts dialogues into parts of up to so many turns.  Every later
    part begins with the dialogue's first system turn again.

    Columns: ``conv_id``, ``assistant`` (the participant), ``part`` from 0,
    ``n_turns``, ``text`` and ``trained``, the spans of ``text`` to learn.

    Turns come by number, then speaker, then text, with NULLs last; repeated
    rows are repeated turns.  A NULL speaker is an unnamed user and has no
    rendering of its own, nor has the system role, so a dialogue without any
    other speaker gives no rows.  A NULL text is an empty turn.  NULL dialogue
    ids are one dialogue.  Other columns are ignored.
    """
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(speaker_col).alias("speaker"), F.col(text_col).alias("words"), F.lit(1).cast("long").alias("one"))
    order = [F.col(c).asc_nulls_last() for c in ("conv_id", "turn", "speaker", "words")]
    numbered = running_totals(rows, order, {"position": "one"})
    dialogues = numbered.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.min("position").alias("first"),
        F.array_sort(F.collect_set(F.when(F.col("speaker") != SETUP_ROLE, F.col("speaker")))).alias("speakers"),
        F.min(F.when(F.col("speaker") == SETUP_ROLE, F.struct("position", "words"))).alias("setup"))
    placed = numbered.join(dialogues, numbered.conv_id.eqNullSafe(dialogues["_conv"])) \
        .withColumn("at", F.col("position") - F.col("first"))
    part = F.lit(0) if part_turns is None else F.floor(F.col("at") / part_turns).cast("int")
    parts = placed.groupBy("conv_id", part.alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("at", "speaker", "words"))).alias("turns"), F.first("speakers").alias("speakers"),
        F.first("setup.words").alias("setup"), F.first(F.col("setup").isNotNull()).alias("has_setup"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                said = [(t["speaker"], t["words"]) for t in row["turns"]]
                if row["part"] and row["has_setup"]:
                    said.insert(0, (SETUP_ROLE, row["setup"]))
                for speaker in row["speakers"]:
                    text, spans = render(said, speaker)
                    yield pa.RecordBatch.from_pylist([{
                        "conv_id": row["conv_id"], "assistant": speaker, "part": row["part"], "n_turns": len(row["turns"]),
                        "text": text, "trained": spans}], schema=SCHEMA)

    return parts.mapInArrow(write, "conv_id long, assistant string, part int, n_turns int, text string, "
                                   "trained array<struct<start:int,length:int>>")
