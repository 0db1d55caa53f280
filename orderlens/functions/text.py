"""Text normalization used by staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col, F.lit(" "))


def normalize_status(col: Column) -> Column:
    """Staged status: the raw text without surrounding spaces, lower-cased. NULL stays NULL."""
    return F.lower(trim_spaces(col))


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, skipping NULL parts; both NULL gives ''."""
    return F.concat_ws(" ", first, last)


def strip_white_space(col: Column) -> Column:
    """Remove surrounding white space of any kind, tabs and no-break spaces included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
