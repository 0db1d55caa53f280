"""Strict parsers for the raw text columns.

Spark's own casts are lenient (``'2023-1-3'`` casts to a date, ``'1e3'`` to a
number), so each parser first checks the exact text shape and only then casts.
Anything else becomes NULL, with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import trim_spaces

# Exactly four digits (years start at 0001), dash, two digits, dash, two digits.  ``\z`` is the very
# end of the text (``$`` would also match before a final line break).
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Optional sign, digits, optional fraction of a dot and digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The same shape with at least one non-zero digit: a number that is not zero.
NONZERO_DECIMAL_PATTERN = r"^[+-]?(?=[0-9.]*[1-9])[0-9]+(\.[0-9]+)?\z"


def parse_iso_date(col: Column) -> Column:
    """The calendar date when the text is exactly YYYY-MM-DD and names a real day, else NULL."""
    return F.when(col.rlike(ISO_DATE_PATTERN), col.try_cast("date"))


def parse_plain_amount(col: Column) -> Column:
    """A plain decimal number, surrounding spaces ignored, as DOUBLE; else NULL.

    Thousands separators, currency signs, exponents and words give NULL.
    """
    text = trim_spaces(col)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def is_nonzero_amount(col: Column) -> Column:
    """True exactly when ``parse_plain_amount`` gives a number other than zero.

    Checked on the raw text with one pattern, so a filter on it does not
    repeat the parse that the projection does.
    """
    return F.coalesce(trim_spaces(col).rlike(NONZERO_DECIMAL_PATTERN), F.lit(False))
