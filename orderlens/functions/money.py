"""Exact money arithmetic.

Amounts are stored as DOUBLE, but summing doubles depends on the order of
addition, so the same data could give different totals on different partition
layouts.  Sums here are taken in DECIMAL with a fixed scale, which is exact and
order independent, and only the result is turned back into DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal places kept when a DOUBLE amount is summed exactly.  Raw amounts
# rarely carry more than three places; ten leave 28 digits before the point.
MONEY_SCALE = 10
MONEY_TYPE = DecimalType(38, MONEY_SCALE)
_WHOLE = DecimalType(38, 0)


def exact(col: Column) -> Column:
    """An amount as an exact decimal."""
    return col.cast(MONEY_TYPE)


def exact_sum(col: Column) -> Column:
    """Exact decimal sum of a DOUBLE column; NULLs ignored, NULL when none is present."""
    return F.sum(exact(col))


def to_double(col: Column) -> Column:
    return col.cast("double")


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    ``total`` is an exact decimal of scale ``MONEY_SCALE`` and ``count`` a whole
    number.  The quotient is taken with integer division, so no intermediate
    rounding can move a value across a rounding boundary.  NULL when ``count``
    is zero or NULL.
    """
    units = (F.abs(total) * F.lit(10**MONEY_SCALE)).cast(_WHOLE)
    step = (count.cast(_WHOLE) * F.lit(10 ** (MONEY_SCALE - places))).cast(_WHOLE)
    numerator = (units * 2 + step).cast(_WHOLE)
    quotient = F.call_function("div", numerator, (step * 2).cast(_WHOLE))
    signed = F.signum(total).cast("long") * quotient
    return F.when(count > 0, signed.cast("double") / F.lit(float(10**places)))
