"""Column expressions shared by the models and reports."""

from orderlens.functions.money import (
    MONEY_SCALE,
    exact,
    exact_sum,
    rounded_ratio,
    to_double,
)
from orderlens.functions.parse import parse_iso_date, parse_plain_amount
from orderlens.functions.text import full_name, normalize_status, trim_spaces

__all__ = [
    "MONEY_SCALE",
    "exact",
    "exact_sum",
    "rounded_ratio",
    "to_double",
    "parse_iso_date",
    "parse_plain_amount",
    "full_name",
    "normalize_status",
    "trim_spaces",
]
