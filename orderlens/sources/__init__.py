"""Reading raw inputs and reading or writing stored tables."""

from orderlens.sources.raw import (
    CUSTOMER_TEXT_COLUMNS,
    ORDER_TEXT_COLUMNS,
    RawInputs,
    read_csv_text,
    read_raw_table,
)
from orderlens.sources.tables import TableStore, scratch_location

__all__ = [
    "CUSTOMER_TEXT_COLUMNS",
    "ORDER_TEXT_COLUMNS",
    "RawInputs",
    "read_csv_text",
    "read_raw_table",
    "TableStore",
    "scratch_location",
]
