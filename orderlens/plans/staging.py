"""Staging: typed, normalized copies of the raw order and customer lines.

Staging never deduplicates and never merges lines; it only types and
normalizes them, so every later count can be traced back to raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import full_name, normalize_status, parse_iso_date, parse_plain_amount
from orderlens.functions.parse import is_nonzero_amount

STAGED_ORDER_COLUMNS = (
    "order_id", "customer_id", "order_date", "status", "order_amount", "country_code", "file_id",
)
STAGED_CUSTOMER_COLUMNS = ("customer_id", "full_name", "email", "signup_date", "tier")
ALLOWED_STATUSES = ("completed", "pending", "cancelled", "refunded")
ENRICHED_STATUSES = ("completed", "pending")


def load_time(loaded_at: dt.datetime | None = None) -> Column:
    """One instant for every row of a run: the caller's, or the query's start time."""
    return F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")


def typed_orders(raw_orders: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Raw order lines renamed, normalized and parsed; no line dropped, no load stamp.

    ``extra`` names further input columns to carry along at the end.
    """
    renamed = raw_orders.withColumnsRenamed({"amount_usd": "order_amount"})
    typed = renamed.withColumns(
        {
            "status": normalize_status(F.col("status")),
            "order_date": parse_iso_date(F.col("order_date")),
            "order_amount": parse_plain_amount(F.col("order_amount")),
        }
    )
    return typed.select(*[c for c in STAGED_ORDER_COLUMNS if c in typed.columns], *extra)


def valid_amount(amount: Column) -> Column:
    """True when an amount is present and not zero; negative amounts are valid."""
    return amount.isNotNull() & (amount != 0)


def stage_orders(
    raw_orders: DataFrame,
    drop_invalid_amounts: bool = True,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Staged orders: one row per raw line, optionally without NULL or zero amounts.

    Columns: order_id, customer_id, order_date DATE, status, order_amount DOUBLE,
    country_code, file_id (when the input has it), loaded_at TIMESTAMP.
    """
    if drop_invalid_amounts:
        raw_orders = raw_orders.where(is_nonzero_amount(F.col("amount_usd")))
    return typed_orders(raw_orders).withColumn("loaded_at", load_time(loaded_at))


def stage_customers(raw_customers: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Staged customers: one row per raw line with the full name built and the columns fixed."""
    return raw_customers.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email",
        "signup_date",
        "tier",
        load_time(loaded_at).alias("loaded_at"),
    )


# Reference SQL (DuckDB) for the staged rows without their load stamp.
def typed_orders_sql(extra: str = "", source: str = "raw_orders", file_id: str = ", file_id") -> str:
    """Typed order lines in DuckDB; ``extra`` appends further select items."""
    return r"""
SELECT order_id, customer_id,
       CASE WHEN length(order_date) = 10
             AND regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(order_date AS DATE) END AS order_date,
       lower(trim(status, ' ')) AS status,
       CASE WHEN regexp_full_match(trim(amount_usd, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN try_cast(trim(amount_usd, ' ') AS DOUBLE) END AS order_amount,
       country_code""" + file_id + extra + f"""
FROM {source}
"""


TYPED_ORDERS_SQL = typed_orders_sql()

STAGED_ORDERS_SQL = f"""
SELECT * FROM ({TYPED_ORDERS_SQL}) AS typed
WHERE order_amount IS NOT NULL AND order_amount <> 0
"""

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, signup_date, tier
FROM raw_customers
"""
