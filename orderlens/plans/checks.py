"""The nine quality assertions on staged orders and the customer summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    POSITIVE,
    UNIQUE,
    Rule,
    enforce,
    quality_report,
    samples_of_failing,
)
from orderlens.plans.staging import ALLOWED_STATUSES

STG_ORDERS = "stg_orders"
CUSTOMER_ORDERS = "customer_orders"

SUITE = (
    Rule(1, STG_ORDERS, "order_id_not_null", NOT_NULL, "order_id", "every staged order has an order_id"),
    Rule(2, STG_ORDERS, "order_id_unique", UNIQUE, "order_id", "order_id occurs on one staged row only"),
    Rule(3, STG_ORDERS, "customer_id_not_null", NOT_NULL, "customer_id", "every staged order has a customer_id"),
    Rule(4, STG_ORDERS, "status_allowed", ACCEPTED_VALUES, "status",
         "status is completed, pending, cancelled or refunded", ALLOWED_STATUSES),
    Rule(5, STG_ORDERS, "order_amount_not_null", NOT_NULL, "order_amount", "every staged order has an amount"),
    Rule(6, CUSTOMER_ORDERS, "customer_id_not_null", NOT_NULL, "customer_id",
         "every summary row has a customer_id"),
    Rule(7, CUSTOMER_ORDERS, "customer_id_unique", UNIQUE, "customer_id",
         "one summary row per customer_id"),
    Rule(8, CUSTOMER_ORDERS, "total_revenue_not_null", NOT_NULL, "total_revenue",
         "every summarized customer has revenue"),
    Rule(9, CUSTOMER_ORDERS, "total_revenue_positive", POSITIVE, "total_revenue",
         "summary revenue is above zero"),
)

# Extra row-level guards that the summary checks cannot give.
AMOUNT_POSITIVE = Rule(10, STG_ORDERS, "order_amount_positive", POSITIVE, "order_amount",
                       "every staged amount is above zero")


def suite_tables(stg_orders: DataFrame, customer_orders: DataFrame) -> dict[str, DataFrame]:
    return {STG_ORDERS: stg_orders.drop("loaded_at"), CUSTOMER_ORDERS: customer_orders}


def suite_report(stg_orders: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Nine rows: position, table_name, check_name, violations, passed."""
    return quality_report(suite_tables(stg_orders, customer_orders), SUITE)


def run_quality_gate(stg_orders: DataFrame, customer_orders: DataFrame) -> list:
    """Run the nine checks in order; raise ``DataQualityError`` at the first failing one."""
    tables = suite_tables(stg_orders, customer_orders)
    return enforce(tables, SUITE, quality_report(tables, SUITE))


def suite_samples(spark: SparkSession, stg_orders: DataFrame, customer_orders: DataFrame,
                  limit: int = 5) -> DataFrame:
    """Up to ``limit`` violating rows of every check of the suite, as JSON text."""
    return samples_of_failing(spark, suite_tables(stg_orders, customer_orders), SUITE, limit)


def suite_report_sql(staged_sql: str, summary_sql: str) -> str:
    """Reference SQL (DuckDB) for the nine-row report."""
    return f"""
WITH s AS ({staged_sql}), c AS ({summary_sql}),
counts AS (
  SELECT 1 AS position, 'stg_orders' AS table_name, 'order_id_not_null' AS check_name,
         (SELECT count(*) FROM s WHERE order_id IS NULL) AS violations
  UNION ALL SELECT 2, 'stg_orders', 'order_id_unique',
         (SELECT count(*) FROM (SELECT order_id FROM s GROUP BY order_id HAVING count(*) > 1))
  UNION ALL SELECT 3, 'stg_orders', 'customer_id_not_null',
         (SELECT count(*) FROM s WHERE customer_id IS NULL)
  UNION ALL SELECT 4, 'stg_orders', 'status_allowed',
         (SELECT count(*) FROM s WHERE status IS NOT NULL
            AND status NOT IN ('completed', 'pending', 'cancelled', 'refunded'))
  UNION ALL SELECT 5, 'stg_orders', 'order_amount_not_null',
         (SELECT count(*) FROM s WHERE order_amount IS NULL)
  UNION ALL SELECT 6, 'customer_orders', 'customer_id_not_null',
         (SELECT count(*) FROM c WHERE customer_id IS NULL)
  UNION ALL SELECT 7, 'customer_orders', 'customer_id_unique',
         (SELECT count(*) FROM (SELECT customer_id FROM c GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 8, 'customer_orders', 'total_revenue_not_null',
         (SELECT count(*) FROM c WHERE total_revenue IS NULL)
  UNION ALL SELECT 9, 'customer_orders', 'total_revenue_positive',
         (SELECT count(*) FROM c WHERE total_revenue <= 0)
)
SELECT CAST(position AS INTEGER) AS position, table_name, check_name,
       CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM counts
"""


# Reference SQL (DuckDB) for each check's violation set, with default parameters.
def _staged_rows_where(condition: str, staged_sql: str) -> str:
    return f"SELECT * FROM ({staged_sql}) AS s WHERE {condition}"


def _summary_rows_where(condition: str, summary_sql: str) -> str:
    return f"SELECT * FROM ({summary_sql}) AS c WHERE {condition}"


def _repeated(column: str, source_sql: str) -> str:
    return (f"SELECT {column}, count(*) AS n FROM ({source_sql}) AS t "
            f"GROUP BY {column} HAVING count(*) > 1")


def _reference_sql():
    from orderlens.plans.staging import STAGED_ORDERS_SQL as S
    from orderlens.plans.summary import CUSTOMER_SUMMARY_SQL as C

    return {
        "order_id_null_rows": _staged_rows_where("order_id IS NULL", S),
        "repeated_order_ids": _repeated("order_id", S),
        "customer_id_null_rows": _staged_rows_where("customer_id IS NULL", S),
        "unknown_status_rows": _staged_rows_where(
            "status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled', 'refunded')", S),
        "amount_null_rows": _staged_rows_where("order_amount IS NULL", S),
        "amount_not_positive_rows": _staged_rows_where("order_amount <= 0", S),
        "summary_key_null_rows": _summary_rows_where("customer_id IS NULL", C),
        "repeated_summary_keys": _repeated("customer_id", C),
        "revenue_null_rows": _summary_rows_where("total_revenue IS NULL", C),
        "revenue_not_positive_rows": _summary_rows_where("total_revenue <= 0", C),
        "suite_report": suite_report_sql(S, C),
    }


_SQL = _reference_sql()
ORDER_ID_NULL_ROWS_SQL = _SQL["order_id_null_rows"]
REPEATED_ORDER_IDS_SQL = _SQL["repeated_order_ids"]
CUSTOMER_ID_NULL_ROWS_SQL = _SQL["customer_id_null_rows"]
UNKNOWN_STATUS_ROWS_SQL = _SQL["unknown_status_rows"]
AMOUNT_NULL_ROWS_SQL = _SQL["amount_null_rows"]
AMOUNT_NOT_POSITIVE_ROWS_SQL = _SQL["amount_not_positive_rows"]
SUMMARY_KEY_NULL_ROWS_SQL = _SQL["summary_key_null_rows"]
REPEATED_SUMMARY_KEYS_SQL = _SQL["repeated_summary_keys"]
REVENUE_NULL_ROWS_SQL = _SQL["revenue_null_rows"]
REVENUE_NOT_POSITIVE_ROWS_SQL = _SQL["revenue_not_positive_rows"]
SUITE_REPORT_SQL = _SQL["suite_report"]
