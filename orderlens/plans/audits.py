"""Audits of the raw inputs and of what staging does to them.

These reports answer "what is wrong with the feed, and where": repeated keys,
lines that fail to parse, lines that enrichment drops, conflicting customer
records, late files and per-file defect counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_sum, full_name, parse_iso_date, parse_plain_amount, to_double
from orderlens.functions.time import utc_date
from orderlens.operators.dedupe import distinct_lines, latest_per_key, repeated_lines
from orderlens.plans.staging import (
    ALLOWED_STATUSES,
    ENRICHED_STATUSES,
    STAGED_CUSTOMERS_SQL,
    STAGED_ORDERS_SQL,
    TYPED_ORDERS_SQL,
    normalize_status,
    typed_orders,
    typed_orders_sql,
)
from orderlens.sources.raw import CUSTOMER_TEXT_COLUMNS, ORDER_TEXT_COLUMNS
from orderlens.plans.enrichment import ENRICHED_ORDERS_SQL
from orderlens.plans.summary import CUSTOMER_SUMMARY_SQL

RAW_ORDER_COLUMNS = ORDER_TEXT_COLUMNS + ("file_id",)
STAGED_NO_STAMP = ("order_id", "customer_id", "order_date", "status", "order_amount", "country_code", "file_id")


def duplicate_keys(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Key values on more than one raw line, with line and distinct-version counts."""

    def per_key(df, table, key, compare):
        return (
            df.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("lines"), distinct_lines(compare).alias("versions"))
            .where(F.col("lines") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "lines", "versions")
        )

    return per_key(raw_orders, "raw_orders", "order_id", ORDER_TEXT_COLUMNS).unionByName(
        per_key(raw_customers, "raw_customers", "customer_id", CUSTOMER_TEXT_COLUMNS)
    )


QUARANTINE_REASONS = (
    "bad_amount", "bad_date", "missing_amount", "missing_customer_id", "missing_date",
    "missing_order_id", "missing_status", "unknown_status", "zero_amount",
)


def quarantine_reasons() -> Column:
    """Reason codes of a typed order line that still has its texts as ``_raw_date`` and ``_raw_amount``."""
    status_ok = F.col("status").isin(*ALLOWED_STATUSES)
    checks = {
        "missing_order_id": F.col("order_id").isNull(),
        "missing_customer_id": F.col("customer_id").isNull(),
        "missing_date": F.col("_raw_date").isNull(),
        "bad_date": F.col("_raw_date").isNotNull() & F.col("order_date").isNull(),
        "missing_amount": F.col("_raw_amount").isNull(),
        "bad_amount": F.col("_raw_amount").isNotNull() & F.col("order_amount").isNull(),
        "zero_amount": F.col("order_amount") == 0,
        "missing_status": F.col("status").isNull(),
        "unknown_status": F.col("status").isNotNull() & ~status_ok,
    }
    return F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]))


def quarantine_orders(raw_orders: DataFrame) -> DataFrame:
    """Every raw line staged without dropping, with ``accepted`` and its sorted ``reasons``."""
    raw = raw_orders.select(*raw_orders.columns, F.col("order_date").alias("_raw_date"),
                            F.col("amount_usd").alias("_raw_amount"))
    out = typed_orders(raw, extra=("_raw_date", "_raw_amount")).withColumn("reasons", quarantine_reasons())
    cols = [c for c in STAGED_NO_STAMP if c in out.columns]
    return out.select(*cols, (F.size("reasons") == 0).alias("accepted"), "reasons")


def quarantine_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Lines per reason code; a line with several reasons counts once under each."""
    return (quarantined.select(F.explode("reasons").alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).alias("lines")))


def write_quarantine(raw_orders: DataFrame, store, split_name: str = "orders_quarantine_split",
                     staged_name: str = "stg_orders_accepted", quarantine_name: str = "orders_quarantine",
                     loaded_at=None):
    """Split raw order lines in one pass, then store accepted and quarantined lines apart.

    The split is written once, partitioned by ``accepted``; the staged table
    (accepted lines, stamped) and the quarantine table (with reasons) are
    then read from their own partitions.  Returns the reason counts.
    """
    from orderlens.plans.staging import load_time

    split = store.overwrite_partitioned(quarantine_orders(raw_orders), split_name, "accepted")
    accepted = split.table.where(F.col("accepted")).drop("accepted", "reasons") \
        .withColumn("loaded_at", load_time(loaded_at))
    store.overwrite(accepted, staged_name)
    quarantined = store.overwrite(split.table.where(~F.col("accepted")).drop("accepted"), quarantine_name)
    return quarantine_reason_counts(quarantined.table)


def unparseable_values(raw_orders: DataFrame) -> DataFrame:
    """Raw date and amount texts that staging turns into NULL, with line counts."""
    dates = raw_orders.where(F.col("order_date").isNotNull() & parse_iso_date(F.col("order_date")).isNull()) \
        .select(F.lit("order_date").alias("column_name"), F.col("order_date").alias("raw_value"))
    amounts = raw_orders.where(F.col("amount_usd").isNotNull() & parse_plain_amount(F.col("amount_usd")).isNull()) \
        .select(F.lit("amount_usd").alias("column_name"), F.col("amount_usd").alias("raw_value"))
    return dates.unionByName(amounts).groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines"))


def orphan_orders(stg_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Completed and pending staged lines whose customer id names no customer line."""
    kept = stg_orders.where(F.col("status").isin(*ENRICHED_STATUSES) & F.col("customer_id").isNotNull())
    # Repeated ids are left in: Spark splits a customer with very many orders only between plain inputs of a join.
    known = raw_customers.select("customer_id").where(F.col("customer_id").isNotNull())
    cols = [c for c in STAGED_NO_STAMP if c in stg_orders.columns]
    return kept.join(known, "customer_id", "left_anti").select(*cols)


def conflicting_customer_records(raw_customers: DataFrame) -> DataFrame:
    """Customer ids whose raw lines differ in name, email, signup date or tier."""
    return (
        raw_customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            distinct_lines(CUSTOMER_TEXT_COLUMNS[1:]).alias("versions"),
            F.array_sort(F.collect_set("tier")).alias("tiers"),
            F.count_distinct("email").alias("emails"),
        )
        .where(F.col("versions") >= 2)
    )


# The latest version of a customer or order is its greatest line by these columns.
CUSTOMER_VERSION_ORDER = ("arrived_at", "file_id", "tier", "email", "first_name", "last_name", "signup_date")
ORDER_VERSION_ORDER = ("arrived_at", "file_id", "status", "amount_usd", "customer_id", "order_date", "country_code")


def with_arrival(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Raw lines with their file's ``arrived_at`` (inner join on ``file_id``)."""
    return lines.join(ledger.select("file_id", "arrived_at"), "file_id", "inner")


def latest_customers(raw_customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """The current record of each customer: its line from the latest-arrived file, staged."""
    arrived = with_arrival(raw_customers, ledger)
    latest = latest_per_key(
        arrived,
        "customer_id",
        order=CUSTOMER_VERSION_ORDER,
        payload=("first_name", "last_name", "email", "signup_date", "tier", "file_id"),
        extra_aggs=[distinct_lines(CUSTOMER_TEXT_COLUMNS[1:]).alias("versions")],
    )
    return latest.select(
        "customer_id",
        full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        "email", "signup_date", "tier", "file_id", "versions",
    )


def write_current_customers(raw_customers: DataFrame, ledger: DataFrame, store, name: str = "dim_customers"):
    """Replace the current-customers table with one record per customer."""
    return store.overwrite(latest_customers(raw_customers, ledger), name)


def latest_orders(raw_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """The current version of each order id: its line from the latest-arrived file, staged, never dropped."""
    arrived = with_arrival(raw_orders.where(F.col("order_id").isNotNull()), ledger)
    latest = latest_per_key(
        arrived,
        "order_id",
        order=ORDER_VERSION_ORDER,
        payload=("customer_id", "order_date", "status", "amount_usd", "country_code", "file_id"),
        extra_aggs=[F.count(F.lit(1)).alias("lines")],
    )
    return typed_orders(latest, extra=("lines",))


def exact_duplicate_rows(raw_orders: DataFrame) -> DataFrame:
    """Raw lines delivered more than once with all seven columns identical."""
    return repeated_lines(raw_orders, RAW_ORDER_COLUMNS)


def status_normalization_audit(raw_orders: DataFrame) -> DataFrame:
    """Each raw status text, its staged form, its line count, and whether it changed or is allowed."""
    counted = raw_orders.groupBy(F.col("status").alias("raw_status")).agg(F.count(F.lit(1)).alias("lines"))
    normalized = normalize_status(F.col("raw_status"))
    return counted.select(
        "raw_status",
        normalized.alias("normalized"),
        "lines",
        F.coalesce(normalized != F.col("raw_status"), F.lit(False)).alias("changed"),
        F.when(F.col("raw_status").isNotNull(), normalized.isin(*ALLOWED_STATUSES)).alias("allowed"),
    )


def column_profile(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Rows, NULLs, distinct values and value lengths per raw text column.

    Columns are unpivoted to (column, value) and counted per value first, so
    the distinct counts need one shuffle with map-side combining, not one
    expanded copy of the table per column.
    """

    def unpivot(df, table, columns):
        cells = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
        ]))
        return df.select(F.lit(table).alias("table_name"), cells.alias("cell")).select(
            "table_name", "cell.column_name", "cell.value")

    cells = unpivot(raw_orders, "raw_orders", ORDER_TEXT_COLUMNS).unionByName(
        unpivot(raw_customers, "raw_customers", CUSTOMER_TEXT_COLUMNS))
    per_value = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.length("value")).cast("int").alias("min_length"),
        F.max(F.length("value")).cast("int").alias("max_length"),
    )


def _fold_key(col):
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def customer_key_variants(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Order customer ids that match a customer only after trimming white space and upper-casing."""
    known = raw_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    order_ids = (raw_orders.where(F.col("customer_id").isNotNull())
                 .groupBy(F.col("customer_id").alias("order_customer_id"))
                 .agg(F.count(F.lit(1)).alias("lines")))
    unmatched = order_ids.join(known, order_ids.order_customer_id == known.customer_id, "left_anti")
    folded = known.select("customer_id", _fold_key(F.col("customer_id")).alias("_fold"))
    return (unmatched.withColumn("_fold", _fold_key(F.col("order_customer_id")))
            .join(folded, "_fold", "inner")
            .select("order_customer_id", "customer_id", "lines"))


def late_arriving_orders(raw_orders: DataFrame, ledger: DataFrame, max_days: int = 7) -> DataFrame:
    """Lines whose file's UTC arrival date is more than ``max_days`` after the parsed order date."""
    dated = raw_orders.select("order_id", "customer_id", parse_iso_date(F.col("order_date")).alias("order_date"),
                              "file_id").where(F.col("order_date").isNotNull())
    arrived = with_arrival(dated, ledger)
    days_late = F.datediff(utc_date(F.col("arrived_at")), F.col("order_date"))
    return arrived.withColumn("days_late", days_late.cast("int")).where(F.col("days_late") > max_days) \
        .select("order_id", "customer_id", "order_date", "file_id", "arrived_at", "days_late")


def file_ingest_report(raw_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per landed orders file: lines and counts of each defect; files without lines get zeros.

    Lines are first counted per distinct line, so the repeat count needs no
    separate distinct aggregate.
    """
    per_line = raw_orders.groupBy(*RAW_ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    typed = typed_orders(per_line, extra=("n",))
    n = F.col("n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0))).cast("long")

    per_file = typed.groupBy("file_id").agg(
        F.sum(n).cast("long").alias("lines"),
        weighted(F.col("order_id").isNull()).alias("null_order_id"),
        weighted(F.col("order_date").isNull()).alias("bad_date"),
        weighted(F.col("order_amount").isNull()).alias("bad_amount"),
        weighted(F.col("order_amount") == 0).alias("zero_amount"),
        weighted(F.col("status").isNull() | ~F.col("status").isin(*ALLOWED_STATUSES)).alias("unknown_status"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
    )
    counts = ["lines", "null_order_id", "bad_date", "bad_amount", "zero_amount", "unknown_status",
              "repeated_lines"]
    files = ledger.where(F.col("kind") == "orders").select("file_id", "file_name", "arrived_at")
    joined = files.join(per_file, "file_id", "left")
    return joined.select("file_id", "file_name", "arrived_at",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])


def layer_reconciliation(raw_orders: DataFrame, stg_orders: DataFrame, enriched: DataFrame,
                         summary: DataFrame) -> DataFrame:
    """Rows, completed rows and exact completed revenue at each of the four layers."""
    completed = F.col("status") == "completed"

    def line_layer(df, name):
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(completed, F.lit(1))).alias("completed_rows"),
            to_double(exact_sum(F.when(completed, F.col("order_amount")))).alias("revenue"),
        ).select(F.lit(name).alias("layer"), "*")

    raw = raw_orders.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("raw_orders").alias("layer"), "rows",
        F.lit(None).cast("long").alias("completed_rows"), F.lit(None).cast("double").alias("revenue"))
    top = summary.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("completed_orders").cast("long").alias("completed_rows"),
        to_double(exact_sum(F.col("total_revenue"))).alias("revenue"),
    ).select(F.lit("customer_orders").alias("layer"), "*")
    return raw.unionByName(line_layer(stg_orders, "stg_orders")) \
        .unionByName(line_layer(enriched, "int_orders_enriched")).unionByName(top)


def check_staged_customer_unique(stg_customers: DataFrame) -> DataFrame:
    """Customer ids on more than one staged line, with line and version counts."""
    return (stg_customers.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 distinct_lines(("full_name", "email", "signup_date", "tier")).alias("versions"))
            .where(F.col("n") > 1))


def customers_without_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Customer ids with no raw order line under exactly that id, with their line counts."""
    lines = raw_customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    ordered = raw_orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return lines.join(ordered, "customer_id", "left_anti")


# Reference SQL (DuckDB) for the audits, with default parameters.
DUPLICATE_KEYS_SQL = """
SELECT 'raw_orders' AS table_name, order_id AS key_value, count(*) AS lines,
       count(DISTINCT row(order_id, customer_id, order_date, status, amount_usd, country_code)) AS versions
FROM raw_orders GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_customers', customer_id, count(*),
       count(DISTINCT row(customer_id, first_name, last_name, email, signup_date, tier))
FROM raw_customers GROUP BY customer_id HAVING count(*) > 1
"""

_QUARANTINE_TYPED_SQL = typed_orders_sql(", order_date AS raw_order_date, amount_usd AS raw_amount",
                                         source="(SELECT *, order_date AS raw_order_date,"
                                                " amount_usd AS raw_amount FROM raw_orders)")

QUARANTINE_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, status, order_amount, country_code, file_id,
       len(reasons) = 0 AS accepted, reasons
FROM (
  SELECT *, list_sort(list_distinct([
      CASE WHEN raw_amount IS NOT NULL AND order_amount IS NULL THEN 'bad_amount' END,
      CASE WHEN raw_order_date IS NOT NULL AND order_date IS NULL THEN 'bad_date' END,
      CASE WHEN raw_amount IS NULL THEN 'missing_amount' END,
      CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
      CASE WHEN raw_order_date IS NULL THEN 'missing_date' END,
      CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
      CASE WHEN status IS NULL THEN 'missing_status' END,
      CASE WHEN status IS NOT NULL AND status NOT IN ('completed', 'pending', 'cancelled', 'refunded')
           THEN 'unknown_status' END,
      CASE WHEN order_amount = 0 THEN 'zero_amount' END])) AS reasons
  FROM ({_QUARANTINE_TYPED_SQL}) AS t
) AS q
"""

UNPARSEABLE_VALUES_SQL = f"""
SELECT column_name, raw_value, count(*) AS lines FROM (
  SELECT 'order_date' AS column_name, raw_order_date AS raw_value FROM ({_QUARANTINE_TYPED_SQL}) AS t
  WHERE raw_order_date IS NOT NULL AND order_date IS NULL
  UNION ALL
  SELECT 'amount_usd', raw_amount FROM ({_QUARANTINE_TYPED_SQL}) AS t
  WHERE raw_amount IS NOT NULL AND order_amount IS NULL
) AS u GROUP BY column_name, raw_value
"""

ORPHAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, status, order_amount, country_code, file_id
FROM ({STAGED_ORDERS_SQL}) AS s
WHERE status IN ('completed', 'pending') AND customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)
"""

CONFLICTING_CUSTOMER_RECORDS_SQL = """
SELECT customer_id, count(*) AS lines,
       count(DISTINCT row(first_name, last_name, email, signup_date, tier)) AS versions,
       list_sort(list_distinct(list(tier))) AS tiers,
       count(DISTINCT email) AS emails
FROM raw_customers GROUP BY customer_id
HAVING count(DISTINCT row(first_name, last_name, email, signup_date, tier)) >= 2
"""

LATEST_CUSTOMERS_SQL = """
SELECT customer_id, concat_ws(' ', first_name, last_name) AS full_name, email, signup_date, tier,
       file_id, versions
FROM (
  SELECT c.*, f.arrived_at,
         row_number() OVER (PARTITION BY customer_id ORDER BY f.arrived_at DESC, c.file_id DESC,
             tier DESC NULLS LAST, email DESC NULLS LAST, first_name DESC NULLS LAST,
             last_name DESC NULLS LAST, signup_date DESC NULLS LAST) AS rn,
         count(DISTINCT row(first_name, last_name, email, signup_date, tier))
             OVER (PARTITION BY customer_id) AS versions
  FROM raw_customers c JOIN ingest_files f USING (file_id)
) AS r WHERE rn = 1
"""

LATEST_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_date, status, order_amount, country_code, file_id, lines
FROM ({typed_orders_sql(", lines, rn", source='''(
  SELECT o.*, row_number() OVER (PARTITION BY order_id ORDER BY f.arrived_at DESC, o.file_id DESC,
             status DESC NULLS LAST, amount_usd DESC NULLS LAST, customer_id DESC NULLS LAST,
             order_date DESC NULLS LAST, country_code DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY order_id) AS lines
  FROM raw_orders o JOIN ingest_files f USING (file_id) WHERE order_id IS NOT NULL)''')}) AS t
WHERE rn = 1
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT order_id, customer_id, order_date, status, amount_usd, country_code, file_id, count(*) AS n
FROM raw_orders GROUP BY ALL HAVING count(*) > 1
"""

STATUS_NORMALIZATION_AUDIT_SQL = """
SELECT status AS raw_status, lower(trim(status, ' ')) AS normalized, count(*) AS lines,
       coalesce(lower(trim(status, ' ')) <> status, false) AS changed,
       CASE WHEN status IS NOT NULL
            THEN lower(trim(status, ' ')) IN ('completed', 'pending', 'cancelled', 'refunded') END AS allowed
FROM raw_orders GROUP BY status
"""


def _profile_sql(table: str, columns: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
        f"count(*) - count({c}) AS nulls, count(DISTINCT {c}) AS distinct_values, "
        f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length "
        f"FROM {table}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql("raw_orders", ORDER_TEXT_COLUMNS) + "\nUNION ALL\n" + \
    _profile_sql("raw_customers", CUSTOMER_TEXT_COLUMNS)

CUSTOMER_KEY_VARIANTS_SQL = r"""
WITH known AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL),
     ids AS (SELECT customer_id AS order_customer_id, count(*) AS lines FROM raw_orders
             WHERE customer_id IS NOT NULL GROUP BY customer_id),
     unmatched AS (SELECT * FROM ids WHERE order_customer_id NOT IN (SELECT customer_id FROM known))
SELECT u.order_customer_id, k.customer_id, u.lines
FROM unmatched u JOIN known k
  ON upper(regexp_replace(u.order_customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
   = upper(regexp_replace(k.customer_id, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'))
"""

LATE_ARRIVING_ORDERS_SQL = f"""
SELECT t.order_id, t.customer_id, t.order_date, t.file_id, f.arrived_at,
       CAST(CAST(timezone('UTC', f.arrived_at) AS DATE) - t.order_date AS INTEGER) AS days_late
FROM ({TYPED_ORDERS_SQL}) AS t JOIN ingest_files f USING (file_id)
WHERE t.order_date IS NOT NULL AND CAST(timezone('UTC', f.arrived_at) AS DATE) - t.order_date > 7
"""

FILE_INGEST_REPORT_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL}),
per_file AS (
  SELECT file_id, count(*) AS lines,
         count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
         count(*) FILTER (WHERE order_date IS NULL) AS bad_date,
         count(*) FILTER (WHERE order_amount IS NULL) AS bad_amount,
         count(*) FILTER (WHERE order_amount = 0) AS zero_amount,
         count(*) FILTER (WHERE status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'refunded'))
             AS unknown_status
  FROM t GROUP BY file_id),
distinct_lines AS (
  SELECT file_id, count(*) AS d FROM (SELECT DISTINCT * FROM raw_orders) GROUP BY file_id)
SELECT f.file_id, f.file_name, f.arrived_at,
       CAST(coalesce(p.lines, 0) AS BIGINT) AS lines,
       CAST(coalesce(p.null_order_id, 0) AS BIGINT) AS null_order_id,
       CAST(coalesce(p.bad_date, 0) AS BIGINT) AS bad_date,
       CAST(coalesce(p.bad_amount, 0) AS BIGINT) AS bad_amount,
       CAST(coalesce(p.zero_amount, 0) AS BIGINT) AS zero_amount,
       CAST(coalesce(p.unknown_status, 0) AS BIGINT) AS unknown_status,
       CAST(coalesce(p.lines - d.d, 0) AS BIGINT) AS repeated_lines
FROM ingest_files f LEFT JOIN per_file p USING (file_id) LEFT JOIN distinct_lines d USING (file_id)
WHERE f.kind = 'orders'
"""

CHECK_STAGED_CUSTOMER_UNIQUE_SQL = f"""
SELECT customer_id, count(*) AS n, count(DISTINCT row(full_name, email, signup_date, tier)) AS versions
FROM ({STAGED_CUSTOMERS_SQL}) AS c GROUP BY customer_id HAVING count(*) > 1
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, count(*) AS lines FROM raw_customers c
WHERE NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.customer_id = c.customer_id)
GROUP BY customer_id
"""


def layer_reconciliation_sql(staged_sql: str, enriched_sql: str, summary_sql: str) -> str:
    def lines(name, sql):
        return (f"SELECT '{name}' AS layer, count(*) AS rows, "
                f"count(*) FILTER (WHERE status = 'completed') AS completed_rows, "
                f"CAST(sum(CAST(order_amount AS DECIMAL(38, 10))) FILTER (WHERE status = 'completed') AS DOUBLE)"
                f" AS revenue FROM ({sql}) AS t")

    return f"""
SELECT 'raw_orders' AS layer, count(*) AS rows, CAST(NULL AS BIGINT) AS completed_rows,
       CAST(NULL AS DOUBLE) AS revenue FROM raw_orders
UNION ALL {lines('stg_orders', staged_sql)}
UNION ALL {lines('int_orders_enriched', enriched_sql)}
UNION ALL SELECT 'customer_orders', count(*), CAST(sum(completed_orders) AS BIGINT),
       CAST(sum(CAST(total_revenue AS DECIMAL(38, 10))) AS DOUBLE) FROM ({summary_sql}) AS c
"""


LAYER_RECONCILIATION_SQL = layer_reconciliation_sql(STAGED_ORDERS_SQL, ENRICHED_ORDERS_SQL, CUSTOMER_SUMMARY_SQL)


QUARANTINE_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS lines FROM (SELECT unnest(reasons) AS reason FROM ({QUARANTINE_ORDERS_SQL}) AS q) AS r
GROUP BY reason
"""


def order_status_transitions(raw_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """How re-sent orders change status: counts of (from_status, to_status) between consecutive versions.

    An order's lines are ordered by file arrival, then file id, then staged
    status (NULL first); a transition is a line whose staged status differs
    from the line before it (NULL equal to NULL).  Lines are first reduced to
    distinct (order, file, status), which cannot change any transition, so an
    order id repeated very often still makes a bounded group.
    """
    from pyspark.sql import Window

    lines = with_arrival(
        raw_orders.where(F.col("order_id").isNotNull())
        .select("order_id", "file_id", normalize_status(F.col("status")).alias("status")),
        ledger,
    ).distinct()
    w = Window.partitionBy("order_id").orderBy("arrived_at", "file_id", F.col("status").asc_nulls_first())
    prev = F.lag(F.struct("status")).over(w)
    changed = lines.select(prev.alias("_prev"), "status").where(
        F.col("_prev").isNotNull() & ~F.col("_prev.status").eqNullSafe(F.col("status")))
    return changed.groupBy(F.col("_prev.status").alias("from_status"), F.col("status").alias("to_status")) \
        .agg(F.count(F.lit(1)).alias("transitions"))


ORDER_STATUS_TRANSITIONS_SQL = """
WITH l AS (
  SELECT DISTINCT o.order_id, o.file_id, lower(trim(o.status, ' ')) AS status, f.arrived_at
  FROM raw_orders o JOIN ingest_files f USING (file_id) WHERE o.order_id IS NOT NULL),
s AS (
  SELECT status, lag(status) OVER w AS from_status, row_number() OVER w AS rn
  FROM l WINDOW w AS (PARTITION BY order_id ORDER BY arrived_at, file_id, status NULLS FIRST))
SELECT from_status, status AS to_status, count(*) AS transitions
FROM s WHERE rn > 1 AND from_status IS DISTINCT FROM status
GROUP BY from_status, status
"""


def refund_lag(raw_orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per order: from its first completed version to the first later refunded or cancelled one.

    Versions are ordered by file arrival, then file id, then staged status.
    ``days`` is the difference of the two files' UTC arrival dates.  Orders
    never completed, or never reversed after completing, are not listed.
    Built from per-order minimums and a join on order id, so no step gathers
    an order's lines in one place.
    """
    lines = with_arrival(
        raw_orders.where(F.col("order_id").isNotNull())
        .select("order_id", "file_id", normalize_status(F.col("status")).alias("status")),
        ledger,
    )
    completed = lines.where(F.col("status") == "completed").groupBy("order_id").agg(
        F.min(F.struct("arrived_at", "file_id")).alias("_c"))
    position = F.struct("arrived_at", "file_id", "status")
    after = (F.col("arrived_at") > F.col("_c.arrived_at")) | (
        (F.col("arrived_at") == F.col("_c.arrived_at")) & (
            (F.col("file_id") > F.col("_c.file_id"))
            | ((F.col("file_id") == F.col("_c.file_id")) & (F.col("status") > F.lit("completed")))))
    reversed_ = lines.where(F.col("status").isin("refunded", "cancelled")).join(completed, "order_id") \
        .where(after).groupBy("order_id").agg(F.min(position).alias("_r"), F.first("_c").alias("_c"))
    return reversed_.select(
        "order_id",
        F.col("_c.arrived_at").alias("completed_at"),
        F.col("_r.arrived_at").alias("reversed_at"),
        F.col("_r.status").alias("reversed_to"),
        F.datediff(utc_date(F.col("_r.arrived_at")), utc_date(F.col("_c.arrived_at"))).cast("int").alias("days"),
    )


REFUND_LAG_SQL = """
WITH l AS (
  SELECT o.order_id, o.file_id, lower(trim(o.status, ' ')) AS status, f.arrived_at
  FROM raw_orders o JOIN ingest_files f USING (file_id) WHERE o.order_id IS NOT NULL),
c AS (
  SELECT order_id, arrived_at AS c_at, file_id AS c_file FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, file_id) AS rn
    FROM l WHERE status = 'completed') AS x WHERE rn = 1),
r AS (
  SELECT l.order_id, c.c_at, l.arrived_at, l.status,
         row_number() OVER (PARTITION BY l.order_id ORDER BY l.arrived_at, l.file_id, l.status) AS rn
  FROM l JOIN c USING (order_id)
  WHERE l.status IN ('refunded', 'cancelled')
    AND (l.arrived_at > c.c_at OR (l.arrived_at = c.c_at AND (l.file_id > c.c_file
         OR (l.file_id = c.c_file AND l.status > 'completed')))))
SELECT order_id, c_at AS completed_at, arrived_at AS reversed_at, status AS reversed_to,
       CAST(CAST(timezone('UTC', arrived_at) AS DATE) - CAST(timezone('UTC', c_at) AS DATE) AS INTEGER) AS days
FROM r WHERE rn = 1
"""
