"""Reading quarantined order lines again with wider formats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import parse_iso_date
from orderlens.functions.text import strip_white_space
from orderlens.plans.audits import STAGED_NO_STAMP, quarantine_orders, quarantine_reasons
from orderlens.plans.staging import load_time, typed_orders
from orderlens.sources.steps import StepLog
from orderlens.sources.tables import CatalogTableStore, TableStore

# Sign, dollar sign, digits either plain or in groups of three, fraction.
WRITTEN_AMOUNT = r"^[+-]?\$?(?:[0-9]+|[0-9]{1,3}(?:,[0-9]{3})+)(?:\.[0-9]+)?\z"


def parse_written_date(text: Column) -> Column:
    """A real date written YYYY-MM-DD, YYYY/MM/DD or DD/MM/YYYY, surrounding white space ignored; else NULL."""
    day = strip_white_space(text)
    slashed = F.when(day.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"), F.translate(day, "/", "-")).when(
        day.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), F.regexp_replace(day, "^(..)/(..)/(....)$", "$3-$2-$1")).otherwise(day)
    return parse_iso_date(slashed)


def parse_written_amount(text: Column) -> Column:
    """A number with an optional dollar sign and thousands commas, surrounding white space ignored; else NULL."""
    amount = strip_white_space(text)
    return F.when(amount.rlike(WRITTEN_AMOUNT), F.translate(amount, "$,", "").try_cast("double"))


def repaired_orders(raw_orders: DataFrame) -> DataFrame:
    """Every quarantined line read again, with ``recovered`` and the ``reasons`` that remain.

    Missing, zero and unknown values are never filled in.  What staging can read
    stays the same.
    """
    first = raw_orders.withColumns({"_raw_date": F.col("order_date"), "_raw_amount": F.col("amount_usd")})
    typed = typed_orders(first, extra=("_raw_date", "_raw_amount"))
    quarantined = typed.where(F.size(quarantine_reasons()) > 0)
    again = quarantined.withColumns({
        "order_date": parse_written_date(F.col("_raw_date")),
        "order_amount": parse_written_amount(F.col("_raw_amount")),
        "status": F.lower(strip_white_space(F.col("status"))),
    }).withColumn("reasons", quarantine_reasons())
    return again.select(*[c for c in STAGED_NO_STAMP if c in again.columns], (F.size("reasons") == 0).alias("recovered"), "reasons")


def repair_quarantine(
    raw_orders: DataFrame, store: TableStore | CatalogTableStore, staged: str = "stg_orders", quarantine: str = "orders_quarantine",
    taken: str = "repaired_files", log: str = "repair_steps", pending: str = "repair_pending",
) -> DataFrame:
    """Stage the accepted and recovered lines of all files not taken before; keep the others in quarantine.

    Both tables are laid out by ``batch``, the run that took a file.  A line is
    added exactly once however often the job runs or stops, and equal lines of a
    file stay as many as they are.  Returns the lines of this run that were read
    again; none when there is no new file.
    """
    spark, steps = store.spark, StepLog(store, log, pending)
    known = store.read(taken) if store.exists(taken) else spark.createDataFrame([], "batch STRING, file_id BIGINT")
    number = known.select("batch").distinct().count()
    batch = f"b{number - 1:06d}"
    if number == 0 or "all" in steps.finished(batch):
        batch = f"b{number:06d}"
        new = raw_orders.select("file_id").distinct().join(known, "file_id", "left_anti")
        if store.append(new.select(F.lit(batch).alias("batch"), "file_id").coalesce(1), taken).rows_written == 0:
            return repaired_orders(raw_orders.limit(0))
    finished = steps.finished(batch)
    lines = raw_orders.join(store.read(taken).where(F.col("batch") == batch), "file_id", "left_semi")

    again = steps.once(batch, "lines", lambda: repaired_orders(lines), finished)
    columns = [c for c in again.columns if c not in ("recovered", "reasons")]

    def staged_rows() -> DataFrame:
        accepted = quarantine_orders(lines).where("accepted").select(*columns)
        return accepted.unionByName(again.where("recovered").select(*columns)).withColumns(
            {"loaded_at": load_time(), "batch": F.lit(batch)})

    store.replace_partitions(steps.once(batch, "staged", staged_rows, finished), staged, "batch", [batch])
    kept = again.where(~F.col("recovered")).drop("recovered").withColumn("batch", F.lit(batch))
    store.replace_partitions(kept, quarantine, "batch", [batch])
    steps.note(batch, "all")
    return again


# Reference SQL (DuckDB) for the lines read again.
REPAIRED_ORDERS_SQL = r"""
WITH q AS (
  SELECT r.*, regexp_replace(r.order_date, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS d,
         regexp_replace(r.amount_usd, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g') AS a,
         lower(regexp_replace(r.status, '^[\s\x{A0}\x{0B}]+|[\s\x{A0}\x{0B}]+$', '', 'g')) AS s,
         lower(trim(r.status, ' ')) AS old_status, trim(r.amount_usd, ' ') AS old_amount
  FROM raw_orders AS r),
bad AS (
  SELECT * FROM q
  WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR amount_usd IS NULL OR status IS NULL
     OR NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_cast(order_date AS DATE) IS NULL
     OR NOT regexp_full_match(old_amount, '[+-]?[0-9]+(\.[0-9]+)?') OR try_cast(old_amount AS DOUBLE) = 0
     OR old_status NOT IN ('completed', 'pending', 'cancelled', 'refunded')),
again AS (
  SELECT order_id, customer_id, country_code, file_id, s AS status, order_date AS raw_date, amount_usd AS raw_amount,
         CASE WHEN regexp_full_match(d, '[0-9]{4}[-][0-9]{2}[-][0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_cast(replace(d, '/', '-') AS DATE)
              WHEN regexp_full_match(d, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_cast(d[7:10] || '-' || d[4:5] || '-' || d[1:2] AS DATE)
         END AS order_date,
         CASE WHEN regexp_full_match(a, '[+-]?\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?')
              THEN try_cast(replace(replace(a, '$', ''), ',', '') AS DOUBLE) END AS order_amount
  FROM bad),
listed AS (
  SELECT *, list_filter([
    CASE WHEN raw_amount IS NOT NULL AND order_amount IS NULL THEN 'bad_amount' END,
    CASE WHEN raw_date IS NOT NULL AND order_date IS NULL THEN 'bad_date' END,
    CASE WHEN raw_amount IS NULL THEN 'missing_amount' END, CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
    CASE WHEN raw_date IS NULL THEN 'missing_date' END, CASE WHEN order_id IS NULL THEN 'missing_order_id' END,
    CASE WHEN status IS NULL THEN 'missing_status' END,
    CASE WHEN status NOT IN ('completed', 'pending', 'cancelled', 'refunded') THEN 'unknown_status' END,
    CASE WHEN order_amount = 0 THEN 'zero_amount' END], lambda x: x IS NOT NULL) AS reasons
  FROM again)
SELECT order_id, customer_id, order_date, status, order_amount, country_code, file_id, len(reasons) = 0 AS recovered, reasons
FROM listed
"""
