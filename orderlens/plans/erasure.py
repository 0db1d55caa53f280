"""Erasing customers from every table that holds their rows."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.text import strip_white_space
from orderlens.plans.refresh import TableNames
from orderlens.sources.raw import RawInputs
from orderlens.sources.steps import StepLog
from orderlens.sources.tables import CatalogTableStore, TableStore

RAW_ORDERS, RAW_CUSTOMERS = "raw_orders", "raw_customers"
REPORT = "table_name STRING, rows_before BIGINT, rows_removed BIGINT, rows_after BIGINT"


def belongs_to(customer_id: Column, erased: Sequence[str]) -> Column:
    """Whether an id is one of ``erased`` but for case and surrounding white space; NULL is not."""
    wanted = sorted({i.strip().upper() for i in erased})
    return F.coalesce(F.upper(strip_white_space(customer_id)).isin(wanted), F.lit(False))


def erase_customers(
    raw: RawInputs, store: TableStore | CatalogTableStore, customer_ids: Sequence[str],
    names: TableNames = TableNames(), log: str = "erasure_steps", pending: str = "erasure_pending",
) -> DataFrame:
    """Remove the customers' rows from six tables; return the rows before, removed and after per table.

    The remaining raw lines are written to ``raw_orders`` and ``raw_customers``
    in ``store``; the given inputs, which may belong to others, stay as they
    are.  Once those tables exist, a later erasure starts from them.  The four
    derived tables of the store are replaced.  All other rows stay unchanged,
    repeats included.

    A table's remaining rows are stored apart before they replace it, so an
    erasure that stops anywhere is finished, with the same report, by running it
    again.  Only one erasure may run on a store at a time.
    """
    steps = StepLog(store, log, pending)
    ids = hashlib.sha256("\n".join(sorted(customer_ids)).encode()).hexdigest()[:16]
    number = 0
    while "all" in (finished := steps.finished(f"{ids}-{number}")):
        number += 1
    run = f"{ids}-{number}"

    def current(name: str) -> DataFrame:
        if name in (RAW_ORDERS, RAW_CUSTOMERS) and not store.exists(name):
            return raw.orders() if name == RAW_ORDERS else raw.customers()
        return store.read(name)

    reports = []
    for name in (RAW_ORDERS, RAW_CUSTOMERS, names.stg_orders, names.stg_customers, names.int_orders_enriched, names.customer_orders):
        def counted(name=name) -> DataFrame:
            erased = F.count_if(belongs_to(F.col("customer_id"), customer_ids))
            return current(name).agg(F.count(F.lit(1)).alias("rows_before"), erased.alias("rows_removed")).select(
                F.lit(name).alias("table_name"), "rows_before", "rows_removed",
                (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))

        def remaining(name=name) -> DataFrame:
            return current(name).where(~belongs_to(F.col("customer_id"), customer_ids))

        # Counted before anything of the table is replaced.
        reports.append(steps.once(run, f"{name}_report", counted, finished))
        kept = steps.once(run, name, remaining, finished)
        if f"{name}_replaced" not in finished:
            store.overwrite(kept, name)
            steps.note(run, f"{name}_replaced")
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    # The next erasure replaces the stored reports, so this one is kept apart from them.
    rows = [tuple(r) for r in report.collect()]
    steps.note(run, "all")
    return store.spark.createDataFrame(rows, REPORT)
