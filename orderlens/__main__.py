"""Command line for scheduled runs, for example with spark-submit.

    python -m orderlens full-refresh --orders raw_orders.csv --customers raw_customers.csv \\
        --warehouse /warehouse/shop [--keep-invalid-amounts]
    python -m orderlens report customer_summary --source /data/shop --out /reports/summary
    python -m orderlens ingest-orders --landing /landing/orders --table /warehouse/stg_orders \\
        --checkpoint /checkpoints/stg_orders
    python -m orderlens merge-orders --landing /landing/orders --source /data/shop \\
        --enriched /warehouse/enriched --summary /warehouse/summary --checkpoint /checkpoints/merge

``full-refresh`` exits with status 2 when a quality check fails, so a
scheduler can tell bad data (not worth retrying) from a failed run.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from orderlens import jobs
from orderlens.operators.quality import DataQualityError
from orderlens.plans.refresh import full_refresh
from orderlens.plans.staging import stage_customers
from orderlens.sources.raw import RawInputs
from orderlens.sources.tables import TableStore

DATA_QUALITY_EXIT = 2


def _reports() -> dict:
    """Every job of ``orderlens.jobs`` taking (spark, source_dir)."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("full-refresh", help="rebuild the four tables and run the quality gate")
    refresh.add_argument("--orders", required=True)
    refresh.add_argument("--customers", required=True)
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--format", default="csv", help="format of the raw inputs")
    refresh.add_argument("--keep-invalid-amounts", action="store_true")

    report = sub.add_parser("report", help="run one report over a folder of raw tables")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--source", required=True)
    report.add_argument("--out", required=True)

    ingest = sub.add_parser("ingest-orders", help="stage newly landed order files")
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--checkpoint", required=True)

    merge = sub.add_parser("merge-orders", help="merge newly landed order files into enriched orders")
    merge.add_argument("--landing", required=True)
    merge.add_argument("--source", required=True, help="folder with raw_customers and ingest_files")
    merge.add_argument("--enriched", required=True)
    merge.add_argument("--summary", required=True)
    merge.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"orderlens {args.command}").getOrCreate()

    if args.command == "full-refresh":
        raw = RawInputs(spark, args.orders, args.customers, fmt=args.format)
        try:
            result = full_refresh(raw, TableStore(spark, args.warehouse),
                                  drop_invalid_amounts=not args.keep_invalid_amounts)
        except DataQualityError as failure:
            print(failure, file=sys.stderr)
            return DATA_QUALITY_EXIT
        for name, rows in result.rows_written.items():
            print(f"{name}\t{rows}")
        return 0
    if args.command == "report":
        _reports()[args.name](spark, args.source).write.mode("overwrite").parquet(args.out)
        return 0
    if args.command == "ingest-orders":
        from orderlens.streaming import ingest as ingest_jobs

        run = ingest_jobs.ingest_orders(spark, args.landing, args.table, args.checkpoint)
        for row in run.batches.orderBy("batch_id").collect():
            print(f"batch {row.batch_id}\t{row.rows_appended}")
        return 0
    from orderlens.streaming import merge as merge_jobs

    raw = RawInputs.in_folder(spark, args.source)
    merge_jobs.merge_landed_orders(spark, args.landing, raw.ledger(), stage_customers(raw.customers()),
                                   args.enriched, args.summary, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
