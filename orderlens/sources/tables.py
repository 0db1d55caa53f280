"""Stored tables.

A ``TableStore`` keeps named tables under one root location in one format.
Writing replaces a table's rows and schema and returns the stored table (not
the pre-write plan) with its row count.  The count is taken from the stored
files: for Parquet it is answered from file footers, without reading rows, and
it is by definition the number a reader of the table sees.  (An
``Observation`` on the write would count during the write, but once used it
leaves the session unable to serialize some Spark ML tasks.)

Parquet overwrite is not atomic: a run that stops half way leaves a partial
table, and the next full run replaces it.  With a transactional format such as
Delta the same calls keep the previous version visible until commit.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session (``spark.checkpoint.dir``).

    Only a local session without one gets a folder of its own in the system
    temp dir; a cluster session without one is an error, since a folder local
    to one machine would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base is None:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base is not None:
            sc.setCheckpointDir(base)
    if base is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        import tempfile

        base = tempfile.mkdtemp(prefix="orderlens-")
        sc.setCheckpointDir(base)
    return base


def scratch_location(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run under the shared checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint directory.

    For plans that branch one input several ways or iterate over it (model
    training): each branch then reads the stored rows instead of recomputing
    them from the raw inputs, and the lineage is cut, so a lost executor
    recomputes nothing before this point.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class WriteResult:
    table: DataFrame
    rows_written: int


def _write_partitions(df: DataFrame, location: str, fmt: str, column: str, values: list[str]) -> None:
    """Replace the folders of ``values`` under ``location``; those without rows are left empty."""
    # Adaptive execution splits partitions that are too large for one task.
    writer = df.hint("rebalance", column).write.format(fmt).mode("overwrite").partitionBy(column)
    if fmt == "delta":
        listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
        writer.option("replaceWhere", f"{column} IN ({listed})").save(location)
        return
    writer.option("partitionOverwriteMode", "dynamic").save(location)
    filled = {r[0] for r in df.select(column).distinct().collect()}
    for value in sorted(set(values) - filled):
        df.drop(column).limit(0).write.format(fmt).mode("overwrite").save(f"{location}/{column}={value}")


@dataclass(frozen=True)
class TableStore:
    """Named tables under ``root`` in ``fmt`` (Parquet unless Delta is on the classpath)."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def location(self, name: str) -> str:
        return os.path.join(self.root, name) if "://" not in self.root else f"{self.root.rstrip('/')}/{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.format(self.fmt).load(self.location(name))

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.format(self.fmt).load(self.location(name)).schema
            return True
        except Exception:
            return False

    def overwrite(self, df: DataFrame, name: str) -> WriteResult:
        """Replace the table's rows and schema; return the stored table and its row count."""
        return self._write(df, name, "overwrite")

    def overwrite_partitioned(self, df: DataFrame, name: str, *columns: str) -> WriteResult:
        """Replace the table, laid out in folders by ``columns``."""
        df.write.format(self.fmt).mode("overwrite").partitionBy(*columns).save(self.location(name))
        # Folder values are read back with the written types (inference has no BOOLEAN).
        stored = self.spark.read.format(self.fmt).schema(df.schema).load(self.location(name))
        return WriteResult(stored.select(*df.columns), stored.count())

    def replace_partitions(self, df: DataFrame, name: str, column: str, values: list[str]) -> DataFrame:
        """Replace the rows whose text ``column`` is one of ``values`` by the stored rows ``df``; create the table if needed.

        ``df`` must not read this table.  A stop may leave some partitions
        missing; running it again with the same rows mends that.
        """
        _write_partitions(df, self.location(name), self.fmt, column, values)
        return self.spark.read.format(self.fmt).schema(df.schema).load(self.location(name)).select(*df.columns)

    def append(self, df: DataFrame, name: str) -> WriteResult:
        return self._write(df, name, "append")

    def _write(self, df: DataFrame, name: str, mode: str) -> WriteResult:
        before = self.read(name).count() if mode == "append" and self.exists(name) else 0
        writer = df.write.format(self.fmt).mode(mode)
        if self.fmt == "delta" and mode == "overwrite":
            writer = writer.option("overwriteSchema", "true")
        writer.save(self.location(name))
        stored = self.read(name)
        return WriteResult(stored, stored.count() - before)


def transform_csv_into(
    spark: SparkSession, transform, source_path: str, store: TableStore, name: str
) -> WriteResult:
    """Read a CSV file as text by header, apply ``transform``, replace table ``name``, return it stored."""
    from orderlens.sources.raw import read_csv_text

    return store.overwrite(read_csv_text(spark, source_path).transform(transform), name)


def transform_tables_into(transform, inputs: list[DataFrame], store: TableStore, name: str) -> WriteResult:
    """Build a table from stored inputs with ``transform``, replace table ``name``, return it stored."""
    return store.overwrite(transform(*inputs), name)


@dataclass(frozen=True)
class CatalogTableStore:
    """Named tables in a catalog database (``database.name``), same calls as ``TableStore``.

    Overwriting replaces a table's rows and schema (``saveAsTable`` in
    overwrite mode; ``overwriteSchema`` for Delta).  A table cannot be
    overwritten by a query that reads it, so each step reads one table and
    writes another.
    """

    spark: SparkSession
    database: str
    fmt: str = "parquet"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def overwrite(self, df: DataFrame, name: str) -> WriteResult:
        return self.overwrite_partitioned(df, name)

    def overwrite_partitioned(self, df: DataFrame, name: str, *columns: str) -> WriteResult:
        """Replace the table, partitioned by ``columns``."""
        writer = df.write.format(self.fmt).mode("overwrite")
        if columns:
            writer = writer.partitionBy(*columns)
        if self.fmt == "delta":
            writer = writer.option("overwriteSchema", "true")
        writer.saveAsTable(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        # The catalog lists partition columns last.
        stored = self.read(name).select(*df.columns)
        return WriteResult(stored, stored.count())

    def replace_partitions(self, df: DataFrame, name: str, column: str, values: list[str]) -> DataFrame:
        """Like ``TableStore.replace_partitions``, in the table's own folder."""
        table = self.qualified(name)
        if not self.exists(name):
            df.limit(0).write.format(self.fmt).partitionBy(column).saveAsTable(table)
        details = self.spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'")
        _write_partitions(df, details.first()["data_type"], self.fmt, column, values)
        if self.fmt != "delta":
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)
        return self.read(name).select(*df.columns)

    def append(self, df: DataFrame, name: str) -> WriteResult:
        before = self.read(name).count() if self.exists(name) else 0
        df.write.format(self.fmt).mode("append").saveAsTable(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        stored = self.read(name)
        return WriteResult(stored, stored.count() - before)
