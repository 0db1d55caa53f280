"""Raw inputs: order lines, customer lines and the ledger of landed files.

Raw columns are text.  CSV files are read with their header and no type
inference, so an empty field is NULL and columns bind by name, not position.
The same inputs may also be kept as Parquet tables with the same columns plus
``file_id``, the file each line came from.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_TEXT_COLUMNS = ("order_id", "customer_id", "order_date", "status", "amount_usd", "country_code")
CUSTOMER_TEXT_COLUMNS = ("customer_id", "first_name", "last_name", "email", "signup_date", "tier")
LEDGER_SCHEMA = "file_id BIGINT, file_name STRING, kind STRING, arrived_at TIMESTAMP"


def read_csv_text(spark: SparkSession, path: str, columns: tuple[str, ...] | None = None,
                  multi_line: bool = False) -> DataFrame:
    """CSV with a header, every column as text; optionally select ``columns`` by name.

    All files of a folder must have their columns in one order; another order
    is an error.  ``multi_line`` allows line breaks inside quoted fields, at the
    price of reading each file in one task.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if columns is None:
        return df
    return df.select(*columns)


def raw_schema(columns: tuple[str, ...], with_file_id: bool = True) -> str:
    """DDL of a raw table: the text columns, then ``file_id``."""
    return ", ".join([f"{c} STRING" for c in columns] + (["file_id BIGINT"] if with_file_id else []))


def read_raw_table(
    spark: SparkSession, path: str, columns: tuple[str, ...], fmt: str = "parquet",
    with_file_id: bool = True,
) -> DataFrame:
    """A raw table in ``fmt``: text columns as strings, then ``file_id`` as BIGINT.

    Columnar inputs are read with the known schema, so no file footers are
    opened on the driver to infer it; CSV binds columns by header name.
    """
    if fmt == "csv":
        df = read_csv_text(spark, path)
        cols = [F.col(c).cast("string").alias(c) for c in columns]
        if "file_id" in df.columns:
            cols.append(F.col("file_id").cast("long").alias("file_id"))
        return df.select(*cols)
    return spark.read.format(fmt).schema(raw_schema(columns, with_file_id)).load(path)


@dataclass(frozen=True)
class RawInputs:
    """Locations of the three raw inputs; each is read lazily on demand."""

    spark: SparkSession
    orders_path: str
    customers_path: str
    ledger_path: str | None = None
    fmt: str = "parquet"

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "RawInputs":
        """Inputs stored as ``raw_orders``, ``raw_customers`` and ``ingest_files`` in one folder."""
        ext = "csv" if fmt == "csv" else fmt
        return cls(
            spark,
            os.path.join(folder, f"raw_orders.{ext}"),
            os.path.join(folder, f"raw_customers.{ext}"),
            os.path.join(folder, f"ingest_files.{ext}"),
            fmt,
        )

    def orders(self) -> DataFrame:
        return read_raw_table(self.spark, self.orders_path, ORDER_TEXT_COLUMNS, self.fmt)

    def customers(self) -> DataFrame:
        return read_raw_table(self.spark, self.customers_path, CUSTOMER_TEXT_COLUMNS, self.fmt)

    def ledger(self) -> DataFrame:
        """One row per landed file: ``file_id``, ``file_name``, ``kind``, ``arrived_at``."""
        if self.ledger_path is None:
            raise ValueError("no ledger of landed files was given")
        return self.spark.read.format(self.fmt).option("header", True).schema(LEDGER_SCHEMA).load(self.ledger_path)
