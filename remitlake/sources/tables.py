"""Scans of the stored tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TABLES = ("payments", "payment_requests", "notification_requests", "accounts", "banks",
          "tran_types", "bank_feed_lines")

# Request tables hold calls as made, and callers may send amounts wider than the
# declared decimal(24,4); Spark's Parquet reader refuses such values at the declared
# precision, so these tables are read with their decimals widened to precision 38.
# Overflowing values then reach validation and are rejected with a reason.
WIDENED = {"payment_requests", "notification_requests"}
WIDE_PRECISION = 38


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _widened(schema: T.StructType) -> T.StructType:
    return T.StructType([
        T.StructField(f.name, T.DecimalType(WIDE_PRECISION, f.dataType.scale), f.nullable)
        if isinstance(f.dataType, T.DecimalType) else f
        for f in schema])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    path = table_path(folder, name)
    if name in WIDENED:
        return spark.read.schema(_widened(spark.read.parquet(path).schema)).parquet(path)
    return spark.read.parquet(path)
