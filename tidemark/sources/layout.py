"""Month-partitioned fact layout: one folder per purchase month, rows sorted by key.

A reader that filters on ``purchase_month`` lists and scans only that month's
folder (partition pruning), which is what month-scoped dashboards and slices need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.expressions import year_month_key
from tidemark.sources.store import write_table

MONTH_COLUMN = "purchase_month"


def with_purchase_month(df: DataFrame, ts_column: str = "order_purchase_timestamp") -> DataFrame:
    """Adds ``purchase_month`` = year * 100 + month of the purchase time (null for null)."""
    return df.withColumn(MONTH_COLUMN, year_month_key(F.col(ts_column)))


def write_by_month(df: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Store a fact partitioned by purchase month and sorted by ``keys`` in each month."""
    write_table(with_purchase_month(df), path, sort_by=keys, partition_by=[MONTH_COLUMN])


def read_by_month(spark: SparkSession, path: str) -> DataFrame:
    """A month-partitioned fact with ``purchase_month`` as its last column."""
    return spark.read.parquet(path)


def read_month(spark: SparkSession, path: str, month: int) -> DataFrame:
    """The rows of one purchase month, read from that month's partition only."""
    return read_by_month(spark, path).filter(F.col(MONTH_COLUMN) == F.lit(month)).drop(MONTH_COLUMN)
