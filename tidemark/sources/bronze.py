"""Bronze: every delivered row of every batch, append-only, with lineage.

Each table is Parquet partitioned by ``ingestion_date`` and ``batch_id``.  A batch
is written with dynamic partition overwrite, so earlier batches stay untouched and
re-running a batch (a retry) replaces exactly that batch instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.csv import read_delivery
from tidemark.sources.history import read_bronze
from tidemark.sources.lineage import stamp
from tidemark.sources.store import COMPRESSION, table_exists
from tidemark.specs import ALL_TABLES, TableSpec

PARTITION_COLUMNS = ("ingestion_date", "batch_id")


def bronze_path(bronze_root: str, spec: TableSpec) -> str:
    return f"{bronze_root.rstrip('/')}/{spec.bronze_name}"


def append_batch(df: DataFrame, bronze_root: str, spec: TableSpec) -> None:
    """Add one stamped batch to a bronze table; a repeated batch replaces its own partition."""
    (
        df.select(*spec.raw_schema.fieldNames())
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(bronze_path(bronze_root, spec))
    )


def ingest_batch(
    spark: SparkSession,
    deliveries: Mapping[str, str],
    run_time: dt.datetime,
    bronze_root: str,
) -> None:
    """Ingest one batch: every delivered table, all stamped with one run time.

    ``deliveries`` maps a dataset name (``orders_dataset``) to its CSV path.
    """
    by_dataset = {spec.dataset: spec for spec in ALL_TABLES}
    for dataset, path in deliveries.items():
        spec = by_dataset[dataset]
        append_batch(stamp(read_delivery(spark, path, spec), run_time, dataset), bronze_root, spec)


def batch_counts(spark: SparkSession, bronze_root: str) -> DataFrame:
    """Rows per (table, batch) across every bronze table, with the batch's date."""
    frames = []
    for spec in ALL_TABLES:
        if not table_exists(spark, bronze_path(bronze_root, spec)):
            continue
        frames.append(
            read_bronze(spark, bronze_root, spec)
            .groupBy("batch_id", "ingestion_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(spec.bronze_name).alias("table_name"), "batch_id", "ingestion_date", "row_count")
        )
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
