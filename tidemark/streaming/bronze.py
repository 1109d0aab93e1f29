"""Continuous bronze ingestion of delivery files as they land.

Layout of the watched folder: ``<landing>/<dataset>/<batch_id>/*.csv`` -- one
folder per delivery batch, named by its ``yyyyMMddHHmmss`` batch id.  One
streaming query per table watches for new files.  A folder with a new file is ingested
whole, just as :func:`~tidemark.sources.bronze.ingest_batch` does it: columns are matched by
header name, and the batch's bronze partition is replaced.  So a file that is
seen twice after a failure isn't stored twice, and both ways of ingesting may fill one table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.bronze import ingest_batch
from tidemark.specs import ALL_TABLES, TableSpec

BATCH_FOLDER = r"^(.*/([0-9]{14}))/[^/]*$"
_FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


def delivery_stream(spark: SparkSession, landing: str, spec: TableSpec) -> DataFrame:
    """The ``folder`` and ``batch_id`` of each new delivery file of one table; no content is read."""
    files = spark.readStream.format("binaryFile").schema(_FILE_COLUMNS).load(f"{landing.rstrip('/')}/{spec.dataset}/*/*.csv")
    return files.select(*(F.regexp_extract("path", BATCH_FOLDER, i + 1).alias(c) for i, c in enumerate(("folder", "batch_id"))))


def start_bronze_stream(
    spark: SparkSession, landing: str, bronze_root: str, checkpoint_root: str, spec: TableSpec, available_now: bool
) -> StreamingQuery:
    """Start the ingestion query of one table (``available_now``: drain what landed, then stop)."""

    def ingest(files: DataFrame, epoch_id: int) -> None:
        for row in files.where("batch_id != ''").distinct().sort("batch_id").collect():  # one row per delivery
            run_time = dt.datetime.strptime(row.batch_id, "%Y%m%d%H%M%S")
            ingest_batch(files.sparkSession, {spec.dataset: row.folder}, run_time, bronze_root)

    writer = (
        delivery_stream(spark, landing, spec)
        .writeStream.foreachBatch(ingest)
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{spec.bronze_name}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, landing: str, bronze_root: str, checkpoint_root: str) -> None:
    """Ingest every file that has landed so far into all bronze tables, then stop."""
    queries = [start_bronze_stream(spark, landing, bronze_root, checkpoint_root, spec, True) for spec in ALL_TABLES]
    for query in queries:
        query.awaitTermination()
