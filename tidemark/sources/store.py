"""Parquet table storage: sorted, optionally partitioned, replaced whole.

Tables are plain Parquet folders.  A table is written with ``mode("overwrite")``
and its rows are range-partitioned and sorted on the table key, so files carry
tight min/max statistics and a filter on the key or the partition column skips
most of them.  Run folders for jobs that store tables live under the cluster's
shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Random ids take about half the space that they take with Parquet's default.
COMPRESSION = "zstd"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh temporary folder (and it
    becomes the session's checkpoint folder); a cluster session without it fails,
    because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to store tables on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def write_table(
    df: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Store ``df`` at ``path``, replacing it, sorted by ``sort_by`` within each partition value.

    Rows are range-partitioned on (partition columns, sort keys) first, so each task
    writes one contiguous key range -- a few files per partition value instead of
    one per task -- and a hot partition value is still split across tasks.
    """
    keys = [*partition_by, *sort_by]
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    writer = laid_out.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def partitioned_by(df: DataFrame, key: str) -> DataFrame:
    """``df`` partitioned as joins and groupings by ``key`` need it, so that they don't shuffle it again."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


@contextmanager
def computed_once(*frames: DataFrame) -> Iterator[None]:
    """Keeps frames that several tables are built from, so that each is computed once.

    They are kept on the executors' disks: memory stays free for the joins.
    """
    for frame in frames:
        frame.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for frame in frames:
            frame.unpersist()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
