"""Intermediate results stored in the cluster's shared folder.

Storing a result cuts its lineage: an executor lost later costs only the tasks it was
running, and a result that several steps read is computed once.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from tidemark.sources.store import new_run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_files(folder: str) -> list[str]:
    """The Parquet files of a stored table, by name, to be read directly in tasks."""
    files, path = FileSystem.from_uri(folder)
    return sorted(file.path for file in files.get_file_info(FileSelector(path)) if file.base_name.endswith(".parquet"))


def stored_batches(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """For tasks: read a stored table directly, a bounded number of rows at a time."""
    for file in stored_files(folder):
        with FileSystem.from_uri(folder)[0].open_input_file(file) as source:
            yield from parquet.ParquetFile(source).iter_batches(rows)


def worker_memory(purpose: str) -> dict:
    """What a worker keeps from task to task; functions, and what belongs to them, arrive anew with each."""
    return vars(sys.modules.setdefault(f"_kept_{purpose}", types.ModuleType(purpose)))
