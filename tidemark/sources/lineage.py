"""Batch lineage of an ingestion run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_id_of(run_time: dt.datetime) -> str:
    """Batch id of a run: its time as ``yyyyMMddHHmmss``."""
    return run_time.strftime("%Y%m%d%H%M%S")


def stamp(df: DataFrame, run_time: dt.datetime, dataset: str) -> DataFrame:
    """Adds ``ingestion_timestamp``, ``ingestion_date``, ``batch_id`` and ``source_file``.

    The run time is an argument, never the clock, so a rerun of the same batch gives
    identical rows and replaces, rather than duplicates, that batch.
    """
    when = run_time.replace(microsecond=0, tzinfo=None)
    return df.withColumns(
        {
            "ingestion_timestamp": F.lit(when).cast("timestamp_ntz"),
            "ingestion_date": F.lit(when.date()),
            "batch_id": F.lit(batch_id_of(when)),
            "source_file": F.lit(dataset),
        }
    )
