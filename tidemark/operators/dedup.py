"""Latest row per key across delivery batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__latest_rank"


def latest_per_key(df: DataFrame, key: Sequence[str], tie_columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``key``: the greatest ``ingestion_date``, then ``batch_id``.

    Rows still tied (same batch) are ordered by ``tie_columns`` ascending with nulls
    last, and the first is kept, so the winner never depends on partitioning.  By
    default the tie columns are all non-key, non-batch columns in table order.  Null
    key values form one group.

    Written as ``row_number() == 1`` so that Spark plans a partial group limit on the
    map side: each task reduces a key to one row before the shuffle, which keeps a
    key that holds a large share of all rows from landing in one task.
    """
    if tie_columns is None:
        tie_columns = [c for c in df.columns if c not in key and c not in ("ingestion_date", "batch_id")]
    order = [F.col("ingestion_date").desc_nulls_last(), F.col("batch_id").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in tie_columns]
    window = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)
