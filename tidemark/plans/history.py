"""Order history: every state an order went through, with the time span in which it was current."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.quality import clean_rows
from tidemark.plans.silver import classify_table, fix_rows
from tidemark.specs import ORDERS


def order_history(deliveries: DataFrame) -> DataFrame:
    """One row per order and version, from all delivered rows of orders.

    An order's state after a batch is its current row among that batch's valid rows; a batch
    without one leaves the state as it was.  Successive equal states form one version; a state
    that returns later is a new one.  ``valid_from`` is the time of the version's first batch,
    ``valid_to`` that of the next version (null for the last, which ``is_current``).
    """
    valid = fix_rows(clean_rows(classify_table(deliveries, ORDERS)), ORDERS)
    ties = [name for name in ORDERS.output_columns if name not in ORDERS.key]
    batch = ["ingestion_date", "batch_id"]
    states = latest_per_key(valid, [*ORDERS.key, *batch], ties)
    content = [name for name in ORDERS.output_columns if name != "ingestion_timestamp"]
    in_order = Window.partitionBy(*ORDERS.key).orderBy(*(F.asc_nulls_first(name) for name in batch))
    state = F.struct(*content)
    changed = states.withColumn("before", F.lag(state).over(in_order)).where(~F.col("before").eqNullSafe(state))
    next_from = F.lead("ingestion_timestamp").over(in_order)
    is_last = F.lead(F.lit(True), 1, False).over(in_order)
    return changed.select(
        *content, F.col("ingestion_timestamp").alias("valid_from"), next_from.alias("valid_to"), (~is_last).alias("is_current")
    )
