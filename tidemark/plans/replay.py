"""Replaying a quarantine: rejected rows get a second chance with other parsers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parsing import Parser
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.quality import STAGE, REASONS, classify, clean_rows, rejected_rows, spec_parsers
from tidemark.plans.pipeline import WarehouseStore
from tidemark.plans.silver import fix_rows
from tidemark.sources.quarantine import write_quarantine
from tidemark.sources.store import new_run_folder, read_table, write_table
from tidemark.specs import TableSpec


def replay_quarantine(spark: SparkSession, store: WarehouseStore, spec: TableSpec, parsers: Mapping[str, Parser]) -> DataFrame:
    """Clean a table's quarantined rows again, and merge those that are now valid into its silver table.

    ``parsers`` replace the standard parsers of their columns.  A recovered row competes with
    the stored row of its key as if it had been valid from the start: one of an older batch never
    wins.  Rows that are still rejected stay in the quarantine, with the reasons that now hold.
    Returns the merged table with ``recovered``, which is true for rows it did not hold before.

    The silver table is replaced before the quarantine, so a replay that was stopped in between
    can be repeated, and a second replay changes nothing.
    """
    quarantined = read_table(spark, store.quarantine(spec.name)).drop(STAGE, REASONS)
    assessed = classify(quarantined, spec_parsers(spec) | dict(parsers), spec.rules)
    columns = [*spec.output_columns, "ingestion_date", "batch_id", "recovered"]
    batch_time = F.col("ingestion_timestamp")
    stored = read_table(spark, store.silver(spec.name)).withColumns(
        {"ingestion_date": F.to_date(batch_time), "batch_id": F.date_format(batch_time, "yyyyMMddHHmmss"), "recovered": F.lit(False)}
    )
    found = fix_rows(clean_rows(assessed), spec).withColumn("recovered", F.lit(True))
    ties = [*(name for name in spec.output_columns if name not in spec.key), "recovered"]
    merged = latest_per_key(stored.select(*columns).union(found.select(*columns)), spec.key, ties)
    run = new_run_folder(spark, f"replay-{spec.name}")
    merged_path, rejected_path = f"{run}/merged", f"{run}/rejected"
    write_table(merged.select(*spec.output_columns, "recovered"), merged_path)
    write_quarantine(rejected_rows(assessed), rejected_path)
    result = read_table(spark, merged_path)
    write_table(result.drop("recovered"), store.silver(spec.name), sort_by=spec.key)
    write_quarantine(read_table(spark, rejected_path), store.quarantine(spec.name))
    return result
