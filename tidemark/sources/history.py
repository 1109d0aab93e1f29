"""Readers of a table's delivery history (every row of every batch, with lineage).

Two layouts hold the same rows: a flat history file per table
(``<root>/raw_<table>.parquet``) and the bronze store that ingestion writes
(``<root>/<table>/ingestion_date=.../batch_id=.../``).  Both readers apply the
table's fixed text-plus-lineage schema, so ``batch_id`` always stays text and a
missing column fails fast instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.specs import TableSpec, raw_table_name


def read_history(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The flat delivery history ``<root>/raw_<table>.parquet`` of one table.

    A history that lacks a column of its table is refused; read with the given schema
    alone, that column would silently be null.
    """
    path = f"{root.rstrip('/')}/{raw_table_name(spec)}.parquet"
    missing = set(spec.raw_schema.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(spec.raw_schema).parquet(path)


def read_bronze(spark: SparkSession, bronze_root: str, spec: TableSpec) -> DataFrame:
    """All batches of a bronze table, partition columns typed by the table's schema."""
    path = f"{bronze_root.rstrip('/')}/{spec.bronze_name}"
    return spark.read.schema(spec.raw_schema).parquet(path).select(*spec.raw_schema.fieldNames())
