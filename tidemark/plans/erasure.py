"""Erasing persons from every layer of the warehouse.

A person's data hang together by keys: the person's customer rows name orders, and orders name
items, payments and reviews.  The keys are collected and stored before anything is removed, so an
erasure that was stopped halfway finds them again and finishes.  Then bronze loses the rows, batch
by batch, and all layers above it are rebuilt from what is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.pipeline import WarehouseStore, layer_steps
from tidemark.sources.bronze import PARTITION_COLUMNS, append_batch, bronze_path
from tidemark.sources.history import read_bronze
from tidemark.sources.store import COMPRESSION, new_run_folder, read_table, table_exists
from tidemark.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, TableSpec

#: The keys by which each table's rows are erased.
ERASED_BY = (
    (CUSTOMERS, ("customer_unique_id", "customer_id")),
    (ORDERS, ("customer_id", "order_id")),
    (ORDER_ITEMS, ("order_id",)),
    (PAYMENTS, ("order_id",)),
    (REVIEWS, ("order_id",)),
)
KEYS = "kind string, id string"


def erase_buyers(spark: SparkSession, store: WarehouseStore, persons: DataFrame) -> DataFrame:
    """Remove all rows of the listed persons from bronze, silver, quarantine, star and marts.

    ``persons`` has one column of ``customer_unique_id``; ids match as exact text, and null never
    matches.  Returns ``table_name, rows_erased, rows_left`` of the five bronze tables that hold
    buyers' data.  Erasing the same persons again erases nothing.
    """
    keys = _collected_keys(spark, store, persons)
    counts = [_erase(spark, store, spec, kinds, keys) for spec, kinds in ERASED_BY]
    for _, rebuild in layer_steps(spark, store):
        rebuild()
    spark.createDataFrame([], KEYS).write.mode("overwrite").parquet(_keys_path(store))  # they name persons, too
    return spark.createDataFrame(counts, "table_name string, rows_erased bigint, rows_left bigint")


def _keys_path(store: WarehouseStore) -> str:
    return f"{store.root}/_erasure"


def _collected_keys(spark: SparkSession, store: WarehouseStore, persons: DataFrame) -> DataFrame:
    """Store and return the keys of all rows to erase, with those an unfinished erasure left."""
    customers, orders = (read_bronze(spark, store.bronze, spec) for spec in (CUSTOMERS, ORDERS))
    listed = persons.toDF("id").where("id IS NOT NULL").distinct()
    customer_ids = customers.join(listed, customers["customer_unique_id"] == listed["id"], "left_semi").select("customer_id").distinct()
    order_ids = orders.join(customer_ids, "customer_id", "left_semi").select("order_id").distinct()
    found = {"customer_unique_id": listed, "customer_id": customer_ids, "order_id": order_ids}
    keys = reduce(DataFrame.union, (ids.select(F.lit(kind), ids.columns[0]) for kind, ids in found.items())).toDF("kind", "id")
    keys.where("id IS NOT NULL").write.mode("append").parquet(_keys_path(store))
    return read_table(spark, _keys_path(store)).distinct()


def _erase(spark: SparkSession, store: WarehouseStore, spec: TableSpec, kinds: tuple[str, ...], keys: DataFrame) -> tuple[str, int, int]:
    """Rewrite the batches of a bronze table that hold rows with these keys; count its rows."""
    if not table_exists(spark, bronze_path(store.bronze, spec)):
        return (spec.name, 0, 0)
    rows = read_bronze(spark, store.bronze, spec)
    marked = rows
    for kind in kinds:
        ids = keys.where(F.col("kind") == kind).select(F.col("id").alias(kind), F.lit(True).alias(f"by_{kind}"))
        marked = marked.join(ids, kind, "left")
    gone = F.coalesce(*(F.col(f"by_{kind}") for kind in kinds), F.lit(False))
    marked = marked.select(*rows.columns, gone.alias("gone"))
    # One row per batch: its rows, and how many of them go.
    batches = marked.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"), F.count_if("gone").alias("n_gone")).collect()
    touched = [row for row in batches if row["n_gone"]]
    if touched:
        staging = new_run_folder(spark, f"erasure-{spec.name}")
        left = marked.where(F.col("batch_id").isin([row["batch_id"] for row in touched]) & ~F.col("gone")).drop("gone")
        left.write.option("compression", COMPRESSION).parquet(staging)
        append_batch(spark.read.schema(rows.schema).parquet(staging), store.bronze, spec)
        for row in touched:
            if row["n"] == row["n_gone"]:  # a batch without rows is not among those written
                empty = rows.where("false").drop(*PARTITION_COLUMNS)
                place = "/".join(f"{name}={row[name]}" for name in PARTITION_COLUMNS)
                empty.write.mode("overwrite").parquet(f"{bronze_path(store.bronze, spec)}/{place}")
    total, erased = sum(row["n"] for row in batches), sum(row["n_gone"] for row in touched)
    return (spec.name, erased, total - erased)
