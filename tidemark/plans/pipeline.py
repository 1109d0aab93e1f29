"""Stored layers and the end-to-end warehouse refresh.

Folder layout under one warehouse root::

    bronze/<table>/ingestion_date=.../batch_id=.../   append-only deliveries
    silver/<table>/                                   current row per key
    quarantine/<table>/                               rejected rows, replaced per run
    audit/silver/                                     row accounting of the last run
    star/<table>/                                     facts under purchase_month=...
    marts/<mart>/                                     sorted by mart key
    _progress/                                        one row per finished step

A refresh is a list of named steps.  Each step replaces whole tables and then
appends its name to ``_progress``; a restarted refresh skips finished steps and
redoes the first unfinished one from scratch.  The steps after bronze are recorded
for the set of batches they cover, so a new batch makes all of them run again.  Bronze steps overwrite only their
own batch partitions, so a batch is never ingested twice.  Every layer is read back
from storage by the next one, which cuts lineage between steps: a lost executor
recomputes at most one step's tasks.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.quality import CAST_STAGE, RULE_STAGE, STAGE
from tidemark.plans.silver import CleanedTable
from tidemark.plans.star import STAR_KEYS, STAR_LOAD_ORDER, Star, build_star, conform
from tidemark.plans.warehouse import MART_KEYS, MART_NAMES, Warehouse, build_mart
from tidemark.sources.bronze import append_batch, ingest_batch
from tidemark.sources.history import read_bronze, read_history
from tidemark.sources.layout import write_by_month
from tidemark.sources.quarantine import write_quarantine
from tidemark.sources.store import COMPRESSION, computed_once, partitioned_by, read_table, table_exists, write_table
from tidemark.specs import ALL_TABLES, raw_table_name

FACTS = ("fact_order_items", "fact_orders")
#: Columns of the item fact that no mart reads.
UNUSED_BY_MARTS = ("customer_city", "customer_state", "freight_value")

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_corrupt", T.LongType()),
        T.StructField("rows_invalid", T.LongType()),
        T.StructField("rows_superseded", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
    ]
)


class WarehouseStore:
    """Paths of every stored layer under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    def silver(self, table: str) -> str:
        return f"{self.root}/silver/{table}"

    def quarantine(self, table: str) -> str:
        return f"{self.root}/quarantine/{table}"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit/silver"

    def star(self, table: str) -> str:
        return f"{self.root}/star/{table}"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    @property
    def progress(self) -> str:
        return f"{self.root}/_progress"


# ---------------------------------------------------------------- layers


def store_silver_table(cleaned: CleanedTable, store: WarehouseStore) -> tuple[str, int, int, int, int, int]:
    """Replace one silver table and its quarantine; return its audit row.

    Rows are counted in the stored tables, so work that is repeated after a lost executor
    doesn't count twice.
    """
    name = cleaned.spec.name
    cleaned.table.sortWithinPartitions(*cleaned.spec.key).write.mode("overwrite").option("compression", COMPRESSION).parquet(store.silver(name))
    write_quarantine(cleaned.rejects, store.quarantine(name))
    spark = cleaned.source.sparkSession
    rows = (
        cleaned.source.select(F.lit("read").alias("kind"))
        .unionByName(read_table(spark, store.quarantine(name)).select(F.col(STAGE).alias("kind")))
        .unionByName(read_table(spark, store.silver(name)).select(F.lit("kept").alias("kind")))
    )
    counts = {row["kind"]: row["count"] for row in rows.groupBy("kind").count().collect()}
    read, corrupt, invalid, kept = (counts.get(kind, 0) for kind in ("read", CAST_STAGE, RULE_STAGE, "kept"))
    return (name, read, corrupt, invalid, read - corrupt - invalid - kept, kept)


def store_audit(spark: SparkSession, rows: Sequence[tuple], store: WarehouseStore) -> DataFrame:
    """Store the audit rows of one silver run and return them read back."""
    spark.createDataFrame(list(rows), AUDIT_SCHEMA).write.mode("overwrite").parquet(store.audit)
    return read_table(spark, store.audit)


def store_silver(spark: SparkSession, warehouse: Warehouse, store: WarehouseStore) -> DataFrame:
    """Write all silver tables and their quarantines; return the audit of this run."""
    rows = [store_silver_table(warehouse.cleaned(spec), store) for spec in ALL_TABLES]
    return store_audit(spark, rows, store)


def stored_silver(spark: SparkSession, store: WarehouseStore) -> Callable[[str], DataFrame]:
    """Reader of stored silver tables by name."""
    return lambda name: read_table(spark, store.silver(name))


def store_star(star: Star, store: WarehouseStore) -> None:
    """Replace every star table: dimensions first, then the item fact, then the order fact."""
    with star.shared() as whole:
        for name in STAR_LOAD_ORDER:
            if name in FACTS:
                write_by_month(whole.table(name), store.star(name), STAR_KEYS[name])
            else:
                write_table(whole.table(name), store.star(name), sort_by=STAR_KEYS[name])


def store_star_table(spark: SparkSession, star: Star, name: str, store: WarehouseStore) -> DataFrame:
    """Replace one star table (facts by purchase month) and return it read back."""
    if name in FACTS:
        write_by_month(star.table(name), store.star(name), STAR_KEYS[name])
    else:
        write_table(star.table(name), store.star(name), sort_by=STAR_KEYS[name])
    return conform(read_table(spark, store.star(name)), name)


def store_mart(spark: SparkSession, star: Star, name: str, store: WarehouseStore) -> DataFrame:
    """Recompute one mart over the whole star, replace its table, return it read back."""
    write_table(build_mart(star, name), store.mart(name), sort_by=MART_KEYS[name])
    return read_table(spark, store.mart(name))


def stored_star(spark: SparkSession, store: WarehouseStore) -> Star:
    """The star read back from storage, in its contract column order."""
    return Star(lambda name: conform(read_table(spark, store.star(name)), name))


def store_marts(star: Star, store: WarehouseStore) -> None:
    """Recompute every mart over the whole star and replace its stored table.

    Most marts look at the items of each order, so items are shuffled by order once for all of them.
    """
    items = partitioned_by(star.fact_order_items.drop(*UNUSED_BY_MARTS), "order_id")
    by_order = Star(lambda name: items if name == "fact_order_items" else star.table(name))
    with computed_once(items):
        for name in MART_NAMES:
            write_table(build_mart(by_order, name), store.mart(name), sort_by=MART_KEYS[name])


def table_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(table_name, row_count)`` of stored tables, read back from storage."""
    frames = [
        read_table(spark, path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, path in paths.items()
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


# ---------------------------------------------------------------- refresh with restart


def finished_steps(spark: SparkSession, store: WarehouseStore) -> set[str]:
    if not table_exists(spark, store.progress):
        return set()
    return {row.step for row in read_table(spark, store.progress).select("step").distinct().collect()}


def _mark_finished(spark: SparkSession, store: WarehouseStore, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").write.mode("append").parquet(store.progress)


Step = tuple[str, Callable[[], None]]


def run_steps(
    spark: SparkSession,
    store: WarehouseStore,
    steps: Sequence[Step],
    after_step: Callable[[str], None] | None = None,
    covering: str = "",
) -> None:
    """Run the unfinished steps in order, recording each one when it completes.

    A step counts as finished only for the same ``covering``, which names its input.
    """
    done = finished_steps(spark, store)
    for name, action in steps:
        record = f"{name}:{covering}" if covering else name
        if record in done:
            continue
        action()
        _mark_finished(spark, store, record)
        if after_step is not None:
            after_step(name)


def _digest(names: Iterable[str]) -> str:
    return hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()[:16]


def files_digest(spark: SparkSession, paths: Iterable[str]) -> str:
    """A digest of the names, sizes and times of all files under some paths; no content is read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path) for path in paths)
    listed = reduce(DataFrame.union, (found.select("path", "length", "modificationTime") for found in files))
    return _digest(f"{row['path']} {row['length']} {row['modificationTime']}" for row in listed.collect())


def refresh_layers(
    spark: SparkSession,
    store: WarehouseStore,
    bronze: Sequence[tuple[str, Callable[[], None], str]],
    after_step: Callable[[str], None] | None = None,
) -> None:
    """Bring bronze up to date, then every layer above it unless it covers the same deliveries already.

    Each bronze step comes with a digest of its files, so a corrected delivery of a known batch is
    ingested again.
    """
    for name, action, files in bronze:
        run_steps(spark, store, [(name, action)], after_step, covering=files)
    ingested = _digest(step for step in finished_steps(spark, store) if step.startswith("bronze:"))
    run_steps(spark, store, layer_steps(spark, store), after_step, covering=ingested)


def layer_steps(spark: SparkSession, store: WarehouseStore) -> list[Step]:
    """Silver (with quarantine and audit), star and marts, each read from the layer below."""
    return [
        ("silver", lambda: store_silver(spark, Warehouse(lambda spec: read_bronze(spark, store.bronze, spec)), store)),
        ("star", lambda: store_star(build_star(stored_silver(spark, store)), store)),
        ("marts", lambda: store_marts(stored_star(spark, store), store)),
    ]


def refresh_from_deliveries(
    spark: SparkSession,
    batches: Sequence[tuple[dt.datetime, Mapping[str, str]]],
    root: str,
    after_step: Callable[[str], None] | None = None,
) -> WarehouseStore:
    """End-to-end refresh from CSV deliveries, resumable after a stop at any step.

    ``batches`` lists, in batch order, each run time with its deliveries (dataset
    name to CSV path).  Each batch is one bronze step.
    """
    store = WarehouseStore(root)
    steps = [
        (
            f"bronze:{run_time:%Y%m%d%H%M%S}",
            lambda t=run_time, d=deliveries: ingest_batch(spark, d, t, store.bronze),
            files_digest(spark, deliveries.values()),
        )
        for run_time, deliveries in batches
    ]
    refresh_layers(spark, store, steps, after_step)
    return store


def refresh_from_history(spark: SparkSession, source_dir: str, root: str) -> WarehouseStore:
    """End-to-end refresh from flat delivery histories (rows already stamped with lineage).

    Each table's history lands in bronze in one write; dynamic partition overwrite
    replaces exactly the batches present, so a rerun never duplicates a batch.
    """
    store = WarehouseStore(root)
    histories = [(spec, read_history(spark, source_dir, spec)) for spec in ALL_TABLES]
    files = files_digest(spark, (f"{source_dir.rstrip('/')}/{raw_table_name(spec)}.parquet" for spec in ALL_TABLES))
    steps = [("bronze:history", lambda: [append_batch(rows, store.bronze, spec) for spec, rows in histories], files)]
    refresh_layers(spark, store, steps)
    return store


def stored_table_counts(spark: SparkSession, store: WarehouseStore) -> DataFrame:
    """Row counts of every stored silver, star and mart table, with its layer."""
    layers = {
        "silver": {spec.name: store.silver(spec.name) for spec in ALL_TABLES},
        "quarantine": {spec.name: store.quarantine(spec.name) for spec in ALL_TABLES},
        "star": {name: store.star(name) for name in STAR_LOAD_ORDER},
        "marts": {name: store.mart(name) for name in MART_NAMES},
    }
    frames = [
        table_counts(spark, paths).select(F.lit(layer).alias("layer"), "table_name", "row_count")
        for layer, paths in layers.items()
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


