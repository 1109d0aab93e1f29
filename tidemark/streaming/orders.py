"""Continuous silver orders and live daily order counts from the order stream.

Each micro-batch is cast and validated like a full cleaning; rejects replace the
quarantine partition of that micro-batch (its epoch), valid rows are added to the silver
snapshot as a new version (see :mod:`tidemark.sources.versions`), which shows together with
the daily counts.  ``foreachBatch`` may replay a micro-batch after a failure: one that failed
starts from the state before it, and one that was complete changes nothing.

The daily counts follow status changes: for the orders a micro-batch touches, the
days they were on before and are on after the upsert are recounted from the
snapshot; other days keep their stored rows, and a day left without orders
disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans.incremental import add_candidates, batch_candidates, silver_table, write_rejects
from tidemark.sources.versions import VersionedStore, VersionedTable, newest_version
from tidemark.specs import ORDERS

SILVER_ORDERS = silver_table(ORDERS)

_DAY = T.StructField("day", T.DateType())
DAILY_COUNTS = VersionedTable(
    "marts/daily_orders",
    T.StructType([_DAY, T.StructField("total_orders", T.LongType()), T.StructField("orders_delivered", T.LongType())]),
    newest_version("day"),
    ("day",),
)
_DAYS = VersionedTable("changes/affected_days", T.StructType([_DAY]), newest_version("day"), ("day",))


def order_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Raw order rows (text plus lineage) from Parquet files landing under ``landing``.

    ``files_per_trigger`` caps the files per micro-batch; by default a trigger takes
    every file that has landed.
    """
    reader = spark.readStream.schema(ORDERS.raw_schema)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing.rstrip('/')}/*/*.parquet")


class OrdersUpsert:
    """The ``foreachBatch`` function maintaining silver orders (and optionally daily counts).

    Daily counts cover all orders only if they are kept from the first micro-batch on.
    """

    def __init__(self, root: str, with_daily_counts: bool = False):
        self.root = root.rstrip("/")
        self.with_daily_counts = with_daily_counts

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        store = VersionedStore(batch.sparkSession, self.root)
        candidates, rejects = batch_candidates(batch, ORDERS)
        write_rejects(rejects, f"{self.root}/quarantine/orders", "epoch", epoch_id)
        add_candidates(store, candidates, ORDERS)
        if self.with_daily_counts:
            _recount(store)
        store.commit()


def _recount(store: VersionedStore) -> None:
    """Count again the days on which the open version's orders were before it, or are now."""
    day = F.to_date("order_purchase_timestamp").alias("day")
    changed = store.opened(SILVER_ORDERS).select("order_id")
    before, now = (store.current(SILVER_ORDERS, with_open).select("order_id", "order_status", day) for with_open in (False, True))
    moved = before.unionByName(now).join(changed, "order_id", "left_semi")
    store.write(_DAYS, moved.select("day").distinct())
    days = store.opened(_DAYS)
    counted = (
        now.join(days, now["day"].eqNullSafe(days["day"]), "left_semi")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.count_if(F.col("order_status") == "delivered").alias("orders_delivered"),
        )
    )
    store.write(DAILY_COUNTS, counted, gone=days)


def read_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Orders and delivered orders per purchase day, as of the last micro-batch."""
    return VersionedStore(spark, root).current(DAILY_COUNTS)


def compact_orders(spark: SparkSession, root: str, with_daily_counts: bool = False) -> None:
    """Compact what the upsert keeps; run it while the stream is stopped, once reading slows down."""
    VersionedStore(spark, root).compact([SILVER_ORDERS, DAILY_COUNTS] if with_daily_counts else [SILVER_ORDERS])


def start_orders_upsert(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    with_daily_counts: bool,
    available_now: bool,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the upsert query over the order stream."""
    writer = (
        order_stream(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(OrdersUpsert(root, with_daily_counts))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
