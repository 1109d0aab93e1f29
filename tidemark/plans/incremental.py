"""Incremental maintenance: merge each delivery batch by key, refresh only what it touched.

Storage model.  All tables live in one :class:`~tidemark.sources.versions.VersionedStore`: a batch adds
the rows it changed and rewrites no file, and its changes show in silver, facts and mart together, once
it is complete.  A merge that failed is repeated from the state before it.

Merge semantics.  A batch's rows are cast and validated exactly like a full
cleaning; rejects go to the quarantine partition of that batch (replaced when the
batch is merged again).  Valid rows compete with the stored rows of their key under
:func:`~tidemark.operators.dedup.latest_per_key`, which is associative and
idempotent, so merging batches one by one -- or merging one batch twice -- gives
the same snapshot as cleaning the whole history at once.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.expressions import year_month_key
from tidemark.operators.dedup import latest_per_key
from tidemark.operators.quality import clean_rows, rejected_rows
from tidemark.plans import marts
from tidemark.plans.silver import classify_table, fix_rows
from tidemark.plans.star import conform, star_schema, fact_order_items, fact_orders, orders_enriched
from tidemark.plans.star import dim_reviews, payments_per_order
from tidemark.sources.layout import MONTH_COLUMN, with_purchase_month
from tidemark.sources.versions import VersionedStore, VersionedTable, newest_version
from tidemark.specs import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS, REVIEWS, TableSpec

# Batch ordering columns kept in a snapshot so stored rows can compete with new ones.
BATCH_ORDER = ("ingestion_date", "batch_id")

_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "timestamp": T.TimestampNTZType()}


def snapshot_schema(spec: TableSpec) -> T.StructType:
    """Stored columns of a silver snapshot: output columns and batch order."""
    fields = []
    for c in spec.output_columns:
        if c in spec.typed:
            kind = _SPARK_TYPES[spec.typed[c]]
        elif c == "is_delivery_date_missing":
            kind = T.BooleanType()
        elif c == "ingestion_timestamp":
            kind = T.TimestampNTZType()
        else:
            kind = T.StringType()
        fields.append(T.StructField(c, kind))
    fields += [T.StructField("ingestion_date", T.DateType()), T.StructField("batch_id", T.StringType())]
    return T.StructType(fields)


def _latest_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return latest_per_key(rows, spec.key, [c for c in spec.output_columns if c not in spec.key])


def silver_table(spec: TableSpec) -> VersionedTable:
    """A silver snapshot; a late batch never undoes newer rows, whichever version holds them."""
    return VersionedTable(f"silver/{spec.name}", snapshot_schema(spec), lambda rows: _latest_rows(rows, spec), spec.key)


def _fact_table(name: str, *sort_by: str) -> VersionedTable:
    """A fact by purchase month; in each month, the newest version that names an order has its rows."""
    schema = T.StructType([*star_schema(name).fields, T.StructField(MONTH_COLUMN, T.IntegerType())])
    return VersionedTable(f"star/{name}", schema, newest_version("order_id", MONTH_COLUMN), sort_by, (MONTH_COLUMN,))


FACT_ORDERS = _fact_table("fact_orders", "order_id")
FACT_ITEMS = _fact_table("fact_order_items", "order_id", "order_item_id")

DAILY_SALES = VersionedTable(
    "marts/mart_sales_daily",
    T.StructType(
        [
            T.StructField("day", T.DateType()),
            T.StructField("total_orders", T.LongType()),
            T.StructField("orders_delivered", T.LongType()),
            T.StructField("total_payments", T.DoubleType()),
            T.StructField("avg_payments", T.DoubleType()),
            T.StructField("avg_review", T.DoubleType()),
            T.StructField("items_per_order", T.DoubleType()),
        ]
    ),
    newest_version("day"),
    ("day",),
)

_ORDER_PLACE = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField(MONTH_COLUMN, T.IntegerType()),
        T.StructField("day", T.DateType()),
    ]
)
#: Orders that a batch concerns; the month and day each had before it, and in rows of their own, the customers they name.
_AFFECTED = VersionedTable("changes/affected_orders", T.StructType(_ORDER_PLACE.fields[:1]), newest_version("order_id"), ("order_id",))
_FORMER = VersionedTable(
    "changes/former_places",
    T.StructType([*_ORDER_PLACE.fields, T.StructField("customer_id", T.StringType())]),
    newest_version("order_id"),
    ("order_id",),
)
_DAYS = VersionedTable("changes/affected_days", T.StructType(_ORDER_PLACE.fields[2:]), newest_version("day"), ("day",))


# ---------------------------------------------------------------- silver


def batch_candidates(batch: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(valid fixed rows with batch order columns, rejected rows) of one batch."""
    classified = classify_table(batch, spec)
    fixed = fix_rows(clean_rows(classified), spec)
    return fixed.select(*spec.output_columns, *BATCH_ORDER), rejected_rows(classified)


def write_rejects(rejects: DataFrame, quarantine_path: str, partition: str, value: object) -> None:
    """Replace one partition of a quarantine, also when nothing was rejected; the others stay."""
    rejects.drop(partition).write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/{partition}={value}")


def read_rejects(spark: SparkSession, quarantine_path: str, spec: TableSpec) -> DataFrame:
    """The quarantine of all batches, with ``batch_id`` as the text it is."""
    assessment = [T.StructField("stage", T.StringType()), T.StructField("reasons", T.ArrayType(T.StringType()))]
    schema = T.StructType([*spec.raw_schema.fields, *assessment])
    return spark.read.schema(schema).parquet(quarantine_path).select(*schema.fieldNames())


def add_candidates(store: VersionedStore, candidates: DataFrame, spec: TableSpec) -> None:
    """Add valid rows to a snapshot's open version, one row per key."""
    store.write(silver_table(spec), _latest_rows(candidates, spec))


def _add_batch(store: VersionedStore, batch: DataFrame, spec: TableSpec, quarantine_path: str) -> None:
    candidates, rejects = batch_candidates(batch, spec)
    for row in batch.select("batch_id").distinct().collect():
        write_rejects(rejects.where(F.col("batch_id") == row.batch_id), quarantine_path, "batch_id", row.batch_id)
    add_candidates(store, candidates, spec)


def merge_into_snapshot(
    spark: SparkSession, batch: DataFrame, spec: TableSpec, root: str, quarantine_path: str
) -> None:
    """Merge one delivery batch into the silver snapshot kept under ``root``.

    The batch's rejects replace that batch's quarantine partition.
    """
    store = VersionedStore(spark, root)
    _add_batch(store, batch, spec, quarantine_path)
    store.commit()


def read_snapshot(spark: SparkSession, root: str, spec: TableSpec) -> DataFrame:
    """The current silver table kept under ``root``, in its output columns."""
    return VersionedStore(spark, root).current(silver_table(spec)).select(*spec.output_columns)


# ---------------------------------------------------------------- star and daily mart


def _facts_for(
    orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Fact rows (orders, items) built from current silver rows."""
    enriched = orders_enriched(orders, customers)
    reviews_dim = conform(dim_reviews(reviews), "dim_reviews")
    return fact_orders(enriched, payments_per_order(payments), reviews_dim), fact_order_items(items, enriched)


def _in_months(days: DataFrame) -> Column:
    """Whether a fact row's month holds one of some days; the months are listed, so other folders aren't read."""
    months = [row[0] for row in days.select(year_month_key(F.col("day"))).distinct().collect()]
    listed = F.col(MONTH_COLUMN).isin([month for month in months if month is not None])
    return listed | F.col(MONTH_COLUMN).isNull() if None in months else listed


def _refresh_daily_sales(store: VersionedStore, days: DataFrame) -> None:
    """Recompute the daily sales of ``days`` from the facts; other days keep their rows."""
    in_months = _in_months(days)

    def affected_rows(fact: VersionedTable) -> DataFrame:
        day = F.to_date("order_purchase_timestamp")
        rows = store.current(fact, with_open=True, where=in_months)
        return rows.join(days, day.eqNullSafe(days["day"]), "left_semi")

    store.write(DAILY_SALES, marts.sales_daily(affected_rows(FACT_ORDERS), affected_rows(FACT_ITEMS)), gone=days)


DAILY_SALES_TABLES = (ORDERS, CUSTOMERS, ORDER_ITEMS, PAYMENTS, REVIEWS)


def apply_batch(spark: SparkSession, root: str, batch_tables: Mapping[str, DataFrame]) -> None:
    """Merge one batch into silver, update the two facts by order, refresh affected days.

    ``batch_tables`` maps a table name (orders, customers, order_items, payments,
    reviews) to that batch's raw rows.  If the merge is stopped, apply the batch again.
    """
    store = VersionedStore(spark, root)
    for spec in DAILY_SALES_TABLES:
        _add_batch(store, batch_tables[spec.name], spec, f"{store.root}/quarantine/{spec.name}")
    changed = {spec.name: store.opened(silver_table(spec)) for spec in DAILY_SALES_TABLES}

    affected = reduce(DataFrame.union, (changed[name].select("order_id") for name in ("orders", "order_items", "payments", "reviews")))
    if store.last:  # an order also counts as a customer's if only a former version names the customer
        buyers = changed["customers"].select("customer_id")
        affected = affected.union(store.history(silver_table(ORDERS)).join(buyers, "customer_id", "left_semi").select("order_id"))
    store.write(_AFFECTED, affected.where(F.col("order_id").isNotNull()).distinct())
    affected = store.opened(_AFFECTED)

    day = F.to_date("order_purchase_timestamp").alias("day")
    no_customer = F.lit(None).cast("string").alias("customer_id")
    former = store.current(FACT_ORDERS, among=affected).select("order_id", MONTH_COLUMN, day, no_customer)
    if store.last:
        named = store.history(silver_table(ORDERS), with_open=True).join(affected, "order_id", "left_semi").select("customer_id")
        former = former.unionByName(named.where("customer_id IS NOT NULL").distinct(), allowMissingColumns=True)
    store.write(_FORMER, former)
    former = store.opened(_FORMER).where("order_id IS NOT NULL")
    named = store.opened(_FORMER).where("customer_id IS NOT NULL").select("customer_id")

    def concerned(spec: TableSpec) -> DataFrame:
        """Current rows that facts of the affected orders are made of; a first batch affects all."""
        among = (named if spec is CUSTOMERS else affected) if store.last else None
        return store.current(silver_table(spec), with_open=True, among=among)

    new_orders, new_items = _facts_for(*map(concerned, DAILY_SALES_TABLES))
    for fact, rows in ((FACT_ORDERS, new_orders), (FACT_ITEMS, new_items)):
        store.write(fact, with_purchase_month(rows), gone=former.select("order_id", MONTH_COLUMN))

    store.write(_DAYS, store.opened(FACT_ORDERS).select(day).unionByName(former.select("day")).distinct())
    _refresh_daily_sales(store, store.opened(_DAYS))
    store.commit()


def read_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """The daily sales mart kept by :func:`apply_batch`."""
    return VersionedStore(spark, root).current(DAILY_SALES)


def compact_daily_sales(spark: SparkSession, root: str) -> None:
    """Compact every table that :func:`apply_batch` keeps; run it between batches, once reading slows down."""
    VersionedStore(spark, root).compact([*map(silver_table, DAILY_SALES_TABLES), FACT_ORDERS, FACT_ITEMS, DAILY_SALES])
