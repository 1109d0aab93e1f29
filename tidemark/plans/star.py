"""Silver to star schema: six dimensions and two facts at order and item grain.

Payments and review scores belong to the order while price, seller and product
belong to the item, so there are two facts; anything at a finer grain is
aggregated to order grain *before* it is joined, or money would be multiplied.

All joins are equi-joins between order-grain (or finer) tables; none of them is
broadcast by hand, because both sides grow with the order volume.  Adaptive query
execution picks the strategy at run time and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.expressions import calendar_days
from tidemark.sources.store import computed_once, partitioned_by

# Column order and types of every star table, as the warehouse stores them.
STAR_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "dim_customer": (("customer_unique_id", "string"),),
    "dim_product": (("product_id", "string"), ("category", "string")),
    "dim_seller": (("seller_id", "string"), ("seller_city", "string"), ("seller_state", "string")),
    "dim_location": (("city", "string"), ("state", "string")),
    "dim_delivery": (
        ("order_id", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("delivery_days", "int"),
        ("order_delivered_customer_date", "timestamp_ntz"),
        ("order_approved_at", "timestamp_ntz"),
        ("order_delivered_carrier_date", "timestamp_ntz"),
        ("order_estimated_delivery_date", "timestamp_ntz"),
        ("is_delivery_date_missing", "boolean"),
    ),
    "dim_reviews": (("order_id", "string"), ("review_score", "double")),
    "fact_order_items": (
        ("order_id", "string"),
        ("order_item_id", "int"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_status", "string"),
        ("product_id", "string"),
        ("seller_id", "string"),
        ("customer_unique_id", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
        ("price", "double"),
        ("freight_value", "double"),
    ),
    "fact_orders": (
        ("order_id", "string"),
        ("order_purchase_timestamp", "timestamp_ntz"),
        ("order_status", "string"),
        ("customer_unique_id", "string"),
        ("customer_city", "string"),
        ("customer_state", "string"),
        ("payment_value", "double"),
        ("review_score", "double"),
    ),
}

# Sort key of every star table (its identifying columns).
STAR_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_unique_id",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "dim_location": ("city", "state"),
    "dim_delivery": ("order_id",),
    "dim_reviews": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_orders": ("order_id",),
}

# Load order: dimensions first, then the item fact, then the order fact.
STAR_LOAD_ORDER = (
    "dim_customer",
    "dim_product",
    "dim_seller",
    "dim_location",
    "dim_delivery",
    "dim_reviews",
    "fact_order_items",
    "fact_orders",
)

# What both facts take from an enriched order.
ORDER_SIDE = (
    "order_id",
    "order_purchase_timestamp",
    "order_status",
    "customer_unique_id",
    "customer_city",
    "customer_state",
)

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def star_schema(table: str) -> T.StructType:
    """The stored schema of a star table."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in STAR_COLUMNS[table]])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give a star table its stored column order and types."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in STAR_COLUMNS[table]])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Distinct buyer persons of the silver customer table."""
    return customers.select("customer_unique_id").distinct()


def dim_product(products: DataFrame) -> DataFrame:
    """Product id and category (never null: missing categories are already 'unknown')."""
    return products.select("product_id", F.col("product_category_name").alias("category"))


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Seller id and current normalized place."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def dim_location(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Set union of buyer and seller (city, state) pairs; nulls are values."""
    buyers = customers.select(F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
    shops = sellers.select(F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))
    return buyers.unionByName(shops).distinct()


def dim_delivery(orders: DataFrame) -> DataFrame:
    """Delivered orders with their times and delivery time in calendar days."""
    return conform(
        orders.filter(F.col("order_status") == "delivered").withColumn(
            "delivery_days",
            calendar_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")),
        ),
        "dim_delivery",
    )


def dim_reviews(reviews: DataFrame) -> DataFrame:
    """Mean review score per reviewed order."""
    return reviews.groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("review_score"))


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Total paid per order over all its payments (null order ids form one row)."""
    return payments.groupBy("order_id").agg(F.sum("payment_value").alias("payment_value"))


def orders_enriched(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Silver orders with the buyer person and place; orders without a customer row drop."""
    buyers = customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    joined = orders.join(buyers, "customer_id", "inner")
    return joined.select(*orders.columns, "customer_unique_id", "customer_city", "customer_state")


def fact_order_items(items: DataFrame, enriched: DataFrame) -> DataFrame:
    """Item-grain fact: each item with its order's time, status and buyer; orphans drop."""
    return conform(items.join(enriched.select(*ORDER_SIDE), "order_id", "inner"), "fact_order_items")


def fact_orders(enriched: DataFrame, paid: DataFrame, reviews_dim: DataFrame) -> DataFrame:
    """Order-grain fact: enriched orders with total payment and mean score (null if none)."""
    joined = enriched.join(paid, "order_id", "left").join(reviews_dim, "order_id", "left")
    return conform(joined, "fact_orders")


class Star:
    """The eight star tables, each built (or read) on first use.

    ``source(name)`` produces one table.  Building lazily matters for latency:
    PySpark analyzes every transformation eagerly, so constructing all eight plans
    to use one of them would cost driver time for nothing.

    Whoever uses all tables takes them from ``with star.shared() as whole``: there, what
    several of them are built from is computed once.
    """

    def __init__(self, source: Callable[[str], DataFrame], shared: Callable[[], AbstractContextManager[Star]] | None = None):
        self._source = source
        self._tables: dict[str, DataFrame] = {}
        self.shared = shared or (lambda: nullcontext(self))

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._source(name)
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_LOAD_ORDER}

    dim_customer = property(lambda self: self.table("dim_customer"))
    dim_product = property(lambda self: self.table("dim_product"))
    dim_seller = property(lambda self: self.table("dim_seller"))
    dim_location = property(lambda self: self.table("dim_location"))
    dim_delivery = property(lambda self: self.table("dim_delivery"))
    dim_reviews = property(lambda self: self.table("dim_reviews"))
    fact_order_items = property(lambda self: self.table("fact_order_items"))
    fact_orders = property(lambda self: self.table("fact_orders"))


def build_star(silver: Callable[[str], DataFrame], unstored: tuple[str, ...] = ()) -> Star:
    """The star over silver tables; ``silver(name)`` returns one silver table.

    ``unstored`` names silver tables that several star tables read and that are computed at each reading.
    """
    enriched: dict[str, DataFrame] = {}

    def orders_with_buyers() -> DataFrame:
        if "orders" not in enriched:
            enriched["orders"] = orders_enriched(silver("orders"), silver("customers"))
        return enriched["orders"]

    @contextmanager
    def shared() -> Iterator[Star]:
        with computed_once(*(silver(name) for name in unstored)):
            by_order = partitioned_by(orders_with_buyers().select(*ORDER_SIDE), "order_id")
            with computed_once(by_order):
                yield _star_over(silver, lambda: by_order)

    return _star_over(silver, orders_with_buyers, shared)


def _star_over(
    silver: Callable[[str], DataFrame],
    orders_with_buyers: Callable[[], DataFrame],
    shared: Callable[[], AbstractContextManager[Star]] | None = None,
) -> Star:
    def build(name: str) -> DataFrame:
        if name == "dim_customer":
            return conform(dim_customer(silver("customers")), name)
        if name == "dim_product":
            return conform(dim_product(silver("products")), name)
        if name == "dim_seller":
            return conform(dim_seller(silver("sellers")), name)
        if name == "dim_location":
            return conform(dim_location(silver("customers"), silver("sellers")), name)
        if name == "dim_delivery":
            return dim_delivery(silver("orders"))
        if name == "dim_reviews":
            return conform(dim_reviews(silver("reviews")), name)
        if name == "fact_order_items":
            return fact_order_items(silver("order_items"), orders_with_buyers())
        if name == "fact_orders":
            return fact_orders(orders_with_buyers(), payments_per_order(silver("payments")), star.dim_reviews)
        raise KeyError(name)

    star = Star(build, shared)
    return star
