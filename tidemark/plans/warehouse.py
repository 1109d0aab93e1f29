"""Lazy composition of the layers: delivery history -> silver -> star -> marts.

Nothing here triggers a Spark action.  A caller either returns one of these frames
(Catalyst then optimizes the whole chain as one plan, pruning every column and
table the result does not need) or stores layers with :mod:`tidemark.plans.pipeline`
and reads them back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import marts
from tidemark.plans.silver import CleanedTable, clean_table
from tidemark.plans.star import Star, build_star
from tidemark.sources.history import read_history
from tidemark.specs import ALL_TABLES, TABLES_BY_NAME, TableSpec

HistoryReader = Callable[[TableSpec], DataFrame]


class Warehouse:
    """Silver tables and the star derived from one delivery history, built on demand."""

    def __init__(self, history: HistoryReader):
        self._history = history
        self._cleaned: dict[str, CleanedTable] = {}
        self._star: Star | None = None

    @classmethod
    def from_history_files(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse over flat history files ``<root>/raw_<table>.parquet``."""
        return cls(lambda spec: read_history(spark, root, spec))

    def history(self, spec: TableSpec) -> DataFrame:
        return self._history(spec)

    def cleaned(self, spec: TableSpec) -> CleanedTable:
        if spec.name not in self._cleaned:
            self._cleaned[spec.name] = clean_table(self._history(spec), spec)
        return self._cleaned[spec.name]

    def silver(self, name: str) -> DataFrame:
        return self.cleaned(TABLES_BY_NAME[name]).table

    def all_cleaned(self) -> list[CleanedTable]:
        return [self.cleaned(spec) for spec in ALL_TABLES]

    @property
    def star(self) -> Star:
        if self._star is None:
            self._star = build_star(self.silver, unstored=("orders", "customers", "reviews"))
        return self._star


def build_mart(star: Star, name: str) -> DataFrame:
    """One of the six marts over a star, by mart table name."""
    if name == "mart_sales_daily":
        return marts.sales_daily(star.fact_orders, star.fact_order_items)
    if name == "mart_seller_metrics":
        seller_reviews = marts.single_seller_reviews(star.dim_reviews, star.fact_order_items)
        return marts.seller_metrics(star.fact_order_items, seller_reviews, star.dim_delivery)
    if name == "mart_product_metrics":
        product_reviews = marts.single_product_reviews(star.dim_reviews, star.fact_order_items)
        return marts.product_metrics(star.fact_order_items, product_reviews, star.dim_product)
    if name == "mart_customer_metrics":
        return marts.customer_metrics(star.fact_orders, star.fact_order_items)
    if name == "mart_city_metrics":
        return marts.city_metrics(star.fact_orders, star.dim_delivery, star.dim_seller)
    if name == "mart_cohort":
        return marts.cohort(star.fact_orders)
    raise KeyError(name)


# Sort key of every mart table.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "mart_sales_daily": ("day",),
    "mart_seller_metrics": ("seller_id",),
    "mart_product_metrics": ("product_id",),
    "mart_customer_metrics": ("customer_unique_id",),
    "mart_city_metrics": ("city", "state"),
    "mart_cohort": ("month", "months_passed"),
}

MART_NAMES = tuple(MART_KEYS)
