"""Data-quality and integrity reports: parse and rule failures, broken references,
and conformance of the star to the warehouse schema.

Each report is one aggregation pass per table (``count_if`` per check), unpivoted
into one row per check, so every check appears even when nothing fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.quality import fully_parsed, unparsable
from tidemark.plans.silver import CleanedTable
from tidemark.plans.star import STAR_COLUMNS, STAR_LOAD_ORDER, Star

# Star columns the warehouse schema allows to be null.
NULLABLE_STAR_COLUMNS = {
    ("dim_reviews", "review_score"),
    ("fact_orders", "payment_value"),
    ("fact_orders", "review_score"),
    ("dim_delivery", "delivery_days"),
    ("dim_delivery", "order_delivered_customer_date"),
    ("dim_delivery", "order_approved_at"),
    ("dim_delivery", "order_delivered_carrier_date"),
    ("dim_delivery", "order_estimated_delivery_date"),
}
# Star columns stored as 16-bit unsigned integers.
UINT16_STAR_COLUMNS = {("fact_order_items", "order_item_id"), ("dim_delivery", "delivery_days")}


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _unpivot_counts(
    df: DataFrame, labels: Sequence[tuple[str, ...]], counts: Sequence[Sequence[Column]], label_names, count_names
) -> DataFrame:
    """One aggregation pass over ``df``, then one output row per label tuple."""
    aggregates = [c.alias(f"c{i}_{j}") for i, group in enumerate(counts) for j, c in enumerate(group)]
    row = df.agg(*aggregates)
    entries = [
        F.struct(
            *[F.lit(v).alias(n) for v, n in zip(label, label_names)],
            *[F.col(f"c{i}_{j}").cast("bigint").alias(n) for j, n in enumerate(count_names)],
        )
        for i, label in enumerate(labels)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def data_quality_report(cleaned: Sequence[CleanedTable]) -> DataFrame:
    """Rows failing each parse and rule check, per table and column, before deduplication.

    ``unparsable`` is checked on every row; a rule is checked on the rows whose
    typed columns all parsed.
    """
    frames = []
    for table in cleaned:
        spec = table.spec
        labels, counts = [], []
        for column in spec.typed:
            labels.append((spec.name, column, "unparsable"))
            counts.append((F.count(F.lit(1)), F.count_if(unparsable(column))))
        for rule in spec.rules:
            labels.append((spec.name, rule.column, rule.check))
            counts.append(
                (
                    F.count_if(fully_parsed()),
                    F.count_if(fully_parsed() & ~F.coalesce(rule.passes(), F.lit(False))),
                )
            )
        if labels:
            frames.append(
                _unpivot_counts(
                    table.classified,
                    labels,
                    counts,
                    ("table_name", "column_name", "check_name"),
                    ("checked", "failed"),
                )
            )
    return _union_all(frames)


def _missing(name: str, left: DataFrame, left_key: str, right: DataFrame, right_key: str) -> DataFrame:
    """Rows of ``left`` whose key has no match in ``right``; a null key never matches.

    Null keys are counted without a join: in a shuffle join they would all hash to
    one task, and a key that is mostly null would then land in a single partition.
    """
    keys = left.select(F.col(left_key).alias("__key"))
    targets = right.select(F.col(right_key).alias("__target")).filter(F.col("__target").isNotNull())
    null_keys = keys.filter(F.col("__key").isNull())
    unmatched = keys.filter(F.col("__key").isNotNull()).join(targets, F.col("__key") == F.col("__target"), "left_anti")
    return (
        null_keys.unionByName(unmatched)
        .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("check_name"), "row_count")
    )


def referential_orphans(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Counts of broken and missing references between silver tables (null never matches)."""
    return _union_all(
        [
            _missing("items_without_order", items, "order_id", orders, "order_id"),
            _missing("items_without_product", items, "product_id", products, "product_id"),
            _missing("items_without_seller", items, "seller_id", sellers, "seller_id"),
            _missing("orders_without_customer", orders, "customer_id", customers, "customer_id"),
            _missing("payments_without_order", payments, "order_id", orders, "order_id"),
            _missing("reviews_without_order", reviews, "order_id", orders, "order_id"),
            _missing("orders_without_items", orders, "order_id", items, "order_id"),
            _missing("orders_without_payment", orders, "order_id", payments, "order_id"),
            _missing("orders_without_review", orders, "order_id", reviews, "order_id"),
        ]
    )


def star_conformance(star: Star) -> DataFrame:
    """Violations of the warehouse schema per star table, column and rule (zeros included)."""
    frames = []
    for table in STAR_LOAD_ORDER:
        labels, counts = [], []
        for column, _ in STAR_COLUMNS[table]:
            if (table, column) not in NULLABLE_STAR_COLUMNS:
                labels.append((table, column, "not_null"))
                counts.append((F.count_if(F.col(column).isNull()),))
            if (table, column) in UINT16_STAR_COLUMNS:
                labels.append((table, column, "uint16"))
                counts.append((F.count_if(~F.col(column).between(0, 65535)),))
        frames.append(
            _unpivot_counts(
                star.tables()[table],
                labels,
                counts,
                ("table_name", "column_name", "rule_name"),
                ("violations",),
            )
        )
    return _union_all(frames)
