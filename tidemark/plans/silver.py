"""Bronze to silver: type, validate, fix, keep the current row per key.

Every table is cleaned by the same four steps in the same order -- cast, validate,
fix, deduplicate -- driven by its :class:`~tidemark.specs.TableSpec`:

1. :func:`~tidemark.operators.quality.classify` assesses each bronze row once
   (corrupt, invalid or clean);
2. table-specific fixes run on clean rows (place names, default category, the
   missing-delivery flag);
3. :func:`~tidemark.operators.dedup.latest_per_key` keeps the newest row per key,
   so a newer valid row wins and an older valid row beats a newer invalid one;
4. the output columns are projected.

Geolocation is not deduplicated: its points are averaged per zip, city and state.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.dedup import latest_per_key
from tidemark.operators.quality import (
    CAST_STAGE,
    RULE_STAGE,
    STAGE,
    classify,
    clean_rows,
    fill_category,
    normalize_place,
    rejected_rows,
    spec_parsers,
    with_missing_delivery_flag,
)
from tidemark.specs import (
    CUSTOMERS,
    GEOLOCATION,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TableSpec,
)

_FIXES: dict[str, Callable[[DataFrame], DataFrame]] = {
    ORDERS.name: with_missing_delivery_flag,
    CUSTOMERS.name: lambda df: normalize_place(df, "customer_city", "customer_state"),
    SELLERS.name: lambda df: normalize_place(df, "seller_city", "seller_state"),
    PRODUCTS.name: fill_category,
    GEOLOCATION.name: lambda df: normalize_place(df, "geolocation_city", "geolocation_state"),
}


@dataclass(frozen=True)
class CleanedTable:
    """The lazy products of cleaning one table."""

    spec: TableSpec
    source: DataFrame
    classified: DataFrame
    table: DataFrame

    @property
    def rejects(self) -> DataFrame:
        """Quarantine rows: original text and lineage, ``stage`` and ``reasons``."""
        return rejected_rows(self.classified)

    def audit(self) -> DataFrame:
        """One row of counts: read, corrupt, invalid, superseded or merged, kept."""
        return audit_counts(self.spec.name, self.classified, self.table)


def classify_table(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Every bronze row of ``spec``'s table with typed columns, ``stage`` and ``reasons``."""
    return classify(bronze, spec_parsers(spec), spec.rules)


def fix_rows(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Table-specific fixes of valid rows: place names, default category, delivery flag."""
    return _FIXES.get(spec.name, lambda df: df)(valid)


def current_rows(valid: DataFrame, spec: TableSpec) -> DataFrame:
    """Fixed, deduplicated silver rows from valid typed rows (geolocation: averaged)."""
    fixed = fix_rows(valid, spec)
    if spec is GEOLOCATION:
        return (
            fixed.groupBy(*spec.key)
            .agg(
                F.avg("geolocation_lat").alias("geolocation_lat"),
                F.avg("geolocation_lng").alias("geolocation_lng"),
            )
            .select(*spec.output_columns)
        )
    ties = [c for c in spec.output_columns if c not in spec.key]
    return latest_per_key(fixed, spec.key, ties).select(*spec.output_columns)


def clean_table(bronze: DataFrame, spec: TableSpec) -> CleanedTable:
    """Clean a table's whole bronze history into its silver snapshot."""
    classified = classify_table(bronze, spec)
    return CleanedTable(spec, bronze, classified, current_rows(clean_rows(classified), spec))


def audit_counts(name: str, classified: DataFrame, table: DataFrame) -> DataFrame:
    """Row accounting of one cleaned table; read = corrupt + invalid + superseded + kept."""
    assessed = classified.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(STAGE) == CAST_STAGE).alias("rows_corrupt"),
        F.count_if(F.col(STAGE) == RULE_STAGE).alias("rows_invalid"),
        F.lit(0).cast("bigint").alias("rows_kept"),
    )
    kept = table.agg(
        F.lit(0).cast("bigint").alias("rows_read"),
        F.lit(0).cast("bigint").alias("rows_corrupt"),
        F.lit(0).cast("bigint").alias("rows_invalid"),
        F.count(F.lit(1)).alias("rows_kept"),
    )
    totals = assessed.unionByName(kept).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows_read", "rows_corrupt", "rows_invalid", "rows_kept")]
    )
    return totals.select(
        F.lit(name).alias("table_name"),
        "rows_read",
        "rows_corrupt",
        "rows_invalid",
        (F.col("rows_read") - F.col("rows_corrupt") - F.col("rows_invalid") - F.col("rows_kept")).alias(
            "rows_superseded"
        ),
        "rows_kept",
    )
