"""Row-quality operators: typing with quarantine, validation rules and simple fixes.

The central operator is :func:`classify`.  It types the listed text columns and
assesses every row exactly once, in one projection: a row is corrupt (stage ``cast``)
if a listed column is non-null but does not parse, otherwise invalid (stage
``rule``) if a rule fails, otherwise clean.  The clean table, the quarantine and the
audit counts are all filters or aggregates of that single classified frame, so the
source is never re-assessed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.expressions import lower_city, upper_state
from tidemark.functions.parsing import PARSERS, Parser
from tidemark.specs import Rule, TableSpec

STAGE = "stage"
REASONS = "reasons"
CAST_STAGE = "cast"
RULE_STAGE = "rule"
_RAW_PREFIX = "__raw_"


def _raw(name: str) -> str:
    return f"{_RAW_PREFIX}{name}"


def spec_parsers(spec: TableSpec) -> dict[str, Parser]:
    """The standard parser of every typed column of a table."""
    return {column: PARSERS[kind] for column, kind in spec.typed.items()}


def classify(df: DataFrame, parsers: Mapping[str, Parser], rules: Sequence[Rule] = ()) -> DataFrame:
    """Type ``parsers``' columns and add ``stage`` and ``reasons`` to every row.

    Typed values replace the text under the same column names; the original text is
    kept in hidden columns for :func:`rejected_rows`.  ``reasons`` lists
    ``'<column>:unparsable'`` for corrupt rows (rules are then not evaluated) or
    ``'<column>:<check>'`` for every failed rule, in ascending order.
    """
    typed = df.select(
        *[parsers[c](F.col(c)).alias(c) if c in parsers else F.col(c) for c in df.columns],
        *[F.col(c).alias(_raw(c)) for c in df.columns if c in parsers],
    )
    cast_reasons = F.array_compact(
        F.array(
            *[
                F.when(unparsable(c), F.lit(f"{c}:unparsable"))
                for c in sorted(parsers)
            ]
        )
    )
    rule_reasons = F.array_compact(
        F.array(
            *[
                F.when(~F.coalesce(rule.passes(), F.lit(False)), F.lit(rule.reason))
                for rule in sorted(rules, key=lambda r: r.reason)
            ]
        )
    )
    stage = (
        F.when(F.size(cast_reasons) > 0, F.lit(CAST_STAGE))
        .when(F.size(rule_reasons) > 0, F.lit(RULE_STAGE))
        .otherwise(F.lit(None).cast("string"))
    )
    reasons = F.when(F.size(cast_reasons) > 0, cast_reasons).when(F.size(rule_reasons) > 0, rule_reasons)
    assessed = typed.select("*", stage.alias(STAGE), reasons.cast("array<string>").alias(REASONS))
    # Observing the assessed rows records the row audit (read, corrupt, invalid) with
    # every action over them.  It also keeps Catalyst from inlining the typing
    # projection into later filters on ``stage``, so each parser runs once per row.
    return assessed.observe(
        f"assessed_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col(STAGE) == CAST_STAGE).alias("rows_corrupt"),
        F.count_if(F.col(STAGE) == RULE_STAGE).alias("rows_invalid"),
    )


def unparsable(column: str) -> Column:
    """On a classified frame: the column held text that did not parse."""
    return F.col(_raw(column)).isNotNull() & F.col(column).isNull()


def fully_parsed() -> Column:
    """On a classified frame: no typed column of the row failed to parse."""
    return F.coalesce(F.col(STAGE) != F.lit(CAST_STAGE), F.lit(True))


def clean_rows(classified: DataFrame) -> DataFrame:
    """Rows that passed typing and every rule, with typed columns and no bookkeeping."""
    keep = [c for c in classified.columns if not c.startswith(_RAW_PREFIX) and c not in (STAGE, REASONS)]
    return classified.filter(F.col(STAGE).isNull()).select(*keep)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows as delivered (original text), with ``stage`` and ``reasons``."""
    raw_names = {c[len(_RAW_PREFIX):] for c in classified.columns if c.startswith(_RAW_PREFIX)}
    original = [
        F.col(_raw(c)).alias(c) if c in raw_names else F.col(c)
        for c in classified.columns
        if not c.startswith(_RAW_PREFIX) and c not in (STAGE, REASONS)
    ]
    return classified.filter(F.col(STAGE).isNotNull()).select(*original, STAGE, REASONS)


def cast_columns(df: DataFrame, parsers: Mapping[str, Parser]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (typed clean rows, corrupt rows with reasons)."""
    classified = classify(df, parsers)
    return clean_rows(classified), rejected_rows(classified)


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every one of ``columns``; blank text counts as a value."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(c).isNotNull()
    return df.filter(condition)


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every rule; a rule that evaluates to null fails."""
    condition = F.lit(True)
    for rule in rules:
        condition = condition & F.coalesce(rule.passes(), F.lit(False))
    return df.filter(condition)


def normalize_place(df: DataFrame, city: str, state: str) -> DataFrame:
    """Lower-case the city and upper-case the state; nothing is trimmed or folded."""
    return df.withColumns({city: lower_city(city), state: upper_state(state)})


def delivered_after_purchase(df: DataFrame) -> DataFrame:
    """Orders without a delivery time, or delivered at or after their purchase."""
    delivered = F.col("order_delivered_customer_date")
    return df.filter(delivered.isNull() | F.coalesce(delivered >= F.col("order_purchase_timestamp"), F.lit(False)))


def missing_delivery_flag(df: DataFrame) -> Column:
    """``is_delivery_date_missing``: delivered (exact text) and no delivery time, three-valued."""
    return (F.col("order_status") == F.lit("delivered")) & F.col("order_delivered_customer_date").isNull()


def with_missing_delivery_flag(df: DataFrame) -> DataFrame:
    """Adds ``is_delivery_date_missing`` after the five order times; every row stays."""
    flagged = df.withColumn("is_delivery_date_missing", missing_delivery_flag(df))
    columns = [c for c in df.columns]
    at = columns.index("order_estimated_delivery_date") + 1 if "order_estimated_delivery_date" in columns else len(columns)
    return flagged.select(*columns[:at], "is_delivery_date_missing", *columns[at:])


def fill_category(df: DataFrame, column: str = "product_category_name", default: str = "unknown") -> DataFrame:
    """A missing product category becomes ``default``; blank text stays as given."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(default)))
