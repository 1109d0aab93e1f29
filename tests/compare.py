"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

RAW_TABLES = (
    "raw_orders",
    "raw_customers",
    "raw_order_items",
    "raw_payments",
    "raw_reviews",
    "raw_products",
    "raw_sellers",
    "raw_geolocation",
)


def duck_with_views(source_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with every history file as a view of its name."""
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return value
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(value)
    return value


def _rows(columns, records):
    return [tuple(_norm(v) for v in row) for row in records]


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def same_rows(spark_df, duck_rel, rel_tol: float = 1e-9) -> list[str]:
    """Differences between the two results; an empty list when they agree as multisets."""
    problems = []
    s_cols = spark_df.columns
    d_cols = [c for c in duck_rel.columns]
    if s_cols != d_cols:
        problems.append(f"columns differ: spark={s_cols} duck={d_cols}")
        return problems
    left = sorted(_rows(s_cols, spark_rows(spark_df)), key=_sort_key)
    right = sorted(_rows(d_cols, duck_rel.fetchall()), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row counts differ: spark={len(left)} duck={len(right)}")
    for a, b in zip(left, right):
        for name, x, y in zip(s_cols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel_tol, abs_tol=1e-9):
                    problems.append(f"{name}: {x} != {y} in {a}")
            elif isinstance(x, int) and isinstance(y, float):
                if not math.isclose(float(x), y, rel_tol=rel_tol):
                    problems.append(f"{name}: {x} != {y} in {a}")
            elif x != y:
                problems.append(f"{name}: {x!r} != {y!r} in {a}")
        if len(problems) > 5:
            break
    return problems
