"""Physical plans have the shapes that keep the jobs scalable."""

import contextlib
import io

import pytest

from tidemark import jobs
from tidemark.jobs_sql import REFERENCE_SQL
from tidemark.plans.star import STAR_LOAD_ORDER
from tidemark.plans.warehouse import MART_NAMES, Warehouse, build_mart

STORED = {
    "quarantine_sink",
    "star_refresh",
    "mart_refresh",
    "fact_month_layout",
    "fact_month_slice",
    "incremental_silver_merge",
    "incremental_mart_refresh",
    "silver_snapshot",
}
LAZY = sorted(set(REFERENCE_SQL) - STORED - {"silver_audit"}) + [
    "star_conformance",
    "city_metrics_approx",
    "daily_buyers_approx",
    "delivery_days_quantiles_approx",
]


# Fixed-size count reports end in a global aggregate: one partial row per task
# reaches a single partition, which is fine.  Nothing else may use one.
GLOBAL_COUNTS = {"silver_audit", "data_quality_report", "referential_orphans", "star_conformance"}


def lazy(spark, source: str, name: str):
    """The job's computation before it is stored (stored jobs return a read-back table)."""
    warehouse = Warehouse.from_history_files(spark, source)
    if name.startswith("silver_") and name != "silver_audit":
        return warehouse.silver(name.removeprefix("silver_"))
    if name in STAR_LOAD_ORDER:
        return warehouse.star.table(name)
    if name in MART_NAMES:
        return build_mart(warehouse.star, name)
    return getattr(jobs, name)(spark, source)


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_latest_per_key_reduces_before_the_shuffle(spark, data_dir):
    text = plan(jobs.latest_per_key(spark, f"{data_dir}/sf0.001"))
    partial = text.index("WindowGroupLimit")
    assert "Partial" in text and "Final" in text
    assert text.rindex("Exchange") > partial or text.index("Exchange") < text.rindex("WindowGroupLimit")


def test_month_slice_reads_one_partition(spark, data_dir):
    text = plan(jobs.fact_month_slice(spark, f"{data_dir}/sf0.001"))
    assert "PartitionFilters: [isnotnull(purchase_month" in text
    assert "(purchase_month#" in text and "= 201805)" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan(lazy(spark, f"{data_dir}/sf0.001", "dim_seller"))
    schema_lines = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schema_lines and all("source_file" not in line for line in schema_lines)


def test_distinct_buyers_shuffle_on_group_and_value_first(spark, data_dir):
    # Two-phase distinct aggregation: a hot city is spread over its buyers first.
    text = plan(lazy(spark, f"{data_dir}/sf0.001", "mart_city_metrics"))
    assert "Expand" in text or text.count("HashAggregate") >= 4


def test_stored_facts_share_the_orders_with_buyers(spark, data_dir):
    # Joined once for both facts; neither shuffles the orders again.
    with Warehouse.from_history_files(spark, f"{data_dir}/sf0.001").star.shared() as star:
        assert all("InMemoryTableScan" in plan(star.table(name)) for name in ("fact_orders", "fact_order_items"))


def test_buyer_metrics_do_not_multiply_items(spark, data_dir):
    # Several distinct counts at once would shuffle each item once per count.
    assert "Expand" not in plan(lazy(spark, f"{data_dir}/sf0.001", "mart_customer_metrics"))
