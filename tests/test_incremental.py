"""Incremental maintenance equals full recomputation after every batch, is idempotent, and rewrites no file."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F


from tidemark.plans.incremental import (
    DAILY_SALES_TABLES, apply_batch, compact_daily_sales, merge_into_snapshot, read_daily_sales, read_rejects, read_snapshot, silver_table,
)
from tidemark.plans.warehouse import Warehouse, build_mart
from tidemark.sources.history import read_history
from tidemark.sources.store import new_run_folder
from tidemark.sources.versions import VersionedStore
from tidemark.specs import ORDERS
from tidemark.streaming.orders import OrdersUpsert, compact_orders, read_daily_counts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def _close(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-9 * max(1.0, abs(u), abs(v))
            else:
                assert u == v


def _files(root):
    return {path: path.stat().st_mtime_ns for path in Path(root.removeprefix("file:")).rglob("*.parquet")}


class Stopped(Exception):
    pass


def _stop_write(monkeypatch, number):
    """Let a store's write number ``number`` fail, after it has stored its rows."""
    write, left = VersionedStore.write, iter(range(1, number))

    def failing(*args, **kwargs):
        write(*args, **kwargs)
        if next(left, None) is None:
            raise Stopped

    monkeypatch.setattr(VersionedStore, "write", failing)


def test_daily_sales_after_every_batch(spark, data_dir, monkeypatch):
    source = f"{data_dir}/sf0.001"
    histories = {spec.name: read_history(spark, source, spec) for spec in DAILY_SALES_TABLES}
    batches = sorted(
        {r.batch_id for h in histories.values() for r in h.select("batch_id").distinct().collect()}
    )
    root = new_run_folder(spark, "incremental-test")
    for number, batch_id in enumerate(batches):
        batch = {n: h.filter(F.col("batch_id") == batch_id) for n, h in histories.items()}
        before = _files(root)
        if number in (1, 2):  # stopped after the order fact, or after the mart, and applied again
            shown = _rows(read_daily_sales(spark, root))
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                _stop_write(patch, {1: 8, 2: 11}[number])
                apply_batch(spark, root, batch)
            assert _rows(read_daily_sales(spark, root)) == shown
        apply_batch(spark, root, batch)
        after = _files(root)
        assert before.items() <= after.items()
        so_far = Warehouse(lambda spec, b=batch_id: read_history(spark, source, spec).filter(F.col("batch_id") <= b))
        expected = _rows(build_mart(so_far.star, "mart_sales_daily"))
        _close(_rows(read_daily_sales(spark, root)), expected)
        if number == 3:
            compact_daily_sales(spark, root)
            _close(_rows(read_daily_sales(spark, root)), expected)


def test_merging_a_batch_twice_changes_nothing(spark, data_dir):
    history = read_history(spark, f"{data_dir}/odd", ORDERS)
    batches = sorted(r.batch_id for r in history.select("batch_id").distinct().collect())
    root = new_run_folder(spark, "merge-twice")
    quarantine = f"{root}/quarantine/orders"
    for batch_id in batches[:2]:
        merge_into_snapshot(spark, history.filter(F.col("batch_id") == batch_id), ORDERS, root, quarantine)
    once = _rows(read_snapshot(spark, root, ORDERS))
    rejects_once = read_rejects(spark, quarantine, ORDERS).count()
    assert {row.batch_id for row in read_rejects(spark, quarantine, ORDERS).collect()} <= set(batches[:2])
    for again in (batches[1], batches[0]):  # also out of order
        merge_into_snapshot(spark, history.filter(F.col("batch_id") == again), ORDERS, root, quarantine)
    assert _rows(read_snapshot(spark, root, ORDERS)) == once
    assert read_rejects(spark, quarantine, ORDERS).count() == rejects_once


def _order(spark, order_id, status, bought, batch_id):
    """One made-up raw order, as a delivery holds it."""
    lineage = ("timestamp_ntz'2018-10-20 02:00:00' ingestion_timestamp", "date'2018-10-20' ingestion_date", f"'{batch_id}' batch_id", "'orders_dataset' source_file")
    order = [order_id, "c", status, bought, None, None, None, None]
    return spark.createDataFrame([order], ORDERS.text_schema).selectExpr("*", *lineage)


def test_rows_that_a_change_does_not_concern_are_not_shuffled(spark):
    root = new_run_folder(spark, "concerned-orders")
    for batch_id, status, order_ids in (("1", "created", "abc"), ("2", "shipped", "b")):
        for order_id in order_ids:
            merge_into_snapshot(spark, _order(spark, order_id, status, "2018-01-02 03:04:05", batch_id), ORDERS, root, f"{root}/quarantine")
    store, table = VersionedStore(spark, root), silver_table(ORDERS)
    store.write(table, store.current(table).where("order_id < 'c'"))
    found = store.current(table, among=store.opened(table).select("order_id"))
    assert sorted((row["order_id"], row["order_status"]) for row in found.collect()) == [("a", "created"), ("b", "shipped")]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Window") < plan.index("BroadcastHashJoin")  # the join comes first, below the window


def test_order_that_changes_its_day_leaves_the_old_one_after_a_failure(spark, monkeypatch):
    root = new_run_folder(spark, "moved-order")
    upsert = OrdersUpsert(root, with_daily_counts=True)
    upsert(_order(spark, "o", "created", "2018-01-02 03:04:05", "1"), 0)
    moved = _order(spark, "o", "delivered", "2018-02-03 03:04:05", "2")
    for number in (1, 2, 3):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            _stop_write(patch, number)
            upsert(moved, 1)
        assert [(str(day), *counts) for day, *counts in read_daily_counts(spark, root).collect()] == [("2018-01-02", 1, 0)]
    for _ in range(2):  # a complete micro-batch may be replayed too
        upsert(moved, 1)
        assert [(str(day), *counts) for day, *counts in read_daily_counts(spark, root).collect()] == [("2018-02-03", 1, 1)]
    compact_orders(spark, root, with_daily_counts=True)
    assert read_daily_counts(spark, root).count() == read_snapshot(spark, root, ORDERS).count() == 1
    assert VersionedStore(spark, root).first == 4
