"""Approximate reports stay within their stated bounds of the exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from tidemark import jobs
from tidemark.plans.reports import approx_distinct
from tidemark.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return Warehouse.from_history_files(spark, f"{data_dir}/sf0.01").star


def _within_rank(values, value, q):
    n = len(values)
    target, slack = math.ceil(q * n), math.ceil(0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


def test_daily_buyers(spark, data_dir, star):
    exact = {}
    for r in star.fact_orders.collect():
        day = r.order_purchase_timestamp.date() if r.order_purchase_timestamp else None
        exact.setdefault(day, [0, set()])
        exact[day][0] += 1
        if r.customer_unique_id is not None:
            exact[day][1].add(r.customer_unique_id)
    got = jobs.daily_buyers_approx(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(exact)
    for r in got:
        orders, buyers = exact[r.day]
        assert r.orders == orders
        assert abs(r.approx_buyers - len(buyers)) <= max(1, 0.02 * len(buyers))


def test_delivery_quantiles(spark, data_dir, star):
    days = {r.order_id: r.delivery_days for r in star.dim_delivery.collect() if r.delivery_days is not None}
    by_state = {}
    for r in star.fact_orders.collect():
        if r.order_id in days:
            by_state.setdefault(r.customer_state, []).append(days[r.order_id])
    got = jobs.delivery_days_quantiles_approx(spark, f"{data_dir}/sf0.01").collect()
    assert {r.customer_state for r in got} == set(by_state)
    for r in got:
        values = by_state[r.customer_state]
        assert r.delivered_orders == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values, v, q)


def test_city_metrics_approx(spark, data_dir, star):
    days = {r.order_id: r.delivery_days for r in star.dim_delivery.collect()}
    exact = {}
    for r in star.fact_orders.collect():
        e = exact.setdefault((r.customer_city, r.customer_state), [0, set(), []])
        e[0] += 1
        if r.customer_unique_id is not None:
            e[1].add(r.customer_unique_id)
        if days.get(r.order_id) is not None:
            e[2].append(days[r.order_id])
    got = jobs.city_metrics_approx(spark, f"{data_dir}/sf0.01").collect()
    assert len(got) == len(exact)
    for r in got:
        orders, buyers, values = exact[(r.city, r.state)]
        assert r.total_orders == orders
        assert abs(r.approx_customers - len(buyers)) <= max(1, 0.02 * len(buyers))
        if values:
            assert _within_rank(values, r.approx_median_delivery_days, 0.5)
        else:
            assert r.approx_median_delivery_days is None


def test_distinct_estimates_of_many_large_groups(spark):
    ids = spark.range(300 * 30_000).select((F.col("id") % 300).alias("city"), F.sha1(F.col("id").cast("string")).alias("buyer"))
    found = ids.union(ids).groupBy("city").agg(approx_distinct("buyer").alias("n")).collect()
    assert len(found) == 300 and all(abs(row["n"] - 30_000) <= 600 for row in found)
    nobody = spark.createDataFrame([(1, None)], "city int, buyer string").groupBy("city").agg(approx_distinct("buyer").alias("n"))
    assert nobody.first()["n"] == 0
