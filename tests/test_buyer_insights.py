"""Baskets, places, review words and delivery risk against plain re-computation of made-up rows."""

import datetime as dt
import uuid
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.plans.baskets import bought_together
from tidemark.plans.late_risk import FEATURES, late_delivery_risk, purchase_features
from tidemark.plans.places import canonical_places
from tidemark.plans.reviews import review_words

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


@pytest.mark.parametrize("block_products", [500, 3])
def test_pairs_of_all_baskets(spark, block_products):
    rng = np.random.default_rng(1)
    items = [(f"o{i}", f"p{int(p)}") for i in range(60) for p in rng.integers(0, 15, rng.integers(1, 6))]
    items += [("large", f"p{i}") for i in range(40)]
    baskets = {}
    for order, product in items:
        baskets.setdefault(order, set()).add(product)
    single = Counter(product for basket in baskets.values() for product in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = {(row[0], row[1]): tuple(row)[2:] for row in bought_together(spark.createDataFrame(items, "order_id string, product_id string"), block_products).collect()}
    assert set(found) == set(pairs)
    for (a, b), (together, n_a, n_b, lift) in found.items():
        assert (together, n_a, n_b) == (pairs[a, b], single[a], single[b])
        assert lift == pytest.approx(together * len(baskets) / (n_a * n_b))


def test_spellings_of_a_place_share_a_name(spark):
    buyers = [("são paulo", "SP")] * 3 + [("sao  paulo", "SP"), (" sao paulo ", "SP"), ("sao paulo", "RJ"), ("sao paulo", None), (None, "SP"), ("b", "SP"), ("B́", "SP")]
    customers = spark.createDataFrame(buyers, "customer_city string, customer_state string")
    sellers = spark.createDataFrame([("sao  paulo", "SP"), (None, "SP")], "seller_city string, seller_state string")
    found = {(row["city"], row["state"]): (row["canonical_city"], row["uses"]) for row in canonical_places(customers, sellers).collect()}
    assert found == {
        ("são paulo", "SP"): ("são paulo", 3), ("sao  paulo", "SP"): ("são paulo", 2), (" sao paulo ", "SP"): ("são paulo", 1),
        ("sao paulo", "RJ"): ("sao paulo", 1), ("sao paulo", None): ("sao paulo", 1), (None, "SP"): (None, 2),
        ("b", "SP"): ("B́", 1), ("B́", "SP"): ("B́", 1),
    }


def test_words_of_reviews(spark):
    rows = [("Só", "só SO, so!", 5), (None, "So\r\n2x bom\U0001f600bom", 0), (None, None, 3), ("", "123 ..", 1)]
    found = review_words(spark.createDataFrame(rows, "review_comment_title string, review_comment_message string, review_score int"))
    assert {row["word"]: (row["reviews"], row["avg_score"]) for row in found.collect()} == {"só": (1, 5.0), "so": (2, 2.5), "x": (1, 0.0), "bom": (1, 0.0)}


def test_risk_follows_the_promise_and_nothing_later(spark):
    rng = np.random.default_rng(2)
    start = dt.datetime(2018, 1, 1)
    orders, deliveries = [], []
    for i in range(1200):
        bought = start + dt.timedelta(hours=int(rng.integers(0, 8000)))
        promised, taken = int(rng.integers(5, 40)), int(rng.integers(5, 20))
        orders.append((f"o{i}", bought, bought + dt.timedelta(days=promised) if i else None))
        deliveries.append((f"o{i}", bought + dt.timedelta(days=taken), orders[-1][2]))
    orders = spark.createDataFrame(orders, "order_id string, order_purchase_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    deliveries = spark.createDataFrame(deliveries, "order_id string, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    items = spark.createDataFrame([("o1", "s", "A", 5.0, 1.0), ("o1", None, "A", 5.0, 1.0)], "order_id string, seller_id string, customer_state string, price double, freight_value double")
    features = purchase_features(orders, items, spark.createDataFrame([("s", "B")], "seller_id string, seller_state string"))
    assert features.where(" OR ".join(f"{name} IS NULL" for name in FEATURES)).count() == 0
    since = start + dt.timedelta(days=200)
    risk = {row[0]: row[1] for row in late_delivery_risk(features, deliveries, since).collect()}
    late = {row["order_id"]: row["order_delivered_customer_date"] > row["order_estimated_delivery_date"] for row in deliveries.collect() if row["order_estimated_delivery_date"]}
    scored = [(risk[name], late[name]) for name in risk if name in late]
    pairs = [(a > b) + (a == b) / 2 for a, was in scored if was for b, other in scored if not other]
    assert np.mean(pairs) > 0.8 and all(0 <= chance <= 1 for chance in risk.values())
    changed = deliveries.withColumn("order_delivered_customer_date", F.expr("order_delivered_customer_date + INTERVAL 90 DAYS"))
    new = features.where(F.col("purchased") >= F.lit(since).cast("timestamp_ntz")).select("order_id")
    altered = deliveries.join(new, "order_id", "left_anti").union(changed.join(new, "order_id", "left_semi"))
    assert {row[0]: pytest.approx(row[1]) for row in late_delivery_risk(features, altered, since).collect()} == risk
    assert {row[1] for row in late_delivery_risk(features, deliveries.where("false"), since).collect()} == {0.5}
