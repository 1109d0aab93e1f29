"""Risk of late delivery, learned from past orders and known at the moment of purchase."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days to the promised date at which the effect of one more day may change.
PROMISE_KNOTS = (0, 10, 14, 18, 22, 26, 32, 40)
FEATURES = [*(f"promised_{knot}" for knot in PROMISE_KNOTS), "no_promise", "n_items", "n_sellers", "freight", "price", "other_state"]


def purchase_features(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of each order when it is placed: ``order_id, purchased`` and the ``FEATURES``.

    Status, later times, payments and reviews are not looked at.
    """
    shipped = items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    content = shipped.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_items"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.log1p(F.sum("freight_value")).alias("freight"),
        F.log1p(F.sum("price")).alias("price"),
        F.max((F.col("seller_state") != F.col("customer_state")).cast("double")).alias("other_state"),
    )
    seconds = F.timestamp_diff("SECOND", F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    promised = F.least(F.greatest(seconds / 86400, F.lit(0.0)), F.lit(60.0))
    beyond = [F.coalesce(F.greatest(promised - knot, F.lit(0.0)), F.lit(0.0)).alias(f"promised_{knot}") for knot in PROMISE_KNOTS]
    known = orders.select("order_id", F.col("order_purchase_timestamp").alias("purchased"), *beyond, promised.isNull().cast("double").alias("no_promise"))
    filled = [F.coalesce(name, F.lit(0.0)).alias(name) for name in ("n_items", "n_sellers", "freight", "price", "other_state")]
    return known.join(content, "order_id", "left").select(*known.columns, *filled)


def outcomes(deliveries: DataFrame) -> DataFrame:
    """``order_id`` and ``late`` (1 or 0) of each delivered order with a delivery time and a promised date."""
    late: Column = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return deliveries.select("order_id", late.cast("double").alias("late")).where("late IS NOT NULL")


def late_delivery_risk(features: DataFrame, deliveries: DataFrame, since: dt.datetime) -> DataFrame:
    """``order_id`` and ``late_probability`` of every order purchased at or after ``since``.

    A logistic regression learns from all orders purchased before, which have an outcome.
    Where those were all late, all on time or none, their share (or one half) is the estimate.
    """
    start = F.lit(since).cast("timestamp_ntz")
    past = features.where(F.col("purchased") < start).join(outcomes(deliveries), "order_id")
    new = features.where(F.col("purchased") >= start)
    share = past.agg(F.avg("late")).first()[0]
    if share in (None, 0.0, 1.0):
        return new.select("order_id", F.lit(0.5 if share is None else share).alias("late_probability"))
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(labelCol="late", regParam=1e-3).fit(assemble.transform(past))
    scored = model.transform(assemble.transform(new))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))
