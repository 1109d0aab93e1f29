"""Dashboard reports over the star, and their bounded-memory approximate variants.

Reports are ratios of totals (never means of per-group rates), computed from the
facts so that no average of averages arises.  The approximate variants keep a
sketch of bounded size per group (HyperLogLog for distinct buyers, a quantile summary
for delivery days), so their memory does not grow with the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import month_start, percent

# Binary logarithm of the counters in a distinct-count sketch.  Its relative standard deviation is
# about 0.4%: a 2% bound is five of them, so it holds on every row of a large report.
SKETCH_SIZE = 16
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
EARTH_RADIUS_KM = 6371.0


def approx_distinct(column: str) -> Column:
    """About how many different values a group has; small groups keep small sketches and are counted exactly."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_SIZE)), F.lit(0))


def category_cancellations(fact_items: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Item cancellation rate per product category ('' for products not in the dimension)."""
    per_product = fact_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_items"),
    )
    return (
        per_product.join(product_dim, "product_id", "left")
        .groupBy(F.coalesce(F.col("category"), F.lit("")).alias("category"))
        .agg(
            F.sum("items").cast("bigint").alias("items"),
            F.sum("canceled_items").cast("bigint").alias("canceled_items"),
        )
        .withColumn("cancellation_rate", percent(F.col("canceled_items"), F.col("items")))
    )


def _delivered_days(fact_orders: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    days = delivery_dim.filter(F.col("delivery_days").isNotNull()).select("order_id", "delivery_days")
    return fact_orders.select("order_id", "customer_state").join(days, "order_id", "inner")


def state_delivery(fact_orders: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Mean delivery days per buyer state over orders with a delivery time."""
    return (
        _delivered_days(fact_orders, delivery_dim)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
    )


def monthly_orders(fact_orders: DataFrame) -> DataFrame:
    """Orders per purchase month (first day of the month); null times form one row."""
    return fact_orders.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month")).agg(
        F.count(F.lit(1)).alias("orders")
    )


def city_metrics_approx(fact_orders: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Per buyer (city, state): exact orders, approximate buyers and median delivery days."""
    days = delivery_dim.select("order_id", "delivery_days")
    return (
        fact_orders.join(days, "order_id", "left")
        .groupBy(F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            approx_distinct("customer_unique_id").alias("approx_customers"),
            F.percentile_approx("delivery_days", 0.5, QUANTILE_ACCURACY)
            .cast("int")
            .alias("approx_median_delivery_days"),
        )
    )


def daily_buyers_approx(fact_orders: DataFrame) -> DataFrame:
    """Per purchase day: exact orders and approximate distinct buyers."""
    return fact_orders.groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        approx_distinct("customer_unique_id").alias("approx_buyers"),
    )


def delivery_days_quantiles_approx(fact_orders: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Per buyer state: delivered orders and approximate 50th, 90th, 99th percentile days."""
    quantiles = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _delivered_days(fact_orders, delivery_dim)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), quantiles.alias("q"))
        .select(
            "customer_state",
            "delivered_orders",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def seller_late_delivery(fact_items: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Per seller: delivered items, items delivered after the estimate, rate and mean days late.

    Only items of orders with a delivery time count; an item counts once per row,
    so a seller with two items in a late order has two late items.
    """
    delivery = delivery_dim.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
        F.datediff(F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")).alias(
            "days_after_estimate"
        ),
    )
    late = F.coalesce(F.col("late"), F.lit(False))
    return (
        fact_items.select("order_id", "seller_id")
        .join(delivery, "order_id", "inner")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_items"),
            F.count_if(late).alias("late_items"),
            F.avg(F.when(late, F.col("days_after_estimate"))).alias("avg_days_late"),
        )
        .select(
            "seller_id",
            "delivered_items",
            "late_items",
            percent(F.col("late_items"), F.col("delivered_items")).alias("late_rate"),
            "avg_days_late",
        )
    )


def payment_type_mix(payments: DataFrame, fact_orders: DataFrame) -> DataFrame:
    """Per purchase month and payment type: paid amount, distinct orders, share of the month's amount."""
    months = fact_orders.select("order_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
    per_order = payments.groupBy("order_id", "payment_type").agg(F.sum("payment_value").alias("paid"))
    mix = (
        per_order.join(months, "order_id", "inner")
        .groupBy("month", "payment_type")
        .agg(F.sum("paid").alias("payment_total"), F.count(F.lit(1)).alias("orders"))
    )
    month_total = F.sum("payment_total").over(Window.partitionBy("month"))
    return mix.withColumn("amount_share", percent(F.col("payment_total"), month_total))


def buyer_seller_distance(
    fact_items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """Per item: zip prefixes of buyer and seller, kilometres between them, and the seller's mean.

    A prefix lies at the mean of its geolocation rows; an unknown prefix gives a null distance.
    """
    centroids = geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )

    def placed(people: DataFrame, id_column: str, zip_column: str, side: str) -> DataFrame:
        known = people.select(id_column, F.col(zip_column).alias("zip")).join(centroids, "zip", "left")
        return known.select(id_column, F.col("zip").alias(zip_column), F.struct("lat", "lng").alias(side))

    buyers = placed(customers, "customer_id", "customer_zip_code_prefix", "buyer")
    order_buyers = orders.select("order_id", "customer_id").join(buyers, "customer_id").drop("customer_id")
    seller_places = placed(sellers, "seller_id", "seller_zip_code_prefix", "seller")
    km = F.when(F.col("customer_zip_code_prefix") == F.col("seller_zip_code_prefix"), F.col("buyer.lat") * 0).otherwise(
        _great_circle_km("buyer", "seller")
    )
    items = (
        fact_items.select("order_id", "order_item_id", "seller_id")
        .join(order_buyers, "order_id", "left")
        .join(seller_places, "seller_id", "left")
        .select(
            "order_id", "order_item_id", "seller_id", "customer_zip_code_prefix", "seller_zip_code_prefix",
            F.abs(km).alias("distance_km"),
        )
    )
    means = items.groupBy("seller_id").agg(F.avg("distance_km").alias("seller_avg_distance_km"))
    return items.join(means, "seller_id", "left").select(*items.columns, "seller_avg_distance_km")


def _great_circle_km(a: str, b: str) -> Column:
    """Haversine distance between two (lat, lng) structs in degrees."""
    lat_a, lat_b = F.radians(f"{a}.lat"), F.radians(f"{b}.lat")
    half_lng = F.radians(F.col(f"{a}.lng") - F.col(f"{b}.lng")) / 2
    chord = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(half_lng), 2)
    return F.when(chord.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0)))))
