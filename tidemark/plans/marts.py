"""Star to marts: daily sales, sellers, products, buyers, cities and cohorts.

Each mart is one declarative aggregation over the whole star, recomputed in full,
so a rerun never adds partial rows.  Shapes chosen for scale:

* attributes finer than the mart key are aggregated first (items to orders, orders
  to persons), so joins happen between aggregates, not raw facts;
* every aggregate is decomposable (partial aggregation on the map side), so a hot
  seller, city or person is pre-reduced before the shuffle;
* distinct counts use Spark's two-phase distinct aggregation, which shuffles on
  (group, value) first and so spreads a hot group;
* the only windows run over already-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.expressions import month_start, months_crossed, percent

DELIVERED = "delivered"
CANCELED = "canceled"


def _is(status: str):
    return F.col("order_status") == F.lit(status)


def order_baskets(fact_items: DataFrame) -> DataFrame:
    """Per order with items: item rows and distinct non-null sellers."""
    return fact_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_numb"),
        F.count_distinct("seller_id").alias("sellers_per_order"),
    )


def _single_owner_reviews(reviews_dim: DataFrame, fact_items: DataFrame, owner: str) -> DataFrame:
    # Exactly one distinct non-null owner <=> min == max over the non-null values.
    # min/max aggregate partially on the map side, unlike collecting the owners.
    single = (
        fact_items.groupBy("order_id")
        .agg(F.min(owner).alias("lo"), F.max(owner).alias("hi"))
        .filter(F.col("lo") == F.col("hi"))
        .select("order_id")
    )
    return reviews_dim.join(single, "order_id", "left_semi").select("order_id", "review_score")


def single_seller_reviews(reviews_dim: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Scores of reviewed orders whose items all come from one seller."""
    return _single_owner_reviews(reviews_dim, fact_items, "seller_id")


def single_product_reviews(reviews_dim: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Scores of reviewed orders whose items are all one product."""
    return _single_owner_reviews(reviews_dim, fact_items, "product_id")


def sales_daily(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Orders, delivered orders, revenue, score and basket size per purchase day.

    Items carry their order's purchase time, so both facts are aggregated straight
    to the day and combined by a union instead of an order-grain join.
    """
    day = F.to_date("order_purchase_timestamp").alias("day")
    orders = fact_orders.select(
        day,
        F.lit(1).alias("n_orders"),
        _is(DELIVERED).alias("delivered"),
        "payment_value",
        "review_score",
        F.lit(0).alias("n_items"),
    )
    items = fact_items.select(
        day,
        F.lit(0).alias("n_orders"),
        F.lit(None).cast("boolean").alias("delivered"),
        F.lit(None).cast("double").alias("payment_value"),
        F.lit(None).cast("double").alias("review_score"),
        F.lit(1).alias("n_items"),
    )
    delivered_payment = F.when(F.col("delivered"), F.col("payment_value"))
    return (
        orders.unionByName(items)
        .groupBy("day")
        .agg(
            F.sum("n_orders").cast("bigint").alias("total_orders"),
            F.count_if(F.col("delivered")).alias("orders_delivered"),
            F.sum(delivered_payment).alias("total_payments"),
            F.avg(delivered_payment).alias("avg_payments"),
            F.avg("review_score").alias("avg_review"),
            (F.sum("n_items") / F.sum("n_orders")).alias("items_per_order"),
        )
    )


def seller_metrics(fact_items: DataFrame, seller_reviews: DataFrame, delivery_dim: DataFrame) -> DataFrame:
    """Per seller: volume, revenue, attributed score, cancellations and delivery days."""
    scored = fact_items.join(seller_reviews, "order_id", "left").join(
        delivery_dim.select("order_id", "delivery_days"), "order_id", "left"
    )
    delivered_price = F.when(_is(DELIVERED), F.col("price"))
    return scored.groupBy("seller_id").agg(
        F.count("order_item_id").alias("items_ordered"),
        F.count_if(_is(DELIVERED)).alias("items_sold"),
        F.coalesce(F.sum(delivered_price), F.lit(0.0)).alias("total_revenue"),
        F.avg(delivered_price).alias("avg_revenue"),
        F.avg("review_score").alias("avg_review_score"),
        percent(F.count_if(_is(CANCELED)), F.count(F.lit(1))).alias("cancellation_rate"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )


def product_metrics(fact_items: DataFrame, product_reviews: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Per product: item count, cancellation rate, revenue, mean price, score, category."""
    per_product = (
        fact_items.join(product_reviews, "order_id", "left")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            percent(F.count_if(_is(CANCELED)), F.count(F.lit(1))).alias("cancelation_rate"),
            F.coalesce(F.sum(F.when(_is(DELIVERED), F.col("price"))), F.lit(0.0)).alias("total_revenue"),
            F.avg("price").alias("avg_price"),
            F.avg("review_score").alias("avg_review_score"),
        )
    )
    return per_product.join(product_dim, "product_id", "left").select(
        "product_id",
        "total_orders",
        "cancelation_rate",
        "total_revenue",
        "avg_price",
        "avg_review_score",
        F.coalesce(F.col("category"), F.lit("")).alias("category"),
    )


def customer_metrics(fact_orders: DataFrame, fact_items: DataFrame) -> DataFrame:
    """Per buyer person: orders, spend, purchase span, score, items and seller variety."""
    # An order's sellers become one row each; the first of them carries the order and its items.
    baskets = fact_items.groupBy("customer_unique_id", "order_id").agg(
        F.count("order_item_id").alias("n_items"), F.collect_set("seller_id").alias("sellers")
    )
    first = F.coalesce(F.col("at"), F.lit(0)) == 0
    sellers = (
        baskets.select("customer_unique_id", "order_id", "n_items", F.posexplode_outer("sellers").alias("at", "seller_id"))
        .groupBy("customer_unique_id", "seller_id")
        .agg(
            F.sum(F.when(first, F.col("n_items"))).alias("n_items"),
            F.count(F.when(first, F.col("order_id"))).alias("n_baskets"),
            F.count(F.when(F.col("seller_id").isNotNull(), F.col("order_id"))).alias("n_order_sellers"),
        )
    )
    orders = fact_orders.select(
        "customer_unique_id", F.lit(1).alias("n_orders"), "payment_value", "order_purchase_timestamp", "review_score"
    )
    # Both sides are combined by a union, so a person's rows are shuffled once.
    per_person = (
        orders.unionByName(sellers, allowMissingColumns=True)
        .groupBy("customer_unique_id")
        .agg(
            F.count("n_orders").alias("total_orders"),
            F.sum("payment_value").alias("total_spent"),
            F.avg("payment_value").alias("avg_order_value"),
            F.min("order_purchase_timestamp").alias("first_purchase_date"),
            F.max("order_purchase_timestamp").alias("last_purchase_date"),
            F.avg("review_score").alias("avg_review_score"),
            F.sum("n_items").alias("total_items"),
            F.sum("n_baskets").alias("n_baskets"),
            F.count("seller_id").alias("total_sellers"),
            F.sum("n_order_sellers").alias("n_order_sellers"),
        )
        .where("total_orders > 0")
    )
    return per_person.select(
        "customer_unique_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "first_purchase_date",
        "last_purchase_date",
        F.datediff(F.to_date("last_purchase_date"), F.to_date("first_purchase_date")).alias("lifetime_days"),
        "avg_review_score",
        F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
        F.coalesce(F.col("total_items") / F.col("n_baskets"), F.lit(0.0)).alias("items_per_order"),
        "total_sellers",
        F.coalesce(F.col("n_order_sellers") / F.col("n_baskets"), F.lit(0.0)).alias("sellers_per_order"),
    )


def city_metrics(fact_orders: DataFrame, delivery_dim: DataFrame, seller_dim: DataFrame) -> DataFrame:
    """Per buyer (city, state): demand, revenue, buyers, score, delivery speed, lateness, sellers.

    The exact median keeps one counter per distinct ``delivery_days`` value, so its
    buffer is bounded by the value range, not by the number of orders.
    """
    delivery = delivery_dim.select(
        "order_id",
        "delivery_days",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
    )
    delivered_payment = F.when(_is(DELIVERED), F.col("payment_value"))
    per_city = (
        fact_orders.join(delivery, "order_id", "left")
        .groupBy(F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(delivered_payment).alias("total_payments"),
            F.avg(delivered_payment).alias("avg_payments"),
            F.count_distinct("customer_unique_id").alias("total_customers"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.median("delivery_days").alias("median_delivery_days"),
            percent(F.count_if(F.col("late")), F.count(F.lit(1))).alias("late_delivery_rate"),
        )
    )
    sellers = seller_dim.groupBy(
        F.col("seller_city").alias("city"), F.col("seller_state").alias("state")
    ).agg(F.count(F.lit(1)).alias("sellers_in_city"))
    return per_city.join(sellers, ["city", "state"], "left").withColumn(
        "sellers_in_city", F.coalesce(F.col("sellers_in_city"), F.lit(0)).cast("bigint")
    )


def cohort_assignment(fact_orders: DataFrame) -> DataFrame:
    """Every order with its buyer's first purchase, cohort month and months since then.

    The first purchase is a per-person ``min`` joined back, not a window over the
    person, so a very active buyer is pre-aggregated instead of sorted in one task.
    """
    orders = fact_orders.filter(
        F.col("order_purchase_timestamp").isNotNull() & F.col("customer_unique_id").isNotNull()
    ).select("order_id", "customer_unique_id", "order_purchase_timestamp")
    first = orders.groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("first_purchase"))
    return orders.join(first, "customer_unique_id").select(
        "order_id",
        "customer_unique_id",
        "first_purchase",
        month_start(F.col("first_purchase")).alias("month"),
        months_crossed(F.col("first_purchase"), F.col("order_purchase_timestamp")).cast("int").alias("months_passed"),
    )


def cohort(fact_orders: DataFrame) -> DataFrame:
    """Monthly retention per first-purchase month and months passed, sorted."""
    active = (
        cohort_assignment(fact_orders)
        .groupBy("month", "months_passed")
        .agg(F.count_distinct("customer_unique_id").alias("active_users"))
    )
    # The window runs over aggregated rows: one per (month, offset).
    size = F.max(F.when(F.col("months_passed") == 0, F.col("active_users"))).over(Window.partitionBy("month"))
    return (
        active.withColumn("cohort_size", size)
        .withColumn("retention_rate", percent(F.col("active_users"), F.col("cohort_size")))
        .orderBy("month", "months_passed")
    )
