"""Products bought together: how often two products share an order, against chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of one basket that one group of the join holds; larger baskets are dealt out in blocks.
BLOCK_PRODUCTS = 500


def bought_together(items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Every pair of products that share a basket, once, in ascending order of their ids.

    A basket is the set of products of one order.  ``lift`` relates the baskets with both
    products to what chance would give if products were bought independently.  A basket's
    pairs grow with the square of its size, so a very large one is cut into blocks and each two
    blocks meet in a group of their own: no task has to pair a whole basket.
    """
    baskets = items.select("order_id", "product_id").distinct()
    products = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    whole = Window.partitionBy("order_id")
    blocks = F.ceil(F.count(F.lit(1)).over(whole) / block_products).cast("int")
    dealt = baskets.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    left = dealt.select("order_id", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"), F.col("product_id").alias("a"))
    right = dealt.select("order_id", F.explode(F.sequence(F.lit(0), "own")).alias("low"), F.col("own").alias("high"), F.col("product_id").alias("b"))
    met = left.join(right, ["order_id", "low", "high"]).where("low < high OR a < b")
    pairs = met.groupBy(F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(products.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    n_baskets = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * n_baskets / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
