"""Connected components of a link table, by alternating star contraction.

Every round hooks each node's neighbours onto its smallest neighbour, first looking at
larger neighbours, then at smaller ones, until each component is a star around its
smallest node.  The number of rounds grows with the logarithm of the component size.
A hub with very many links never becomes one group: its minimum is aggregated before
the shuffle, and the join that follows can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of the same orderable type, one row per undirected link.
    Self-links and rows with a null end are ignored; repeated links are harmless.
    Returns ``node, root`` with one row per node that has a link to another node; an
    empty input gives an empty result.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    stars = stored(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(),
        "links",
    )
    state = None
    while state != (state := _state(stars)):
        stars = stored(_hook_smaller(_hook_larger(stars)), "links")
    return stars


def _state(stars: DataFrame) -> tuple:
    """Number of links and an order-free digest of them; equal states mean equal link sets."""
    digest = F.xxhash64("node", "root")
    return tuple(stars.agg(F.count("*"), F.bit_xor(digest), F.sum(F.shiftright(digest, 24))).first())


def _hook_larger(stars: DataFrame) -> DataFrame:
    """Link every neighbour that is larger than a node to that node's smallest neighbour (or itself)."""
    both = stars.union(stars.select("root", "node")).toDF("centre", "near")
    least = both.groupBy("centre").agg(F.min("near").alias("least"))
    return (
        both.where("near > centre")
        .join(least, "centre")
        .select(F.col("near").alias("node"), F.least("centre", "least").alias("root"))
        .distinct()
    )


def _hook_smaller(stars: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("root").alias("least"))
    moved = stars.join(least, "node").where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()
