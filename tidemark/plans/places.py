"""Canonical place names: one spelling for all variants of a city's name."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_places(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every city and state of buyers and sellers, its ``uses``, and the place's most used spelling.

    Cities of one state are the same place if their plain names are equal; equally used spellings
    rank by code point.  Places in different states never merge, and a missing city has no name.
    Only distinct pairs are compared, so a city that holds most buyers is one row.
    """

    def plain_name(name: str) -> str:
        """A name without accents, case, outer spaces and repeated inner spaces."""
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return " ".join(bare.lower().split())

    @F.arrow_udf(T.StringType())
    def plain(names: pa.Array) -> pa.Array:
        return pa.array([None if name is None else plain_name(name) for name in names.to_pylist()], pa.string())

    pairs = [df.select(F.col(f"{kind}_city").alias("city"), F.col(f"{kind}_state").alias("state")) for df, kind in ((customers, "customer"), (sellers, "seller"))]
    used = pairs[0].union(pairs[1]).groupBy("city", "state").agg(F.count(F.lit(1)).alias("uses"))
    place = Window.partitionBy("state", "plain").orderBy(F.desc("uses"), "city")
    return used.withColumn("plain", plain("city")).select("city", "state", F.first("city").over(place).alias("canonical_city"), "uses")
