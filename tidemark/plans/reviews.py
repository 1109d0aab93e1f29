"""Words of reviews, with the scores that go with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(text: str) -> Column:
    """Runs of Unicode letters and combining marks, lower-cased; null has none."""
    runs = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"([\p{L}\p{M}]+)"))
    return F.coalesce(runs, F.array().cast("array<string>"))


def review_words(reviews: DataFrame) -> DataFrame:
    """For each word, the number of reviews with it in title or message, and their mean score."""
    words = F.array_distinct(F.concat(words_of("review_comment_title"), words_of("review_comment_message")))
    spoken = reviews.select(F.explode(words).alias("word"), "review_score")
    return spoken.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score"))
