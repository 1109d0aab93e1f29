"""Licence scans: find licence notices by their rarest words and the distance between these.

Each notice has a fixed wording.  Its two rarest words, counted over all documents, are
looked up in every document; where both stand at the distance that the wording gives them,
the notice may start, and its key phrase is then compared word by word.  Everything happens
inside a document's row, so nothing is shuffled but the word counts.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence's label, the wording of a notice, and the phrase in it that must stand complete."""

    label: str
    wording: str
    key_phrase: str


#: Short phrases that name a licence; the whole phrase must stand.
PHRASES = [
    Notice("mit", "under the mit license", "under the mit license"),
    Notice("apache-2", "apache license version 2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc", "cc by nc"),
]
#: Further notices, by the opening words of the licences' own texts.
NOTICES = [
    Notice("gpl", "licensed under the gnu general public license", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "permission is hereby granted free of charge"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", "use in source and binary forms"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-sa", "cc by sa", "cc by sa"),
]


def words_of(text: str) -> Column:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters; null has none."""
    return F.regexp_extract_all(F.coalesce(F.translate(text, UPPER, LOWER), F.lit("")), F.lit(WORD), F.lit(0))


def rarest_words(docs: DataFrame, notices: list[Notice], text: str = "text") -> dict[str, int]:
    """In how many documents each word of the notices occurs; bounded by the notices' vocabulary."""
    vocabulary = sorted({word for notice in notices for word in notice.wording.split()})
    present = F.array_intersect(words_of(text), F.array(*map(F.lit, vocabulary)))
    counted = docs.select(F.explode(present).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {row["word"]: row["count"] for row in counted}


def scanned(docs: DataFrame, notices: list[Notice], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each notice starts: ``id, n_words`` and ``places``, one entry per notice in order.

    An entry has ``label``, ``starts`` (word numbers from 0, ascending) and ``score``, the
    largest part of the wording that stands in place, 0 without a match.
    """
    counts = rarest_words(docs, notices, text)
    anchors = {notice: _anchors(notice, counts) for notice in notices}
    wanted = sorted({word for places in anchors.values() for _, word in places})
    rows = docs.select(F.col(id_column).alias("id"), words_of(text).alias("words"))
    found = F.filter(F.transform("words", lambda word, place: F.when(word.isin(wanted), place)), lambda place: place.isNotNull())
    rows = rows.withColumn("found", found)
    starts = [_starts(notice, anchors[notice]).alias(f"n{i}") for i, notice in enumerate(notices)]
    rows = rows.select("id", "words", *starts)
    places = [
        F.struct(F.lit(notice.label).alias("label"), F.col(f"n{i}").alias("starts"), _score(notice, F.col(f"n{i}")).alias("score"))
        for i, notice in enumerate(notices)
    ]
    return rows.select("id", F.size("words").cast("bigint").alias("n_words"), F.array(*places).alias("places"))


def _anchors(notice: Notice, counts: dict[str, int]) -> list[tuple[int, str]]:
    """Places and words of the two rarest words of the key phrase."""
    words = notice.wording.split()
    first = notice.wording[: notice.wording.index(notice.key_phrase)].count(" ")
    places = range(first, first + len(notice.key_phrase.split()))
    return [(place, words[place]) for place in sorted(places, key=lambda place: (counts[words[place]], place))[:2]]


def _posting(word: str, place: int) -> Column:
    """Where a wording would start, judged by each occurrence of its word number ``place``."""
    return F.transform(F.filter("found", lambda at: F.get("words", at) == word), lambda at: at - place)


def _starts(notice: Notice, anchors: list[tuple[int, str]]) -> Column:
    words = F.col("words")
    postings = [_posting(word, place) for place, word in anchors]
    first = notice.wording[: notice.wording.index(notice.key_phrase)].count(" ")
    size = len(notice.key_phrase.split())
    stands = lambda start: (start + first >= 0) & (F.array_join(F.slice(words, F.greatest(start + first, F.lit(0)) + 1, F.lit(size)), " ") == notice.key_phrase)
    return F.filter(reduce(F.array_intersect, postings), stands)


def _score(notice: Notice, starts: Column) -> Column:
    wording = notice.wording.split()
    in_place = lambda start: reduce(
        lambda total, column: total + column,
        [F.when((start + i >= 0) & (F.get(F.col("words"), F.greatest(start + i, F.lit(0))) == word), 1.0).otherwise(0.0) for i, word in enumerate(wording)],
    )
    return F.coalesce(F.array_max(F.transform(starts, lambda start: in_place(start) / len(wording))), F.lit(0.0))
