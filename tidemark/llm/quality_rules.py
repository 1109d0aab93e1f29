"""Quality rules: repetition and length limits, then divergence from language references.

A text first has to pass two plain rules: enough words, and not mostly repeated passages.
Then its histogram of character classes and its histogram of common words are compared with
those of its language by Jensen-Shannon distance (0 equal, 1 disjoint).  Shouting and symbol
noise sit far from running prose in the first; tables and word lists are off in both.

The references are measured over all documents of each language that have enough words.
Short texts diverge more by chance, so how far a text may be off, both distances taken
together, follows from the spread among all documents of its language and length.  Texts
that change between languages are compared with mixtures of the references.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import encoded, folded_words, plain_words

#: The most common words of some languages; those of any other are learned from its documents.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or his from at which",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne se ce il",
}
SYMBOLS = b"#*$%&|<>"
LEARNED_WORDS = 30
#: The common words of all these languages, in one order for all texts.
WORDS = sorted({word.encode() for words in COMMON_WORDS.values() for word in words.split()})
#: Classes of bytes: white space, lower-case vowels, other lower-case letters, capitals, digits,
#: sentence marks, column separators and other ASCII.  Bytes of non-ASCII characters fall in none.
CHARACTER_CLASSES = (
    b" \n\r\v\f",
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"|\t",
    b"!#$%&*+/<=>@[\\]^_`{}~",
)
#: Shares of a second language that texts are compared with.
SECOND_SHARES = np.arange(1, 7) / 8
BASE = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean"


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules; distances are between 0 and 1.

    ``fence`` is how many interquartile ranges above the upper quartile of its language and
    length a text's distance may lie.  Where fewer than ``min_spread`` different distances are
    known, those of shorter texts count; the two fixed distances hold everywhere.
    """

    min_words: int = 50
    max_repeated_share: float = 0.5
    window_words: int = 3
    max_character_distance: float = 0.3
    min_characters: int = 200
    max_word_distance: float = 0.35
    min_words_for_histogram: int = 100
    fence: float = 1.5
    min_spread: int = 30


LIMITS = Limits()


def measure(text: bytes, limits: Limits = LIMITS) -> tuple[int, int, int, int, int, bool]:
    """Plain counts of one text, in the order of ``BASE``.

    Words are what stands between ASCII white space.  A line repeats if it has a word and
    equals an earlier line; a word is repeated if it lies in a window of words that occurs
    twice or more.
    """
    words = plain_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = _repeated_words(words, limits.window_words)
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(words) < limits.min_words or repeated > limits.max_repeated_share * len(words),
    )


def _repeated_words(words: list[bytes], size: int) -> int:
    windows = list(zip(*(words[i:] for i in range(size)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            total += start + size - max(start, covered)
            covered = start + size
    return total


def _histograms(text: bytes, vocabulary: list[bytes]) -> list[int]:
    """Bytes by character class, then the counts of all common words and of other words."""
    classes = [len(text) - len(text.translate(None, members)) for members in CHARACTER_CLASSES]
    words = Counter(folded_words(text))
    common = [words[word] for word in vocabulary]
    return [*classes, len(text) - sum(classes), *common, words.total() - sum(common)]


def _shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both histograms as shares; an empty one stays zero."""
    parts = np.split(np.asarray(counts, float), [len(CHARACTER_CLASSES) + 1])
    return parts[0] / max(1, parts[0].sum()), parts[1] / max(1, parts[1].sum())


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the shares ``p`` from each row of ``q``."""
    entropy = lambda x: -np.sum(x * np.log2(np.where(x > 0, x, 1)), axis=-1)
    return np.sqrt(np.maximum(0, entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2))


class References(NamedTuple):
    """For each language, its common words, its two histograms alone and mixed with others, as
    rows of shares, and the largest distance by length class, shortest first."""

    words: dict[str, list[bytes]]
    shares: dict[str, tuple[np.ndarray, np.ndarray]]
    largest: dict[str, dict[int, float]]


def _mixtures(counts: dict[str, np.ndarray]) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    alone = {name: _shares(values) for name, values in counts.items()}
    mixed = lambda own, i: [own[i], *((1 - part) * own[i] + part * other[i] for other in alone.values() if other is not own for part in SECOND_SHARES)]
    return {name: (np.array(mixed(own, 0)), np.array(mixed(own, 1))) for name, own in alone.items()}


def _length_class(n_words: int) -> int:
    """Texts of one class differ in length by less than a factor of two."""
    return n_words.bit_length()


def _nearest(text: bytes, vocabulary: list[bytes], shares: tuple[np.ndarray, np.ndarray]) -> tuple[float, float]:
    """Both distances of a text from the nearest of its language's references."""
    characters, words = _shares(_histograms(text, vocabulary))
    by_characters, by_words = distance(characters, shares[0]), distance(words, shares[1])
    best = int(np.argmin(np.hypot(by_characters, by_words)))
    return float(by_characters[best]), float(by_words[best])


def _learned_words(known: DataFrame) -> dict[str, list[bytes]]:
    """The most common words of each language that has no list, over all its documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for name, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts.update((name, word) for word in folded_words(body.as_py() or b""))
            if counts:
                names, words = zip(*counts, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(words, pa.binary()), pa.array(counts.values())], ["language", "word", "n"])

    counted = known.where(~F.col("language").isin(*COMMON_WORDS)).mapInArrow(count, "language string, word binary, n bigint")
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    common = counted.groupBy("language", "word").agg(F.sum("n").alias("n")).withColumn("rank", rank).where(F.col("rank") <= LEARNED_WORDS)
    found: dict[str, list[bytes]] = {}
    for row in common.orderBy("language", "rank").collect():
        found.setdefault(row["language"], []).append(bytes(row["word"]))
    return found


def fit_references(docs: DataFrame, text: str = "text", language: str = "lang", limits: Limits = LIMITS) -> References:
    """Histograms of each language over all its documents with enough words, and the spread around them.

    What reaches the driver is a few numbers and words for each language.  A language without
    such documents, or without a name, gets no reference.
    """
    known = docs.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), encoded(text).alias("body"))
    vocabularies = dict.fromkeys(COMMON_WORDS, WORDS) | _learned_words(known)

    @F.arrow_udf("array<bigint>")
    def counts(texts: pa.Array, languages: pa.Array) -> pa.Array:
        bodies = ((body or b"", name) for body, name in zip(texts.to_pylist(), languages.to_pylist(), strict=True))
        return pa.array([_histograms(body, vocabularies.get(name, [])) if len(plain_words(body)) >= limits.min_words else None for body, name in bodies], pa.list_(pa.int64()))

    sums: dict[str, dict[int, int]] = {}
    for row in known.select("language", F.posexplode(counts("body", "language"))).groupBy("language", "pos").agg(F.sum("col").alias("n")).collect():
        sums.setdefault(row["language"], {})[row["pos"]] = row["n"]
    measured = {name: np.array([by_place[i] for i in range(len(by_place))], float) for name, by_place in sorted(sums.items())}
    # Only languages whose lists are compared word by word can be mixed.
    shares = _mixtures({name: values for name, values in measured.items() if name in COMMON_WORDS})
    for name in measured.keys() - shares.keys():
        shares |= _mixtures({name: measured[name]})
    return References(vocabularies, shares, _largest_distances(known, vocabularies, shares, limits) if shares else {})


def _largest_distances(
    known: DataFrame, vocabularies: dict[str, list[bytes]], shares: dict[str, tuple[np.ndarray, np.ndarray]], limits: Limits
) -> dict[str, dict[int, float]]:
    """The upper fence of the distances of each language and length class; copies of a text count once."""

    @F.arrow_udf("struct<length:int,distance:double>")
    def placed(texts: pa.Array, languages: pa.Array) -> pa.Array:
        rows = []
        for body, name in zip(texts.to_pylist(), languages.to_pylist(), strict=True):
            n_words, *_, failed = measure(body or b"", limits)
            known_text = not failed and name in shares
            rows.append({"length": _length_class(n_words), "distance": math.hypot(*_nearest(body, vocabularies[name], shares[name]))} if known_text else None)
        return pa.array(rows, pa.struct([("length", pa.int32()), ("distance", pa.float64())]))

    each = known.select("language", placed("body", "language").alias("placed")).select("language", "placed.*").distinct()
    quartiles = F.percentile_approx("distance", [0.25, 0.75]).alias("quartiles")
    spreads = each.groupBy("language", "length").agg(F.count("distance").alias("n"), quartiles).collect()
    largest: dict[str, dict[int, float]] = {}
    # Texts without a length are left out here: a filter in the query would measure every text twice.
    for row in sorted((row for row in spreads if row["length"] and row["n"] >= limits.min_spread), key=lambda row: row["length"]):
        low, high = row["quartiles"]
        largest.setdefault(row["language"], {})[row["length"]] = high + limits.fence * (high - low)
    return largest


def judged(references: References, text: str = "text", language: str = "lang", limits: Limits = LIMITS) -> Column:
    """A struct column with the plain counts, both distances, and whether the text is ``kept``.

    The distances are null, and never reject, if the text's language has no reference or the
    text fails the plain rules anyway.  Null counts as an empty text, which does.
    """
    vocabularies, shares, largest = references

    def judge(body: bytes | None, name: str | None) -> tuple:
        body = body or b""
        base = measure(body, limits)
        if base[-1] or name not in shares:
            return (*base, None, None, not base[-1])
        characters, words = _nearest(body, vocabularies[name], shares[name])
        known = [most for length, most in largest.get(name, {}).items() if length <= _length_class(base[0])]
        near = (
            math.hypot(characters, words) <= (known[-1] if known else math.inf)
            and (characters <= limits.max_character_distance or len(body) < limits.min_characters)
            and (words <= limits.max_word_distance or base[0] < limits.min_words_for_histogram)
        )
        return (*base, characters, words, near)

    fields = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
    labels = [part.split()[0] for part in BASE.split(", ")] + ["character_distance", "word_distance", "kept"]

    @F.arrow_udf(f"struct<{BASE.replace(' ', ':').replace(',:', ',')},character_distance:double,word_distance:double,kept:boolean>")
    def judge_all(texts: pa.Array, languages: pa.Array) -> pa.Array:
        columns = zip(*map(judge, texts.to_pylist(), languages.to_pylist()), strict=True)
        return pa.StructArray.from_arrays([pa.array(values, kind) for values, kind in zip(columns, fields, strict=True)], labels)

    return judge_all(encoded(text), F.col(language))


def keep_sound_documents(docs: DataFrame, text: str = "text", language: str = "lang", limits: Limits = LIMITS) -> DataFrame:
    """The documents that pass all rules, with every column they came with."""
    return docs.where(judged(fit_references(docs, text, language, limits), text, language, limits)["kept"])
