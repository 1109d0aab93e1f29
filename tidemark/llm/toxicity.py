"""Toxicity: a chain of linear classifiers, one for each category.

Every classifier sees which words a text holds and the probabilities of the categories
before it, so what one category reveals helps to judge the next.  While a later classifier
is trained, those probabilities come from models that did not see the text at hand (out of
fold), as they will when new texts are scored.

Words are known by their checksums, so no unknown word shares a weight with a known one.
Spark reads and splits the texts; the models are fitted on a bounded sample of them.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import encoded, folded_words

#: Labelled texts that the chain is fitted on, at most about so many.
FIT_ROWS = 10_000
#: Texts of the sample that a word must occur in to get a weight.
MIN_TEXTS = 5
#: Lengths at which longer words are cut as well, so that inflected forms share a weight.
STEM_BYTES = (6, 7)
FOLDS = 3
STEPS = 150
#: How much evidence, in texts, a word must show before its weight leaves zero.
PENALTY = 1.0
#: Only words whose share of marked texts is so many standard deviations off the average get a weight.
DEVIATIONS = 4.0


class Chain(NamedTuple):
    """``words`` are sorted checksums; ``weights`` holds, for each category, the weights of all
    words, then of the earlier categories' probabilities, then the constant."""

    words: np.ndarray
    weights: list[np.ndarray]


class Texts(NamedTuple):
    """Which known words occur in which of ``n`` texts, as pairs of places."""

    n: int
    text: np.ndarray
    word: np.ndarray


def distinct_words(text: bytes | None) -> np.ndarray:
    """Checksums of the lower-cased words of a whole text and of their stems; null has none."""
    words = set(folded_words(text or b""))
    stems = {word[:size] + b"-" for size in STEM_BYTES for word in words if len(word) > size}
    return np.unique(np.fromiter(map(zlib.crc32, words | stems), np.uint32))


def known_words(texts: list[np.ndarray], words: np.ndarray) -> Texts:
    found = np.concatenate([np.empty(0, np.uint32), *texts])
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    place = np.searchsorted(words, found)
    known = np.append(words, 0)[place] == found if words.size else np.zeros(found.size, bool)
    known &= place < words.size
    return Texts(len(texts), owner[known], place[known])


def fit_chain(labelled: DataFrame, categories: list[str], text: str = "text", fit_rows: int = FIT_ROWS, id_column: str = "doc_id") -> Chain:
    """One model per category, in order, from a 0/1 column for each.

    At most about ``fit_rows`` texts are used, chosen by a hash of the row's id, so that a text
    with many copies counts by its share; copies fall into one fold.  Rows without all labels
    are left out.  Without any such row every probability is one half.
    """
    known = labelled.na.drop(subset=categories)
    part = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < part * (1 << 20)) if part < 1 else known
    fold = F.pmod(F.xxhash64(text), F.lit(1 << 20)) % FOLDS

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([distinct_words(body).tobytes() for body in texts.to_pylist()], pa.binary())

    found = chosen.select(packed(encoded(text)), fold, *(F.col(c).cast("double") for c in categories))
    rows = sorted(tuple(row) for row in found.collect())  # the fit must not depend on row order
    labels = np.array([row[2:] for row in rows], float).reshape(len(rows), len(categories))
    return fit([np.frombuffer(row[0], np.uint32) for row in rows], np.array([row[1] for row in rows], int), labels)


def fit(texts: list[np.ndarray], fold: np.ndarray, labels: np.ndarray) -> Chain:
    """Learn the chain from each text's words, its fold, and one label per category."""
    words, count = np.unique(np.concatenate([np.empty(0, np.uint32), *texts]), return_counts=True)
    words = words[count >= MIN_TEXTS]
    found, earlier, weights = known_words(texts, words), np.empty((len(texts), 0)), []
    for target in labels.T:
        weights.append(_fit_linear(found, earlier, words.size, target, np.ones(len(texts), bool)))
        if len(weights) == labels.shape[1]:
            break
        unseen = np.zeros(len(texts))
        for left_out in range(FOLDS):
            model = _fit_linear(found, earlier, words.size, target, fold != left_out)
            unseen = np.where(fold == left_out, _probability(model, found, earlier), unseen)
        earlier = np.column_stack([earlier, unseen])
    return Chain(words, weights)


def _probability(weights: np.ndarray, found: Texts, earlier: np.ndarray) -> np.ndarray:
    n_words = weights.size - earlier.shape[1] - 1
    total = np.bincount(found.text, weights[found.word], found.n) + earlier @ weights[n_words:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _fit_linear(found: Texts, earlier: np.ndarray, n_words: int, target: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Logistic regression with a penalty on absolute weights, by accelerated gradient steps.

    Each weight has a step of its own, short enough for the texts it occurs in that all
    weights can move at once.
    """
    share = target[used].mean() if used.any() else 0.5
    count, marked = (np.bincount(found.word, (used * values)[found.text], n_words) for values in (np.ones(found.n), target))
    telling = np.abs(marked - count * share) > DEVIATIONS * np.sqrt(count * share * (1 - share))
    kept = telling[found.word] & used[found.text]
    text, word = found.text[kept], found.word[kept]

    def sums(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(word, values[text], n_words), values @ earlier, [values.sum()]])

    size = np.bincount(text, minlength=found.n) + earlier.sum(axis=1) + 1
    step = 4 / np.maximum(sums(used * size), 1)
    penalty = np.append(np.full(step.size - 1, PENALTY), 0)
    weights = ahead = np.zeros(step.size)
    for turn in range(STEPS):
        moved = ahead + step * sums(used * (target - _probability(ahead, Texts(found.n, text, word), earlier)))
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        ahead, weights = moved + turn / (turn + 3) * (moved - weights), moved
    return weights


def category_probabilities(chain: Chain, text: str = "text") -> Column:
    """The probability of each category, in order, for every whole text; null counts as empty."""
    words, weights = chain

    @F.arrow_udf("array<double>")
    def probabilities(texts: pa.Array) -> pa.Array:
        found = known_words([distinct_words(body) for body in texts.to_pylist()], words)
        earlier = np.empty((found.n, 0))
        for model in weights:
            earlier = np.column_stack([earlier, _probability(model, found, earlier)])
        return pa.array(list(earlier), pa.list_(pa.float64()))

    return probabilities(encoded(text))
