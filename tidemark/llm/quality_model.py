"""Quality classifier: a generalised additive model with pairwise interactions.

The score of a text is a sum of lookup tables, one for each feature and one for each chosen
pair of features, passed through the logistic function.  The tables are learned by cyclic
boosting: in turn, each feature gets a shallow tree fitted to what all tables together still
get wrong, and the tree is added to that feature's table.  Pairs are learned the same way
on what the single features leave unexplained.  Scoring only looks up and adds.
"""

from __future__ import annotations

import math
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.quality_rules import CHARACTER_CLASSES, measure
from tidemark.llm.text import encoded

#: Labelled texts that the model is fitted on, at most about so many.
FIT_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 200
RATE = 0.1
SMOOTHING = 5.0


class Model(NamedTuple):
    """``edges`` cut each feature into bins; ``tables`` hold what each bin, or pair of bins, adds."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]


def features(text: bytes) -> list[float]:
    """What the model sees of a text: its length, repetition, and shares of kinds of characters."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat, _ = measure(text)
    n_lines, size = text.count(b"\n") + 1, max(1, len(text))
    shares = [(len(text) - len(text.translate(None, members))) / size for members in CHARACTER_CLASSES]
    marks = [text.count(mark) / max(1, n_words) for mark in (b"!", b"|", b".")]
    per_word = [word_chars / max(1, n_words), n_symbols / max(1, n_words), n_repeat / max(1, n_words)]
    return [math.log1p(n_words), n_dup_lines / n_lines, math.log1p(n_words / n_lines), *per_word, *shares, *marks]


def feature_column(text: str) -> Column:
    @F.arrow_udf("array<double>")
    def all_features(texts: pa.Array) -> pa.Array:
        return pa.array([features(body or b"") for body in texts.to_pylist()], pa.list_(pa.float64()))

    return all_features(encoded(text))


def fit_on(labelled: DataFrame, text: str, label: str, fit_rows: int = FIT_ROWS, id_column: str = "doc_id") -> Model:
    """Fit on at most about ``fit_rows`` labelled texts, chosen by a hash of the row's id.

    ``label`` is 0 or 1; rows with a null label are left out.  Without any labelled row, or
    with one label only, the model gives every text the same score.
    """
    known = labelled.where(F.col(label).isNotNull())
    part = min(1.0, fit_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 20)) < part * (1 << 20)) if part < 1 else known
    rows = chosen.select(feature_column(text), F.col(label).cast("double")).collect()
    order = sorted((tuple(values), target) for values, target in rows)  # the fit must not depend on row order
    width = len(features(b""))
    return fit(np.array([values for values, _ in order]).reshape(-1, width), np.array([target for _, target in order]))


def fit(values: np.ndarray, target: np.ndarray) -> Model:
    """Learn the tables from one row of features and one label per text."""
    width = values.shape[1]
    share = (target.sum() + 1) / (target.size + 2)
    cut = lambda column, n: np.unique(np.quantile(column, np.arange(1, n) / n)) if column.size else np.empty(0)
    edges = [cut(values[:, i], BINS) for i in range(width)]
    pair_edges = [cut(values[:, i], PAIR_BINS) for i in range(width)]
    bins = [np.searchsorted(edges[i], values[:, i], side="right") for i in range(width)]
    coarse = [np.searchsorted(pair_edges[i], values[:, i], side="right") for i in range(width)]
    score = np.full(target.size, math.log(share / (1 - share)))
    tables = _boost(score, target, [(own,) for own in bins], [(edge.size + 1,) for edge in edges])
    shapes = {pair: tuple(pair_edges[i].size + 1 for i in pair) for pair in combinations(range(width), 2)}
    gains = {pair: _gain(*_slopes(score, target, tuple(coarse[i] for i in pair), shape)) for pair, shape in shapes.items()}
    pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:PAIRS]
    pair_tables = _boost(score, target, [tuple(coarse[i] for i in pair) for pair in pairs], [shapes[pair] for pair in pairs])
    return Model(math.log(share / (1 - share)), edges, tables, pairs, pair_edges, pair_tables)


def _boost(score: np.ndarray, target: np.ndarray, places: list[tuple], shapes: list[tuple]) -> list[np.ndarray]:
    """Add shallow trees to all tables in turn; ``score`` is updated in place."""
    tables = [np.zeros(shape) for shape in shapes]
    for _ in range(ROUNDS):
        for table, place in zip(tables, places, strict=True):
            step = RATE * _tree(*_slopes(score, target, place, table.shape), depth=2)
            table += step
            score += step[place]
    return tables


def _slopes(score: np.ndarray, target: np.ndarray, place: tuple, shape: tuple) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the log loss, summed by bin."""
    expected = 1 / (1 + np.exp(-score))
    flat, size = np.ravel_multi_index(place, shape), math.prod(shape)
    sums = [np.bincount(flat, weights, size).reshape(shape) for weights in (target - expected, expected * (1 - expected))]
    return sums[0], sums[1]


def _gain(slope: np.ndarray, weight: np.ndarray) -> float:
    return float(np.sum(slope**2 / (weight + SMOOTHING)))


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """Values of the best tree of ``depth`` cuts along the axes of a table."""
    best = (slope.sum() ** 2 / (weight.sum() + SMOOTHING), None)
    for axis in range(slope.ndim if depth else 0):
        rest = tuple(i for i in range(slope.ndim) if i != axis)
        left, heavy = np.cumsum(slope.sum(axis=rest))[:-1], np.cumsum(weight.sum(axis=rest))[:-1]
        gains = left**2 / (heavy + SMOOTHING) + (slope.sum() - left) ** 2 / (weight.sum() - heavy + SMOOTHING)
        if gains.size and gains.max() > best[0] + 1e-9:
            best = (gains.max(), (axis, int(gains.argmax()) + 1))
    if best[1] is None:
        return np.full(slope.shape, slope.sum() / (weight.sum() + SMOOTHING))
    axis, cut = best[1]
    halves = zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis), strict=True)
    return np.concatenate([_tree(s, w, depth - 1) for s, w in halves], axis)


def score_all(model: Model, values: np.ndarray) -> np.ndarray:
    """Scores between 0 and 1 for rows of features, by adding the tables' entries."""
    total = np.full(len(values), model.intercept)
    for i, (edges, table) in enumerate(zip(model.edges, model.tables, strict=True)):
        total += table[np.searchsorted(edges, values[:, i], side="right")]
    for pair, table in zip(model.pairs, model.pair_tables, strict=True):
        total += table[tuple(np.searchsorted(model.pair_edges[i], values[:, i], side="right") for i in pair)]
    return 1 / (1 + np.exp(-total))


def quality_score(model: Model, text: str = "text") -> Column:
    """The model's score of each whole text; null is scored like an empty text."""
    parts = tuple(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        values = np.array([features(body or b"") for body in texts.to_pylist()]).reshape(len(texts), -1)
        return pa.array(score_all(Model(*parts), values))

    return score(encoded(text))
