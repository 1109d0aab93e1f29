"""Ranked search against scores computed for every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import ranking

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def every_score(docs, queries, k):
    counted = [(name, Counter(terms_of(text))) for name, text in docs]
    counted = [(name, terms) for name, terms in counted if terms]
    n_documents, n_terms = len(counted), sum(terms.total() for _, terms in counted)
    frequency = Counter(term for _, terms in counted for term in terms)
    result = {}
    for query, text in queries:
        scores = []
        for name, terms in counted:
            m = 25 + 75 * terms.total() * n_documents // n_terms
            weights = ((term, math.floor(1000 * math.log((2 * n_documents + 2) / (2 * frequency[term] + 1)))) for term in terms_of(text) if term in terms)
            score = sum(weight * (1_000_000_000 * terms[term] // (1000 * terms[term] + 8 * m)) for term, weight in weights)
            if score:
                scores.append((-score, name))
        result[query] = [(name, -score) for score, name in sorted(scores)[:k]]
    return {query: found for query, found in result.items() if found}


@pytest.mark.parametrize(("part_terms", "index_terms", "block"), [(1 << 17, 1 << 22, 1000), (60, 300, 3)])
def test_best_documents_equal_brute_force(spark, monkeypatch, part_terms, index_terms, block):
    monkeypatch.setattr(ranking, "PART_TERMS", part_terms)
    monkeypatch.setattr(ranking, "INDEX_TERMS", index_terms)
    monkeypatch.setattr(ranking, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(1)
    draw = lambda n: " ".join(f"w{int(i)}" for i in rng.zipf(1.4, n) % 80)
    docs = [(i, draw(int(rng.integers(1, 60)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)]  # a third of a stratum is one text
    docs += [(400, None), (401, ""), (402, " .,"), (403, "Été W1, w1_W1 İx"), (404, "w3 " * 3000), (405, "w5")]
    queries = [(i, draw(int(rng.integers(1, 12)))) for i in range(12)] + [(90, None), (91, "?"), (92, "unheard"), (93, "W1 w1 été İX"), (94, docs[7][1])]
    expected = every_score(docs, queries, 10)
    documents = spark.createDataFrame([(*row, "own") for row in docs], "doc_id bigint, text string, score string")
    found = {}
    for row in ranking.ranked(documents, spark.createDataFrame(queries, "item_id int, text string")).orderBy("query", "rank").collect():
        found.setdefault(row["query"], []).append((row["id"], row["score"]))
        assert row["rank"] == len(found[row["query"]])
    assert found == expected


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (2, "c")], "doc_id bigint, text string")
    queries = spark.createDataFrame([("x", "a"), ("x", "a"), (None, "b")], "item_id string, text string")
    found = {(row["query"], row["rank"], row["id"]) for row in ranking.ranked(docs, queries).collect()}
    assert found == {("x", 1, None), ("x", 2, 1), (None, 1, 1)}
    assert ranking.ranked(docs.where("false"), queries).count() == ranking.ranked(docs, queries.where("false")).count() == 0
