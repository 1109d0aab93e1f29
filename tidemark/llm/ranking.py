"""Ranked lexical search with an index that is stratified by document length.

How much an occurrence of a term adds to a document's score depends on the document only
through its normaliser, which follows from its length.  So documents with the same normaliser
form a stratum.  Within one, a term's postings are ordered by frequency, and documents with the
same frequency get the same impact, which is computed once.  The impacts at the head of the
postings bound what a query can reach in a stratum: strata are visited from the highest bound
down, until the next one can't change the query's best documents.

Documents are shuffled by stratum; large strata are dealt out in parts.  Queries are stored in
the shared folder and read by the tasks in blocks, so neither passes through the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.llm.storage import stored, stored_batches
from tidemark.llm.text import encoded, folded_words
from tidemark.sources.store import new_run_folder

#: Percentage of the normaliser that follows document length.
LENGTH_SHARE = 75
#: Terms in one part of a stratum, and in the parts that a task indexes at once.
PART_TERMS, INDEX_TERMS = 1 << 17, 1 << 21
#: Terms that a task counts before it hands their counts on, and queries that it answers at once.
COUNTED_TERMS, BLOCK_QUERIES = 200_000, 1_000


def collection_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Document frequencies and lengths: ``term, length, documents``, either ``term`` or ``length`` set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths: Counter = Counter()
        terms: Counter = Counter()
        for batch in batches:
            for body in batch.column(0):
                words = folded_words(body.as_py() or b"")
                lengths[len(words)] += 1
                terms.update(set(words))
                if len(terms) >= COUNTED_TERMS:
                    yield rows(terms, Counter())
                    terms = Counter()
        yield rows(terms, lengths)

    def rows(terms: Counter, lengths: Counter) -> pa.RecordBatch:
        names = pa.array([*terms, *[None] * len(lengths)], pa.binary())
        sizes = pa.array([*[None] * len(terms), *lengths], pa.int64())
        return pa.RecordBatch.from_arrays([names, sizes, pa.array([*terms.values(), *lengths.values()], pa.int64())], ["term", "length", "documents"])

    return docs.select(encoded(text)).mapInArrow(count, "term binary, length bigint, documents bigint")


@F.arrow_udf(T.LongType())
def _n_terms(texts: pa.Array) -> pa.Array:
    return pa.array([len(folded_words(body or b"")) for body in texts.to_pylist()], pa.int64())


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _terms(texts: pa.Array) -> pa.Array:
    return pa.array([folded_words(body or b"") for body in texts.to_pylist()], pa.list_(pa.binary()))


class Postings:
    """The postings of one part of a stratum, whose documents all have normaliser ``m``."""

    def __init__(self, m: int, ids: list, texts: list[list[bytes]]) -> None:
        self.ids = ids
        self.numbers: dict[bytes, int] = {}
        terms = np.array([self.numbers.setdefault(word, len(self.numbers)) for words in texts for word in words], np.int64)
        place = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        pairs, frequency = np.unique(terms * len(texts) + place, return_counts=True)
        term, document = np.divmod(pairs, len(texts))
        order = np.lexsort((document, -frequency, term))
        self.document, frequency = document[order], frequency[order]
        self.starts = np.searchsorted(term, np.arange(len(self.numbers) + 1))
        distinct, which = np.unique(frequency, return_inverse=True)
        self.impact = (1_000_000_000 * distinct // (1000 * distinct + 8 * m))[which]

    def lookup(self, queries: Queries) -> tuple[np.ndarray, np.ndarray]:
        """This part's number of each term (-1 if absent), and a bound of each query's scores here."""
        numbers = np.array([self.numbers.get(term, -1) for term in queries.terms], np.int64)
        heads = np.where(numbers >= 0, self.impact[self.starts[np.maximum(numbers, 0)]], 0)
        return numbers, np.add.reduceat(heads[queries.term] * queries.weight, queries.starts[:-1])

    def scores(self, numbers: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Every document's score for one query, given by its terms' numbers and weights."""
        numbers, weights = numbers[numbers >= 0], weights[numbers >= 0]
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        rows = np.repeat(self.starts[numbers] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(len(self.ids), np.int64)
        np.add.at(total, self.document[rows], self.impact[rows] * np.repeat(weights, sizes))
        return total


class Queries(NamedTuple):
    """A block of queries: their names, all terms, and each query's terms by number, with weights."""

    names: list
    terms: list[bytes]
    term: np.ndarray
    weight: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Queries:
        lists = batch.column(1).to_pylist()
        number: dict[bytes, int] = {}
        term = np.array([number.setdefault(entry["term"], len(number)) for entries in lists for entry in entries], np.int64)
        weight = np.array([entry["weight"] for entries in lists for entry in entries], np.int64)
        return cls(batch.column(0).to_pylist(), list(number), term, weight, np.cumsum([0, *map(len, lists)]))


def best_documents(parts: list[Postings], queries: Queries, k: int) -> Iterator[tuple[object, object, int]]:
    """Each query's ``k`` best documents among some parts, as query, document id and score."""
    found = [part.lookup(queries) for part in parts]
    bounds = np.array([bound for _, bound in found])
    for query, name in enumerate(queries.names):
        own = slice(queries.starts[query], queries.starts[query + 1])
        best: list[tuple] = []
        for number in np.argsort(-bounds[:, query], kind="stable"):
            least = -best[-1][0] if len(best) == k else 1
            if bounds[number, query] < least:
                break
            part = parts[number]
            scores = part.scores(found[number][0][queries.term[own]], queries.weight[own])
            high = np.flatnonzero(scores >= least)
            high = high[np.argsort(-scores[high], kind="stable")[:k]]  # documents stand in the order of their ids
            best += [(-int(scores[i]), part.ids[i] is not None, part.ids[i]) for i in high]
            best = sorted(best, key=lambda entry: entry[: 2 + entry[1]])[:k]
        yield from ((name, document, -score) for score, _, document in best)


def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Postings]]:
    """Index documents, sorted by stratum and part, and hand on a bounded number of parts at a time."""
    parts: list[Postings] = []
    ids: list = []
    texts: list[list[bytes]] = []
    here, n_part, n_index = (0, 0), 0, 0
    for batch in batches:
        for m, part, name, body in zip(*(column.to_pylist() for column in batch.columns[:3]), batch.column(3), strict=True):
            if texts and ((m, part) != here or n_part >= 2 * PART_TERMS):
                parts.append(Postings(here[0], ids, texts))
                ids, texts, n_part = [], [], 0
                if n_index >= INDEX_TERMS:
                    yield parts
                    parts, n_index = [], 0
            here = (m, part)
            ids.append(name)
            texts.append(folded_words(body.as_py()))
            n_part += len(texts[-1])
            n_index += len(texts[-1])
    if texts:
        yield [*parts, Postings(here[0], ids, texts)]


def ranked(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """Each query's ``k`` documents with the highest scores above 0: ``query, rank, id, score``.

    Equal scores rank by ascending id.  Terms are lower-cased runs of ASCII letters, digits and
    non-ASCII characters; null and empty texts have none, and neither find nor are found.  Rows
    that repeat a document id rank each for themselves; queries that share an id count as one
    with all their different texts.  Without documents or queries the result is empty.
    """
    asked = queries.select(F.col(query_id).alias("query"), F.col(query_text).alias("text")).distinct()
    asked = stored(asked.select("query", F.explode(_terms(encoded("text"))).alias("term")).groupBy("query", "term").count(), "query-terms")
    terms = asked.select("term", F.lit(True).alias("asked")).distinct()
    wanted = collection_counts(docs, text).join(terms, "term", "left").where("asked OR term IS NULL")
    counts = stored(wanted.groupBy("term", "length").agg(F.sum("documents").alias("documents")), "term-counts")
    lengths = counts.where("length > 0")
    n_documents, n_terms = lengths.agg(F.sum("documents"), F.sum(F.col("length") * F.col("documents"))).first()
    found = T.StructType([T.StructField("query", asked.schema["query"].dataType), T.StructField("id", docs.schema[id_column].dataType), T.StructField("score", T.LongType())])
    if not n_documents:
        return docs.sparkSession.createDataFrame([], found).select("query", F.lit(0).alias("rank"), "id", "score")

    weight = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2 * F.col("documents") + 1))) * F.col("count")
    weighed = asked.join(counts.where("term IS NOT NULL"), "term").groupBy("query").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
    folder = new_run_folder(docs.sparkSession, "queries")
    weighed.write.parquet(folder)

    columns = to_arrow_schema(found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in indexed(batches):
            for block in stored_batches(folder, BLOCK_QUERIES):
                rows = best_documents(parts, Queries.of(block), k)
                yield pa.RecordBatch.from_pylist([dict(zip(columns.names, row, strict=True)) for row in rows], columns)

    hits = _by_stratum(docs, lengths, n_documents, n_terms, id_column, text).mapInArrow(search, found)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")


def _by_stratum(docs: DataFrame, lengths: DataFrame, n_documents: int, n_terms: int, id_column: str, text: str) -> DataFrame:
    """The documents with terms as ``m, part, id, text``, each part of a stratum together and sorted by id."""
    normaliser: Column = 100 - LENGTH_SHARE + F.expr(f"({LENGTH_SHARE} * length * {n_documents}) div {n_terms}")
    sizes = lengths.groupBy(normaliser.alias("m")).agg(F.sum(F.col("length") * F.col("documents")).alias("terms"))
    large = stored(sizes.where(F.col("terms") > PART_TERMS).select("m", F.ceil(F.col("terms") / PART_TERMS).alias("parts")), "strata")
    body = docs.select(F.col(id_column).alias("id"), encoded(text).alias("text")).withColumn("length", _n_terms("text"))
    dealt = body.where("length > 0").withColumn("m", normaliser).join(large, "m", "left")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    return dealt.select("m", part.alias("part"), "id", "text").repartition("m", "part").sortWithinPartitions("m", "part", "id")
