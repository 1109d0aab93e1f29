"""Benchmark decontamination: find test passages in training texts and cut them out.

Every window of ten consecutive words of a test item (or the whole item, if shorter) is
searched in an index of each shard of training text.  Only words of the test set can be part
of a match, so a shard's index holds just the passages made of such words; all words of all
texts are looked at to find them.  Overlapping matches merge into spans.

Test items are stored in files of bounded size in the shared folder.  A task holds the windows of
one file at a time, so a test set of any size can be searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.fm_index import PhraseIndex
from tidemark.llm.storage import stored_files, worker_memory
from tidemark.llm.text import FOLD_TO_ALPHANUMERIC, encoded, folded_words
from tidemark.sources.store import new_run_folder

WINDOW_WORDS = 10
#: Characters of test items in one file.
FILE_CHARACTERS = 20_000_000
#: Words of training text in one index.
SHARD_WORDS = 1_000_000
MATCHES = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<string>>"


def windows_of(items: list[tuple[str, bytes]], window_words: int) -> tuple[dict[bytes, int], list[str], list[tuple]]:
    """The distinct windows of some test items, as plain values that any worker can load.

    Returns a number for each word, the sorted item ids, and for each window length the
    windows (rows of word numbers) with the items that each belongs to.
    """
    vocabulary: dict[bytes, int] = {}
    names = sorted({name for name, _ in items})
    number = {name: i for i, name in enumerate(names)}
    owners: dict[tuple[int, ...], set[int]] = {}
    for name, text in items:
        words = [vocabulary.setdefault(word, len(vocabulary) + 1) for word in folded_words(text)]
        size = min(window_words, len(words))
        for start in range(len(words) - size + 1 if size else 0):
            owners.setdefault(tuple(words[start : start + size]), set()).add(number[name])
    by_size: dict[int, list[tuple[int, ...]]] = {}
    for window in owners:
        by_size.setdefault(len(window), []).append(window)
    return vocabulary, names, [(np.array(found), [sorted(owners[w]) for w in found]) for _, found in sorted(by_size.items())]


def find_windows(words: np.ndarray, windows: list[tuple], n_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[list[int]]]]:
    """Search the windows in word numbers, where 0 is any word that no test item has.

    Yields for each window length: the length, number and start of every match, and the
    windows' owners.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], words != 0, [0]])))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    long_enough = sizes >= (windows[0][0].shape[1] if windows else words.size + 1)
    starts, sizes = starts[long_enough], sizes[long_enough] + 1  # with the 0 that ends each passage
    if not starts.size:
        return
    places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    index = PhraseIndex(words[places], n_words + 1)
    for phrases, owners in windows:
        number, position = index.search(phrases)
        yield phrases.shape[1], number, places[position], owners


def store_items(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> str:
    """Store the test items in files of bounded size, and return their folder.

    An item without text has no windows; items with the same id count as one; a null id
    counts as an empty one.
    """
    total = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    items = benchmark.where(F.col(text).isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), encoded(text).alias("text"))
    folder = new_run_folder(benchmark.sparkSession, "test-items")
    items.repartition(total // FILE_CHARACTERS + 1).write.parquet(folder)
    return folder


def stored_windows(folder: str, file: str, window_words: int) -> tuple[dict[bytes, int], list[str], list[tuple]]:
    """The windows of one file; a worker keeps those it used last."""
    kept, wanted = worker_memory("windows"), (folder, file, window_words)
    if kept.get("source") != wanted:
        with FileSystem.from_uri(folder)[0].open_input_file(file) as source:
            items = parquet.read_table(source)
        kept["windows"] = windows_of(list(zip(items["item"].to_pylist(), items["text"].to_pylist(), strict=True)), window_words)
        kept["source"] = wanted
    return kept["windows"]


def matches(folder: str, text: str = "text") -> Column:
    """A struct column: the text's word count, merged spans of matched words, and matched item ids.

    ``folder`` holds the stored test items.  A span runs from its first word up to, not
    including, its end word; ids are sorted.  Null and empty texts have no words and no matches.
    """

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        return pa.array(search(texts, folder), _MATCH_TYPE)

    return find(encoded(text))


def search(texts: pa.Array, folder: str, window_words: int = WINDOW_WORDS) -> list[dict]:
    """The matches of each text, searched shard by shard."""
    files = stored_files(folder)
    rows: list[dict] = []
    shard: list[list[bytes]] = []
    n_words = 0
    for body in texts:
        shard.append(folded_words(body.as_py() or b""))
        n_words += len(shard[-1])
        if n_words >= SHARD_WORDS:
            rows += match_shard(shard, (stored_windows(folder, file, window_words) for file in files))
            shard, n_words = [], 0
    return rows + match_shard(shard, (stored_windows(folder, file, window_words) for file in files))


_MATCH_TYPE = pa.struct(
    [("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))]
)


def match_shard(shard: list[list[bytes]], blocks: Iterable[tuple]) -> list[dict]:
    """Search all blocks of windows in one shard, given as the words of each text."""
    if not shard:
        return []
    sizes = np.array([len(words) for words in shard])
    firsts = np.concatenate([[0], np.cumsum(sizes + 1)])  # a 0 ends every text
    covered = np.zeros(firsts[-1] + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in shard]
    for vocabulary, names, windows in blocks:
        numbers = np.zeros(firsts[-1], dtype=np.int64)
        for first, words in zip(firsts, shard, strict=False):
            numbers[first : first + len(words)] = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
        for size, window, start, owners in find_windows(numbers, windows, len(vocabulary)):
            np.add.at(covered, start, 1)
            np.add.at(covered, start + size, -1)
            text = np.searchsorted(firsts, start, side="right") - 1
            for owner, place in np.unique(np.stack([window, text]), axis=1).T:
                items[place].update(names[i] for i in owners[owner])
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]])))
    spans: list[list[dict]] = [[] for _ in shard]
    for start, end, text in zip(edges[::2], edges[1::2], np.searchsorted(firsts, edges[::2], side="right") - 1, strict=True):
        spans[text].append({"start": start - firsts[text], "end": end - firsts[text]})
    return [{"n_words": n, "spans": s, "items": sorted(i)} for n, s, i in zip(sizes, spans, items, strict=True)]


def without_spans(text: bytes, spans: list[dict]) -> bytes:
    """The text without the words of ``spans`` and what stands between them."""
    places = [match.span() for match in re.finditer(rb"[^ ]+", text.translate(FOLD_TO_ALPHANUMERIC))]
    kept, done = [], 0
    for span in spans:
        kept.append(text[done : places[span["start"]][0]])
        done = places[span["end"] - 1][1]
    return b"".join([*kept, text[done:]])


def cut_test_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", size: str | None = "n_chars") -> DataFrame:
    """The documents with all test passages removed from their texts, and all other columns as they were.

    Texts without matches stay exactly as they are.  A document of which no word is left is
    dropped.  ``size``, if the documents have such a column, is set to the new length of
    texts that were cut.
    """
    folder = store_items(benchmark)

    @F.arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, search(texts, folder), strict=True)
        return pa.array([without_spans(body.as_py(), found["spans"]).decode(errors="replace") if found["spans"] else None for body, found in pairs], pa.string())

    cut = cut.asNondeterministic()  # or Spark would search every text once more for the filter below
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc")
    cut_docs = docs.select(whole, cut(encoded(text)).alias("rest"))
    old, rest = {name: F.col("doc").getField(name) for name in docs.columns}, F.col("rest")
    new = old | {text: F.coalesce(rest, old[text])}
    if size in old:
        new[size] = F.when(rest.isNull(), old[size]).otherwise(F.length(rest))
    return cut_docs.where(rest.isNull() | rest.rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")).select(
        *(new[name].cast(docs.schema[name].dataType).alias(name) for name in docs.columns)
    )
