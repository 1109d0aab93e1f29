"""Near-duplicate detection by SimHash fingerprints with pigeonring filtering.

A text's fingerprint has 64 bits; texts that share most of their word shingles differ in
few of them.  To find all pairs within ``max_bits`` differing bits, the fingerprint is cut
into a ring of ``max_bits + 1`` segments.  If two fingerprints are that close, some segment
starts a chain in which the first segment is equal, the first two differ in at most one bit,
the first three in at most two, and so on round the ring.  Candidates meet on the equal
first segment and one equal half of the second (a single differing bit leaves one half
intact); the rest of the chain is then checked segment by segment, and only survivors are
compared in full.

Copies share a fingerprint and are collapsed before any comparison.  Fingerprints that meet
on a key are linked by a spanning forest, not by all their pairs, so a large family of near
copies costs about as many links as it has members.  Keys with very many fingerprints are
dealt out in blocks to several tasks; every pair of blocks still meets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.storage import stored
from tidemark.llm.text import encoded, plain_words

SEED = 42
BITS = 64
#: Fingerprints that one task compares at once; keys with more are dealt out in blocks of this size.
BLOCK = 2000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of the lower-cased text's word shingles (repeats count), as an unsigned integer.

    A text with fewer words is one shingle; a text without words, or null, gives 0.
    """
    words = plain_words((text or b"").lower())
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
    starts = [0, *(end + 1 for end in ends[: -shingle_words or None])]
    spans = list(zip(starts, ends[shingle_words - 1 :] or ends[-1:], strict=False))
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(spans), 1 << 16):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans[first : first + (1 << 16)]]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big")


def fingerprint_column(text: str, shingle_words: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit column."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(text, shingle_words) for text in texts.to_pylist()], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return prints(encoded(text))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: ``id, fingerprint`` (signed 64-bit) and ``component``, the
    smallest id in the document's group.  Documents without words share fingerprint 0 and
    link like any other.  A null id belongs to its group but never names it, unless the
    group has no other.  Repeated rows are returned as often as they come.
    """
    prints = stored(docs.select(F.col(id_column).alias("id"), fingerprint_column(text, shingle_words).alias("fingerprint")), "prints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), max_bits))
    members = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = members.join(members.groupBy("root").agg(F.min("smallest").alias("component")), "root")
    return prints.join(named.select("fingerprint", "component"), "fingerprint").select("id", "fingerprint", "component")


def one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with all its columns.

    Rows that repeat an id count once.  A document without id can't be named and is kept.
    """
    groups = near_duplicate_groups(docs, id_column, text, shingle_words, max_bits)
    named = groups.where("id = component").select(F.col("id").alias(id_column))
    return docs.join(named, id_column, "left_semi").dropDuplicates([id_column]).union(docs.where(F.col(id_column).isNull()))


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one column of distinct signed 64-bit fingerprints.  The links form a
    spanning forest per meeting key, so following them reaches every near fingerprint.
    """
    value = F.col(prints.columns[0])
    edges = _segment_edges(max_bits)
    keys = []
    for start in range(max_bits + 1):
        low, high = edges[start]
        next_low, next_high = edges[(start + 1) % (max_bits + 1)]
        middle = (next_low + next_high) // 2
        for half, (a, b) in enumerate(((next_low, middle), (middle, next_high))):
            keys.append(F.struct(F.lit(2 * start + half).alias("chain"), _bits(value, low, high).alias("first"), _bits(value, a, b).alias("second")))
    met = prints.select(value.alias("fingerprint"), F.inline(F.array(*keys)))
    crowded = met.groupBy("chain", "first", "second").count().where(F.col("count") > BLOCK)
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    dealt = (
        met.join(crowded, ["chain", "first", "second"], "left")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("chain", "first", "second", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "fingerprint")
    )
    group = ["chain", "first", "second", "left", "right"]
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(_link_groups(max_bits), "a bigint, b bigint")


def _segment_edges(max_bits: int) -> list[tuple[int, int]]:
    marks = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    return list(zip(marks, marks[1:], strict=False))


def _bits(value: Column, low: int, high: int) -> Column:
    """Bits ``low`` (inclusive) to ``high`` (exclusive) of a 64-bit column, counted from the lowest."""
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))


def _link_groups(max_bits: int):
    """Reads rows sorted by group and links the near fingerprints of each group."""
    edges = _segment_edges(max_bits)
    chains = []  # for each start of a chain, the bits covered by its first 2, 3, ... segments
    for start in range(max_bits + 1):
        covered, masks = 0, []
        for step in range(max_bits + 1):
            low, high = edges[(start + step) % (max_bits + 1)]
            covered |= (1 << high) - (1 << low)
            masks.append(np.uint64(covered))
        chains.append(masks[1:])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((6, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.array([column.to_numpy(zero_copy_only=False) for column in batch.columns], dtype=np.int64)], axis=1)
            cuts = np.flatnonzero((rows[:5, 1:] != rows[:5, :-1]).any(axis=0)) + 1
            last = cuts[-1] if cuts.size else 0
            yield links_of(rows[:, :last], cuts[:-1])
            rest = rows[:, last:]
        yield links_of(rest, np.empty(0, dtype=np.int64))

    def links_of(rows: np.ndarray, cuts: np.ndarray) -> pa.RecordBatch:
        starts = np.concatenate([[0], cuts]).astype(np.int64)
        ends = np.concatenate([cuts, [rows.shape[1]]]).astype(np.int64)
        found = []
        for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
            found += spanning_links(rows[5, start:end].view(np.uint64), chains[rows[0, start] // 2])
        a, b = np.array(found, dtype=np.uint64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(side).view(np.int64)) for side in (a, b)], ["a", "b"])

    return link


def spanning_links(prints: np.ndarray, chain: list[np.uint64]) -> list[tuple[int, int]]:
    """Links that join all members of one group whose chain of segments stays within budget.

    Each fingerprint is compared only with those not yet reached, so dense groups shrink fast.
    """
    links, left = [], prints
    while left.size > 1:
        queue, left = [left[0]], left[1:]
        while queue and left.size:
            here = queue.pop()
            near = np.arange(left.size)
            for budget, covered in enumerate(chain, start=1):
                near = near[np.bitwise_count((left[near] ^ here) & covered) <= budget]
            links += [(here, other) for other in left[near]]
            queue += list(left[near])
            left = np.delete(left, near)
    return links
