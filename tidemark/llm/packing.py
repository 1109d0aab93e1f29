"""Packing documents into training windows by sum-of-squares placement.

Each document's ids go, as they come, into the partly filled window where they leave the
smallest sum of squared counts of windows by fill level.  That keeps the levels mixed, so
later documents find a window they complete.  Only what is longer than a window is cut.

Every task packs the documents it reads, without a shuffle.  It holds the windows that are
still open; at its end their gaps are filled with cut pieces of the emptiest ones, and the
last one is cut into sequences whose lengths are powers of two.  So no sequence needs padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoded_texts

WINDOW = 2048
#: Ids that a task gathers before it hands pieces on.
BATCH_IDS = 4_000_000


class Piece(NamedTuple):
    """Consecutive ids of one document, and where they start in it."""

    document: object
    document_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(start=self.start + length, ids=self.ids[length:])


class OpenWindows:
    """Partly filled windows, as lists of pieces, by how many ids they hold."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.at_level: list[list[list[Piece]]] = [[] for _ in range(size)]
        self.count = np.zeros(size + 1, dtype=np.int64)  # of open windows by level; empty and full ones don't count

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece that is shorter than a window into one; returns the window if that fills it.

        Moving a window from one level to another changes the sum of squares by twice the
        difference of their counts, plus 2; starting or completing one adds 1 less.  Of equal
        changes the fullest window is taken.
        """
        length = piece.ids.size
        before = self.count[: self.size - length + 1]
        change = 2 * (self.count[length:] - before) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = change.size - 1 - int(np.argmin(change[::-1]))
        window = self.at_level[level].pop() if level else []
        window.append(piece)
        self.count[level] -= level > 0
        if level + length == self.size:
            return window
        self.at_level[level + length].append(window)
        self.count[level + length] += 1
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """Fill up the open windows, fullest first, with the pieces of the emptiest."""
        windows = deque(window for level in self.at_level for window in level)
        while windows:
            window = windows.pop()
            room = self.size - sum(piece.ids.size for piece in window)
            while room and windows:
                piece = windows[0].pop()
                if piece.ids.size > room:
                    piece, rest = piece.cut(room)
                    windows[0].append(rest)
                if not windows[0]:
                    windows.popleft()
                window.append(piece)
                room -= piece.ids.size
            yield from powers_of_two(window, self.size - room) if room else [window]


def powers_of_two(window: list[Piece], length: int) -> Iterator[list[Piece]]:
    """Cut a window of ``length`` ids into sequences of falling powers of two."""
    waiting = window[::-1]
    while length:
        room = 1 << (length.bit_length() - 1)
        length -= room
        sequence = []
        while room:
            piece = waiting.pop()
            if piece.ids.size > room:
                piece, rest = piece.cut(room)
                waiting.append(rest)
            sequence.append(piece)
            room -= piece.ids.size
        yield sequence


def sequences(documents: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[list[Piece]]:
    """Pack documents, given as id and token ids, into sequences of ``size`` or a power of two."""
    windows = OpenWindows(size)
    for name, ids in documents:
        rest = Piece(name, ids.size, 0, ids)
        while rest.ids.size >= size:
            full, rest = rest.cut(size)
            yield [full]
        if rest.ids.size and (filled := windows.place(rest)):
            yield filled
    yield from windows.finish()


def packed(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = WINDOW, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts, each followed by ``end_id``, and pack them into sequences.

    Returns one row per piece: ``id``, the piece's ``start`` in its document and the document's
    length ``document_tokens``, its ``sequence`` and ``offset`` there, and its ``ids`` as
    little-endian 32-bit integers.  Each id of each document lies in exactly one piece.  Null
    and empty texts have only ``end_id``; rows that repeat an id are documents of their own;
    an empty table has no pieces.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33

        def documents() -> Iterator[tuple[object, np.ndarray]]:
            for batch in batches:
                yield from zip(batch.column(0).to_pylist(), encoded_texts(tokenizer_file, batch.column(1), end_id), strict=True)

        rows: list[tuple] = []
        n_ids = 0
        for number, sequence in enumerate(sequences(documents(), size)):
            offset = 0
            for piece in sequence:
                rows.append((piece.document, piece.start, piece.document_tokens, first + number, offset, piece.ids.tobytes()))
                offset += piece.ids.size
            n_ids += offset
            if n_ids >= BATCH_IDS:
                yield _batch(rows)
                rows, n_ids = [], 0
        if rows:
            yield _batch(rows)

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        names = ["id", "start", "document_tokens", "sequence", "offset", "ids"]
        return pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows, strict=True), strict=True)))

    columns = f"id {kind}, start bigint, document_tokens bigint, sequence bigint, offset bigint, ids binary"
    return docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(pack, columns)


def training_rows(pieces: DataFrame, pad_id: int, size: int = WINDOW) -> DataFrame:
    """The sequences themselves: ``sequence`` and its ``ids``, padded to ``size`` unless a power of two long."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    whole = pieces.groupBy("sequence").agg(F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))
    length = F.octet_length("ids") / 4
    padded = F.rpad("ids", 4 * size, F.lit(pad_id.to_bytes(4, "little")))
    return whole.select("sequence", F.when(F.bit_count(length.cast("int")) == 1, F.col("ids")).otherwise(padded).alias("ids"))
