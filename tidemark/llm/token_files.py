"""Token files: documents as token ids, packed into as few bits as the vocabulary needs.

A file holds the ids of a run of documents, one after another.  Layout, little-endian:

====================  ==========================================================
``TKBITS01``          8 bytes that name the format
packed blocks         each ``BLOCK_IDS`` ids (the last one fewer) of ``bits`` bits
documents             an Arrow stream: ``id`` and ``n_tokens`` of each document
block offsets         the byte offset of each block, 8 bytes each
tail                  where the documents and the offsets start, the number of ids
                      (8 bytes each), and ``bits`` (4 bytes)
====================  ==========================================================

Any range of ids is read by unpacking only the blocks it touches.

Tasks write their files straight to the target folder, each attempt under a name of its own,
and report them in a table that Spark commits.  Only files in that table count, so a task
that is lost or repeated leaves nothing wrong behind.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.encoding import encoded_texts

MAGIC = b"TKBITS01"
TAIL = "<QQQI"
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a stream of ``bits`` bits each, lowest bit first."""
    places = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(places, bitorder="little").tobytes()


def unpack(data: bytes, n_ids: int, bits: int) -> np.ndarray:
    places = np.unpackbits(np.frombuffer(data, np.uint8), count=n_ids * bits, bitorder="little").reshape(-1, bits)
    filled = np.zeros((n_ids, 32), dtype=np.uint8)
    filled[:, :bits] = places
    return np.packbits(filled, axis=1, bitorder="little").view("<u4").ravel()


class TokenFileWriter:
    """Writes one token file; ids are packed as soon as a block is full."""

    def __init__(self, sink: pa.NativeFile, bits: int) -> None:
        self.sink, self.bits = sink, bits
        self.offsets: list[int] = []
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        sink.write(MAGIC)

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += ids.size
        self.n_ids += ids.size
        if self.n_waiting >= BLOCK_IDS:
            self._write_blocks(self.n_waiting // BLOCK_IDS * BLOCK_IDS)

    def _write_blocks(self, n_ids: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for start in range(0, n_ids, BLOCK_IDS):
            self.offsets.append(self.sink.tell())
            self.sink.write(pack(ids[start : min(start + BLOCK_IDS, n_ids)], self.bits))
        self.waiting, self.n_waiting = [ids[n_ids:]], ids.size - n_ids

    def finish(self, documents: pa.Table) -> None:
        self._write_blocks(self.n_waiting)
        documents_at = self.sink.tell()
        with pa.ipc.new_stream(self.sink, documents.schema) as stream:
            stream.write_table(documents)
        offsets_at = self.sink.tell()
        self.sink.write(np.array(self.offsets, dtype="<u8").tobytes())
        self.sink.write(struct.pack(TAIL, documents_at, offsets_at, self.n_ids, self.bits))


class TokenFile:
    """Random access to one token file."""

    def __init__(self, uri: str) -> None:
        files, path = FileSystem.from_uri(uri)
        self.source = files.open_input_file(path)
        size = self.source.size()
        documents_at, offsets_at, self.n_ids, self.bits = struct.unpack(TAIL, self.source.read_at(struct.calcsize(TAIL), size - struct.calcsize(TAIL)))
        if self.source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError(f"{uri} is not a token file")
        self.documents = pa.ipc.open_stream(self.source.read_at(offsets_at - documents_at, documents_at)).read_all()
        self.offsets = np.frombuffer(self.source.read_at(size - struct.calcsize(TAIL) - offsets_at, offsets_at), "<u8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids number ``start`` to ``stop`` (exclusive) of the file."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        parts = []
        for block in range(first, last):
            n = min(BLOCK_IDS, self.n_ids - block * BLOCK_IDS)
            parts.append(unpack(self.source.read_at(-(-n * self.bits // 8), int(self.offsets[block])), n, self.bits))
        joined = np.concatenate(parts) if parts else np.empty(0, np.uint32)
        return joined[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def texts(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Every document's id, its start in the file, and its token ids, reading each block about once."""
        ends = np.cumsum(self.documents["n_tokens"].to_numpy())
        starts = ends - self.documents["n_tokens"].to_numpy()
        held, held_from = np.empty(0, np.uint32), 0
        for name, start, end in zip(self.documents["id"].to_pylist(), starts.tolist(), ends.tolist(), strict=True):
            if end > held_from + held.size:
                held, held_from = self.ids(start, min(self.n_ids, max(end, start + 16 * BLOCK_IDS))), start
            yield name, start, held[start - held_from : end - held_from]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, order: list[str], id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode all texts and write them to token files under ``folder``, in ascending ``order``.

    Each document's ids are followed by ``end_id``.  Null and empty texts have only that.
    Returns the table of files, which is also stored in ``folder``/``files``: ``part, path,
    n_documents, n_ids`` and ``start``, the number of ids in all files before it.  ``folder``
    must be new and visible to all executors.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    bits = max(1, (max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id)).bit_length())
    files, path = FileSystem.from_uri(folder)
    files.create_dir(f"{path}/ids")
    manifest = "part bigint, path string, n_documents bigint, n_ids bigint"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"ids/{part:06d}-{uuid.uuid4().hex[:8]}.tokens"
        documents = []
        with FileSystem.from_uri(folder)[0].open_output_stream(f"{path}/{name}") as sink:
            writer = TokenFileWriter(sink, bits)
            for batch in batches:
                sizes = []
                for ids in encoded_texts(tokenizer_file, batch.column(1), end_id):
                    writer.add(ids)
                    sizes.append(ids.size)
                documents.append(pa.table({"id": batch.column(0), "n_tokens": pa.array(sizes, pa.int64())}))
            if documents:
                writer.finish(pa.concat_tables(documents))
        if documents:
            found = {"part": part, "path": f"{folder}/{name}", "n_documents": sum(map(len, documents)), "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([found])

    laid_out = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"), *(F.col(c).alias(f"order{i}") for i, c in enumerate(order)))
    keys = [f"order{i}" for i in range(len(order))]
    laid_out = laid_out.repartitionByRange(*keys).sortWithinPartitions(*keys).select("id", "text")
    laid_out.mapInArrow(write, manifest).write.parquet(f"{folder}/files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written = spark.read.schema(manifest).parquet(f"{folder}/files")
    return written.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document read back from its token file, without its ids: ``id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum is that of the
    document's ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                file = TokenFile(path)
                rows = [(before + start, ids.size, zlib.crc32(ids.tobytes())) for _, start, ids in file.texts()]
                columns = [pa.array(values, pa.int64()) for values in zip(*rows, strict=True)]
                names = file.documents["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([names.cast(pa.string()), *columns], ["id", "start", "n_tokens", "ids_crc32"])

    one_file_a_task = files.repartition(files.count() or 1).select("path", "start")
    return one_file_a_task.mapInArrow(read, "id string, start bigint, n_tokens bigint, ids_crc32 bigint")
