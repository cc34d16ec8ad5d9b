"""Token sequences of equal length in Arrow files that can be read at random without copying.

Each file holds record batches of a fixed number of sequences, so sequence k is row k % ROWS
of batch k // ROWS. Columns:

ids      fixed-size list of token ids (16-bit where the vocabulary allows, else 32-bit)
mask     fixed-size list of bool: true for ids, false for the padding after a file's last document
ends     fixed-size list of bool: true for the last id of a document
doc_ids  the documents that end in the sequence, in order

Documents follow each other without gaps and may span sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravitas.llm import arrays
from gravitas.llm.bpe import REMEMBERED, Batches, Encoder, Vocabulary
from gravitas.session import materialize, run_folder

LENGTH = 2048
ROWS = 256
#: Most tasks that read the files of a list back; each may read several.
READERS = 10_000


def library_encoder(vocabulary: Vocabulary) -> Encoder:
    """An encoder whose pieces the ``tokenizers`` library encodes."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.source)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(pieces: list[str]) -> list[list[int]]:
        # One call for a run of pieces: the library's threads are left to Spark.
        return [tokenizer.encode(p, add_special_tokens=False).ids for p in pieces]

    return Encoder(vocabulary, encode, remembered=2 * REMEMBERED)


def _schema(vocabulary: Vocabulary, length: int) -> pa.Schema:
    kind = pa.uint16() if vocabulary.size <= 1 << 16 else pa.uint32()
    return pa.schema({"ids": pa.list_(kind, length), "mask": pa.list_(pa.bool_(), length),
                      "ends": pa.list_(pa.bool_(), length), "doc_ids": pa.list_(pa.int64())})


class SequenceWriter:
    """Packs documents into sequences and writes them batch by batch."""

    def __init__(self, sink, schema: pa.Schema, length: int):
        self.file = pa.ipc.new_file(sink, schema)
        self.schema, self.length = schema, length
        self.parts: list[np.ndarray] = []
        self.waiting = self.tokens = 0
        self.documents: list[tuple[int | None, int]] = []  # with the position of their last id

    def add(self, doc_ids: list[int | None], ids: np.ndarray, bounds: np.ndarray) -> None:
        """``bounds``: where each document's ids begin; none is empty."""
        self.documents += zip(doc_ids, (self.waiting + bounds[1:] - 1).tolist())
        self.parts.append(ids)
        self.waiting += len(ids)
        self.tokens += len(ids)
        block = self.length * ROWS
        if self.waiting >= block:
            ids = np.concatenate(self.parts)
            full = len(ids) // block * block
            for at in range(0, full, block):
                self._write(ids[at : at + block], block)
            self.parts, self.waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, size: int) -> None:
        done = next((i for i, (_, end) in enumerate(self.documents) if end >= len(ids)), len(self.documents))
        last = np.array([end for _, end in self.documents[:done]], dtype=np.int64)
        padded = np.zeros(size, dtype=self.schema.field("ids").type.value_type.to_pandas_dtype())
        padded[: len(ids)] = ids
        ends = np.zeros(size, dtype=bool)
        ends[last] = True
        lists = np.searchsorted(last, np.arange(0, size + 1, self.length)).astype(np.int32)
        fixed = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x), self.length)
        self.file.write_batch(pa.RecordBatch.from_arrays([
            fixed(padded), fixed(np.arange(size) < len(ids)), fixed(ends),
            pa.ListArray.from_arrays(pa.array(lists), pa.array([d for d, _ in self.documents[:done]], pa.int64()))],
            schema=self.schema))
        self.documents = [(d, end - len(ids)) for d, end in self.documents[done:]]

    def close(self) -> None:
        if self.waiting:
            rest = np.concatenate(self.parts)
            self._write(rest, -(-len(rest) // self.length) * self.length)
        self.file.close()


def write_sequences(docs: DataFrame, vocabulary: Vocabulary, end_id: int = 0, length: int = LENGTH,
                    folder: str | None = None) -> DataFrame:
    """Encode whole texts in ascending doc_id order and write them as sequences of ``length`` ids.

    A null text counts as empty; ``end_id`` follows each document. Rows without doc_id come
    first and rows that repeat one are ordered by text. Returns the list of files: part, path,
    start (ids in the files before it) and tokens. ``folder`` must be open to all executors
    (default: a new one beside the session's checkpoints). A task that runs again writes a new
    file; only files in the list count.
    """
    folder = folder or run_folder(docs.sparkSession, "sequences")
    schema = _schema(vocabulary, length)

    def write(batches: Batches) -> Batches:
        encoder = library_encoder(vocabulary)
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path = f"{base}/part-{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        with store.open_output_stream(path) as sink:
            writer = SequenceWriter(sink, schema, length)
            for batch in batches:
                for first, texts in arrays.groups(batch.column("text")):
                    ids, bounds = encoder.encode(texts)
                    # The end id goes in where the next document begins.
                    writer.add(batch.column("doc_id").slice(first, len(texts)).to_pylist(),
                               np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds)))
            writer.close()
        if writer.tokens:
            yield pa.RecordBatch.from_pydict(
                {"part": [task.partitionId()], "path": [path], "tokens": [writer.tokens]})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = materialize(ordered.mapInArrow(write, "part long, path string, tokens long"), "sequence-files")
    # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0))).withColumn(
        "folder", F.lit(folder))


def open_sequences(path: str, folder: str) -> pa.ipc.RecordBatchFileReader:
    """A file of the list, mapped into memory where it is local."""
    store, _ = fs.FileSystem.from_uri(folder)
    local = isinstance(store, fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))


def sequence(reader: pa.ipc.RecordBatchFileReader, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of the k-th sequence; the ids are a view of the file's own memory."""
    batch = reader.get_batch(k // ROWS)
    ids, mask = (batch.column(c)[k % ROWS].values for c in ("ids", "mask"))
    return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)


def _documents(reader: pa.ipc.RecordBatchFileReader) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Per document of a file, batch by batch: doc_id, number of ids, CRC-32 of the ids."""
    size = crc = 0
    for k in range(reader.num_record_batches):
        batch = reader.get_batch(k)
        mask = batch.column("mask").flatten().to_numpy(zero_copy_only=False)
        ids = batch.column("ids").flatten().to_numpy()[mask].astype("<u4")
        ends = np.flatnonzero(batch.column("ends").flatten().to_numpy(zero_copy_only=False)) + 1
        sizes, sums, at = [], [], 0
        for end in ends.tolist():
            sizes.append(size + end - at)
            sums.append(crc32(ids[at:end], crc))
            size, crc, at = 0, 0, end
        size, crc = size + len(ids) - at, crc32(ids[at:], crc)
        yield batch.column("doc_ids").flatten(), np.array(sizes, dtype=np.int64), np.array(sums, dtype=np.int64)


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in the files of a list: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it and ids_crc32 is the unsigned CRC-32 of its
    ids as little-endian unsigned 32-bit integers; both counts include the end id.
    """

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                start = row["start"]
                for doc_ids, sizes, sums in _documents(open_sequences(row["path"], row["folder"])):
                    ends = start + np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids, pa.array(ends - sizes), pa.array(sizes), pa.array(sums)],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])
                    start = int(ends[-1]) if len(ends) else start

    # A stated number of tasks, since the list is too short for Spark to split it by size.
    tasks = min(max(1, files.count()), READERS)
    return files.repartition(tasks, "path").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
