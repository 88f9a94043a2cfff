"""Token ids as Arrow files of equal-length sequences with masks, for random access without copies."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.llm.encoding import encoder
from millstream.llm.shared import cut

ROWS = 128
SHARD = "shard int, path string, n_documents bigint, n_tokens bigint"


class TokenWriter:
    """Writes documents one behind the other as rows of ``length`` ids, and where each document starts.

    ``{path}.arrow`` has batches of ``ROWS`` rows with two fixed-size lists: ``ids`` and ``mask``
    (false behind the last token). ``{path}.index.arrow`` has doc_id, start and n_tokens.
    """

    def __init__(self, path: str, length: int, dtype: np.dtype):
        self.fs, at = fs.FileSystem.from_uri(path)
        self.fs.create_dir(at.rsplit("/", 1)[0], recursive=True)
        self.length, self.dtype, self.rest, self.tokens, self.documents = length, dtype, b"", 0, 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        index = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self.sinks = [self.fs.open_output_stream(f"{at}.arrow"), self.fs.open_output_stream(f"{at}.index.arrow")]
        self.data, self.index = pa.ipc.new_file(self.sinks[0], self.schema), pa.ipc.new_file(self.sinks[1], index)

    def add(self, doc_ids: list[int | None], texts: list[bytes]) -> None:
        """Append documents, each given as the bytes of its ids."""
        sizes = np.array([len(t) for t in texts], np.int64) // self.dtype.itemsize
        starts = self.tokens + np.cumsum(sizes) - sizes
        self.index.write_batch(pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts), pa.array(sizes)], schema=self.index_schema()))
        self.tokens += int(sizes.sum())
        self.documents += len(texts)
        data = b"".join([self.rest, *texts])
        step = ROWS * self.length * self.dtype.itemsize
        whole = len(data) // step * step
        for at in range(0, whole, step):
            self._write(data[at:at + step], ROWS * self.length)
        self.rest = data[whole:]

    def index_schema(self) -> pa.Schema:
        return pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])

    def _write(self, data: bytes, real: int) -> None:
        ids = pa.Array.from_buffers(self.schema.field("ids").type.value_type, len(data) // self.dtype.itemsize,
                                    [None, pa.py_buffer(data)])
        mask = pa.array(np.arange(len(ids)) < real)
        self.data.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(ids, self.length),
             pa.FixedSizeListArray.from_arrays(mask, self.length)], schema=self.schema))

    def close(self) -> None:
        """Write the last, padded row and both footers."""
        if self.rest:
            row = self.length * self.dtype.itemsize
            padded = self.rest + bytes(-len(self.rest) % row)
            self._write(padded, len(self.rest) // self.dtype.itemsize)
        for x in (self.data, self.index, *self.sinks):
            x.close()


class TokenReader:
    """Random access to the sequences and documents of one written file; ids are views of the file where it is mapped."""

    def __init__(self, path: str):
        store, at = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)
        self.data, index = (pa.ipc.open_file(pa.memory_map(p) if local else store.open_input_file(p))
                            for p in (f"{at}.arrow", f"{at}.index.arrow"))
        self.index = index.read_all()
        self.length = self.data.schema.field("ids").type.list_size
        self.batch = (-1, None)

    def _batch(self, k: int) -> pa.RecordBatch:
        if self.batch[0] != k:
            self.batch = (k, self.data.get_batch(k))
        return self.batch[1]

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of row ``i``."""
        batch, row = self._batch(i // ROWS), i % ROWS * self.length
        ids = batch.column("ids").values.to_numpy(zero_copy_only=True)[row:row + self.length]
        return ids, batch.column("mask").values[row:row + self.length].to_numpy(zero_copy_only=False)

    def tokens(self, start: int, n: int) -> np.ndarray:
        """``n`` ids from token ``start`` of the file on."""
        step, parts = ROWS * self.length, []
        for k in range(start // step, -(-(start + n) // step)):
            ids = self._batch(k).column("ids").values.to_numpy(zero_copy_only=True)
            parts.append(ids[max(0, start - k * step):start + n - k * step])
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.empty(0, np.uint32)])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> DataFrame:
    """Write the ids of all rows of ``docs(doc_id, text)`` in ascending doc_id order; one row for each file.

    A document is the ids of its text (null: none) and ``end_id``. Files hold ranges of
    doc_id (null first) and are numbered in that order by ``shard``; ``first_token`` counts
    the ids in files before. Rows that repeat a doc_id are neighbours, ordered by text.
    A task that runs twice writes two files, of which only one is listed. An empty table
    gives no files, or files without rows. Other columns are ignored.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, shard = encoder(tokenizer), TaskContext.get().partitionId()
        path, end = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}", np.array([end_id], enc.dtype).tobytes()
        writer = None
        for batch in batches:
            writer = writer or TokenWriter(path, length, enc.dtype)
            texts = enc.encode([t or "" for t in batch.column("text").to_pylist()])
            writer.add(batch.column("doc_id").to_pylist(), [t + end for t in texts])
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "path": [path],
                "n_documents": [writer.documents], "n_tokens": [writer.tokens]})

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = cut(rows.mapInArrow(write, SHARD))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(files: DataFrame) -> DataFrame:
    """The documents in written files: doc_id, ``start`` over all files, ``n_tokens``, ``ids`` (unsigned 32-bit)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("first_token").to_pylist()):
                reader = TokenReader(path)
                for part in reader.index.to_batches(max_chunksize=2000):
                    starts, sizes = part.column("start").to_numpy(), part.column("n_tokens").to_numpy()
                    ids = [reader.tokens(s, n).astype("<u4").tobytes() for s, n in zip(starts.tolist(), sizes.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id"), pa.array(starts + first), part.column("n_tokens"), pa.array(ids, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
