"""Packing of tokenised documents into sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.encoding import encoder
from millstream.llm.shared import slices, stored

PIECE = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
PLACED = f"{PIECE}, sequence_id bigint, offset bigint"
NAMES = [x.split()[0] for x in PLACED.split(", ")]


class SquaresPacker:
    """Open sequences by gap (free tokens); a piece goes where the sum of squared counts per gap gets least.

    A piece opens a new sequence only if no open one has room. Among equal choices the
    smallest gap wins.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.by_gap: dict[int, list[list]] = {}

    def place(self, item: tuple, length: int) -> list | None:
        """Put one piece into a sequence; returns the sequence's pieces if that fills it."""
        n = self.counts
        gaps = np.flatnonzero(n[length:]) + length
        if len(gaps):
            left = gaps - length
            change = n[left] * (left > 0) * 2 + (left > 0) - 2 * n[gaps] + 1
            gap = int(gaps[np.argmin(change)])
            sequence = self.by_gap[gap].pop()
            n[gap] -= 1
        else:
            gap, sequence = self.capacity, []
        sequence.append(item)
        if gap == length:
            return sequence
        self.by_gap.setdefault(gap - length, []).append(sequence)
        n[gap - length] += 1
        return None

    def take(self, keep: int, full_gap: int = 0) -> Iterator[list]:
        """Remove and yield open sequences: those with at most ``full_gap`` free tokens, then the fullest beyond ``keep``."""
        extra = int(self.counts.sum()) - keep
        for gap in np.flatnonzero(self.counts).tolist():
            while self.by_gap[gap] and (gap <= full_gap or extra > 0):
                extra -= 1
                self.counts[gap] -= 1
                yield self.by_gap[gap].pop()


def _packed(pieces: Iterator[list[tuple]], capacity: int, first_id: int, last: bool, max_open: int) -> Iterator[pa.RecordBatch]:
    """Pack lists of pieces; pieces of sequences that stay too empty come back without a sequence, unless ``last``."""
    packer, number = SquaresPacker(capacity), first_id

    def rows(sequences: Iterator[list], placed: bool) -> Iterator[pa.RecordBatch]:
        nonlocal number
        out = []
        for sequence in sequences:
            offset = 0
            for item in sequence:
                out.append((*item, number if placed else None, offset if placed else None))
                offset += item[3]
            number += 1
            if len(out) >= 2000:
                yield batch(out)
                out = []
        if out:
            yield batch(out)

    def batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], NAMES)

    for items in pieces:
        items.sort(key=lambda item: -item[3])
        yield from rows((s for item in items if (s := packer.place(item, item[3]))), True)
        yield from rows(packer.take(max_open), True)
    if not last:
        yield from rows(packer.take(max_open, capacity // 100), True)
    yield from rows(packer.take(0), last)


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, max_open: int = 1000,
               max_words: int = 1_100_000) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold every token of every row of ``docs(doc_id, text)``.

    A document is the ids of its text (null: none) and ``end_id``. Only documents over the
    capacity are cut, into full pieces and a last one. Returns a row for each piece: its
    place in the document (``piece``, ``start``), ``length``, the ``ids`` (little-endian
    unsigned 32-bit), and its ``sequence_id`` and ``offset`` there. Each input partition is
    packed on its own; what is left in its sequences that stay too empty (at most
    ``max_open``) is packed again, 16 partitions at a time, until one partition is left.
    Repeated rows and ids are documents of their own; other columns are ignored. A worker
    remembers the ids of up to ``max_words`` words, 200 MB for a million.
    """
    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        enc = encoder(tokenizer, max_words)
        for batch in slices(batches, 2500):
            ids, texts = batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()
            items = []
            for doc, data in zip(ids, enc.encode([t or "" for t in texts])):
                tokens = np.append(np.frombuffer(data, enc.dtype), enc.dtype.type(end_id)).astype("<u4")
                for k, at in enumerate(range(0, len(tokens), capacity)):
                    part = tokens[at:at + capacity]
                    items.append((doc, k, at, len(part), part.tobytes()))
            yield items

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        for batch in batches:
            yield list(zip(*(batch.column(c).to_pylist() for c in NAMES[:5])))

    def packer(source, level: int, last: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first = level << 58 | TaskContext.get().partitionId() << 34
            return _packed(source(batches), capacity, first, last, max_open)
        return run

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    parts, level, done = rows.rdd.getNumPartitions(), 0, []
    placed = stored(rows.mapInArrow(packer(cut_up, 0, parts <= 1), PLACED), "packed")
    while parts > 1:
        done.append(placed.where("sequence_id is not null"))
        parts, level = -(-parts // 16), level + 1
        left = placed.where("sequence_id is null").coalesce(parts)
        placed = stored(left.mapInArrow(packer(again, level, parts == 1), PLACED), "packed")
    for table in done:
        placed = placed.unionByName(table)
    return placed
