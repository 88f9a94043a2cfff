"""Language-model scores by stupid backoff over n-grams of vocabulary pieces, counted and joined in Spark."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.encoding import encoder
from millstream.llm.shared import stored

#: Documents that are counted and scored together.
BLOCK_ROWS = 1500
#: N-grams are added up in cells: so many at least, and more once a cell would get over ``CELL_GRAMS``.
LEAST_CELLS, CELL_GRAMS = 512, 2_000_000
BACKOFF = 0.4


def gram_keys(ids: np.ndarray, order: int) -> np.ndarray:
    """The n-gram that ends at each id but the first ``order`` - 1; up to three 16-bit ids make a number.

    Shorter n-grams start with ids of 0xFFFF, which no vocabulary of this size uses.
    """
    keys = np.full(max(0, len(ids) - order + 1), (1 << 16 * (3 - order)) - 1, np.int64)
    for k in range(order):
        keys = keys << 16 | ids[k:len(ids) - order + 1 + k].astype(np.int64)
    return keys


def score_document(ids: np.ndarray, total: int, order: int, count) -> float:
    """Sum of the natural logarithms of the scores of all ids, given the counts in all other documents.

    ``count(keys)`` looks up n-grams over the whole corpus; the document's own are taken
    off. An id whose n-gram occurs nowhere else is scored by the next shorter one, times
    ``BACKOFF``; one that occurs nowhere else counts as seen once.
    """
    def others(keys: np.ndarray) -> np.ndarray:
        distinct, back, own = np.unique(keys, return_inverse=True, return_counts=True)
        return (count(distinct) - own)[back]

    rest = max(1, total - len(ids))
    seen = [others(gram_keys(ids, n)) for n in range(1, order + 1)]
    score = np.maximum(seen[0], 1) / rest
    for n in range(2, order + 1):
        if len(ids) >= n:
            longer, context = seen[n - 1], seen[n - 2][:len(ids) - n + 1]
            score[n - 1:] = np.where(longer > 0, longer / np.maximum(context, np.maximum(longer, 1)), BACKOFF * score[n - 1:])
    return float(np.log(score).sum())


def packed(numbers: np.ndarray) -> bytes:
    """Numbers byte by byte: first the lowest byte of each, up to the highest byte that any of them needs."""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    return numbers.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of ``packed``."""
    numbers = np.zeros((n, 8), np.uint8)
    numbers[:, :len(data) // n] = np.frombuffer(data, np.uint8).reshape(-1, n).T
    return numbers.view("<i8").ravel()


def texts_of(ids: bytes, sizes: list[int]) -> list[np.ndarray]:
    """The ids of each document of a block."""
    whole = np.frombuffer(pa.decompress(ids, 2 * sum(sizes), "zstd", asbytes=True), np.uint16) if sum(sizes) else np.empty(0, np.uint16)
    return np.split(whole, np.cumsum(sizes)[:-1])


def count_grams(texts: list[np.ndarray], order: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to ``order`` ids, in ascending order, and how often each stands in the texts."""
    found = [np.unique(np.concatenate([gram_keys(t, size) for t in texts]), return_counts=True) for size in range(order, 0, -1)]
    return np.concatenate([g for g, _ in found]), np.concatenate([n for _, n in found])


def in_gram_cells(grams: np.ndarray, cells: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell that has any of the n-grams, with their places."""
    cell = (grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.int64) % cells
    sort = np.argsort(cell, kind="stable")
    held, first = np.unique(cell[sort], return_index=True)
    return zip(held.tolist(), np.split(sort, first[1:]))


def merge_cell(rows: pa.Table) -> pa.Table:
    """To each block that sent n-grams to a cell their counts over all blocks, in the order sent."""
    sizes = rows.column("size").to_pylist()
    grams = np.concatenate([unpacked(g, n) for g, n in zip(rows.column("grams").to_pylist(), sizes)])
    counts = np.concatenate([unpacked(c, n) for c, n in zip(rows.column("counts").to_pylist(), sizes)])
    distinct, back = np.unique(grams, return_inverse=True)
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, back, counts)
    found = [packed(t) for t in np.split(totals[back], np.cumsum(sizes)[:-1])]
    return pa.Table.from_arrays([rows.column("block"), rows.column("cell"), pa.array(found, pa.binary())], ["block", "cell", "totals"])


def backoff_scores(docs: DataFrame, tokenizer: str, order: int = 3) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``log_score`` of each row of ``docs(doc_id, text)``; at most three ids an n-gram.

    Each block of documents sends every n-gram once, with its count, to the n-gram's cell,
    which adds up the counts of all blocks; the totals come back in the order sent. So an
    n-gram that all documents hold is no hot key. Texts that are null or empty score 0 with
    no tokens. Repeated rows are documents of their own and vouch for each other.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer, 600_000)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                ids = enc.encode([t or "" for t in part.column("text").to_pylist()])
                sizes = [len(t) // 2 for t in ids]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int32())),
                     pa.array([pa.compress(b"".join(ids), "zstd", asbytes=True)]), pa.array([sum(sizes)])], ["doc_ids", "sizes", "ids", "tokens"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # the worker may have encoded before; its memo is as large as all that follows
        for batch in batches:
            for k in range(len(batch)):
                block, sizes, ids = (batch.column(c)[k].as_py() for c in ("block", "sizes", "ids"))
                grams, counts = count_grams(texts_of(ids, sizes), order)
                parts = in_gram_cells(grams, cells)
                while some := list(islice(parts, 64)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([c for c, _ in some]), pa.array([block] * len(some)), pa.array([len(p) for _, p in some], pa.int32()),
                         pa.array([packed(grams[p]) for _, p in some]), pa.array([packed(counts[p]) for _, p in some])],
                        ["cell", "block", "size", "grams", "counts"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1)
                texts = texts_of(*(row.column(c)[0].as_py() for c in ("ids", "sizes")))
                grams, totals = count_grams(texts, order)
                known = {c["cell"]: c["totals"] for c in row.column("known")[0].as_py() or []}
                for cell, places in in_gram_cells(grams, cells):
                    totals[places] = unpacked(known[cell], len(places))
                scores = [score_document(t, total, order, lambda keys: totals[np.searchsorted(grams, keys)]) if len(t) else 0.0 for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [row.column("doc_ids").flatten(), pa.array([len(t) for t in texts], pa.int64()), pa.array(scores, pa.float64())],
                    ["doc_id", "n_tokens", "log_score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    blocks = rows.mapInArrow(encode, "doc_ids array<bigint>, sizes array<int>, ids binary, tokens bigint")
    blocks = stored(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    cells = max(LEAST_CELLS, total * order // CELL_GRAMS)
    sent = blocks.select("block", "sizes", "ids").mapInArrow(send, "cell bigint, block bigint, size int, grams binary, counts binary")
    back = (sent.groupBy("cell").applyInArrow(merge_cell, "block bigint, cell bigint, totals binary")
            .groupBy("block").agg(F.collect_list(F.struct("cell", "totals")).alias("known")))
    scored = blocks.join(back, "block", "left").select("doc_ids", "sizes", "ids", "known")
    return scored.mapInArrow(score, "doc_id bigint, n_tokens bigint, log_score double")
