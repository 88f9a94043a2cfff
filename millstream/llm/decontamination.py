"""Benchmark passages in training documents: rare word n-grams as seeds, then Smith-Waterman alignment."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.llm.shared import cut, slices

WORD = re.compile(r"\w+")
GRAM = 3
#: Characters of benchmark text that are sent to the executors at a time.
BLOCK_CHARS = 20_000_000


def words_of(text: str) -> list[str]:
    """Runs of letters, digits and underscores, lower case."""
    return WORD.findall(text.lower())


def grams_of(words: list[str]) -> list[str]:
    """Every run of ``GRAM`` words, joined by spaces."""
    return list(map(" ".join, zip(*(words[k:] for k in range(GRAM)))))


def alignment(item: list[str], passage: list[str]) -> float:
    """Best local alignment of two word lists: +1 for a match, -1 for a mismatch or a gap."""
    codes = {w: i for i, w in enumerate(dict.fromkeys(item))}
    other = np.array([codes.get(w, -1) for w in passage])
    at, row, best = np.arange(len(passage) + 1), np.zeros(len(passage) + 1), 0.0
    for w in item:
        new = np.zeros(len(row))
        new[1:] = np.maximum(row[:-1] + np.where(other == codes[w], 1, -1), row[1:] - 1)
        row = np.maximum.accumulate(np.maximum(new, 0) + at) - at  # gaps along the passage
        best = max(best, float(row.max()))
    return best


def passages(words: list[str], index: dict[str, list[tuple[int, int]]], sizes: list[int]) -> Iterator[tuple[int, list[str], str]]:
    """Where items may stand in a document: item number, the shared n-grams, the words around them.

    Hits of one item that lie on nearby diagonals are one passage, with room for words put in or left out.
    """
    hits = defaultdict(list)
    for at, gram in enumerate(grams_of(words)):
        if gram in index:
            for item, place in index[gram]:
                hits[item].append((at - place, gram))
    for item, found in hits.items():
        found.sort()
        slack, begin = sizes[item] // 4 + 5, 0
        for k in range(1, len(found) + 1):
            if k == len(found) or found[k][0] - found[begin][0] > slack:
                first, last = found[begin][0] - slack, found[k - 1][0] + sizes[item] + slack
                yield item, sorted({g for _, g in found[begin:k]}), " ".join(words[max(0, first):last])
                begin = k


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``item``, ``grams``, ``passage`` wherever a document shares an n-gram with an item.

    The benchmark goes to the executors in blocks of about ``BLOCK_CHARS`` characters; each
    block takes a pass over the documents.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null")
    blocks = int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index, texts = defaultdict(list), [words_of(r["text"]) for r in own]
        for item, words in enumerate(texts):
            for place, gram in enumerate(grams_of(words)):
                index[gram].append((item, place))
        sent = docs.sparkSession.sparkContext.broadcast(
            (dict(index), [len(t) for t in texts], [r["item_id"] for r in own], [" ".join(t) for t in texts]))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index, sizes, ids, texts = sent.value
            for batch in slices(batches):
                rows = [(doc, ids[i], texts[i], grams, passage)
                        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()) if text
                        for i, grams, passage in passages(words_of(text), index, sizes)]
                for at in range(0, len(rows), 5000):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows[at:at + 5000]), kinds)],
                        ["doc_id", "item_id", "item", "grams", "passage"])

        kinds = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.string()), pa.string())
        part = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            run, "doc_id bigint, item_id bigint, item string, grams array<string>, passage string")
        found = part if found is None else found.unionByName(part)
    return cut(found)


def rare_seeds(found: DataFrame) -> DataFrame:
    """``item`` and its ``seeds``: of each three neighbouring n-grams the one in the fewest passages.

    N-grams that no passage holds don't count: they could never match. So an item always has seeds, however often it was copied, and a copy with five words
    in a row unchanged holds one.
    """
    counts = found.select(F.explode("grams").alias("gram")).groupBy("gram").count()
    words = F.split("item", " ")
    places = F.sequence(F.lit(1), F.size(words) - GRAM + 1)
    grams = (found.select("item").distinct().select("item", F.posexplode(F.transform(
        places, lambda k: F.array_join(F.slice(words, k, GRAM), " "))).alias("place", "gram"))
        .join(counts.withColumnRenamed("count", "n"), "gram"))
    order = Window.partitionBy("item").orderBy("place")
    least = [F.min("n").over(order.rowsBetween(a, a + 2)) for a in (-2, -1, 0)]
    return (grams.withColumn("least", F.greatest(*least)).where("n <= least")
            .groupBy("item").agg(F.collect_set("gram").alias("seeds")))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id``, ``item_id`` and ``score`` of each item that a document holds, whole or edited.

    The score is the best alignment of the item with a passage of the document, divided by
    the item's words: 1 for a verbatim copy; a changed word costs two words, a word put in
    or left out one or two. Null texts and items of fewer than three words match nothing.
    Rows that repeat a doc_id or item_id are compared one by one and give one row.
    """
    found = find_passages(docs, benchmark)
    likely = (found.join(cut(rare_seeds(found)), "item").where(F.arrays_overlap("grams", "seeds"))
              .select("doc_id", "item_id", "item", "passage"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, texts = (batch.column(c).to_pylist() for c in ("item", "passage"))
            split = [(i.split(" "), t.split(" ")) for i, t in zip(items, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("item_id"), pa.array([alignment(i, t) / len(i) for i, t in split], pa.float64())],
                ["doc_id", "item_id", "score"])

    scored = likely.mapInArrow(score, "doc_id bigint, item_id bigint, score double")
    return scored.where(F.col("score") >= least).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
