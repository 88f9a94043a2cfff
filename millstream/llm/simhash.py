"""Near-duplicate documents by SimHash fingerprints, found with BK-trees over shards of fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.components import connected_components
from millstream.llm.shared import cut, extended, in_cells, slices, whole_groups

SEED = 42


def fingerprint(text: str, shingle: int = 4) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words are runs without ASCII white space, A-Z in lower case; repeats count. A text of
    fewer words is one shingle, a text without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    ends = (ends[-n:] - 1).tolist()
    shingles = [joined[s:e] for s, e in zip(starts, ends)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 255):
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed bigint; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [fingerprint(t or "", shingle) for t in batch.column("text").to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, bits], [*batch.schema.names, "fingerprint"])

    kept = docs.drop("fingerprint")
    return kept.mapInArrow(run, extended(kept, "fingerprint bigint"))


class BKTree:
    """Fingerprints as a tree: a node's children are keyed by their Hamming distance to it."""

    def __init__(self, values: list[int]):
        self.values, self.children = values, [{} for _ in values]
        for i in range(1, len(values)):
            at = 0
            while True:
                d = (values[at] ^ values[i]).bit_count()
                if d not in self.children[at]:
                    self.children[at][d] = i
                    break
                at = self.children[at][d]

    def within(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Node by node, the numbers of the queries at most ``radius`` away; only edges in reach are followed."""
        todo = [(0, np.arange(len(queries)))]
        while todo:
            node, rows = todo.pop()
            d = np.bitwise_count(queries[rows] ^ np.uint64(self.values[node]))
            near = rows[d <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node].items():
                reach = rows[(d >= edge - radius) & (d <= edge + radius)]
                if len(reach):
                    todo.append((child, reach))


def links_in_shard(values: np.ndarray, parts: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of a shard as all pairs within ``radius`` would.

    The first part's fingerprints make the tree; the other part's, or its own if there is
    one part, search it. Only links between groups not yet joined are returned.
    """
    first = parts == parts.min()
    tree, queries = np.flatnonzero(first), np.arange(len(values)) if first.all() else np.flatnonzero(~first)
    group, members, links = np.arange(len(values)), {}, []
    for node, near in BKTree(values[tree].tolist()).within(values[queries], radius):
        node = int(tree[node])
        for g in np.unique(group[queries[near]]).tolist():
            own = int(group[node])
            if g == own:
                continue
            links.append((int(values[g]), int(values[own])))
            a, b = members.pop(g, [g]), members.pop(own, [own])
            low, high = (own, a) if len(a) <= len(b) else (g, b)
            group[high] = low
            members[low] = a + b
    return links


def band_keys(value: Column, radius: int, blocks: int) -> Column:
    """Keys (table and bits) of which two fingerprints within ``radius`` share one at least.

    Of ``blocks`` blocks of bits, ``radius`` differing bits leave ``blocks - radius`` alike.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(blocks)]
    tables = [sum(masks[i] for i in own) for own in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in tables]
    return F.array(*[F.struct(F.lit(i).alias("table"), value.bitwiseAND(F.lit(m).cast("bigint")).alias("bits"))
                     for i, m in enumerate(signed)])


def near_duplicate_links(fingerprints: DataFrame, radius: int = 4, blocks: int = 6, shard_rows: int = 4000) -> DataFrame:
    """Links ``a``, ``b`` that join distinct ``fingerprints(fingerprint)`` as all pairs within ``radius`` do.

    Fingerprints that share a band key are a shard, searched by its own BK-tree. A shard of
    over ``shard_rows`` is split; then each part's tree goes to the tasks of all other parts.
    """
    keyed = fingerprints.select("fingerprint", F.explode(band_keys(F.col("fingerprint"), radius, blocks)).alias("k"))
    keyed = keyed.select("fingerprint", "k.table", "k.bits")
    shards = in_cells(keyed, ["table", "bits"], F.xxhash64("fingerprint"), shard_rows)
    order = ["table", "bits", "cell"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, borders in whole_groups(batches, order):
            values, parts = table.column("fingerprint").to_numpy().view(np.uint64), table.column("part").to_numpy()
            links = []
            for k in np.flatnonzero(np.diff(borders) > 1).tolist():
                own = slice(borders[k], borders[k + 1])
                links += links_in_shard(values[own], parts[own], radius)
            found = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

    dealt = shards.select(*order, "fingerprint", "part").repartition(*order).sortWithinPartitions(*order)
    return dealt.mapInArrow(search, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the lowest doc_id reachable by links. Null and empty texts share
    fingerprint zero. Rows that repeat a doc_id are compared like others; a null doc_id
    is never a component's id unless all its documents have none.
    """
    marked = cut(with_fingerprints(docs.select("doc_id", "text"), shingle).drop("text"))
    distinct = cut(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")))
    found = connected_components(near_duplicate_links(distinct.select("fingerprint"), radius))
    joined = (distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("component", F.coalesce("component", "fingerprint")))
    ids = joined.groupBy("component").agg(F.min("lowest").alias("component_id"))
    classes = cut(joined.join(ids, "component").select("fingerprint", "component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
