"""Near-duplicate vectors by the signs of random projections, checked by exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.components import connected_components
from millstream.llm.shared import cut, in_cells, whole_groups

SEED = 7


def sign_keys(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector one number per table: which side of ``bits`` random hyperplanes it is on."""
    planes = np.random.default_rng(SEED).standard_normal((vectors.shape[1], tables * bits))
    sides = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (sides @ (1 << np.arange(bits))).astype(np.int32)


def search_size(rows: int, least: float, missed: float = 0.0015, bucket_rows: int = 100, least_bits: int = 10) -> tuple[int, int]:
    """Tables and bits for ``rows`` vectors with the same label.

    The bits keep a table's buckets at about ``bucket_rows``, so that a vector is compared with as many others however
    many there are. More bits part more pairs, so there are as many tables as leave at most the share ``missed`` of the
    pairs at cosine ``least`` apart in all of them.
    """
    bits = min(31, max(least_bits, math.ceil(math.log2(max(rows, 1) / bucket_rows))))
    together = (1 - math.acos(least) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log1p(-together)), bits


def links_in_cell(vectors: np.ndarray, keys: np.ndarray, parts: np.ndarray, copies: np.ndarray,
                  table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links counted for each vector of a cell, and the lowest row that each is joined to.

    A pair counts in the first table that brings it together. Rows of two parts are
    compared across the parts only.
    """
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    near = vectors @ vectors.T / np.outer(lengths, lengths) >= least
    if parts.min() != parts.max():
        near &= parts[:, None] != parts
    near &= ~np.eye(len(vectors), dtype=bool)
    a, b = np.nonzero(near)
    again = (keys[a, :table] == keys[b, :table]).any(axis=1)
    near[a[again], b[again]] = False
    counts, lowest = near @ copies, np.arange(len(vectors))
    while True:
        new = np.minimum(lowest, np.where(near, lowest, len(vectors)).min(axis=1))
        if (new == lowest).all():
            return counts, lowest
        lowest = new


def similar_vectors(table: DataFrame, least: float, tables: int | None = None, bits: int | None = None,
                    cell_rows: int = 1000) -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id`` for each row of ``table(vec_id, embedding, label)``.

    Vectors with equal labels and a cosine of at least ``least`` are linked. ``n_links``
    counts a vector's links, ``component_id`` is the lowest vec_id reachable by them. A pair at
    that cosine is found with probability 0.998, closer ones more surely; ``search_size`` chooses ``tables`` and
    ``bits`` for that, unless both are given. Equal vectors are searched once. Vectors without a label, null, empty, zero or with null or non-finite
    components link with nothing. Vectors of different dimension are never linked.
    """
    rows = table.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                        F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("usable", F.coalesce(F.col("label").isNotNull() & sound, F.lit(False)))
    distinct = cut(rows.where("usable").groupBy("label", "vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("lowest"))
                   .withColumn("node", F.monotonically_increasing_id()))

    if tables is None or bits is None:
        largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
        tables, bits = search_size(largest or 0, least)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for size in np.unique(sizes).tolist():
                own = batch.filter(pa.array(sizes == size))
                vectors = own.column("vector").flatten().to_numpy().reshape(-1, size)
                keys = sign_keys(vectors, tables, bits)
                yield pa.RecordBatch.from_arrays(
                    [own.column("node"), own.column("label"), own.column("copies"), pa.array([size] * len(own), pa.int32()),
                     pa.array([v.tobytes() for v in vectors], pa.binary()), pa.array(list(keys), pa.list_(pa.int32()))],
                    ["node", "label", "copies", "size", "data", "keys"])

    hashed = distinct.mapInArrow(keyed, "node bigint, label bigint, copies bigint, size int, data binary, keys array<int>")
    spots = hashed.select("*", F.posexplode("keys").alias("table", "key"))
    group = ["label", "size", "table", "key"]
    order = [*group, "cell"]
    cells = in_cells(spots, group, F.xxhash64("node"), cell_rows).repartition(*order).sortWithinPartitions(*order)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, borders in whole_groups(batches, order):
            for k in np.flatnonzero(np.diff(borders) > 1).tolist():
                own = rows.slice(borders[k], borders[k + 1] - borders[k]).combine_chunks().to_batches()[0]
                vectors = np.frombuffer(b"".join(own.column("data").to_pylist())).reshape(len(own), -1)
                keys = own.column("keys").flatten().to_numpy().reshape(len(own), -1)
                counts, lowest = links_in_cell(vectors, keys, own.column("part").to_numpy(), own.column("copies").to_numpy(),
                                               own.column("table")[0].as_py(), least)
                hit, nodes = np.flatnonzero(counts), own.column("node").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(nodes[hit]), pa.array(nodes[lowest[hit]]), pa.array(counts[hit])],
                                                 ["a", "b", "n"])

    links = cut(cells.mapInArrow(compare, "a bigint, b bigint, n bigint"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    nodes = (distinct.join(counts, "node", "left").join(connected_components(links), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    # kept first, so that the join can split a large component
    lowest = cut(nodes.groupBy("component").agg(F.min("lowest").alias("component_id")))
    found = cut(nodes.join(lowest, "component").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"))
    linked = rows.where("usable").join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)
