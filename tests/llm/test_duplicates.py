"""Near duplicates of texts and vectors against all pairs, and connected components."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from millstream.llm.components import connected_components
from millstream.llm.embedding_links import search_size, sign_keys, similar_vectors
from millstream.llm.simhash import fingerprint, near_duplicate_links, near_duplicates


def _groups(nodes, links):
    low = {n: n for n in nodes}
    def find(n):
        while low[n] != n:
            n = low[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        low[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    df = spark.createDataFrame([*links, (None, 5)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _groups({n for a, b in links for n in (a, b)}, links)
    assert connected_components(df.limit(0)).count() == 0


def test_fingerprint_links_equal_all_pairs(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(60)]
    for v in values[:30]:  # chains of close values, one of them long enough to be split
        for _ in range(12):
            v ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6)))
            values.append(v)
    values = sorted({v - (1 << 64) if v >> 63 else v for v in values})
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint bigint")
    for shard_rows in (4000, 3):
        found = [tuple(r) for r in near_duplicate_links(df, shard_rows=shard_rows).collect()]
        assert _groups(values, found) == _groups(values, pairs)


def test_near_duplicates_of_odd_texts(spark):
    # made-up texts: null, empty, repeated rows and ids, copies that differ in case and spaces
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, None), (3, ""), (4, " \t"), (9, text), (8, text.upper().replace(" ", "\n")), (7, text + " end"), (2, "a b"), (2, "a b"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("fingerprint", F.lit("clash"))
    got = sorted((str(r["doc_id"]), r["component_id"]) for r in near_duplicates(docs).collect())
    assert got == sorted([("5", 3), ("3", 3), ("4", 3), ("9", 7), ("8", 7), ("7", 7), ("2", 2), ("2", 2), ("None", 7)])
    assert fingerprint("") == 0 and fingerprint("A b") == fingerprint("a  B")
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similar_vectors_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 16))
    vectors = [c + 0.12 * draw.standard_normal(16) for c in centres for _ in range(15)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(900 + i, vectors[0].tolist(), 0) for i in range(4)]
    odd = [(950, None, 1), (951, [0.0] * 16, 1), (952, vectors[0].tolist(), None), (953, [float("nan")] * 16, 1), (954, [], 1)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    near = [(a, b) for a, x, k in rows for b, y, m in rows
            if a != b and k == m and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93]
    groups = _groups([r[0] for r in rows + odd], near)
    for cell_rows in (1000, 10):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_vectors(df, 0.93, tables=40, bits=6, cell_rows=cell_rows).collect()}
        assert got == {i: (sum(a == i for a, _ in near), g) for i, g in groups.items()}
    assert similar_vectors(df.limit(0), 0.93).count() == 0


def test_vector_search_grows_with_the_rows():
    assert search_size(0, 0.93) == search_size(50_000, 0.93) == (20, 10)
    draw = np.random.default_rng(8)
    x = draw.standard_normal((3000, 32))
    away = draw.standard_normal(x.shape)
    away -= (away * x).sum(axis=1, keepdims=True) / (x * x).sum(axis=1, keepdims=True) * x
    away *= np.linalg.norm(x, axis=1, keepdims=True) / np.linalg.norm(away, axis=1, keepdims=True)
    y = 0.931 * x + (1 - 0.931 ** 2) ** 0.5 * away  # each at cosine 0.931 of its x
    compared = []
    for rows in (10**5, 10**6, 10**7):
        tables, bits = search_size(rows, 0.93)
        assert (sign_keys(x, tables, bits) == sign_keys(y, tables, bits)).any(axis=1).mean() > 0.99
        compared.append(tables * rows / 2**bits)
    assert max(compared) < 4 * min(compared)  # for each vector, while the rows grow a hundredfold
