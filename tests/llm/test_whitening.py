"""Whitening compared with one matrix computation over the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millstream.llm import whitening
from millstream.llm.queries import whitened_embeddings
from millstream.llm.whitening import whiten


def _plain(rows, components, by_copies=False):
    """Eigenvalues' shares, unit directions scaled to variance one, sums and count of the fitted vectors."""
    fitted, copies = np.unique(np.array(rows), axis=0, return_counts=True)
    fitted = np.repeat(fitted, copies, axis=0) if by_copies else fitted
    centred = fitted - fitted.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fitted))
    order = np.argsort(-values)[:components]
    return values[order] / values.sum(), vectors[:, order] / np.sqrt(values[order]), fitted.sum(axis=0), len(fitted)


@pytest.mark.parametrize("by_copies", [False, True])
def test_equals_plain_whitening(spark, monkeypatch, by_copies):
    monkeypatch.setattr(whitening, "COPIES", 20)  # so that the frequent vector is dealt to several tasks
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.integers(900, 1100, (60, 5)) * [1, 2, 3, 4, 9]] + [[1000, 2000, 3000, 4000, 9000]] * 90
    rows = [(i, v, "clash") for i, v in enumerate(vectors)] + [(1000, None, None)]
    df = spark.createDataFrame(rows, "vec_id bigint, x array<bigint>, n string").repartition(4)
    found = whiten(df, "x", components=3, by_copies=by_copies).orderBy("vec_id").collect()
    shares, project, sums, n = _plain(vectors, 3, by_copies)
    got = np.array([r["whitened"] for r in found])
    want = (np.array(vectors) - sums / n) @ project
    assert [r["vec_id"] for r in found] == list(range(len(vectors))) and {r["n"] for r in found} == {n}
    assert np.allclose(got, want * np.sign((got * want).sum(axis=0)), atol=1e-9)
    assert np.allclose(found[0]["explained"], shares) and found[0]["identity_error"] < 1e-9
    assert [int(r["deviation"]) for r in found] == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(v, sums)) for v in vectors]


def test_deviations_beyond_a_long_stay_exact(spark):
    rows = [(0, [0]), (1, [3_000_000_000]), (1, [3_000_000_000])]
    found = whiten(spark.createDataFrame(rows, "vec_id bigint, x array<bigint>"), "x").collect()
    assert {int(r["deviation"]) for r in found} == {3_000_000_000 ** 2} and {abs(r["whitened"][0]) for r in found} == {1.0}


def test_no_variance_and_no_rows(spark):
    df = spark.createDataFrame([(1, [5, 5]), (1, [5, 5])], "vec_id bigint, x array<bigint>")
    assert [r["whitened"] for r in whiten(df, "x").collect()] == [[], []]
    assert whiten(df.limit(0), "x").count() == 0
    with pytest.raises(ValueError):
        whiten(spark.createDataFrame([(1, [5]), (2, [5, 6])], "vec_id bigint, x array<bigint>"), "x")


def test_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding").collect()
    usable = {r[0]: [int(np.floor(64 * c)) + 1_000_000 for c in r[1]] for r in rows
              if r[1] is not None and all(c is not None and np.isfinite(c) for c in r[1])}
    shares, project, sums, n = _plain(list(usable.values()), 16)
    found = whitened_embeddings(spark, small_dir)
    assert found.count() == 16 * len(usable)
    for k, r in enumerate(found.where(F.col("vec_id") == min(usable)).orderBy("component").collect()):
        assert abs(r["whitened"]) == pytest.approx(abs((np.array(usable[r["vec_id"]]) - sums / n) @ project[:, k]), abs=1e-8)
        assert r["explained"] == pytest.approx(shares[k]) and r["identity_error"] < 1e-8
