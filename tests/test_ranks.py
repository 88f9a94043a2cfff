"""Exact order statistics against sorted lists."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from millstream.operators.ranks import exact_medians, values_at_ranks


def _groups():
    rng = random.Random(11)
    return {"one": [4.0], "two": [1.0, 2.0], "equal": [7.5] * 500, "ends": [-1e300, 1e300, 0.0, float("inf")],
            "spread": [rng.lognormvariate(0, 8) for _ in range(9001)], "steps": [float(rng.randrange(6)) for _ in range(8000)],
            "mostly one": [3.0] * 5000 + [rng.random() for _ in range(4000)]}


def test_ranks_equal_sorted_lists(spark):
    groups = _groups()
    rows = [(k, v) for k, vs in groups.items() for v in vs] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    ranks = {"first": lambda n: F.lit(1), "tail": lambda n: F.ceil(n / 100), "last": lambda n: n}
    for parts in (10, 1000):  # few parts leave more to the cells
        found = {r["k"]: r for r in values_at_ranks(df, ["k"], "v", ranks, parts).collect()}
        assert found.keys() == groups.keys()
        for k, vs in groups.items():
            for name, rank in (("first", 1), ("tail", -(-len(vs) // 100)), ("last", len(vs))):
                value = sorted(vs)[rank - 1]
                assert tuple(found[k][name]) == (value, sum(v < value for v in vs), sum(v <= value for v in vs)), (k, name, parts)


def test_medians_equal_the_usual_ones(spark):
    groups = {k: v for k, v in _groups().items() if k != "ends"}
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v double")
    found = {r["k"]: (r["n"], r["median"]) for r in exact_medians(df, ["k"], "v").collect()}
    assert found == {k: (len(v), float(np.median(v))) for k, v in groups.items()}
    assert exact_medians(df.limit(0), ["k"], "v").count() == 0
