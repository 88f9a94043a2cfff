"""Mixing of sources: targets by repeated sharing, exact quotas, equal shards and random draws."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import comb

import pytest
from pyspark.sql import functions as F

from millstream.llm.mixing import hypergeometric, mix_sources, mixed_shards, permuted, with_targets
from millstream.llm.queries import mixed_sources


def weight():
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("rank") % 3 + 1).cast("int"))


def _targets(sizes, share, most):
    """Targets by the plain rule: share by weight, stop at the cap, share the excess again."""
    weights, caps = [(3, 1, 2)[k % 3] for k in range(len(sizes))], [most * s for s in sizes]
    full = set()
    while True:
        rest = share * sum(sizes) - sum(caps[k] for k in full)
        open_ = [k for k in range(len(sizes)) if k not in full]
        found = [caps[k] if k in full else rest * weights[k] / sum(weights[j] for j in open_) for k in range(len(sizes))]
        over = {k for k in open_ if found[k] > caps[k]}
        if not over:
            return found
        full |= over


@pytest.mark.parametrize("sizes", [[5, 100, 0, 40, 7], [10], [8, 8, 8], [1000, 1, 1, 1, 1, 1, 900]])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = [(None if k == len(sizes) - 1 else f"s{k}", k, n) for k, n in enumerate(sizes)]
    df = spark.createDataFrame(rows, "source string, rank int, source_size bigint")
    found = with_targets(df, weight(), 1.5, 2.0).orderBy("rank").collect()
    assert [r["target"] for r in found] == pytest.approx(_targets(sizes, 1.5, 2.0))


def test_permutation_has_every_number_once(spark):
    for n in (1, 2, 7, 1000):
        x = permuted(F.col("id"), F.lit(n).cast("bigint"), F.lit(4))
        found = [r[0] for r in spark.range(n).orderBy("id").select(x).collect()]
        assert sorted(found) == list(range(n)) and (n < 7 or found != sorted(found))


def test_hypergeometric_draws_follow_the_law(spark):
    draws = spark.range(40_000).select(hypergeometric(F.lit(6), F.lit(5), F.lit(14), F.col("id")).alias("k"))
    found = {r["k"]: r["count"] / 40_000 for r in draws.groupBy("k").count().collect()}
    for k in range(6):
        assert found.get(k, 0) == pytest.approx(comb(5, k) * comb(9, 6 - k) / comb(14, 6), abs=0.01)
    large = spark.range(200).select(hypergeometric(F.lit(5 * 10**8), F.lit(10**8), F.lit(10**9), F.col("id")).alias("k"))
    mean, deviation = large.agg(F.avg("k"), F.stddev("k")).first()
    assert abs(mean - 5e7) < 5 * 4472 / 200**0.5 and 3500 < deviation < 5500  # 4472: the law's deviation


def _docs(spark):
    """Made-up documents: a source with a third of the rows, a null one, one without words, repeated rows, a long one."""
    rows = [(i, [None, "a", "a", "b", "c", "none"][i % 6], 0 if i % 6 == 5 else i * 37 % 90, "clash") for i in range(900)]
    rows += [(7, "a", 50, "clash")] * 3 + [(5000, "b", 40_000, "clash"), (5001, "b", None, "clash")]
    return spark.createDataFrame(rows, "doc_id bigint, source string, words bigint, target string")


def test_mix_takes_the_targets_in_equal_shards(spark):
    def mix():
        return mix_sources(_docs(spark), "source", F.col("words"), "doc_id", weight(), share=1.5, most=2.0, shards=5, block=64)
    found = mix().collect()
    assert len(found) == 905 and [str(r) for r in sorted(found)] == [str(r) for r in sorted(mix().collect())]
    sizes, taken, targets, shards = Counter(), Counter(), {}, Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
        spans = defaultdict(list)
        for p in r["parts"]:
            taken[r["source"]] += p["words"]
            shards[p["shard"]] += p["words"]
            spans[p["copy"]].append((p["start"], p["start"] + p["words"]))
        for own in spans.values():
            own.sort()
            assert own[0][0] >= 0 and own[-1][1] <= r["size"] and all(a[1] <= b[0] for a, b in zip(own, own[1:]))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert [targets[s] for s in names] == pytest.approx(_targets([sizes[s] for s in names], 1.5, 2.0))
    assert all(abs(taken[s] - targets[s]) <= 0.002 * targets[s] + 2 for s in names)
    assert max(shards.values()) - min(shards.values()) <= 5 * 64 and len(shards) == 5


def test_shards_are_shuffled_whole(spark):
    mix = mix_sources(_docs(spark), "source", F.col("words"), "doc_id", weight(), shards=3, block=64)
    rows = mixed_shards(mix, 3).withColumn("task", F.spark_partition_id()).collect()
    assert len({(r["part"]["shard"], r["task"]) for r in rows}) == 3
    order = [r["source"] for r in rows if r["part"]["shard"] == 0]
    assert sum(a != b for a, b in zip(order, order[1:])) > 20


def test_tables_without_rows_or_words(spark):
    for df, rows in ((_docs(spark).limit(0), 0), (_docs(spark).where("source = 'none'"), 150)):
        found = mix_sources(df, "source", F.col("words"), "doc_id", weight()).collect()
        assert len(found) == rows and all(r["parts"] == [] and r["target"] == 0 for r in found)


def test_documents(spark, small_dir):
    rows = mixed_sources(spark, small_dir).collect()
    assert all(r["taken"] <= 2 * r["size"] for r in rows)
    assert sum(r["taken"] for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.001)
