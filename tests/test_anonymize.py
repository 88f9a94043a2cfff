"""Anonymisers on hand-derived cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from millstream.operators import anonymize as anon
from tests.helpers import readings


def _vals(df):
    return [r["value"] for r in df.orderBy("ts").collect()]


def test_threshold_blocks(spark):
    cfg = {"default": {"method": "threshold", "window": 5, "threshold": [3, 7], "substitution": [0, 10]}}
    assert _vals(anon.anonymize(readings(spark, list(enumerate([1, 3, 5, 7, 9, 2]))), cfg)) == [0, 3, 5, 7, 10]
    assert _vals(anon.anonymize(readings(spark, list(enumerate([1, None, 5, 7, 9]))), cfg)) == [0, 5, 7, 10]
    cfg2 = {"default": {"method": "threshold", "window": 2, "threshold": [3, 7], "substitution": [0, 1]}}
    assert _vals(anon.anonymize(readings(spark, list(enumerate([1, 2]))), cfg2)) == [1, 0]


def test_noise_is_integer_in_range_and_repeatable(spark):
    df = readings(spark, [(i, float(i)) for i in range(200)])
    cfg = {"default": {"method": "noise", "window": 5, "range": [1, 100]}}
    a = anon.anonymize(df, cfg, seed=7).orderBy("ts").collect()
    b = anon.anonymize(df.repartition(3), cfg, seed=7).orderBy("ts").collect()
    diffs = [r["value"] - i for i, r in enumerate(a)]
    assert all(d == int(d) and 1 <= d <= 99 for d in diffs)
    assert [r["value"] for r in a] == [r["value"] for r in b]
    assert all(r["value_text"] is None for r in a)


def test_categorize(spark):
    df = readings(spark, list(enumerate([-5, 0, 10, 10.5, 50, 60])))
    v = F.col("value")
    clamp = [r[0] for r in df.orderBy("ts").select(anon.bin_labels(v, [0, 10, 20, 30, 40, 50], [1, 2, 3, 4, 5])).collect()]
    assert clamp == [1, 1, 1, 2, 5, 5]
    open_ = [r[0] for r in df.orderBy("ts").select(
        anon.bin_labels(v, [0, 10, 20, 30, 40, 50], [1, 2, 3, 4, 5], clamp=False)).collect()]
    assert open_ == [None, None, 1, 2, 5, None]
    df2 = readings(spark, list(enumerate([-1, 0, 5, 7, 11])))
    lin = [r[0] for r in df2.orderBy("ts").select(anon.linspace_bin(v, 0, 10, 3)).collect()]
    assert lin == [0, 0, 1, 2, 3]


def test_unknown_method_is_rejected(spark):
    df = readings(spark, [(0, 1)])
    try:
        anon.anonymize(df, {"default": {"method": "scramble"}})
    except ValueError:
        return
    raise AssertionError("unknown method accepted")


def test_time_window_blocks(spark):
    # windows of 5 s from the first reading: [0, 5) and [5, 10) are closed, [10, 15) is open
    df = readings(spark, [(0, 1), (2, 9), (5, 5), (7, None), (9, 8), (11, 1)])
    cfg = {"default": {"method": "threshold", "threshold": [3, 7], "substitution": [0, 10]}}
    assert _vals(anon.anonymize(df, cfg, time_window="5s")) == [0, 10, 5, 10]
    noisy = anon.anonymize(df, {"default": {"method": "noise", "range": [1, 2]}}, time_window="5s")
    assert _vals(noisy) == [2, 10, 6, 9]


def test_nothing_passes_unmasked_by_accident(spark):
    df = readings(spark, [(0, 1)])
    for config in ({"s": {"method": "hide"}}, {"default": {}}, {"default": {"window": 5}}):
        with pytest.raises(ValueError):
            anon.anonymize(df, config)
    named = {"default": {"name": "thresholder", "window": 1, "threshold": [3, 7], "substitution": [0, 10]}}
    assert _vals(anon.anonymize(df, named)) == [0]
    even = {"default": {"method": "categorize_linspace", "low": 0, "high": 10, "num": 3}}
    assert _vals(anon.anonymize(readings(spark, [(0, 7)]), even)) == [2]


def test_block_statistics_over_time_windows(spark):
    df = readings(spark, [(0, 4), (1, 6), (2, 20), (6, 5)])
    cfg = {"default": {"method": "threshold", "threshold": [3, 7], "substitution": "mean"}}
    assert _vals(anon.anonymize(df, cfg, time_window="5s")) == [4, 6, 10]
    noisy = _vals(anon.anonymize(df, {"default": {"method": "win_dist"}}, time_window="5s"))
    assert len(noisy) == 3 and noisy != [4, 6, 20]
