"""Late windows put right, limits from the whole history, and billing from the stored table."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd

from millstream.operators.anonymize import anonymize
from millstream.plans import anonymize_jobs, billing_jobs, outputs, stream_jobs
from millstream.plans.common import readings
from tests import brute
from tests.helpers import T0
from tests.helpers import readings as made_up

HOUR = 3_600_000_000
METHODS = {"spindle.speed": ("median", HOUR), "temp": ("last", HOUR)}


def _numeric(folder):
    rows = brute.envelope_readings(pd.read_parquet(os.path.join(folder, "envelope_msgs.parquet")))
    rows = rows[rows["value"].notna()]
    return rows.assign(us=rows["ts"].map(lambda t: pd.Timestamp(t).value // 1000)).sort_values([*brute.ARRIVAL, "us"])


def _whole_windows(folder):
    """All windows of each series with value and count over every reading, also before the anchor."""
    want = {}
    for (device, sensor), g in _numeric(folder).groupby(["device_id", "sensor"]):
        t0 = g["us"].iloc[0]
        for k, own in g.groupby((g["us"] - t0) // HOUR):
            own = own.sort_values(["us", "topic", "kafka_partition", "seq", "pos"])["value"].tolist()
            method = METHODS.get(sensor, ("mean",))[0]
            want[device, sensor, t0 + k * HOUR] = (own[-1] if method == "last" else float(getattr(np, method)(own)), len(own))
    return want


def _key(r):
    return r["device_id"], r["sensor"], pd.Timestamp(r["window_start"]).value // 1000


def test_late_windows_are_corrected(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        whole = _whole_windows(folder)
        live, counts = brute.stream_time_windows(_numeric(folder), METHODS, ("mean", HOUR))
        rows = {_key(r): r for r in stream_jobs.correct_late_windows(spark, folder).collect()}
        late = defaultdict(int)
        for key, r in rows.items():
            value, n = live.get(key, (None, 0))
            assert (r["live_value"] is None) == (value is None) and (value is None or abs(r["live_value"] - value) < 1e-9)
            assert r["n"] == whole[key][1] == n + r["late"] and r["late"] > 0 and abs(r["value"] - whole[key][0]) < 1e-9
            late[key[:2]] += r["late"]
        assert late == {series: c[1] for series, c in counts.items() if c[1]}  # no late reading is left out
    assert rows  # the first folder has none that are an hour late


def test_windows_are_dealt_by_their_number(spark, monkeypatch):
    # made-up windows of one series: all of the hour before its anchor came late, and one of two readings of its second hour
    hours = [T0 + timedelta(hours=h) for h in range(-1, 9)]
    found = [("window", "d", "s", start, "mean", 1.0, 1, 0) for start in hours[1:]]
    found += [("late", "d", "s", start, "mean", None, 1, 1) for start in (hours[0], hours[2])]
    rows = made_up(spark, [*((3600 * h, 1) for h in range(-1, 9)), (3601, 4)])
    monkeypatch.setattr(stream_jobs, "WINDOWS_PER_TASK", 4)
    result = stream_jobs.corrected_windows(rows, spark.createDataFrame(found, stream_jobs.WINDOW_SCHEMA))
    assert [tuple(r)[2:] for r in sorted(result.collect(), key=lambda r: r["window_start"])] == [
        (hours[0], "mean", None, 1.0, 1, 1), (hours[2], "mean", 1.0, 2.5, 2, 1)]
    assert result.rdd.getNumPartitions() == 3  # for 11 rows, however well they compress


def test_stored_windows_take_corrections_once(spark, odd_dir, tmp_path):
    outputs.hourly_windows(spark, odd_dir, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/hourly_windows").count()
    outputs.hourly_windows(spark, odd_dir, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/hourly_windows").count() == written
    live, _ = brute.stream_time_windows(_numeric(odd_dir), METHODS, ("mean", HOUR))
    corrected = {_key(r): (r["value"], r["n"]) for r in stream_jobs.correct_late_windows(spark, odd_dir).collect()}
    assert corrected
    want, found = live | corrected, {_key(r): (r["value"], r["n"]) for r in outputs.stored_windows(spark, str(tmp_path)).collect()}
    assert found.keys() == want.keys() and all(found[k][1] == n and abs(found[k][0] - v) < 1e-9 for k, (v, n) in want.items())


def test_limits_equal_sorted_history_and_serve_the_anonymiser(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        want = {}
        for sensor, g in _numeric(folder).groupby("sensor"):
            own, r = sorted(g["value"]), -(-len(g) // 100)
            low, high = own[r - 1], own[-r]
            want[sensor] = (len(own), low, float(np.median(own)), high, sum(v < low or v > high for v in own))
        found = {r["sensor"]: tuple(r)[1:] for r in anonymize_jobs.propose_threshold_limits(spark, folder).collect()}
        assert found == want
    outputs.threshold_limits(spark, small_dir, str(tmp_path))
    config = anonymize_jobs.read_config(spark, f"{tmp_path}/threshold_limits")
    key = ["topic", "kafka_partition", "seq", "sensor", "pos"]
    original = {tuple(r[c] for c in key): r["value"] for r in readings(spark, small_dir).collect() if r["value"] is not None}
    changed = defaultdict(int)
    masked = anonymize(readings(spark, small_dir), config).collect()
    for r in masked:
        changed[r["sensor"]] += r["value"] != original[tuple(r[c] for c in key)]
    limits = {r["sensor"]: r["outside"] for r in anonymize_jobs.propose_threshold_limits(spark, small_dir).collect()}
    assert len(masked) == len(original) and changed == limits


def test_billing_from_the_stored_table_reads_only_its_days(spark, small_dir, tmp_path):
    outputs.ingest_envelopes(spark, small_dir, str(tmp_path))
    stored = billing_jobs.bill_stored(spark, f"{tmp_path}/readings")
    want = {tuple(r)[:4]: r["value"] for r in billing_jobs.pay_per_use_history(spark, small_dir).collect()}
    found = {tuple(r)[:4]: r["value"] for r in stored.collect()}
    assert want and found.keys() == want.keys() and all(abs(found[k] - v) <= 1e-9 * max(1, abs(v)) for k, v in want.items())
    days = billing_jobs.bill_stored(spark, f"{tmp_path}/readings", "2025-03-05T00:00:00Z", "2025-03-05T12:00:00Z")
    plan = days._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
