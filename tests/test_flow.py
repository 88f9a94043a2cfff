"""Flow runner and user steps."""

from __future__ import annotations

import json

import pytest

from millstream.plans import flow_jobs, windows_jobs
from millstream.plans.flow import run_flow
from tests.helpers import readings


def test_unknown_step_is_rejected(spark):
    df = readings(spark, [(0, 1)])
    with pytest.raises(ValueError):
        run_flow(df, [{"name": "aggregator_ts", "config": {"default": {"method": "mean", "window_size": "5s"}}},
                      {"name": "agg", "config": {}}])


def test_taps_and_pass_through(spark):
    df = readings(spark, [(0, 1), (1, 2), (6, 3)], sensor="door").unionByName(
        readings(spark, [(0, 1), (1, 2), (6, 3)], sensor="x"))
    steps = [{"name": "tap", "config": {}},
             {"name": "aggregator_ts", "config": {"default": {"method": "mean", "window_size": "5s"},
                                                  "door": {"method": None}}}]
    out, taps = run_flow(df, steps)
    rows = out.collect()
    assert sorted(r["kind"] for r in rows) == ["raw", "raw", "raw", "window"]
    assert [r["value"] for r in rows if r["kind"] == "window"] == [1.5]
    assert list(taps) == ["0:tap"] and taps["0:tap"].count() == 6


def test_user_step_matches_plain_python(spark):
    # made-up envelope records for the test
    recs = [("t", 0, 1, json.dumps({"metadata": {"deviceID": "m1"}, "data": {"temp": [{"timestamp": "x", "value": "20"}]}})),
            ("t", 0, 2, json.dumps({"metadata": {}, "data": {"temp": [{"timestamp": "x", "value": "20"}]}})),
            ("t", 0, 3, json.dumps({"metadata": {"deviceID": "m2"}, "data": {"door": [{"timestamp": "x", "value": "open"}]}}))]
    df = spark.createDataFrame(recs, "topic string, kafka_partition int, msg_offset bigint, value string")
    got = {r["msg_offset"]: json.loads(r["value"]) for r in flow_jobs.apply_user_step(df, flow_jobs.celsius_to_kelvin_step).collect()}
    want = {}
    for _, _, off, v in recs:
        res = flow_jobs.celsius_to_kelvin_step(json.loads(v))
        if res is not None:
            want[off] = res
    assert got == want and set(got) == {1, 3}
    assert got[1]["data"]["temp"][0]["value"] == 293.15


def test_messages_step_changes_and_drops_readings(spark):
    df = readings(spark, [(0, 20), (1, 30)], sensor="temp").unionByName(readings(spark, [(0, 5)], sensor="x", device=""))
    found, _ = run_flow(df, [{"name": "messages", "config": {"step": flow_jobs.celsius_to_kelvin_step}}])
    assert sorted((r["sensor"], r["value"], r["seq"]) for r in found.collect()) == [("temp", 293.15, 0), ("temp", 303.15, 1)]


def test_shared_aggregates_are_masked(spark, small_dir):
    windows = {(r["device_id"], r["sensor"], r["window_start"]): r["value"]
               for r in windows_jobs.time_window_aggregation(spark, small_dir).collect()}
    series = {}
    for (device, sensor, start), value in sorted(windows.items(), key=lambda kv: kv[0]):
        series.setdefault((device, sensor), []).append((start, value))
    want = {}
    for (device, sensor), own in series.items():
        for i, (start, value) in enumerate(own):
            if sensor == "temp":
                masked = value if i % 5 == 4 else None
            elif sensor == "vib/rms":
                masked = min(max(sum(c < value for c in range(0, 51, 10)), 1), 5)
            elif i >= len(own) // 5 * 5:
                masked = None
            elif sensor == "pressure":
                masked = "noise"
            else:
                masked = min(max(value, 3), 7)
            if masked is not None:
                want[device, sensor, start] = masked
    got = {(r["device_id"], r["sensor"], r["window_start"]): r["value"]
           for r in flow_jobs.share_masked_aggregates(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    noise = {k: got[k] - windows[k] for k, v in want.items() if v == "noise"}
    assert all(abs(got[k] - v) < 1e-9 for k, v in want.items() if v != "noise")
    assert all(abs(d - round(d)) < 1e-6 and 1 <= round(d) <= 99 for d in noise.values()) and len({round(d) for d in noise.values()}) > 3
