"""Window, billing and polling jobs compared with single-machine versions on the small tables."""

from __future__ import annotations

import os

import pandas as pd

from millstream.plans import billing_jobs, ingest_jobs, windows_jobs
from tests import brute


def _us(ts):
    return int(pd.Timestamp(ts).value // 1000)


def _readings(folder):
    return brute.envelope_readings(pd.read_parquet(os.path.join(folder, "envelope_msgs.parquet")))


def test_time_window_aggregation(spark, small_dir):
    want = brute.time_windows(_readings(small_dir), {"spindle.speed": ("median", 5), "temp": ("last", 5)},
                              ("mean", 5))
    got = {(r["device_id"], r["sensor"], _us(r["window_start"])): (r["method"], r["value"], r["n"])
           for r in windows_jobs.time_window_aggregation(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (m, v, n) in want.items():
        assert got[k][0] == m and got[k][2] == n and abs(got[k][1] - v) < 1e-9


def test_count_window_aggregation(spark, small_dir):
    want = brute.count_windows(_readings(small_dir), {"spindle.speed": ("median", 5), "pressure": ("last", 3)},
                               ("mean", 5))
    got = {(r["device_id"], r["sensor"], r["block"]): (_us(r["ts"]), r["method"], r["value"])
           for r in windows_jobs.count_window_aggregation(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, (ts, m, v) in want.items():
        assert got[k][0] == ts and got[k][1] == m and abs(got[k][2] - v) < 1e-9


def test_pay_per_use_billing(spark, small_dir):
    want = brute.billing(_readings(small_dir), 3600)
    got = {(r["device_id"], _us(r["window_end"]), r["kpi"]): r["value"]
           for r in billing_jobs.pay_per_use_billing(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)), (k, got[k], v)


def test_sample_at_ticks(spark, small_dir):
    want = brute.sample_at_ticks(pd.read_parquet(os.path.join(small_dir, "node_samples.parquet")), 900)
    got = {(r["node_id"], _us(r["poll_ts"])): _us(r["source_ts"])
           for r in ingest_jobs.sample_at_ticks(spark, small_dir).collect()}
    assert got == want
