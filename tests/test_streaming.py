"""Streaming jobs equal their batch definitions or simulations in arrival order, also after restarts."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millstream.operators import billing
from millstream.plans import anonymize_jobs, billing_jobs, stream_jobs
from millstream.sources.tables import read_table, stream_table
from tests import brute
from tests.helpers import readings

KEY = ["topic", "kafka_partition", "seq", "sensor", "pos"]


def test_stream_on_change_matches_arrival_order_simulation(spark, small_dir):
    last, want = {}, set()
    for r in read_table(spark, small_dir, "node_samples").orderBy("server_ts", "sample_id").collect():
        if last.get(r["node_id"], "none yet") != repr(r["value"]):  # as text, so that NaN equals NaN
            last[r["node_id"]] = repr(r["value"])
            want.add(r["sample_id"])
    got = [r["sample_id"] for r in stream_jobs.stream_on_change(spark, small_dir).collect()]
    assert len(got) == len(want) and set(got) == want


AGGREGATOR = {"spindle.speed": ("median", 5_000_000), "temp": ("last", 5_000_000)}


def _simulated(folder, config, default):
    readings = brute.envelope_readings(pd.read_parquet(os.path.join(folder, "envelope_msgs.parquet")))
    return brute.stream_time_windows(readings, config, default)


def _windows(rows):
    return {(r["device_id"], r["sensor"], int(pd.Timestamp(r["window_start"]).value // 1000)): (r["value"], r["n"]) for r in rows}


def _same(got, want):
    return set(got) == set(want) and all(abs(got[k][0] - v) < 1e-9 and got[k][1] == n for k, (v, n) in want.items())


def test_stream_aggregator_matches_arrival_order_simulation(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        want, counts = _simulated(folder, AGGREGATOR, ("mean", 5_000_000))
        assert _same(_windows(stream_jobs.stream_time_window_aggregation(spark, folder).collect()), want)
        found = {(r["device_id"], r["sensor"]): (r["readings"], r["late"])
                 for r in stream_jobs.stream_aggregator_late_counts(spark, folder).collect()}
        assert found == {series: c[:2] for series, c in counts.items()}
        for series, (readings, late, still_open) in counts.items():  # what came is late, in a window or in an open one
            assert readings - late == sum(n for (d, s, _), (_, n) in want.items() if (d, s) == series) + still_open


def _in_pieces(spark, small_dir, folder, jobs, pieces=3):
    """Run jobs after each of several deliveries; every delivery repeats some records of the one before."""
    msgs = read_table(spark, small_dir, "envelope_msgs").toPandas().sort_values(["kafka_ts", "topic", "kafka_partition", "msg_offset"])
    size = -(-len(msgs) // pieces)
    for at in range(0, len(msgs), size):
        part = pd.concat([msgs.iloc[max(0, at - 20):at], msgs.iloc[at:at + size]])
        part["kafka_ts"] = part["kafka_ts"].astype("datetime64[us]")
        os.makedirs(f"{folder}/in", exist_ok=True)
        part.to_parquet(f"{folder}/in/{at:09}.parquet", index=False)
        stream_jobs.follow_records(stream_table(spark, f"{folder}/in", "envelope_msgs"), f"{folder}/out", jobs)


def test_stream_blocks_and_masks_follow_arrival(spark, small_dir):
    readings = brute.envelope_readings(pd.read_parquet(os.path.join(small_dir, "envelope_msgs.parquet")))
    readings = readings.assign(us=readings["ts"].map(lambda t: pd.Timestamp(t).value // 1000)).sort_values([*brute.ARRIVAL, "us"])
    numeric = readings[readings["value"].notna()]
    blocks = {}
    for (device, sensor), g in numeric.groupby(["device_id", "sensor"]):
        method, n = {"spindle.speed": ("median", 5), "pressure": ("last", 3)}.get(sensor, ("mean", 5))
        for k in range(len(g) // n):
            own = g["value"].tolist()[k * n:(k + 1) * n]
            blocks[device, sensor, k] = own[-1] if method == "last" else getattr(np, method)(own)
    got = {(r["device_id"], r["sensor"], r["block"]): r["value"] for r in stream_jobs.stream_count_windows(spark, small_dir).collect()}
    assert got.keys() == blocks.keys() and all(abs(got[k] - v) < 1e-9 for k, v in blocks.items())

    key = ["topic", "kafka_partition", "seq", "sensor", "pos"]
    original = {tuple(getattr(r, c) for c in key): r.value for r in readings.itertuples()}
    rows = {tuple(r[c] for c in key): r for r in stream_jobs.stream_anonymizer(spark, small_dir).collect()}
    noisy = [(r["value"] - original[k]) for k, r in rows.items() if r["sensor"] == "pressure"]
    assert noisy and all(abs(d - round(d)) < 1e-6 and 1 <= round(d) <= 99 for d in noisy) and len({round(d) for d in noisy}) > 5
    kept = {k for k in rows if k[3] == "temp"}
    want = set()
    for _, g in numeric[numeric["sensor"] == "temp"].groupby("device_id"):
        want |= {tuple(getattr(r, c) for c in key) for r in list(g.itertuples())[4::5]}
    assert kept == want
    # the batch job gives a reading the same noise, so that comparing the two outputs reveals nothing
    batch = {tuple(r[c] for c in key): r["value"] for r in anonymize_jobs.anonymize_readings(spark, small_dir).collect()}
    both = [k for k in rows if k in batch and k[3] == "pressure"]
    assert both and all(rows[k]["value"] == batch[k] for k in both)


def test_bills_differ_only_where_readings_came_late(spark, small_dir):
    rows = stream_jobs.billing_late_impact(spark, small_dir).collect()
    full = {r["device_id"] for r in billing_jobs.pay_per_use_billing(spark, small_dir).collect()}
    readings = brute.envelope_readings(pd.read_parquet(os.path.join(small_dir, "envelope_msgs.parquet")))
    sensors = billing.billing_sensors(billing_jobs.BILLING_CONFIG)
    accepted = brute.accepted_billing_readings(readings, sensors).groupby("device_id").size()
    came = readings[readings.sensor.isin(sensors) & readings.value.notna()].groupby("device_id").size()
    assert full <= {r["device_id"] for r in rows}
    for r in rows:
        assert r["dropped"] == came[r["device_id"]] - accepted[r["device_id"]]
        if not r["dropped"]:
            assert r["live_end"] == r["full_end"] and abs(r["live_total"] - r["full_total"]) < 1e-6 * r["full_total"]


def test_stream_billing_equals_batch_over_accepted_readings(spark, small_dir):
    from millstream.plans.billing_jobs import BILLING_CONFIG
    msgs = pd.read_parquet(os.path.join(small_dir, "envelope_msgs.parquet"))
    acc = brute.accepted_billing_readings(brute.envelope_readings(msgs), billing.billing_sensors(BILLING_CONFIG))
    acc = acc.assign(ts=pd.to_datetime(acc["ts"]).dt.tz_convert("UTC").dt.tz_localize(None))
    df = spark.createDataFrame(acc[["topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts", "value"]])
    want = {(r["device_id"], r["window_end"], r["kpi"]): r["value"] for r in billing.pay_per_use(df, BILLING_CONFIG).collect()}
    got = {(r["device_id"], r["window_end"], r["kpi"]): r["value"]
           for r in stream_jobs.stream_pay_per_use(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - v) <= 1e-6 * max(1.0, abs(v)) for k, v in want.items())


def test_native_windows_emit_after_watermark(spark, tmp_path):
    from millstream.streaming.native import windowed_aggregate
    from tests.helpers import readings
    df = readings(spark, [(0, 1), (1, 3), (6, 5), (30, 7)])
    src = str(tmp_path / "in")
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    q = (windowed_aggregate(stream, "5 seconds", "10 seconds").writeStream.format("memory")
         .queryName("native_windows_test").outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = spark.sql("SELECT * FROM native_windows_test ORDER BY window_start").collect()
    # the watermark (30 s - 10 s) closes [0, 5) and [5, 10); [30, 35) stays open
    assert [(r["value"], r["n"]) for r in rows] == [(2.0, 2), (5.0, 1)]


def _shuffled(job, rows) -> str:
    """The columns that a job's shuffle carries."""
    plan = job(rows.withColumn("state", F.lit(None).cast("string")))._jdf.queryExecution().optimizedPlan().toString()
    return plan.split("RepartitionByExpression")[1].splitlines()[1]


@pytest.mark.parametrize("job", [stream_jobs.count_windows, stream_jobs.time_windows, stream_jobs.hourly_windows],
                         ids=lambda job: job.__name__)
def test_windows_are_found_without_the_readings_texts(spark, job):
    columns = _shuffled(job, readings(spark, [(0, 1)]))
    assert "value#" in columns and "value_text" not in columns


def test_stream_grading_equals_batch(spark, small_dir):
    from millstream.plans import rules_jobs
    got, want = (sorted(map(repr, f(spark, small_dir).collect())) for f in (stream_jobs.stream_grade_parts, rules_jobs.grade_parts))
    assert got == want


def test_late_readings_are_kept_without_metadata(spark, small_dir, monkeypatch):
    seen, late = set(), stream_jobs.late_readings_of_batch
    monkeypatch.setattr(stream_jobs, "late_readings_of_batch", lambda rows, most: seen.update(rows.columns) or late(rows, most))
    assert stream_jobs.stream_late_readings(spark, small_dir).count() > 0
    assert "device_id" in seen and not seen & {"metadata", "value_text"}
