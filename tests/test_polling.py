"""Polling on a stream equals a plain walk over the samples, however the stream is cut."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

from millstream.plans import ingest_jobs, stream_jobs
from millstream.sources.tables import SCHEMAS, read_table, stream_table
from millstream.streaming.polling import poll_stream, polled_values

STEP = timedelta(minutes=15)
EPOCH = datetime(1970, 1, 1)


def _tick_from(t):
    return EPOCH + -(-(t - EPOCH) // STEP) * STEP


def _polled(samples, nodes):
    """node, tick -> source time and value, tick by tick."""
    samples = sorted(samples, key=lambda r: (r["server_ts"], r["sample_id"]))
    want = {}
    for node in nodes:
        own = [r for r in samples if r["node_id"] == node and r["value"]]
        tick, at = _tick_from(own[0]["server_ts"]) if own else None, 0
        while own and tick <= samples[-1]["server_ts"]:
            while at < len(own) and own[at]["server_ts"] <= tick:
                at += 1
            want[node, tick] = (own[at - 1]["source_ts"], repr(own[at - 1]["value"]))
            tick += STEP
    return want


def _found(df):
    rows = df.collect()
    found = {(r["node_id"], r["poll_ts"]): (r["source_ts"], repr(r["value"])) for r in rows}
    assert len(found) == len(rows)
    return found


def test_polling_a_capture(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        nodes = [r["node_id"] for r in ingest_jobs.select_opcua_nodes(spark, folder).collect()]
        want = _polled(read_table(spark, folder, "node_samples").collect(), nodes)
        assert want and _found(stream_jobs.stream_poll_nodes(spark, folder)) == want


def test_polling_goes_on_after_restarts(spark, tmp_path):
    # made-up samples: times often lie exactly on a tick, and deliveries are cut between samples of the same time
    rng, t, samples = random.Random(3), datetime(2024, 1, 1, 0, 7), []
    for i in range(60):
        t += rng.choice([timedelta(0), timedelta(minutes=1), timedelta(minutes=20), _tick_from(t) - t, timedelta(hours=2)])
        value = rng.choice([None, [], [math.nan, 1.0], [float(i)], [float(i)]])
        samples.append((i, rng.choice("abcx"), None, t - timedelta(seconds=rng.randrange(5)), t, value))
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("silent",)], "node_id string")
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    assert polled_values(spark, out).count() == 0
    came = []
    for size in (0, 1, 7, 22, 30):
        part = samples[len(came):len(came) + size]
        came += part
        spark.createDataFrame(part, SCHEMAS["node_samples"]).coalesce(1).write.mode("append").parquet(src)
        query = poll_stream(stream_table(spark, src, "node_samples"), nodes, out).option("checkpointLocation", f"{tmp_path}/checkpoint")
        query.trigger(availableNow=True).start().awaitTermination()
        rows = [dict(zip(("sample_id", "node_id", "parent_id", "source_ts", "server_ts", "value"), r)) for r in came]
        assert _found(polled_values(spark, out)) == (_polled(rows, "abc") if rows else {})
    assert len(came) == 60
