"""Reports on sensors, masking, metering streams and plant areas against plain versions."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from millstream.plans import anonymize_jobs, ingest_jobs
from millstream.sources.envelopes import envelope_readings
from millstream.sources.tables import read_table
from tests import brute


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_masking_report(spark, folder):
    key = ["topic", "kafka_partition", "seq", "sensor", "pos"]
    original = {tuple(r[c] for c in key): r["value"] for r in envelope_readings(read_table(spark, folder, "envelope_msgs")).collect()}
    total, published, unchanged = Counter(k[3] for k in original), Counter(), Counter()
    for r in anonymize_jobs.anonymize_readings(spark, folder).collect():
        published[r["sensor"]] += 1
        unchanged[r["sensor"]] += r["value"] is not None and r["value"] == original[tuple(r[c] for c in key)]
    rows = anonymize_jobs.masking_report(spark, folder).collect()
    assert len(rows) == len(total)
    for r in rows:
        s = r["sensor"]
        assert (r["readings"], r["published"], r["unchanged"]) == (total[s], published[s], unchanged[s])
        assert r["unchanged_share"] == (unchanged[s] / published[s] if published[s] else None)
        assert s != "pressure" or r["unchanged"] == 0
        assert s != "temp" or r["unchanged"] == r["published"]


def test_metering_stream_audit(spark, folder):
    msgs, catalog = _table(folder, "mqtt_msgs"), _table(folder, "stream_catalog")
    converted, _ = brute.mqtt_convert(msgs, catalog)
    listed = set(zip(catalog.topic, catalog.provider_id, catalog.stream_id))
    streams = {k: [0, 0, None] for k in listed}
    for r in msgs.itertuples():
        try:
            body = json.loads(bytes(r.payload).decode("utf-8", errors="ignore"))["body"]
            ids = body["dataProviderId"], body["id"]
        except (ValueError, KeyError, TypeError):
            continue
        if None not in ids:
            seen = streams.setdefault((r.topic, *map(str, ids)), [0, 0, None])
            seen[0] += 1
            seen[1] += int(r.msg_id) in converted
            seen[2] = max(filter(None, (seen[2], r.received_at.tz_localize(None))))
    want = {k: (*v, "unlisted" if k not in listed else "silent" if not v[0] else "active" if v[1] else "unused") for k, v in streams.items()}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in ingest_jobs.metering_stream_audit(spark, folder).collect()} == want


def _metering_points(messages):
    """msg_id, position -> milliseconds, value and ids, for (msg_id, text) messages."""
    want = {}
    for msg_id, text in messages:
        try:
            body = json.loads(text)["body"]
            t, val = body["timestamp"], body["value"]["val"]
        except (ValueError, KeyError, TypeError):
            continue
        ms = brute.parse_ts(t).timestamp() * 1000 if isinstance(t, str) and brute.parse_ts(t) else math.floor(t) if type(t) in (int, float) else None
        for i, v in enumerate(val if isinstance(val, list) else [val]):
            if ms is not None and brute.value_of(v) is not None:
                want[msg_id, i] = (ms, brute.value_of(v), *(None if body.get(k) is None else str(body[k]) for k in ("dataProviderId", "id")))
    return want


def _found_points(rows):
    return {(r["msg_id"], r["elem"]): (r["ms"], r["value"], r["provider_id"], r["stream_id"])
            for r in rows.selectExpr("*", "unix_micros(time) / 1000 ms").collect()}


def test_metering_points_by_path(spark, folder):
    msgs = _table(folder, "mqtt_msgs")
    want = _metering_points((r.msg_id, bytes(r.payload).decode("utf-8", errors="ignore")) for r in msgs.itertuples())
    assert want and _found_points(ingest_jobs.metering_points_by_path(spark, folder)) == want


def test_metering_points_of_odd_messages(spark, tmp_path):
    # made-up messages: lists, missing keys and ids, times as text, out of range or of another type, values that aren't numbers
    bodies = [{"timestamp": 1700000000123, "value": {"val": [1, "2.5", None, "x", True]}, "id": 7}, {"timestamp": 1700000000123.9, "value": {"val": "3"}},
              {"timestamp": "2024-01-01T00:00:00.5", "value": {"val": 4}, "dataProviderId": "p"}, {"timestamp": "soon", "value": {"val": 4}},
              {"timestamp": True, "value": {"val": 4}}, {"value": {"val": 4}}, {"timestamp": 5, "value": {}}, {"timestamp": 5, "value": 3}, None]
    texts = [*(json.dumps({"body": b}) for b in bodies), "[]", "no json", ""]
    rows = [(i, "t", bytearray(t.encode()), None) for i, t in enumerate(texts)]
    far = (99, "t", bytearray(b'{"body": {"timestamp": 1e300, "value": {"val": 1}}}'), None)
    spark.createDataFrame([*rows, far], "msg_id bigint, topic string, payload binary, received_at timestamp").write.parquet(f"{tmp_path}/mqtt_msgs.parquet")
    assert _found_points(ingest_jobs.metering_points_by_path(spark, str(tmp_path))) == _metering_points(enumerate(texts))
    bad = {(r["msg_id"], r["reason"]) for r in ingest_jobs.metering_points(spark, str(tmp_path))[1].collect()}
    assert {(3, "bad_time"), (10, "not_json"), (99, "bad_time")} <= bad


def test_plant_area_status(spark, folder):
    parent = {r["node_id"]: r["parent_id"] for r in read_table(spark, folder, "node_tree").collect()}
    times = defaultdict(list)
    for r in read_table(spark, folder, "node_samples").collect():
        if r["value"]:
            times[r["node_id"]].append(r["source_ts"])
    below = defaultdict(list)
    for r in ingest_jobs.select_opcua_nodes(spark, folder).collect():
        area = parent[r["node_id"]]
        while area is not None:
            below[area].append(times.get(r["node_id"], []))
            area = parent.get(area)
    paths = {r["node_id"]: r["path"] for r in ingest_jobs.opcua_node_paths(spark, folder).collect()}
    want = {area: (paths[area], len(own), sum(map(bool, own)), sum(map(len, own)), max((max(t) for t in own if t), default=None),
                   min((max(t) for t in own if t), default=None)) for area, own in below.items()}
    assert want and {r["node_id"]: tuple(r)[1:] for r in ingest_jobs.plant_area_status(spark, folder).collect()} == want
