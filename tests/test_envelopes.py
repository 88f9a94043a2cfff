"""Envelope parsing against the brute-force parser, plus hand-made odd records."""

from __future__ import annotations

import json
import math
import os
import re

import pandas as pd
from millstream.sources import envelopes
from tests import brute

KEY = ["topic", "kafka_partition", "seq", "sensor", "pos"]


def test_reasons_of_made_up_records(spark):
    # made-up bus records covering every reject reason
    rows = [
        ("t", 0, 1, "k", None),
        ("t", 0, 2, "k", ""),
        ("t", 0, 3, "k", '{"data": {"a": [{"timestamp": "2025'),
        ("t", 0, 4, "k", '{"metadata": {}, "data": [{"timestamp": "2025-03-03T00:00:00", "value": 1}]}'),
        ("t", 0, 5, "k", '{"data": {"a": [{"timestamp": "2025-03-03T00:00:00:12345", "value": 1}]}}'),
        ("t", 0, 6, '"dev-q"', '{"metadata": {}, "data": {"a": [{"timestamp": "2025-03-03 00:00:00", "value": "34,5"}]}}'),
        ("t", 0, 6, '"dev-q"', '{"metadata": {}, "data": {"a": [{"timestamp": "2025-03-03 00:00:00", "value": "34,5"}]}}'),
    ]
    msgs = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset bigint, msg_key string, value string") \
        .withColumn("kafka_ts", __import__("pyspark.sql.functions", fromlist=["x"]).current_timestamp())
    stats = {r["reason"]: (r["records"], r["received_copies"]) for r in envelopes.message_stats(msgs).collect()}
    assert stats == {"null_value": (1, 1), "empty": (1, 1), "bad_json": (1, 1), "bad_shape": (1, 1),
                     "bad_timestamp": (1, 1), "ok": (1, 2)}
    readings, rejects = envelopes.parse_envelopes(msgs)
    r = readings.collect()
    assert len(r) == 1 and r[0]["device_id"] == "dev-q" and r[0]["value"] is None and r[0]["value_text"] == "34,5"
    assert rejects.count() == 5


def test_missing_keys_and_device_types_of_made_up_records(spark):
    # made-up bus records: keys left out, a null value, a number and a numeric text as device
    ok = '{"timestamp": "2025-03-03T00:00:00", "value": null}'
    rows = [("t", 0, 1, "k", '{"data": {"a": [{"timestamp": "2025-03-03T00:00:00"}]}}'),
            ("t", 0, 2, "k", '{"data": {"a": [{"value": 1}]}}'),
            ("t", 0, 3, "k", '{"metadata": {"deviceID": 17}, "data": {"a": [%s]}}' % ok),
            ("t", 0, 4, "k", '{"metadata": {"deviceID": "17"}, "data": {"a": [%s]}}' % ok)]
    msgs = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset bigint, msg_key string, value string")
    got = {r["msg_offset"]: (r["reason"], r["device_id"]) for r in envelopes.classify_records(msgs).collect()}
    assert got == {1: ("bad_shape", "k"), 2: ("bad_shape", "k"), 3: ("ok", "k"), 4: ("ok", "17")}


def test_text_behind_the_object_of_a_made_up_record(spark):
    good = '{"metadata": {}, "data": {"a": [{"timestamp": "2025-03-03T00:00:00", "value": 1}]}}'
    rows = [("t", 0, i, "k", good + more) for i, more in enumerate(["", " \n", " x", good, "," + good, "]"])]
    msgs = spark.createDataFrame(rows, "topic string, kafka_partition int, msg_offset bigint, msg_key string, value string")
    got = {r["msg_offset"]: r["reason"] for r in envelopes.classify_records(msgs).collect()}
    assert got[0] == got[1] == "ok" and all(got[i] in ("bad_json", "bad_shape") for i in range(2, 6)), got


def _recovered(msgs):
    """Readings of repaired records by plain Python, over the brute-force parser."""
    rows, faults = [], {}
    for r in msgs.drop_duplicates(["topic", "kafka_partition", "msg_offset"]).itertuples(index=False):
        try:
            obj = json.loads(r.value)
            data, listed = obj["data"], isinstance(obj["data"], list)
            if listed:
                joined = {}
                for part in data:
                    for sensor, own in part.items():
                        joined[sensor] = joined.get(sensor, []) + own
                data = joined
            wrong = 0
            for own in data.values():
                for reading in own:
                    new = re.sub(r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d):(\d{1,6})$", r"\1.\2", reading["timestamp"])
                    wrong += new != reading["timestamp"]
                    reading["timestamp"] = new
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
        if listed or wrong:
            faults[r.topic, r.kafka_partition, r.msg_offset] = "both" if listed and wrong else "data_list" if listed else "timestamp"
            rows.append(r._replace(value=json.dumps({**obj, "data": data})))
    found = brute.envelope_readings(pd.DataFrame(rows, columns=msgs.columns)) if rows else []
    return {(r.topic, r.kafka_partition, r.seq, r.sensor, r.pos): (r.device_id, None if pd.isna(r.value) else r.value, faults[r.topic, r.kafka_partition, r.seq])
            for r in found.itertuples(index=False)} if rows else {}
