"""Field data on the message bus, and sending each row once."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from millstream.plans import bus_jobs, ingest_jobs, outputs
from millstream.sources.envelopes import envelope_readings
from millstream.sources.tables import read_table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_messages_give_back_every_reading(spark, folder, request):
    base = request.getfixturevalue(folder)
    sent = bus_jobs.producers_to_bus(spark, base)
    numbered = sent.withColumn("msg_offset", F.xxhash64("source", "ref")).selectExpr(
        "'edge.raw' topic", "0 kafka_partition", "msg_offset", "msg_key", "value", "current_timestamp() kafka_ts")
    got = sorted(map(repr, envelope_readings(numbered).select("device_id", "sensor", "ts", "value").collect()))
    unified = ingest_jobs.unified_readings(spark, base).where("source in ('mqtt', 'modbus', 'opcua')")
    finite = F.when(~F.isnan("value") & (F.abs("value") != math.inf), F.col("value")).alias("value")
    assert got == sorted(map(repr, unified.select("device_id", "sensor", "ts", finite).collect()))
    assert sorted(map(repr, sent.select("source", "ref").collect())) == sorted(map(repr, unified.select("source", "ref").collect()))


def test_values_keep_their_kind(spark):
    # made-up metering values for the test: a number, text and nothing
    rows = spark.sql("""select 1L msg_id, 'a "b"' device_id, 'x.y' sensor, 'loc' location, 'kWh' measurement, timestamp'2025-03-03 01:02:03' ts,
        v.value, v.value_text, 'p' provider_id, 's' stream_id
        from values (cast(2.5 as double), '2.5'), (null, 'open'), (null, null) v(value, value_text)""")
    found = [json.loads(r["value"]) for r in bus_jobs.metering_messages(rows).collect()]
    assert [m["data"]["x.y"][0]["value"] for m in found] == [2.5, "open", None]
    assert found[0]["metadata"] == {'a "b"': {"id": "p", "location": "loc", "dataStreams": {"x.y": {"id": "s", "measurement": "kWh"}}}}


def test_masked_aggregates_are_posted_once(spark, small_dir, tmp_path):
    def sender(url, body):
        import uuid
        (tmp_path / "posts").mkdir(exist_ok=True)
        (tmp_path / "posts" / uuid.uuid4().hex).write_bytes(body)

    for _ in range(2):
        outputs.share_masked(spark, small_dir, "http://third-party", sender=sender, ledger=f"{tmp_path}/ledger")
    posts = [json.loads((tmp_path / "posts" / name).read_bytes()) for name in os.listdir(tmp_path / "posts")]
    from millstream.plans import flow_jobs
    assert len(posts) == flow_jobs.share_masked_aggregates(spark, small_dir).count() and set(posts[0]) == {"data", "metadata"}


def test_tags_name_the_first_provider_of_a_stream(spark, small_dir):
    catalog = [r.asDict() for r in read_table(spark, small_dir, "stream_catalog").collect()]
    topics = {r["msg_id"]: r["topic"] for r in read_table(spark, small_dir, "mqtt_msgs").collect()}
    rows = ingest_jobs.derive_tags(spark, small_dir).collect()
    for r in rows:
        own = [c for c in catalog if c["topic"] == topics[r["msg_id"]]]
        own = [c for c in own if c["mapping_pos"] == min(x["mapping_pos"] for x in own) and c["stream_title"] == r["field"]]
        first = min(own, key=lambda c: c["provider_id"])
        assert (r["location"], r["provider"]) == (first["location"], first["provider_title"])
    assert rows
