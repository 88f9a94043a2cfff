"""Writers with injected senders and the path mapper's list handling."""

from __future__ import annotations

import json
import os
import re

import pytest

from millstream.plans import billing_jobs, outputs
from millstream.plans.flow import run_flow
from millstream.sinks import documents, points
from millstream.sources.tables import read_table
from tests.helpers import T0


def _file_sender(folder):
    def send(url, body):
        import uuid
        with open(os.path.join(folder, uuid.uuid4().hex), "wb") as fh:
            fh.write(url.encode() + b"\n" + body)
    return send


def test_points_are_posted_in_batches(spark, tmp_path):
    from datetime import timedelta
    rows = [("machine_data", "dev 1", "a,b", T0 + timedelta(seconds=i), float(i)) for i in range(7)]
    pts = spark.createDataFrame(rows, "measurement string, device string, field string, time timestamp, value double")
    points.write_points_http(pts.coalesce(1), "http://store:8086", "plant", batch_size=3,
                             sender=_file_sender(str(tmp_path)))
    bodies = [open(os.path.join(tmp_path, f), "rb").read().decode().split("\n", 1) for f in os.listdir(tmp_path)]
    writes = [b for u, b in bodies if "/write?db=plant" in u]
    assert any("CREATE+DATABASE+plant" in u for u, _ in bodies)
    lines = [ln for b in writes for ln in b.split("\n")]
    assert len(writes) == 3 and len(lines) == 7
    assert lines[0].startswith("machine_data,device=dev\\ 1 a\\,b=")


def test_failed_posts_are_counted(spark):
    recs = spark.createDataFrame([(json.dumps({"data": {}, "metadata": {}}),)] * 4, "value string")
    bodies = documents.to_webhook_bodies(recs)

    def flaky(url, body):
        raise OSError("made-up network failure for the test")
    assert documents.post_bodies(bodies, "http://hook", sender=flaky) == 4


def test_masked_values_are_published(spark, small_dir, tmp_path):
    outputs.publish_masked(spark, small_dir, str(tmp_path))
    text = "".join(r[0] for r in spark.read.text(f"{tmp_path}/edge.anonymized").limit(50).collect())
    assert re.search(r'value[\\"]*: ?[\\"]*-?[0-9]', text)


def test_a_sink_without_a_writer_is_an_error(spark):
    with pytest.raises(ValueError):
        run_flow(spark.range(1), [{"name": "influxdbconnector"}], write=True)


def test_jobs_with_tables_add_nothing_when_run_again(spark, small_dir, tmp_path):
    for job, names in ((outputs.ingest_envelopes, ("readings", "quarantine")), (outputs.csv_ingest, ("csv_readings", "csv_quarantine")),
                       (outputs.mqtt_ingest, ("mqtt_readings", "mqtt_quarantine")),
                       (outputs.foreign_ingest, ("foreign_points", "foreign_quarantine"))):
        counts = []
        for _ in range(2):
            job(spark, small_dir, str(tmp_path))
            counts.append([spark.read.schema("msg_id long").parquet(f"{tmp_path}/{name}").count() for name in names])
        assert counts[0] == counts[1] and counts[0][0]


def test_kpis_are_published_per_device_and_window(spark, small_dir, tmp_path):
    outputs.publish_kpis(spark, small_dir, str(tmp_path))
    want = {(r["device_id"], r["kpi"], r["value"]) for r in billing_jobs.pay_per_use_billing(spark, small_dir).collect()}
    sent = [json.loads(r["value"]) for r in spark.read.json(f"{tmp_path}/edge.billing").collect()]
    got = {(e["metadata"]["deviceID"], kpi, x["value"]) for e in sent for kpi, xs in e["data"].items() for x in xs}
    assert got == want and all(len(e["data"]) == 11 for e in sent)


def test_rule_sets_are_published_with_rejects_of_both(spark, small_dir, tmp_path):
    facts = read_table(spark, small_dir, "fact_msgs")
    # a made-up product without its fields
    facts.unionByName(facts.limit(1).selectExpr("-1L msg_id", "'shop.products.raw' topic", "'{}' body", "kafka_ts")).write.parquet(
        f"{tmp_path}/fact_msgs.parquet")
    outputs.publish_rule_sets(spark, str(tmp_path), str(tmp_path))
    sent = spark.read.json(f"{tmp_path}/rule_sets")
    assert {r["topic"] for r in sent.select("topic").distinct().collect()} == {"quality.parts.graded", "shop.products.checked"}
    topics = {r["topic"] for r in spark.read.parquet(f"{tmp_path}/rule_sets_quarantine").select("topic").distinct().collect()}
    assert "shop.products.raw" in topics and len(topics) > 1
