"""Production entry points that run a job and write its outputs.

The query functions of the other plan modules return DataFrames; these
functions add the writes each job is responsible for (tables, quarantine,
topics, stores). Topic writes go to Kafka when ``kafka_servers`` is given and
to JSON files under the output folder otherwise.

Nothing under the output folder is deleted or overwritten. Tables take only the rows they
don't hold yet, and a ledger beside each topic and store names what was sent. So a job can run
again after a failure or over a capture that has grown, and sends only the rest.
Folders of results must not exist yet.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.plans import (anonymize_jobs, billing_jobs, bus_jobs, envelope_jobs, flow_jobs, ingest_jobs, rules_jobs,
                              sink_jobs, stream_jobs, windows_jobs)
from millstream.plans.flow import run_flow, write_files
from millstream.plans.common import readings
from millstream.sinks import envelopes as env_sink
from millstream.session import table_path
from millstream.sinks import documents as bodies
from millstream.sinks import points, tables, topics
from millstream.sinks.ledger import send_once
from millstream.sources import foreign_json, mqtt, wide_csv
from millstream.sources.envelopes import READING_KEY, RECORD_KEY
from millstream.sources.tables import captured_stream, read_table, stream_table
from millstream.streaming.topics import TABLE_SCHEMA, table_rows

HOURLY_KEY = ["device_id", "sensor", "window_start"]


def ingest_envelopes(spark: SparkSession, base: str, out: str) -> None:
    """Readings table (date-partitioned) and quarantine of the envelope capture."""
    tables.write_readings_table(envelope_jobs.ingest_envelopes(spark, base), f"{out}/readings", READING_KEY)
    tables.write_quarantine(envelope_jobs.envelope_rejects(spark, base), f"{out}/quarantine", RECORD_KEY)


def recover_envelopes(spark: SparkSession, base: str, out: str) -> None:
    """Readings of repaired records go to the readings table; ``recovered`` names their records, the rest stays quarantined.

    Nothing is deleted from the quarantine: a record is still open if ``recovered`` doesn't name it (``open_quarantine``).
    """
    found = envelope_jobs.recovered_readings(read_table(spark, base, "envelope_msgs"))
    tables.write_readings_table(found.drop("fault"), f"{out}/readings", READING_KEY)
    records = found.select("topic", "kafka_partition", F.col("seq").alias("msg_offset"), "fault").distinct()
    tables.not_written(records, f"{out}/recovered", RECORD_KEY).write.mode("append").parquet(f"{out}/recovered")


def open_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined records that haven't been recovered."""
    return tables.not_written(spark.read.parquet(f"{out}/quarantine"), f"{out}/recovered", RECORD_KEY)


def follow_envelopes(spark: SparkSession, base: str, out: str) -> None:
    """As ``ingest_envelopes`` for a capture that grows: takes the files added since the last run, 100 at a time."""
    stream = stream_table(spark, table_path(base, "envelope_msgs"), "envelope_msgs", max_files=100)
    writer = stream_jobs.ingest_stream(stream, out).option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def unified_readings(spark: SparkSession, base: str, out: str) -> None:
    """One date-partitioned readings table from every source."""
    tables.write_readings_table(ingest_jobs.unified_readings(spark, base), f"{out}/unified_readings", ["source", "ref"])


def dedup_capture(spark: SparkSession, base: str, out: str) -> None:
    """The de-duplicated capture, for replay into other jobs."""
    envelope_jobs.dedup_envelope_records(spark, base).write.parquet(f"{out}/capture")


def _publish(records: DataFrame, out: str, name: str, kafka_servers: str | None) -> None:
    """Records a topic doesn't hold yet. ``ref`` tells equal records apart; without it, equal ones are the same record."""
    ref = F.col("ref") if "ref" in records.columns else F.sha2(F.to_json(F.struct("topic", "key", "value")), 256)
    send_once(records.withColumn("ref", ref), ["ref"], f"{out}/{name}_sent",
              lambda part: env_sink.write_topic(part.drop("ref"), f"{out}/{name}", kafka_servers), parts=20 if kafka_servers else 1)


def hourly_windows(spark: SparkSession, base: str, out: str) -> None:
    """Hourly aggregates as the stream gives them, and again where late readings have changed them since.

    Nothing is rewritten: a correction is a further row with more readings, and ``stored_windows`` takes the one with most.
    """
    folder = f"{out}/hourly"
    stream_jobs.follow_records(captured_stream(spark, base, "envelope_msgs"), folder, {"windows": stream_jobs.hourly_windows})
    found = table_rows(spark, f"{folder}/windows", stream_jobs.WINDOW_SCHEMA)
    stored = [*HOURLY_KEY, "method", "value", "n"]
    taken = table_rows(spark, f"{folder}/readings", TABLE_SCHEMA).where("reason = 'ok'")
    for rows in (found.where("kind = 'window'"), stream_jobs.corrected_windows(taken, found)):
        tables.not_written(rows.select(*stored), f"{out}/hourly_windows", [*HOURLY_KEY, "n"]).write.mode("append").parquet(f"{out}/hourly_windows")


def stored_windows(spark: SparkSession, out: str) -> DataFrame:
    """The hourly aggregates as last corrected."""
    rows = spark.read.parquet(f"{out}/hourly_windows")
    last = rows.groupBy(*HOURLY_KEY).agg(F.max_by(F.struct("method", "value", "n"), "n").alias("_w"))
    return last.select(*HOURLY_KEY, "_w.*")


def threshold_limits(spark: SparkSession, base: str, out: str) -> None:
    """Proposed limits of every sensor as configuration entries of the anonymiser (``anonymize_jobs.read_config``)."""
    anonymize_jobs.limits_config(anonymize_jobs.propose_threshold_limits(spark, base)).write.json(f"{out}/threshold_limits")


def publish_field_data(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Modbus, OPC UA and metering data as envelopes on the input topic; metering messages without a stream to the quarantine."""
    found = bus_jobs.producers_to_bus(spark, base).select(
        F.lit("edge.raw").alias("topic"), F.col("msg_key").alias("key"), "value", F.concat_ws(":", "source", "ref").alias("ref"))
    _publish(found, out, "edge.raw", kafka_servers)
    classified = mqtt.classify_messages(read_table(spark, base, "mqtt_msgs"), read_table(spark, base, "stream_catalog"))
    tables.write_quarantine(mqtt.rejects(classified), f"{out}/mqtt_quarantine", ["msg_id"])


def publish_windows(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Window results as envelopes on the aggregator's output topic."""
    recs = topics.window_envelopes(windows_jobs.time_window_aggregation(spark, base))
    _publish(recs.withColumn("topic", F.lit("edge.aggregated")), out, "edge.aggregated", kafka_servers)


def publish_masked(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Masked readings packed into envelopes on the anonymiser's output topic."""
    masked = anonymize_jobs.anonymize_readings(spark, base).withColumn("metadata", F.lit("{}"))
    masked = masked.withColumn("value_text", F.coalesce(F.col("value").cast("string"), "value_text"))
    recs = env_sink.to_topic_records(env_sink.pack_envelopes(masked), "edge.anonymized")
    _publish(recs, out, "edge.anonymized", kafka_servers)


def publish_kpis(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Billing KPIs as envelopes, one for each device and window."""
    recs = sink_jobs.billing_kpi_envelopes(spark, base).select(F.lit("edge.billing").alias("topic"), F.col("device_id").alias("key"), "value")
    _publish(recs, out, "edge.billing", kafka_servers)


def publish_graded(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Graded parts on their output topic; invalid records to the quarantine."""
    facts = read_table(spark, base, "fact_msgs")
    graded = rules_jobs.graded_parts(facts)
    recs = topics.record_messages(graded, rules_jobs.PART_COLUMNS[1:], key_col="id", ref_col="msg_id")
    _publish(recs, out, rules_jobs.GRADED_TOPIC, kafka_servers)
    tables.write_quarantine(rules_jobs.part_rejects(facts), f"{out}/parts_quarantine", ["msg_id"])


def publish_rule_sets(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Graded parts and checked products, each on its output topic; invalid records of both to the quarantine."""
    facts = read_table(spark, base, "fact_msgs")
    recs = rules_jobs.route_rule_sets(spark, base).select(
        F.col("out_topic").alias("topic"), F.col("id").cast("string").alias("key"), F.col("record").alias("value"),
        F.col("msg_id").cast("string").alias("ref"))
    _publish(recs, out, "rule_sets", kafka_servers)
    rejects = rules_jobs.part_rejects(facts).unionByName(rules_jobs.product_rejects(facts))
    tables.write_quarantine(rejects, f"{out}/rule_sets_quarantine", ["msg_id"])


def publish_envelopes(spark: SparkSession, base: str, out: str, kafka_servers: str | None = None) -> None:
    """Packed envelopes keyed by device."""
    _publish(sink_jobs.publish_envelopes(spark, base), out, sink_jobs.PACKED_TOPIC, kafka_servers)


def line_protocol_files(spark: SparkSession, base: str, out: str) -> None:
    """Line-protocol text files of the final points."""
    points.write_lines(sink_jobs.line_protocol(spark, base), f"{out}/line_protocol")


def documents(spark: SparkSession, base: str, out: str) -> None:
    """One JSON document per line for the document store."""
    send_once(sink_jobs.document_store_docs(spark, base), RECORD_KEY, f"{out}/documents_sent",
              lambda docs: tables.write_documents(docs, f"{out}/documents"), parts=1)


def node_state(spark: SparkSession, base: str, out: str, current_path: str | None = None) -> None:
    """Upsert the latest value of every node into the node state table."""
    current = spark.read.parquet(current_path) if current_path else None
    state = tables.upsert_latest(current, ingest_jobs.latest_node_values(spark, base))
    state.write.parquet(f"{out}/node_state")


def csv_ingest(spark: SparkSession, base: str, out: str) -> None:
    """Wide CSV readings and the lines rejected for a wrong cell count."""
    good, bad = wide_csv.parse_wide_lines(read_table(spark, base, "csv_lines"))
    tables.write_readings_table(good, f"{out}/csv_readings", ["file_name", "line_no", "sensor"])
    tables.write_quarantine(bad, f"{out}/csv_quarantine", ["file_name", "line_no"])


def mqtt_ingest(spark: SparkSession, base: str, out: str) -> None:
    """Metering readings, and the messages that could not be converted."""
    tables.write_readings_table(ingest_jobs.ingest_mqtt_linemetrics(spark, base), f"{out}/mqtt_readings", ["msg_id"])
    classified = mqtt.classify_messages(read_table(spark, base, "mqtt_msgs"), read_table(spark, base, "stream_catalog"))
    tables.write_quarantine(mqtt.rejects(classified), f"{out}/mqtt_quarantine", ["msg_id"])


def metering_ingest(spark: SparkSession, base: str, out: str) -> None:
    """Points of all metering messages, and the messages that could not be read."""
    found, bad = ingest_jobs.metering_points(spark, base)
    tables.not_written(found, f"{out}/metering_points", ["msg_id", "elem"]).write.mode("append").parquet(f"{out}/metering_points")
    tables.write_quarantine(bad, f"{out}/metering_quarantine", ["msg_id"])


def foreign_ingest(spark: SparkSession, base: str, out: str) -> None:
    """Points of third-party JSON, and the messages or times that could not be read."""
    found, bad = foreign_json.map_paths(read_table(spark, base, "foreign_msgs"), ingest_jobs.FOREIGN_SPECS)
    tables.not_written(found, f"{out}/foreign_points", ["msg_id", "field", "elem"]).write.mode("append").parquet(
        f"{out}/foreign_points")
    tables.write_quarantine(bad, f"{out}/foreign_quarantine", ["msg_id"])


def post_points(spark: SparkSession, base: str, url: str, sender: Callable[[str, bytes], None] | None = None) -> None:
    """Post the points in batches to the time-series store at ``url``, into the database ``plant``."""
    points.write_points_http(sink_jobs.timeseries_points(spark, base), url, "plant", sender=sender)


def _post(rows: DataFrame, keys: list[str], url: str, sender: Callable[[str, bytes], None] | None, ledger: str | None) -> None:
    """Post bodies; with a ``ledger``, only those it doesn't name. Failed ones aren't tried again but counted in an error."""
    failed: list[int] = []

    def post(part: DataFrame) -> None:
        failed.append(bodies.post_bodies(part, url, sender=sender))

    if ledger:
        send_once(rows, keys, ledger, post)
    else:
        post(rows)
    if sum(failed):
        raise RuntimeError(f"{sum(failed)} posts to {url} failed")


def post_webhook(spark: SparkSession, base: str, url: str, sender: Callable[[str, bytes], None] | None = None,
                 ledger: str | None = None) -> None:
    """Post every valid record to ``url``; an error at the end tells how many posts failed."""
    _post(sink_jobs.webhook_bodies(spark, base), RECORD_KEY, url, sender, ledger)


def share_masked(spark: SparkSession, base: str, url: str, sender: Callable[[str, bytes], None] | None = None,
                 ledger: str | None = None) -> None:
    """Post the masked aggregates, and nothing else, to the third party's webhook at ``url``."""
    def webhook(rows: DataFrame, config: Mapping) -> None:
        found = rows.withColumn("nested", env_sink.reading_envelope(
            F.to_json(F.struct(F.col("device_id").alias("deviceID"))), F.col("value")))
        _post(found.select("device_id", "sensor", "ts", "nested"), ["device_id", "sensor", "ts"], config["url"], sender, ledger)

    steps = [*flow_jobs.sharing_flow(spark), {"name": "webhook", "config": {"url": url}}]
    run_flow(readings(spark, base), steps, writers={"webhook": webhook}, write=True)


def demo_flow(spark: SparkSession, base: str, out: str) -> None:
    """The demo flow with its sink tap written to files."""
    steps = [dict(s) for s in flow_jobs.DEMO_FLOW]
    steps[-1] = {"name": "tap", "config": {"path": f"{out}/demo_flow_input"}}
    result, _ = run_flow(readings(spark, base), steps, writers={"tap": write_files}, write=True)
    result.write.parquet(f"{out}/demo_flow")


RUNNERS = {
    "ingest_envelopes": ingest_envelopes, "unified_readings": unified_readings, "dedup_capture": dedup_capture,
    "publish_windows": publish_windows, "publish_masked": publish_masked, "publish_graded": publish_graded,
    "publish_envelopes": publish_envelopes, "line_protocol_files": line_protocol_files, "documents": documents,
    "node_state": node_state, "csv_ingest": csv_ingest, "demo_flow": demo_flow,
    "follow_envelopes": follow_envelopes, "publish_kpis": publish_kpis, "publish_rule_sets": publish_rule_sets,
    "mqtt_ingest": mqtt_ingest, "foreign_ingest": foreign_ingest, "post_points": post_points, "post_webhook": post_webhook,
    "publish_field_data": publish_field_data, "recover_envelopes": recover_envelopes, "share_masked": share_masked,
    "hourly_windows": hourly_windows, "threshold_limits": threshold_limits, "metering_ingest": metering_ingest,
}
