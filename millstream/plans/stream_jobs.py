"""Streaming jobs: what each does to a stream, and the same applied to a captured table.

The functions on streams (``time_windows``, ``count_windows``, ``masked``, ``bills``, ``changes`` and the writers)
take any stream, live or captured. Jobs on envelopes follow the readings table that ``follow_records`` keeps, so a topic
is parsed and freed of copies once, whatever follows it. The jobs ``(spark, base)`` take a captured table as a stream, file by file, and return
what is then in their output tables. Records count as arriving in batches, and within a batch by ``kafka_ts``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from millstream.functions.noise import uniform_int
from millstream.functions.time import interval_micros, micros, utc_date, utc_minute
from millstream.operators import billing, windows
from millstream.operators.anonymize import IDENTITY
from millstream.plans import anonymize_jobs, billing_jobs, ingest_jobs, rules_jobs, sink_jobs, windows_jobs
from millstream.session import new_run_dir
from millstream.sinks import points
from millstream.sources import envelopes, mqtt
from millstream.sources.tables import captured_stream, read_table
from millstream.streaming import polling
from millstream.streaming import state as st
from millstream.streaming.topics import (TABLE_SCHEMA, append_to_table, follow_in_order, followed_readings, per_key,
                                         reading_rows, table_rows, unique_records)

READING_COLS = ["topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts", "value", "value_text",
                "metadata", "kafka_ts"]

WINDOW_SCHEMA = ("kind string, device_id string, sensor string, window_start timestamp, method string, "
                 "value double, n bigint, late bigint")
COUNT_SCHEMA = "device_id string, sensor string, block bigint, ts timestamp, method string, value double"
MASKED_SCHEMA = ("device_id string, sensor string, ts timestamp, topic string, kafka_partition int, seq bigint, "
                 "pos int, value double, value_text string")
BILL_SCHEMA = "device_id string, window_end timestamp, window_start timestamp, kpi string, value double"
CHANGE_SCHEMA = "sample_id bigint, node_id string, source_ts timestamp, value array<double>"


def per_batch_writer(out: str, fn: Callable[[DataFrame, int], dict[str, DataFrame]]):
    """foreachBatch function writing each named result to ``out/<name>/batch_id=<id>`` (overwrite).

    Re-running a batch after a failure rewrites the same folders, so every
    batch lands exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for name, df in fn(batch, batch_id).items():
            writer = df.write.mode("overwrite")
            if "day" in df.columns:
                writer = writer.partitionBy("day")
            writer.parquet(f"{out}/{name}/batch_id={batch_id}")
        batch.unpersist()
    return write


def ingest_stream(stream: DataFrame, out: str) -> DataStreamWriter:
    """Writes any stream of bus records, live or captured, as the tables ``readings`` and ``rejects`` in ``out``."""
    def per_batch(batch, _):
        cl = envelopes.classify_records(batch)
        return {"readings": envelopes.explode_readings(cl).withColumn("day", utc_date("ts")),
                "rejects": cl.where(F.col("reason") != "ok").select(*envelopes.RECORD_KEY, "reason", "value")}

    return unique_records(stream).writeStream.foreachBatch(per_batch_writer(out, per_batch))


def _written(spark: SparkSession, base: str, table: str, start: Callable[[DataFrame, str], DataStreamWriter]) -> str:
    """Take all of a captured table through a writer; returns the folder it wrote in."""
    out = new_run_dir(spark, table)
    writer = start(captured_stream(spark, base, table), out).option("checkpointLocation", f"{out}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return out


def stream_ingest_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Envelope topic -> date-partitioned readings table and quarantine, exactly once across restarts."""
    out = _written(spark, base, "envelope_msgs", ingest_stream)
    return spark.read.parquet(f"{out}/readings").select(*READING_COLS)


def time_windows(readings: DataFrame, config: Mapping = windows_jobs.TIME_WINDOW_CONFIG) -> DataFrame:
    """Each series' closed windows (kind 'window'), and how many readings came and were late (kind 'received').

    Sensors whose method is None have no windows and aren't counted.
    """
    conf = {s: (e["method"], interval_micros(e.get("window_size", "5s"))) for s, e in config.items()}
    passed = [s for s, (method, _) in conf.items() if method is None]
    numeric = readings.where(F.col("value").isNotNull() & ~F.col("sensor").isin(passed))
    return per_key(numeric, ["device_id", "sensor"], st.time_window_state(conf, conf["default"]), WINDOW_SCHEMA)


def count_windows(readings: DataFrame) -> DataFrame:
    """Each series' complete blocks of readings; the remainder is carried in state."""
    conf = {s: (m, int(n)) for s, (m, n) in windows_jobs.COUNT_WINDOW_CONFIG.items()}
    return per_key(readings.where(F.col("value").isNotNull()), ["device_id", "sensor"],
                   st.count_window_state(conf, conf["default"]), COUNT_SCHEMA)


def masked(readings: DataFrame, config: Mapping, seed: int) -> DataFrame:
    """Masked readings; incomplete blocks are carried in state. Noise is the same as ``anonymize`` gives a reading."""
    named = [s for s in config if s != "default"]
    unmasked = F.col("sensor").isin([s for s in named if config[s].get("method") is None])
    if config.get("default", {}).get("method") is None:
        unmasked = unmasked | ~F.col("sensor").isin(named)
    # masked readings are published without their text, so it isn't shuffled either
    readings = readings.withColumn("value_text", F.when(unmasked, F.col("value_text")))
    rows = per_key(readings, ["device_id", "sensor"], st.anonymizer_state(config), MASKED_SCHEMA, ("value", "value_text"))
    value = F.col("value")
    own = F.lit(False)
    for sensor, entry in config.items():
        if sensor != "default":
            own = own | (F.col("sensor") == sensor)
        if entry.get("method") == "noise":
            which = ~F.col("sensor").isin([s for s in config if s != "default"]) if sensor == "default" else F.col("sensor") == sensor
            value = F.when(which, F.col("value") + uniform_int(seed, *entry["range"], *map(F.col, IDENTITY))).otherwise(value)
    return rows.withColumn("value", value)


def bills(readings: DataFrame) -> DataFrame:
    """KPIs of each device's elapsed windows, with running totals in state, and counts of dropped readings (no window)."""
    cfg = billing_jobs.BILLING_CONFIG
    used = readings.where(F.col("value").isNotNull() & F.col("sensor").isin(billing.billing_sensors(cfg)))
    return per_key(used, ["device_id"], st.billing_state(cfg, interval_micros(cfg["window_size"])), BILL_SCHEMA)


def changes(samples: DataFrame) -> DataFrame:
    """Samples whose value differs from their node's last forwarded one."""
    return samples.groupBy("node_id").applyInPandasWithState(st.on_change_state(), CHANGE_SCHEMA, st.STATE_SCHEMA, "append",
                                                             GroupStateTimeout.NoTimeout)


def follow_records(records: DataFrame, folder: str, jobs: Mapping[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Take what is new in a stream of bus records into the table ``folder``/readings, then through each of ``jobs``.

    Invalid records are kept in the same table with their reason. A later call with the same folder goes on where this one ended.
    """
    spark = records.sparkSession
    append_to_table(reading_rows(unique_records(records)), f"{folder}/readings").awaitTermination()
    for name, job in jobs.items():
        follow_in_order(followed_readings(spark, f"{folder}/readings"), f"{folder}/{name}", job).awaitTermination()


def _followed(spark: SparkSession, base: str, job: Callable[[DataFrame], DataFrame], schema: str) -> DataFrame:
    """What a job on envelope readings gives for the whole capture."""
    folder = new_run_dir(spark, "envelopes")
    follow_records(captured_stream(spark, base, "envelope_msgs"), folder, {"found": job})
    return table_rows(spark, f"{folder}/found", schema)


def stream_time_window_aggregation(spark: SparkSession, base: str) -> DataFrame:
    """Streaming aggregator with per-series state; late readings are counted, not aggregated."""
    return _followed(spark, base, time_windows, WINDOW_SCHEMA).where("kind = 'window'").drop("kind", "late")


def late_counts(found: DataFrame) -> DataFrame:
    """How many readings the aggregator received and dropped as late, from its output table."""
    return (found.where("kind = 'received'").groupBy("device_id", "sensor")
            .agg(F.sum("n").alias("readings"), F.sum("late").alias("late")))


def stream_aggregator_late_counts(spark: SparkSession, base: str) -> DataFrame:
    """Readings received and dropped as late by the streaming aggregator, for each series."""
    return late_counts(_followed(spark, base, time_windows, WINDOW_SCHEMA))


# Rows of the aggregator's output that a task puts together with their corrections.
WINDOWS_PER_TASK = 250_000

# The aggregator's methods over whole hours.
HOURLY_CONFIG = {sensor: {**entry, "window_size": "1h"} for sensor, entry in windows_jobs.TIME_WINDOW_CONFIG.items()}


def hourly_windows(readings: DataFrame) -> DataFrame:
    """The streaming aggregator with windows of an hour."""
    return time_windows(readings, HOURLY_CONFIG)


def corrected_windows(readings: DataFrame, found: DataFrame, config: Mapping = HOURLY_CONFIG) -> DataFrame:
    """The windows that missed late readings, with the value they have with them.

    ``found`` is the aggregator's output table, ``readings`` the table it followed. ``live_value`` is null where the
    aggregator gave no window, because all its readings came late.
    """
    key = ["device_id", "sensor", "window_start"]
    late = found.where("kind = 'late'").groupBy(*key).agg(F.sum("late").alias("late"))
    whole = windows.aggregate_again(readings.where(F.col("value").isNotNull()), late, config)
    known = found.where("kind IN ('window', 'late')").select(*key, F.col("value").alias("live_value"), "late")
    # Put together by grouping: a join would sort all windows for the few that have late readings. They compress so well that
    # Spark, which merges partitions by compressed size, would give one task too many. So the parts follow the number of rows.
    rows = known.unionByName(whole.select(*key, "value", "n"), allowMissingColumns=True)
    rows = rows.repartition(found.count() // WINDOWS_PER_TASK + 1, *key)
    both = rows.groupBy(*key).agg(*[F.max(c).alias(c) for c in ("live_value", "value", "n")], F.sum("late").alias("late"))
    return both.where("late > 0").select(*key, windows.sensor_method(config).alias("method"), "live_value", "value", "n", "late")


def correct_late_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly aggregates of the streaming aggregator that late readings change, before and after."""
    folder = new_run_dir(spark, "hourly")
    follow_records(captured_stream(spark, base, "envelope_msgs"), folder, {"windows": hourly_windows})
    readings = table_rows(spark, f"{folder}/readings", TABLE_SCHEMA).where("reason = 'ok'")
    return corrected_windows(readings, table_rows(spark, f"{folder}/windows", WINDOW_SCHEMA))


def stream_count_windows(spark: SparkSession, base: str) -> DataFrame:
    """Streaming count windows with the remainder carried in state."""
    return _followed(spark, base, count_windows, COUNT_SCHEMA)


def stream_anonymizer(spark: SparkSession, base: str) -> DataFrame:
    """Streaming anonymiser with incomplete blocks carried between micro-batches."""
    seed = anonymize_jobs.noise_seed(spark)
    return _followed(spark, base, lambda r: masked(r, anonymize_jobs.ANONYMIZER_CONFIG, seed), MASKED_SCHEMA)


def stream_pay_per_use(spark: SparkSession, base: str) -> DataFrame:
    """Streaming billing per device with running totals in state."""
    return _followed(spark, base, bills, BILL_SCHEMA).where("window_end is not null")


def billing_late_impact(spark: SparkSession, base: str) -> DataFrame:
    """For each billed device the last window and total price of the live bill and of the one over all history.

    ``dropped`` counts the readings that the live bill misses because they came late.
    """
    def last(bill: DataFrame, name: str) -> DataFrame:
        total = F.max_by(F.when(F.col("kpi") == "Total Price", F.col("value")), F.when(F.col("kpi") == "Total Price", F.col("window_end")))
        return bill.groupBy("device_id").agg(F.max("window_end").alias(f"{name}_end"), total.alias(f"{name}_total"))

    live = _followed(spark, base, bills, BILL_SCHEMA)
    dropped = live.where("kpi = 'dropped'").groupBy("device_id").agg(F.sum("value").cast("bigint").alias("dropped"))
    both = last(live.where("window_end is not null"), "live").join(last(billing_jobs.pay_per_use_billing(spark, base), "full"),
                                                                  "device_id", "full_outer")
    return both.join(dropped, "device_id", "left").select(
        "device_id", "live_end", "full_end", "live_total", "full_total", F.coalesce("dropped", F.lit(0)).alias("dropped"))


# The standard edge flow: raw readings and aggregates go to the store; humidity passes the aggregation unchanged.
EDGE_FLOW_CONFIG = {
    "default": {"method": "mean", "window_size": "5s"},
    "temp": {"method": "last", "window_size": "10s"},
    "humidity": {"method": None},
}


def edge_flow_points(readings: DataFrame, aggregated: DataFrame, config: Mapping = EDGE_FLOW_CONFIG) -> DataFrame:
    """The store's points of both stages, with their ``order`` of writing: readings, then aggregates and what passed unchanged."""
    raw = points.to_points(readings, "influx_flow", {"device": F.col("device_id")}).withColumn(
        "order", F.struct("kafka_ts", "topic", "kafka_partition", "seq", "pos"))
    raw = raw.select("measurement", "device", "field", "time", "value", "order")
    passed = raw.where(F.col("field").isin([s for s, e in config.items() if e["method"] is None]))
    found = aggregated.where("kind = 'window'").select(
        F.lit("influx_flow_agg").alias("measurement"), F.col("device_id").alias("device"), F.col("sensor").alias("field"),
        F.col("window_start").alias("time"), "value", F.lit(None).cast(raw.schema["order"].dataType).alias("order"))
    return raw.unionByName(passed.withColumn("measurement", F.lit("influx_flow_agg"))).unionByName(found)


def stream_edge_flow(spark: SparkSession, base: str) -> DataFrame:
    """Points of the standard edge flow in their final state: raw readings and their aggregates per window."""
    folder = new_run_dir(spark, "edge-flow")
    follow_records(captured_stream(spark, base, "envelope_msgs"), folder, {"windows": lambda r: time_windows(r, EDGE_FLOW_CONFIG)})
    readings = table_rows(spark, f"{folder}/readings", TABLE_SCHEMA).where("reason = 'ok'")
    found = edge_flow_points(readings, table_rows(spark, f"{folder}/windows", WINDOW_SCHEMA))
    # an aggregate is the only one of its window, so its order of writing doesn't matter
    order = F.coalesce("order", F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema["order"].dataType]))
    return points.store_state(found, ["measurement", "device", "field", "time"], order)


def stream_on_change(spark: SparkSession, base: str) -> DataFrame:
    """Streaming data-change filter with the last value per node in state."""
    folder = new_run_dir(spark, "changes")
    append_to_table(changes(captured_stream(spark, base, "node_samples")), folder).awaitTermination()
    return table_rows(spark, folder, CHANGE_SCHEMA)


def stream_poll_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Value of every subscribed node at each quarter hour, also while it sends nothing new."""
    nodes = ingest_jobs.select_opcua_nodes(spark, base)
    out = _written(spark, base, "node_samples", lambda samples, out: polling.poll_stream(samples, nodes, out))
    return polling.polled_values(spark, out)


def stream_grade_parts(spark: SparkSession, base: str) -> DataFrame:
    """Continuous grading of part records; invalid records quarantined."""
    def per_batch(batch, _):
        parsed = rules_jobs.parsed_parts(batch)
        graded = rules_jobs.graded_parts(batch).select(*rules_jobs.PART_COLUMNS, "out_topic")
        return {"graded": graded,
                "rejects": parsed.where(F.col("reason") != "ok").select("msg_id", "topic", "reason", "body")}

    out = _written(spark, base, "fact_msgs", lambda s, out: s.writeStream.foreachBatch(per_batch_writer(out, per_batch)))
    return spark.read.parquet(f"{out}/graded").select(*rules_jobs.PART_COLUMNS, "out_topic")


def stream_mqtt_to_points(spark: SparkSession, base: str) -> DataFrame:
    """Metering MQTT -> tagged points; the store keeps the greatest msg_id per point."""
    catalog = read_table(spark, base, "stream_catalog")

    def per_batch(batch, _):
        classified = mqtt.classify_messages(batch, catalog)
        conv = mqtt.derive_tags(mqtt.convert_messages(classified), catalog)
        pts = conv.where(F.col("value").isNotNull()).select(
            "measurement", F.col("_t.location").alias("location"), F.col("_t.provider_title").alias("provider"),
            F.col("sensor").alias("field"), F.col("ts").alias("time"), "value", "msg_id")
        return {"points": pts, "rejects": mqtt.rejects(classified)}

    out = _written(spark, base, "mqtt_msgs", lambda s, out: s.writeStream.foreachBatch(per_batch_writer(out, per_batch)))
    written = spark.read.parquet(f"{out}/points")
    return points.store_state(written, ["measurement", "location", "provider", "field", "time"], F.col("msg_id"))


def stream_message_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute counts of records per topic and reason, each record once at its first arrival."""
    def per_batch(batch, _):
        return {"counts": batch.groupBy("topic", utc_minute("kafka_ts").alias("minute"), "reason")
                .agg(F.count(F.lit(1)).alias("records"))}

    def start(stream, out):
        # checked before copies are found, so that no record's text has to pass the state
        checked = envelopes.classify_records(stream).select(*envelopes.RECORD_KEY, "kafka_ts", "reason")
        return unique_records(checked).writeStream.foreachBatch(per_batch_writer(out, per_batch))

    out = _written(spark, base, "envelope_msgs", start)
    return (spark.read.parquet(f"{out}/counts").groupBy("topic", "minute", "reason")
            .agg(F.sum("records").cast("long").alias("records")))


def late_readings_of_batch(readings: DataFrame, carried_max_us) -> tuple[DataFrame, DataFrame]:
    """Readings more than 600 s behind the greatest event time of all earlier-arrived records.

    The running maximum over records in arrival order is computed per minute
    of arrival and carried across minutes through a small per-minute table, so
    no single task sees the whole batch. Returns (late readings, new carried max).
    """
    rec_key = ["kafka_ts", "topic", "kafka_partition", "seq"]
    recs = readings.groupBy(*rec_key).agg(F.max(micros("ts")).alias("_m"))
    recs = recs.withColumn("_b", F.floor(micros("kafka_ts") / F.lit(60_000_000)))
    local = F.max("_m").over(Window.partitionBy("_b").orderBy(*rec_key)
                             .rowsBetween(Window.unboundedPreceding, -1))
    per_b = recs.groupBy("_b").agg(F.max("_m").alias("_bm"))
    carry = per_b.select("_b", F.max("_bm").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_cm"))
    prior = (recs.withColumn("_lm", local).join(carry, on="_b")
             .select(*rec_key, F.greatest("_lm", "_cm", F.lit(carried_max_us).cast("long")).alias("_prior")))
    late = (readings.join(prior, on=rec_key)
            .withColumn("lag_seconds", (F.col("_prior") - micros("ts")) / F.lit(1e6))
            .where(F.col("lag_seconds") > 600))
    new_max = recs.agg(F.greatest(F.max("_m"), F.lit(carried_max_us).cast("long")).alias("max_us"))
    return late.drop("_prior"), new_max


def stream_late_readings(spark: SparkSession, base: str) -> DataFrame:
    """Late readings side output and counts per topic and device."""
    def start(stream, out):
        def write(batch, batch_id):
            prev = spark.read.parquet(f"{out}/watermark/batch_id={batch_id - 1}").first()["max_us"] if batch_id else None
            data = (envelopes.explode_readings(envelopes.classify_records(batch))
                    .select("topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts", "kafka_ts").persist())
            late, new_max = late_readings_of_batch(data, prev)
            late.select("topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts", "lag_seconds") \
                .write.mode("overwrite").parquet(f"{out}/late/batch_id={batch_id}")
            new_max.write.mode("overwrite").parquet(f"{out}/watermark/batch_id={batch_id}")
            data.unpersist()
        return unique_records(stream).writeStream.foreachBatch(write)
    out = _written(spark, base, "envelope_msgs", start)
    late = spark.read.parquet(f"{out}/late")
    return late.groupBy("topic", "device_id").agg(F.count(F.lit(1)).alias("late"),
                                                  F.max("lag_seconds").alias("max_lag_seconds"))
