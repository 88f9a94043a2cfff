"""Ingestion jobs for every captured source, and the unified readings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import nodes as node_ops
from millstream.operators.joins import join_small
from millstream.operators.series import changes_only
from millstream.plans.common import readings
from millstream.sources import foreign_json, modbus, mqtt, opcua, wide_csv
from millstream.sources.foreign_json import PathSpec
from millstream.sources.tables import read_table

# Subscription parameters of the OPC UA job.
NODE_TYPES = ["BaseDataVariableType"]
NODES_TO_IGNORE = ["Views", "Types", "Server", "MyObjects", "StaticData"]

# Path specs of the four third-party sources.
FOREIGN_SPECS = [
    PathSpec(source="weather-gw", value=("station", "reading", "val"), time=("station", "time"),
             field="temp_out", name=("station", "field"), name_equals="temp_out"),
    PathSpec(source="line-scada", data_path=("device", "series"), value=("v",), time=("t",),
             field="line_value"),
    PathSpec(source="lab-bench", data_path=("payload",), value=("val",), time=("ts",), field="ph",
             name=("field",), name_equals="ph", meta_path=("meta",)),
    PathSpec(source="energy-meter", value=("meter", ("p1", "p2", "p3")), time=("meter", "ts")),
]


METERING_SPEC = PathSpec(source="metering", value=("body", "value", "val"), time=("body", "timestamp"), meta_path=("body",))


def _mqtt_classified(spark: SparkSession, base: str) -> DataFrame:
    return mqtt.classify_messages(read_table(spark, base, "mqtt_msgs"), read_table(spark, base, "stream_catalog"))


def ingest_mqtt_linemetrics(spark: SparkSession, base: str) -> DataFrame:
    """Metering MQTT messages converted into readings."""
    return mqtt.convert_messages(_mqtt_classified(spark, base)).drop("topic", "provider_id", "stream_id")


def mqtt_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected MQTT messages counted per topic and reason."""
    rej = mqtt.rejects(_mqtt_classified(spark, base))
    return rej.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages"))


def metering_points(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Points of all metering messages, listed in the catalogue or not, and the messages that aren't JSON or have a bad time."""
    msgs = read_table(spark, base, "mqtt_msgs").select("msg_id", F.lit("metering").alias("source"), mqtt.decode_payload(F.col("payload")).alias("body"))
    found, bad = foreign_json.map_paths(msgs, [METERING_SPEC], epoch_millis=True, dot_decimal=True)
    ids = [F.get_json_object("tags", f"$.{key}").alias(name) for key, name in (("dataProviderId", "provider_id"), ("id", "stream_id"))]
    return found.where(F.col("value").isNotNull()).select("msg_id", "elem", "time", "value", *ids), bad


def metering_points_by_path(spark: SparkSession, base: str) -> DataFrame:
    """Metering messages as points without a look at the stream catalogue."""
    return metering_points(spark, base)[0]


def metering_stream_audit(spark: SparkSession, base: str) -> DataFrame:
    """Silent, unlisted and never-converted metering streams."""
    return mqtt.stream_audit(_mqtt_classified(spark, base), read_table(spark, base, "stream_catalog"))


def derive_tags(spark: SparkSession, base: str) -> DataFrame:
    """Metering points with location and provider tags."""
    classified = _mqtt_classified(spark, base)
    conv = mqtt.convert_messages(classified)
    tagged = mqtt.derive_tags(conv, read_table(spark, base, "stream_catalog"))
    return tagged.select("msg_id", F.col("sensor").alias("field"), F.col("ts").alias("time"), "value",
                         F.col("_t.location").alias("location"), F.col("_t.provider_title").alias("provider"))


def ingest_modbus_registers(spark: SparkSession, base: str) -> DataFrame:
    """One reading per captured register word."""
    return modbus.expand_registers(read_table(spark, base, "register_reads"))


def modbus_poll_changes(spark: SparkSession, base: str) -> DataFrame:
    """Register words whose value changed since the previous poll of the address."""
    regs = modbus.expand_registers(read_table(spark, base, "register_reads"))
    out = changes_only(regs, ["device_id", "sensor", "address"], ["ts", "read_id"], "value", "ts")
    return out.select("read_id", "pos", "device_id", "sensor", "address", "ts", "value")


def ingest_opcua_samples(spark: SparkSession, base: str) -> DataFrame:
    """OPC UA samples as readings, array values split per element."""
    return opcua.expand_array_values(read_table(spark, base, "node_samples")).drop("node_id")


def ingest_wide_csv(spark: SparkSession, base: str) -> DataFrame:
    """Wide CSV export lines as readings."""
    return wide_csv.parse_wide_lines(read_table(spark, base, "csv_lines"))[0]


def wide_csv_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Wide CSV lines rejected because their cell count differs from the header's (or no header)."""
    return wide_csv.parse_wide_lines(read_table(spark, base, "csv_lines"))[1]


def ingest_foreign_json(spark: SparkSession, base: str) -> DataFrame:
    """Third-party JSON mapped into points."""
    return foreign_json.map_paths(read_table(spark, base, "foreign_msgs"), FOREIGN_SPECS)[0]


def select_opcua_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Readable numeric variables a subscription takes."""
    return opcua.select_nodes(read_table(spark, base, "node_tree"), NODE_TYPES, NODES_TO_IGNORE)


def opcua_node_paths(spark: SparkSession, base: str) -> DataFrame:
    """Browse path and depth of every node reachable from the root."""
    return opcua.node_paths(read_table(spark, base, "node_tree"))


def plant_area_status(spark: SparkSession, base: str) -> DataFrame:
    """Which halls, lines and machines report, and which are silent."""
    return opcua.area_status(read_table(spark, base, "node_tree"), select_opcua_nodes(spark, base), read_table(spark, base, "node_samples"))


def opcua_subscribed_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of subscribable variables with their browse path."""
    tree = read_table(spark, base, "node_tree")
    chosen = opcua.select_nodes(tree, NODE_TYPES, NODES_TO_IGNORE).select("node_id")
    paths = opcua.node_paths(tree).join(chosen, on="node_id", how="left_semi")
    rows = opcua.expand_array_values(read_table(spark, base, "node_samples"))
    return (join_small(rows, paths, on=["node_id"], how="inner")
            .select("sample_id", "pos", "sensor", "path", "ts", "value"))


def on_change(spark: SparkSession, base: str) -> DataFrame:
    """Samples kept only when the node's value changed."""
    samples = read_table(spark, base, "node_samples")
    return node_ops.on_change(samples).select("sample_id", "node_id", "source_ts", "value")


def sample_at_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Value of every node at each quarter-hour tick."""
    return node_ops.sample_at(read_table(spark, base, "node_samples"), 900)


def latest_node_values(spark: SparkSession, base: str) -> DataFrame:
    """Current value of every node."""
    return node_ops.latest_values(read_table(spark, base, "node_samples"))


def unified_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings of every ingestion path in one table, each row with its source and reference."""
    env = readings(spark, base).select(
        F.lit("envelope").alias("source"),
        F.concat_ws("/", "topic", F.col("kafka_partition").cast("string"), F.col("seq").cast("string"),
                    "sensor", F.col("pos").cast("string")).alias("ref"),
        "device_id", "sensor", "ts", "value", "value_text")
    mq = ingest_mqtt_linemetrics(spark, base).select(
        F.lit("mqtt").alias("source"), F.col("msg_id").cast("string").alias("ref"),
        "device_id", "sensor", "ts", "value", "value_text")
    mb = ingest_modbus_registers(spark, base).select(
        F.lit("modbus").alias("source"),
        F.concat_ws("/", F.col("read_id").cast("string"), F.col("pos").cast("string")).alias("ref"),
        "device_id", "sensor", "ts", "value", F.lit(None).cast("string").alias("value_text"))
    op = ingest_opcua_samples(spark, base).select(
        F.lit("opcua").alias("source"),
        F.concat_ws("/", F.col("sample_id").cast("string"), F.col("pos").cast("string")).alias("ref"),
        "device_id", "sensor", "ts", "value", F.lit(None).cast("string").alias("value_text"))
    cs = ingest_wide_csv(spark, base).select(
        F.lit("csv").alias("source"),
        F.concat_ws("/", "file_name", F.col("line_no").cast("string"), "sensor").alias("ref"),
        "device_id", "sensor", "ts", "value", "value_text")
    return env.unionByName(mq).unionByName(mb).unionByName(op).unionByName(cs)
