"""Field data as standard envelopes on the message bus, so that every job and consumer can work on every source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.plans.ingest_jobs import ingest_modbus_registers, ingest_opcua_samples
from millstream.sinks.envelopes import reading_envelope
from millstream.sources import mqtt
from millstream.sources.tables import read_table


def _ref(*columns: str) -> Column:
    return F.concat_ws("/", *[F.col(c).cast("string") for c in columns])


def modbus_messages(readings: DataFrame) -> DataFrame:
    """A message for each register word, keyed by its device."""
    return readings.select(F.lit("modbus").alias("source"), _ref("read_id", "pos").alias("ref"), F.col("device_id").alias("msg_key"),
                           reading_envelope(F.lit("{}"), F.col("value")).alias("value"))


def opcua_messages(readings: DataFrame) -> DataFrame:
    """A message for each value of a sample, with its device in the metadata."""
    device = F.to_json(F.struct(F.col("device_id").alias("deviceID")))
    return readings.select(F.lit("opcua").alias("source"), _ref("sample_id", "pos").alias("ref"), F.lit(None).cast("string").alias("msg_key"),
                           reading_envelope(device, F.col("value")).alias("value"))


def metering_messages(readings: DataFrame) -> DataFrame:
    """A message for each metering value, keyed by its device, with the provider and stream it was matched to."""
    stream = F.create_map("sensor", F.struct(F.col("stream_id").alias("id"), "measurement"))
    provider = F.create_map("device_id", F.struct(F.col("provider_id").alias("id"), "location", stream.alias("dataStreams")))
    metadata = F.to_json(provider, {"ignoreNullFields": "false"})
    return readings.select(F.lit("mqtt").alias("source"), _ref("msg_id").alias("ref"), F.col("device_id").alias("msg_key"),
                           reading_envelope(metadata, F.col("value"), F.col("value_text")).alias("value"))


def producers_to_bus(spark: SparkSession, base: str) -> DataFrame:
    """One envelope for each reading of captured Modbus registers, OPC UA samples and metering messages."""
    classified = mqtt.classify_messages(read_table(spark, base, "mqtt_msgs"), read_table(spark, base, "stream_catalog"))
    return (modbus_messages(ingest_modbus_registers(spark, base))
            .unionByName(opcua_messages(ingest_opcua_samples(spark, base)))
            .unionByName(metering_messages(mqtt.convert_messages(classified))))
