"""Captured Modbus register reads -> one reading per 16-bit register word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expand_registers(reads: DataFrame) -> DataFrame:
    """One row per register word: device gateway/unit, sensor = topic, address, raw value.

    Null or empty blocks give no rows; repeated polls keep their own read_id.
    """
    rows = reads.select("read_id", "gateway", "unit", "topic", "method", "start_address", "ts",
                        F.posexplode("registers").alias("pos", "_word"))
    return rows.select(
        "read_id", "pos",
        F.concat_ws("/", F.col("gateway"), F.col("unit").cast("string")).alias("device_id"),
        F.col("topic").alias("sensor"), "method",
        (F.col("start_address") + F.col("pos")).alias("address"), "ts",
        F.col("_word").cast("double").alias("value"))
