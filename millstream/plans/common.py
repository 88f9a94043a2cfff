"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.sources.envelopes import clustered_readings, envelope_readings
from millstream.sources.tables import read_table, spread


def readings(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Readings of the envelope capture, each bus record once; only ``columns``, for jobs that read them in several branches."""
    return envelope_readings(spread(read_table(spark, base, "envelope_msgs")), columns)


def numeric_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings with a numeric value."""
    return readings(spark, base).where(F.col("value").isNotNull())


def series_readings(spark: SparkSession, base: str, keys: tuple[str, ...] = ("device_id", "sensor")) -> DataFrame:
    """Readings shuffled once by series and hour bucket, ready for ordered per-series work."""
    return clustered_readings(spread(read_table(spark, base, "envelope_msgs")), list(keys))
