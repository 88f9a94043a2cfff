"""Summaries of readings: inventories, daily health, quantiles, distinct counts, top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import utc_date
from millstream.operators.windows import SERIES


def series_inventory(readings: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Every series with first/last reading time, reading counts and contributing records."""
    return readings.groupBy(*keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("readings"), F.count("value").alias("numeric"),
        F.count_distinct("topic", "kafka_partition", "seq").alias("messages"))


def daily_device_summary(readings: DataFrame) -> DataFrame:
    """Per device and UTC day: readings, distinct sensors, numeric share, first and last time."""
    return readings.groupBy("device_id", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("sensor").alias("series"),
        (F.count("value") / F.count(F.lit(1))).alias("numeric_share"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def approx_quantiles(readings: DataFrame, quantiles: Sequence[float] = (0.05, 0.5, 0.95),
                     accuracy: int = 1000, keys: Sequence[str] = SERIES) -> DataFrame:
    """Approximate quantiles per series and UTC day (rank error at most n / accuracy)."""
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    out = readings.groupBy(*keys, utc_date("ts").alias("day")).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", list(quantiles), accuracy).alias("_q"))
    return out.select(*keys, "day", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_series(readings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct series and devices per topic and UTC day (HyperLogLog++)."""
    return readings.groupBy("topic", utc_date("ts").alias("day")).agg(
        F.approx_count_distinct(F.xxhash64("device_id", "sensor"), rsd).alias("series"),
        F.approx_count_distinct("device_id", rsd).alias("devices"),
        F.count(F.lit(1)).alias("readings"))


def top_devices(readings: DataFrame, sensor: str, k: int = 10) -> DataFrame:
    """The ``k`` devices with the highest mean value of ``sensor``; ties by smaller device id.

    The per-device means are a partial aggregation; ``limit`` after the sort is
    planned as a top-k (each partition keeps only its best k).
    """
    means = (readings.where((F.col("sensor") == sensor) & F.col("value").isNotNull())
             .groupBy("device_id").agg(F.avg("value").alias("mean_vib"), F.count("value").alias("n")))
    top = means.orderBy(F.col("mean_vib").desc(), F.col("device_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("mean_vib").desc(), F.col("device_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "device_id", "mean_vib", "n")
