"""Aggregation jobs over the envelope readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millstream.operators import windows
from pyspark.sql import functions as F

from millstream.plans.common import numeric_readings, series_readings

# Edge aggregator configuration: default mean over 5 s, two sensors overridden.
TIME_WINDOW_CONFIG = {
    "default": {"method": "mean", "window_size": "5s"},
    "spindle.speed": {"method": "median", "window_size": "5s"},
    "temp": {"method": "last", "window_size": "5s"},
}

# Count-window configuration: [method, readings per block].
COUNT_WINDOW_CONFIG = {
    "default": ["mean", 5],
    "spindle.speed": ["median", 5],
    "pressure": ["last", 3],
}


def time_window_aggregation(spark: SparkSession, base: str) -> DataFrame:
    """Closed tumbling windows per series, anchored at the series' first reading."""
    return windows.aggregate_time(numeric_readings(spark, base), TIME_WINDOW_CONFIG)


def time_window_methods(spark: SparkSession, base: str) -> DataFrame:
    """All aggregator methods per series and hourly window, the last window included."""
    return windows.time_window_methods(numeric_readings(spark, base), "1h")


def fill_empty_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly means on a gap-free grid per series."""
    return windows.fill_time_windows(numeric_readings(spark, base), "1h")


def count_window_aggregation(spark: SparkSession, base: str) -> DataFrame:
    """Every n consecutive readings of a series -> one value."""
    return windows.aggregate_count(series_readings(spark, base).where(F.col("value").isNotNull()), COUNT_WINDOW_CONFIG)


def block_features(spark: SparkSession, base: str) -> DataFrame:
    """Mean, std, variance and kurtosis of every complete block of 10 readings."""
    return windows.block_features(series_readings(spark, base).where(F.col("value").isNotNull()), 10)


def approx_window_median(spark: SparkSession, base: str) -> DataFrame:
    """Approximate hourly median per series."""
    return windows.approx_window_median(numeric_readings(spark, base), "1h")
