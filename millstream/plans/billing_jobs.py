"""Pay-per-use billing jobs over the envelope readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import billing
from millstream.plans.common import series_readings

# Billing configuration of the shipped jobs: hourly windows.
BILLING_CONFIG = dict(billing.DEFAULT_CONFIG, window_size="3600s")
HISTORY_START = "2025-03-05T00:00:00Z"
HISTORY_END = "2025-03-12T00:00:00Z"

# What billing needs of the stored readings, which lie in a folder for each UTC day.
STORED_SCHEMA = ("topic string, kafka_partition int, seq bigint, sensor string, pos int, device_id string, ts timestamp, "
                 "value double, day date")


def _billing_readings(spark: SparkSession, base: str) -> DataFrame:
    """Readings shuffled once by device and hour bucket (alignment and scans reuse it)."""
    return series_readings(spark, base, ("device_id",))


def _windows(spark: SparkSession, base: str) -> DataFrame:
    cfg = BILLING_CONFIG
    sensors = billing.billing_sensors(cfg)
    required = [s for pair in cfg["node_sets"] for s in pair]
    aligned = billing.align_sensors(_billing_readings(spark, base), sensors, required)
    rows = billing.billing_rows(aligned, cfg)
    return billing.billing_kpis(billing.billing_windows(rows, cfg["window_size"]), cfg)


def pay_per_use_billing(spark: SparkSession, base: str) -> DataFrame:
    """Eleven KPIs per device and closed hourly window."""
    return billing.pay_per_use(_billing_readings(spark, base), BILLING_CONFIG)


def pay_per_use_history(spark: SparkSession, base: str) -> DataFrame:
    """Billing over a stored week of history."""
    return billing.pay_per_use_history(_billing_readings(spark, base), HISTORY_START, HISTORY_END, BILLING_CONFIG)


def bill_stored(spark: SparkSession, table: str, start: str = HISTORY_START, end: str = HISTORY_END) -> DataFrame:
    """As ``pay_per_use_history``, from the readings table that ingestion keeps. Only the folders of the days billed are read."""
    days = [F.to_date(F.lit(t[:10])) for t in (start, end)]
    rows = spark.read.schema(STORED_SCHEMA).parquet(table).where(F.col("day").between(*days)).drop("day")
    return billing.pay_per_use_history(rows, start, end, BILLING_CONFIG)


def pay_per_use_with_raw(spark: SparkSession, base: str) -> DataFrame:
    """KPIs together with the raw billing readings of the billed devices."""
    data = _billing_readings(spark, base)
    return billing.with_raw(billing.pay_per_use(data, BILLING_CONFIG), data, BILLING_CONFIG)


def align_sensors(spark: SparkSession, base: str) -> DataFrame:
    """Billing sensors of each device aligned on one time axis."""
    cfg = BILLING_CONFIG
    sensors = billing.billing_sensors(cfg)
    required = [s for pair in cfg["node_sets"] for s in pair]
    return billing.align_sensors(_billing_readings(spark, base), sensors, required).drop("_bkt")


def energy_per_window(spark: SparkSession, base: str) -> DataFrame:
    """kWh and billed seconds per device and closed window."""
    return _windows(spark, base).select("device_id", "window_end", F.col("E").alias("kwh"),
                                        F.col("S").alias("seconds"))


def count_cycles(spark: SparkSession, base: str) -> DataFrame:
    """Produced pieces per device and window, with the running total."""
    return _windows(spark, base).select("device_id", "window_end", "pieces",
                                        F.col("Q").cast("long").alias("total_pieces"))


def fixed_and_risk_costs(spark: SparkSession, base: str) -> DataFrame:
    """Fixed cost per window, its running total and the risk charge."""
    return _windows(spark, base).select("device_id", "window_end", "fix_cost",
                                        F.col("F").alias("fix_total"), F.col("R").alias("risk_cost"))


def daily_energy_per_device(spark: SparkSession, base: str) -> DataFrame:
    """Daily energy, pieces and energy per piece per device."""
    return billing.daily_energy(_billing_readings(spark, base), BILLING_CONFIG)
