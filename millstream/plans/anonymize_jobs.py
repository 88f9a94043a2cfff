"""Anonymiser jobs over the envelope readings."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.operators import anonymize as anon
from millstream.operators.ranks import MIDDLE, middle_value, values_at_ranks
from millstream.plans.common import numeric_readings, readings, series_readings
from millstream.session import new_run_dir

READING_COLUMNS = ["topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts", "value", "value_text"]

# The anonymiser job's mixed configuration.
ANONYMIZER_CONFIG = {
    "temp": {"method": "keep_every_nth", "N": 5},
    "pressure": {"method": "noise", "window": 5, "range": [1, 100]},
    "vib/rms": {"method": "categorize", "cats": [0, 10, 20, 30, 40, 50], "labels": [1, 2, 3, 4, 5]},
    "default": {"method": "threshold", "window": 5, "threshold": [3, 7], "substitution": [3, 7]},
}

SEED_SETTING = "spark.millstream.noiseSeed"


def noise_seed(spark: SparkSession) -> int:
    """The session's masking seed. Anyone holding it can recompute the noise, so without a setting it is drawn anew."""
    if not spark.conf.get(SEED_SETTING, None):
        spark.conf.set(SEED_SETTING, str(secrets.randbits(62)))
    return int(spark.conf.get(SEED_SETTING))


HIDDEN_SENSORS = ["axis;x=pos", "Temperatur Öl"]
DELETE_SENSORS = ["oil level", "humidity"]


def anonymize_readings(spark: SparkSession, base: str) -> DataFrame:
    """Mixed per-sensor masking in one pass."""
    out = anon.anonymize(series_readings(spark, base), ANONYMIZER_CONFIG, seed=noise_seed(spark))
    return out.select("device_id", "sensor", "ts", "topic", "kafka_partition", "seq", "pos", "value", "value_text")


def masking_report(spark: SparkSession, base: str) -> DataFrame:
    """For each sensor the readings there are, those the anonymiser publishes, and those that still show their value."""
    rows = series_readings(spark, base)
    masked = anon.anonymize(rows.withColumn("original", F.col("value")), ANONYMIZER_CONFIG, seed=noise_seed(spark))
    published = masked.groupBy("sensor").agg(F.count(F.lit(1)).alias("published"), F.count_if(F.col("value") == F.col("original")).alias("unchanged"))
    both = rows.groupBy("sensor").agg(F.count(F.lit(1)).alias("readings")).join(published, "sensor", "left")
    return both.select("sensor", "readings", F.coalesce("published", F.lit(0)).alias("published"),
                       F.coalesce("unchanged", F.lit(0)).alias("unchanged"), (F.col("unchanged") / F.col("published")).alias("unchanged_share"))


def hide_sensors(spark: SparkSession, base: str) -> DataFrame:
    """All readings except those of the hidden sensors."""
    return anon.hide(readings(spark, base), HIDDEN_SENSORS).select(*READING_COLUMNS)


def threshold_blocks(spark: SparkSession, base: str) -> DataFrame:
    """Outliers replaced by substitutes within complete blocks of 5."""
    cfg = {"default": {"method": "threshold", "window": 5, "threshold": [3, 7], "substitution": [0, 10]}}
    return anon.anonymize(series_readings(spark, base), cfg).select(*READING_COLUMNS)


def threshold_delete_or_mean(spark: SparkSession, base: str) -> DataFrame:
    """Outliers deleted (oil level, humidity) or replaced with the block mean (others)."""
    band = [20, 80]
    cfg = {s: {"method": "threshold", "window": 5, "threshold": band, "substitution": "delete"}
           for s in DELETE_SENSORS}
    cfg["default"] = {"method": "threshold", "window": 5, "threshold": band, "substitution": "mean"}
    out = anon.anonymize(series_readings(spark, base), cfg)
    mode = F.when(F.col("sensor").isin(DELETE_SENSORS), "delete").otherwise("mean")
    return out.select("topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts",
                      mode.alias("mode"), "value")


def add_integer_noise(spark: SparkSession, base: str) -> DataFrame:
    """Values plus a repeatable integer in 1..99 within complete blocks of 5."""
    cfg = {"default": {"method": "noise", "window": 5, "range": [1, 100]}}
    return anon.anonymize(series_readings(spark, base), cfg, seed=noise_seed(spark)).select(*READING_COLUMNS)


def add_window_noise(spark: SparkSession, base: str) -> DataFrame:
    """Values plus Gaussian noise scaled by the standard deviation of their block of 5."""
    cfg = {"default": {"method": "win_dist", "window": 5, "std": 1.0}}
    return anon.anonymize(series_readings(spark, base), cfg, seed=noise_seed(spark)).select(*READING_COLUMNS)


def categorize_bins(spark: SparkSession, base: str) -> DataFrame:
    """Labels of right-closed bins, outliers clamped into the end bins."""
    cfg = {"default": {"method": "categorize", "cats": [0, 10, 20, 30, 40, 50], "labels": [1, 2, 3, 4, 5]}}
    return anon.anonymize(numeric_readings(spark, base), cfg).select(*READING_COLUMNS)


def categorize_linspace(spark: SparkSession, base: str) -> DataFrame:
    """Index of 5 evenly spaced edges from 0 to 100 below the value."""
    data = numeric_readings(spark, base)
    return data.select("topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts",
                       anon.linspace_bin(F.col("value"), 0.0, 100.0, 5).alias("bin"))


def anonymize_time_windows(spark: SparkSession, base: str) -> DataFrame:
    """Thresholding within closed 60 s windows per series."""
    out = anon.anonymize_time_windows(numeric_readings(spark, base), "60s", 3, 7, 0, 10)
    return out.select(*READING_COLUMNS)


def propose_threshold_limits(spark: SparkSession, base: str) -> DataFrame:
    """Limits for every sensor that leave out about a hundredth of its readings at each end, and its exact median."""
    # read several times, so written once without the JSON around it
    path = f"{new_run_dir(spark, 'sensor-values')}/values"
    numeric_readings(spark, base).select("sensor", "value").write.parquet(path)
    values = spark.read.schema("sensor string, value double").parquet(path)
    tail = {"_low": lambda n: F.ceil(n / 100), "_high": lambda n: n - F.ceil(n / 100) + 1}
    found = values_at_ranks(values, ["sensor"], "value", {**tail, **MIDDLE})
    return found.select("sensor", "n", F.col("_low.value").alias("low"), middle_value().alias("median"), F.col("_high.value").alias("high"),
                        (F.col("_low.below") + F.col("n") - F.col("_high.upto")).alias("outside"))


def limits_config(limits: DataFrame) -> DataFrame:
    """Proposed limits as configuration entries of the anonymiser: values beyond a limit are replaced by it."""
    both = F.array("low", "high")
    return limits.select("sensor", F.lit("threshold").alias("method"), F.lit(1).alias("window"), both.alias("threshold"),
                         both.alias("substitution"))


def read_config(spark: SparkSession, path: str) -> dict:
    """The anonymiser's configuration from such entries, written as JSON. Sensors without an entry are held back."""
    rows = spark.read.schema("sensor string, method string, window int, threshold array<double>, substitution array<double>").json(path)
    return {"default": {"method": "hide"}} | {r["sensor"]: {k: v for k, v in r.asDict().items() if k != "sensor"} for r in rows.toLocalIterator()}
