"""Shaping results as message-topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.time import format_envelope_ts


def window_envelopes(results: DataFrame, ts_col: str = "window_start") -> DataFrame:
    """Window results -> one envelope per series and window: {metadata: {deviceID}, data: {sensor: [..]}}."""
    item = F.struct(format_envelope_ts(ts_col).alias("timestamp"), F.col("value").cast("string").alias("value"))
    env = F.to_json(F.struct(F.struct(F.col("device_id").alias("deviceID")).alias("metadata"),
                             F.create_map(F.col("sensor"), F.array(item)).alias("data")),
                    {"ignoreNullFields": "false"})
    return results.select(F.col("device_id").alias("key"), env.alias("value"))


def record_messages(records: DataFrame, columns: Sequence[str], topic_col: str = "out_topic",
                    key_col: str | None = None, ref_col: str | None = None) -> DataFrame:
    """Flat records -> (topic, key, value) with the record as a JSON object, and ``ref``, which tells equal records apart."""
    value = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    key = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    ref = [F.col(ref_col).cast("string").alias("ref")] if ref_col else []
    return records.select(F.col(topic_col).alias("topic"), key.alias("key"), value.alias("value"), *ref)


def kpi_envelopes(kpis: DataFrame) -> DataFrame:
    """Billing KPIs -> one envelope per device and window, stamped with the window's end."""
    item = F.struct(format_envelope_ts("window_end").alias("timestamp"), F.col("value").alias("value"))
    data = F.map_from_entries(F.array_sort(F.collect_list(F.struct("kpi", F.array(item)))))
    env = F.to_json(F.struct(F.struct(F.col("device_id").alias("deviceID")).alias("metadata"), F.col("data")),
                    {"ignoreNullFields": "false"})
    return (kpis.groupBy("device_id", "window_end").agg(data.alias("data"))
            .select(F.col("device_id").alias("key"), env.alias("value"), "window_end"))
