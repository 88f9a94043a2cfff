"""Builders of small made-up reading tables for operator tests."""

from __future__ import annotations

from datetime import datetime, timedelta

T0 = datetime(2024, 1, 1)  # naive UTC: the test session and process run in UTC

READING_SCHEMA = ("topic string, kafka_partition int, seq bigint, sensor string, pos int, device_id string, "
                  "ts timestamp, value double, value_text string, metadata string, kafka_ts timestamp")


def readings(spark, points, sensor="s", device="d", topic="t"):
    """points: list of (seconds after T0, value); one record per point, in order."""
    rows = []
    for i, (t, v) in enumerate(points):
        ts = T0 + timedelta(seconds=t)
        rows.append((topic, 0, i, sensor, 0, device, ts, None if v is None else float(v),
                     None if v is None else str(v), "{}", ts))
    return spark.createDataFrame(rows, READING_SCHEMA)
