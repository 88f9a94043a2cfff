"""Native Structured Streaming windows: fixed origin, global watermark.

When windows may start on a fixed grid (not at each series' first reading),
Spark's own windowed aggregation with a watermark needs no custom state: each
window is emitted once the watermark (latest event time minus ``delay``)
passes its end, late rows beyond the watermark are dropped by Spark, and the
state is checkpointed and cleaned up by the engine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.operators.windows import method_aggregate


def windowed_aggregate(readings: DataFrame, window: str, delay: str, method: str = "mean",
                       start_offset: str | None = None, ts_col: str = "ts") -> DataFrame:
    """Tumbling-window aggregate per series of a streaming (or batch) readings frame.

    ``window`` and ``delay`` are interval strings such as '5 seconds' and
    '10 minutes'; ``start_offset`` shifts the grid from the epoch.
    """
    order = F.struct(F.col(ts_col), "topic", "kafka_partition", "seq", "pos")
    win = F.window(ts_col, window, startTime=start_offset) if start_offset else F.window(ts_col, window)
    return (readings.where(F.col("value").isNotNull())
            .withWatermark(ts_col, delay)
            .groupBy("device_id", "sensor", win.alias("w"))
            .agg(method_aggregate(method, F.col("value"), order).alias("value"), F.count("value").alias("n"))
            .select("device_id", "sensor", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), F.lit(method).alias("method"), "value", "n"))
