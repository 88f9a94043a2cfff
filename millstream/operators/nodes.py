"""Per-node state views over OPC UA samples: on-change filter, polling ticks, latest value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.functions.time import from_micros, micros
from millstream.operators.ordered import series_scan
from millstream.operators.series import changes_only


def on_change(samples: DataFrame, order=("source_ts", "sample_id"), ts_col: str = "source_ts") -> DataFrame:
    """Keep a node's first sample and every sample whose value array differs from the previous one."""
    return changes_only(samples, ["node_id"], list(order), "value", ts_col)


def sample_at(samples: DataFrame, interval_seconds: int) -> DataFrame:
    """Current value of every node at each tick of a fixed grid (an as-of join by expansion).

    Each sample covers the ticks from its own time up to (not including) the
    next sample's time; the grid runs from the first tick at or after a node's
    first sample to the last tick at or before its last sample. The expansion
    only produces output rows, one per (node, tick).
    """
    step = interval_seconds * 1_000_000
    valid = samples.where(F.size("value") > 0)
    nxt = series_scan(valid, ["node_id"], ["source_ts", "sample_id"], ts_col="source_ts",
                      lags=["source_ts"], descending=True)
    us = micros("source_ts")
    first_tick = us + F.pmod(-us, F.lit(step))
    nxt_us = micros("prev_source_ts")
    # last tick strictly before the next sample; for the last sample, its own time
    last_tick = F.when(nxt_us.isNull(), us - F.pmod(us, F.lit(step))).otherwise(
        (nxt_us - 1) - F.pmod(nxt_us - 1, F.lit(step)))
    rows = nxt.select("node_id", "source_ts", "value", first_tick.alias("_a"), last_tick.alias("_b"))
    rows = rows.where(F.col("_a") <= F.col("_b"))
    ticks = rows.select("node_id", "source_ts", "value",
                        F.explode(F.sequence("_a", "_b", F.lit(step))).alias("_t"))
    return ticks.select("node_id", from_micros("_t").alias("poll_ts"), "source_ts", "value")


def latest_values(samples: DataFrame) -> DataFrame:
    """The latest sample (by source time, then sample id) of every node with a value."""
    valid = samples.where(F.size("value") > 0)
    last = valid.groupBy("node_id").agg(
        F.max_by(F.struct("source_ts", "sample_id", "value"), F.struct("source_ts", "sample_id")).alias("_l"))
    return last.select("node_id", F.col("_l.source_ts").alias("last_ts"), F.col("_l.sample_id").alias("sample_id"),
                       F.col("_l.value").alias("value"))
