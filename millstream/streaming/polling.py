"""Polling on a live stream: the current value of every polled node at each tick of a fixed grid.

The clock is the greatest ``server_ts`` of all samples. So the samples of any node let the ticks of all nodes
fall due, also of those that send nothing new. Between batches there is one row for each node, its current sample.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from millstream.functions.time import from_micros, micros

NODE_SCHEMA = "node_id string, tick bigint, server_ts timestamp, sample_id bigint, source_ts timestamp, value array<double>"
POLL_SCHEMA = "node_id string, poll_ts timestamp, source_ts timestamp, value array<double>"
CLOCK_SCHEMA = "clock bigint"


def _tick_from(us: int, step: int) -> int:
    """The first tick at or after a time in microseconds."""
    return -(-us // step) * step


def current_samples(samples: DataFrame, step: int, since: int | None) -> DataFrame:
    """For each node and tick, the last sample since the tick before: one row, however many samples the node sent.

    ``samples`` have the columns of ``NODE_SCHEMA`` but ``tick``. Those older than ``since`` count from there on.
    """
    us = micros("server_ts") if since is None else F.greatest(micros("server_ts"), F.lit(since))
    cols = ["server_ts", "sample_id", "source_ts", "value"]
    last = F.max_by(F.struct(*cols), F.struct("server_ts", "sample_id"))
    return (samples.groupBy("node_id", (us + F.pmod(-us, F.lit(step))).alias("tick")).agg(last.alias("_s"))
            .select("node_id", "tick", *[F.col(f"_s.{c}").alias(c) for c in cols]))


def ticks_before(current: DataFrame, step: int, clock: int) -> DataFrame:
    """Each node's value at every tick before ``clock``, from its ``current_samples``."""
    following = F.lead("tick").over(Window.partitionBy("node_id").orderBy("tick"))
    end = F.least(F.coalesce(following, F.lit(_tick_from(clock, step))), F.lit(_tick_from(clock, step)))
    spans = current.withColumn("_end", end - step).where(F.col("tick") <= F.col("_end"))
    return spans.select("node_id", F.explode(F.sequence("tick", "_end", F.lit(step))).alias("_t"), "source_ts", "value").select(
        "node_id", from_micros("_t").alias("poll_ts"), "source_ts", "value")


def poll_stream(samples: DataFrame, polled: DataFrame, out: str, interval_seconds: int = 900) -> DataStreamWriter:
    """Poll the nodes in ``polled`` (column ``node_id``) over a stream of samples; ``polled_values`` reads the result.

    Samples with a null or empty value only move the clock. A tick is written once the clock has passed it, because
    more samples may come with the tick's very time. Samples that come after their tick was written count from the next one on.
    Each batch writes folders of its own, the clock last. A batch that runs again after a failure replaces them, so no tick
    is missing or repeated.
    """
    step = interval_seconds * 1_000_000

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.where(F.size("value") > 0).select("node_id", "server_ts", "sample_id", "source_ts", "value")
        clock = batch.agg(F.max(micros("server_ts"))).first()[0]
        since = None
        if batch_id:
            since = spark.read.schema(CLOCK_SCHEMA).parquet(f"{out}/clock/batch_id={batch_id - 1}").first()["clock"]
            carried = spark.read.schema(NODE_SCHEMA).parquet(f"{out}/nodes/batch_id={batch_id - 1}").drop("tick")
            usable = usable.unionByName(carried)
            clock = max((t for t in (clock, since) if t is not None), default=None)
        current = current_samples(usable, step, since).join(polled.select("node_id"), "node_id", "left_semi").persist()
        ticks_before(current, step, clock or 0).write.mode("overwrite").parquet(f"{out}/ticks/batch_id={batch_id}")
        last = current.groupBy("node_id").agg(F.max_by(F.struct(*current.columns[1:]), "tick").alias("_s")).select("node_id", "_s.*")
        last.write.mode("overwrite").parquet(f"{out}/nodes/batch_id={batch_id}")
        spark.range(1).select(F.lit(clock).cast("bigint").alias("clock")).write.mode("overwrite").parquet(f"{out}/clock/batch_id={batch_id}")
        current.unpersist()

    return samples.writeStream.foreachBatch(write)


def polled_values(spark: SparkSession, out: str, interval_seconds: int = 900) -> DataFrame:
    """All ticks up to the clock; if the clock stands exactly on a tick, that one as the nodes are now."""
    try:
        clocks = spark.read.schema(f"{CLOCK_SCHEMA}, batch_id bigint").parquet(f"{out}/clock")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], POLL_SCHEMA)  # nothing has come yet
    last = clocks.orderBy(F.desc("batch_id")).first()
    ticks = spark.read.schema(f"{POLL_SCHEMA}, batch_id bigint").parquet(f"{out}/ticks")
    ticks = ticks.where(F.col("batch_id") <= last["batch_id"]).drop("batch_id")
    if last["clock"] is None or last["clock"] % (interval_seconds * 1_000_000):
        return ticks
    now = spark.read.schema(NODE_SCHEMA).parquet(f"{out}/nodes/batch_id={last['batch_id']}")
    return ticks.unionByName(now.select("node_id", from_micros(F.lit(last["clock"])).alias("poll_ts"), "source_ts", "value"))
