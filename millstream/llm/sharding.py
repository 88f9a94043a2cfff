"""Shards by jump consistent hashing: no ring table, and added shards take only the rows they need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key, decided by the key and the shard count alone.

    From shard b the key jumps to floor((b + 1) / r), where r in (0, 1] is drawn from the
    key and b; its shard is the last one below ``shards``. A further shard n changes only
    the keys whose next jump is n, one in n + 1. A null key is a key like any other.
    """
    def jump(b: Column, _: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, b), 11) + 1) / F.lit(float(1 << 53))
        to = F.floor((b + 1) / r)
        return F.when(to < shards, to).otherwise(b)
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), F.lit(0).cast("bigint"), jump).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int, size: Column, runs: int = 1024) -> DataFrame:
    """``df`` with ``shard``, ``slot`` (0, 1, ... within the shard), ``grown_shard`` and ``size``.

    ``grown_shard`` is the shard if one more were added. Slots are numbered in parallel:
    each shard has ``runs`` runs of rows by key hash, numbered on their own and moved by
    the row counts of the runs before. Rows that repeat a key get slots of their own.
    An empty table stays empty; columns of ``df`` with the names of the new ones are replaced.
    """
    placed = (df.withColumn("size", size.cast("bigint"))
              .withColumn("shard", jump_shard(F.col(key), shards))
              .withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
              .withColumn("_run", F.pmod(F.xxhash64(F.col(key), F.lit("run")), F.lit(runs)).cast("int")))
    runs_before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed.groupBy("shard", "_run").agg(F.count("*").alias("_rows"))
              .select("shard", "_run", F.coalesce(F.sum("_rows").over(runs_before), F.lit(0)).alias("_before")))
    within = Window.partitionBy("shard", "_run").orderBy(key, "size")
    return (placed.withColumn("_at", F.row_number().over(within) - 1)
            .join(counts, ["shard", "_run"])
            .withColumn("slot", F.col("_before") + F.col("_at"))
            .drop("_run", "_before", "_at"))
