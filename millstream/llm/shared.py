"""Helpers shared by the corpus operators: run folders, lineage cuts, splitting of large groups."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstream.session import table_path, work_dir

#: Group keys are a few numbers, so this many are a few megabytes.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def run_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the folder that all executors share."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def extended(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` with further columns, given as DDL."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def cut(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows in the shared checkpoint folder."""
    work_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back; later readers take single columns."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_cells(df: DataFrame, keys: list[str], spread: Column, max_rows: int) -> DataFrame:
    """Split groups of over ``max_rows`` rows so that any two rows of a group still meet.

    The rows of a large group are dealt to parts by ``spread``. Every pair of parts is a
    cell, so a row is copied once for each part. Adds ``part`` (the row's own part) and
    ``cell`` (the pair of parts): two rows of different parts meet in the one cell of
    their parts, two rows of one part p in the cell (p, p). Groups within the limit
    are one cell. ``keys`` must not be null.
    """
    large = df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > max_rows)
    large = cut(large.select(*keys, F.ceil(F.col("_rows") / max_rows).cast("int").alias("_parts")))
    if large.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        large = F.broadcast(large)
    dealt = df.join(large, keys, "left").withColumn("_parts", F.coalesce("_parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(spread, F.col("_parts")).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    cell = F.least("part", "_other").cast("long") * F.lit(1 << 31) + F.greatest("part", "_other")
    return dealt.withColumn("cell", cell).drop("_parts", "_other")


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at a time: Python objects of long texts take several times their size."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` (numbers) as tables that end where a group ends, with the borders of the groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*held, batch]).combine_chunks()
        borders = _borders(table, keys)
        if len(borders) > 2:
            yield table.slice(0, borders[-2]), borders[:-1]
            table = table.slice(borders[-2])
        held = table.to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, _borders(table, keys)


def _borders(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(max(0, len(table) - 1), bool)
    for key in keys:
        new |= np.diff(table.column(key).to_numpy()) != 0
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]])
