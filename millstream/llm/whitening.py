"""Whitened vectors: uncorrelated components of equal variance, fitted on each distinct vector once or by its copies."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millstream.llm.shared import extended, stored

#: Copies of a vector that one task joins, at least. A vector with more is dealt to several tasks.
COPIES = 50_000
#: Vectors that are dealt, at most; a key and a number each, so they can be broadcast.
DEALT = 500_000


def _matrix(column: pa.ChunkedArray | pa.Array, dims: int) -> np.ndarray:
    """A list column, each entry ``dims`` long, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(df: DataFrame, kind: str, of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``of(batch)`` over all batches. Tasks add up their own; Spark adds up the tasks' entries."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(of, batches))
        entries = pa.list_(pa.int64() if kind == "bigint" else pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array([np.ravel(total)] if np.ndim(total) else [], entries)], ["part"])

    entries = df.mapInArrow(run, f"part array<{kind}>").select(F.posexplode("part").alias("at", "entry"))
    found = entries.groupBy("at").agg(F.sum("entry").alias("entry")).toPandas().sort_values("at")
    return found["entry"].to_numpy()


def _covariance(df: DataFrame, dims: int, centred: Callable[[pa.RecordBatch], np.ndarray], n: int) -> np.ndarray:
    """The weighted covariance of rows that ``centred`` has moved to mean zero, divisor ``n``."""
    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = centred(batch)
        return (x * batch.column("weight").to_numpy()[:, None]).T @ x
    return _summed(df, "double", products).reshape(dims, dims) / n


def joined_back(rows: DataFrame, distinct: DataFrame, key: str, copies: str, total: int) -> DataFrame:
    """``rows`` with the columns of ``distinct``, which holds each ``key`` once and its number of rows.

    A key with many rows is dealt to several tasks: its rows by a hash, its distinct row to each. At most
    ``DEALT`` keys can have that many rows.
    """
    limit = max(COPIES, total // DEALT)
    hashed = F.xxhash64(key)
    parts = F.ceil(F.max(copies) / limit).cast("int").alias("_parts")
    dealt = F.broadcast(distinct.where(F.col(copies) > limit).groupBy(hashed.alias("_hash")).agg(parts))
    several = F.coalesce("_parts", F.lit(1))

    def keyed(df: DataFrame, part: Column) -> DataFrame:
        return df.withColumn("_hash", hashed).join(dealt, "_hash", "left").withColumn("_part", part).drop("_parts", "_hash")

    left = keyed(rows, F.pmod(F.xxhash64(F.monotonically_increasing_id()), several).cast("int"))
    right = keyed(distinct, F.explode(F.sequence(F.lit(0), several - 1)))
    return left.join(right, [key, "_part"]).drop("_part")


def whiten(df: DataFrame, vector: str, components: int = 16, by_copies: bool = False) -> DataFrame:
    """``df`` with its vectors' whitened ``components``, for vectors of whole numbers.

    Adds ``whitened`` (array of doubles), ``explained`` (each component's share of the variance),
    ``deviation`` (decimal: the sum over dimensions of (n * x - sum of x)^2, exact), ``n`` (vectors fitted)
    and ``identity_error`` (how far the covariance of the result is from the identity matrix at most).

    Equal vectors are grouped; the fit weighs each group one, or its number of rows if ``by_copies``.
    Each distinct vector is whitened once and joined back to its rows. Components without variance are left
    out, so there can be fewer than asked for. Rows without a vector are dropped. All vectors must be of the
    same length; an error says so if they aren't. An empty table stays empty. Columns with the new names are replaced.
    """
    new = ["whitened", "explained", "deviation", "n", "identity_error"]
    rows = stored(df.select(F.struct(*[c for c in df.columns if c not in new]).alias("row"), F.col(vector).alias("x"))
                  .where("x is not null"), "vectors")
    distinct = rows.groupBy("x").agg(F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("weight", F.col("copies") if by_copies else F.lit(1).cast("bigint")), "distinct")
    total, n, dims, least = distinct.agg(F.sum("copies"), F.sum("weight"), F.max(F.size("x")), F.min(F.size("x"))).first()
    if dims != least:
        raise ValueError(f"vectors of {least} and of {dims} dimensions")
    out = "row.*", *new
    schema = "whitened array<double>, explained array<double>, deviation decimal(38, 0), n bigint, identity_error double"
    if not dims:
        return df.sparkSession.createDataFrame([], extended(rows.select("row"), schema)).select(*out)

    sums = _summed(distinct, "bigint", lambda b: b.column("weight").to_numpy() @ _matrix(b.column("x"), dims))

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return (n * _matrix(batch.column("x"), dims) - sums) / n

    values, vectors = np.linalg.eigh(_covariance(distinct, dims, centred, n))
    real = [k for k in np.argsort(-values)[:components] if values[k] > 1e-12 * values.max()]
    project = vectors[:, real] / np.sqrt(values[real])
    explained = (values[real] / values.sum()).tolist() if real else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = n * _matrix(batch.column("x"), dims) - sums
            if len(exact) and int(np.abs(exact).max()) ** 2 * dims >= 1 << 63:
                exact = exact.astype(object)  # Python's numbers have no limit
            far = pa.array((exact * exact).sum(axis=1).tolist(), pa.decimal128(38, 0))
            found = pa.array(list(centred(batch) @ project), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, found, far], [*batch.schema.names, "whitened", "deviation"])

    made = stored(distinct.mapInArrow(run, extended(distinct, "whitened array<double>, deviation decimal(38, 0)")), "whitened")
    found = _covariance(made, len(real), lambda b: _matrix(b.column("whitened"), len(real)), n) if real else np.eye(0)
    error = float(np.abs(found - np.eye(len(real))).max(initial=0))
    made = made.select("x", "copies", "whitened", "deviation")
    return (joined_back(rows, made, "x", "copies", total)
            .withColumn("explained", F.array(*map(F.lit, explained)).cast("array<double>"))
            .withColumn("n", F.lit(n).cast("bigint")).withColumn("identity_error", F.lit(error)).select(*out))
