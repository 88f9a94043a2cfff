"""Exact order statistics of groups of any size: medians, tail values and how many values lie beyond them.

No task sorts a whole group. A quantile sketch first brackets each wanted rank. One pass then counts the values
below the bracket and those in each of its cells. Only the cell that holds the rank is looked at value by value,
with equal values already counted together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.operators.joins import join_small

CELLS = 1000


def _brackets(rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Callable[[Column], Column]], parts: int) -> DataFrame:
    """Per group its size ``n`` and, for each rank, two values with the wanted one between them."""
    edges = F.percentile_approx(value, [i / parts for i in range(1, parts)], 10 * parts)
    groups = rows.groupBy(*keys).agg(F.count(value).alias("n"), F.concat(
        F.array(F.min(value)), edges, F.array(F.max(value))).alias("_edges"))

    def bracket(name: str, rank: Column) -> Column:
        # one part more on both sides than the rank's own: the sketch errs by a tenth of a part at most
        low = F.greatest(F.floor((rank - 1) * parts / F.col("n")) - 1, F.lit(0))
        high = F.least(F.ceil(rank * parts / F.col("n")) + 1, F.lit(parts))
        return F.struct(F.lit(name).alias("name"), rank.cast("bigint").alias("rank"),
                        F.get("_edges", low.cast("int")).alias("low"), F.get("_edges", high.cast("int")).alias("high"))

    return groups.select(*keys, "n", F.array(*[bracket(name, fn(F.col("n"))) for name, fn in ranks.items()]).alias("_wanted"))


def values_at_ranks(rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Callable[[Column], Column]],
                    parts: int = 1000) -> DataFrame:
    """For each group its size ``n`` and, for each name in ``ranks``, a struct of ``value``, ``below`` and ``upto``.

    ``ranks`` maps a name to a function from ``n`` to a rank from 1 to ``n``, in ascending order of the non-null
    doubles in ``value``. ``below`` counts the smaller values, ``upto`` those not greater. ``rows`` are read
    several times, so they should come from a table. Groups without values are left out; null keys aren't supported.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    groups = _brackets(rows, keys, "_v", ranks, parts)
    v = F.col("_v")

    def place(w: Column) -> Column:
        """Cell 0 with all values below the bracket, which needn't be told apart; null above it."""
        cell = F.coalesce(F.width_bucket(v, w["low"], w["high"], F.lit(CELLS)), F.lit(1)).cast("bigint")
        return F.when(v < w["low"], F.struct(w["name"].alias("name"), w["rank"].alias("rank"), F.lit(0).cast("bigint").alias("cell"),
                                             F.lit(None).cast("double").alias("value"))).when(
            v <= w["high"], F.struct(w["name"].alias("name"), w["rank"].alias("rank"), cell.alias("cell"), v.alias("value")))

    places = join_small(rows, groups.drop("n"), keys).select(*keys, F.explode(F.array_compact(F.transform("_wanted", place))).alias("_p"))
    which = [*keys, "name", "rank"]
    counts = places.select(*keys, "_p.*").groupBy(*which, "cell", "value").agg(F.count(F.lit(1)).alias("_c"))

    # at most one row a cell in each window
    cells = counts.groupBy(*which, "cell").agg(F.sum("_c").alias("_c")).withColumn(
        "_upto", F.sum("_c").over(Window.partitionBy(*which).orderBy("cell")))
    held = cells.where((F.col("_upto") - F.col("_c") < F.col("rank")) & (F.col("rank") <= F.col("_upto")))
    inside = counts.join(held.select(*which, "cell", (F.col("_upto") - F.col("_c")).alias("_before")), [*which, "cell"])
    inside = inside.withColumn("_upto", F.col("_before") + F.sum("_c").over(Window.partitionBy(*which, "cell").orderBy("value")))
    found = inside.where((F.col("_upto") - F.col("_c") < F.col("rank")) & (F.col("rank") <= F.col("_upto")))
    result = F.struct("value", (F.col("_upto") - F.col("_c")).alias("below"), F.col("_upto").alias("upto"))
    by_name = found.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == name, result)).alias(name) for name in ranks])
    return groups.select(*keys, "n").join(by_name, list(keys))


def exact_medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact median of each group, as ``median``, where a group may be too large to sort in one task."""
    found = values_at_ranks(rows, keys, value, MIDDLE)
    return found.select(*keys, "n", middle_value().alias("median"))


MIDDLE = {"lower": lambda n: F.floor((n + 1) / 2), "upper": lambda n: F.floor(n / 2) + 1}


def middle_value() -> Column:
    """The mean of the two middle values (one value twice if their number is odd)."""
    return F.when(F.col("lower.value") == F.col("upper.value"), F.col("lower.value")).otherwise(
        (F.col("lower.value") + F.col("upper.value")) / 2)
