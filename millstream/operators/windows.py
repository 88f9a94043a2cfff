"""Time windows anchored at a series' first reading, and count windows.

Time windows (tumbling, ``[start, end)``) start at the first reading of each
series, as the edge aggregator does, not at the epoch. The anchor and the last
reading time of every series come from a small per-series aggregate that is
joined back (adaptive execution broadcasts it when its measured size allows);
the aggregation itself groups by (series, window), so a huge series is spread
over its many windows and every aggregate is combined map-side first.

Count windows number the readings of a series with the bucketed scan of
:mod:`millstream.operators.ordered`, then group by (series, block).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.stats import sample_excess_kurtosis, sample_skewness
from millstream.functions.time import from_micros, interval_micros, micros
from millstream.operators.joins import join_small
from millstream.operators.ordered import series_scan

SERIES = ["device_id", "sensor"]
READING_ORDER = ["ts", "topic", "kafka_partition", "seq", "pos"]

# Aggregate methods the aggregator accepts (pandas names).
METHODS = ["mean", "median", "last", "first", "sum", "min", "max", "count",
           "std", "var", "sem", "prod", "nunique", "skew"]


def method_aggregate(method: str, value: Column, order: Column) -> Column:
    """Aggregate expression for one method over ``value``; ``order`` ranks readings."""
    n = F.count(value)
    if method == "mean":
        return F.avg(value)
    if method == "median":
        return F.median(value)
    if method == "last":
        return F.max_by(value, F.when(value.isNotNull(), order))
    if method == "first":
        return F.min_by(value, F.when(value.isNotNull(), order))
    if method == "sum":
        return F.sum(value)
    if method == "min":
        return F.min(value)
    if method == "max":
        return F.max(value)
    if method == "count":
        return n.cast("double")
    if method == "std":
        return F.stddev_samp(value)
    if method == "var":
        return F.var_samp(value)
    if method == "sem":
        return F.stddev_samp(value) / F.sqrt(n)
    if method == "prod":
        return F.product(value)
    if method == "nunique":
        return F.count_distinct(value).cast("double")
    if method == "skew":
        return sample_skewness(value, n)
    raise ValueError(f"unknown aggregation method {method!r}; known: {', '.join(METHODS)}")


def normalise_config(config: Mapping, default_key: str = "default") -> tuple[dict, dict]:
    """Split a per-sensor config into (overrides, default).

    Each entry is ``{"method": m, "window_size": w}`` or a ``[method, n]`` pair;
    a method of ``None`` (or the string ``"None"``) means pass-through.
    """
    def norm(entry):
        if isinstance(entry, Mapping):
            method = entry.get("method")
            size = entry.get("window_size", entry.get("window", entry.get("n")))
        else:
            method, size = entry[0], entry[1]
        if method in ("None", "none", "null"):
            method = None
        if method is not None and method not in METHODS:
            raise ValueError(f"unknown aggregation method {method!r}")
        return {"method": method, "size": size}

    overrides = {k: norm(v) for k, v in config.items() if k != default_key}
    default = norm(config[default_key]) if default_key in config else {"method": "mean", "size": "5s"}
    return overrides, default


def _by_sensor(overrides: dict, default: dict, field: str, convert) -> Column:
    expr = None
    for sensor, entry in overrides.items():
        value = F.lit(convert(entry[field]))
        expr = F.when(F.col("sensor") == F.lit(sensor), value) if expr is None else expr.when(
            F.col("sensor") == F.lit(sensor), value)
    dflt = F.lit(convert(default[field]))
    return dflt if expr is None else expr.otherwise(dflt)


def sensor_method(sensor_config: Mapping) -> Column:
    """The method that a configuration gives the row's ``sensor``."""
    return _by_sensor(*normalise_config(sensor_config), "method", lambda m: m)


def series_bounds(readings: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """First and last reading time (microseconds) of every series: a small table."""
    return readings.groupBy(*keys).agg(F.min(micros("ts")).alias("_t0"),
                                       F.max(micros("ts")).alias("_tmax"))


def assign_time_windows(readings: DataFrame, window_us: Column | int,
                        keys: Sequence[str] = SERIES, closed_only: bool = True,
                        origin: str = "first") -> DataFrame:
    """Add ``window_index``, ``window_start`` and ``window_end``.

    ``origin='first'`` anchors each series' grid at its first reading; an ISO
    timestamp (for example '2025-03-03T00:00:00Z') anchors every series at that
    fixed instant, which needs no per-series anchor and keeps the grid stable
    when earlier rows are filtered out. With ``closed_only`` only readings of
    windows that the series has left (a reading at or after the window end
    exists) are kept.
    """
    w = F.lit(window_us) if isinstance(window_us, int) else window_us
    bounds = series_bounds(readings, keys)
    if origin != "first":
        bounds = bounds.withColumn("_t0", micros(F.lit(origin).cast("timestamp")))
    out = (readings.withColumn("_w", w.cast("long"))
           .join(bounds, on=list(keys), how="inner"))
    us = micros("ts")
    k = F.floor((us - F.col("_t0")) / F.col("_w"))
    out = out.withColumn("window_index", k)
    start_us = F.col("_t0") + F.col("window_index") * F.col("_w")
    out = out.withColumns({"window_start": from_micros(start_us),
                           "window_end": from_micros(start_us + F.col("_w"))})
    if closed_only:
        out = out.where(F.col("_tmax") >= start_us + F.col("_w"))
    else:
        out = out.withColumn("window_closed", F.col("_tmax") >= start_us + F.col("_w"))
    return out.drop("_t0", "_tmax", "_w")


def aggregate_time(readings: DataFrame, sensor_config: Mapping, keys: Sequence[str] = SERIES,
                   closed_only: bool = True, order: Sequence[str] = READING_ORDER,
                   origin: str = "first") -> DataFrame:
    """Per-sensor tumbling time windows with a method each; a 'default' entry covers the rest.

    ``readings`` should hold non-null values only. Returns one row per series
    and window: keys, window_start, window_end, method, value, n. Sensors whose
    method is pass-through are left out (see :func:`pass_through`).
    """
    overrides, default = normalise_config(sensor_config)
    method_col = _by_sensor(overrides, default, "method", lambda m: m)
    size_col = _by_sensor(overrides, default, "size", lambda s: interval_micros(s) if s is not None else None)
    data = readings.withColumn("method", method_col).where(F.col("method").isNotNull())
    data = assign_time_windows(data, size_col, keys, closed_only, origin)
    return _aggregate_by_method(data, [*keys, "window_start", "window_end"], _methods(overrides, default), order)


def _methods(overrides: dict, default: dict) -> list[str]:
    return sorted({e["method"] for e in [*overrides.values(), default] if e["method"]})


def _aggregate_by_method(data: DataFrame, by: Sequence[str], used: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group and ``method`` (a column of ``data``) with the method's ``value`` and the number of rows."""
    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [method_aggregate(m, F.when(F.col("method") == m, F.col("value")), order_struct).alias(f"_m_{m}")
            for m in used]
    grouped = data.groupBy(*by, "method").agg(
        F.count(F.lit(1)).alias("n"), *aggs)
    value = None
    for m in used:
        value = (F.when(F.col("method") == m, F.col(f"_m_{m}")) if value is None
                 else value.when(F.col("method") == m, F.col(f"_m_{m}")))
    return grouped.select(*by, "method", value.cast("double").alias("value"), "n")


def aggregate_again(readings: DataFrame, wanted: DataFrame, sensor_config: Mapping, keys: Sequence[str] = SERIES,
                    order: Sequence[str] = READING_ORDER) -> DataFrame:
    """The windows in ``wanted`` (keys and ``window_start``, each once) aggregated anew over all their readings.

    A series' grid is taken from its wanted windows, so the anchor isn't needed. Readings of other windows are
    left out where they are read, before anything is shuffled, as long as the wanted windows can be broadcast.
    """
    overrides, default = normalise_config(sensor_config)
    size = _by_sensor(overrides, default, "size", lambda s: interval_micros(s) if s is not None else None).cast("long")
    grid = wanted.groupBy(*keys).agg(F.min(micros("window_start")).alias("_t0")).withColumn("_w", size)
    placed = join_small(readings.withColumn("method", _by_sensor(overrides, default, "method", lambda m: m)), grid, keys)
    start = micros("ts") - F.pmod(micros("ts") - F.col("_t0"), F.col("_w"))
    placed = placed.withColumn("window_start", from_micros(start)).drop("_t0", "_w")
    mine = join_small(placed, wanted.select(*keys, "window_start"), [*keys, "window_start"], "left_semi")
    return _aggregate_by_method(mine, [*keys, "window_start"], _methods(overrides, default), order)


def pass_through(readings: DataFrame, sensor_config: Mapping) -> DataFrame:
    """Readings of sensors whose configured method is pass-through (``None``)."""
    overrides, default = normalise_config(sensor_config)
    method_col = _by_sensor(overrides, default, "method", lambda m: m if m is not None else "__pass__")
    return readings.where(method_col == "__pass__")


def time_window_methods(readings: DataFrame, window, keys: Sequence[str] = SERIES,
                        closed_only: bool = False, order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Every aggregator method at once per series and window (non-null values).

    Each window's values are sorted once, which gives the median and the number of distinct values. So the windows
    are aggregated as they pass, and no task keeps values or counts of many windows at a time.
    """
    data = assign_time_windows(readings, interval_micros(window), keys, closed_only)
    v = F.col("value")
    by_value = Window.partitionBy(*keys, "window_start").orderBy(v.asc_nulls_last())
    whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    twice = 2 * F.row_number().over(by_value)
    size = F.count(v).over(whole)
    data = data.withColumns({"_middle": F.when(twice.between(size, size + 2), v),
                             "_new": v.isNotNull() & ~v.eqNullSafe(F.lag(v).over(by_value))})
    low, high = F.min("_middle"), F.max("_middle")
    order_struct = F.struct(*[F.col(c) for c in order])
    n = F.count(v)
    return data.groupBy(*keys, "window_start").agg(
        n.alias("cnt"), F.sum(v).alias("sum"), F.avg(v).alias("mean"),
        F.when(low == high, low).otherwise(low / 2 + high / 2).alias("median"),
        F.min(v).alias("min"), F.max(v).alias("max"),
        method_aggregate("first", v, order_struct).alias("first"),
        method_aggregate("last", v, order_struct).alias("last"),
        F.stddev_samp(v).alias("std"), F.var_samp(v).alias("var"),
        (F.stddev_samp(v) / F.sqrt(n)).alias("sem"), F.product(v).alias("prod"),
        F.count_if("_new").alias("nunique"), sample_skewness(v, n).alias("skew"))


def fill_time_windows(readings: DataFrame, window, keys: Sequence[str] = SERIES) -> DataFrame:
    """Window mean, count and sum on a gap-free grid from the first to the last occupied window.

    The grid comes from the small per-series table, so the ``sequence`` never
    touches reading rows; empty windows get mean null, count 0 and sum 0.
    """
    w = interval_micros(window)
    data = assign_time_windows(readings, w, keys, closed_only=False)
    agg = data.groupBy(*keys, "window_index").agg(
        F.avg("value").alias("mean"), F.count("value").alias("cnt"), F.sum("value").alias("sum"))
    grid = (series_bounds(readings, keys)
            .select(*keys, "_t0", F.explode(F.sequence(
                F.lit(0).cast("long"), F.floor((F.col("_tmax") - F.col("_t0")) / F.lit(w)))).alias("window_index")))
    out = grid.join(agg, on=[*keys, "window_index"], how="left")
    return out.select(*keys, from_micros(F.col("_t0") + F.col("window_index") * F.lit(w)).alias("window_start"),
                      "mean", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"),
                      F.coalesce("sum", F.lit(0.0)).alias("sum"))


def approx_window_median(readings: DataFrame, window, accuracy: int = 1000,
                         keys: Sequence[str] = SERIES) -> DataFrame:
    """Approximate median per series and window; rank error at most n / accuracy."""
    data = assign_time_windows(readings, interval_micros(window), keys, closed_only=False)
    return data.groupBy(*keys, "window_start").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("approx_median"),
        F.count("value").alias("n"))


def number_blocks(readings: DataFrame, n: Column | int, keys: Sequence[str] = SERIES,
                  order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Add ``rn`` (1-based), ``block`` = (rn-1) div n and ``complete`` per series."""
    size = F.lit(n) if isinstance(n, int) else n
    out = series_scan(readings, keys, order, row_number="rn", series_count="_series_n")
    out = out.withColumn("_n", size.cast("long"))
    out = out.withColumns({
        "block": F.floor((F.col("rn") - 1) / F.col("_n")).cast("long"),
    })
    out = out.withColumn("complete", (F.col("block") + 1) * F.col("_n") <= F.col("_series_n"))
    return out.drop("_series_n", "_n")


def aggregate_count(readings: DataFrame, sensor_config: Mapping, keys: Sequence[str] = SERIES,
                    order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Every n consecutive readings -> one value stamped with the block's last timestamp.

    ``sensor_config`` maps sensor -> [method, n] with a 'default' entry; only
    complete blocks are emitted, the remainder is held back.
    """
    overrides, default = normalise_config(sensor_config)
    method_col = _by_sensor(overrides, default, "method", lambda m: m)
    size_col = _by_sensor(overrides, default, "size", lambda s: int(s) if s is not None else None)
    data = readings.withColumn("method", method_col).where(F.col("method").isNotNull())
    data = number_blocks(data, size_col, keys, order).where(F.col("complete"))
    used = sorted({e["method"] for e in list(overrides.values()) + [default] if e["method"]})
    order_struct = F.struct(*[F.col(c) for c in order])
    aggs = [method_aggregate(m, F.when(F.col("method") == m, F.col("value")), order_struct).alias(f"_m_{m}")
            for m in used]
    grouped = data.groupBy(*keys, "block", "method").agg(
        F.max_by("ts", order_struct).alias("ts"), *aggs)
    value = None
    for m in used:
        value = (F.when(F.col("method") == m, F.col(f"_m_{m}")) if value is None
                 else value.when(F.col("method") == m, F.col(f"_m_{m}")))
    return grouped.select(*keys, "block", "ts", "method", value.cast("double").alias("value"))


def block_features(readings: DataFrame, n: int, keys: Sequence[str] = SERIES,
                   order: Sequence[str] = READING_ORDER) -> DataFrame:
    """Mean, sample std, sample variance and sample excess kurtosis of every complete block."""
    data = number_blocks(readings, n, keys, order).where(F.col("complete"))
    v = F.col("value")
    order_struct = F.struct(*[F.col(c) for c in order])
    return data.groupBy(*keys, "block").agg(
        F.max_by("ts", order_struct).alias("ts"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"), F.var_samp(v).alias("var"),
        sample_excess_kurtosis(v, F.count(v)).alias("kurt"))
