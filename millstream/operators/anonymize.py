"""Anonymisation of readings: hide, threshold, thin, noise and binning.

``anonymize`` picks one method per sensor (with a ``default``) and runs every
method in one scan: one numbering pass gives both the position among all
readings (for block methods) and among non-null values (for thinning), and a
``when`` chain on the sensor picks the output value and whether a row is kept.
Methods that replace ``value`` also clear ``value_text`` so the original token
cannot leak.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.noise import gaussian, uniform_int
from millstream.operators.ordered import series_scan
from millstream.operators.windows import READING_ORDER, SERIES, assign_time_windows

METHODS = ["threshold", "thresholder", "noise", "randomizer", "win_dist", "skip_n", "skipN",
           "keep_every_nth", "categorize", "categorize_linspace", "hide", "pass_through", None]

# What noise is drawn from: aggregated rows have no record, but a device and a time.
IDENTITY = ["topic", "kafka_partition", "seq", "sensor", "pos", "device_id", "ts"]


def hide(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Drop every reading of the given sensors (names compared exactly)."""
    return readings.where(~F.col("sensor").isin(list(sensors)))


def threshold_value(v: Column, lo: float, hi: float, slo: float, shi: float) -> Column:
    """``v > hi`` -> shi; else ``v < lo`` and ``v != shi`` -> slo; else v."""
    return (F.when(v > F.lit(hi), F.lit(float(shi)))
            .when((v < F.lit(lo)) & (v != F.lit(shi)), F.lit(float(slo)))
            .otherwise(v))


def bin_labels(v: Column, cats: Sequence[float], labels: Sequence | None = None,
               clamp: bool = True) -> Column:
    """Right-closed bins ``(c[i], c[i+1]]`` -> ``labels[i]`` (or index i without labels).

    With ``clamp`` values at or below the first edge fall into the first bin
    and values above the last edge into the last bin; otherwise they get null.
    """
    edges = F.array(*[F.lit(float(c)) for c in cats])
    idx = F.size(F.filter(edges, lambda e: e < v)) - 1
    nbins = len(cats) - 1
    if clamp:
        idx = F.least(F.greatest(idx, F.lit(0)), F.lit(nbins - 1))
    else:
        idx = F.when((idx >= 0) & (v <= F.lit(float(cats[-1]))), idx)
    if labels:
        return F.get(F.array(*[F.lit(float(x)) for x in labels]), idx)
    return idx.cast("double")


def linspace_bin(v: Column, low: float, high: float, num: int) -> Column:
    """Index of ``num`` evenly spaced edges strictly below v (0..num); open at both ends."""
    step = (high - low) / (num - 1) if num > 1 else 0.0
    edges = [low + i * step for i in range(num)]
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < v)).cast("int")


def _method_of(config: Mapping) -> tuple[dict, dict]:
    """Entries with their ``method`` (or ``name``); nothing passes unmasked unless that is written out."""
    if "default" not in config:
        raise ValueError("a masking configuration needs a 'default' entry")
    entries = {}
    for sensor, entry in config.items():
        if "method" not in entry and "name" not in entry:
            raise ValueError(f"no anonymisation method for {sensor!r}")
        method = entry["method"] if "method" in entry else entry["name"]
        if method not in METHODS:
            raise ValueError(f"unknown anonymisation method {method!r}")
        entries[sensor] = {**entry, "method": method}
    return {k: v for k, v in entries.items() if k != "default"}, entries["default"]


def anonymize(readings: DataFrame, sensor_config: Mapping, seed: int = 0,
              keys: Sequence[str] = SERIES, order: Sequence[str] = READING_ORDER,
              time_window=None) -> DataFrame:
    """Mask readings with one method per sensor, in a single pass.

    ``sensor_config`` maps sensor -> {"method": name, ...params}, with a
    'default' entry. Methods and their parameters:

    - ``threshold``: window, threshold [lo, hi], substitution [slo, shi] (complete blocks)
    - ``threshold`` with ``substitution`` 'delete' or 'mean': drop outliers or use the block mean
    - ``noise``: window, range [a, b) -> value plus a repeatable integer in [a, b)
    - ``win_dist``: window, std -> Gaussian noise scaled by the block's own std
    - ``keep_every_nth`` / ``skip_n``: N -> keep readings N, 2N, ... (non-null values)
    - ``categorize``: cats, labels (or ``low``/``high``/``num`` for evenly spaced edges)
    - ``hide``: drop the sensor; ``None`` / ``pass_through``: unchanged

    With ``time_window`` (for example '60s') the block methods work on time
    windows anchored at each series' first reading instead of counts of
    readings; only closed windows are output, the open one is held back.
    """
    overrides, default = _method_of(sensor_config)
    entries = [(s, e) for s, e in overrides.items()]

    def pick(field_fn, otherwise=None) -> Column:
        expr = None
        for sensor, entry in entries:
            val = field_fn(entry)
            expr = (F.when(F.col("sensor") == F.lit(sensor), val) if expr is None
                    else expr.when(F.col("sensor") == F.lit(sensor), val))
        dv = field_fn(default)
        return dv if expr is None else expr.otherwise(dv)

    def mname(e):
        m = e.get("method")
        return {"thresholder": "threshold", "randomizer": "noise", "skipN": "keep_every_nth",
                "skip_n": "keep_every_nth", "categorize_linspace": "categorize", "pass_through": None}.get(m, m)

    method = pick(lambda e: F.lit(mname(e)))
    win = pick(lambda e: F.lit(int(e.get("window", 1))).cast("long"))
    data = readings.withColumn("_method", method).where(
        F.col("_method").isNull() | (F.col("_method") != "hide"))
    needs_blocks = any(mname(e) in ("threshold", "noise", "win_dist")
                       for e in list(overrides.values()) + [default])
    needs_nth = any(mname(e) == "keep_every_nth" for e in list(overrides.values()) + [default])

    sums = {}
    if needs_blocks and time_window is None:
        sums["_rn_all"] = F.lit(1).cast("long")
    if needs_nth:
        sums["_rn_val"] = F.when(F.col("value").isNotNull(), 1).otherwise(0).cast("long")
    if sums:
        data = series_scan(data, keys, order, sums=sums,
                           series_count="_n_all" if "_rn_all" in sums else None,
                           row_number=None)
    v = F.col("value")
    if needs_blocks and time_window is not None:
        from millstream.functions.time import interval_micros
        data = assign_time_windows(data, interval_micros(time_window), keys, closed_only=False)
        data = (data.withColumnRenamed("window_index", "_block").withColumnRenamed("window_closed", "_complete")
                .drop("window_start", "window_end"))
    elif needs_blocks:
        block = F.floor((F.col("_rn_all") - 1) / win)
        data = data.withColumns({"_block": block,
                                 "_complete": (block + 1) * win <= F.col("_n_all")})
    if any((mname(e) == "threshold" and isinstance(e.get("substitution"), str)) or mname(e) == "win_dist"
           for e in list(overrides.values()) + [default]):
        own = Window.partitionBy(*keys, "_block")
        data = data.withColumns({"_bmean": F.avg("value").over(own), "_bstd": F.stddev_samp("value").over(own)})
        # a block with one value has no spread to scale noise by, so the value is held back
        data = data.where(F.coalesce(F.col("_method") != "win_dist", F.lit(True)) | F.col("_bstd").isNotNull())

    def out_value(e) -> Column:
        m = mname(e)
        if m == "threshold":
            lo, hi = e.get("threshold", [None, None])
            sub = e.get("substitution")
            outlier = (v > F.lit(hi)) | (v < F.lit(lo))
            if sub == "delete":
                return v
            if sub == "mean":
                return F.when(outlier, F.col("_bmean")).otherwise(v)
            slo, shi = sub
            return threshold_value(v, lo, hi, slo, shi)
        if m == "noise":
            a, b = e.get("range", [0, 1])
            return v + uniform_int(seed, int(a), int(b), *[F.col(c) for c in IDENTITY]).cast("double")
        if m == "win_dist":
            scale = float(e.get("std", 1.0))
            return v + F.lit(scale) * F.coalesce(F.col("_bstd"), F.lit(0.0)) * gaussian(
                seed, *[F.col(c) for c in IDENTITY])
        if m == "categorize":
            if "cats" in e:
                return bin_labels(v, e["cats"], e.get("labels"), e.get("clamp", True))
            return linspace_bin(v, e["low"], e["high"], e["num"]).cast("double")
        return v

    def keep(e) -> Column:
        m = mname(e)
        if m in ("threshold", "noise", "win_dist"):
            k = F.col("_complete") & v.isNotNull()
            if m == "threshold" and e.get("substitution") == "delete":
                lo, hi = e.get("threshold")
                k = k & ~((v > F.lit(hi)) | (v < F.lit(lo)))
            return k
        if m == "keep_every_nth":
            n = int(e.get("N", e.get("n", 1)))
            return v.isNotNull() & (F.col("_rn_val") % F.lit(n) == 0)
        if m == "categorize":
            return v.isNotNull()
        return F.lit(True)

    def clears_text(e) -> Column:
        return F.lit(mname(e) is not None)

    out = data.where(pick(keep)).withColumns({
        "value": pick(out_value).cast("double"),
        "value_text": F.when(~pick(clears_text), F.col("value_text")),
    })
    helper = [c for c in out.columns if c.startswith(("_rn_", "_n_all", "_block", "_complete", "_bmean", "_bstd"))
              or c == "_method"]
    return out.drop(*helper)


def anonymize_time_windows(readings: DataFrame, window, lo: float, hi: float, slo: float, shi: float,
                           keys: Sequence[str] = SERIES) -> DataFrame:
    """Thresholding applied to readings of closed time windows (anchored at the first reading).

    Readings of the last, still open window of each series are held back.
    """
    cfg = {"default": {"method": "threshold", "threshold": [lo, hi], "substitution": [slo, shi]}}
    return anonymize(readings, cfg, keys=keys, time_window=window)
