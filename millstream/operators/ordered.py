"""Ordered per-series computations that stay parallel when one series is huge.

A plain ``Window.partitionBy(series).orderBy(...)`` puts a whole series into one
task; if one device sends a third of all readings, that task holds a third of
the data. Instead, every series is cut into time buckets (by default one hour
of event time). Row-level work runs in windows over (series, bucket); what
crosses bucket borders (running totals, the previous row, the last non-null
value) is carried by a small per-bucket table, one row per series and bucket,
which is scanned in bucket order and joined back. The join's small side is
sized at run time by adaptive execution, which broadcasts it only when its
measured size allows.

Both branches read the same shuffle of the input (Spark reuses the exchange),
so the input is scanned and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import micros

DEFAULT_BUCKET_SECONDS = 3600
BUCKET = "_bkt"


def add_bucket(df: DataFrame, ts_col: str = "ts", bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add the event-time bucket column used to split long series."""
    return df.withColumn(BUCKET, F.floor(micros(ts_col) / F.lit(bucket_seconds * 1_000_000)))


def _ordering(order: Sequence, descending: bool) -> list[Column]:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return [c.desc() for c in cols] if descending else cols


def series_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                ts_col: str = "ts",
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                sums: dict[str, Column] | None = None,
                lags: Sequence[str] = (),
                ffill: Sequence[str] = (),
                row_number: str | None = None,
                series_count: str | None = None,
                descending: bool = False,
                keep_bucket: bool = False) -> DataFrame:
    """Add ordered per-series columns to ``df``.

    - ``sums``: name -> expression; adds the inclusive running sum in order.
    - ``lags``: adds ``prev_<c>``, the value of ``c`` on the previous row of the
      series (null on its first row). With ``descending=True`` it is the next row.
    - ``ffill``: adds ``ffill_<c>``, the last non-null ``c`` at or before the row.
    - ``row_number``: name for the 1-based position in the series.
    - ``series_count``: name for the number of rows of the series.

    ``order`` must start with ``ts_col`` (ascending), so that bucket order
    agrees with row order.
    """
    sums = dict(sums or {})
    if row_number:
        sums[row_number] = F.lit(1).cast("long")
    keys = list(keys)
    part = keys + [BUCKET]
    ordering = _ordering(order, descending)
    bucket_order = F.col(BUCKET).desc() if descending else F.col(BUCKET)

    data = df if BUCKET in df.columns else add_bucket(df, ts_col, bucket_seconds)
    data = data.withColumns({f"_x_{n}": e for n, e in sums.items()})
    w_run = Window.partitionBy(*part).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    w_row = Window.partitionBy(*part).orderBy(*ordering)

    local_cols: dict[str, Column] = {}
    for n in sums:
        local_cols[f"_l_{n}"] = F.sum(f"_x_{n}").over(w_run)
    for c in lags:
        local_cols[f"_p_{c}"] = F.lag(c).over(w_row)
    for c in ffill:
        local_cols[f"_f_{c}"] = F.last(c, ignorenulls=True).over(w_run)
    if lags:
        local_cols["_first_in_bucket"] = F.row_number().over(w_row) == 1
    local = data.withColumns(local_cols) if local_cols else data

    # one row per (series, bucket): totals, last row, last non-null values
    order_struct = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    pick = F.min_by if descending else F.max_by
    aggs = [F.sum(f"_x_{n}").alias(f"_t_{n}") for n in sums]
    if lags:
        aggs.append(pick(F.struct(*[F.col(c) for c in lags]), order_struct).alias("_lastrow"))
    for c in ffill:
        aggs.append(pick(F.col(c), F.when(F.col(c).isNotNull(), order_struct)).alias(f"_lastnn_{c}"))
    if not aggs:
        return local.drop(*[f"_x_{n}" for n in sums]) if not keep_bucket else local
    per_bucket = local.groupBy(*part).agg(*aggs)

    w_prev = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*keys)
    carry_cols = []
    for n in sums:
        carry_cols.append(F.coalesce(F.sum(f"_t_{n}").over(w_prev), F.lit(0)).alias(f"_o_{n}"))
    if lags:
        carry_cols.append(F.lag("_lastrow").over(Window.partitionBy(*keys).orderBy(bucket_order)).alias("_prevrow"))
    for c in ffill:
        carry_cols.append(F.last(f"_lastnn_{c}", ignorenulls=True).over(w_prev).alias(f"_c_{c}"))
    if series_count:
        key_n = row_number if row_number else next(iter(sums), None)
        if key_n is None:
            raise ValueError("series_count needs row_number")
        carry_cols.append(F.sum(f"_t_{key_n}").over(w_all).alias("_scan_n"))
    carry = per_bucket.select(*part, *carry_cols)

    out = local.join(carry, on=part, how="left")
    final: dict[str, Column] = {}
    for n in sums:
        final[n] = F.col(f"_l_{n}") + F.col(f"_o_{n}")
    for c in lags:
        final[f"prev_{c}"] = F.when(F.col("_first_in_bucket"), F.col("_prevrow")[c]).otherwise(F.col(f"_p_{c}"))
    for c in ffill:
        final[f"ffill_{c}"] = F.coalesce(F.col(f"_f_{c}"), F.col(f"_c_{c}"))
    if series_count:
        final[series_count] = F.col("_scan_n").cast("long")
    out = out.withColumns(final)
    drop = [c for c in out.columns if c.startswith(("_x_", "_l_", "_p_", "_f_", "_o_", "_c_"))
            and c not in df.columns]
    drop += [c for c in ("_first_in_bucket", "_prevrow", "_scan_n") if c in out.columns]
    if not keep_bucket:
        drop.append(BUCKET)
    return out.drop(*drop)
