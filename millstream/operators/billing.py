"""Pay-per-use billing: energy, produced pieces, fixed and risk costs per machine.

Steps, all per device:

1. ``align_sensors``: one row per distinct timestamp of the billing sensors,
   each sensor forward-filled (an as-of join of the series on one time axis);
   rows before every voltage and current is known are dropped.
2. ``billing_rows``: seconds since the previous aligned row, energy over that
   interval using the values at its end, and a piece when the counter fell.
3. Right-closed windows ``(t0 + (k-1)w, t0 + kw]`` from the first aligned row
   (window 1 also holds t0), emitted while a later row closes them, empty ones
   included; running sums give the KPIs.

Alignment and deltas use the bucketed ordered scan, so a device with a huge
share of the readings is still processed over many tasks; the window grid and
running sums work on one small row per device and window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millstream.functions.time import from_micros, interval_micros, micros
from millstream.operators.ordered import BUCKET, add_bucket, series_scan

# Billing sensors of one machine: two voltage/current pairs and the piece counter.
DEFAULT_CONFIG = {
    "node_sets": [["voltage_l1", "current_l1"], ["voltage_l2", "current_l2"]],
    "counter_sensor": "piece_counter",
    "window_size": "3600s",
    "price_per_consumption": 0.145,
    "fix_costs": 0.5,
    "risk_costs": 200.0,
    "minimum_acceptance": 200.0,
    "price_per_unit": None,
}

# The eleven KPIs in their published order.
KPIS = ["Current Consumption", "Accumulated Consumption", "Quantity", "Consumption Price",
        "Fix costs", "Risk costs", "Total Price", "Consumption/Quantity", "Fix/Quantity",
        "Risk/Quantity", "Price/Unit"]


def billing_sensors(config: Mapping) -> list[str]:
    pairs = [s for pair in config["node_sets"] for s in pair]
    counter = config.get("counter_sensor")
    return pairs + ([counter] if counter else [])


def align_sensors(readings: DataFrame, sensors: Sequence[str], required: Sequence[str],
                  device_col: str = "device_id") -> DataFrame:
    """Align sensors of a device on their timestamps, carrying each last value forward.

    Among readings with equal timestamp the one last by (topic, kafka_partition,
    seq, pos) wins. Rows before all ``required`` sensors are known are dropped.
    """
    tie = F.struct("topic", "kafka_partition", "seq", "pos")
    data = readings.where(F.col("sensor").isin(list(sensors)) & F.col("value").isNotNull())
    if BUCKET not in data.columns:
        data = add_bucket(data)
    # grouping by the bucket too keeps the rows where the bucketed scans need them
    wide = (data.groupBy(device_col, BUCKET, "ts")
            .agg(*[F.max_by(F.when(F.col("sensor") == s, F.col("value")),
                            F.when(F.col("sensor") == s, tie)).alias(s) for s in sensors]))
    filled = series_scan(wide, [device_col], ["ts"], ffill=list(sensors), keep_bucket=True)
    filled = filled.select(device_col, BUCKET, "ts", *[F.col(f"ffill_{s}").alias(s) for s in sensors])
    cond = F.lit(True)
    for s in required:
        cond = cond & F.col(s).isNotNull()
    return filled.where(cond)


def billing_rows(aligned: DataFrame, config: Mapping, device_col: str = "device_id") -> DataFrame:
    """Per aligned row: dt (s since previous row, 0 first), energy e (kWh) and piece (0/1)."""
    counter = config.get("counter_sensor")
    lags = ["ts"] + ([counter] if counter else [])
    rows = series_scan(aligned, [device_col], ["ts"], lags=lags, keep_bucket=True)
    dt = F.coalesce((micros("ts") - micros("prev_ts")) / F.lit(1e6), F.lit(0.0))
    power = None
    for a, b in config["node_sets"]:
        term = F.col(a) * F.col(b)
        power = term if power is None else power + term
    rows = rows.withColumns({"dt": dt, "e": power * dt / F.lit(3600.0 * 1000.0)})
    if counter:
        piece = F.when(F.col(counter).isNotNull() & F.col(f"prev_{counter}").isNotNull()
                       & (F.col(counter) < F.col(f"prev_{counter}")), 1).otherwise(0)
        rows = rows.withColumn("piece", piece.cast("long")).drop(f"prev_{counter}")
    else:
        rows = rows.withColumn("piece", F.lit(0).cast("long"))
    return rows.drop("prev_ts", BUCKET)


def billing_windows(rows: DataFrame, window, device_col: str = "device_id",
                    closed_only: bool = True) -> DataFrame:
    """Per device and window k = 1..K: summed e, dt and pieces, empty windows included.

    Window k is ``(t0 + (k-1)w, t0 + kw]``; window 1 also holds t0. K is the
    last window with a row strictly after its end (all windows if not
    ``closed_only``).
    """
    w = interval_micros(window)
    bounds = rows.groupBy(device_col).agg(F.min(micros("ts")).alias("_t0"),
                                          F.max(micros("ts")).alias("_tmax"))
    kexpr = F.greatest(F.lit(1).cast("long"),
                       F.ceil((micros("ts") - F.col("_t0")) / F.lit(w)).cast("long"))
    sums = (rows.join(bounds, on=device_col).withColumn("k", kexpr)
            .groupBy(device_col, "k")
            .agg(F.sum("e").alias("E"), F.sum("dt").alias("S"), F.sum("piece").alias("pieces")))
    last_k = F.greatest(F.lit(1).cast("long"), F.ceil((F.col("_tmax") - F.col("_t0")) / F.lit(w)).cast("long"))
    top = last_k - 1 if closed_only else last_k
    grid = (bounds.withColumn("_K", top).where(F.col("_K") >= 1)
            .select(device_col, "_t0", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_K"))).alias("k")))
    out = grid.join(sums, on=[device_col, "k"], how="left")
    return out.select(
        device_col, "k",
        from_micros(F.col("_t0") + (F.col("k") - 1) * F.lit(w)).alias("window_start"),
        from_micros(F.col("_t0") + F.col("k") * F.lit(w)).alias("window_end"),
        F.coalesce("E", F.lit(0.0)).alias("E"), F.coalesce("S", F.lit(0.0)).alias("S"),
        F.coalesce("pieces", F.lit(0)).cast("long").alias("pieces"))


def billing_kpis(windows: DataFrame, config: Mapping, device_col: str = "device_id") -> DataFrame:
    """Running totals and the eleven KPIs per device and window (wide layout)."""
    run = Window.partitionBy(device_col).orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    price = float(config["price_per_consumption"])
    fix = float(config["fix_costs"])
    risk = float(config["risk_costs"])
    minimum = float(config["minimum_acceptance"])
    if minimum <= 0:
        raise ValueError("minimum_acceptance must be positive")
    out = windows.withColumns({
        "C": F.sum("E").over(run),
        "Q": F.sum("pieces").over(run).cast("double"),
        "F": F.lit(fix) * F.sum("S").over(run),
        "fix_cost": F.lit(fix) * F.col("S"),
    })
    out = out.withColumns({
        "P": F.lit(price) * F.col("C"),
        "R": F.when(F.col("Q") < F.lit(minimum), F.lit(risk) * (F.lit(1.0) - F.col("Q") / F.lit(minimum)))
              .otherwise(F.lit(0.0)),
    })
    return out.withColumn("T", F.col("P") + F.col("R") + F.col("F"))


def kpis_long(wide: DataFrame, device_col: str = "device_id") -> DataFrame:
    """Unpivot the KPIs into (kpi, value) rows."""
    per_q = F.greatest(F.col("Q"), F.lit(1.0))
    values = [F.col("E"), F.col("C"), F.col("Q"), F.col("P"), F.col("F"), F.col("R"), F.col("T"),
              F.col("P") / per_q, F.col("F") / per_q, F.col("R") / per_q, F.col("T") / per_q]
    pairs = F.array(*[F.struct(F.lit(name).alias("kpi"), val.cast("double").alias("value"))
                      for name, val in zip(KPIS, values)])
    return wide.select(device_col, "window_end", "window_start", F.inline(pairs))


def pay_per_use(readings: DataFrame, config: Mapping | None = None,
                device_col: str = "device_id") -> DataFrame:
    """Billing KPIs per device and closed window, as (kpi, value) rows."""
    cfg = dict(DEFAULT_CONFIG, **(config or {}))
    sensors = billing_sensors(cfg)
    required = [s for pair in cfg["node_sets"] for s in pair]
    aligned = align_sensors(readings, sensors, required, device_col)
    rows = billing_rows(aligned, cfg, device_col)
    wins = billing_windows(rows, cfg["window_size"], device_col)
    return kpis_long(billing_kpis(wins, cfg, device_col), device_col)


def pay_per_use_history(readings: DataFrame, start: str, end: str, config: Mapping | None = None) -> DataFrame:
    """Billing over stored history with ``start <= ts < end`` (UTC, ISO text)."""
    lo = F.lit(start).cast("timestamp")
    hi = F.lit(end).cast("timestamp")
    return pay_per_use(readings.where((F.col("ts") >= lo) & (F.col("ts") < hi)), config)


def with_raw(kpis: DataFrame, readings: DataFrame, config: Mapping | None = None) -> DataFrame:
    """KPI rows plus the raw billing readings of the billed devices (kind 'kpi' / 'raw')."""
    cfg = dict(DEFAULT_CONFIG, **(config or {}))
    sensors = billing_sensors(cfg)
    kpi_rows = kpis.select(F.lit("kpi").alias("kind"), "device_id", F.col("kpi").alias("sensor"),
                           F.col("window_end").alias("ts"), "value")
    billed = kpis.select("device_id").distinct()
    raw = (readings.where(F.col("sensor").isin(sensors))
           .join(billed, on="device_id", how="left_semi")
           .select(F.lit("raw").alias("kind"), "device_id", "sensor", "ts", "value"))
    return kpi_rows.unionByName(raw)


def daily_energy(readings: DataFrame, config: Mapping | None = None) -> DataFrame:
    """Energy, pieces and energy per piece per device and UTC day, over all aligned rows."""
    from millstream.functions.time import utc_date
    cfg = dict(DEFAULT_CONFIG, **(config or {}))
    sensors = billing_sensors(cfg)
    required = [s for pair in cfg["node_sets"] for s in pair]
    rows = billing_rows(align_sensors(readings, sensors, required), cfg)
    out = rows.groupBy("device_id", utc_date("ts").alias("day")).agg(
        F.sum("e").alias("kwh"), F.sum("piece").cast("long").alias("pieces"))
    return out.withColumn("kwh_per_piece", F.col("kwh") / F.greatest(F.col("pieces"), F.lit(1)))
