"""Flows: an ordered list of named steps applied to readings, with sink taps.

A flow is ``[{"name": step, "config": {...}}, ...]``. Analytic steps transform
the readings, and give their results in the layout of readings, so that any step can follow any other; sink steps ("tap") hand the current stage to a writer and pass
it on unchanged, so a sink can sit anywhere in the flow. Unknown step names
are rejected before anything runs. The whole flow is one lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millstream.operators import anonymize as anon
from millstream.operators import billing, windows

STEPS: dict[str, Callable[[DataFrame, Mapping], DataFrame]] = {}
SINKS = {"tap", "influx", "influxdb", "influxdbconnector", "mongodb", "webhook", "webhookconnector", "kafka", "files"}


def register_step(name: str, fn: Callable[[DataFrame, Mapping], DataFrame]) -> None:
    """Register a user step ``fn(df, config) -> df`` under ``name``."""
    STEPS[name] = fn


#: What every step can rely on in the rows it gets; a step may add further columns.
LAYOUT = {"device_id": "string", "sensor": "string", "ts": "timestamp", "topic": "string", "kafka_partition": "int",
          "seq": "bigint", "pos": "int", "value": "double", "value_text": "string"}


def as_readings(results: DataFrame, **columns: str) -> DataFrame:
    """Results in the layout of readings: ``columns`` names where a column comes from, missing ones are null."""
    found = {c: F.col(columns.get(c, c)) if columns.get(c, c) in results.columns else F.lit(None).cast(t) for c, t in LAYOUT.items()}
    return results.withColumns(found)


def _aggregator_ts(df: DataFrame, config: Mapping) -> DataFrame:
    """Time-window aggregation; sensors with method None pass through as raw rows."""
    numeric = df.where(F.col("value").isNotNull())
    win = as_readings(windows.aggregate_time(numeric, config), ts="window_start")
    raw = windows.pass_through(df, config)
    return (win.select(F.lit("window").alias("kind"), *LAYOUT)
            .unionByName(raw.select(F.lit("raw").alias("kind"), *LAYOUT)))


def _messages(df: DataFrame, config: Mapping) -> DataFrame:
    """``config['step']`` applied to each row as a message {metadata, data}; it returns a changed message, or None to drop it.

    A message holds one reading. The row keeps its place and takes the value that its sensor then has.
    """
    step = config["step"]
    schema = StructType([f for f in df.schema.fields if f.name in LAYOUT])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            kept = []
            for row in pdf.to_dict("records"):
                value = row["value"] if pd.notna(row["value"]) else row["value_text"]
                found = step({"metadata": {"deviceID": row["device_id"]},
                              "data": {row["sensor"]: [{"timestamp": row["ts"].isoformat(), "value": value}]}})
                for sensor, items in (found["data"] if found else {}).items():
                    for item in items:
                        number = pd.to_numeric(item["value"], errors="coerce")
                        text = None if item["value"] is None else str(item["value"])
                        kept.append(row | {"sensor": sensor, "value": number, "value_text": text})
            yield pd.DataFrame(kept, columns=pdf.columns).astype(pdf.dtypes.to_dict() if kept else {})

    return df.select(*schema.names).mapInPandas(run, schema)


register_step("aggregator_ts", _aggregator_ts)
register_step("aggregator", lambda df, c: as_readings(windows.aggregate_count(df.where(F.col("value").isNotNull()), c)))
register_step("anonymizer", lambda df, c: anon.anonymize(
    df, {k: v for k, v in c.items() if k != "seed"}, seed=int(c.get("seed", 0))))
register_step("payperuse", lambda df, c: as_readings(billing.pay_per_use(df, c), sensor="kpi", ts="window_end"))
register_step("messages", _messages)


def run_flow(df: DataFrame, steps: Sequence[Mapping],
             writers: Mapping[str, Callable[[DataFrame, Mapping], None]] | None = None,
             write: bool = False) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply ``steps`` in order; returns (result, taps) where taps maps a sink step to its input.

    With ``write`` each tap is handed to ``writers[name](df, config)``; a sink without a writer is an error.
    """
    names = [s["name"] for s in steps]
    unknown = [n for n in names if n not in STEPS and n not in SINKS]
    if unknown:
        raise ValueError(f"unknown flow steps: {unknown}")
    silent = [n for n in names if n in SINKS and n not in (writers or {})]
    if write and silent:
        raise ValueError(f"no writer for the sinks: {silent}")
    taps: dict[str, DataFrame] = {}
    current = df
    for i, step in enumerate(steps):
        name, config = step["name"], step.get("config", {})
        if name in SINKS:
            taps[f"{i}:{name}"] = current
            if write:
                writers[name](current, config)
            continue
        current = STEPS[name](current, config)
    return current, taps


def write_files(df: DataFrame, config: Mapping) -> None:
    """Sink tap writer: Parquet files under ``config['path']``."""
    df.write.mode(config.get("mode", "append")).parquet(config["path"])
