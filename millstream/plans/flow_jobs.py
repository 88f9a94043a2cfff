"""The shipped demo flow and a flow with a user step."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.plans import anonymize_jobs, windows_jobs
from millstream.plans.common import readings
from millstream.plans.flow import run_flow
from millstream.sources import envelopes
from millstream.sources.tables import read_table, spread

# Demo flow: mean per 5 s window, 'temp' as last value, 'door' passed through.
DEMO_FLOW = [
    {"name": "aggregator_ts", "config": {
        "default": {"method": "mean", "window_size": "5s"},
        "temp": {"method": "last", "window_size": "5s"},
        "door": {"method": None},
    }},
    {"name": "tap", "config": {"target": "time-series store"}},
]


def edge_flow_demo(spark: SparkSession, base: str) -> DataFrame:
    """Window results and pass-through readings of the demo flow."""
    result, _ = run_flow(readings(spark, base), DEMO_FLOW)
    return result


def sharing_flow(spark: SparkSession) -> list[dict]:
    """Aggregates of every series, masked for third parties."""
    return [{"name": "aggregator_ts", "config": windows_jobs.TIME_WINDOW_CONFIG},
            {"name": "anonymizer", "config": anonymize_jobs.ANONYMIZER_CONFIG | {"seed": anonymize_jobs.noise_seed(spark)}}]


def share_masked_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Masked window aggregates of every series, as a third party gets them."""
    result, _ = run_flow(readings(spark, base), sharing_flow(spark))
    return result.select("device_id", "sensor", F.col("ts").alias("window_start"), "value")


def celsius_to_kelvin_step(message: dict) -> dict | None:
    """Example user step: drop messages without a device, convert 'temp' readings to kelvin.

    Returns the changed message, or None to drop it.
    """
    meta = message.get("metadata") or {}
    if not isinstance(meta, dict) or not meta.get("deviceID"):
        return None
    data = message.get("data") or {}
    out = {}
    for sensor, items in data.items():
        if sensor == "temp":
            conv = []
            for item in items:
                try:
                    v = float(item.get("value"))
                    conv.append({"timestamp": item.get("timestamp"), "value": round(v + 273.15, 6)})
                except (TypeError, ValueError):
                    conv.append(item)
            out[sensor] = conv
        else:
            out[sensor] = items
    return {"metadata": meta, "data": out}


def apply_user_step(records: DataFrame, step, value_col: str = "value") -> DataFrame:
    """Run a per-message Python step over records with ``mapInPandas`` (Arrow batches).

    The step takes the parsed message and returns a changed message or None
    (dropped). The output keeps the record key and the new JSON value.
    """
    key_cols = ["topic", "kafka_partition", "msg_offset"]
    schema = "topic string, kafka_partition int, msg_offset bigint, value string"

    def run(batches):
        for pdf in batches:
            rows = []
            for t, p, o, v in zip(pdf["topic"], pdf["kafka_partition"], pdf["msg_offset"], pdf[value_col]):
                try:
                    msg = json.loads(v)
                except (TypeError, ValueError):
                    continue
                res = step(msg)
                if res is not None:
                    rows.append((t, p, o, json.dumps(res, ensure_ascii=False)))
            yield pd.DataFrame(rows, columns=["topic", "kafka_partition", "msg_offset", "value"])

    return records.select(*key_cols, value_col).mapInPandas(run, schema)


def user_step_flow(spark: SparkSession, base: str) -> DataFrame:
    """Valid envelope records after the example user step."""
    recs = envelopes.classify_records(envelopes.dedup_records(spread(read_table(spark, base, "envelope_msgs"))))
    return apply_user_step(envelopes.picked(recs, True, [*envelopes.RECORD_KEY, "value"]), celsius_to_kelvin_step)
