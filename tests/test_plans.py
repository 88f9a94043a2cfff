"""Executed plans: ordered jobs parse the captured JSON once, whatever their branches read."""

from __future__ import annotations

import re

import pytest

from millstream.plans import common
from millstream.sources import envelopes
from millstream.sources.tables import SCHEMAS
from tests.helpers import T0


def _planned(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_metadata_is_carried_once_for_each_record_and_minute(spark):
    # made-up record: readings of two minutes, the first sensor without any in the second one
    reading = '{{"timestamp": "2024-01-01T00:0{}:00", "value": 1}}'.format
    value = f'{{"metadata": {{"deviceID": "d"}}, "data": {{"a": [{reading(0)}, {reading(0)}], "b": [{reading(0)}, {reading(1)}]}}}}'
    msgs = spark.createDataFrame([(0, 0, "t", "d", value, T0)], SCHEMAS["envelope_msgs"])
    rows = envelopes.clustered_readings(msgs, ["device_id"], 60, ("device_id", "ts", "metadata")).collect()
    assert sorted((r["sensor"], r["pos"], r["metadata"] is not None) for r in rows) == [
        ("a", 0, True), ("a", 1, False), ("b", 0, False), ("b", 1, True)]


def test_readings_are_not_sorted_before_copies_meet(spark, small_dir):
    before = _planned(common.readings(spark, small_dir)).split("Exchange hashpartitioning")
    assert len(before) == 2 and "Aggregate" in before[0] and "Aggregate" not in before[1] and "Sort" not in before[1]
