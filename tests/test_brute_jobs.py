"""Jobs compared with straightforward single-machine versions on small and odd tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from millstream.plans import ingest_jobs, rules_jobs
from tests import brute


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, small_dir, data_root):
    if request.param == "small":
        return small_dir
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def test_mqtt(spark, folder):
    readings, rejects = brute.mqtt_convert(_read(folder, "mqtt_msgs"), _read(folder, "stream_catalog"))
    got = {r["msg_id"]: (r["device_id"], r["sensor"], r["location"], r["measurement"],
                         pd.Timestamp(r["ts"]).tz_localize("UTC"), r["value"], r["value_text"])
           for r in ingest_jobs.ingest_mqtt_linemetrics(spark, folder).collect()}
    assert set(got) == set(readings)
    for k, v in readings.items():
        g = got[k]
        assert g[:4] == v[:4] and g[4] == pd.Timestamp(v[4]) and g[5] == v[5] and g[6] == v[6], (k, g, v)
    rej = {(r["topic"], r["reason"]): r["messages"] for r in ingest_jobs.mqtt_rejects(spark, folder).collect()}
    assert rej == rejects


def test_wide_csv(spark, folder):
    want = brute.wide_csv(_read(folder, "csv_lines"))
    got = {(r["file_name"], r["line_no"], r["sensor"]): (r["device_id"], r["ts"], r["value"], r["value_text"])
           for r in ingest_jobs.ingest_wide_csv(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (dev, ts, val, text) in want.items():
        g = got[k]
        assert g[0] == dev and g[2] == val and g[3] == text
        assert (g[1] is None) == (ts is None)


def test_select_nodes(spark, folder):
    want = brute.select_nodes(_read(folder, "node_tree"), ["BaseDataVariableType"],
                              ["Views", "Types", "Server", "MyObjects", "StaticData"])
    got = {r["node_id"] for r in ingest_jobs.select_opcua_nodes(spark, folder).collect()}
    assert got == want


def test_grade_parts(spark, folder):
    want = brute.grade_parts(_read(folder, "fact_msgs"))
    got = {r["msg_id"]: (r["machine_id"], r["vibration_level_1"], r["vibration_level_2"], r["vibration_level_3"],
                         r["quality_class"]) for r in rules_jobs.grade_parts(spark, folder).collect()}
    assert got == want
