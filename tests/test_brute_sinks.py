"""Ingestion of foreign JSON and sink shaping compared with single-machine versions."""

from __future__ import annotations

import json
import os

import pandas as pd

from millstream.plans import ingest_jobs, rules_jobs
from tests import brute


def _read(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _num(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < 1e-9)


def test_foreign_points(spark, odd_dir):
    want = brute.foreign_points(_read(odd_dir, "foreign_msgs"))
    got = {(r["msg_id"], r["field"], r["elem"]): (r["time"], r["value"])
           for r in ingest_jobs.ingest_foreign_json(spark, odd_dir).collect()}
    assert set(got) == set(want)
    for k, (ts, v) in want.items():
        assert _num(got[k][1], v), (k, got[k], v)


def test_product_rules(spark, odd_dir):
    facts = _read(odd_dir, "fact_msgs")
    got = {r["msg_id"]: r for r in rules_jobs.apply_rules(spark, odd_dir).collect()}
    for r in facts[facts.topic == "shop.products.raw"].itertuples(index=False):
        try:
            b = json.loads(r.body)
        except ValueError:
            assert r.msg_id not in got
            continue
        ok = (isinstance(b, dict) and set(b) == {"id", "price", "category", "status", "timestamp"}
              and isinstance(b["price"], (int, float)) and not isinstance(b["price"], bool))
        assert (r.msg_id in got) == ok, r.body
        if not ok:
            continue
        price, cat, status, fired = float(b["price"]), b["category"], b["status"], []
        if status == "discontinued":
            price, fired = 0.0, fired + ["r1"]
        if price > 150:
            cat, fired = "premium", fired + ["r2"]
        if cat == "spare":
            status, fired = "review", fired + ["r3"]
        g = got[r.msg_id]
        assert (g["price"], g["category"], g["status"], list(g["fired_rules"])) == (price, cat, status, fired)
