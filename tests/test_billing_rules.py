"""Billing KPIs and grading rules on hand-derived cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from millstream.operators import billing, rules
from tests.helpers import T0, READING_SCHEMA


def test_pay_per_use_fixture(spark):
    volts = [100, 200, 300, 100, 200, 300, 100, 200]
    amps = [1, 2, 3, 1, 2, 3, 1, 2]
    rows = []
    from datetime import timedelta
    for t, (v, a) in enumerate(zip(volts, amps)):
        ts = T0 + timedelta(seconds=t)
        for s, x in (("voltage_l1", v), ("current_l1", a)):
            rows.append(("t", 0, t, s, 0, "m", ts, float(x), str(x), "{}", ts))
        counter = t % 3 + 1  # counts 1, 2, 3 and falls at t = 3 and t = 6
        rows.append(("t", 0, t, "piece_counter", 0, "m", ts, float(counter), str(counter), "{}", ts))
    df = spark.createDataFrame(rows, READING_SCHEMA)
    cfg = {"node_sets": [["voltage_l1", "current_l1"]], "window_size": "3s", "price_per_consumption": 0.145,
           "fix_costs": 0.5, "risk_costs": 200, "minimum_acceptance": 200}
    out = billing.pay_per_use(df, cfg)
    got = {(int((r["window_end"] - T0).total_seconds()), r["kpi"]): r["value"] for r in out.collect()}
    assert {k[0] for k in got} == {3, 6}
    assert round(got[(3, "Current Consumption")], 9) == 0.000388889
    assert round(got[(6, "Accumulated Consumption")], 9) == 0.000777778
    assert got[(3, "Fix costs")] == 1.5 and got[(6, "Fix costs")] == 3
    assert got[(3, "Quantity")] == 1 and got[(6, "Quantity")] == 2
    assert got[(3, "Risk costs")] == 199 and got[(6, "Risk costs")] == 198
    assert round(got[(6, "Total Price")], 9) == 201.000112778
    assert got[(6, "Risk/Quantity")] == 99
    assert round(got[(6, "Price/Unit")], 9) == 100.500056389


def test_grading_rules(spark):
    parts = [("1", 40, -40, 200, "A"), ("1", 42, 0, 0, "B"), ("1", 42, -42, 0, "C"), ("1", 42, 42, 202, None),
             ("1", 41, 0, 0, None), ("2", 42, -42, 0, "A"), ("3", 0, 0, 362, "B"), ("4", 0, 0, 0, None)]
    df = spark.createDataFrame(
        [(i, m, a, b, c, "X") for i, (m, a, b, c, _) in enumerate(parts)],
        "msg_id long, machine_id string, vibration_level_1 int, vibration_level_2 int, vibration_level_3 int, "
        "quality_class string")
    graded = {r["msg_id"]: r["quality_class"] for r in rules.grade_vibration(df).collect()}
    expect = {i: (c or "X") for i, (*_, c) in enumerate(parts)}
    assert graded == expect
    generic = {r["msg_id"]: r["quality_class"] for r in rules.apply_rules(df, rules.vibration_rules()).collect()}
    assert generic == expect


def test_rules_fire_in_salience_order(spark):
    df = spark.createDataFrame([(1, 200.0, "spare", "discontinued"), (2, 200.0, "spare", "ok"),
                                (3, 10.0, "Spare ", "ok")], "id int, price double, category string, status string")
    rs = [{"name": "r1", "salience": 3, "when": "status = 'discontinued'", "set": {"price": "0.0D"}},
          {"name": "r2", "salience": 2, "when": "price > 150", "set": {"category": "'premium'"}},
          {"name": "r3", "salience": 1, "when": "category = 'spare'", "set": {"status": "'review'"}}]
    out = {r["id"]: r for r in rules.apply_rules(df, rs).collect()}
    assert out[1]["price"] == 0 and out[1]["status"] == "review" and out[1]["fired_rules"] == ["r1", "r3"]
    assert out[2]["category"] == "premium" and out[2]["fired_rules"] == ["r2"]
    assert out[3]["fired_rules"] == []
    assert F is not None
