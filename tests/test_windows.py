"""Time and count windows on hand-derived cases."""

from __future__ import annotations

from millstream.operators import windows
from tests.helpers import T0, readings


def test_time_windows_anchor_at_first_reading(spark):
    df = readings(spark, [(2, 1), (3, 2), (6, 9), (7, 10), (9, 20), (13, 5)])
    for method, expect in (("mean", [4, 15]), ("median", [2, 15]), ("last", [9, 20])):
        out = windows.aggregate_time(df, {"default": {"method": method, "window_size": "5s"}})
        rows = sorted(out.collect(), key=lambda r: r["window_start"])
        assert [(r["window_start"] - T0).total_seconds() for r in rows] == [2, 7]
        assert [r["value"] for r in rows] == expect
        assert [r["n"] for r in rows] == [3, 2]


def test_window_grid_and_methods(spark):
    df = readings(spark, [(0, 1), (1, 3), (7300, 5)])
    filled = windows.fill_time_windows(df, "1h").orderBy("window_start").collect()
    assert [(r["cnt"], r["sum"]) for r in filled] == [(2, 4.0), (0, 0.0), (1, 5.0)]
    m = windows.time_window_methods(df, "1h").orderBy("window_start").collect()
    assert m[0]["first"] == 1 and m[0]["last"] == 3 and m[0]["prod"] == 3 and m[0]["nunique"] == 2
    assert m[0]["skew"] is None and m[1]["std"] is None


def test_all_methods_take_one_sorted_pass(spark):
    values = [4, 1, None, 4, 2, 2.5, 0, -3]
    df = readings(spark, [*enumerate(values), *((3600 + i, v) for i, v in enumerate([5, 5, 1])), (7200, None)])
    found = windows.time_window_methods(df, "1h")
    rows = [(r["cnt"], r["median"], r["nunique"], r["first"], r["last"], r["sum"]) for r in found.orderBy("window_start").collect()]
    assert rows == [(7, 2, 6, 4, -3, 10.5), (3, 5, 2, 5, 1, 11), (0, None, 0, None, None, None)]
    even = windows.time_window_methods(readings(spark, [(0, 7), (1, 1), (2, 2), (3, 4)]), "1h").first()
    assert even["median"] == 3 and even["nunique"] == 4
    # an aggregate that holds the values of many windows at once would spill them
    assert "ObjectHashAggregate" not in found._jdf.queryExecution().executedPlan().toString()


def test_fixed_origin_grid(spark):
    df = readings(spark, [(2, 1), (3, 2), (6, 9), (7, 10), (9, 20), (13, 5)])
    out = windows.aggregate_time(df, {"default": {"method": "mean", "window_size": "5s"}},
                                 origin="2024-01-01T00:00:00Z")
    rows = sorted(out.collect(), key=lambda r: r["window_start"])
    assert [(r["window_start"] - T0).total_seconds() for r in rows] == [0, 5]
    assert [r["value"] for r in rows] == [1.5, 13]


def test_from_wide(spark):
    from millstream.sources.wide_csv import from_wide
    df = spark.createDataFrame([("m1", "2024-01-01 00:00:00", "1.5", "", "3,5")],
                               "ID string, Time string, `a.b` string, c string, `d e` string")
    rows = sorted((r["sensor"], r["value"], r["value_text"]) for r in from_wide(df, "ID", "Time").collect())
    assert rows == [("a.b", 1.5, "1.5"), ("d e", None, "3,5")]


def test_from_wide_parses_time(spark):
    from millstream.sources.wide_csv import from_wide
    df = spark.createDataFrame([("m1", "2024-01-01 00:00:05.250", "2")], "ID string, Time string, s string")
    row = from_wide(df, "ID", "Time").collect()[0]
    assert (row["ts"] - T0).total_seconds() == 5.25


def test_results_do_not_depend_on_session_zone(spark):
    from pyspark.sql import functions as F
    df = readings(spark, [(2, 1), (3, 2), (6, 9), (7, 10), (9, 20), (13, 5)])
    cfg = {"default": {"method": "mean", "window_size": "5s"}}

    def snap():
        out = windows.aggregate_time(df, cfg)
        return sorted(tuple(r) for r in out.select(F.unix_micros("window_start"), "value").collect())
    before = snap()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert snap() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
