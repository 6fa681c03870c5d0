"""Remaining general operators: durations, zones, calendars, keys, aggregates, as-of and dataset helpers."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rotaflow.functions.text import composite_key, fill_missing
from rotaflow.functions.timeparse import calendar_parts, convert_zone, day_part, from_serial, hours_from_text, parse_duration
from rotaflow.operators.aggregates import first_last, group_mode, latest_snapshots, string_agg, summarize_where, two_level_agg
from rotaflow.operators.relational import asof_join, audit_and_patch, evolve_dataset, previous_day
from rotaflow.sources.files import promote_header, scan_csv_tolerant

T = dt.datetime
D = dt.date


def test_durations(spark):
    df = spark.createDataFrame([("1:02:03",), ("15:00",), ("42",), ("x",), ("1:-2",)], "t string")
    assert [r.s for r in df.select(parse_duration(F.col("t")).alias("s")).collect()] == [3723.0, 900.0, 42.0, None, None]
    df2 = spark.createDataFrame([("2.5",), ("2:30",)], "t string")
    assert [r.h for r in df2.select(hours_from_text(F.col("t")).alias("h")).collect()] == [2.5, 2.5]


def test_zone_conversion_round_trip(spark):
    rows = [(T(2026, 3, 8, 2, 30),), (T(2026, 11, 1, 1, 30),), (T(2026, 6, 1, 12, 0),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r.u for r in df.select(convert_zone(F.col("t"), "America/New_York", "UTC").alias("u")).collect()]
    assert got[0] is None  # skipped hour does not exist
    assert got[1] == T(2026, 11, 1, 5, 30)  # ambiguous hour takes the earlier instant
    assert got[2] == T(2026, 6, 1, 16, 0)


def test_serial_calendar_and_day_part(spark):
    df = spark.createDataFrame([(46083.4375, D(2026, 3, 1))], "s double, d date")
    r = df.select(from_serial(F.col("s")).alias("t"), *[v.alias(k) for k, v in calendar_parts(F.col("d")).items()]).collect()[0]
    assert r.t == T(2026, 3, 2, 10, 30)
    assert (r.quarter, r.month_label, r.iso_week, r.week_start, r.next_monday) == ("2026-Q1", "2026-03", 9, D(2026, 2, 23), D(2026, 3, 2))
    assert r.iso_year == 2026
    ts = spark.createDataFrame([(T(2026, 3, 2, 4),), (T(2026, 3, 2, 12),), (T(2026, 3, 2, 18),)], "t timestamp_ntz")
    assert [x.p for x in ts.select(day_part(F.col("t"), "roster").alias("p")).collect()] == ["Other", "Mid", "Night"]


def test_keys_and_fill_missing(spark):
    df = spark.createDataFrame([("a", None, 1), ("", "0", None)], "x string, y string, z int")
    got = df.select(composite_key([F.col("x"), F.col("y")]).alias("k"), composite_key([F.col("x"), F.col("y")], blank_nulls=False).alias("n"),
                    fill_missing([F.col("x"), F.col("y")], default="none").alias("f")).collect()
    assert [(r.k, r.n, r.f) for r in got] == [("a|", None, "a"), ("|0", "|0", "none")]


def test_aggregates(spark):
    df = spark.createDataFrame([("g", 1, "b", None), ("g", 2, "a", 5), ("g", 3, "b", None), ("h", 1, "c", 7)], "k string, o int, v string, w int")
    assert sorted((r.k, r.w) for r in first_last(df, ["k"], ["w"], "o").collect()) == [("g", 5), ("h", 7)]
    assert sorted((r.k, r.v) for r in string_agg(df, ["k"], "v", "o", ", ").collect()) == [("g", "b, a, b"), ("h", "c")]
    assert sorted((r.k, r.v) for r in group_mode(df, ["k"], "v").collect()) == [("g", "b"), ("h", "c")]
    ties = spark.createDataFrame([("g", "x"), ("g", "y")], "k string, v string")
    assert sorted(r.v for r in group_mode(ties, ["k"], "v", keep_ties=True).collect()) == ["x", "y"]
    assert [r.v for r in group_mode(ties, ["k"], "v").collect()] == ["x"]
    contacts = spark.createDataFrame([("L", "c1", 10.0), ("L", "c1", 30.0), ("L", "c2", 20.0)], "lob string, conv string, h double")
    assert two_level_agg(contacts, ["lob"], "conv", "h").collect()[0].h == 25.0
    s = summarize_where(df, ["k"], {"late_o": ("max", F.col("o"), F.col("v") == "b")}).collect()
    assert sorted((r.k, r.late_o) for r in s) == [("g", 3), ("h", None)]


def test_latest_snapshots_and_previous_day(spark):
    snaps = spark.createDataFrame([(T(2026, 3, 2, h), "a") for h in range(5)] + [(T(2026, 3, 2, 4), "b")], "t timestamp_ntz, who string")
    assert latest_snapshots(snaps, "t", 2).count() == 3
    days = spark.createDataFrame([(1, D(2026, 3, 1), 5), (1, D(2026, 3, 2), 6), (1, D(2026, 3, 4), 7)], "k int, d date, v int")
    got = sorted((r.d.day, r.prev_v) for r in previous_day(days, ["k"], "d", ["v"]).collect())
    assert got == [(1, None), (2, 5), (4, None)]


def test_asof_join_keeps_left_rows(spark):
    left = spark.createDataFrame([(1, T(2026, 3, 2, 10)), (1, T(2026, 3, 5, 9)), (2, T(2026, 3, 2, 10)), (1, T(2026, 3, 1, 0))], "k int, t timestamp_ntz")
    right = spark.createDataFrame([(1, T(2026, 3, 2, 10), "x"), (1, T(2026, 3, 3, 0), "y"), (3, T(2026, 3, 1, 0), "z")], "k int, t timestamp_ntz, v string")
    got = sorted((r.k, r.t, r.v) for r in asof_join(left, right, ["k"], "t", "t", ["v"]).collect())
    assert got == [(1, T(2026, 3, 1, 0), None), (1, T(2026, 3, 2, 10), "x"), (1, T(2026, 3, 5, 9), "y"), (2, T(2026, 3, 2, 10), None)]


def test_evolve_and_patch(spark):
    df = spark.createDataFrame([(1, "a", "f1"), (2, "b", "f1"), (3, "c", "f2")], "id int, v string, source_file string")
    ev = evolve_dataset(df, add={"extra": "double"}, drop=["source_file"], after="id")
    assert ev.columns == ["id", "extra", "v"] and ev.schema["extra"].dataType.simpleString() == "double"
    fixes = spark.createDataFrame([(2, "B"), (3, "c")], "id int, v string")
    patched, audit = audit_and_patch(df, fixes, "id", "v")
    assert sorted((r.id, r.v) for r in patched.collect()) == [(1, "a"), (2, "B"), (3, "c")]
    assert sorted((r.source_file, r.mismatched_rows) for r in audit.collect()) == [("f1", 1), ("f2", 0)]


def test_tolerant_csv_reads_both_encodings(spark):
    folder = tempfile.mkdtemp(prefix="rotaflow-csv-")
    # made-up export rows in two encodings
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("name,seconds\nRené,NULL\n")
    with open(os.path.join(folder, "b.csv"), "w", encoding="latin-1") as f:
        f.write("name,seconds\nJosé,12\n")
    got = sorted((r.name, r.seconds) for r in scan_csv_tolerant(spark, folder).collect())
    assert got == [("José", "12"), ("René", None)]


def test_promote_header(spark):
    # made-up sheet rows: a title row, a header with a blank and a repeated name, then data
    rows = [
        ("f.xlsx", "S1", 0, ["Site report", None, None, None]),
        ("f.xlsx", "S1", 1, ["Employee ID", "Name", "", "Name"]),
        ("f.xlsx", "S1", 2, ["1", "Ann", "x", "A2"]),
        ("f.xlsx", "S2", 5, ["junk"]),
        ("f.xlsx", "S2", 6, ["Name", "Employee ID"]),
        ("f.xlsx", "S2", 7, ["Bo", "2"]),
    ]
    raw = spark.createDataFrame(rows, "file string, sheet string, row_no bigint, cells array<string>")
    out = {(r.sheet, r.row_no): dict(r.record) for r in promote_header(raw, ["employee id", "name"]).collect()}
    assert out == {("S1", 2): {"Employee ID": "1", "Name": "Ann", "col_3": "x", "Name_2": "A2"},
                   ("S2", 7): {"Name": "Bo", "Employee ID": "2"}}
