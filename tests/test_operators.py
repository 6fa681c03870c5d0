"""General operators against hand-worked cases and brute-force versions."""

import datetime as dt
import random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import clock_seconds, parse_timestamp, slot_floor
from rotaflow.operators.intervals import merge_intervals, split_into_slots
from rotaflow.operators.relational import asof_by_day, combine_first, dedupe_by, override_groups, top_k
from rotaflow.plans.rosters import shift_bounds

T = dt.datetime


def test_split_into_slots_hand_case(spark):
    df = spark.createDataFrame([(1, T(2026, 3, 2, 10, 10), T(2026, 3, 2, 11, 5))], "k int, s timestamp_ntz, e timestamp_ntz")
    rows = split_into_slots(df, "s", "e").orderBy("slot_start").collect()
    assert [r.slot_start for r in rows] == [T(2026, 3, 2, 10, 0), T(2026, 3, 2, 10, 30), T(2026, 3, 2, 11, 0)]
    assert [r.piece_us / 60e6 for r in rows] == [20, 30, 5]


def test_split_into_slots_edges(spark):
    df = spark.createDataFrame(
        [(1, T(2026, 3, 2, 10, 0), T(2026, 3, 2, 10, 30)), (2, T(2026, 3, 2, 10, 0), T(2026, 3, 2, 10, 0)),
         (3, T(2026, 3, 2, 11, 0), T(2026, 3, 2, 10, 0))],
        "k int, s timestamp_ntz, e timestamp_ntz")
    rows = split_into_slots(df, "s", "e").collect()
    assert [(r.k, r.piece_us) for r in rows] == [(1, 30 * 60_000_000)]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(0, 40_000_000_000)), min_size=1, max_size=30))
def test_split_conserves_whole_seconds(spark, spans):
    base = T(2026, 3, 2, 23, 0)
    rows = [(i, base + dt.timedelta(microseconds=a), base + dt.timedelta(microseconds=a + b)) for i, (a, b) in enumerate(spans)]
    df = spark.createDataFrame(rows, "k int, s timestamp_ntz, e timestamp_ntz")
    got = {r.k: r.total for r in split_into_slots(df, "s", "e").groupBy("k").agg(F.sum("piece_seconds").alias("total")).collect()}
    for i, (a, b) in enumerate(spans):
        whole = b // 1_000_000
        assert got.get(i, 0) == whole


def test_merge_intervals_gap_rule(spark):
    def d(h, m):
        return T(2026, 3, 2, h, m)

    df = spark.createDataFrame(
        [(1, d(4, 0), d(5, 0)), (1, d(6, 20), d(7, 0)), (2, d(4, 0), d(5, 0)), (2, d(6, 21), d(7, 0))],
        "k int, s timestamp_ntz, e timestamp_ntz")
    got = sorted((r.k, r.s, r.e) for r in merge_intervals(df, ["k"], "s", "e", 80 * 60).collect())
    assert got == [(1, d(4, 0), d(7, 0)), (2, d(4, 0), d(5, 0)), (2, d(6, 21), d(7, 0))]


def _random_series(seed, n=400, keys=3):
    rnd = random.Random(seed)
    return [(rnd.randrange(keys), i, rnd.choice([None, None, rnd.randrange(100)])) for i in range(n)]


def test_timestamp_layouts(spark):
    rows = [("2026-03-02 20:52:44",), ("03/02/2026 12:58:38 PM",), ("03/02/2026 12:05:00 AM",), ("2026-03-02T09:31:58.590",),
            ("2026-02-30 10:00:00",), ("3/2/2026 1:00:00 PM",), ("",), (None,)]
    got = [r.p for r in spark.createDataFrame(rows, "t string").select(parse_timestamp(F.col("t")).alias("p")).collect()]
    assert got == [T(2026, 3, 2, 20, 52, 44), T(2026, 3, 2, 12, 58, 38), T(2026, 3, 2, 0, 5), T(2026, 3, 2, 9, 31, 58, 590000),
                   None, None, None, None]


def test_clock_seconds(spark):
    rows = [("10:00 PM",), ("12:00 AM",), ("12:15 PM",), ("7:05 am",), ("0930",), ("13:45",), ("25:00",), ("x",)]
    got = [r.s for r in spark.createDataFrame(rows, "t string").select(clock_seconds(F.col("t")).alias("s")).collect()]
    assert got == [79200, 0, 44100, 25500, 34200, 49500, None, None]


def test_shift_bounds_paid_hours(spark):
    rows = [(dt.date(2026, 3, 2), "2200-0700"), (dt.date(2026, 3, 2), "0600-1400"), (dt.date(2026, 3, 2), "OFF")]
    df = spark.createDataFrame(rows, "day date, code string")
    s, e, p = shift_bounds(F.col("day"), F.col("code"))
    got = [(r.s, r.e, r.p) for r in df.select(s.alias("s"), e.alias("e"), p.alias("p")).collect()]
    assert got == [(T(2026, 3, 2, 22), T(2026, 3, 3, 7), 8.0), (T(2026, 3, 2, 6), T(2026, 3, 2, 14), 8.0), (None, None, 0.0)]


def test_asof_by_day_keeps_left_rows_and_per_key(spark):
    days = spark.createDataFrame([(1, dt.date(2026, 3, d)) for d in range(1, 6)] + [(2, dt.date(2026, 3, 3))], "id int, day date")
    changes = spark.createDataFrame(
        [(1, dt.date(2026, 3, 2), T(2026, 3, 1), "x"), (1, dt.date(2026, 3, 2), T(2026, 3, 2), "y"), (1, dt.date(2026, 3, 4), T(2026, 3, 1), "z"),
         (3, dt.date(2026, 2, 1), T(2026, 2, 1), "other")],
        "id int, eff date, entered timestamp_ntz, v string")
    out = asof_by_day(days, changes, "id", "day", "eff", [F.col("entered")], ["v"], (dt.date(2026, 3, 1), dt.date(2026, 3, 5)))
    got = sorted((r.id, r.day.day, r.v) for r in out.collect())
    assert got == [(1, 1, None), (1, 2, "y"), (1, 3, "y"), (1, 4, "z"), (1, 5, "z"), (2, 3, None)]


def test_dedupe_override_combine(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k int, p int, v string")
    assert sorted((r.k, r.v) for r in dedupe_by(df, ["k"], [F.col("p")]).collect()) == [(1, "b"), (2, "c")]
    patch = spark.createDataFrame([(1, 9, "z"), (3, 1, "n")], "k int, p int, v string")
    assert sorted((r.k, r.v) for r in override_groups(df, patch, ["k"]).collect()) == [(1, "z"), (2, "c"), (3, "n")]
    a = spark.createDataFrame([(1, None, "x")], "k int, p int, v string")
    b = spark.createDataFrame([(1, 5, "y")], "k int, p int, v string")
    assert [(r.p, r.v) for r in combine_first([a, b], ["k"]).collect()] == [(5, "x")]


def test_top_k_counts_before_cut(spark):
    df = spark.createDataFrame([(i,) for i in range(40)], "v int")
    rows = top_k(df, [F.col("v").desc()], 5).collect()
    assert [r.v for r in rows] == [39, 38, 37, 36, 35] and {r.total_count for r in rows} == {40}


def test_slot_floor(spark):
    df = spark.createDataFrame([(T(2026, 3, 2, 10, 29, 59, 999999),), (T(2026, 3, 2, 10, 30),)], "t timestamp_ntz")
    assert [r.s for r in df.select(slot_floor(F.col("t")).alias("s")).collect()] == [T(2026, 3, 2, 10, 0), T(2026, 3, 2, 10, 30)]
