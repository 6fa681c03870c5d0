"""Stated laws of the reports, stream/batch equivalence with restarts, sinks and plan shapes."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F
from rotaflow.functions.timeparse import parse_timestamp
from rotaflow.jobs.common import Workforce
from rotaflow.sources.sinks import write_periods
from rotaflow.streaming import live


def test_activity_slot_seconds_add_up(spark, odd):
    w = Workforce(spark, odd)
    per = w.activity_slots.groupBy("email", "state").agg(F.sum("seconds").alias("s"))
    whole = w.states.filter(F.col("end") > F.col("start")).groupBy("email", "state").agg(F.sum("seconds").alias("s"))
    assert per.exceptAll(whole).count() == 0 and whole.exceptAll(per).count() == 0


def test_stream_restart_with_new_file_does_not_double_count(spark, sf001):
    src = tempfile.mkdtemp(prefix="rotaflow-src-")
    raw = spark.read.parquet(os.path.join(sf001, "agent_states.parquet"))
    # exports arrive in time order: the second holds everything starting from 2026-03-20
    started = F.coalesce(parse_timestamp(F.col("start_text")), F.lit("2100-01-01").cast("timestamp_ntz"))
    part1 = raw.filter(started < F.lit("2026-03-20").cast("timestamp_ntz"))
    part2 = raw.filter(started >= F.lit("2026-03-20").cast("timestamp_ntz"))
    part1.write.parquet(os.path.join(src, "export1"))
    w = Workforce(spark, sf001)
    folder = live.run_folder(spark, "restart_test")
    flat = os.path.join(src, "flat")
    os.makedirs(flat)
    for f in glob.glob(os.path.join(src, "export1", "*.parquet")):
        shutil.copy(f, os.path.join(flat, "a-" + os.path.basename(f)))
    live.run_presence(spark, flat, w.employees, "restart", folder)
    # a second export arrives; the same query restarts from its checkpoint
    part2.write.parquet(os.path.join(src, "export2"))
    for f in glob.glob(os.path.join(src, "export2", "*.parquet")):
        shutil.copy(f, os.path.join(flat, "b-" + os.path.basename(f)))
    live.run_presence(spark, flat, w.employees, "restart", folder)
    streamed = live.state_counts(live.run_presence(spark, flat, w.employees, "restart", folder))
    clean = live.typed_states(raw).filter("reason is null").withColumn("event_time", F.col("start").cast("timestamp"))
    batch = live.state_counts(live.presence_rows(clean, live.lob_dimension(w.employees)))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_write_periods_rewrites_only_present_weeks(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="rotaflow-sink-"), "days")
    import datetime as dt

    first = spark.createDataFrame([(dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 9), 2)], "day date, v int")
    write_periods(first, out, "day", "week")
    second = spark.createDataFrame([(dt.date(2026, 3, 10), 3)], "day date, v int")
    write_periods(second, out, "day", "week")
    got = sorted((r.day, r.v) for r in spark.read.parquet(out).collect())
    assert got == [(dt.date(2026, 3, 2), 1), (dt.date(2026, 3, 10), 3)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_from_written_typed_states_match(spark, sf001):
    from rotaflow.jobs import activity
    from rotaflow.plans import adherence

    out = tempfile.mkdtemp(prefix="rotaflow-typed-")
    activity.write_state_log(spark, sf001, out)
    typed = Workforce(spark, sf001, typed_states=os.path.join(out, "intervals"))
    raw = Workforce(spark, sf001)
    a = adherence.slot_adherence(typed.schedule_slots, typed.activity_slots, typed.employees)
    b = adherence.slot_adherence(raw.schedule_slots, raw.activity_slots, raw.employees)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
