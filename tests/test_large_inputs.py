"""Plans that hold for far more rows than the files' sizes suggest."""

import datetime as dt

from pyspark.sql import functions as F

from rotaflow.jobs.common import Workforce
from rotaflow.jobs.people_time import attendance_checks
from rotaflow.plans import daily, states
from rotaflow.plans.fact import contact_business_date
from rotaflow.streaming import live, polls


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _broadcast(df) -> list[str]:
    """What the plan collects for broadcasts, by the columns that it joins on."""
    return [line for line in _plan(df).split("\n") if "BroadcastHashJoin" in line]


def test_scheduled_half_hours_are_never_broadcast(spark, sf001):
    w = Workforce(spark, sf001)
    found = polls.schedule_check(w.t.agent_polls.withColumn("slot_start", F.col("polled_at")), w.schedule_slots, w.employees)
    for plan in (found, daily.avoidance_episodes(w.states, w.schedule_slots, w.employees)):
        assert not [line for line in _broadcast(plan) if "slot_start" in line]


def test_scheduled_days_are_never_broadcast(spark, sf001):
    w = Workforce(spark, sf001)
    contacts = contact_business_date(w.t.contacts, w.schedule_days, w.employees)
    late = daily.tardiness(w.activities, w.schedule_days, w.activity_days, w.employees)
    assert not [line for plan in (contacts, late) for line in _broadcast(plan) if "__d#" in line or "date#" in line]


def test_repeats_in_the_state_log_are_looked_for_after_the_rows_are_dealt_out(spark, sf001):
    plan = _plan(states.clean_states(Workforce(spark, sf001).raw_states))
    assert plan.count("Exchange") == 1 and plan.rfind("HashAggregate") < plan.find("Exchange")


def test_attendance_checks_read_the_state_log_once(spark, sf001):
    assert not [file for file in attendance_checks(spark, sf001).inputFiles() if "agent_states" in file]


def test_a_late_export_counts_however_late_it_is(spark, tmp_path):
    rows = [("a@x.test", 9), ("b@x.test", 1)]  # made up for this test; the second export is eight days late
    people = spark.createDataFrame([], "employee_id long, agent_id long, email string, site string, lob string, role string, status string, exported_at timestamp")
    source, folder = str(tmp_path / "log"), str(tmp_path / "run")
    for email, day in rows:
        start = dt.datetime(2026, 3, day, 9)
        row = (email, "chat", "Available", 0, True, str(start), str(start + dt.timedelta(minutes=30)), "1800", "Home", None)
        spark.createDataFrame([row, row], live.STATE_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        presence = live.run_presence(spark, source, people, "late", folder)
    assert sorted(r.email for r in presence.collect()) == ["a@x.test", "b@x.test"]
