"""Hand-worked cases of the workforce rules, on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import EMPLOYEE_SCHEMA, employee
from rotaflow.plans import contacts, daily, kpis, overtime, rosters

T = dt.datetime
D = dt.date


def test_business_date_cutoff_after_night_shift(spark):
    # made-up agent: one night shift on 3/2, activity on 3/3 at 14:59 and 15:00
    emps = spark.createDataFrame([employee(1, 101, "night.agent@example.test")], EMPLOYEE_SCHEMA)
    sched = spark.createDataFrame([(101, D(2026, 3, 2), T(2026, 3, 2, 22), T(2026, 3, 3, 7))],
                                  "agent_id bigint, date date, shift_start timestamp_ntz, shift_end timestamp_ntz")
    states = spark.createDataFrame(
        [("night.agent@example.test", "Q", "Handling", 1, True, T(2026, 3, 3, 14, 59), T(2026, 3, 3, 15, 30), 1860, "Northgate"),
         ("night.agent@example.test", "Q", "Handling", 1, True, T(2026, 3, 3, 15, 0), T(2026, 3, 3, 15, 20), 1200, "Northgate")],
        "email string, queue string, state string, active_contacts int, productive boolean, start timestamp_ntz, end timestamp_ntz, seconds bigint, site string")
    got = sorted((r.start.minute, r.business_date) for r in daily.business_dates(states, sched, emps).collect())
    assert got == [(0, D(2026, 3, 3)), (59, D(2026, 3, 2))]


def _exceptions_for_late(spark, seconds_late):
    emps = spark.createDataFrame([employee(1, 101, "late.agent@example.test")], EMPLOYEE_SCHEMA)
    sched = spark.createDataFrame(
        [(101, D(2026, 3, 2), T(2026, 3, 2, 9), T(2026, 3, 2, 18), 8.0, 0.0, 0.0)],
        "agent_id bigint, date date, shift_start timestamp_ntz, shift_end timestamp_ntz, open_h double, extra_h double, training_h double",
    ).withColumn("target_h", F.col("open_h") + F.col("extra_h"))
    start = T(2026, 3, 2, 9) + dt.timedelta(seconds=seconds_late)
    act = spark.createDataFrame(
        [("late.agent@example.test", D(2026, 3, 2), start, T(2026, 3, 2, 18), 0, 0, 7.5, 0.0, 0)],
        "email string, business_date date, first_start timestamp_ntz, last_end timestamp_ntz, break_s bigint, lunch_s bigint, productive_h double, training_h double, breaks bigint")
    stages = spark.createDataFrame([(1, D(2026, 3, 2), "Production")], "employee_id bigint, day date, stage string")
    return daily.daily_exceptions(act, sched, emps, stages).collect()[0]


def test_late_tolerance_180_vs_181(spark):
    assert _exceptions_for_late(spark, 180).late_s == 0
    r = _exceptions_for_late(spark, 181)
    assert r.late_s == 181 and r.worked_head == 1.0


def test_pair_swaps_apply_in_order(spark):
    days = spark.createDataFrame([(1, 11, D(2026, 3, 2), "X"), (2, 12, D(2026, 3, 2), "Y"), (3, 13, D(2026, 3, 2), "Z")],
                                 "employee_id bigint, agent_id bigint, day date, code string")
    reqs = spark.createDataFrame(
        [(D(2026, 3, 2), 11, "SWAP", 12, None, "Approved", T(2026, 2, 20, 9)),
         (D(2026, 3, 2), 12, "SWAP", 13, None, "Approved", T(2026, 2, 20, 10)),
         (D(2026, 3, 2), 11, "SWAP", 99, None, "Approved", T(2026, 2, 20, 11))],
        "request_date date, agent_id bigint, request_type string, partner_agent_id bigint, requested_shift string, status string, submitted_at timestamp_ntz")
    got = {r.agent_id: (r.code_before, r.code_after) for r in rosters.apply_swaps(days, reqs).collect()}
    assert got == {11: ("X", "Y"), 12: ("Y", "Z"), 13: ("Z", "X")}
    assert sorted(v[0] for v in got.values()) == sorted(v[1] for v in got.values())
    chains = {r.agent_id: (r.component_id, r.size, r.steps) for r in rosters.swap_chains(reqs).collect()}
    assert chains[12] == (11, 4, 2) and chains[99] == (11, 4, 1)


def test_payable_overtime_regular_case(spark):
    df = spark.createDataFrame([(4.6, 5.0, True, "Regular")], "p double, r double, c boolean, t string")
    pay, payroll, rem = overtime.payable(F.col("p"), F.col("r"), F.col("c"), F.col("t"))
    row = df.select(pay.alias("a"), payroll.alias("b"), rem.alias("c")).collect()[0]
    assert (row.a, row.b, row.c) == (5.0, 4.0, 1.0)


def test_duet_scores_hand_case(spark):
    answers = [("happy", "4"), ("surprised", "3"), ("usability", "7"), ("ease", "6"), ("trust", "6"), ("comment", "x")]
    survey = spark.createDataFrame([("C1", q, a, T(2026, 3, 2, 10)) for q, a in answers],
                                   "conversation_id string, question string, answer string, answered_at timestamp_ntz")
    r = contacts.duet_scores(survey).collect()[0]
    assert (r.delight, r.usability, r.ease, r.trust, r.duet) == (100, 100, 83, 83, 100)
    assert contacts.duet_scores(survey, happy_min=5).collect()[0].duet == 0


def test_comment_cleaning_and_resolved(spark):
    # made-up survey comment with bullets and line breaks
    survey = spark.createDataFrame(
        [("C1", "comment", "- first point\n- second   point", T(2026, 3, 2, 10)),
         ("C1", "comment", "old", T(2026, 3, 2, 9)),
         ("C1", "resolved", " Yes ", T(2026, 3, 2, 9)),
         ("C2", "resolved", "Not sure", T(2026, 3, 2, 9))],
        "conversation_id string, question string, answer string, answered_at timestamp_ntz")
    got = {r.conversation_id: (r.resolved, r.comment) for r in contacts.survey_answers(survey).collect()}
    assert got == {"C1": (True, "first point - second point"), "C2": (False, None)}


def test_target_and_band_in_force(spark):
    summary = spark.createDataFrame([("L", D(2026, 1, 26), 690.0), ("L", D(2026, 3, 30), 690.0)], "lob string, week_start date, aht double")
    for c in ("nps", "duet", "long_rate"):
        summary = summary.withColumn(c, F.lit(None).cast("double"))
    settings = spark.createDataFrame(
        [(D(2026, 1, 1), "L", "AHT", 617.0, 0.3, [0.0, 611.0, 663.0, 715.0], [3, 2, 1, 0]),
         (D(2026, 3, 1), "L", "AHT", 665.0, 0.3, [0.0, 665.0, 690.0, 740.0], [3, 2, 1, 0])],
        "effective_date date, lob string, metric string, target double, weight double, band_lower array<double>, band_score array<int>")
    att = {r.week_start: (r.target, round(r.attainment, 4)) for r in kpis.target_attainment(summary, settings).filter("metric = 'AHT'").collect()}
    assert att == {D(2026, 1, 26): (617.0, round(617 / 690, 4)), D(2026, 3, 30): (665.0, round(665 / 690, 4))}
    sc = {r.week_start: r.score for r in kpis.score_bands(summary, settings).filter("metric = 'AHT'").collect()}
    assert sc == {D(2026, 1, 26): 1, D(2026, 3, 30): 1}
