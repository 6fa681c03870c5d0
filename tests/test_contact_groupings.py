import datetime as dt

import pytest

from rotaflow.functions.timeparse import convert_zone
from rotaflow.jobs import activity, contacts
from rotaflow.plans import groupings
from rotaflow.plans.adherence import client_clock
from rotaflow.plans.contacts import arrival_states
from pyspark.sql import functions as F

T = lambda d, h, m=0, month=3: dt.datetime(2026, month, d, h, m)


def test_state_on_arrival_is_one_row_as_it_was(spark):
    states = spark.createDataFrame([
        ("a@x.y", "Available", "q1", T(1, 8), T(1, 9)), ("a@x.y", "Break", None, T(1, 10), T(1, 11)), ("a@x.y", "Lunch", None, T(1, 10), T(1, 10, 30)),
        ("a@x.y", "Away", "q1", T(3, 8), T(3, 9)), ("a@x.y", "Away", None, T(3, 8), T(3, 9)), ("a@x.y", "Meeting", "q0", T(3, 8), T(3, 9)),
    ], "email string, state string, queue string, start timestamp_ntz, end timestamp_ntz")
    asked = [("c1", " A@x.y", T(1, 7)), ("c2", "a@x.y", T(1, 9)), ("c3", "a@x.y", T(1, 10)), ("c3", "A@X.Y ", T(1, 10)), ("c4", "a@x.y", T(2, 10)), ("c5", "a@x.y", T(9, 8)), ("c6", "b@x.y", T(1, 8))]
    got = arrival_states(spark.createDataFrame(asked, "conversation_id string, email string, joined timestamp_ntz"), states).collect()
    assert sorted((r.conversation_id, r.state, r.queue, r.in_force, r.since_s) for r in got) == [
        ("c1", None, None, None, None), ("c2", "Available", "q1", False, 3600.0), ("c3", "Break", None, True, 0.0),
        ("c4", "Break", None, False, 86400.0), ("c5", "Away", "q1", False, 518400.0), ("c6", None, None, None, None),
    ]


def test_every_contact_gets_a_state_row(spark, odd):
    got = contacts.contact_arrival_state(spark, odd)
    keys = contacts.Tables(spark, odd).contacts.select("conversation_id", F.lower(F.trim("email")), "joined").distinct()
    assert got.count() == keys.count()


def test_groupings_by_hand(spark):
    cells = [("c1", "a@x.y", T(1, 8), 100.0, 2.0), ("c1", "b@x.y", T(1, 9), 300.0, 0.0), ("c2", "a@x.y", T(2, 8, month=4), 50.0, 1.0)]
    rows = [(c, e, q, "Home", j, False, h, 0.0, None, s, 1.0, 0.0, 6.0, None) for c, e, j, h, s in cells for q in ("q1", None)]
    table = spark.createDataFrame(rows, "conversation_id string, email string, queue string, site string, joined timestamp_ntz, outbound boolean, handle_s double, hold_s double, followup_min double, surveys double, promoter_rate double, detractor_rate double, response_s double, transfer_queue string")
    people = spark.createDataFrame([("A@x.y", "Chat", "Active", None), ("a@x.y", "Old", "Inactive", dt.date(2026, 1, 1))], "email string, lob string, status string, last_working_day date")
    got = {(r.grouping, r.lob, r.site, r.email, r.month): r for r in groupings.kpis_by(groupings.kpi_partials(table, people)).collect()}
    whole = got["all", None, None, None, None]
    assert (whole.volume, whole.aht, whole.surveys, whole.nps, whole.response_s, whole.long_rate) == (2, 175.0, 3.0, 1.0, 6.0, 0.0)
    assert got["lob", "Chat", None, None, None].aht == 75.0 and got["lob", "Unknown", None, None, None].volume == 1
    assert got["email,month", None, None, "a@x.y", dt.date(2026, 4, 1)].surveys == 1.0
    assert len(got) == 1 + 2 + 1 + 2 + 3 + 2 + 2 + 3


def test_surveys_add_up_under_every_grouping(spark, odd):
    sums = {r.grouping: round(r["s"], 6) for r in contacts.kpi_by_grouping(spark, odd).groupBy("grouping").agg(F.sum("surveys").alias("s")).collect()}
    assert len(sums) == 8 and len(set(sums.values())) == 1


def test_client_clock_over_a_change(spark):
    hours = [(1, T(8, 16, 30), 0.5, 0.4, 0.4), (2, T(8, 17), 0.5, 0.5, 0.5), (2, T(1, 15, 30, month=11), 0.5, 0.1, 0.1), (2, T(1, 16, 30, month=11), 0.5, 0.1, 0.1)]
    slots = spark.createDataFrame(hours, "agent_id long, slot_start timestamp_ntz, scheduled_productive_h double, actual_productive_h double, adherent_h double")
    people = spark.createDataFrame([(1, "Chat", "Active", None)], "agent_id long, lob string, status string, last_working_day date")
    got = {r.slot_start: r for r in client_clock(slots, people).collect()}
    assert [got[T(8, h, m)].client_label for h, m in ((16, 30), (17, 0))] == ["01:30-02:00", "03:00-03:30"]
    assert got[T(8, 16, 30)].lob == "Chat" and got[T(8, 17)].lob == "Unknown"
    assert got[T(1, 15, 30, month=11)].client_start == got[T(1, 16, 30, month=11)].client_start == T(1, 1, 30, month=11)
    gap = spark.createDataFrame([(T(8, 2, 30),), (T(8, 3, 30),)], "t timestamp_ntz").select(convert_zone(F.col("t"), "America/Los_Angeles", "UTC").alias("u"))
    assert [r.u for r in gap.collect()] == [None, T(8, 10, 30)]


@pytest.mark.parametrize("job", [activity.client_clock_adherence, contacts.team_month_review])
def test_hours_add_up_to_those_of_the_slots(spark, odd, job):
    whole = activity.slot_adherence(spark, odd).agg(F.sum("scheduled_productive_h"), F.sum("adherent_h")).first()
    found = job(spark, odd).agg(F.sum("scheduled_h"), F.sum("adherent_h")).first()
    assert list(found) == pytest.approx(list(whole))


def test_a_change_of_team_splits_the_month(spark):
    slots = spark.createDataFrame([(1, T(1, 8), 0.5, 0.5, 0.25), (1, T(9, 8), 0.5, 0.5, 0.5), (7, T(1, 8), 0.5, 0.0, 0.0)], "agent_id long, slot_start timestamp_ntz, scheduled_productive_h double, actual_productive_h double, adherent_h double")
    people = spark.createDataFrame([(10, 1, "a@x.y", "Active")], "employee_id long, agent_id long, email string, status string")
    days = spark.createDataFrame([(10, dt.date(2026, 3, 1), "L1@x.y "), (10, dt.date(2026, 3, 9), "l2@x.y")], "employee_id long, day date, supervisor_email string")
    calls = spark.createDataFrame([("c1", "A@x.y", "q", T(9, 9), 90.0, 1.0, 0.0, 1.0)], "conversation_id string, email string, queue string, joined timestamp_ntz, handle_s double, surveys double, promoter_rate double, detractor_rate double")
    got = {r.team: (r.agents, r.adherence, r.conversations, r.aht, r.nps) for r in groupings.team_month_review(slots, calls, people, days).collect()}
    assert got == {"l1@x.y": (1, 0.5, 0, None, None), "l2@x.y": (1, 1.0, 1, 90.0, -1.0), "Unassigned": (0, 0.0, 0, None, None)}
