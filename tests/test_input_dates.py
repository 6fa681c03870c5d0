"""Reports follow the dates of their input, and read stored intervals where they are given."""

import datetime as dt
import os

from fixtures import EMPLOYEE_SCHEMA, employee
from rotaflow.jobs import activity, people_time
from rotaflow.plans import rosters
from rotaflow.sources.tables import read_table

ROSTER = "employee_id bigint, agent_id bigint, email string, week_start date, mon string, tue string, wed string, thu string, fri string, sat string, sun string, published_at timestamp_ntz"
SHIFT = "0900-1800"


def _week(employee_id, monday, *cells, agent=True):
    return (employee_id, employee_id + 100 if agent else None, None, monday, *(list(cells) * 7)[:7], dt.datetime(2026, 1, 1))


def test_master_roster_fills_weeks_without_a_row(spark):
    # made-up rosters of five people over four weeks
    w = [dt.date(2026, 5, 4) + dt.timedelta(weeks=i) for i in range(4)]
    rows = [
        _week(1, w[0], SHIFT), _week(1, w[3], SHIFT),
        _week(2, w[0], None, SHIFT, SHIFT, SHIFT, SHIFT, None, None), _week(2, w[1], SHIFT),
        _week(3, w[2], SHIFT), _week(3, w[3], SHIFT, SHIFT, SHIFT, SHIFT, SHIFT, None, None),
        _week(4, w[2], SHIFT, agent=False), _week(4, w[3], None, SHIFT, agent=False),
        _week(5, w[2], SHIFT), _week(5, w[3], SHIFT, SHIFT, "Termination", None, None, None, None),
    ]
    people = spark.createDataFrame([employee(1, 101, " Ana@example.test")], EMPLOYEE_SCHEMA)
    got = rosters.master_roster(rosters.roster_days(spark.createDataFrame(rows, ROSTER)), people)
    codes, ends, mail = {}, {}, {}
    for r in got.orderBy("employee_id", "day").collect():
        codes.setdefault(r.employee_id, []).append(r.code)
        ends[r.employee_id], mail[r.employee_id] = r.termination_date, r.email
    assert codes[1] == [SHIFT] * 7 + ["OFF"] * 14 + [SHIFT] * 7
    assert codes[2] == [None] + [SHIFT] * 4 + ["OFF"] * 2 + [SHIFT] * 7 + ["TERM"] * 14
    assert codes[3] == [SHIFT] * 12 + ["OFF"] * 2
    assert codes[4] == [SHIFT] * 7 + [None, SHIFT] * 3 + [None]
    assert codes[5] == [SHIFT] * 9 + ["TERM"] * 5
    assert ends == {1: None, 2: w[2], 3: None, 4: None, 5: w[3] + dt.timedelta(days=2)} and mail[1] == "ana@example.test"


def test_reports_from_stored_intervals(spark, sf001, tmp_path):
    activity.write_state_log(spark, sf001, str(tmp_path))
    stored = os.path.join(tmp_path, "intervals")
    for job in (activity.activity_day_build, people_time.payable_overtime):
        raw, typed = job(spark, sf001), job(spark, sf001, stored)
        assert raw.exceptAll(typed).count() == 0 and raw.count() == typed.count() > 0
        assert not any("agent_states" in f for f in typed.inputFiles())
