"""Hand-worked cases of the text feeds, polled streams and checks, on small made-up inputs."""

import datetime as dt

from pyspark.sql import functions as F

from fixtures import EMPLOYEE_SCHEMA, employee
from rotaflow.plans import attendance, kpis, records
from rotaflow.streaming import polls

T = dt.datetime
D = dt.date


def test_ledger_dates_amounts_and_keys(spark):
    # made-up feed rows: every date layout, a day that can't be a month, unreadable amounts, a repeated row
    texts = ["2026-3-4 05:06:07", "03/04/2026 05:06:07", "2026-03-04", "03/04/2026", "20/03/2026", "03/04/26", "20/03/26", "soon", None]
    rows = [("credit", t, "a@example.test", "Home", "$1,234.50", "-2.5", "-") for t in texts]
    out = records.adjustment_ledger(spark.createDataFrame([*rows, rows[0], ("refund", None, None, None, None, None, None)], "source string, end_date string, email string, site string, payment string, reward string, booking string"))
    got = [r.end_date for r in out.collect()]
    assert got == [D(2026, 3, 4)] * 4 + [D(2026, 3, 20), D(2026, 3, 4), D(2026, 3, 20), None, None, D(2026, 3, 4), None]
    first, last = out.where("end_date = '2026-03-20'").first(), out.where("source = 'refund'").first()
    assert (first.payment, first.reward, first.booking, first.value) == (1234.5, -2.5, 0.0, 1237.0)
    assert (first.month, first.week_no, first.week_begin, first.site_key, first.agent_key) == ("26_03", 12, D(2026, 3, 16), "20/03/26Home", "20/03/26a@example.testHome")
    assert (last.value, last.month, last.site_key, last.agent_key) == (0.0, None, "", "")


def test_staff_from_sheets_with_moving_columns(spark):
    # made-up workbook rows: the header far down, in other cases and orders, and a sheet without one
    rows = [("f", "Termination", i, ["title"]) for i in range(30)] + [
        ("f", "Termination", 30, ["EMPLOYEE ID ", "client", " Termination date"]), ("f", "Termination", 31, ["7.0", "The JOURNEYLINE group", "2026-02-06 00:00:00"]),
        ("f", "Termination", 32, ["8", "Other", "2026-02-06"]), ("f", "Termination", 33, ["x", "Journeyline"]), ("f", "Transfer", 0, ["9", "Journeyline"]),
        ("f", "Notes", 0, ["Employee ID", "Client"]), ("f", "Notes", 1, ["9", "Journeyline"])]
    sheets = spark.createDataFrame(rows, "file string, sheet string, row_no long, cells array<string>")
    got = {(r.record, r.employee_id, r.event_date, r.month_start, r.email) for r in records.workforce_extract(sheets).collect()}
    assert got == {("exit", 7, D(2026, 2, 6), D(2026, 2, 1), None), ("exit", None, None, None, None)}
    assert [r.sheet for r in records.sheets_without_header(sheets).collect()] == ["Transfer"]


def test_newest_poll_replaces_its_half_hour_in_any_order(spark, tmp_path):
    schema = "polled_at timestamp_ntz, email string, site string, queue string, state string, assigned int, state_for string"
    old = [(T(2026, 4, 6, 9, 1), "gone@example.test", "Home", "Q", "Break", 0, "10"), (T(2026, 4, 6, 9, 1), "a@example.test", "Home", "Q", "Break", 0, "10")]
    new = [(T(2026, 4, 6, 9, 29), " A@example.test", "Home", "Q", "Break", 1, "1:05"), (T(2026, 4, 6, 9, 29), "a@example.test", "Home", "Q", "Break", 1, "1:05")]
    slots = spark.createDataFrame([(101, T(2026, 4, 6, 9), "Lunch", 10.0, False), (101, T(2026, 4, 6, 9), "Lunch", 5.0, False), (101, T(2026, 4, 6, 9), "Open Time", 15.0, True)],
                                  "agent_id long, slot_start timestamp_ntz, activity string, minutes double, productive boolean")
    staff = spark.createDataFrame([employee(1, 101, "a@example.test")], EMPLOYEE_SCHEMA)
    for name, batches in {"late": [old, new], "early": [new, old, new]}.items():
        source = tmp_path / name
        results = []
        for rows in batches:  # every export is one more run of the same stream
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(source))
            results.append(polls.newest_polls(spark, str(source), str(tmp_path / f"{name}-run")))
        got = sorted((r.email, r.state_s, r.active, r.activity, r.minutes) for r in polls.schedule_check(results[-1], slots, staff).collect())
        assert got == [("a@example.test", 65, True, "Lunch", 15.0), ("a@example.test", 65, True, "Open Time", 15.0)]


def test_open_contacts_limits_ranks_and_counts(spark):
    at = T(2026, 4, 6, 9, 1)
    rows = [(at, f"c{i:02}", "a@example.test", "Home", "stay chat es" if i % 2 else " STAY_CHAT", str(900 + i // 2)) for i in range(30)]
    rows += [rows[0], (at, "x", "a@example.test", "Home", "RIDE_CHAT", "24:59"), (at, "y", "a@example.test", "Home", "RIDE_CHAT", "0:25:00"), (at, "z", "a@example.test", "Home", " ", "9999"), (at, "w", "a@example.test", "Home", None, "9999"), (at, "v", "a@example.test", "Home", "RIDE", "long")]
    found = polls.longest_cases(polls.open_cases(spark.createDataFrame(rows, "polled_at timestamp_ntz, conversation_id string, email string, site string, queue string, open_for string")))
    stay = found.where("line = 'STAY'").orderBy("position").collect()
    assert len(stay) == 25 and {r.cases for r in stay} == {30} and [r.conversation_id for r in stay[:3]] == ["c28", "c29", "c26"]
    assert [(r.line, r.conversation_id, r.open_s, r.cases) for r in found.where("line <> 'STAY'").collect()] == [("RIDE", "y", 1500, 1)]


def test_scorecard_bonus_and_levels(spark):
    summary = spark.createDataFrame([("L", D(2026, 3, 2), 500.0, 0.4, None, None), ("M", D(2026, 3, 2), 1.0, 1.0, None, None)], "lob string, week_start date, aht double, nps double, duet double, long_rate double")
    settings = spark.createDataFrame([(D(2026, 1, 1), "L", "AHT", 625.0, 0.3, [0.0, 600.0], [3, 1]), (D(2026, 1, 1), "L", "NPS", 0.5, 0.25, [0.5], [2])],
                                     "effective_date date, lob string, metric string, target double, weight double, band_lower array<double>, band_score array<int>")
    got = {r.lob: r for r in kpis.scorecard_levels(summary, settings).collect()}
    # attainment 1 * 0.3 + 0.8 * 0.25; score 3 * 0.3; bonus (625 - 500) / 625 on top
    assert [round(x, 9) for x in got["L"][2:5]] == [0.5, 0.9, 0.96] and got["L"].level == "Gold"
    assert (got["M"].weighted_attainment, got["M"].weighted_score, got["M"].bonus_score, got["M"].level) == (None, None, 0.0, None)


def test_attendance_checks_settle_the_head(spark):
    # made-up days: code, hours of the shift, worked head, productive hours, payroll mark; then what they come to
    cases = [("PR", 9, 1.0, 7.5, "PO", 1.0, True, True, 1.0), ("PR", 5, 1.0, 7.5, "", 0.5, False, False, 0.5), ("PR", 5, 1.0, 2.0, "PR", 0.5, False, True, 0.0),
             ("WO", 9, 1.0, 7.5, "NM", 0.0, False, True, 1.0), ("WO", 9, None, None, None, 0.0, True, False, None), (None, 9, 0.0, 0.0, "HO", 0.0, True, True, 0.0),
             (None, 9, 0.0, 0.0, "PR", 0.0, True, False, 0.0), ("NCNS", 9, 0.0, 0.0, "PR", 0.0, True, False, 0.0), ("HSL", 9, 0.5, 3.5, "HSL", 0.5, True, True, 0.5)]
    days = [D(2026, 3, 2) + dt.timedelta(i) for i in range(len(cases))]
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    start = lambda d: T(d.year, d.month, d.day, 9)
    out = attendance.attendance_checks(
        table([(1, d, c[0]) for d, c in zip(days, cases)], "employee_id long, day date, code string"),
        table([(101, d, start(d), start(d) + dt.timedelta(hours=c[1])) for d, c in zip(days, cases)], "agent_id long, day date, shift_start timestamp_ntz, shift_end timestamp_ntz"),
        table([("a@example.test", d, c[2]) for d, c in zip(days, cases) if c[2] is not None], "email string, business_date date, worked_head double"),
        table([("a@example.test", d, c[3]) for d, c in zip(days, cases)], "email string, business_date date, productive_h double"),
        table([(1, d, c[4]) for d, c in zip(days, cases) if c[4] is not None], "employee_id long, day date, mark string"),
        table([employee(1, 101, " A@example.test")], EMPLOYEE_SCHEMA))
    got = [(r.present, r.head_agrees, r.mark_agrees, r.final_head) for r in out.orderBy(F.col("day")).collect()]
    assert got == [c[5:] for c in cases]
