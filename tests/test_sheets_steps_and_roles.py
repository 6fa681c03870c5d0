import datetime as dt

from pyspark.sql import functions as F

from rotaflow.jobs import records, rosters
from rotaflow.plans import headcount as H
from rotaflow.plans import rosters as R
from rotaflow.plans import sheets
from rotaflow.sources.scratch import new_folder

D = dt.date


def test_headers_are_found_anywhere(spark):
    """Made-up sheets: a header in row 40 with a blank, a repeated and a missing name, and a sheet without one."""
    rows = [("f", "Staff", n, [f"title {n}", None]) for n in range(40)]
    rows += [("f", "Staff", 40, [" EMPLOYEE id", "Email", "", "email "]), ("f", "Staff", 41, ["12.0", " a@x.y", "2026-03-01", "b", "9"]), ("f", "Staff", 42, ["7", " ", None, "c", "1.5"]), ("f", "Notes", 0, ["Email", "x"])]
    rows += [("g", "Staff", 3, ["Email", "Employee ID"]), ("g", "Staff", 4, ["z", "8"]), ("g", "Staff", 5, ["Email", "Employee ID"])]
    raw = spark.createDataFrame(rows, "file string, sheet string, row_no long, cells array<string>")
    got = {(r.file, r.row_no, r.field): (r.value, r.type) for r in sheets.sheet_records(raw).where("row_no != 5").collect()}
    assert got == {
        ("f", 41, "employee id"): ("12.0", "string"), ("f", 41, "email"): ("a@x.y", "string"), ("f", 41, "col_2"): ("2026-03-01", "date"), ("f", 41, "email_dup_3"): ("b", "string"), ("f", 41, "col_4"): ("9", "double"),
        ("f", 42, "employee id"): ("7", "string"), ("f", 42, "email_dup_3"): ("c", "string"), ("f", 42, "col_4"): ("1.5", "double"), ("g", 4, "email"): ("z", "string"), ("g", 4, "employee id"): ("8", "string"),
    }
    assert [r.sheet for r in sheets.find_headers(raw).where("fields is null").collect()] == ["Notes"]
    tables = sheets.write_sheet_tables(raw.where("row_no != 5"), new_folder(spark))
    staff = spark.read.parquet(tables["Staff"])
    assert dict(staff.dtypes)["employee id"] == "bigint" and {r["employee id"] for r in staff.collect()} == {12, 7, 8}


def test_all_hr_sheets_become_records(spark, sf001):
    types = {r.field: r.type for r in records.sheet_records(spark, sf001).select("field", "type").distinct().collect()}
    assert (types["employee id"], types["hire date"], types["full name"]) == ("bigint", "date", "string")
    assert records.sheets_without_header(spark, sf001).count() < 3


def test_steps_of_a_swap_chain(spark):
    day, at = D(2026, 3, 2), lambda n: dt.datetime(2026, 3, 1, 8, n)
    days = spark.createDataFrame([(n, 100 + n, day, c) for n, c in ((1, "x"), (2, "y"), (3, "z"), (4, None))], "agent_id long, employee_id long, day date, code string")
    asked = [(1, "SWAP", 2, None, 1), (2, "SWAP", 3, None, 2), (3, "SWAP", 9, None, 3), (4, "SHIFT CHANGE", None, "off", 4), (None, "SWAP", 1, None, 5), (1, "SWAP", None, None, 6), (4, "SHIFT CHANGE", None, "off", 4), (1, "SWAP", 1, None, 7)]
    requests = spark.createDataFrame([(day, a, k, p, s, "Approved", at(n)) for a, k, p, s, n in asked], "request_date date, agent_id long, request_type string, partner_agent_id long, requested_shift string, status string, submitted_at timestamp")
    got = sorted((r.step, r.agent_id, r.other_agent_id, r.code_before, r.code_after) for r in R.swap_steps(days, requests).collect())
    assert got == [(1, 1, 2, "x", "y"), (1, 2, 1, "y", "x"), (2, 2, 3, "x", "z"), (2, 3, 2, "z", "x"), (3, 4, None, None, "OFF"), (4, 4, None, "OFF", "OFF"), (5, 1, 1, "y", "y")]


def test_last_steps_equal_the_applied_swaps(spark, sf001):
    steps = rosters.swap_steps(spark, sf001)
    last = steps.groupBy("agent_id", "day").agg(F.min_by("code_before", "step").alias("code_before"), F.max_by("code_after", "step").alias("code_after"))
    applied = rosters.apply_swaps(spark, sf001).select(last.columns)
    assert applied.count() == last.count() > 0
    assert last.exceptAll(applied).isEmpty()


def staff(spark, *rows):
    """Made-up employees, all in production since January unless ``nesting``."""
    milestones = ["training_start", "nesting_start", "cert_planned", "cert_actual", "training2_start", "nesting2_start", "cert2_planned", "cert2_actual"]
    cells = [(i, i, "Home", lob, "Agent", designation, None, "a@x.y", status, D(2026, 1, 1), left, kind, dt.datetime(2026, 5, 6, 9), *(D(2026, 1, 2) if n < (3 if nesting else 4) else None for n in range(8))) for i, lob, designation, status, left, kind, nesting in rows]
    return spark.createDataFrame(cells, "employee_id long, agent_id long, site string, lob string, role string, designation string, supervisor_email string, email string, status string, induction date, last_working_day date, exit_type string, exported_at timestamp_ntz, " + ", ".join(f"{m} date" for m in milestones))


def test_first_role_rule_wins(spark):
    people = staff(
        spark, (1, "Chat", "Associate I", "Active", None, None, False), (2, "Chat", "Associate I", "Active", D(2026, 5, 12), "Voluntary", False), (3, "Chat", "Lead", "Active", D(2026, 5, 12), "Transfer", False),
        (4, "Escalations", "Associate II", "Active", None, None, False), (5, "Chat", "Associate I", "Active", None, None, True), (6, "Chat", "Lead", "Active", None, None, False), (7, "Chat", "Lead", "Inactive", D(2026, 1, 9), None, False),
    )
    changes = spark.createDataFrame([(6, D(2026, 6, 1), None, None, "Head", None, dt.datetime(2026, 5, 1))], "employee_id long, effective_date date, lob string, role string, designation string, supervisor_email string, entered_at timestamp_ntz")
    got = {(r.employee_id, r.week_start): (r.rule_no, r.role) for r in H.role_forecast(people, changes).collect()}
    weeks = sorted({w for _, w in got})
    assert (weeks[0], weeks[-1], len(weeks), len(got)) == (D(2026, 5, 11), D(2026, 6, 15), 6, 42)
    assert [got[n, weeks[1]] for n in range(1, 8)] == [(8, "Chat"), (2, "Chat Termed"), (1, "Transferred"), (4, "Escalation Task"), (6, "Chat Renesting"), (9, "Lead"), (3, "Termed")]
    assert got[2, weeks[0]] == (8, "Chat") and got[6, weeks[-1]] == (9, "Head")
    own = spark.createDataFrame([(5, ["Lead"], None, None, None, None, "L {lob}")], H.RULE_COLUMNS)
    assert {r.role for r in H.role_forecast(people, changes, own).collect()} == {"L Chat", None}
