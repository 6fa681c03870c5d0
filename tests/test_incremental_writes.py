import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from rotaflow.jobs import contacts
from rotaflow.operators.graph import connected_components
from rotaflow.plans import overtime, schedules
from rotaflow.sources.sinks import write_periods


def test_a_weeks_export_leaves_the_next_weeks_rows(spark):
    """Made-up slots: the second export is one week whose Sunday night shift ends on Monday."""
    out = tempfile.mkdtemp(prefix="rotaflow-test-") + "/slots"
    rows = lambda *r: spark.createDataFrame([(a, dt.datetime(2026, 3, d, h), x) for a, d, h, x in r], "agent_id long, slot_start timestamp, hours double")
    write_periods(rows((1, 8, 23, 0.1), (1, 9, 1, 0.2), (2, 9, 10, 0.3), (2, 12, 10, 0.4)), out, "slot_start", keys=["agent_id", "slot_start"])
    write_periods(rows((1, 8, 23, 0.5), (1, 9, 1, 0.5)), out, "slot_start", keys=["agent_id", "slot_start"])
    assert sorted(r.hours for r in spark.read.parquet(out).collect()) == [0.3, 0.4, 0.5, 0.5]


def test_long_chains_are_one_component(spark):
    edges = spark.range(2000).select(F.lit("a").alias("g"), "id", (F.col("id") + 1).alias("next")).unionByName(spark.createDataFrame([("b", 7, 7), ("b", 9, 8)], "g string, id long, next long"))
    got = connected_components(edges, ["g"], "id", "next").groupBy("g", "component").count().collect()
    assert sorted(tuple(r) for r in got) == [("a", 0, 2001), ("b", 7, 1), ("b", 8, 2)]


def test_payable_overtime_by_hand(spark):
    cases = [(4.6, 5.0, 5.0), (3.7, 5.0, 4.0), (0.0, 5.0, 0.0), (9.0, 9.0, 8.0), (4.0, 4.0, 4.0)]
    days = spark.createDataFrame(cases, "p double, r double, expected double")
    pay, _, _ = overtime.payable(F.col("p"), F.col("r"), F.lit(True), F.lit("Regular"))
    assert days.where(pay != F.col("expected")).isEmpty()


def test_ages_of_open_approvals(spark):
    day = lambda n: dt.date(2026, 4, 12) - dt.timedelta(n)
    marks = spark.createDataFrame([(1, day(2), "NM"), (1, day(3), "PR"), (2, day(31), "NM"), (2, day(-1), "NM")], "employee_id long, day date, mark string")
    notes = spark.createDataFrame([(1, day(2), 2.5, "Pending"), (3, day(11), 1.0, "Pending"), (3, day(5), 1.0, "Approved")], "employee_id long, day date, paid_h double, pay_status string")
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in overtime.approval_aging(marks, notes).collect())
    assert got == [(1, 2, "00-02 Days", "00-02 Days", 2.5), (2, 31, ">30 Days Unapproved", None, None), (3, 11, None, ">10 Days", 1.0)]


def test_spans_of_a_scheduled_night(spark):
    at = lambda d, h: dt.datetime(2026, 3, d, h)
    rows = [("Extra Hours", at(2, 20), at(2, 22)), ("Open Time", at(2, 22), at(3, 2)), ("Lunch", at(3, 2), at(3, 3)), ("New Training", at(3, 3), at(3, 7)), ("Off", None, None)]
    days = spark.createDataFrame([(1, dt.date(2026, 3, 2), *r) for r in rows] + [(2, dt.date(2026, 3, 2), "Off", None, None)], "agent_id long, date date, activity string, start timestamp_ntz, end timestamp_ntz")
    got = {r.agent_id: (r.first_shift, r.original_shift, r.worked_shift, r.night) for r in schedules.shift_envelopes(days).collect()}
    assert got == {1: ("2000-0700", "2200-0700", "2000-0700", True), 2: (None, None, None, False)}


def with_contacts(tables, rows):
    """A folder with the same tables but other contacts."""
    folder = tempfile.mkdtemp(prefix="rotaflow-test-")
    for name in os.listdir(tables):
        if name != "contacts.parquet":
            os.symlink(os.path.join(tables, name), os.path.join(folder, name))
    rows.write.parquet(os.path.join(folder, "contacts.parquet"))
    return folder


def test_a_night_shift_on_the_first_leaves_the_month_before(spark, sf001):
    out = tempfile.mkdtemp(prefix="rotaflow-test-") + "/facts"
    contacts.write_contact_fact(spark, sf001, out)
    before = spark.read.parquet(out).groupBy("month_start").count().collect()
    night = spark.read.parquet(out).where("business_date = '2026-03-31' and date(joined) = '2026-04-01'").select(*contacts.C.CONTACT_KEY).limit(1)
    export = spark.read.parquet(f"{sf001}/contacts.parquet").join(night, contacts.C.CONTACT_KEY, "left_semi")
    assert not export.isEmpty()
    contacts.write_contact_fact(spark, with_contacts(sf001, export), out)
    assert sorted(spark.read.parquet(out).groupBy("month_start").count().collect()) == sorted(before)


def test_later_contacts_have_their_headcount(spark, sf001):
    """Made-up dates: the contacts of one day, a year later."""
    rows = spark.read.parquet(f"{sf001}/contacts.parquet").where("date(joined) = '2026-03-10'").withColumn("joined", F.expr("joined + interval 1 year"))
    facts = contacts.contact_fact_build(spark, with_contacts(sf001, rows))
    assert facts.where("employee_id is not null and employment_status is not null and lob <> 'Unknown'").count() > 0
