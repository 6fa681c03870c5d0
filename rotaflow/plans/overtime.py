"""Overtime and payroll: registered OT, holiday OT, payable hours and payroll reconciliation.

Registered OT meets worked time through slot-aligned pieces: both the OT
ranges and the productive state intervals are cut into 30-minute slots and
joined on ``(email, slot_start)``, where the exact overlap of the two pieces is
taken. The join key carries the slot, so no agent's whole history meets in one
task.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import yes_flag
from rotaflow.operators.intervals import split_into_slots
from rotaflow.operators.relational import dedupe_by
from rotaflow.plans.people import current_records, distinct_records
from rotaflow.plans.rosters import is_shift
from rotaflow.plans.states import counts_productive

DAY_COLUMNS = [f"d{i:02d}" for i in range(1, 32)]
WORKING_MARKS = ("PR", "NM", "PH", "HO")
OT_NOTE = r"\(\s*([0-9]+(?:\.[0-9]+)?)\s*hrs?\s*-\s*([^)]*?)\s*\)"


@dataclass(frozen=True)
class OvertimeRules:
    holidays: tuple = (date(2026, 3, 20), date(2026, 4, 3))
    previous_day_before_hour: int = 14
    break_credit_h: float = 0.25
    break_credit_every_h: float = 4.0
    long_registration_h: float = 9.0
    payroll_cap_h: float = 4.0
    payroll_cap_po_h: float = 12.0


DEFAULT_RULES = OvertimeRules()


# ------------------------------------------------------------------ payroll

def payroll_cells(sheet: DataFrame) -> DataFrame:
    """Distinct sheet rows unpivoted to one cell per employee and calendar day of the month."""
    rows = sheet.distinct()
    cells = F.array(*[F.struct(F.lit(i + 1).alias("n"), F.col(c).alias("cell")) for i, c in enumerate(DAY_COLUMNS)])
    d = rows.select("unit", "employee_id", "month", "ot_type", F.inline(cells)).filter(F.col("cell").isNotNull())
    d = d.withColumn("day", F.date_add(F.trunc("month", "month"), F.col("n") - 1))
    return d.filter(F.trunc("day", "month") == F.trunc("month", "month"))


def payroll_marks(sheet: DataFrame, employees: DataFrame) -> DataFrame:
    """One mark per employee-day (later unit wins for an employee-month) and working days per month."""
    rows = dedupe_by(
        sheet.distinct(), ["employee_id", "month"],
        [F.col("unit"), *[F.col(c) for c in DAY_COLUMNS], F.col("full_name"), F.col("employee_type"), F.col("ot_type")],
    )
    cells = payroll_cells(rows)
    known = distinct_records(employees).select("employee_id").distinct()
    cells = cells.join(known, on="employee_id", how="left_semi")
    mark = F.regexp_extract(F.upper(F.trim(F.col("cell"))), r"^([A-Z]+)", 1)
    d = cells.select("employee_id", "day", "month", mark.alias("mark"))
    wd = d.groupBy("employee_id", "month").agg(F.count_if(F.col("mark").isin(*WORKING_MARKS)).alias("working_days"))
    return d.join(wd, on=["employee_id", "month"]).select("employee_id", "day", "mark", "working_days")


def payroll_overtime(sheet: DataFrame) -> DataFrame:
    """OT hours and the last approval status per employee-day from ``(H hrs - S)`` notes."""
    cells = payroll_cells(sheet)
    h = F.regexp_extract(F.col("cell"), OT_NOTE, 1).try_cast("double")
    s = F.trim(F.regexp_extract(F.col("cell"), OT_NOTE, 2))
    notes = cells.select("employee_id", "day", "unit", h.alias("h"), s.alias("s")).filter(F.col("h").isNotNull())
    out = notes.groupBy("employee_id", "day").agg(
        F.sum("h").alias("paid_h"), F.max_by(F.col("s"), F.struct("unit", "s")).alias("pay_status")
    )
    return out.filter(F.col("paid_h") > 0)


# ------------------------------------------------------------------ register

def register_rows(register: DataFrame) -> DataFrame:
    return register.distinct().filter(F.col("end").isNotNull() & F.col("start").isNotNull())


def assign_ot_day(register: DataFrame, roster_days: DataFrame, rules: OvertimeRules = DEFAULT_RULES) -> DataFrame:
    """Business day of each OT row: before 14:00 after an overnight rostered shift it belongs to the day before."""
    r = register_rows(register).withColumn("cal_day", F.col("start").cast("date"))
    prev = roster_days.select(
        "employee_id", F.date_add("day", 1).alias("cal_day"),
        (F.col("shift_end").cast("date") > F.col("day")).alias("prev_overnight"),
    ).groupBy("employee_id", "cal_day").agg(F.bool_or("prev_overnight").alias("prev_overnight"))
    j = r.join(prev, on=["employee_id", "cal_day"], how="left")
    move = F.coalesce(F.col("prev_overnight"), F.lit(False)) & (F.hour("start") < rules.previous_day_before_hour)
    return j.withColumn("business_day", F.when(move, F.date_sub("cal_day", 1)).otherwise(F.col("cal_day"))).drop("prev_overnight")


def overtime_register_days(register: DataFrame, roster_days: DataFrame, rules: OvertimeRules = DEFAULT_RULES) -> DataFrame:
    r = assign_ot_day(register, roster_days, rules)
    worked = roster_days.select("employee_id", F.col("day").alias("business_day"), is_shift(F.col("code")).alias("rostered_shift"))
    worked = worked.groupBy("employee_id", "business_day").agg(F.bool_or("rostered_shift").alias("rostered_shift"))
    hours = F.timestamp_diff("SECOND", F.col("start"), F.col("end")) / 3600.0
    rng = F.struct(F.col("start").alias("s"), F.col("end").alias("e"))
    g = r.groupBy("employee_id", "business_day").agg(
        F.sum(hours).alias("registered_h"),
        F.array_sort(F.collect_list(rng)).alias("__r"),
        F.bool_or(F.coalesce(yes_flag(F.col("confirmation")), F.lit(False))).alias("confirmed"),
    )
    g = g.join(worked, on=["employee_id", "business_day"], how="left")
    ranges = F.array_join(F.transform(F.col("__r"), lambda x: F.concat(F.date_format(x["s"], "HH:mm"), F.lit("-"), F.date_format(x["e"], "HH:mm"))), ", ")
    return g.select(
        "employee_id", "business_day",
        F.when(F.coalesce(F.col("rostered_shift"), F.lit(False)), "Regular").otherwise("PO").alias("ot_type"),
        "registered_h", ranges.alias("ranges"), "confirmed",
    )


def holiday_overtime(roster_days: DataFrame, register: DataFrame, rules: OvertimeRules = DEFAULT_RULES) -> DataFrame:
    """OT rows for rostered holiday shifts that have no registration that business day."""
    hol = roster_days.filter(F.col("day").isin(*[F.lit(d) for d in rules.holidays]) & is_shift(F.col("code")))
    reg = assign_ot_day(register, roster_days, rules).select("employee_id", F.col("business_day").alias("day")).distinct()
    missing = hol.join(reg, on=["employee_id", "day"], how="left_anti")
    return missing.groupBy("employee_id", "day").agg(F.max("paid_h").alias("registered_h")).select(
        "employee_id", "day", F.lit("Holiday").alias("ot_type"), "registered_h"
    )


def productive_inside(ranges: DataFrame, states: DataFrame, employees: DataFrame) -> DataFrame:
    """Productive state seconds inside each registered range, summed per ``(employee_id, business_day)``.

    ``ranges`` has ``employee_id, business_day, start, end``.
    """
    who = current_records(employees).select("employee_id", F.lower(F.trim("email")).alias("email"))
    ot = split_into_slots(ranges.join(who, on="employee_id"), "start", "end").select(
        "employee_id", "business_day", "email", "slot_start", F.col("piece_start").alias("os"), F.col("piece_end").alias("oe")
    )
    prod = split_into_slots(states.filter(counts_productive()), "start", "end").select(
        "email", "slot_start", F.col("piece_start").alias("ps"), F.col("piece_end").alias("pe")
    )
    j = ot.join(prod, on=["email", "slot_start"])
    overlap_us = F.greatest(
        F.timestamp_diff("MICROSECOND", F.greatest(F.col("os"), F.col("ps")), F.least(F.col("oe"), F.col("pe"))), F.lit(0)
    )
    return j.groupBy("employee_id", "business_day").agg((F.sum(overlap_us) / 3.6e9).alias("productive_h"))


def round_to(col: Column, step: float) -> Column:
    """Rounds to a multiple of ``step``, halves upward."""
    return F.round(col / F.lit(step), 0) * F.lit(step)


def payable(productive_h: Column, registered_h: Column, confirmed: Column, ot_type: Column, rules: OvertimeRules = DEFAULT_RULES) -> tuple[Column, Column, Column]:
    """Payable, payroll and remainder hours of one OT day.

    Breaks are credited for the registered hours; where fewer were worked, for what remains of those without the breaks.
    """
    p = F.coalesce(productive_h, F.lit(0.0))
    breaks = lambda hours: rules.break_credit_h * F.floor(hours / rules.break_credit_every_h)
    credit = F.when(p < registered_h, breaks(F.greatest(p - breaks(registered_h), F.lit(0.0)))).otherwise(breaks(registered_h))
    step1 = F.when(p > 0, round_to(round_to(p, 0.25) + credit, 0.5)).otherwise(0.0)
    cap = F.when(registered_h >= rules.long_registration_h, registered_h - 1).otherwise(registered_h)
    pay = F.when(F.coalesce(confirmed, F.lit(False)), F.greatest(F.least(step1, registered_h, cap), F.lit(0.0))).otherwise(0.0)
    payroll = F.least(pay, F.when(ot_type == "PO", rules.payroll_cap_po_h).otherwise(rules.payroll_cap_h))
    return pay, payroll, pay - payroll


def payable_overtime(days: DataFrame, register: DataFrame, roster_days: DataFrame, states: DataFrame, employees: DataFrame,
                     rules: OvertimeRules = DEFAULT_RULES) -> DataFrame:
    ranges = assign_ot_day(register, roster_days, rules).select("employee_id", "business_day", "start", "end")
    prod = productive_inside(ranges, states, employees)
    j = days.join(prod, on=["employee_id", "business_day"], how="left")
    pay, payroll, rem = payable(F.col("productive_h"), F.col("registered_h"), F.col("confirmed"), F.col("ot_type"), rules)
    return j.select(
        "employee_id", "business_day", F.coalesce(F.col("productive_h"), F.lit(0.0)).alias("productive_h"),
        pay.alias("payable_h"), payroll.alias("payroll_h"), rem.alias("remainder_h"),
    )


AGE_GROUPS = ((2, "00-02 Days"), (5, "03-05 Days"), (10, "06-10 Days"), (30, ">10 Days"))


def approval_aging(marks: DataFrame, overtime: DataFrame, as_of: str = "2026-04-12") -> DataFrame:
    """Age in days and groups of every unmarked payroll day and every pending overtime note up to ``as_of``."""
    unmarked = marks.where("mark = 'NM'").select("employee_id", "day", F.lit(True).alias("unmarked")).distinct()
    pending = overtime.where("pay_status = 'Pending'").select("employee_id", "day", F.col("paid_h").alias("pending_h"))
    age = F.date_diff(F.lit(as_of).cast("date"), F.col("day"))
    group = F.lit(">30 Days Unapproved")
    for days, name in reversed(AGE_GROUPS):
        group = F.when(age <= days, name).otherwise(group)
    both = unmarked.join(pending, ["employee_id", "day"], "full").where(age >= 0)
    return both.select(
        "employee_id", "day", age.alias("days_open"), F.when(F.col("unmarked"), group).alias("mark_group"),
        F.when(F.col("pending_h").isNotNull(), group).alias("overtime_group"), "pending_h",
    )


def reconcile_overtime(days: DataFrame, paid: DataFrame) -> DataFrame:
    reg = days.select("employee_id", F.col("business_day").alias("day"), "registered_h", F.lit(True).alias("__r"))
    pay = paid.select("employee_id", "day", "paid_h", "pay_status", F.lit(True).alias("__p"))
    j = reg.join(pay, on=["employee_id", "day"], how="full")
    side = F.when(F.col("__r") & F.col("__p"), "both").when(F.col("__r").isNotNull(), "register only").otherwise("payroll only")
    return j.select("employee_id", "day", "registered_h", "paid_h", "pay_status", side.alias("side"))


def holiday_shifts(holiday: DataFrame, roster_days: DataFrame) -> DataFrame:
    """The rostered shift of every holiday OT row."""
    shifts = roster_days.select("employee_id", "day", F.col("shift_start").alias("start"), F.col("shift_end").alias("end"))
    return holiday.select("employee_id", "day").join(shifts, ["employee_id", "day"]).withColumnRenamed("day", "business_day")


def overtime_day(days: DataFrame, holiday: DataFrame, payable_days: DataFrame, holiday_worked: DataFrame, paid: DataFrame) -> DataFrame:
    """Registered, holiday, worked, payable and paid OT per employee and business day.

    A holiday pays 8 hours from 7 productive ones within the shift, else the productive hours to the half hour.
    """
    hol = holiday.select("employee_id", F.col("day").alias("business_day"), "ot_type", "registered_h",
                         F.lit(None).cast("string").alias("ranges"), F.lit(True).alias("confirmed"))
    allrows = days.unionByName(hol)
    worked = payable_days.select("employee_id", "business_day", "productive_h").unionByName(holiday_worked)
    j = allrows.join(worked, on=["employee_id", "business_day"], how="left")
    pay, payroll, rem = payable(F.col("productive_h"), F.col("registered_h"), F.col("confirmed"), F.col("ot_type"))
    productive = F.coalesce("productive_h", F.lit(0.0))
    holiday_pay = F.when(productive >= 7, 8.0).otherwise(round_to(productive, 0.5))
    j = j.select(
        "employee_id", "business_day", "ot_type", "registered_h", "ranges", "confirmed",
        F.coalesce(F.col("productive_h"), F.lit(0.0)).alias("productive_h"),
        F.when(F.col("ot_type") == "Holiday", holiday_pay).otherwise(pay).alias("payable_h"),
        F.when(F.col("ot_type") == "Holiday", holiday_pay).otherwise(payroll).alias("payroll_h"),
    )
    j = j.withColumn("remainder_h", F.col("payable_h") - F.col("payroll_h"))
    p = paid.select("employee_id", F.col("day").alias("business_day"), "paid_h", "pay_status")
    out = j.join(p, on=["employee_id", "business_day"], how="full")
    return out.withColumn(
        "side", F.when(F.col("registered_h").isNotNull() & F.col("paid_h").isNotNull(), "both")
        .when(F.col("registered_h").isNotNull(), "register only").otherwise("payroll only")
    )
