"""Attendance: daily codes and day fractions per employee.

Attendance joins four day-grain tables on ``(employee, day)``: the headcount
snapshot, the roster with leave overlaid, the daily activity report and the
payroll marks. Each is already one row per key, so the joins never fan out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.operators.relational import many_rows
from rotaflow.plans.people import current_records
from rotaflow.plans.rosters import LEAVE_CODES_ALL, is_shift

HALF_DAY_CODES = ("HAL", "HSL")
DEFAULT_HOLIDAYS = (date(2026, 3, 20), date(2026, 4, 3))


def _joined(hc_days: DataFrame, overlay: DataFrame, roster_days: DataFrame, act_days: DataFrame, employees: DataFrame) -> DataFrame:
    active = hc_days.filter(F.col("status") == "Active").select("employee_id", "day")
    ids = current_records(employees).select("employee_id", "agent_id", F.lower(F.trim("email")).alias("email"))
    d = active.join(ids, on="employee_id", how="left")
    ov = overlay.select("agent_id", "day", "final_code").dropDuplicates(["agent_id", "day"])
    paid = roster_days.filter(F.col("agent_id").isNotNull()).groupBy("agent_id", "day").agg(F.max("paid_h").alias("paid_h"))
    act = act_days.select("email", F.col("business_date").alias("day"), "first_start", "productive_h")
    return d.join(many_rows(ov), on=["agent_id", "day"], how="left").join(many_rows(paid), on=["agent_id", "day"], how="left").join(many_rows(act), on=["email", "day"], how="left")


def _code(holidays=()) -> F.Column:
    fc = F.col("final_code")
    worked = F.coalesce(F.col("productive_h"), F.lit(0.0)) > 0
    no_activity = F.col("first_start").isNull()
    expr = F.when(fc.isin(*LEAVE_CODES_ALL), fc).when(fc == "OFF", "WO")
    if holidays:
        expr = expr.when(~worked & F.col("day").isin(*[F.lit(h) for h in holidays]), "HO")
    return expr.when(worked, "PR").when(is_shift(fc) & no_activity, "NCNS")


def attendance_code(hc_days: DataFrame, overlay: DataFrame, roster_days: DataFrame, act_days: DataFrame, employees: DataFrame) -> DataFrame:
    """Leave code, WO, PR or NCNS per active employee-day; null without a roster."""
    j = _joined(hc_days, overlay, roster_days, act_days, employees)
    return j.select("employee_id", "day", _code().alias("code"))


def attendance_day(hc_days: DataFrame, overlay: DataFrame, roster_days: DataFrame, act_days: DataFrame, employees: DataFrame,
                   marks: DataFrame, holidays=DEFAULT_HOLIDAYS, full_day_h: float = 6.0, final_head_h: float = 3.0) -> DataFrame:
    """Attendance code, scheduled/present/planned/unplanned fractions and a checked final head.

    A rostered shift of 6 hours or more is a full day, a shorter one or a half-day code half a day.
    Present is 1 from 7 productive hours and 0.5 from 3; the final head needs 3 productive hours
    and agrees with a payroll mark of PR when one exists.
    """
    j = _joined(hc_days, overlay, roster_days, act_days, employees)
    code = _code(holidays)
    j = j.withColumn("code", code)
    fc = F.col("final_code")
    prod = F.coalesce(F.col("productive_h"), F.lit(0.0))
    scheduled = (
        F.when(fc.isin(*HALF_DAY_CODES), 0.5)
        .when(fc.isin(*LEAVE_CODES_ALL), 1.0)
        .when(is_shift(fc), F.when(F.col("paid_h") >= full_day_h, 1.0).otherwise(0.5))
        .otherwise(0.0)
    )
    planned = F.when(fc.isin(*LEAVE_CODES_ALL), scheduled).otherwise(0.0)
    present = F.least(scheduled - planned, F.when(prod >= 7, 1.0).when(prod >= 3, 0.5).otherwise(0.0))
    j = j.withColumn("scheduled", scheduled).withColumn("planned", planned).withColumn("present", F.greatest(present, F.lit(0.0)))
    j = j.withColumn("unplanned", F.greatest(F.col("scheduled") - F.col("present") - F.col("planned"), F.lit(0.0)))
    m = marks.select("employee_id", "day", F.col("mark").alias("payroll_mark"))
    j = j.join(many_rows(m), on=["employee_id", "day"], how="left")
    head = F.when(prod >= final_head_h, F.col("scheduled")).otherwise(0.0)
    agrees = F.when(F.col("payroll_mark").isNull() | (F.col("payroll_mark") == ""), F.lit(None)).otherwise(
        (F.col("payroll_mark") == "PR") == (head > 0)
    )
    return j.select(
        "employee_id", "day", "code", "scheduled", "present", "planned", "unplanned",
        (F.col("present") + F.col("planned") + F.col("unplanned")).alias("day_total"),
        prod.alias("productive_h"), "payroll_mark", head.alias("final_head"), agrees.alias("payroll_agrees"),
    )


#: Codes of a day that is half worked and half leave.
HALF_LEAVE = ("HAL", "HAB", "HSL", "HLWP")


def attendance_checks(codes: DataFrame, shifts: DataFrame, exceptions: DataFrame, act_days: DataFrame, marks: DataFrame, employees: DataFrame,
                      full_day_h: float = 6.0, least_h: float = 3.0) -> DataFrame:
    """Each attendance code against the worked head and the payroll mark, and the head that counts."""
    ids = current_records(employees).select("employee_id", "agent_id", F.lower(F.trim("email")).alias("email"))
    span = F.timestamp_diff("SECOND", F.col("shift_start"), F.col("shift_end")) / 3600
    spans = shifts.groupBy("agent_id", "day").agg(F.min(span).alias("span_h"))
    heads = exceptions.groupBy("email", F.col("business_date").alias("day")).agg(F.max("worked_head").alias("worked_head"))
    hours = act_days.select("email", F.col("business_date").alias("day"), "productive_h")
    paid = marks.select("employee_id", "day", F.nullif("mark", F.lit("")).alias("mark"))
    j = codes.join(ids, "employee_id", "left").join(many_rows(spans), ["agent_id", "day"], "left").join(many_rows(heads), ["email", "day"], "left")
    j = j.join(many_rows(hours), ["email", "day"], "left").join(many_rows(paid), ["employee_id", "day"], "left")
    code, mark, worked, present = (F.col(c) for c in ("code", "mark", "worked_head", "present"))
    j = j.withColumn("present", F.when(code == "PR", F.when(F.col("span_h") < full_day_h, 0.5).otherwise(1.0)).when(code.isin(*HALF_LEAVE), 0.5).otherwise(0.0))
    mark_agrees = (mark == code) | (code == "PR") & mark.isin("PO", "PH") | code.isNull() & (mark == "HO") | mark.isNotNull() & ~code.isin("PR", "NCNS", *HALF_LEAVE)
    above = F.when(F.coalesce("productive_h", F.lit(0.0)) < least_h, 0.0).when(present == 0.5, present).otherwise(worked)
    return j.select(
        "employee_id", "day", "code", "present", "worked_head", "mark",
        F.coalesce(worked == present, present == 0).alias("head_agrees"), F.coalesce(mark_agrees, F.lit(False)).alias("mark_agrees"),
        F.when(worked == 0, 0.0).when(worked <= present, present).when(worked > present, above).alias("final_head"),
    )
