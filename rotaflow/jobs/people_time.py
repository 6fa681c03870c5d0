"""Overtime, payroll and attendance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotaflow.jobs.common import Workforce
from rotaflow.plans import attendance as T
from rotaflow.plans import overtime as O
from rotaflow.plans import rosters as R
from rotaflow.plans.headcount import headcount_days, rostered_span
from rotaflow.sources.scratch import stored
from rotaflow.sources.sinks import write_periods


def _roster(w: Workforce) -> DataFrame:
    return R.roster_days(w.t.roster_weeks)


def _register_days(w: Workforce) -> DataFrame:
    return O.overtime_register_days(w.t.ot_register, _roster(w))


def payroll_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payroll mark per employee-day and working days per month."""
    w = Workforce(spark, tables_dir)
    return O.payroll_marks(w.t.payroll_sheet, w.employees)


def payroll_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OT hours and approval status per employee-day from payroll notes."""
    return O.payroll_overtime(Workforce(spark, tables_dir).t.payroll_sheet)


def overtime_register_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered OT per employee and business day, Regular or PO, with its ranges."""
    return _register_days(Workforce(spark, tables_dir))


def holiday_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OT rows for rostered holiday shifts without a registration."""
    w = Workforce(spark, tables_dir)
    return O.holiday_overtime(_roster(w), w.t.ot_register)


def payable_overtime(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Productive, payable, payroll and remainder OT hours per employee-day."""
    w = Workforce(spark, tables_dir, typed_states)
    return O.payable_overtime(_register_days(w), w.t.ot_register, _roster(w), w.states, w.employees)


def approval_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unmarked payroll days and pending overtime notes by age."""
    w = Workforce(spark, tables_dir)
    return O.approval_aging(O.payroll_marks(w.t.payroll_sheet, w.employees), O.payroll_overtime(w.t.payroll_sheet))


def reconcile_overtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered OT against payroll OT notes."""
    w = Workforce(spark, tables_dir)
    return O.reconcile_overtime(_register_days(w), O.payroll_overtime(w.t.payroll_sheet))


def overtime_day_build(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Registered, holiday, worked, payable and paid OT per employee and business day."""
    w = Workforce(spark, tables_dir, typed_states)
    roster = _roster(w)
    days = _register_days(w)
    pay = O.payable_overtime(days, w.t.ot_register, roster, w.states, w.employees)
    holiday = O.holiday_overtime(roster, w.t.ot_register)
    worked = O.productive_inside(O.holiday_shifts(holiday, roster), w.states, w.employees)
    return O.overtime_day(days, holiday, pay, worked, O.payroll_overtime(w.t.payroll_sheet))


def _attendance_inputs(w: Workforce):
    roster = _roster(w)
    overlay = R.overlay_leave(roster, w.t.roster_requests)
    hc = headcount_days(w.employees, w.t.staffing_changes, rostered_span(w.t.roster_weeks))
    return hc, overlay, roster


def attendance_code(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Leave, weekly off, present or no-show per active employee-day."""
    w = Workforce(spark, tables_dir, typed_states)
    hc, overlay, roster = _attendance_inputs(w)
    return T.attendance_code(hc, overlay, roster, w.activity_days, w.employees)


def attendance_checks(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Attendance codes against worked heads and payroll marks, and the head that counts.

    Codes, heads and hours all come from the days of activity, which are built from the state log once and stored.
    """
    w = Workforce(spark, tables_dir, typed_states)
    w.activity_days = stored(w.activity_days)
    hc, overlay, roster = _attendance_inputs(w)
    codes = T.attendance_code(hc, overlay, roster, w.activity_days, w.employees)
    shifts = R.effective_shift(roster, w.t.roster_requests)
    marks = O.payroll_marks(w.t.payroll_sheet, w.employees)
    return T.attendance_checks(codes, shifts, w.exceptions, w.activity_days, marks, w.employees)


def attendance_day_build(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Attendance code, day fractions and a payroll-checked final head per employee-day."""
    w = Workforce(spark, tables_dir, typed_states)
    hc, overlay, roster = _attendance_inputs(w)
    marks = O.payroll_marks(w.t.payroll_sheet, w.employees)
    return T.attendance_day(hc, overlay, roster, w.activity_days, w.employees, marks)


def write_attendance(spark: SparkSession, tables_dir: str, out_path: str, typed_states: str | None = None) -> None:
    """Writes daily attendance partitioned by month, replacing only the months present."""
    write_periods(attendance_code(spark, tables_dir, typed_states), out_path, "day", period="month", keys=["employee_id", "day"])
