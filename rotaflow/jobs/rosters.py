"""Roster jobs: day codes, leave audit and overlay, base shifts, shift changes and swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotaflow.plans import rosters as R
from rotaflow.sources.sinks import write_periods
from rotaflow.sources.tables import Tables


def _days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.roster_days(Tables(spark, tables_dir).roster_weeks)


def roster_day_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shift code per employee and day from the newest roster publication."""
    return _days(spark, tables_dir).select("employee_id", "agent_id", "day", "code", "shift_start", "shift_end", "paid_h")


def audit_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rostered leave against approved leave requests."""
    return R.audit_leave(_days(spark, tables_dir), Tables(spark, tables_dir).roster_requests)


def restore_base_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agent-week's dominant shift written over its leave cells."""
    return R.restore_base_shift(_days(spark, tables_dir))


def overlay_leave(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved leave on the roster, OFF-day conflicts and weekly leave counts."""
    return R.overlay_leave(_days(spark, tables_dir), Tables(spark, tables_dir).roster_requests)


def infer_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed days between the two latest publications of a roster week."""
    return R.infer_swaps(Tables(spark, tables_dir).roster_weeks)


def effective_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shift in force per agent-day after approved shift changes."""
    return R.effective_shift(_days(spark, tables_dir), Tables(spark, tables_dir).roster_requests)


def swap_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of agents linked by same-day swaps."""
    return R.swap_chains(Tables(spark, tables_dir).roster_requests)


def apply_swaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster codes before and after approved swaps and shift changes, in submission order."""
    return R.apply_swaps(_days(spark, tables_dir), Tables(spark, tables_dir).roster_requests)


def master_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous roster per agent with inferred terminations and filled blanks."""
    t = Tables(spark, tables_dir)
    return R.master_roster(R.roster_days(t.roster_weeks), t.employees)


def roster_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every agent-day after each roster stage."""
    return R.roster_trace(_days(spark, tables_dir), Tables(spark, tables_dir).roster_requests)


def write_roster_days(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes roster days partitioned by week, replacing only the weeks present in the input."""
    write_periods(roster_day_build(spark, tables_dir), out_path, "day", period="week", keys=["employee_id", "day"])


def swap_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every agent's shift before and after each applied swap and shift change."""
    return R.swap_steps(_days(spark, tables_dir), Tables(spark, tables_dir).roster_requests)
