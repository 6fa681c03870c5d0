"""Jobs over schedules and the state log: ingest, slots, adherence, daily reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.jobs.common import Workforce
from rotaflow.plans import adherence, daily, schedules, states
from rotaflow.sources.tables import Tables
from rotaflow.plans.schedules import DAY_COLUMNS
from rotaflow.sources.loads import Loads
from rotaflow.sources.scratch import new_folder
from rotaflow.sources.sinks import write_periods


def state_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, de-duplicated state intervals from the raw state log."""
    return Workforce(spark, tables_dir).states.select(*states.STATE_COLUMNS)


def state_log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State log rows that cannot be typed, with the reason."""
    return states.quarantine_states(Tables(spark, tables_dir).agent_states)


def schedule_day_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled day per agent with shift bounds and hours per activity."""
    return Workforce(spark, tables_dir).schedule_days.select(*DAY_COLUMNS)


def schedule_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled activities cut into 30-minute slot pieces."""
    return Workforce(spark, tables_dir).schedule_slots


def activity_slots(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Clean state intervals cut into 30-minute slot pieces with the agent's LOB."""
    return Workforce(spark, tables_dir, typed_states).activity_slots.select(
        "email", "slot_start", "state", "productive", "lob", "seconds"
    )


def slot_adherence(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Scheduled against actual productive hours per scheduled agent-slot."""
    w = Workforce(spark, tables_dir, typed_states)
    return adherence.slot_adherence(w.schedule_slots, w.activity_slots, w.employees)


def confirmed_production(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Production gap and confirmed minutes per agent-slot."""
    w = Workforce(spark, tables_dir, typed_states)
    return adherence.confirmed_production(w.schedule_slots, w.activity_slots, w.employees)


def adherence_gaps(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Break, lunch and training minutes actual against scheduled per agent-slot."""
    w = Workforce(spark, tables_dir, typed_states)
    return adherence.adherence_gaps(w.schedule_slots, w.activity_slots, w.employees)


def shift_tracking_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day code per scheduled agent-day."""
    return schedules.shift_tracking(Workforce(spark, tables_dir).schedule_days)


def roster_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled, presented, planned and unplanned fractions per scheduled agent-day."""
    return schedules.roster_fractions(Workforce(spark, tables_dir).schedule_days)


def scheduled_overtime_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra hours around the base shift, merged into ranges."""
    return schedules.scheduled_overtime(Workforce(spark, tables_dir).activities)


def shift_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of every scheduled day: all activities, the original shift, and the shift with extra hours."""
    return schedules.shift_envelopes(Workforce(spark, tables_dir).activities)


def schedule_version_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which export version wins each agent-day, per file."""
    raw = Tables(spark, tables_dir).schedule_report
    return schedules.version_audit(schedules.parse_report(raw), raw)


def schedule_file_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks missing between the first and last schedule export."""
    return schedules.file_gaps(Tables(spark, tables_dir).schedule_report)


def business_date_assignment(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Each clean state interval with the business date of its shift."""
    return Workforce(spark, tables_dir, typed_states).dated_states.select("email", "state", "start", "end", "business_date")


def infer_night_shift(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Night marks per agent and calendar day inferred from the activity itself."""
    return daily.infer_night_shift(Workforce(spark, tables_dir, typed_states).states)


def activity_day_build(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Daily activity report per agent and business date."""
    return Workforce(spark, tables_dir, typed_states).activity_days.select(*daily.ACTIVITY_DAY_COLUMNS)


def daily_exceptions(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Excess breaks and lunch, lateness, early leave and worked head per scheduled day."""
    return Workforce(spark, tables_dir, typed_states).exceptions.select(*daily.EXCEPTION_COLUMNS)


def daily_conformance(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Late time over tolerance, conformance ratio and missed hours per scheduled day."""
    return daily.daily_conformance(Workforce(spark, tables_dir, typed_states).exceptions)


def shift_discrepancies(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Agent-days whose worked head disagrees with the schedule."""
    return daily.shift_discrepancies(Workforce(spark, tables_dir, typed_states).exceptions)


def tardiness(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """First login against first scheduled work per scheduled day."""
    w = Workforce(spark, tables_dir, typed_states)
    return daily.tardiness(w.activities, w.schedule_days, w.activity_days, w.employees)


def avoidance_episodes(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Away states followed at once by Available outside scheduled exemptions."""
    w = Workforce(spark, tables_dir, typed_states)
    return daily.avoidance_episodes(w.states, w.schedule_slots, w.employees)


def rest_compliance(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Numbered rest sessions with minutes over the allowance."""
    return daily.rest_compliance(Workforce(spark, tables_dir, typed_states).states)


def productivity_mix(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Hours per state class and distinct heads per day, site and LOB."""
    w = Workforce(spark, tables_dir, typed_states)
    return daily.productivity_mix(w.states, w.employees)


def approx_active_agents(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Approximate distinct agents per site and day."""
    return daily.approx_active_agents(Workforce(spark, tables_dir, typed_states).states)


def non_compliance_report(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Weekly compliance per agent: avoidance, adherence gaps, rest excess and lateness."""
    w = Workforce(spark, tables_dir, typed_states)
    return daily.non_compliance_report(
        daily.avoidance_episodes(w.states, w.schedule_slots, w.employees),
        adherence.adherence_gaps(w.schedule_slots, w.activity_slots, w.employees),
        daily.rest_compliance(w.states),
        daily.tardiness(w.activities, w.schedule_days, w.activity_days, w.employees),
        w.employees,
    )


def write_state_log(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes typed state intervals partitioned by start date, and the quarantined rows beside them.

    Only the dates present in the input are replaced.
    """
    import os

    w = Workforce(spark, tables_dir)
    write_periods(w.states, os.path.join(out_path, "intervals"), "start", period="day", partition_col="start_date", keys=states.STATE_COLUMNS)
    quarantine = states.quarantine_states(w.raw_states)
    write_periods(quarantine, os.path.join(out_path, "quarantine"), "exported_at", period="day", partition_col="export_date")


def write_schedule_days(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes scheduled days by week, replacing only the weeks present in the input."""
    write_periods(schedule_day_build(spark, tables_dir), out_path, "date", period="week", keys=["agent_id", "date"])


def write_slot_adherence(spark: SparkSession, tables_dir: str, out_path: str, typed_states: str | None = None) -> None:
    """Writes slot adherence by week, replacing only the weeks present in the input."""
    write_periods(slot_adherence(spark, tables_dir, typed_states), out_path, "slot_start", period="week", keys=["agent_id", "slot_start"])


def write_activity_days(spark: SparkSession, tables_dir: str, out_path: str, typed_states: str | None = None) -> None:
    """Writes the daily activity report by week, replacing only the weeks present in the input."""
    write_periods(activity_day_build(spark, tables_dir, typed_states), out_path, "business_date", period="week", keys=["email", "business_date"])


def load_state_log(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Adds new exports of the state log to the table in ``folder``; counts of all loaded exports.

    Exports that are loaded already are skipped, and a load that stops midway leaves the table as it was.
    """
    return states.load_exports(Workforce(spark, tables_dir).raw_states, Loads(spark, folder))


def state_log_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each export of the state log adds, loaded into a table of its own."""
    return load_state_log(spark, tables_dir, new_folder(spark))


def client_clock_adherence(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Adherence per LOB and half hour, on the local and on the client's clock."""
    return adherence.client_clock(slot_adherence(spark, tables_dir, typed_states), Tables(spark, tables_dir).employees)
