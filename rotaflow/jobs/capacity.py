"""Capacity and billing jobs per LOB, site and slot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotaflow.jobs.common import Workforce
from rotaflow.plans import capacity as K
from rotaflow.sources.sinks import write_periods


def _reqs(w: Workforce) -> DataFrame:
    return K.slot_requirements(w.t.interval_plan)


def _compliance(w: Workforce) -> DataFrame:
    return K.interval_compliance(_reqs(w), K.produced_by_site(w.activity_slots, w.employees))


def slot_requirements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required and forecast hours per LOB, site and slot from the newest plan publication."""
    return _reqs(Workforce(spark, tables_dir))


def interval_compliance(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Produced against required hours per LOB, site and slot."""
    return _compliance(Workforce(spark, tables_dir, typed_states))


def slot_heads(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Scheduled and actual heads per LOB, slot and activity class on a full grid."""
    w = Workforce(spark, tables_dir, typed_states)
    return K.slot_heads(w.schedule_slots, w.activity_slots, w.employees)


def coverage_forecast(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Coverage of the requirement by scheduled heads before and after shrinkage."""
    w = Workforce(spark, tables_dir, typed_states)
    return K.coverage_forecast(_reqs(w), K.slot_heads(w.schedule_slots, w.activity_slots, w.employees))


def billable_hours_daily(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Allocated, produced and billable hours per day, LOB and site."""
    w = Workforce(spark, tables_dir, typed_states)
    return K.billable_hours_daily(_reqs(w), _compliance(w))


def write_billable_hours(spark: SparkSession, tables_dir: str, out_path: str, typed_states: str | None = None) -> None:
    """Writes daily billing partitioned by month, replacing only the months present."""
    write_periods(billable_hours_daily(spark, tables_dir, typed_states), out_path, "date", period="month", keys=["date", "lob", "site"])
