"""Shared derived tables, built lazily from the raw tables under one base path.

Each job function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
the derived tables here are the common stages of those plans (clean state
intervals, scheduled activities, slot pieces). Nothing is collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rotaflow.plans import adherence, daily, headcount, schedules, states
from rotaflow.sources.tables import Tables, read_state_log, table_path


class Workforce:
    """The derived tables of one tables folder.

    ``typed_states`` may name the folder written by ``write_state_log``
    (``<out>/intervals``): reports then read the typed intervals instead of
    parsing the raw state log again, which is the intended production flow
    (ingest once, report many times).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, typed_states: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.typed_states = typed_states
        self.t = Tables(spark, tables_dir)

    @cached_property
    def employees(self) -> DataFrame:
        return self.t.employees

    @cached_property
    def raw_states(self) -> DataFrame:
        return read_state_log(self.spark, table_path(self.tables_dir, "agent_states"))

    @cached_property
    def states(self) -> DataFrame:
        if self.typed_states:
            return self.spark.read.parquet(self.typed_states).select(*states.STATE_COLUMNS)
        return states.clean_states(self.raw_states)

    @cached_property
    def activities(self) -> DataFrame:
        return schedules.scheduled_activities(self.t.schedule_report)

    @cached_property
    def schedule_days(self) -> DataFrame:
        return schedules.schedule_days(self.activities)

    @cached_property
    def schedule_slots(self) -> DataFrame:
        return schedules.schedule_slots(self.activities)

    @cached_property
    def activity_slots(self) -> DataFrame:
        return adherence.activity_slots(self.states, self.employees)

    @cached_property
    def dated_states(self) -> DataFrame:
        return daily.business_dates(self.states, self.schedule_days, self.employees)

    @cached_property
    def activity_days(self) -> DataFrame:
        return daily.activity_days(self.dated_states, self.schedule_days, self.employees)

    @cached_property
    def stages(self) -> DataFrame:
        return headcount.lifecycle_status(self.employees)

    @cached_property
    def exceptions(self) -> DataFrame:
        return daily.daily_exceptions(self.activity_days, self.schedule_days, self.employees, self.stages)
