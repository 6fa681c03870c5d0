"""Reading the workforce tables.

Each table is a Parquet dataset (a file or a folder of files) under a base
path. Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "employees",
    "staffing_changes",
    "schedule_report",
    "agent_states",
    "roster_weeks",
    "roster_requests",
    "ot_register",
    "payroll_sheet",
    "contacts",
    "survey_responses",
    "interval_plan",
    "kpi_settings",
    "agent_polls",
    "open_contacts",
    "adjustments",
    "hr_sheets",
)


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``: ``name.parquet`` when present, else ``name``."""
    p = os.path.join(base, f"{name}.parquet")
    if os.path.exists(p) or "://" in base:
        return p
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).agent_states`` reads that table."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)


def read_state_log(spark: SparkSession, path: str) -> DataFrame:
    """The agent state log read with its fixed text schema (no inference; every export binds by name)."""
    from rotaflow.streaming.live import STATE_LOG_SCHEMA

    return spark.read.schema(STATE_LOG_SCHEMA).parquet(path)
