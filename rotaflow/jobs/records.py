"""Finance and HR feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rotaflow.plans import records as R
from rotaflow.plans import sheets
from rotaflow.sources.loads import Loads
from rotaflow.sources.sinks import write_periods
from rotaflow.sources.tables import Tables


def adjustment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credits, refunds and rewards as one typed ledger."""
    return R.adjustment_ledger(Tables(spark, tables_dir).adjustments)


def workforce_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One client's current staff, exits and transfers from raw HR workbook sheets."""
    return R.workforce_extract(Tables(spark, tables_dir).hr_sheets)


def write_adjustments(spark: SparkSession, tables_dir: str, out_path: str, export: str) -> None:
    """Adds one export to the stored ledger (``Loads(spark, out_path).rows()``), undated rows too.

    Equal adjustments are different payments, so rows have no key: an export of a name that is stored replaces that export's rows only.
    """
    line = spark.createDataFrame([(export,)], "export string")
    Loads(spark, out_path).add(adjustment_ledger(spark, tables_dir), "end_date", line)


def write_staff_events(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes exits and transfers by the month they took effect."""
    events = workforce_extract(spark, tables_dir).where("record <> 'current'")
    write_periods(events, out_path, "event_date", period="month", partition_col="event_month", keys=["employee_id", "record", "event_date"])


def sheet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named, typed values of all workbook sheets, wherever their header stands."""
    return sheets.sheet_records(Tables(spark, tables_dir).hr_sheets)


def sheets_without_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook sheets in which no row names at least two known columns."""
    return sheets.find_headers(Tables(spark, tables_dir).hr_sheets).where("fields is null").select("file", "sheet")


def write_sheet_tables(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes one typed table per sheet name."""
    sheets.write_sheet_tables(Tables(spark, tables_dir).hr_sheets, out_path)
