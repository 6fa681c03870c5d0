"""Finance and HR feeds that arrive as text: the adjustment ledger and the staff table of HR workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import TimestampLayout, parse_timestamp

# Date layouts of the finance feeds, in the order they are tried.
_TIME = r" (\d{1,2}):(\d{1,2}):(\d{1,2})$"
LEDGER_LAYOUTS = (
    TimestampLayout("YYYY-MM-DD HH:MM:SS", r"^(\d{4})-(\d{1,2})-(\d{1,2})" + _TIME, "$1-$2-$3 $4:$5:$6"),
    TimestampLayout("MM/DD/YYYY HH:MM:SS", r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME, "$3-$1-$2 $4:$5:$6"),
    TimestampLayout("YYYY-MM-DD", r"^(\d{4})-(\d{1,2})-(\d{1,2})$", "$1-$2-$3"),
    TimestampLayout("MM/DD/YYYY", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$1-$2"),
    TimestampLayout("DD/MM/YYYY", r"^(\d{1,2})/(\d{1,2})/(\d{4})$", "$3-$2-$1"),
    TimestampLayout("MM/DD/YY", r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "20$3-$1-$2"),
    TimestampLayout("DD/MM/YY", r"^(\d{1,2})/(\d{1,2})/(\d{2})$", "20$3-$2-$1"),
)

SHEET_RECORDS = {"Employee Master": "current", "Termination": "exit", "Transfer": "transfer"}
HEADER_MARK = "employee id"


def money(text: Column) -> Column:
    """The number that is left of a text without currency signs and separators; 0 when there is none."""
    return F.coalesce(F.regexp_replace(text, r"[^0-9.\-]", "").try_cast("double"), F.lit(0.0))


def adjustment_ledger(adjustments: DataFrame) -> DataFrame:
    """Every credit, refund and reward with its date, amounts, period and the keys that other reports look it up by."""
    amounts = {c: money(F.col(c)) for c in ("payment", "reward", "booking")}
    d = adjustments.withColumns(amounts | {"end_date": parse_timestamp(F.col("end_date"), LEDGER_LAYOUTS).cast("date")})
    day = F.col("end_date")
    key = lambda *parts: F.concat(*[F.coalesce(p, F.lit("")) for p in (F.date_format(day, "dd/MM/yy"), *parts)])
    return d.select(
        "source", "end_date", "email", "site", *amounts, (F.abs("payment") + F.abs("reward")).alias("value"),
        F.date_format(day, "yy_MM").alias("month"), F.weekofyear(day).alias("week_no"), F.trunc(day, "week").alias("week_begin"),
        key(F.col("site")).alias("site_key"), key(F.col("email"), F.col("site")).alias("agent_key"),
    )


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def sheet_headers(sheets: DataFrame) -> DataFrame:
    """The header row of every workbook sheet that has one: ``file, sheet, header_no, names``."""
    marked = sheets.where(_plain(F.get("cells", F.lit(0))) == HEADER_MARK)
    first = marked.groupBy("file", "sheet").agg(F.min(F.struct("row_no", "cells")).alias("h"))
    return first.select("file", "sheet", F.col("h.row_no").alias("header_no"), F.transform("h.cells", _plain).alias("names"))


def sheets_without_header(sheets: DataFrame) -> DataFrame:
    """Workbook sheets that give no staff records because no row starts with the id column's name."""
    return sheets.select("file", "sheet").distinct().join(sheet_headers(sheets), ["file", "sheet"], "left_anti")


def workforce_extract(sheets: DataFrame, client: str = "journeyline") -> DataFrame:
    """Current staff, exits and transfers of one client from raw workbook rows, columns found by header name."""
    rows = sheets.where(F.col("sheet").isin(*SHEET_RECORDS)).join(sheet_headers(sheets), ["file", "sheet"]).where("row_no > header_no")
    cell = lambda name: F.get("cells", (F.array_position("names", name) - 1).cast("int"))
    number = lambda name: F.regexp_extract(F.trim(cell(name)), r"^([+-]?\d+)(\.0*)?$", 1).try_cast("bigint")
    date = lambda name: F.when(cell(name).rlike(r"^\d{4}-\d{2}-\d{2}"), F.substring(cell(name), 1, 10).try_cast("date"))
    record = F.lit(None).cast("string")
    for sheet, kind in SHEET_RECORDS.items():
        record = F.when(F.col("sheet") == sheet, kind).otherwise(record)
    event = F.when(record == "exit", date("termination date")).when(record == "transfer", date("effective date"))
    return rows.where(F.contains(F.lower(cell("client")), F.lit(client.lower()))).select(
        record.alias("record"), number("employee id").alias("employee_id"), cell("full name").alias("full_name"), cell("email").alias("email"),
        cell("job title").alias("job_title"), number("supervisor id").alias("supervisor_id"), date("hire date").alias("hire_date"),
        event.alias("event_date"), F.trunc(event, "month").alias("month_start"),
    )
