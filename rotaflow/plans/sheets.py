"""Records from raw workbook sheets of any layout.

A sheet arrives as rows of cells with titles, a header somewhere and data below it. The header is found by its names, every
cell below it becomes a named value, and each field gets the narrowest type that fits all of its values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.sources.scratch import stored

#: Column names of HR workbooks, in any case.
HR_NAMES = ("Employee ID", "Full Name", "Email", "Job Title", "Supervisor ID", "Client", "Hire Date", "Termination Date", "Effective Date")
SHEET = ["file", "sheet"]


def _strip(cell: Column) -> Column:
    return F.regexp_replace(cell, r"^\s+|\s+$", "")


def find_headers(raw: DataFrame, names: Sequence[str] = HR_NAMES, least: int = 2) -> DataFrame:
    """The header of every sheet, wherever it stands: ``(file, sheet, header_no, fields)``, nulls where no row has ``least`` known names.

    The row with most known names wins, the first of several. A blank field is called ``col_<i>``, and a name that
    stands further left already gets ``_dup_<i>`` appended. There are as many fields as the sheet's widest row has cells.
    """
    known = F.array(*(F.lit(n.strip().lower()) for n in names))
    hits = F.size(F.filter("cells", lambda c: F.array_contains(known, F.lower(_strip(c)))))
    best = raw.select(*SHEET, F.size("cells").alias("width"), F.struct(hits.alias("hits"), (-F.col("row_no")).alias("up"), "cells").alias("row"))
    best = best.groupBy(*SHEET).agg(F.max("row").alias("row"), F.max("width").alias("width"))
    fields = F.transform(F.sequence(F.lit(0), F.greatest(F.col("width"), F.lit(1)) - 1), lambda i: F.coalesce(F.nullif(F.lower(_strip(F.get("row.cells", i))), F.lit("")), F.concat(F.lit("col_"), i.cast("string"))))
    named = best.withColumn("fields", fields)
    single = F.transform("fields", lambda f, i: F.when(F.array_position("fields", f) <= i, F.concat(f, F.lit("_dup_"), i.cast("string"))).otherwise(f))
    enough = F.col("row.hits") >= least
    return named.select(*SHEET, F.when(enough, -F.col("row.up")).alias("header_no"), F.when(enough, single).alias("fields"))


def value_type(value: Column) -> Column:
    """The rank of the first type that a value fits: 0 bigint, 1 double, 2 date, 3 string."""
    whole = F.regexp_extract(value, r"^([+-]?\d+)(\.0)?$", 1).try_cast("bigint").isNotNull()
    day = value.rlike(r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$") & F.substring(value, 1, 10).try_cast("date").isNotNull()
    return F.when(whole, 0).when(value.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), 1).when(day, 2).otherwise(3)


def sheet_records(raw: DataFrame, names: Sequence[str] = HR_NAMES) -> DataFrame:
    """``(file, sheet, row_no, field, value, type)`` of every filled cell below its sheet's header.

    ``type`` holds for all values of the field in all sheets: whole numbers are ``bigint``, with decimals among them
    ``double``, days ``date``, and all else, a mix of numbers and days too, ``string``.
    """
    headers = find_headers(raw, names).where("fields is not null")
    cells = raw.join(headers, SHEET).where("row_no > header_no").select(*SHEET, "row_no", "fields", F.posexplode("cells").alias("i", "cell"))
    values = cells.select(*SHEET, "row_no", F.get("fields", F.col("i")).alias("field"), _strip(F.col("cell")).alias("value")).where("value != ''")
    ranked = values.withColumn("rank", value_type(F.col("value")))
    seen = ranked.groupBy("field").agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
    kind = F.when((F.col("most") == 2) & (F.col("least") < 2), "string")
    for rank, name in enumerate(("bigint", "double", "date", "string")):
        kind = kind.when(F.col("most") == rank, name)
    return ranked.join(seen.select("field", kind.alias("type")), "field").select(*SHEET, "row_no", "field", "value", "type")


def write_sheet_tables(raw: DataFrame, path: str, names: Sequence[str] = HR_NAMES) -> dict[str, str]:
    """Writes one typed table per sheet name, with a column for each of its fields, and returns their folders by name.

    Only the names and types of the fields come to the driver. Sheets of one name in several files become one table.
    """
    records = stored(sheet_records(raw, names))
    fields: dict[str, list[tuple[str, str]]] = {}
    for r in records.select("sheet", "field", "type").distinct().orderBy("sheet", "field").collect():
        fields.setdefault(r.sheet, []).append((r.field, r.type))
    out = {}
    for sheet, columns in fields.items():
        typed = {"bigint": lambda v: F.regexp_replace(v, r"\.0$", "").cast("bigint"), "date": lambda v: F.substring(v, 1, 10).cast("date"), "double": lambda v: v.cast("double"), "string": lambda v: v}
        cells = [typed[kind](F.max(F.when(F.col("field") == field, F.col("value")))).alias(field) for field, kind in columns]
        out[sheet] = f"{path}/{'_'.join(sheet.lower().split())}"
        records.where(F.col("sheet") == sheet).groupBy("file", "row_no").agg(*cells).write.mode("overwrite").parquet(out[sheet])
    return out
