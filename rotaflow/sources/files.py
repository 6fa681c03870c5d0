"""File scans for raw exports: CSV folders, tolerant CSV, Parquet folders, lineage.

The raw exports land as text; these readers keep every value as a string so
that typing happens in one place (``rotaflow.operators.relational.cast_schema``)
and a bad value becomes null instead of failing a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_TOKENS = ("", "NULL", "NaN", "NA", "null", "nan")


def with_file_lineage(df: DataFrame) -> DataFrame:
    """Adds the source file's name, stem and modification time (the export time)."""
    meta = F.col("_metadata")
    return (
        df.withColumn("source_file", meta.getField("file_name"))
        .withColumn("source_stem", F.regexp_replace(meta.getField("file_name"), r"\.[^.]*$", ""))
        .withColumn("exported_at", meta.getField("file_modification_time").cast("timestamp_ntz"))
    )


def scan_csv_folder(
    spark: SparkSession,
    path: str,
    recursive: bool = True,
    glob: str = "*.csv",
    encoding: str = "UTF-8",
    lineage: bool = True,
) -> DataFrame:
    """Reads a folder of CSV exports as text columns stacked by header name.

    Files whose headers differ are read one header group at a time by the caller
    and stacked with ``union_relaxed``; within one call Spark binds by position.
    """
    df = (
        spark.read.option("header", True)
        .option("recursiveFileLookup", str(recursive).lower())
        .option("pathGlobFilter", glob)
        .option("encoding", encoding)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    df = df.select(*[F.nullif(F.trim(F.col(f"`{c}`")), F.lit("")).alias(" ".join(c.strip().split())) for c in df.columns] ,
                   *(["_metadata"] if lineage else []))
    return with_file_lineage(df).drop("_metadata") if lineage else df


def null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turns placeholder tokens into nulls in every string column."""
    cols = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            cols.append(F.when(F.trim(F.col(f"`{f.name}`")).isin(*tokens), F.lit(None)).otherwise(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def scan_csv_typed(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Reads chosen columns of a CSV folder with type overrides; failures become null."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()])


def scan_parquet_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stacks a folder of Parquet files, padding columns that some files lack."""
    return spark.read.option("mergeSchema", True).parquet(path)


def scan_csv_tolerant(spark: SparkSession, path: str, encodings: Sequence[str] = ("UTF-8", "ISO-8859-1")) -> DataFrame:
    """Reads CSV files as text, choosing per file the first encoding in which it is valid.

    Files are classified by a ``binaryFile`` scan (``is_valid_utf8``) and each group
    is read with its encoding; ragged rows are kept (missing cells null) and
    placeholder tokens become null.
    """
    files = spark.read.format("binaryFile").load(path).select("path", F.is_valid_utf8(F.col("content").cast("string")).alias("utf8"))
    groups = {True: [r.path for r in files.filter("utf8").select("path").collect()],
              False: [r.path for r in files.filter("not utf8").select("path").collect()]}
    frames = []
    for valid, enc in ((True, encodings[0]), (False, encodings[-1])):
        if groups[valid]:
            frames.append(
                spark.read.option("header", True).option("encoding", enc).option("mode", "PERMISSIVE").csv(groups[valid])
            )
    if not frames:
        return spark.createDataFrame([], "value string")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return null_tokens(out)


def promote_header(raw: DataFrame, keywords: Sequence[str], marker: str | None = None, scan_rows: int = 20) -> DataFrame:
    """Finds each sheet's header row and turns the rows below it into records.

    ``raw`` holds raw sheet rows ``(file, sheet, row_no, cells array<string>)``.
    Among a sheet's first ``scan_rows`` rows the header is the first row holding
    ``marker``, else the row with most keyword hits (at least 2; ties: earliest).
    Blank header cells are named ``col_<n>`` and repeated names get ``_2``, ``_3``...
    Returns ``file, sheet, row_no, record map<string,string>`` for rows after the header.
    """
    kw = [k.strip().lower() for k in keywords]
    first = raw.groupBy("file", "sheet").agg(F.min("row_no").alias("__first"))
    cand = raw.join(first, on=["file", "sheet"]).filter(F.col("row_no") < F.col("__first") + scan_rows)
    hits = F.size(F.filter(F.col("cells"), lambda c: F.lower(F.trim(c)).isin(*kw)))
    has_marker = F.exists(F.col("cells"), lambda c: F.trim(c) == marker) if marker else F.lit(False)
    scored = cand.select("file", "sheet", "row_no", "cells", hits.alias("hits"), has_marker.alias("mark"))
    eligible = scored.filter(F.col("mark") | (F.col("hits") >= 2))
    prio = F.struct(F.col("mark"), F.col("hits"), -F.col("row_no"))
    header = eligible.groupBy("file", "sheet").agg(F.max_by(F.struct("row_no", "cells"), prio).alias("h"))

    def name_at(c, i):
        base = F.when(F.trim(c).isNull() | (F.trim(c) == ""), F.concat(F.lit("col_"), (i + 1).cast("string"))).otherwise(F.trim(c))
        return base

    named = header.select(
        "file", "sheet", F.col("h.row_no").alias("__hrow"),
        F.transform(F.col("h.cells"), name_at).alias("__base"),
    )
    names = F.transform(
        F.col("__base"),
        lambda c, i: F.when(
            F.size(F.filter(F.slice(F.col("__base"), 1, i), lambda x: x == c)) > 0,
            F.concat(c, F.lit("_"), (F.size(F.filter(F.slice(F.col("__base"), 1, i), lambda x: x == c)) + 1).cast("string")),
        ).otherwise(c),
    )
    named = named.select("file", "sheet", "__hrow", names.alias("__names"))
    body = raw.join(named, on=["file", "sheet"]).filter(F.col("row_no") > F.col("__hrow"))
    n = F.least(F.size("__names"), F.size("cells"))
    return body.select(
        "file", "sheet", "row_no",
        F.map_from_arrays(F.slice("__names", 1, n), F.slice("cells", 1, n)).alias("record"),
    )
