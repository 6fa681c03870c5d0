"""Projection, reshaping, join-shape and sink helpers on small made-up rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow.functions.numbers import ceil_to, clip, parse_number, safe_ratio
from rotaflow.functions.text import clean_id, extract_email, normalize_name, token_slice
from rotaflow.operators.relational import (
    bucketize, cast_schema, classify, conform_columns, flag_matching, map_values, pivot_long, reconcile,
    union_relaxed, union_tagged, unpivot_wide, with_totals,
)
from rotaflow.sources.sinks import compact_parquet, write_csv_report


def test_conform_and_cast(spark):
    df = spark.createDataFrame([("7", " x ", "2026-03-02")], "`Employee  ID` string, Name string, `start date` string")
    out = conform_columns(df, {"employee_id": ["employee id", "emp id"], "name": [], "missing": []}, {"employee_id": "bigint"})
    r = out.collect()[0]
    assert out.columns == ["employee_id", "name", "missing"] and (r.employee_id, r.name, r.missing) == (7, " x ", None)
    typed = cast_schema(df.withColumnRenamed("start date", "start"), T.StructType([T.StructField("start", T.DateType()), T.StructField("z", T.IntegerType())]))
    assert typed.collect()[0].start == dt.date(2026, 3, 2) and typed.collect()[0].z is None


def test_classify_bucketize_map(spark):
    df = spark.createDataFrame([(0.0, "al "), (2.5, "Vacation"), (12.0, "xyz"), (None, None)], "v double, t string")
    rows = df.select(
        classify([(F.col("v") > 10, "big"), (F.col("v") > 1, "mid")], "small").alias("c"),
        bucketize(F.col("v"), [1, 5, 10], ["<=1", "<=5", "<=10", ">10"]).alias("b"),
        map_values(F.col("t"), {"AL": "AL", "VACATION": "AL"}).alias("m"),
        map_values(F.col("t"), {"AL": "AL"}, keep_unmatched=True).alias("k"),
    ).collect()
    assert [(r.c, r.b, r.m, r.k) for r in rows] == [("small", "<=1", "AL", "AL"), ("mid", "<=5", "AL", "Vacation"),
                                                    ("big", ">10", None, "xyz"), ("small", None, None, None)]


def test_reshape_and_totals(spark):
    wide = spark.createDataFrame([(1, 2.0, 3.0)], "id int, d1 double, d2 double")
    long = unpivot_wide(wide, ["id"], ["d1", "d2"], "day", "h")
    assert sorted((r.day, r.h) for r in long.collect()) == [("d1", 2.0), ("d2", 3.0)]
    back = pivot_long(long, ["id"], "day", "h", ["d1", "d2", "d3"])
    assert back.columns == ["id", "d1", "d2", "d3"] and back.collect()[0].d3 is None
    t = with_totals(spark.createDataFrame([("a", 1), ("b", 2)], "g string, n int"), ["g"], ["n"])
    assert sorted((r.g, r.n) for r in t.collect()) == [("Total", 3), ("a", 1), ("b", 2)]


def test_join_shapes(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y")], "k int, a string")
    right = spark.createDataFrame([(2, "z"), (3, "w")], "k int, b string")
    rec = {r.k: r.side for r in reconcile(left, right, ["k"]).collect()}
    assert rec == {1: "left only", 2: "both", 3: "right only"}
    flagged = {r.k: r.listed for r in flag_matching(left, right.select("k"), ["k"], "listed").collect()}
    assert flagged == {1: 0, 2: 1}


def test_unions(spark):
    a = spark.createDataFrame([(1, "x")], "k int, v string")
    b = spark.createDataFrame([("2", 5.0)], "k string, w double")
    u = union_relaxed([a, b])
    assert dict(u.dtypes)["k"] == "string" and u.count() == 2
    tagged = union_tagged({"first": a, "second": a})
    assert sorted(r.source for r in tagged.collect()) == ["first", "second"]


def test_text_and_number_helpers(spark):
    df = spark.createDataFrame([("'12.0'", "Doe, JaneMary", "a b c d e", "x y.z@other.test; a@home.test", "-$1,234.50", "45%")],
                               "i string, n string, t string, e string, m string, p string")
    r = df.select(clean_id(F.col("i")).alias("i"), normalize_name(F.col("n")).alias("n"), token_slice(F.col("t")).alias("t"),
                  extract_email(F.col("e"), "home.test").alias("e"), parse_number(F.col("m")).alias("m"),
                  parse_number(F.col("p"), percent=True).alias("p"), safe_ratio(F.lit(1.0), F.lit(0.0)).alias("q"),
                  ceil_to(F.lit(1.2), 0.5).alias("c"), clip(F.lit(-2.0), lo=0.0).alias("z")).collect()[0]
    assert (r.i, r.n, r.t, r.e, r.m, r.p, r.q, r.c, r.z) == (12, "JANE MARY DOE", "d e", "a@home.test", -1234.5, 0.45, None, 1.5, 0.0)


def test_csv_report_and_compaction_round_trip(spark):
    base = tempfile.mkdtemp(prefix="rotaflow-out-")
    df = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 9, 5))], "k int, t timestamp_ntz")
    write_csv_report(df, os.path.join(base, "csv"))
    back = spark.read.option("header", True).csv(os.path.join(base, "csv")).collect()[0]
    assert (back.k, back.t) == ("1", "2026-03-02 09:05:00")
    compact_parquet(df, os.path.join(base, "pq"))
    assert spark.read.parquet(os.path.join(base, "pq")).collect()[0].t == dt.datetime(2026, 3, 2, 9, 5)


def test_csv_folder_scan_keeps_lineage(spark):
    from rotaflow.sources.files import scan_csv_folder

    base = tempfile.mkdtemp(prefix="rotaflow-csvdir-")
    os.makedirs(os.path.join(base, "week1"))
    # made-up export files with padded headers and blank cells
    with open(os.path.join(base, "week1", "a.csv"), "w") as f:
        f.write(" Agent ,Date\n 101 ,3/2/2026\n102,\n")
    with open(os.path.join(base, "notes.txt"), "w") as f:
        f.write("not a table\n")
    df = scan_csv_folder(spark, base)
    rows = sorted((r.Agent, r.Date, r.source_file) for r in df.collect())
    assert rows == [("101", "3/2/2026", "a.csv"), ("102", None, "a.csv")]
    assert "exported_at" in df.columns
