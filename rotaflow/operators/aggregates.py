"""Aggregation operators: first/last non-null, ordered concatenation, mode, two-level aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_last(df: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str, last: bool = True) -> DataFrame:
    """First or last non-null value of each column per group, under ``order``."""
    pick = F.max_by if last else F.min_by
    return df.groupBy(*keys).agg(
        *[pick(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    )


def string_agg(df: DataFrame, keys: Sequence[str], col: str, order: str, sep: str = ", ", distinct: bool = False) -> DataFrame:
    """Values of ``col`` per group concatenated in ``order``."""
    pairs = F.collect_list(F.struct(F.col(order).alias("o"), F.col(col).alias("v")))
    vals = F.transform(F.array_sort(pairs), lambda p: p["v"])
    if distinct:
        vals = F.array_distinct(vals)
    return df.groupBy(*keys).agg(F.array_join(vals, sep).alias(col))


def group_mode(df: DataFrame, keys: Sequence[str], col: str, keep_ties: bool = False) -> DataFrame:
    """Most frequent value per group: the smallest among ties, or every tied value."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("n"))
    if keep_ties:
        w = Window.partitionBy(*keys)
        return counts.withColumn("__m", F.max("n").over(w)).filter(F.col("n") == F.col("__m")).drop("__m")
    return _mode_smallest(counts, keys, col)


def _mode_smallest(counts: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    best = counts.groupBy(*keys).agg(F.max("n").alias("n"))
    return counts.join(best, on=[*keys, "n"]).groupBy(*keys).agg(F.min(col).alias(col), F.first("n").alias("n"))


def two_level_agg(df: DataFrame, keys: Sequence[str], unit: str, value: str, inner: str = "max", outer: str = "avg") -> DataFrame:
    """Collapses rows to one value per unit (e.g. per-contact max), then aggregates the units."""
    fi = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg}[inner]
    fo = {"max": F.max, "min": F.min, "sum": F.sum, "avg": F.avg}[outer]
    per_unit = df.groupBy(*keys, unit).agg(fi(value).alias("__u"))
    return per_unit.groupBy(*keys).agg(fo("__u").alias(value))


def summarize_where(df: DataFrame, keys: Sequence[str], measures: dict[str, tuple[str, Column, Column]]) -> DataFrame:
    """Aggregates that each carry their own filter, in one pass: ``name -> (fn, value, condition)``."""
    fns = {"sum": F.sum, "min": F.min, "max": F.max, "avg": F.avg, "count": F.count}
    return df.groupBy(*keys).agg(*[fns[f](F.when(cond, v)).alias(name) for name, (f, v, cond) in measures.items()])


def latest_snapshots(df: DataFrame, ts: str, n: int = 16) -> DataFrame:
    """All rows of the ``n`` newest distinct snapshot times."""
    newest = df.select(ts).distinct().orderBy(F.col(ts).desc()).limit(n)
    return df.join(newest, on=ts, how="left_semi")
