"""Sinks: period-partitioned Parquet with incremental rewrite, CSV reports, compaction.

``write_periods`` rewrites only the periods present in the input: Spark's
dynamic partition overwrite replaces exactly the partitions the job writes and
leaves all others untouched, so a late export for one week never erases the
rest of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.sources.scratch import stored


def period_column(d: Column, period: str) -> Column:
    d = d.cast("date")
    if period == "week":
        return F.trunc(d, "week")
    if period == "month":
        return F.trunc(d, "month")
    if period == "day":
        return d
    raise ValueError(f"unknown period {period!r}")


def write_periods(
    df: DataFrame,
    path: str,
    date_col: str,
    period: str = "week",
    fmt: str = "parquet",
    partition_col: str | None = None,
    keys: Sequence[str] = (),
) -> None:
    """Writes ``df`` partitioned by the ``period`` of ``date_col``, replacing only the periods it holds.

    With ``keys``, stored rows of these periods stay unless ``df`` has their key: a week's export also reaches into the
    next week, by night shifts for one, and must not take that week's other rows away. Rows with a null date land in the ``__HIVE_DEFAULT_PARTITION__`` partition.
    """
    pcol = partition_col or f"{period}_start"
    out = df.withColumn(pcol, period_column(F.col(date_col), period))
    if keys and (old := stored_table(df.sparkSession, path, fmt)) is not None:
        new = out.select(*(F.col(k).alias(f"new_{k}") for k in keys)).distinct()
        same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"new_{k}")) for k in keys))
        periods = out.select(F.col(pcol).alias("new_period")).distinct()
        held = old.join(periods, F.col(pcol).eqNullSafe(F.col("new_period")), "left_semi").join(new, same, "left_anti")
        out = stored(out.unionByName(held.select(out.columns)))  # Spark can't read what it replaces
    (
        out.hint("rebalance", pcol)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(pcol)
        .format(fmt)
        .save(path)
    )


def stored_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table in ``path``, or None where nothing was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.format(fmt).load(path) if exists else None


def write_csv_report(df: DataFrame, path: str, ts_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", ts_format)
        .option("timestampFormat", ts_format)
        .csv(path)
    )


def compact_parquet(df: DataFrame, path: str, codec: str = "zstd") -> None:
    """Rewrites a dataset as evenly sized, compressed files."""
    df.hint("rebalance").write.mode("overwrite").option("compression", codec).parquet(path)


def checkpoint_dir(spark) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()
