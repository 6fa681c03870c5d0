"""Interval operators: cutting into slots, merging ranges, slot-aligned joins.

Interval joins are expressed as equi-joins on a slot key: both sides are cut
into wall-clock slots first (each interval yields only a handful of rows, no
shuffle), aggregated per slot, then joined on ``(key, slot)``. There is never a
nested-loop or range join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import from_micros, micros_since_epoch


def split_into_slots(
    df: DataFrame,
    start: str,
    end: str,
    width_minutes: int = 30,
    slot_col: str = "slot_start",
) -> DataFrame:
    """One row per wall-clock slot an interval ``[start, end)`` touches.

    Adds ``slot_start``, ``piece_start``, ``piece_end``, ``piece_us`` (exact
    length in microseconds) and ``piece_seconds``: whole seconds assigned so
    that the pieces of an interval add up to its whole-second length.
    Zero-length pieces and intervals with ``end <= start`` give no rows.
    """
    w = width_minutes * 60 * 1_000_000
    s_us = micros_since_epoch(F.col(start))
    e_us = micros_since_epoch(F.col(end))
    first = s_us - F.pmod(s_us, F.lit(w))
    last_pt = e_us - F.lit(1)
    last = last_pt - F.pmod(last_pt, F.lit(w))
    slots = F.when(e_us > s_us, F.sequence(first, last, F.lit(w).cast("long")))
    exploded = df.withColumn("__s_us", s_us).withColumn("__slot_us", F.explode(slots))
    piece_s = F.greatest(F.col("__slot_us"), F.col("__s_us"))
    piece_e = F.least(F.col("__slot_us") + F.lit(w), micros_since_epoch(F.col(end)))
    out = (
        exploded.withColumn("__ps", piece_s)
        .withColumn("__pe", piece_e)
        .filter(F.col("__pe") > F.col("__ps"))
        .withColumn(slot_col, from_micros(F.col("__slot_us")))
        .withColumn("piece_start", from_micros(F.col("__ps")))
        .withColumn("piece_end", from_micros(F.col("__pe")))
        .withColumn("piece_us", F.col("__pe") - F.col("__ps"))
        .withColumn(
            "piece_seconds",
            (
                F.floor((F.col("__pe") - F.col("__s_us")) / F.lit(1_000_000))
                - F.floor((F.col("__ps") - F.col("__s_us")) / F.lit(1_000_000))
            ).cast("long"),
        )
    )
    return out.drop("__s_us", "__slot_us", "__ps", "__pe")


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    gap_seconds: int = 80 * 60,
) -> DataFrame:
    """Merges intervals per key whose gap to everything before is at most ``gap_seconds``.

    Returns ``keys, start, end`` of the merged ranges. Keys must bound the rows
    per window (e.g. an agent-day).
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(start), F.col(end))
    prev_max_end = F.max(F.col(end)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = df.select(*keys, start, end).withColumn(
        "__new",
        F.when(
            prev_max_end.isNull()
            | (F.timestamp_diff("SECOND", prev_max_end, F.col(start)) > gap_seconds),
            1,
        ).otherwise(0),
    )
    islands = marked.withColumn(
        "__island", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return islands.groupBy(*keys, "__island").agg(
        F.min(start).alias(start), F.max(end).alias(end)
    ).drop("__island")


def overlaps_window(start: Column, end: Column, window_start: Column, width_minutes: int = 30) -> Column:
    """True when ``[start, end)`` overlaps ``[window_start, window_start + width)``."""
    return (start < F.timestamp_add("MINUTE", F.lit(width_minutes), window_start)) & (end > window_start)
