"""Polled snapshots as streams: agents beside their schedule, and contacts open for too long."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import parse_duration, slot_floor
from rotaflow.operators.relational import many_rows
from rotaflow.plans.adherence import scheduled_by_email
from rotaflow.sources.scratch import stored
from rotaflow.streaming.live import file_stream, run_available_now, run_folder

#: Seconds after which an open contact is a case, by line, and for all other lines.
OPEN_LIMITS, OTHER_LIMIT = {"STAY": 900}, 1500


def time_in_seconds(text: Column) -> Column:
    """``HH:MM:SS``, ``M:SS`` or seconds; null for anything else."""
    t = F.trim(text)
    return F.when(t.rlike(r"^(\d+:\d{2}:\d{2}|\d+:\d{2}|\d+)$"), parse_duration(t).cast("long"))


# ------------------------------------------------------------------ agents

def keep_newest_polls(table: str) -> Callable[[DataFrame, int], None]:
    """Keeps in ``table`` the rows of the newest poll of every half hour; a newer poll replaces the half hour's rows.

    The order in which polls arrive doesn't matter, and a batch that is run again changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"email": F.lower(F.trim("email")), "slot_start": slot_floor(F.col("polled_at"))})
        rows = rows.withColumn("half_hour", F.date_format("slot_start", "yyyy-MM-dd'T'HHmm"))
        held = batch.sparkSession.read.schema(rows.schema).parquet(table).join(rows.select("half_hour").distinct(), "half_hour", "left_semi")
        both = rows.unionByName(held)
        newest = both.groupBy("half_hour").agg(F.max("polled_at").alias("polled_at"))
        kept = stored(both.join(newest, ["half_hour", "polled_at"], "left_semi").distinct())  # Spark can't read what it replaces
        kept.hint("rebalance", "half_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("half_hour").parquet(table)

    return write


def newest_polls(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Rows of the newest poll of every half hour; a run with the same ``folder`` goes on where the last one ended."""
    folder = folder or run_folder(spark, "agent_polls")
    table, schema = os.path.join(folder, "newest"), spark.read.parquet(source).schema
    spark.createDataFrame([], f"{schema.simpleString()[7:-1]}, slot_start timestamp_ntz, half_hour string").write.mode("append").partitionBy("half_hour").parquet(table)
    run_available_now(file_stream(spark, source, schema), "agent_polls", keep_newest_polls(table), os.path.join(folder, "checkpoint"))
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in schema]
    return spark.read.schema(", ".join([*columns, "slot_start timestamp_ntz", "half_hour string"])).parquet(table).drop("half_hour")


def schedule_check(polls: DataFrame, sched_slots: DataFrame, employees: DataFrame) -> DataFrame:
    """Each polled agent's state beside every activity scheduled for the half hour."""
    planned = scheduled_by_email(sched_slots, employees).groupBy("email", "slot_start", "activity").agg(F.sum("minutes").alias("minutes"))
    active = F.col("state").isin("Available", "Handling") | (F.coalesce("assigned", F.lit(0)) > 0)
    return polls.join(many_rows(planned), ["email", "slot_start"], "left").select(
        "slot_start", F.col("polled_at").cast("timestamp_ntz").alias("polled_at"), "email", "site", "state",
        time_in_seconds(F.col("state_for")).alias("state_s"), F.coalesce(active, F.lit(False)).alias("active"), "activity", "minutes",
    )


# ------------------------------------------------------------------ open contacts

def open_cases(polls: DataFrame) -> DataFrame:
    """Polled contacts that have been open for too long for their line."""
    queue = F.trim("queue")
    d = polls.withColumns({"line": F.upper(F.regexp_extract(queue, r"^[^_ ]*", 0)), "open_s": time_in_seconds(F.col("open_for"))})
    limit = F.lit(OTHER_LIMIT)
    for line, seconds in OPEN_LIMITS.items():
        limit = F.when(F.col("line") == line, seconds).otherwise(limit)
    cases = d.where((queue != "") & (F.col("open_s") >= limit))
    return cases.select(F.col("polled_at").cast("timestamp_ntz").alias("polled_at"), "line", "conversation_id", "email", "site", "open_s")


def longest_cases(cases: DataFrame, most: int = 25) -> DataFrame:
    """The ``most`` longest cases of every poll and line, with the number of all its cases."""
    once = cases.dropDuplicates(["polled_at", "conversation_id", "email"])
    order = Window.partitionBy("polled_at", "line").orderBy(F.desc("open_s"), "conversation_id", "email")
    counts = once.groupBy("polled_at", "line").agg(F.count("*").alias("cases"))
    longest = once.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
    return longest.join(counts, ["polled_at", "line"]).select("polled_at", "line", "position", "conversation_id", "email", "site", "open_s", "cases")


def long_open_contacts(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    """Appends each poll's cases as it arrives, and ranks them; a run with the same ``folder`` goes on where the last one ended."""
    folder = folder or run_folder(spark, "open_contacts")
    table, schema = os.path.join(folder, "cases"), spark.read.parquet(source).schema

    def append(batch: DataFrame, batch_id: int) -> None:
        open_cases(batch).write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))

    run_available_now(file_stream(spark, source, schema), "open_contacts", append, os.path.join(folder, "checkpoint"))
    return longest_cases(spark.read.parquet(table))
