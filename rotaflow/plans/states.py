"""Agent state log: typing, quarantine and state classes.

The state log is the largest input. It arrives as text with three timestamp
layouts, thousands separators in durations, exact repeats and re-exports that
differ only in ``exported_at``. ``clean_states`` turns it into typed, distinct
state intervals; rows that cannot be typed go to ``quarantine_states`` with a
reason instead of being silently dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.numbers import parse_int_text
from rotaflow.functions.text import email_key
from rotaflow.functions.timeparse import parse_timestamp, seconds_between
from rotaflow.sources.loads import Loads
from rotaflow.sources.scratch import stored

MAX_STATE_SECONDS = 36_000  # a state of 10 h or more is an export fault
PARTITIONS_PER_SPLIT = 6  # a split of the log's files takes about ten times its size in memory

# State classes used by the daily and slot reports.
NEVER_PRODUCTIVE = ("Offline", "End of Shift")
HANDLING = ("Handling", "After Contact Work")
AWAY = ("Away", "Not Responding")
TRAINING = ("Training", "Coaching", "Meeting")

STATE_COLUMNS = ["email", "queue", "state", "active_contacts", "productive", "start", "end", "seconds", "site"]


def typed_states(raw: DataFrame) -> DataFrame:
    """Raw log rows with parsed times, normalised keys and a quarantine ``reason`` (null when clean).

    The parsing projection sits under an ``observe`` node (row counts of the
    typing step): filters are not pushed through it, so each timestamp text is
    parsed exactly once instead of once per reference in the quarantine rules.
    """
    d = raw.select(
        email_key(F.col("email")).alias("email"),
        F.trim(F.col("queue")).alias("queue"),
        F.trim(F.col("state")).alias("state"),
        F.col("active_contacts").cast("int").alias("active_contacts"),
        F.col("productive").cast("boolean").alias("productive"),
        parse_timestamp(F.col("start_text")).alias("start"),
        parse_timestamp(F.col("end_text")).alias("end"),
        parse_int_text(F.col("seconds")).alias("reported_seconds"),
        F.col("site").alias("site"),
        F.col("start_text").alias("start_text"),
        F.col("end_text").alias("end_text"),
        F.col("exported_at").alias("exported_at"),
    ).observe(f"state_log_typing_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))
    length_us = F.timestamp_diff("MICROSECOND", F.col("start"), F.col("end"))
    reason = (
        F.when(F.col("start").isNull(), F.lit("unparseable start"))
        .when(F.col("end_text").isNull() | (F.trim(F.col("end_text")) == ""), F.lit("open interval"))
        .when(F.col("end").isNull(), F.lit("unparseable end"))
        .when(length_us < 0, F.lit("end before start"))
        .when(length_us >= MAX_STATE_SECONDS * 1_000_000, F.lit("10 h or longer"))
    )
    return d.withColumn("reason", reason).withColumn("seconds", seconds_between(F.col("start"), F.col("end")).cast("long"))


def clean_states(raw: DataFrame) -> DataFrame:
    """Distinct clean state intervals (re-exports and repeats count once).

    Repeats are few, so looking for them in each part of the files would only hold nearly all its rows in memory. Rows
    first go to partitions by their values, as many as the size of the log asks for, and each partition is made distinct.
    """
    clean = typed_states(raw).filter(F.col("reason").isNull()).select(*STATE_COLUMNS)
    return clean.repartition(PARTITIONS_PER_SPLIT * max(1, raw.rdd.getNumPartitions()), *STATE_COLUMNS).distinct()


def quarantine_states(raw: DataFrame) -> DataFrame:
    """Rows that cannot be typed, with the raw text kept for inspection."""
    return typed_states(raw).filter(F.col("reason").isNotNull()).select(
        "email", "queue", "state", "start_text", "end_text", "site", "exported_at", "reason"
    )


def counts_productive(state: Column | None = None, productive: Column | None = None) -> Column:
    """Productive time: flagged productive (null counts as not) and never Offline or End of Shift."""
    state = F.col("state") if state is None else state
    productive = F.col("productive") if productive is None else productive
    return F.coalesce(productive, F.lit(False)) & ~state.isin(*NEVER_PRODUCTIVE)


EXPORT_COUNTS = ["row_count", "quarantined", "new_intervals", "known_intervals"]


def load_exports(raw: DataFrame, loads: Loads) -> DataFrame:
    """Adds the state log's exports that ``loads`` doesn't have yet, and returns the counts of all loaded ones by date.

    An export is what was exported on one date. All new exports are loaded at once: an interval belongs to the first
    of them that holds it, unless it is stored already. Only stored months that the new exports reach into are read.
    """
    typed = typed_states(raw).withColumn("export", F.col("exported_at").cast("date"))
    done = loads.record()
    if done is not None:
        typed = typed.join(done.select("export"), "export", "left_anti")
    rows = stored(typed.select("export", "reason", *STATE_COLUMNS))
    if not rows.isEmpty():
        clean = rows.where("reason is null").select("export", *STATE_COLUMNS).distinct()
        seen = clean.withColumn("held", F.lit(False))
        if (old := loads.rows()) is not None:
            months = clean.select(F.trunc("start", "month").alias("month")).distinct()
            old = old.join(months, "month", "left_semi").select(*STATE_COLUMNS, F.lit(None).cast("date").alias("export"), F.lit(True).alias("held"))
            seen = seen.unionByName(old)
        new = seen.groupBy(*STATE_COLUMNS).agg(F.min("export").alias("export"), F.bool_or("held").alias("held")).where("not held").drop("held")
        new = stored(new)
        counts = rows.groupBy("export").agg(F.count("*").alias("row_count"), F.count("reason").alias("quarantined"))
        for part, name in ((clean, "intervals"), (new, "new_intervals")):
            counts = counts.join(part.groupBy("export").agg(F.count("*").alias(name)), "export", "left")
        counts = counts.na.fill(0).withColumn("known_intervals", F.col("intervals") - F.col("new_intervals"))
        loads.add(new.drop("export"), "start", counts.select("export", *EXPORT_COUNTS))
    return loads.record().select(F.col("export").alias("export_date"), *EXPORT_COUNTS)
