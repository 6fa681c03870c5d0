"""Schedules: banded weekly exports to scheduled activities, days and slots.

A schedule export is a grid whose row order carries meaning: a band row
``Agent: <id> <Last>, <First>`` opens an agent, the first row of a day carries
its date and shift, later rows only the activity, header rows repeat, and the
footer ``Generation Date: ...`` stamps the version. Row-order work (filling the
agent and date down) runs per file in parallel blocks of rows; see
``rotaflow.operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.functions.text import extract_field
from rotaflow.functions.timeparse import (
    US_SHORT_12H,
    at_seconds,
    clock_seconds,
    parse_us_date,
    parse_with_layout,
)
from rotaflow.operators.intervals import merge_intervals, split_into_slots
from rotaflow.operators.relational import many_rows

ROWS_PER_BLOCK = 4096

OPEN = "Open Time"
EXTRA = "Extra Hours"
OFF = "Off"
PRODUCTIVE_ACTIVITIES = (OPEN, EXTRA)
TRAINING_ACTIVITIES = ("Training", "Coaching")
LEAVE_ACTIVITIES = ("Annual Leave", "Sick Leave")
NCNS = "NCNS"

DAY_COLUMNS = [
    "agent_id", "date", "shift_start", "shift_end", "open_h", "extra_h", "break_h",
    "lunch_h", "training_h", "leave_h", "ncns_h", "target_h",
]


def parse_report(raw: DataFrame) -> DataFrame:
    """Activity rows of the export with agent, date and the file's generation time filled in.

    Columns: ``file, row_no, agent_id, date, activity, start_s, end_s, generation_time``
    (``start_s``/``end_s`` are seconds since midnight). The export is read once:
    agent and date fill down within blocks of rows, and one summary row per block
    carries the last agent, last date and footer stamp across block boundaries.
    """
    agent = F.trim(F.col("agent"))
    activity = F.trim(F.col("activity"))
    # the fill-down window needs rows hashed by (file, block); doing that exchange
    # first lets the text parsing below run after it, spread over all partitions
    blocked = raw.withColumn("blk", F.floor(F.col("row_no") / ROWS_PER_BLOCK)).repartition("file", "blk")
    d = blocked.select(
        "file",
        "row_no",
        extract_field(agent, r"^Agent:\s*(\d+)").cast("long").alias("band_agent"),
        parse_us_date(F.col("date")).alias("band_date"),
        activity.alias("activity"),
        clock_seconds(F.col("activity_start")).alias("start_s"),
        clock_seconds(F.col("activity_end")).alias("end_s"),
        F.when(agent.startswith("Generation Date:"), parse_with_layout(
            F.trim(F.regexp_extract(agent, r"^Generation Date:\s*(.*)$", 1)), US_SHORT_12H
        )).alias("footer_time"),
        F.coalesce(agent.startswith("Generation Date:"), F.lit(False)).alias("is_footer"),
        F.coalesce((agent == "Agent") | (activity == "Activity"), F.lit(False)).alias("is_header"),
        "blk",
    )
    w_local = Window.partitionBy("file", "blk").orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = d.select(
        "*",
        F.last("band_agent", ignorenulls=True).over(w_local).alias("l_agent"),
        F.last("band_date", ignorenulls=True).over(w_local).alias("l_date"),
    )
    summary = local.groupBy("file", "blk").agg(
        F.max_by("l_agent", "row_no").alias("s_agent"),
        F.max_by("l_date", "row_no").alias("s_date"),
        F.max("footer_time").alias("s_footer"),
    )
    w_prev = Window.partitionBy("file").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy("file")
    carry = summary.select(
        "file", "blk",
        F.last("s_agent", ignorenulls=True).over(w_prev).alias("c_agent"),
        F.last("s_date", ignorenulls=True).over(w_prev).alias("c_date"),
        F.max("s_footer").over(w_all).alias("generation_time"),
    )
    rows = local.filter(F.col("activity").isNotNull() & ~F.col("is_header") & ~F.col("is_footer"))
    j = rows.join(carry, on=["file", "blk"], how="left").select(
        "file", "row_no",
        F.coalesce("l_agent", "c_agent").alias("agent_id"),
        F.coalesce("l_date", "c_date").alias("date"),
        "activity", "start_s", "end_s", "generation_time",
    )
    return j.filter(F.col("agent_id").isNotNull() & F.col("date").isNotNull())


def newest_version(parsed: DataFrame) -> DataFrame:
    """Keeps, per ``(agent_id, date)``, only the rows of the file with the newest generation time.

    A file without a footer never wins over a stamped one; equal stamps fall to the greater file name.
    The choice is a window over the agent-day, the same partitioning the day placement uses.
    """
    prio = F.struct(F.col("generation_time").isNotNull(), F.col("generation_time"), F.col("file"))
    w = Window.partitionBy("agent_id", "date")
    return parsed.withColumn("__win", F.max(prio).over(w).getField("file")).filter(F.col("file") == F.col("__win")).drop("__win")


def place_activities(rows: DataFrame) -> DataFrame:
    """Puts activity times on the right calendar day.

    A start earlier than the day's first activity start belongs to the next day;
    an end at or before its start gains a day. Adds ``start``, ``end`` (null for
    activities without times, such as Off) and ``seconds``.
    """
    w = Window.partitionBy("agent_id", "date")
    first_s = F.min_by(F.col("start_s"), F.when(F.col("start_s").isNotNull(), F.col("row_no"))).over(w)
    d = rows.withColumn("first_s", first_s)
    start_day = F.when(F.col("start_s") < F.col("first_s"), F.date_add(F.col("date"), 1)).otherwise(F.col("date"))
    start = at_seconds(start_day, F.col("start_s"))
    d = d.withColumn("start", F.when(F.col("start_s").isNotNull() & F.col("end_s").isNotNull(), start))
    end_same = at_seconds(F.col("start").cast("date"), F.col("end_s"))
    d = d.withColumn(
        "end",
        F.when(F.col("start").isNotNull(),
               F.when(end_same <= F.col("start"), F.timestamp_add("DAY", F.lit(1), end_same)).otherwise(end_same)),
    )
    return d.withColumn("seconds", F.timestamp_diff("SECOND", F.col("start"), F.col("end"))).drop("first_s")


def scheduled_activities(raw: DataFrame) -> DataFrame:
    """Parsed, newest-version, day-placed activity rows of the schedule exports."""
    return place_activities(newest_version(parse_report(raw)))


def _hours(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("seconds"))), F.lit(0)) / F.lit(3600.0)


def schedule_days(activities: DataFrame) -> DataFrame:
    """One scheduled day per ``(agent_id, date)`` with shift bounds and hours per activity."""
    a = F.col("activity")
    days = activities.groupBy("agent_id", "date").agg(
        F.min("start").alias("shift_start"),
        F.max("end").alias("shift_end"),
        _hours(a == OPEN).alias("open_h"),
        _hours(a == EXTRA).alias("extra_h"),
        _hours(a == "Break").alias("break_h"),
        _hours(a == "Lunch").alias("lunch_h"),
        _hours(a.isin(*TRAINING_ACTIVITIES)).alias("training_h"),
        _hours(a.isin(*LEAVE_ACTIVITIES)).alias("leave_h"),
        _hours(a == NCNS).alias("ncns_h"),
        F.min_by(a, F.col("row_no")).alias("first_activity"),
    )
    return days.withColumn("target_h", F.col("open_h") + F.col("extra_h"))


def schedule_slots(activities: DataFrame, width_minutes: int = 30) -> DataFrame:
    """Every timed activity except Off cut into wall-clock slot pieces."""
    timed = activities.filter(F.col("start").isNotNull() & (F.col("activity") != OFF))
    pieces = split_into_slots(timed, "start", "end", width_minutes)
    return pieces.select(
        "agent_id",
        "date",
        "slot_start",
        "activity",
        (F.col("piece_us") / F.lit(60_000_000.0)).alias("minutes"),
        F.col("activity").isin(*PRODUCTIVE_ACTIVITIES).alias("productive"),
    )


def is_night(shift_start, shift_end, from_hour: int = 15):
    """Night shift: starts at or after ``from_hour`` and ends on the next day."""
    return (F.hour(shift_start) >= from_hour) & (shift_end.cast("date") > shift_start.cast("date"))


def shift_tracking(days: DataFrame) -> DataFrame:
    """Day code per scheduled agent-day: HDL, NCNS, PR-OT, PO, PR, else the first activity."""
    n, o, x = F.col("ncns_h"), F.col("open_h"), F.col("extra_h")
    code = (
        F.when((n > 0) & ((n <= 5) | ((n > 3) & (o > 0))), "HDL")
        .when(n > 0, "NCNS")
        .when((o > 0) & (x > 0), "PR-OT")
        .when((x > 0) & (o == 0), "PO")
        .when(o > 0, "PR")
        .otherwise(F.col("first_activity"))
    )
    night = F.coalesce(code.isin("PR", "PR-OT") & is_night(F.col("shift_start"), F.col("shift_end")), F.lit(False))
    return days.select("agent_id", "date", code.alias("code"), night.alias("night"))


def roster_fractions(days: DataFrame) -> DataFrame:
    """Scheduled, presented, planned and unplanned day fractions (0, 0.5 or 1)."""
    work = F.col("open_h") + F.col("extra_h") + F.col("training_h")
    total = work + F.col("leave_h") + F.col("ncns_h")
    is_off = F.coalesce(F.col("first_activity") == OFF, F.lit(False)) & (total == 0)
    scheduled = F.when(is_off, 0.0).when(total < 6, 0.5).otherwise(1.0)
    d = days.withColumn("scheduled", scheduled).withColumn("__work", work)
    planned = (
        F.when((F.col("leave_h") > 0) & (F.col("__work") == 0), F.col("scheduled"))
        .when((F.col("leave_h") > 0) & (F.col("__work") > 0), 0.5)
        .otherwise(0.0)
    )
    unplanned = (
        F.when((F.col("ncns_h") > 0) & (F.col("__work") == 0), F.col("scheduled"))
        .when((F.col("ncns_h") > 0) & (F.col("__work") > 0), 0.5)
        .otherwise(0.0)
    )
    d = d.withColumn("planned", planned).withColumn("unplanned", unplanned)
    presented = F.greatest(F.col("scheduled") - F.col("planned") - F.col("unplanned"), F.lit(0.0))
    return d.select("agent_id", "date", "scheduled", presented.alias("presented"), "planned", "unplanned")


def scheduled_overtime(activities: DataFrame, merge_gap_minutes: int = 80) -> DataFrame:
    """Extra hours before and after the base shift, merged ``HHMM-HHMM`` ranges and OT type."""
    a = activities.filter(F.col("start").isNotNull())
    base = a.filter(F.col("activity") != EXTRA).groupBy("agent_id", "date").agg(
        F.min("start").alias("orig_start"), F.max("end").alias("orig_end"),
        F.max(F.when(F.col("activity") == OPEN, 1).otherwise(0)).alias("has_open"),
    )
    extra = a.filter(F.col("activity") == EXTRA)
    ex = extra.join(many_rows(base), on=["agent_id", "date"], how="left")
    sums = ex.groupBy("agent_id", "date").agg(
        (F.coalesce(F.sum(F.when(F.col("end") <= F.col("orig_start"), F.col("seconds"))), F.lit(0)) / 3600.0).alias("pre_ot_h"),
        (F.coalesce(F.sum(F.when(F.col("start") >= F.col("orig_end"), F.col("seconds"))), F.lit(0)) / 3600.0).alias("post_ot_h"),
        F.max(F.coalesce(F.col("has_open"), F.lit(0))).alias("has_open"),
    )
    merged = merge_intervals(extra, ["agent_id", "date"], "start", "end", merge_gap_minutes * 60)
    ranges = merged.groupBy("agent_id", "date").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("start", "end"))),
                lambda r: F.concat(F.date_format(r["start"], "HHmm"), F.lit("-"), F.date_format(r["end"], "HHmm")),
            ),
            ", ",
        ).alias("ranges")
    )
    out = sums.join(many_rows(ranges), on=["agent_id", "date"], how="left")
    return out.select(
        "agent_id", "date", "pre_ot_h", "post_ot_h", "ranges",
        F.when(F.col("has_open") == 1, "Regular").otherwise("PO").alias("ot_type"),
    )


def shift_envelopes(activities: DataFrame) -> DataFrame:
    """Per scheduled day the spans of all activities, of the original shift and of the shift with extra hours."""
    a = F.col("activity")
    original = (a == OPEN) | a.contains("Training")
    spans = {"first": a != "Off", "original": original, "worked": original | (a == EXTRA)}
    days = activities.groupBy("agent_id", "date").agg(*(
        f(F.when(own, F.col(side))).alias(f"{name}_{side}") for name, own in spans.items() for side, f in (("start", F.min), ("end", F.max))
    ))
    clock = lambda c: F.date_format(c, "HHmm")
    shifts = {f"{n}_shift": F.concat(clock(f"{n}_start"), F.lit("-"), clock(f"{n}_end")) for n in spans}
    night = (F.hour("first_start") >= 15) & (F.col("first_end").cast("date") > F.col("first_start").cast("date"))
    return days.withColumns(shifts).select(
        "agent_id", "date", *(f"{n}_{part}" for n in spans for part in ("start", "end", "shift")), F.coalesce(night, F.lit(False)).alias("night"),
    )


def version_audit(parsed: DataFrame, raw: DataFrame) -> DataFrame:
    """Per export file: its generation time, agent-days covered and agent-days it wins."""
    cover = parsed.select("file", "agent_id", "date", "generation_time").distinct()
    winners = cover.groupBy("agent_id", "date").agg(F.max("generation_time").alias("newest"), F.count("*").alias("files"))
    wins = F.coalesce(F.col("generation_time") == F.col("newest"), F.col("files") == 1)
    j = cover.join(many_rows(winners), on=["agent_id", "date"], how="left")
    per_file = j.groupBy("file").agg(
        F.count(F.lit(1)).alias("agent_days"),
        F.count_if(wins).alias("winning_agent_days"),
    )
    gens = raw.select("file", parse_with_layout(
        F.trim(F.regexp_extract(F.trim(F.col("agent")), r"^Generation Date:\s*(.*)$", 1)), US_SHORT_12H
    ).alias("t")).groupBy("file").agg(F.max("t").alias("generation_time"))
    return gens.join(per_file, on="file", how="left").select(
        "file", "generation_time",
        F.coalesce(F.col("agent_days"), F.lit(0)).alias("agent_days"),
        F.coalesce(F.col("winning_agent_days"), F.lit(0)).alias("winning_agent_days"),
    )


def file_gaps(raw: DataFrame) -> DataFrame:
    """Weeks between the first and last exported week that no export file names."""
    weeks = raw.select(
        F.try_to_date(F.regexp_extract(F.col("file"), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd").alias("week")
    ).filter(F.col("week").isNotNull()).distinct()
    bounds = weeks.agg(F.min("week").alias("lo"), F.max("week").alias("hi"))
    expected = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("missing_week"))
    return expected.join(weeks, expected["missing_week"] == weeks["week"], "left_anti")
