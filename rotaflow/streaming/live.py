"""Live staffing on Structured Streaming.

The state log is read as a file stream (new export files arrive in a folder).
Alerts keep bounded state under an event-time watermark of ``LATE_HORIZON`` (a
row more than that behind the newest start seen is late and dropped).
Distinct-agent counts need no state in memory, however many rows a batch holds,
and are made exact and restart-safe this way:

1. each interval becomes *presence rows* ``(window, site, lob, state, email)``,
   one per 30-minute window it overlaps;
2. each micro-batch keeps a presence once; a late one counts like any other;
3. ``foreachBatch`` appends each micro-batch's presence rows by day under its
   batch id (an idempotent overwrite, so a replayed batch after a restart
   replaces its own output instead of adding to it) and refreshes the live
   counts of the days the batch touched, reading no other day;
4. the counts are a plain ``count(DISTINCT email)`` over the presence table.

``run_available_now`` drives a query over everything currently in the source
and returns when it is processed, which is how the batch-equivalent results
are produced; production runs use ``start_*`` with a processing-time trigger.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow.functions.timeparse import slot_floor
from rotaflow.operators.intervals import split_into_slots
from rotaflow.plans.people import directory_by_email
from rotaflow.plans.states import typed_states

LATE_HORIZON = "8 hours"
WINDOW_MINUTES = 30
PRESENCE_KEY = ["window_start", "site", "lob", "state", "email", "active"]

STATE_LOG_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("queue", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("active_contacts", T.IntegerType()),
    T.StructField("productive", T.BooleanType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("seconds", T.StringType()),
    T.StructField("site", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])


# ------------------------------------------------------------------ plumbing

def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one streaming run under the cluster's shared checkpoint folder.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint dir). In local
    mode without one, a folder under the system temp directory is used.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
        import tempfile

        base = tempfile.mkdtemp(prefix="rotaflow-stream-")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a folder of Parquet exports; a single file is watched through its folder and name."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return r.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return r.parquet(path)


def read_state_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, STATE_LOG_SCHEMA, max_files_per_trigger)


def clean_intervals(raw: DataFrame) -> DataFrame:
    """Typed clean intervals with their start as event time."""
    return typed_states(raw).filter(F.col("reason").isNull()).withColumn("event_time", F.col("start").cast("timestamp"))


def clean_stream(raw: DataFrame) -> DataFrame:
    """Typed clean intervals under the watermark."""
    return clean_intervals(raw).withWatermark("event_time", LATE_HORIZON)


def run_available_now(stream: DataFrame, name: str, batch_fn: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    q = (
        stream.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
        .foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _append_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def _append_by_day(path: str) -> Callable[[DataFrame, int], None]:
    """Appends each presence of a batch once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        placed = batch.dropDuplicates(PRESENCE_KEY).withColumns({"day": F.col("window_start").cast("date"), "batch_id": F.lit(batch_id)})
        placed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(path)

    return write


# ------------------------------------------------------------------ presence

def presence_rows(clean: DataFrame, lob_dim: DataFrame) -> DataFrame:
    """One row per interval and 30-minute window it overlaps, with site, LOB and live state."""
    pieces = split_into_slots(clean, "start", "end", WINDOW_MINUTES, slot_col="window_start")
    live_state = F.when(F.coalesce(F.col("active_contacts"), F.lit(0)) > 0, F.lit("Available")).otherwise(F.col("state"))
    active = (
        F.coalesce(F.col("productive"), F.lit(False))
        & ~F.col("state").isin("Offline", "End of Shift", "Break", "Lunch")
    )
    p = pieces.join(lob_dim, on="email", how="left").select(
        "window_start", "event_time", "site", F.coalesce(F.col("lob"), F.lit("Unknown")).alias("lob"),
        live_state.alias("state"), "email", active.alias("active"),
    )
    return p


def lob_dimension(employees: DataFrame) -> DataFrame:
    return directory_by_email(employees).select(F.col("email_key").alias("email"), "lob")


def presence_stream(spark: SparkSession, source: str, employees: DataFrame) -> DataFrame:
    return presence_rows(clean_intervals(read_state_stream(spark, source)), lob_dimension(employees))


def run_presence(spark: SparkSession, source: str, employees: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Presence rows of everything in ``source``; a run with the same ``folder`` reads only what has arrived since the last one."""
    folder = folder or run_folder(spark, name)
    out, stream = os.path.join(folder, "presence"), presence_stream(spark, source, employees)
    run_available_now(stream, name, _append_by_day(out), os.path.join(folder, "checkpoint"))
    return spark.read.schema(stream.schema).parquet(out).select(*stream.columns)


def state_counts(presence: DataFrame) -> DataFrame:
    return presence.groupBy(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "site", "lob", "state").agg(
        F.count_distinct("email").alias("agents")
    )


def staffing_gap(presence: DataFrame, reqs: DataFrame) -> DataFrame:
    """Active and inactive heads per plan (lob, site, slot) with gap and coverage."""
    per = presence.groupBy(F.col("window_start").alias("slot_start"), "site", "lob").agg(
        F.count_distinct(F.when(F.col("active"), F.col("email"))).alias("active_heads"),
        F.count_distinct("email").alias("seen"),
    ).withColumn("inactive_heads", F.col("seen") - F.col("active_heads")).drop("seen")
    plan = reqs.filter(F.col("site") != "ALL").select("lob", "site", "slot_start", (F.col("required_h") * 2).alias("required_heads"))
    j = plan.join(per, on=["lob", "site", "slot_start"], how="left")
    a = F.coalesce(F.col("active_heads"), F.lit(0)).cast("long")
    r = F.col("required_heads")
    return j.select(
        "lob", "site", "slot_start", a.alias("active_heads"),
        F.coalesce(F.col("inactive_heads"), F.lit(0)).cast("long").alias("inactive_heads"),
        "required_heads", (a - r).alias("gap"), F.when(r != 0, a / r).alias("coverage"),
    )


# ------------------------------------------------------------------ alerts

ALERT_RULES = (
    ("long break", "Break", False, 900),
    ("long lunch", "Lunch", False, 3600),
    ("long available", "Available", False, 1800),
    ("offline with work", "Offline", True, 600),
)
ALWAYS_ALERT = ("Coaching", "Training")


def alert_rule() -> F.Column:
    """Name of the rule an interval breaks, or null."""
    busy = F.coalesce(F.col("active_contacts"), F.lit(0)) > 0
    expr = None
    for name, state, with_work, limit in ALERT_RULES:
        cond = (F.col("state") == state) & (busy if with_work else ~busy) & (F.col("seconds") > limit)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.when(F.col("state").isin(*ALWAYS_ALERT), "coaching or training")


ALERT_COLUMNS = ["email", "state", "start", "seconds", "rule"]


def alerts_stream(spark: SparkSession, source: str) -> DataFrame:
    c = clean_stream(read_state_stream(spark, source))
    a = c.withColumn("rule", alert_rule()).filter(F.col("rule").isNotNull())
    keys = ["email", "queue", "state", "active_contacts", "productive", "start", "end", "site"]
    return a.dropDuplicatesWithinWatermark(keys).select(*ALERT_COLUMNS)


def run_alerts(spark: SparkSession, source: str, folder: str | None = None) -> DataFrame:
    folder = folder or run_folder(spark, "state_alerts")
    out = os.path.join(folder, "alerts")
    run_available_now(alerts_stream(spark, source), "state_alerts", _append_batch(out), os.path.join(folder, "checkpoint"))
    return spark.read.parquet(out).drop("batch_id").select(*ALERT_COLUMNS)


def start_state_alerts(spark: SparkSession, source: str, out_path: str, checkpoint: str, every: str = "1 minute"):
    """Production form: appends alerts as new export files arrive."""
    return (
        alerts_stream(spark, source).writeStream.format("parquet").option("path", out_path)
        .option("checkpointLocation", checkpoint).outputMode("append").trigger(processingTime=every).start()
    )


def start_live_state_counts(spark: SparkSession, source: str, employees: DataFrame, presence_path: str,
                            live_path: str, checkpoint: str, every: str = "1 minute"):
    """Production form: keeps presence rows by day and rewrites the live counts of every day that a batch touched.

    A batch reads the presence rows of these days only, however long the stream has run.
    """
    append = _append_by_day(presence_path)

    def batch(df: DataFrame, batch_id: int) -> None:
        df.persist()
        append(df, batch_id)
        days = [r["day"] for r in df.select(F.col("window_start").cast("date").alias("day")).distinct().collect()]
        df.unpersist()
        if not days:
            return
        touched = df.sparkSession.read.option("basePath", presence_path).parquet(*(f"{presence_path}/day={day}" for day in days))
        (state_counts(touched).withColumn("day", F.col("window_start").cast("date")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(live_path))

    return (
        presence_stream(spark, source, employees).writeStream.foreachBatch(batch)
        .option("checkpointLocation", checkpoint).trigger(processingTime=every).start()
    )


# ------------------------------------------------------------------ long contacts

DEFAULT_CONTACT_LIMITS = {"Email Care": 1500, "Escalations": 1500}
DEFAULT_CONTACT_LIMIT_S = 900


def contact_stream(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    return file_stream(spark, source, schema)


def long_contacts(batch: DataFrame, lob_dim: DataFrame, limits: dict, default_limit: float, k: int) -> DataFrame:
    """Contacts open at least their LOB's limit, the ``k`` longest with the poll's total count."""
    items = []
    for lob, lim in limits.items():
        items += [F.lit(lob), F.lit(float(lim))]
    limit = F.coalesce(F.try_element_at(F.create_map(*items), F.col("lob")), F.lit(float(default_limit))) if items else F.lit(float(default_limit))
    d = batch.withColumn("email_key", F.lower(F.trim("email"))).join(
        lob_dim.withColumnRenamed("email", "email_key"), on="email_key", how="left"
    ).withColumn("lob", F.coalesce(F.col("lob"), F.lit("Unknown"))).withColumn("limit_s", limit)
    over = d.filter(F.col("handle_s") >= F.col("limit_s")).dropDuplicates(["conversation_id", "email", "joined"])
    total = over.agg(F.count(F.lit(1))).scalar()
    ranked = over.orderBy(F.col("handle_s").desc(), "conversation_id", "email").limit(k)
    return ranked.select("conversation_id", "email", "lob", "joined", "handle_s", "limit_s").withColumn("total_alerts", total)


def run_long_contact_alerts(spark: SparkSession, source: str, employees: DataFrame, limits: dict | None = None,
                            default_limit: float = DEFAULT_CONTACT_LIMIT_S, k: int = 25, folder: str | None = None) -> DataFrame:
    schema = spark.read.parquet(source).schema
    lob_dim = lob_dimension(employees)
    folder = folder or run_folder(spark, "long_contact_alerts")
    out = os.path.join(folder, "alerts")
    lims = DEFAULT_CONTACT_LIMITS if limits is None else limits

    def batch(df: DataFrame, batch_id: int) -> None:
        long_contacts(df, lob_dim, lims, default_limit, k).withColumn("poll_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out, f"batch_id={batch_id}")
        )

    run_available_now(contact_stream(spark, source, schema), "long_contact_alerts", batch, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(out).drop("batch_id")


def intraday_board(reqs: DataFrame, heads: DataFrame, presence: DataFrame, now=None, slots_each_side: int = 8) -> DataFrame:
    """Required, scheduled, leave and live heads per LOB for ``slots_each_side`` slots either side of ``now``.

    ``now`` defaults to the newest live window seen within the plan, so the board follows the
    live edge of the data.
    """
    live = presence.filter("active").groupBy("lob", F.col("window_start").cast("timestamp_ntz").alias("slot_start")).agg(
        F.count_distinct("email").alias("live_heads")
    )
    plan_end = reqs.agg(F.max("slot_start")).scalar()
    now_col = F.lit(now).cast("timestamp_ntz") if now is not None else F.least(
        presence.agg(F.max(F.col("window_start").cast("timestamp_ntz"))).scalar(), plan_end)
    now_slot = slot_floor(now_col)
    lo = F.timestamp_add("MINUTE", F.lit(-WINDOW_MINUTES * slots_each_side), now_slot)
    hi = F.timestamp_add("MINUTE", F.lit(WINDOW_MINUTES * slots_each_side), now_slot)
    req = reqs.groupBy("lob", "slot_start").agg((F.max("all_site_required_h") * 2).alias("required_heads"))
    sched = heads.groupBy("lob", "slot_start").agg(
        F.sum(F.when(F.col("class") == "open", F.col("scheduled_heads"))).alias("scheduled_heads"),
        F.sum(F.when(F.col("class") == "leave", F.col("scheduled_heads"))).alias("leave_heads"),
    )
    j = req.filter((F.col("slot_start") >= lo) & (F.col("slot_start") <= hi))
    j = j.join(sched, on=["lob", "slot_start"], how="left").join(live, on=["lob", "slot_start"], how="left")
    live_h = F.coalesce(F.col("live_heads"), F.lit(0)).cast("double")
    return j.select(
        "lob", "slot_start", "required_heads",
        F.coalesce(F.col("scheduled_heads"), F.lit(0.0)).alias("scheduled_heads"),
        F.coalesce(F.col("leave_heads"), F.lit(0.0)).alias("leave_heads"),
        live_h.alias("live_heads"), (live_h - F.col("required_heads")).alias("surplus"),
        F.timestamp_diff("MINUTE", now_slot, F.col("slot_start")).alias("minutes_from_now"),
    )
