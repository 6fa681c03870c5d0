"""Slot-level comparison of schedules with the state log.

Both sides are cut into 30-minute wall-clock slots and aggregated per
``(agent, slot)`` before they meet, so the interval join is a plain equi-join
on ``(email, slot_start)`` between two pre-aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import convert_zone, slot_label
from rotaflow.operators.intervals import split_into_slots
from rotaflow.operators.relational import many_rows
from rotaflow.plans.people import directory_by_agent, directory_by_email, lob_by
from rotaflow.plans.states import counts_productive

SLOT_HOURS = 0.5


def activity_slots(states: DataFrame, employees: DataFrame, width_minutes: int = 30) -> DataFrame:
    """Clean state intervals cut into slot pieces, labelled with the agent's LOB (else Unknown)."""
    pieces = split_into_slots(states, "start", "end", width_minutes)
    lob = directory_by_email(employees).select(F.col("email_key").alias("email"), "lob")
    return pieces.join(lob, on="email", how="left").select(
        "email",
        "slot_start",
        "state",
        "productive",
        F.coalesce(F.col("lob"), F.lit("Unknown")).alias("lob"),
        F.col("piece_seconds").alias("seconds"),
        "active_contacts",
        "site",
    )


def scheduled_by_email(sched_slots: DataFrame, employees: DataFrame) -> DataFrame:
    """Schedule slot pieces with the agent's e-mail key (agents linked through HR by agent id)."""
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    return sched_slots.join(agents, on="agent_id", how="left")


def productive_seconds_per_slot(act_slots: DataFrame) -> DataFrame:
    return act_slots.filter(counts_productive()).groupBy("email", "slot_start").agg(
        F.sum("seconds").alias("actual_s")
    )


def slot_adherence(sched_slots: DataFrame, act_slots: DataFrame, employees: DataFrame) -> DataFrame:
    """Per scheduled agent-slot: scheduled and actual productive hours and the adherent hours.

    Scheduled productive time is capped at half an hour; adherent = least(actual, scheduled).
    """
    sched = scheduled_by_email(sched_slots, employees).groupBy("agent_id", "slot_start").agg(
        F.first("email", ignorenulls=True).alias("email"),
        F.coalesce(F.sum(F.when(F.col("productive"), F.col("minutes"))), F.lit(0.0)).alias("sched_min"),
    )
    actual = productive_seconds_per_slot(act_slots)
    j = sched.join(many_rows(actual), on=["email", "slot_start"], how="left")
    scheduled_h = F.least(F.col("sched_min") / 60.0, F.lit(SLOT_HOURS))
    actual_h = F.coalesce(F.col("actual_s"), F.lit(0)) / 3600.0
    return j.select(
        "agent_id",
        "slot_start",
        scheduled_h.alias("scheduled_productive_h"),
        actual_h.alias("actual_productive_h"),
        F.least(actual_h, scheduled_h).alias("adherent_h"),
    )


def confirmed_production(sched_slots: DataFrame, act_slots: DataFrame, employees: DataFrame) -> DataFrame:
    """Per agent-slot where either side is positive: minutes scheduled, worked, the gap and the confirmed part."""
    sched = scheduled_by_email(sched_slots, employees).groupBy("agent_id", "email", "slot_start").agg(
        F.coalesce(F.sum(F.when(F.col("productive"), F.col("minutes"))), F.lit(0.0)).alias("scheduled_min")
    )
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    actual = productive_seconds_per_slot(act_slots).join(agents, on="email", how="inner")
    j = sched.join(actual, on=["agent_id", "email", "slot_start"], how="full")
    s = F.coalesce(F.col("scheduled_min"), F.lit(0.0))
    a = F.coalesce(F.col("actual_s"), F.lit(0)) / 60.0
    return j.select(
        "agent_id", "slot_start", s.alias("scheduled_min"), a.alias("actual_min"),
        (a - s).alias("gap_min"), F.least(s, a).alias("confirmed_min"),
    ).filter((F.col("scheduled_min") > 0) | (F.col("actual_min") > 0))


GAP_CLASSES_SCHEDULED = {"break": ("Break",), "lunch": ("Lunch",), "training": ("Training", "Coaching")}
GAP_CLASSES_ACTUAL = {"break": ("Break",), "lunch": ("Lunch",), "training": ("Training", "Coaching", "Meeting")}


def _class_of(col, classes) -> F.Column:
    expr = None
    for name, values in classes.items():
        expr = F.when(col.isin(*values), name) if expr is None else expr.when(col.isin(*values), name)
    return expr


def adherence_gaps(sched_slots: DataFrame, act_slots: DataFrame, employees: DataFrame, tolerance_min: float = 2.0) -> DataFrame:
    """Actual minus scheduled minutes per agent-slot for break, lunch and training."""
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    sched = (
        sched_slots.withColumn("class", _class_of(F.col("activity"), GAP_CLASSES_SCHEDULED))
        .filter(F.col("class").isNotNull())
        .groupBy("agent_id", "slot_start", "class").agg(F.sum("minutes").alias("scheduled_min"))
    )
    actual = (
        act_slots.withColumn("class", _class_of(F.col("state"), GAP_CLASSES_ACTUAL))
        .filter(F.col("class").isNotNull())
        .groupBy("email", "slot_start", "class").agg(F.sum("seconds").alias("actual_s"))
        .join(agents, on="email", how="inner")
        .select("agent_id", "slot_start", "class", (F.col("actual_s") / 60.0).alias("actual_min"))
    )
    j = sched.join(actual, on=["agent_id", "slot_start", "class"], how="full")
    s = F.coalesce(F.col("scheduled_min"), F.lit(0.0))
    a = F.coalesce(F.col("actual_min"), F.lit(0.0))
    gap = a - s
    return j.select(
        "agent_id", "slot_start", "class", s.alias("scheduled_min"), a.alias("actual_min"), gap.alias("gap_min"),
        F.when(gap > tolerance_min, "Over").when(gap < -tolerance_min, "Under").otherwise("Matched").alias("label"),
    ).filter((F.col("scheduled_min") > 0) | (F.col("actual_min") > 0))


def client_clock(slots: DataFrame, employees: DataFrame, local: str = "Asia/Ho_Chi_Minh", client: str = "America/Los_Angeles") -> DataFrame:
    """Adherence per LOB and half hour, with the time on the client's clock beside the local one.

    A client's day has 46 or 50 half hours when its clock changes; two rows share a client time when it goes back.
    """
    per = slots.join(lob_by(employees, "agent_id"), "agent_id", "left").groupBy(F.coalesce("lob", F.lit("Unknown")).alias("lob"), "slot_start").agg(
        F.count_distinct("agent_id").alias("agents"),
        *(F.sum(f"{kind}_h").alias(name) for kind, name in (("scheduled_productive", "scheduled_h"), ("actual_productive", "actual_h"), ("adherent", "adherent_h"))),
    )
    start = convert_zone(F.col("slot_start"), local, client)
    return per.withColumn("client_start", start).select(
        "lob", "slot_start", "client_start", F.to_date("client_start").alias("client_date"),
        slot_label(F.col("slot_start")).alias("local_label"), slot_label(F.col("client_start")).alias("client_label"),
        "agents", "scheduled_h", "actual_h", "adherent_h",
    )
