"""Contacts and surveys: per-contact flags, NPS counts, survey scores and closure delays.

A *contact row* is one agent's part in a conversation. Exports repeat rows;
every job starts from the distinct rows. Keyed outputs keep one row per
``(conversation_id, email, joined)`` and settle the rare distinct rows sharing
a key deterministically (greatest values win).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import email_key
from rotaflow.functions.timeparse import exact_seconds, micros_since_epoch
from rotaflow.operators.relational import asof_join, dedupe_by
from rotaflow.plans.people import directory_by_email

CONTACT_KEY = ["conversation_id", "email", "joined"]
DUET_QUESTIONS = ("happy", "surprised", "usability", "ease", "trust")


@dataclass(frozen=True)
class ContactThresholds:
    followup_min: float = 4320
    short_s: float = 240
    long_s: float = 1500
    hold_s: float = 300
    tier3_marker: str = "TIER3"
    closure_grace_s: float = 240


DEFAULT_THRESHOLDS = ContactThresholds()


def distinct_contacts(contacts: DataFrame) -> DataFrame:
    return contacts.distinct()


def keyed_contacts(contacts: DataFrame) -> DataFrame:
    """One row per contact key; distinct rows sharing a key are settled by their values."""
    d = distinct_contacts(contacts)
    rest = [c for c in d.columns if c not in CONTACT_KEY]
    return dedupe_by(d, CONTACT_KEY, [F.col(c) for c in rest])


def with_lob(contacts: DataFrame, employees: DataFrame) -> DataFrame:
    """Adds the agent's LOB from HR by trimmed lower-cased e-mail, else Unknown."""
    lob = directory_by_email(employees).select(F.col("email_key").alias("__ek"), F.col("lob").alias("lob"))
    j = contacts.withColumn("__ek", F.lower(F.trim(F.col("email")))).join(lob, on="__ek", how="left").drop("__ek")
    return j.withColumn("lob", F.coalesce(F.col("lob"), F.lit("Unknown")))


def flag_columns(t: ContactThresholds = DEFAULT_THRESHOLDS) -> list[Column]:
    tq = F.col("transfer_queue")
    return [
        F.coalesce(F.col("followup_min") <= t.followup_min, F.lit(False)).alias("followup"),
        F.coalesce(F.col("handle_s") < t.short_s, F.lit(False)).alias("short"),
        F.coalesce(F.col("handle_s") >= t.long_s, F.lit(False)).alias("long"),
        F.coalesce(F.col("hold_s") > t.hold_s, F.lit(False)).alias("long_hold"),
        tq.isNotNull().alias("transferred"),
        F.coalesce(tq.contains(t.tier3_marker), F.lit(False)).alias("tier3"),
    ]


def contact_flags(contacts: DataFrame, t: ContactThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return keyed_contacts(contacts).select(*CONTACT_KEY, *flag_columns(t))


def nps_columns() -> list[Column]:
    surveys = F.coalesce(F.col("surveys"), F.lit(0.0))
    p = F.bround(F.coalesce(F.col("promoter_rate"), F.lit(0.0)) * surveys).cast("long")
    d = F.bround(F.coalesce(F.col("detractor_rate"), F.lit(0.0)) * surveys).cast("long")
    return [p.alias("promoters"), d.alias("detractors")]


def nps_counts(contacts: DataFrame) -> DataFrame:
    """Promoter, detractor and neutral counts per surveyed contact row."""
    rows = keyed_contacts(contacts).filter(F.col("surveys") > 0)
    d = rows.select(*CONTACT_KEY, "surveys", *nps_columns())
    d = d.withColumn("neutrals", (F.col("surveys") - F.col("promoters") - F.col("detractors")).cast("long"))
    p, de, n = F.col("promoters"), F.col("detractors"), F.col("neutrals")
    kind = F.when((p >= de) & (p >= n), "Promoter").when(de >= n, "Detractor").otherwise("Neutral")
    return d.select(*CONTACT_KEY, "promoters", "detractors", "neutrals", kind.alias("nps_type"))


def apportion_offers(contacts: DataFrame) -> DataFrame:
    """Each conversation's survey offer divided evenly among its rows with that offer value."""
    rows = keyed_contacts(contacts)
    counts = rows.groupBy("conversation_id", "offered").agg(F.count(F.lit(1)).alias("__n"))
    j = rows.join(counts, on=["conversation_id", "offered"], how="left")
    return j.select(*CONTACT_KEY, (F.col("offered") / F.col("__n")).alias("offered_share"))


CLOSURE_BANDS = ((1, "b1"), (2, "b2"), (3, "b3"), (4, "b4"), (5, "b5"), (10, "b10"), (15, "b15"), (30, "b30"))


def delayed_closure(contacts: DataFrame, t: ContactThresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Idle time beyond the grace per agent and day, counted in minute bands, with closure counts."""
    rows = distinct_contacts(contacts)
    over = (F.col("idle_s") - t.closure_grace_s) / 60.0
    delayed = F.coalesce(F.col("idle_s") > t.closure_grace_s, F.lit(False))
    bands = []
    lo = 0
    for hi, name in CLOSURE_BANDS:
        bands.append(F.count_if(delayed & (over > lo) & (over <= hi)).alias(name))
        lo = hi
    bands.append(F.count_if(delayed & (over > lo)).alias("b30plus"))
    return rows.groupBy("email", F.col("joined").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(delayed).alias("delayed"),
        *bands,
        F.count_if(F.coalesce(F.col("disconnect"), F.lit(False))).alias("disconnects"),
        F.count_if(F.coalesce(F.col("ghost"), F.lit(False))).alias("ghosts"),
        F.count_if(F.coalesce(F.col("requeued"), F.lit(False))).alias("requeues"),
    )


def _scale(v: Column) -> Column:
    return F.round((v - 1) / 6.0 * 100).cast("int")


def duet_scores(survey: DataFrame, happy_min: int = 4, surprised_min: int = 3) -> DataFrame:
    """Delight, usability, ease, trust (0-100) and DUET per conversation from long answers."""
    answered = survey.filter(F.col("answer").isNotNull())
    val = F.trim(F.col("answer")).try_cast("int")
    val = F.when((val >= 1) & (val <= 7), val)
    q = F.lower(F.trim(F.col("question")))
    aggs = [F.max(F.when(q == name, val)).alias(name) for name in DUET_QUESTIONS]
    per = answered.groupBy("conversation_id").agg(*aggs)
    h, s, u, e, tr = (F.col(c) for c in DUET_QUESTIONS)
    delight = F.when(h.isNull() | s.isNull(), F.lit(None)).when((h >= happy_min) & (s >= surprised_min), 100).otherwise(0)
    duet_in_null = h.isNull() | s.isNull() | u.isNull() | e.isNull() | tr.isNull()
    duet = F.when(duet_in_null, F.lit(None)).when(
        (h >= happy_min) & (s >= surprised_min) & (u + e >= 13) & (e >= 6) & (tr >= 6), 100
    ).otherwise(0)
    return per.select(
        "conversation_id", delight.cast("int").alias("delight"), _scale(u).alias("usability"),
        _scale(e).alias("ease"), _scale(tr).alias("trust"), duet.cast("int").alias("duet"),
    )


def clean_comment(col: Column) -> Column:
    """One line without the bullets it starts with, white space collapsed; null when empty. Bullets of later lines stay and part the points."""
    flat = F.trim(F.regexp_replace(col, r"\s+", " "))
    return F.nullif(F.trim(F.regexp_replace(flat, r"^[•\-]+", "")), F.lit(""))


def survey_answers(survey: DataFrame) -> DataFrame:
    """Resolved flag and the latest cleaned comment per conversation."""
    answered = survey.filter(F.col("answer").isNotNull())
    q = F.lower(F.trim(F.col("question")))
    is_res = q == "resolved"
    yes = F.lower(F.regexp_replace(F.col("answer"), r"\s+", "")) == "yes"
    per = answered.groupBy("conversation_id").agg(
        F.bool_or(F.when(is_res, yes)).alias("resolved"),
        F.max_by(F.col("answer"), F.when(q == "comment", F.struct("answered_at", "answer"))).alias("raw_comment"),
    )
    return per.select("conversation_id", "resolved", clean_comment(F.col("raw_comment")).alias("comment"))


def arrival_states(contacts: DataFrame, states: DataFrame) -> DataFrame:
    """What each agent was doing when a contact reached them: the last state they had begun by then, however long ago.

    Of states that begin together the longest counts, then the first by name of state and queue.
    """
    asked = contacts.select("conversation_id", email_key(F.col("email")).alias("email"), "joined").distinct()
    order = F.struct((-micros_since_epoch(F.col("end"))).alias("e"), F.col("state").alias("state"), F.col("queue").isNull().alias("n"), F.col("queue").alias("queue"), F.col("end").alias("end"))
    begun = states.groupBy("email", F.col("start").alias("state_start")).agg(F.min(order).alias("s")).select("email", "state_start", "s.state", "s.queue", "s.end")
    found = asof_join(asked, begun, ["email"], "joined", "state_start", ["state", "queue", "state_start", "end"])
    return found.select(
        *CONTACT_KEY, "state", "queue", "state_start", (F.col("joined") < F.col("end")).alias("in_force"),
        exact_seconds(F.col("state_start"), F.col("joined")).alias("since_s"),
    )
