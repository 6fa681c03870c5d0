"""Contact KPIs under any grouping, from one stored table of partial results.

The stored table has one row per conversation, agent and month with sums and a maximum. These merge into any coarser
group, and distinct conversations stay countable, so contacts are read once whatever is asked later.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import email_key
from rotaflow.plans import contacts as C
from rotaflow.plans.people import lob_by

DIMENSIONS = ("lob", "site", "email", "month")
GROUPINGS = ((), ("lob",), ("site",), ("month",), ("lob", "month"), ("site", "month"), ("email",), ("email", "month"))
RATES = {"followup_rate": "followup", "long_rate": "long", "hold_rate": "long_hold", "transfer_rate": "transferred", "outbound_rate": "outbound"}
SUMS = ("contacts", "surveys", "promoters", "detractors", "response_s", "responses", *RATES.values())


def counted_contacts(contacts: DataFrame) -> DataFrame:
    """Contact rows, those equal but for the queue once, with the agent's e-mail as a key and promoters and detractors."""
    rows = contacts.drop("queue").distinct().withColumn("email", email_key(F.col("email")))
    return rows.select("*", *C.nps_columns())


def kpi_partials(contacts: DataFrame, employees: DataFrame) -> DataFrame:
    """Sums and the longest handling time per conversation and combination of LOB, site, agent and month."""
    rows = counted_contacts(contacts).join(lob_by(employees, "email"), "email", "left")
    rows = rows.select("*", *C.flag_columns()).withColumns({"lob": F.coalesce("lob", F.lit("Unknown")), "month": F.trunc("joined", "month")})
    return rows.groupBy(*DIMENSIONS, "conversation_id").agg(
        F.max("handle_s").alias("handle_s"), F.count("*").alias("contacts"), F.count("response_s").alias("responses"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("surveys", "promoters", "detractors", "response_s")),
        *(F.count_if(c).alias(c) for c in RATES.values()),
    )


def kpis_by(partials: DataFrame, groupings: Sequence[Sequence[str]] = GROUPINGS) -> DataFrame:
    """The KPIs of every group under each of ``groupings``; columns outside a grouping are null.

    Each partial row is copied once per grouping and added up by conversation first, so the whole centre is no
    hot group: only its conversations' sums meet.
    """
    member = lambda c, g: F.when(F.lit(c in g), F.col(c)).alias(c)
    copies = F.array(*(F.struct(F.lit(",".join(g) or "all").alias("grouping"), *(member(c, g) for c in DIMENSIONS)) for g in groupings))
    rows = partials.select(F.explode(copies).alias("g"), "conversation_id", "handle_s", *SUMS).select("g.*", "conversation_id", "handle_s", *SUMS)
    keys = ["grouping", *DIMENSIONS]
    each = rows.groupBy(*keys, "conversation_id").agg(F.max("handle_s").alias("handle_s"), *(F.sum(c).alias(c) for c in SUMS))
    total = each.groupBy(*keys).agg(F.count("*").alias("volume"), F.avg("handle_s").alias("aht"), *(F.sum(c).alias(c) for c in SUMS))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return total.select(
        *keys, "volume", "aht", F.col("surveys").cast("double").alias("surveys"),
        F.when(F.col("surveys") > 0, (F.col("promoters") - F.col("detractors")) / F.col("surveys")).alias("nps"),
        *(share(part, "contacts").alias(name) for name, part in RATES.items()), share("response_s", "responses").alias("response_s"),
    )


def team_month_review(slots: DataFrame, contacts: DataFrame, employees: DataFrame, days: DataFrame) -> DataFrame:
    """Per team lead and month: time worked as scheduled, handle time and the customers' verdict.

    ``days`` is the daily headcount, which names the lead of each employee's day; who changes teams counts in both, each
    with their own days. Work that belongs to no known employee or team is ``Unassigned``.
    """
    order = F.struct((F.coalesce("status", F.lit("")) != "Active").alias("gone"), "employee_id")

    def person(key: str) -> DataFrame:
        value = email_key(F.col("email")) if key == "email" else F.col(key)
        return employees.select(value.alias(key), order.alias("o")).where(F.col(key).isNotNull()).groupBy(key).agg(F.min("o")["employee_id"].alias("employee_id"))

    leads = days.select("employee_id", "day", email_key(F.col("supervisor_email")).alias("team"))

    def placed(rows: DataFrame, key: str) -> DataFrame:
        rows = rows.join(person(key), key, "left").join(leads, ["employee_id", "day"], "left")
        return rows.withColumns({"team": F.coalesce("team", F.lit("Unassigned")), "month": F.trunc("day", "month")})

    keys = ["team", "month"]
    agent_days = slots.groupBy("agent_id", F.to_date("slot_start").alias("day")).agg(F.sum("scheduled_productive_h").alias("scheduled_h"), F.sum("adherent_h").alias("adherent_h"))
    worked = placed(agent_days, "agent_id")
    calls = placed(counted_contacts(contacts).withColumn("day", F.to_date("joined")), "email")
    who = worked.select(*keys, "employee_id").unionByName(calls.select(*keys, "employee_id"))
    agents = who.groupBy(*keys).agg(F.count_distinct("employee_id").alias("agents"))
    hours = worked.groupBy(*keys).agg(F.sum("scheduled_h").alias("scheduled_h"), F.sum("adherent_h").alias("adherent_h"))
    each = calls.groupBy(*keys, "conversation_id").agg(F.max("handle_s").alias("handle_s"), *(F.sum(c).alias(c) for c in ("surveys", "promoters", "detractors")))
    verdict = each.groupBy(*keys).agg(
        F.count("*").alias("conversations"), F.avg("handle_s").alias("aht"),
        F.when(F.sum("surveys") > 0, (F.sum("promoters") - F.sum("detractors")) / F.sum("surveys")).alias("nps"),
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return agents.join(hours, keys, "left").join(verdict, keys, "left").select(
        *keys, "agents", zero("scheduled_h"), zero("adherent_h"), F.when(F.col("scheduled_h") > 0, F.col("adherent_h") / F.col("scheduled_h")).alias("adherence"),
        zero("conversations"), "aht", "nps",
    )
