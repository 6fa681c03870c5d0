"""The wide contact fact: each contact row with who handled it, on which shift, and how it went.

Every side input is first reduced to the fact's own grain or to a key it joins
on exactly once (HR record per e-mail, headcount row per employee-day,
scheduled day per agent-day, survey result per conversation), so no join
multiplies contact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import day_part, slot_floor, slot_label
from rotaflow.operators.relational import many_rows
from rotaflow.plans import contacts as C
from rotaflow.plans.daily import scheduled_days_by_email
from rotaflow.plans.headcount import lifecycle_stage
from rotaflow.plans.people import directory_by_email
from rotaflow.plans.schedules import is_night, shift_tracking


def contact_business_date(rows: DataFrame, sched_days: DataFrame, employees: DataFrame, before_hour: int = 12) -> DataFrame:
    """A contact before noon belongs to the previous day when yesterday's or today's shift is a night shift."""
    sched = scheduled_days_by_email(sched_days, employees).select(
        F.col("email").alias("__ek"), "date", F.coalesce(is_night(F.col("shift_start"), F.col("shift_end")), F.lit(False)).alias("night")
    ).groupBy("__ek", "date").agg(F.bool_or("night").alias("night"))
    today = sched.select("__ek", F.col("date").alias("__d"), F.col("night").alias("night_today"))
    yday = sched.select("__ek", F.date_add("date", 1).alias("__d"), F.col("night").alias("night_yday"))
    r = rows.withColumn("__ek", F.lower(F.trim("email"))).withColumn("__d", F.col("joined").cast("date"))
    r = r.join(many_rows(today), on=["__ek", "__d"], how="left").join(many_rows(yday), on=["__ek", "__d"], how="left")
    move = (F.hour("joined") < before_hour) & (F.coalesce(F.col("night_today"), F.lit(False)) | F.coalesce(F.col("night_yday"), F.lit(False)))
    return r.withColumn("business_date", F.when(move, F.date_sub("__d", 1)).otherwise(F.col("__d"))).drop(
        "__ek", "__d", "night_today", "night_yday"
    )


def contact_fact(contacts: DataFrame, survey: DataFrame, employees: DataFrame, hc_days: DataFrame, sched_days: DataFrame) -> DataFrame:
    rows = C.keyed_contacts(contacts)
    rows = contact_business_date(rows, sched_days, employees)
    who = directory_by_email(employees).select(F.col("email_key").alias("__ek"), "employee_id")
    rows = rows.withColumn("__ek", F.lower(F.trim("email"))).join(who, on="__ek", how="left").drop("__ek")
    hc = hc_days.select(
        "employee_id", F.col("day").alias("business_date"), F.col("lob").alias("hc_lob"), F.col("site").alias("hc_site"),
        "role", "supervisor_email", F.col("status").alias("employment_status"), lifecycle_stage().alias("stage"),
        F.when(lifecycle_stage() == "Production", F.datediff(F.col("day"), F.col("cert_actual"))).alias("days_in_production"),
    )
    rows = rows.join(many_rows(hc), on=["employee_id", "business_date"], how="left")
    codes = shift_tracking(sched_days)
    codes = scheduled_days_by_email(codes, employees).select(
        F.col("email").alias("__ek"), F.col("date").alias("business_date"), F.col("code").alias("shift_code"), F.col("night").alias("night_shift")
    ).dropDuplicates(["__ek", "business_date"])
    rows = rows.withColumn("__ek", F.lower(F.trim("email"))).join(many_rows(codes), on=["__ek", "business_date"], how="left").drop("__ek")
    rows = rows.join(C.duet_scores(survey), on="conversation_id", how="left").join(C.survey_answers(survey), on="conversation_id", how="left")
    last = rows.groupBy("conversation_id").agg(F.max("joined").alias("__last"))
    offers = rows.groupBy("conversation_id", "offered").agg(F.count(F.lit(1)).alias("__n"))
    rows = rows.join(last, on="conversation_id", how="left").join(offers, on=["conversation_id", "offered"], how="left")
    slot = slot_floor(F.col("joined"))
    return rows.select(
        *C.CONTACT_KEY, "queue", "site", "product", "outbound", "handles", "handle_s", "talk_s", "hold_s", "wrap_s",
        "idle_s", "response_s", "surveys", "business_date", "employee_id",
        F.coalesce(F.col("hc_lob"), F.lit("Unknown")).alias("lob"), "hc_site", "role", "supervisor_email",
        "employment_status", "stage", "days_in_production", "shift_code", "night_shift",
        *C.flag_columns(), *C.nps_columns(),
        "delight", "usability", "ease", "trust", "duet", "resolved", "comment",
        (F.col("offered") / F.col("__n")).alias("offered_share"),
        (F.col("joined") != F.col("__last")).alias("earlier_agent_row"),
        F.trunc("business_date", "week").alias("week_start"),
        F.trunc("business_date", "month").alias("month"),
        F.trunc("business_date", "quarter").alias("quarter_start"),
        slot_label(slot).alias("slot_label"),
        day_part(F.col("joined")).alias("day_part"),
    )
