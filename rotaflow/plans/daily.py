"""Daily activity reports: business dates, daily totals, exceptions and compliance.

A night shift's activity after midnight belongs to the day the shift started
(its *business date*). Intervals meet their schedule through an equi-join on
``(email, day)`` for the day itself and the day before; nothing is ordered per
agent across the whole log except the per-day summaries, whose length per agent
is bounded by the calendar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.functions.timeparse import slot_floor
from rotaflow.operators.ordered import neighbour, sessionize
from rotaflow.operators.relational import many_rows
from rotaflow.plans.people import directory_by_agent, directory_by_email
from rotaflow.plans.schedules import PRODUCTIVE_ACTIVITIES, is_night
from rotaflow.plans.states import AWAY, HANDLING, TRAINING, counts_productive


@dataclass(frozen=True)
class ExceptionRules:
    """Allowances of the daily exception report; nesting staff use the second set."""

    break_allowance_s: int = 1800
    breaks_allowed: int = 2
    lunch_allowance_s: int = 3600
    late_tolerance_s: int = 180
    full_head_h: float = 7.0
    half_head_h: float = 3.0
    nesting_break_allowance_s: int = 900
    nesting_breaks_allowed: int = 1
    nesting_full_head_h: float = 3.0
    nesting_half_head_h: float = 2.0


DEFAULT_RULES = ExceptionRules()


def scheduled_days_by_email(days: DataFrame, employees: DataFrame) -> DataFrame:
    """Scheduled days with the agent's e-mail key (agents linked through HR by agent id)."""
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    return days.join(agents, on="agent_id", how="inner")


def infer_night_shift(states: DataFrame, night_before_hour: int = 4) -> DataFrame:
    """Per agent and calendar day with activity: first start, night mark, and the previous active day's mark."""
    daily = states.groupBy("email", F.col("start").cast("date").alias("date")).agg(F.min("start").alias("first_start"))
    daily = daily.withColumn("night", F.hour("first_start") < night_before_hour)
    w = Window.partitionBy("email").orderBy("date")
    return daily.withColumn("previous_night", F.lag("night").over(w))


def business_dates(
    states: DataFrame,
    sched_days: DataFrame,
    employees: DataFrame,
    night_from_hour: int = 15,
    carry_before_hour: int = 15,
    next_day_end_hour: int = 10,
) -> DataFrame:
    """Each clean interval with the business date of the shift it belongs to."""
    sched = scheduled_days_by_email(sched_days, employees)
    prev_sched = sched.select(
        "email",
        F.date_add("date", 1).alias("cal_date"),
        (
            is_night(F.col("shift_start"), F.col("shift_end"), night_from_hour)
            | (
                (F.col("shift_end").cast("date") == F.date_add("date", 1))
                & (F.col("shift_end") <= F.timestamp_add("HOUR", F.lit(next_day_end_hour), F.date_add("date", 1).cast("timestamp_ntz")))
            )
        ).alias("prev_sched_night"),
        F.lit(True).alias("prev_scheduled"),
    )
    # several agent ids may share an e-mail: any night among them counts
    prev_sched = prev_sched.groupBy("email", "cal_date").agg(
        F.bool_or(F.coalesce(F.col("prev_sched_night"), F.lit(False))).alias("prev_sched_night"),
        F.max("prev_scheduled").alias("prev_scheduled"),
    )
    inferred = infer_night_shift(states).select("email", F.col("date").alias("cal_date"), "previous_night")
    d = states.withColumn("cal_date", F.col("start").cast("date"))
    j = d.join(many_rows(prev_sched), on=["email", "cal_date"], how="left").join(many_rows(inferred), on=["email", "cal_date"], how="left")
    prev_night = F.when(F.col("prev_scheduled").isNotNull(), F.col("prev_sched_night")).otherwise(
        F.coalesce(F.col("previous_night"), F.lit(False))
    )
    move = prev_night & (F.hour("start") < carry_before_hour)
    return j.withColumn("business_date", F.when(move, F.date_sub("cal_date", 1)).otherwise(F.col("cal_date"))).drop(
        "cal_date", "prev_sched_night", "prev_scheduled", "previous_night"
    )


def _sum_s(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("seconds"))), F.lit(0))


def activity_days(dated: DataFrame, sched_days: DataFrame, employees: DataFrame) -> DataFrame:
    """Daily report per ``(email, business_date)``: times, seconds and hours per state class, breaks.

    Scheduled days without activity are kept with null times and zero hours.
    """
    s = F.col("state")
    agg = dated.groupBy("email", "business_date").agg(
        F.min("start").alias("first_start"),
        F.max("end").alias("last_end"),
        _sum_s(s.isin(*HANDLING)).alias("handling_s"),
        _sum_s(s == "Available").alias("available_s"),
        _sum_s(s.isin(*AWAY)).alias("away_s"),
        _sum_s(s == "Break").alias("break_s"),
        _sum_s(s == "Lunch").alias("lunch_s"),
        _sum_s(s.isin(*TRAINING)).alias("training_s"),
        _sum_s(counts_productive()).alias("productive_s"),
        F.count(F.when((s == "Break") & (F.col("seconds") > 60), 1)).alias("breaks"),
    )
    sched = scheduled_days_by_email(sched_days, employees).select("email", F.col("date").alias("business_date")).distinct()
    j = agg.join(sched, on=["email", "business_date"], how="full")
    secs = ["handling", "available", "away", "break", "lunch", "training", "productive"]
    return j.select(
        "email", "business_date", "first_start", "last_end",
        *[F.coalesce(F.col(f"{c}_s"), F.lit(0)).alias(f"{c}_s") for c in secs],
        *[(F.coalesce(F.col(f"{c}_s"), F.lit(0)) / 3600.0).alias(f"{c}_h") for c in secs],
        F.coalesce(F.col("breaks"), F.lit(0)).cast("long").alias("breaks"),
    )


ACTIVITY_DAY_COLUMNS = [
    "email", "business_date", "first_start", "last_end", "handling_h", "available_h", "away_h",
    "break_h", "lunch_h", "training_h", "productive_h", "breaks",
]


def daily_exceptions(act_days: DataFrame, sched_days: DataFrame, employees: DataFrame, stages: DataFrame,
                     rules: ExceptionRules = DEFAULT_RULES) -> DataFrame:
    """Excess break and lunch, lateness, early leave, worked head and adherent hours per scheduled day."""
    sched = scheduled_days_by_email(sched_days, employees).filter(F.col("target_h") > 0).select(
        "email", F.col("date").alias("business_date"), "agent_id", "shift_start", "shift_end", "target_h",
        F.col("training_h").alias("sched_training_h"),
    )
    who = directory_by_email(employees).select(F.col("email_key").alias("email"), "employee_id")
    st = stages.select("employee_id", F.col("day").alias("business_date"), "stage")
    j = sched.join(many_rows(act_days), on=["email", "business_date"], how="left").join(who, on="email", how="left").join(
        many_rows(st), on=["employee_id", "business_date"], how="left"
    )
    nesting = F.coalesce(F.col("stage").contains("Nesting"), F.lit(False))
    r = rules
    brk_allow = F.when(nesting, r.nesting_break_allowance_s).otherwise(r.break_allowance_s)
    brk_n = F.when(nesting, r.nesting_breaks_allowed).otherwise(r.breaks_allowed)
    full_h = F.when(nesting, r.nesting_full_head_h).otherwise(r.full_head_h)
    half_h = F.when(nesting, r.nesting_half_head_h).otherwise(r.half_head_h)
    late_raw = F.timestamp_diff("SECOND", F.col("shift_start"), F.col("first_start"))
    early_raw = F.timestamp_diff("SECOND", F.col("last_end"), F.col("shift_end"))
    prod_h = F.coalesce(F.col("productive_h"), F.lit(0.0))
    out = j.select(
        "email", "business_date", "agent_id", "target_h", "sched_training_h",
        prod_h.alias("productive_h"), F.coalesce(F.col("training_h"), F.lit(0.0)).alias("training_h"),
        F.greatest(F.coalesce(F.col("break_s"), F.lit(0)) - brk_allow, F.lit(0)).cast("long").alias("excess_break_s"),
        F.greatest(F.coalesce(F.col("breaks"), F.lit(0)) - brk_n, F.lit(0)).cast("long").alias("extra_breaks"),
        F.greatest(F.coalesce(F.col("lunch_s"), F.lit(0)) - r.lunch_allowance_s, F.lit(0)).cast("long").alias("excess_lunch_s"),
        F.when(late_raw > r.late_tolerance_s, late_raw).otherwise(0).cast("long").alias("late_s"),
        F.coalesce(F.greatest(early_raw, F.lit(0)), F.lit(0)).cast("long").alias("early_s"),
        F.when(prod_h >= full_h, 1.0).when(prod_h >= half_h, 0.5).otherwise(0.0).alias("worked_head"),
    )
    adherent = F.greatest(
        F.col("target_h") - (F.col("late_s") + F.col("excess_break_s") + F.col("excess_lunch_s")) / 3600.0, F.lit(0.0)
    )
    return out.withColumn("adherent_h", adherent)


EXCEPTION_COLUMNS = ["email", "business_date", "excess_break_s", "extra_breaks", "excess_lunch_s", "late_s", "early_s", "worked_head", "adherent_h"]


def daily_conformance(exceptions: DataFrame) -> DataFrame:
    worked = F.col("productive_h") + F.col("training_h")
    return exceptions.select(
        "email", "business_date", F.col("late_s").alias("late_over_s"),
        F.when(F.col("target_h") != 0, worked / F.col("target_h")).alias("conformance"),
        F.greatest(F.col("target_h") - worked, F.lit(0.0)).alias("missed_h"),
    )


def shift_discrepancies(exceptions: DataFrame, full_day_h: float = 6.0, long_day_h: float = 3.75, low_productive_h: float = 3.0) -> DataFrame:
    """Days whose worked head disagrees with the schedule, or long days with little production."""
    t = F.col("target_h")
    expected = F.when(t >= full_day_h, 1.0).when(t > 0, 0.5).otherwise(0.0)
    d = exceptions.withColumn("expected_head", expected).filter(~(F.col("sched_training_h") >= t))
    head = F.col("worked_head") != F.col("expected_head")
    low = (t > long_day_h) & (F.col("productive_h") <= low_productive_h)
    return d.filter(head | low).select(
        "email", "business_date", "expected_head", "worked_head",
        F.when(head, "head").otherwise("low productive").alias("reason"),
    )


TARDY_BANDS = ((3, "1-3"), (5, "4-5"), (10, "6-10"), (30, "11-30"), (60, "31-60"))


def tardiness(activities: DataFrame, sched_days: DataFrame, act_days: DataFrame, employees: DataFrame) -> DataFrame:
    """First login against first scheduled work per scheduled working day."""
    work = activities.filter(F.col("activity").isin(*PRODUCTIVE_ACTIVITIES) & F.col("start").isNotNull()).groupBy(
        "agent_id", "date").agg(F.min("start").alias("first_work"))
    days = sched_days.filter((F.col("open_h") + F.col("extra_h")) > 0).select("agent_id", "date")
    days = days.join(many_rows(work), on=["agent_id", "date"], how="left")
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    logins = act_days.select("email", F.col("business_date").alias("date"), F.col("first_start").alias("first_login"))
    j = days.join(agents, on="agent_id", how="left").join(many_rows(logins), on=["email", "date"], how="left")
    late = F.round(F.timestamp_diff("MICROSECOND", F.col("first_work"), F.col("first_login")) / 60_000_000.0).cast("int")
    j = j.withColumn("late_min", late)
    status = F.when(F.col("first_login").isNull(), "Absent").when(F.col("late_min") <= 0, "On Time").otherwise("Tardy")
    band = None
    for hi, label in TARDY_BANDS:
        band = F.when(F.col("late_min") <= hi, label) if band is None else band.when(F.col("late_min") <= hi, label)
    band = band.otherwise(">60")
    return j.select(
        "agent_id", "date", "first_work", "first_login", "late_min", status.alias("status"),
        F.when(status == "Tardy", band).alias("band"),
    )


EXEMPT_ACTIVITIES = ("Break", "Lunch", "Training", "Coaching")


def avoidance_episodes(states: DataFrame, sched_slots: DataFrame, employees: DataFrame, min_away_s: int = 60) -> DataFrame:
    """Away or Not Responding followed at once by Available, both flagged productive, not exempt."""
    order = ["start", "end", "state", "queue", "active_contacts", "productive", "site"]
    nb = neighbour(states, ["email"], order, ["state", "start", "productive"], F.col("start").cast("date"), "next")
    ep = nb.filter(
        F.col("state").isin(*AWAY)
        & (F.col("next_state") == "Available")
        & (F.col("next_start") == F.col("end"))
        & F.coalesce(F.col("productive"), F.lit(False))
        & F.coalesce(F.col("next_productive"), F.lit(False))
        & (F.col("seconds") >= min_away_s)
    ).select("email", F.col("start").alias("away_start"), F.col("seconds").alias("away_s"))
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    exempt = sched_slots.filter(F.col("activity").isin(*EXEMPT_ACTIVITIES)).join(agents, on="agent_id").select(
        "email", "slot_start").distinct()
    ep = ep.withColumn("slot_start", slot_floor(F.col("away_start")))
    return ep.join(many_rows(exempt), on=["email", "slot_start"], how="left_anti").drop("slot_start")


REST_ALLOWANCE_MIN = {"Break": 15, "Lunch": 60}


def rest_compliance(states: DataFrame, gap_s: int = 60, min_session_s: int = 60) -> DataFrame:
    """Numbered Break and Lunch sessions per agent-day with minutes over the allowance."""
    rest = states.filter(F.col("state").isin(*REST_ALLOWANCE_MIN))
    order = ["start", "end", "state", "queue", "active_contacts", "productive", "site"]
    s = sessionize(rest, ["email"], order, "start", "end", "state", gap_s, F.col("start").cast("date"))
    sess = s.groupBy("email", "session_start", "state").agg(F.sum("seconds").alias("secs"))
    sess = sess.filter(F.col("secs") >= min_session_s).withColumn("date", F.col("session_start").cast("date"))
    w = Window.partitionBy("email", "date", "state").orderBy("session_start")
    allowance = F.when(F.col("state") == "Break", REST_ALLOWANCE_MIN["Break"]).otherwise(REST_ALLOWANCE_MIN["Lunch"])
    minutes = F.col("secs") / 60.0
    excess = F.greatest(minutes - allowance, F.lit(0.0))
    band = F.when(excess == 0, "none").when(excess <= 1, "<=1").when(excess <= 5, "<=5").when(excess <= 10, "<=10").otherwise(">10")
    return sess.select(
        "email", "date", "state", F.row_number().over(w).cast("int").alias("session_no"),
        minutes.alias("minutes"), excess.alias("excess_min"), band.alias("band"),
    )


def productivity_mix(states: DataFrame, employees: DataFrame) -> DataFrame:
    """Hours per state class and distinct heads per calendar day, site and LOB."""
    lob = directory_by_email(employees).select(F.col("email_key").alias("email"), "lob")
    d = states.join(lob, on="email", how="left").withColumn("lob", F.coalesce(F.col("lob"), F.lit("Unknown")))
    s = F.col("state")
    handling = s.isin(*HANDLING)
    available = s == "Available"
    brk = s.isin("Break", "Lunch")
    other = ~handling & ~available & ~brk & counts_productive()
    rest = ~handling & ~available & ~brk & ~counts_productive()
    return d.groupBy(F.col("start").cast("date").alias("date"), "site", "lob").agg(
        (_sum_s(handling) / 3600.0).alias("handling_h"),
        (_sum_s(available) / 3600.0).alias("available_h"),
        (_sum_s(brk) / 3600.0).alias("break_h"),
        (_sum_s(other) / 3600.0).alias("other_productive_h"),
        (_sum_s(rest) / 3600.0).alias("non_productive_h"),
        F.count_distinct("email").alias("heads"),
    )


def approx_active_agents(states: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct agents per site and day (HyperLogLog++, relative error ``rsd``)."""
    return states.groupBy("site", F.col("start").cast("date").alias("date")).agg(
        F.approx_count_distinct("email", rsd).alias("agents")
    )


def non_compliance_report(avoidance: DataFrame, gaps: DataFrame, rest: DataFrame, tardy: DataFrame, employees: DataFrame) -> DataFrame:
    """Weekly compliance per agent: avoidance episodes, break/lunch/training gaps, rest excess and lateness."""
    agents = directory_by_agent(employees).select("agent_id", F.col("email_key").alias("email"))
    def week(c):
        return F.trunc(F.col(c).cast("date"), "week").alias("week_start")

    a = avoidance.groupBy("email", week("away_start")).agg(
        F.count(F.lit(1)).alias("avoidance_episodes"), (F.sum("away_s") / 60.0).alias("avoidance_min"))
    g = gaps.join(agents, on="agent_id").groupBy("email", week("slot_start")).agg(
        F.count_if(F.col("label") == "Over").alias("gap_over_slots"),
        F.count_if(F.col("label") == "Under").alias("gap_under_slots"),
        F.sum(F.greatest(F.col("gap_min"), F.lit(0.0))).alias("gap_over_min"),
    )
    r = rest.groupBy("email", week("date")).agg(
        F.count_if(F.col("excess_min") > 0).alias("rest_sessions_over"), F.sum("excess_min").alias("rest_excess_min"))
    t = tardy.join(agents, on="agent_id").groupBy("email", week("date")).agg(
        F.count_if(F.col("status") == "Tardy").alias("tardy_days"),
        F.count_if(F.col("status") == "Absent").alias("absent_days"),
        F.sum(F.when(F.col("status") == "Tardy", F.col("late_min"))).alias("late_min"),
    )
    keys = ["email", "week_start"]
    out = a.join(g, on=keys, how="full").join(r, on=keys, how="full").join(t, on=keys, how="full")
    counts = ["avoidance_episodes", "gap_over_slots", "gap_under_slots", "rest_sessions_over", "tardy_days", "absent_days"]
    sums = ["avoidance_min", "gap_over_min", "rest_excess_min", "late_min"]
    return out.select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in sums],
    )
