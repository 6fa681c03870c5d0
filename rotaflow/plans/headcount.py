"""Daily headcount: one row per employee and day with the attributes in force.

The spine is employees x days of the reporting span. Dated staffing changes
are applied as an as-of join at day grain (``asof_by_day``): each change is
expanded over the days it is in force, so the join is an equi-join on
``(employee_id, day)`` that never fans out.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import email_key
from rotaflow.functions.timeparse import month_index
from rotaflow.operators.relational import asof_by_day
from rotaflow.plans.people import current_records, distinct_records

CHANGE_ATTRIBUTES = ("lob", "role", "designation", "supervisor_email")
HEADCOUNT_COLUMNS = ["employee_id", "day", "site", "lob", "role", "designation", "supervisor_email", "status"]
EXIT_TYPES = {"voluntary": "Voluntary", "involuntary": "Involuntary", "transfers": "Transfer"}


@dataclass(frozen=True)
class Span:
    """Reporting span, inclusive."""

    start: date = date(2026, 3, 2)
    end: date = date(2026, 4, 12)

    def mondays(self) -> list[date]:
        first = self.start + timedelta(days=(7 - self.start.weekday()) % 7)
        out, d = [], first
        while d <= self.end:
            out.append(d)
            d += timedelta(days=7)
        return out


DEFAULT_SPAN = Span()


def rostered_span(roster_weeks: DataFrame) -> Span:
    """All days that the rosters cover."""
    first, last = roster_weeks.agg(F.min("week_start"), F.date_add(F.max("week_start"), 6)).first()
    return Span(first, last) if first else DEFAULT_SPAN


def exported_span(employees: DataFrame, days: int = 42) -> Span:
    """The last ``days`` whole days before the newest HR export."""
    exported = employees.agg(F.to_date(F.max("exported_at"))).first()[0]
    return Span(exported - timedelta(days=days), exported - timedelta(days=1)) if exported else DEFAULT_SPAN


def employee_days(records: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Employees x days from the later of induction and the span start to the span end."""
    lo = F.greatest(F.col("induction"), F.lit(span.start))
    hi = F.lit(span.end)
    return records.filter(lo <= hi).withColumn("day", F.explode(F.sequence(lo, hi)))


def staffing_changes_clean(changes: DataFrame) -> DataFrame:
    return changes.distinct()


def staffing_as_of(records: DataFrame, changes: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Spine rows with ``change_date`` and the base attributes replaced by the change in force."""
    spine = employee_days(records, span)
    ch = staffing_changes_clean(changes).select(
        "employee_id", "effective_date", "entered_at",
        *[F.col(c).alias(f"chg_{c}") for c in CHANGE_ATTRIBUTES],
    )
    joined = asof_by_day(
        spine, ch, "employee_id", "day", "effective_date",
        [F.col("entered_at"), *[F.col(f"chg_{c}") for c in CHANGE_ATTRIBUTES]],
        [f"chg_{c}" for c in CHANGE_ATTRIBUTES],
        (span.start, span.end),
    )
    for c in CHANGE_ATTRIBUTES:
        joined = joined.withColumn(c, F.coalesce(F.col(f"chg_{c}"), F.col(c)))
    return joined.drop(*[f"chg_{c}" for c in CHANGE_ATTRIBUTES])


def employment_status(day: Column | None = None) -> Column:
    day = F.col("day") if day is None else day
    return F.when(F.col("last_working_day").isNull() | (day <= F.col("last_working_day")), F.lit("Active")).otherwise(
        F.col("exit_type")
    )


def headcount_days(employees: DataFrame, changes: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Full daily snapshot, keeping the HR milestone and exit columns for later stages."""
    recs = current_records(employees)
    return staffing_as_of(recs, changes, span).withColumn("status", employment_status())


def _track_stage(day: Column, training: Column, nesting: Column, planned: Column, actual: Column, induction: Column | None) -> Column:
    expr = (
        F.when(actual <= day, "Production")
        .when(planned <= day, "Extended Nesting")
        .when(nesting <= day, "Nesting")
        .when(training <= day, "Training")
    )
    if induction is not None:
        expr = expr.when(induction <= day, "Induction")
    return expr


def lifecycle_stage(day: Column | None = None) -> Column:
    """Furthest milestone reached; a reached second-track stage wins with the prefix ``Re-``."""
    day = F.col("day") if day is None else day
    first = _track_stage(day, F.col("training_start"), F.col("nesting_start"), F.col("cert_planned"), F.col("cert_actual"), F.col("induction"))
    second = _track_stage(day, F.col("training2_start"), F.col("nesting2_start"), F.col("cert2_planned"), F.col("cert2_actual"), None)
    return F.when(second.isNotNull(), F.concat(F.lit("Re-"), second)).otherwise(first)


def lifecycle_status(employees: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    spine = employee_days(current_records(employees), span)
    return spine.select("employee_id", "day", lifecycle_stage().alias("stage")).filter(F.col("stage").isNotNull())


def tenure_bands(employees: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    spine = employee_days(current_records(employees), span).withColumn("stage", lifecycle_stage())
    spine = spine.filter(F.col("stage").isNotNull())
    dip = F.when(F.col("stage") == "Production", F.datediff(F.col("day"), F.col("cert_actual")))
    band = (
        F.when(dip.isNull(), "Nesting")
        .when(dip <= 30, "0-30")
        .when(dip <= 60, "31-60")
        .when(dip <= 90, "61-90")
        .otherwise("90+")
    )
    return spine.select("employee_id", "day", dip.cast("int").alias("days_in_production"), band.alias("band"))


def attributes_on(records: DataFrame, changes: DataFrame, spine: DataFrame, lo: date, hi: date) -> DataFrame:
    """Attributes in force on arbitrary ``(employee_id, day)`` pairs of ``spine`` within ``[lo, hi]``."""
    ch = staffing_changes_clean(changes).select(
        "employee_id", "effective_date", "entered_at", *[F.col(c).alias(f"chg_{c}") for c in CHANGE_ATTRIBUTES]
    )
    j = asof_by_day(
        spine, ch, "employee_id", "day", "effective_date",
        [F.col("entered_at"), *[F.col(f"chg_{c}") for c in CHANGE_ATTRIBUTES]],
        [f"chg_{c}" for c in CHANGE_ATTRIBUTES], (lo, hi),
    ).join(records.select("employee_id", *CHANGE_ATTRIBUTES, "site", "exit_type"), on="employee_id", how="inner")
    for c in CHANGE_ATTRIBUTES:
        j = j.withColumn(c, F.coalesce(F.col(f"chg_{c}"), F.col(c)))
    return j.drop(*[f"chg_{c}" for c in CHANGE_ATTRIBUTES])


def headcount_flows(days: DataFrame, records: DataFrame, changes: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    """Opening and closing heads and exits per week, site and LOB."""
    mondays = span.mondays()
    last_monday = mondays[-1]
    d = days.withColumn("week_start", F.trunc("day", "week")).filter(
        (F.col("week_start") >= F.lit(mondays[0])) & (F.col("week_start") <= F.lit(last_monday))
    )
    dow = F.dayofweek("day")
    groups = d.groupBy("week_start", "site", "lob").agg(
        F.count_distinct(F.when((dow == 2) & (F.col("status") == "Active"), F.col("employee_id"))).alias("opening"),
        F.count_distinct(F.when((dow == 1) & (F.col("status") == "Active"), F.col("employee_id"))).alias("closing"),
    )
    leavers = records.filter(F.col("last_working_day").isNotNull()).select(
        "employee_id", F.col("last_working_day").alias("day")
    )
    leavers = leavers.filter(
        (F.date_add("day", 1) >= F.lit(mondays[0])) & (F.date_add("day", 1) <= F.lit(last_monday + timedelta(days=6)))
    )
    lo = span.start - timedelta(days=1)
    exits = attributes_on(records, changes, leavers, lo, span.end).withColumn(
        "week_start", F.trunc(F.date_add("day", 1), "week")
    )
    exit_counts = exits.groupBy("week_start", "site", "lob").agg(
        *[F.count_distinct(F.when(F.col("exit_type") == v, F.col("employee_id"))).alias(k) for k, v in EXIT_TYPES.items()]
    )
    out = groups.join(exit_counts, on=["week_start", "site", "lob"], how="left")
    return out.select(
        "week_start", "site", "lob", "opening", "closing",
        *[F.coalesce(F.col(k), F.lit(0)).cast("long").alias(k) for k in EXIT_TYPES],
    )


def prune_exits(days: DataFrame, months: int = 3) -> DataFrame:
    """Drops snapshot rows more than ``months`` calendar months after the exit month."""
    keep = F.col("last_working_day").isNull() | (month_index(F.col("day")) - month_index(F.col("last_working_day")) <= months)
    return days.filter(keep)


def global_weekly_headcount(days: DataFrame, span: Span = DEFAULT_SPAN) -> DataFrame:
    """One row per e-mail and Monday: site, LOB and status in force; Active wins, then the larger id."""
    mondays = [F.lit(m) for m in span.mondays()]
    d = days.filter(F.col("day").isin(*mondays)).withColumn("email_key", email_key(F.col("email")))
    d = d.filter(F.col("email_key").isNotNull())
    prio = F.struct((F.col("status") == "Active").alias("a"), F.col("employee_id"))
    picked = d.groupBy("email_key", "day").agg(F.max_by(F.struct("site", "lob", "status"), prio).alias("r"))
    return picked.select(
        F.col("email_key").alias("email"), F.col("day").alias("week_start"),
        F.col("r.site").alias("site"), F.col("r.lob").alias("lob"), F.col("r.status").alias("status"),
    )


def employee_dedupe_audit(employees: DataFrame) -> DataFrame:
    recs = distinct_records(employees).filter(F.col("employee_id").isNotNull())
    conflicts = recs.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.array_join(F.array_sort(F.collect_set("status")), ",").alias("statuses"),
    ).filter(F.col("records") > 1)
    kept = current_records(employees).select("employee_id", F.col("lob").alias("kept_lob"), F.col("status").alias("kept_status"))
    return conflicts.join(kept, on="employee_id", how="left")


CHANNELS = (("Chat", "Chat"), ("Voice", "Voice"), ("Email", "Email"))


def employment_profile(days: DataFrame) -> DataFrame:
    """Per employee-day: status, chat concurrency, LOB-channel label, stage and whether it counts in performance.

    Concurrency is 2 from ``multi_chat_from``, 1 in production, else 0. A day
    counts in performance when the employee is Active and in (Re-)Production.
    """
    stage = lifecycle_stage()
    channel = F.when(F.col("lob").contains("Chat"), "Chat").when(F.col("lob").contains("Voice"), "Voice").when(
        F.col("lob").contains("Email"), "Email").otherwise("Other")
    concurrency = (
        F.when(F.col("multi_chat_from") <= F.col("day"), 2)
        .when(stage.endswith("Production"), 1)
        .otherwise(0)
    )
    counts = (F.col("status") == "Active") & F.coalesce(stage.endswith("Production"), F.lit(False))
    return days.select(
        "employee_id", "day", "site", "lob", "status", stage.alias("stage"),
        concurrency.alias("concurrency"),
        F.concat_ws(" - ", F.col("lob"), channel).alias("lob_channel"),
        counts.alias("in_performance"),
    )


ASSOCIATES = ["Associate I", "Associate II", "Senior Associate"]
#: Role rules in order: designations (null: any), whether the status must be Active, its exact text, LOB, part of the stage, and the
#: label, in which {lob} and {designation} stand for the employee's own.
ROLE_RULES = [
    (1, None, None, "Transfer", None, None, "Transferred"),
    (2, ASSOCIATES, False, None, None, None, "{lob} Termed"),
    (3, None, False, None, None, None, "Termed"),
    (4, ASSOCIATES, None, None, "Escalations", "Production", "Escalation Task"),
    (5, ASSOCIATES, None, None, None, "Training", "{lob} Training"),
    (6, ASSOCIATES, None, None, None, "Extended Nesting", "{lob} Renesting"),
    (7, ASSOCIATES, None, None, None, "Nesting", "{lob} Nesting"),
    (8, ASSOCIATES, None, None, None, None, "{lob}"),
    (9, None, None, None, None, None, "{designation}"),
]
RULE_COLUMNS = "rule_no int, designations array<string>, active boolean, status string, lob string, stage string, label string"


def coming_mondays(employees: DataFrame, days: int = 45) -> Span:
    """From the first Monday after the latest export to the last one within ``days`` days."""
    exported = employees.agg(F.to_date(F.max("exported_at"))).first()[0] or DEFAULT_SPAN.end
    first = exported + timedelta(days=7 - exported.weekday())
    return Span(first, first + timedelta(days=(exported + timedelta(days=days) - first).days // 7 * 7))


def role_forecast(employees: DataFrame, changes: DataFrame, rules: DataFrame | None = None, span: Span | None = None) -> DataFrame:
    """``(employee_id, week_start, rule_no, role)``: each employee's role label on every coming Monday.

    ``rules`` is a table like ``ROLE_RULES``; the first rule that fits gives the label. Employees share few combinations of designation, LOB,
    status and stage, so the rules are tried on each combination once and the labels joined back. Without a rule that fits the role is null.
    """
    span = span or coming_mondays(employees)
    rules = employees.sparkSession.createDataFrame(ROLE_RULES, RULE_COLUMNS) if rules is None else rules
    days = headcount_days(employees, changes, span).where(F.col("day").isin(span.mondays()))
    traits = ["designation", "lob", "status", "stage"]
    days = days.select("employee_id", F.col("day").alias("week_start"), "designation", "lob", "status", lifecycle_stage().alias("stage"))
    r = lambda c: F.col(f"rule.{c}")
    fits = [
        r("designations").isNull() | F.array_contains(r("designations"), F.col("designation")),
        r("active").isNull() | (r("active") == F.coalesce(F.col("status") == "Active", F.lit(False))),
        *(r(c).isNull() | F.coalesce(F.col(c) == r(c), F.lit(False)) for c in ("status", "lob")),
        r("stage").isNull() | F.coalesce(F.contains(F.col("stage"), r("stage")), F.lit(False)),
    ]
    listed = rules.agg(F.collect_list(F.struct(*rules.columns))).scalar()
    tried = days.select(*traits).distinct().withColumn("rules", listed).select(*traits, F.explode("rules").alias("rule"))
    for fit in fits:
        tried = tried.where(fit)
    first = tried.groupBy(*traits).agg(F.min(F.struct("rule.rule_no", "rule.label")).alias("rule"))
    role = F.replace(F.replace(F.col("rule.label"), F.lit("{lob}"), F.coalesce("k_lob", F.lit(""))), F.lit("{designation}"), F.coalesce("k_designation", F.lit("")))
    labels = first.select(*(F.col(c).alias(f"k_{c}") for c in traits), "rule").select("*", F.col("rule.rule_no").alias("rule_no"), role.alias("role"))
    same = [F.col(c).eqNullSafe(F.col(f"k_{c}")) for c in traits]
    return days.join(labels, same, "left").select("employee_id", "week_start", "rule_no", "role")


def role_matrix(forecast: DataFrame, span: Span) -> DataFrame:
    """One row per employee with a column for every Monday."""
    weeks = [m.isoformat() for m in span.mondays()]
    return forecast.groupBy("employee_id").pivot("week_start", weeks).agg(F.first("role"))
