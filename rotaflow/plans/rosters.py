"""Weekly rosters: day codes, leave, base shifts, shift changes and swaps.

Rosters arrive as one row per agent-week and publication with a text cell per
weekday. They are unpivoted once (``roster_days``) and everything else works
on ``(agent, day)`` rows. Swaps are the only order-dependent step: requests on
one day do not commute, so they are applied in submission order, but only
within a connected group of agents (``connected_components``), which keeps every
group small and independent of the others.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rotaflow.functions.timeparse import at_seconds
from rotaflow.operators.graph import connected_components
from rotaflow.operators.relational import dedupe_by, many_rows
from rotaflow.sources.scratch import stored

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
OFF_CODES = ("OFF", "WO", "-")
ROSTER_LEAVE_CODES = ("AL", "SL", "CO", "HAL")
SHIFT_PATTERN = r"^(\d{2})(\d{2})-(\d{2})(\d{2})$"

# Leave request types (compared upper-cased with spaces removed) and the code each stands for.
REQUEST_LEAVE_CODES = {
    "AL": "AL",
    "ANNUALLEAVE": "AL",
    "VACATION": "AL",
    "SL": "SL",
    "SICK": "SL",
    "SICKLEAVE": "SL",
    "CO": "CO",
    "HAL": "HAL",
    "HSL": "HSL",
}
LEAVE_CODES_ALL = ("AL", "SL", "CO", "HAL", "HSL")


def normalize_code(cell: Column) -> Column:
    """Trimmed, upper-cased roster code; blanks are null and off-day spellings become OFF."""
    c = F.nullif(F.upper(F.trim(cell)), F.lit(""))
    return F.when(c.isin(*OFF_CODES), F.lit("OFF")).otherwise(c)


def is_shift(code: Column) -> Column:
    return F.coalesce(code.rlike(SHIFT_PATTERN), F.lit(False))


def shift_bounds(day: Column, code: Column) -> tuple[Column, Column, Column]:
    """Start, end (a day later when end <= start) and paid hours of a ``HHMM-HHMM`` code.

    Paid hours: a 9-hour span pays 8 (one unpaid hour), any other span pays its length;
    codes without times pay 0.
    """
    m = is_shift(code)
    s = F.regexp_extract(code, SHIFT_PATTERN, 1).cast("int") * 3600 + F.regexp_extract(code, SHIFT_PATTERN, 2).cast("int") * 60
    e = F.regexp_extract(code, SHIFT_PATTERN, 3).cast("int") * 3600 + F.regexp_extract(code, SHIFT_PATTERN, 4).cast("int") * 60
    e_adj = F.when(e <= s, e + 86400).otherwise(e)
    start = F.when(m, at_seconds(day, s))
    end = F.when(m, at_seconds(day, e_adj))
    span_h = (e_adj - s) / 3600.0
    paid = F.when(m, F.when(span_h == 9, 8.0).otherwise(span_h)).otherwise(0.0)
    return start, end, paid


def latest_publication(roster_weeks: DataFrame) -> DataFrame:
    """The newest publication of each ``(employee_id, week_start)``."""
    return dedupe_by(roster_weeks.distinct(), ["employee_id", "week_start"], [F.col("published_at"), *[F.col(d) for d in WEEKDAYS], F.col("agent_id")])


def roster_days(roster_weeks: DataFrame) -> DataFrame:
    """One shift code per employee and day from the newest publication of each week."""
    weeks = latest_publication(roster_weeks)
    cells = F.array(*[F.struct(F.lit(i).alias("i"), F.col(d).alias("cell")) for i, d in enumerate(WEEKDAYS)])
    d = weeks.select("employee_id", "agent_id", "email", "week_start", F.inline(cells))
    d = d.withColumn("day", F.date_add("week_start", F.col("i"))).withColumn("code", normalize_code(F.col("cell")))
    start, end, paid = shift_bounds(F.col("day"), F.col("code"))
    return d.select(
        "employee_id", "agent_id", "email", "week_start", "day", "code",
        start.alias("shift_start"), end.alias("shift_end"), paid.alias("paid_h"),
    )


def request_code(request_type: Column) -> Column:
    key = F.upper(F.regexp_replace(request_type, r"\s+", ""))
    items = []
    for k, v in REQUEST_LEAVE_CODES.items():
        items += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*items), key)


def approved_leave(requests: DataFrame) -> DataFrame:
    """One approved leave code per agent-day; differing codes keep the latest submission."""
    r = requests.filter((F.col("status") == "Approved") & F.col("agent_id").isNotNull()).withColumn(
        "request_code", request_code(F.col("request_type"))
    ).filter(F.col("request_code").isNotNull())
    r = r.select("agent_id", F.col("request_date").alias("day"), "request_code", "submitted_at")
    return dedupe_by(r, ["agent_id", "day"], [F.col("submitted_at"), F.col("request_code")]).drop("submitted_at")


def audit_leave(days: DataFrame, requests: DataFrame) -> DataFrame:
    roster = days.filter(F.col("agent_id").isNotNull()).select("agent_id", "day", F.col("code").alias("roster_code"))
    leave = approved_leave(requests)
    j = roster.join(leave, on=["agent_id", "day"], how="full")
    r_leave = F.coalesce(F.col("roster_code").isin(*ROSTER_LEAVE_CODES), F.lit(False))
    q_leave = F.col("request_code").isNotNull()
    issue = (
        F.when(r_leave & ~q_leave, "not requested")
        .when(q_leave & ~r_leave, "not rostered")
        .when(r_leave & q_leave & (F.col("roster_code") != F.col("request_code")), "code differs")
    )
    return j.select("agent_id", "day", "roster_code", "request_code", issue.alias("issue")).filter(F.col("issue").isNotNull())


def restore_base_shift(days: DataFrame) -> DataFrame:
    """Writes each agent-week's most frequent shift (ties: smallest text) over its leave cells."""
    shifts = days.filter(is_shift(F.col("code"))).groupBy("employee_id", "week_start", "code").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("employee_id", "week_start").orderBy(F.col("n").desc(), F.col("code").asc())
    base = shifts.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1).select(
        "employee_id", "week_start", F.col("code").alias("base_shift")
    )
    leave_days = days.filter(F.col("code").isin(*ROSTER_LEAVE_CODES))
    j = leave_days.join(base, on=["employee_id", "week_start"], how="left")
    return j.select(
        "employee_id", "day", F.col("code").alias("old_code"),
        F.coalesce(F.col("base_shift"), F.lit("0000-0000")).alias("new_code"),
    )


def overlay_leave(days: DataFrame, requests: DataFrame) -> DataFrame:
    roster = days.filter(F.col("agent_id").isNotNull()).select("agent_id", "day", "week_start", "code")
    leave = approved_leave(requests)
    j = roster.join(leave, on=["agent_id", "day"], how="left")
    is_off = F.coalesce(F.col("code") == "OFF", F.lit(False))
    has_req = F.col("request_code").isNotNull()
    final = F.when(has_req & ~is_off, F.col("request_code")).otherwise(F.col("code"))
    j = j.withColumn("final_code", final).withColumn("conflict", has_req & is_off)
    w = Window.partitionBy("agent_id", "week_start")
    return j.select(
        "agent_id", "day", "final_code", "conflict",
        F.count(F.when(F.col("final_code") == "AL", 1)).over(w).alias("al_days"),
        F.count(F.when(F.col("final_code") == "CO", 1)).over(w).alias("co_days"),
    )


def infer_swaps(roster_weeks: DataFrame) -> DataFrame:
    """Day-by-day differences between the latest and the previous publication of a roster week."""
    pubs = roster_weeks.distinct()
    w = Window.partitionBy("employee_id", "week_start").orderBy(F.col("published_at").desc(), *[F.col(d).desc() for d in WEEKDAYS])
    ranked = pubs.withColumn("r", F.row_number().over(w)).filter(F.col("r") <= 2)
    latest = ranked.filter(F.col("r") == 1)
    prev = ranked.filter(F.col("r") == 2).select("employee_id", "week_start", *[F.col(d).alias(f"p_{d}") for d in WEEKDAYS])
    j = latest.join(prev, on=["employee_id", "week_start"], how="inner")

    def norm(c):
        return F.nullif(F.upper(F.trim(c)), F.lit(""))

    flags = [~norm(F.col(d)).eqNullSafe(norm(F.col(f"p_{d}"))) for d in WEEKDAYS]
    names = F.array_compact(F.array(*[F.when(f, F.lit(d)) for f, d in zip(flags, WEEKDAYS)]))
    n = F.size(names)
    return j.select(
        "employee_id", "week_start", F.array_join(names, ",").alias("changed_days"),
        F.when(n == 7, "Full").when(n == 0, "None").otherwise("Days").alias("kind"),
    )


def effective_shift(days: DataFrame, requests: DataFrame) -> DataFrame:
    """Roster code per agent-day after approved shift changes (a change that would overlap the
    previous day's shift moves to the next day)."""
    roster = days.filter(F.col("agent_id").isNotNull())
    changes = requests.filter((F.col("status") == "Approved") & (F.upper(F.trim(F.col("request_type"))) == "SHIFT CHANGE")
                              & F.col("agent_id").isNotNull()).select(
        "agent_id", F.col("request_date").alias("day"), normalize_code(F.col("requested_shift")).alias("new_code"), "submitted_at"
    )
    changes = dedupe_by(changes, ["agent_id", "day"], [F.col("submitted_at"), F.col("new_code")])
    prev = roster.select("agent_id", F.date_add("day", 1).alias("day"), F.col("shift_end").alias("prev_end"))
    c = changes.join(many_rows(prev), on=["agent_id", "day"], how="left")
    new_start, _, _ = shift_bounds(F.col("day"), F.col("new_code"))
    moved = F.coalesce(new_start < F.col("prev_end"), F.lit(False))
    c = c.withColumn("day", F.when(moved, F.date_add("day", 1)).otherwise(F.col("day")))
    c = dedupe_by(c.select("agent_id", "day", "new_code", "submitted_at"), ["agent_id", "day"], [F.col("submitted_at"), F.col("new_code")])
    j = roster.join(c.select("agent_id", "day", "new_code"), on=["agent_id", "day"], how="left")
    code = F.coalesce(F.col("new_code"), F.col("code"))
    start, end, paid = shift_bounds(F.col("day"), code)
    return j.select("agent_id", "day", code.alias("code"), start.alias("shift_start"), end.alias("shift_end"), paid.alias("paid_h"))


# ------------------------------------------------------------------ swaps

def swap_requests(requests: DataFrame) -> DataFrame:
    """Approved SWAP and SHIFT CHANGE rows with a non-null agent."""
    kind = F.upper(F.trim(F.col("request_type")))
    return requests.filter((F.col("status") == "Approved") & F.col("agent_id").isNotNull() & kind.isin("SWAP", "SHIFT CHANGE")).select(
        F.col("request_date").alias("day"),
        "agent_id",
        kind.alias("kind"),
        "partner_agent_id",
        normalize_code(F.col("requested_shift")).alias("requested_code"),
        "submitted_at",
    )


def swap_chains(requests: DataFrame) -> DataFrame:
    swaps = swap_requests(requests).filter((F.col("kind") == "SWAP") & F.col("partner_agent_id").isNotNull())
    comps = connected_components(swaps, ["day"], "agent_id", "partner_agent_id")
    sizes = comps.groupBy("day", "component").agg(F.count(F.lit(1)).alias("size"))
    named = swaps.select("day", F.explode(F.array_distinct(F.array("agent_id", "partner_agent_id"))).alias("node"))
    steps = named.groupBy("day", "node").agg(F.count(F.lit(1)).alias("steps"))
    out = comps.join(sizes, on=["day", "component"]).join(steps, on=["day", "node"], how="left")
    return out.select(
        F.col("day").alias("request_date"), F.col("node").alias("agent_id"),
        F.col("component").alias("component_id"), "size", F.coalesce(F.col("steps"), F.lit(0)).cast("long").alias("steps"),
    )


#: The order in which one day's requests apply.
REQUEST_ORDER = ["submitted_at", "agent_id", "kind", "partner_agent_id", "requested_code"]

_APPLY_SCHEMA = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("code_before", T.StringType()),
    T.StructField("code_after", T.StringType()),
])


def _apply_group(reqs: pd.DataFrame, roster: pd.DataFrame) -> pd.DataFrame:
    """Applies one connected group's requests of one day in submission order."""
    if reqs.empty or roster.empty:
        return pd.DataFrame(columns=[f.name for f in _APPLY_SCHEMA.fields])
    day = roster["day"].iloc[0]
    before = dict(zip(roster["agent_id"].astype("int64"), roster["code"]))
    cur = dict(before)
    touched = set()
    reqs = reqs.sort_values(REQUEST_ORDER, kind="mergesort")
    for r in reqs.itertuples(index=False):
        a = int(r.agent_id)
        if r.kind == "SWAP":
            if pd.isna(r.partner_agent_id):
                continue
            b = int(r.partner_agent_id)
            if a not in cur or b not in cur:
                continue
            cur[a], cur[b] = cur[b], cur[a]
            touched.update((a, b))
        else:
            if a not in cur:
                continue
            cur[a] = None if pd.isna(r.requested_code) else r.requested_code
            touched.add(a)
    rows = [(a, day, before[a], cur[a]) for a in sorted(touched)]
    return pd.DataFrame(rows, columns=[f.name for f in _APPLY_SCHEMA.fields])


def apply_swaps(days: DataFrame, requests: DataFrame) -> DataFrame:
    """Roster days touched by approved swaps and shift changes, before and after, in submission order.

    Requests of one day are grouped by connected component of the agents they
    name; each group is applied in order by ``cogroup().applyInPandas``, so only
    agents that interact share a task.
    """
    reqs = swap_requests(requests)
    edges = reqs.select("day", "agent_id", F.coalesce(F.col("partner_agent_id"), F.col("agent_id")).alias("partner"))
    comps = connected_components(edges, ["day"], "agent_id", "partner")
    r = reqs.join(comps.withColumnRenamed("node", "agent_id"), on=["day", "agent_id"])
    own = comps.select(F.col("day").alias("day"), F.col("node").alias("agent_id"), F.col("component").alias("component"))  # cogroup needs columns of its own
    roster = days.filter(F.col("agent_id").isNotNull()).select("agent_id", "day", "code").join(own, on=["day", "agent_id"])
    return (
        r.groupBy("day", "component")
        .cogroup(roster.groupBy("day", "component"))
        .applyInPandas(_apply_group, schema=_APPLY_SCHEMA)
    )


def _replay(steps: pd.DataFrame, roster: pd.DataFrame) -> pd.DataFrame:
    """Every agent's code before and after each step of one connected group on one day."""
    out = []
    held = dict(zip(roster["agent_id"], roster["code"]))
    for r in steps.sort_values("step").itertuples(index=False):
        if r.kind == "SWAP":
            a, b = int(r.agent_id), int(r.partner_agent_id)
            out += [(r.day, r.step, x, r.kind, y, held[x], held[y]) for x, y in dict([(a, b), (b, a)]).items()]
            held[a], held[b] = held[b], held[a]
        else:
            new = None if pd.isna(r.requested_code) else r.requested_code
            out.append((r.day, r.step, int(r.agent_id), r.kind, None, held[r.agent_id], new))
            held[r.agent_id] = new
    return pd.DataFrame(out, columns=["day", "step", "agent_id", "request_type", "other_agent_id", "code_before", "code_after"]).astype({"other_agent_id": "Int64"})


def swap_steps(days: DataFrame, requests: DataFrame) -> DataFrame:
    """Every applied swap and shift change in order, with each agent's code before and after it.

    Steps number the day's applied requests. A request that names an agent without a roster row that day is skipped. As
    in ``apply_swaps``, only agents who trade with one another that day share a task.
    """
    roster = dedupe_by(days.where("agent_id is not null").select("agent_id", "day", "code", "employee_id"), ["agent_id", "day"], [F.col("employee_id"), F.col("code")]).drop("employee_id")
    asked = swap_requests(requests).where("kind != 'SWAP' or partner_agent_id is not null")
    asked = asked.withColumn("partner", F.when(F.col("kind") == "SWAP", F.col("partner_agent_id")).otherwise(F.col("agent_id")))
    on_roster = roster.select("day", "agent_id")
    applied = asked.join(on_roster, ["day", "agent_id"], "left_semi").join(on_roster.withColumnRenamed("agent_id", "partner"), ["day", "partner"], "left_semi")
    applied = stored(applied.withColumn("step", F.row_number().over(Window.partitionBy("day").orderBy(*REQUEST_ORDER))))
    groups = stored(connected_components(applied, ["day"], "agent_id", "partner").withColumnRenamed("node", "agent_id"))
    steps = applied.join(groups, ["day", "agent_id"])
    own = groups.select(*(F.col(c).alias(c) for c in groups.columns))  # cogroup needs columns of its own
    held = roster.join(own, ["day", "agent_id"])
    schema = "day date, step int, agent_id long, request_type string, other_agent_id long, code_before string, code_after string"
    return steps.groupBy("day", "component").cogroup(held.groupBy("day", "component")).applyInPandas(_replay, schema)


def master_roster(days: DataFrame, employees: DataFrame, gap_days: int = 7) -> DataFrame:
    """One continuous roster per employee, from their first rostered week to the last week of all rosters.

    A week without a row counts as blank. An exit that the roster states, or ``gap_days`` blanks or more at its end, gives TERM until
    the next code. Other blanks become OFF for agents; those before the first code and those of staff without an agent id stay
    blank. A missing e-mail is taken from HR.
    """
    leaves = F.contains(F.col("code"), F.lit("TERM"))
    worked = F.when(F.col("code").isNotNull() & ~leaves, F.col("day"))
    newest = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("day"))).alias(f"own_{c}")
    people = days.groupBy("employee_id").agg(
        F.min("day").alias("start_day"), F.min(worked).alias("first_day"), F.max(worked).alias("last_day"), newest("agent_id"), newest("email")
    )
    end_day = days.agg(F.max("day")).scalar()
    hr = employees.distinct().groupBy("employee_id").agg(F.max(F.lower(F.trim("email"))).alias("hr_email"))
    spine = people.join(hr, "employee_id", "left").withColumn("end_day", end_day).withColumn("day", F.explode(F.sequence("start_day", "end_day")))
    j = spine.join(days.select("employee_id", "day", "agent_id", "email", F.when(leaves, "TERM").otherwise(F.col("code")).alias("code")), ["employee_id", "day"], "left")
    j = j.withColumn("agent_id", F.coalesce("agent_id", "own_agent_id"))
    person = Window.partitionBy("employee_id")
    newest_code = F.last("code", ignorenulls=True).over(person.orderBy("day"))
    gone = (F.col("day") > F.col("last_day")) & (F.datediff("end_day", "last_day") >= gap_days)
    code = (
        F.when(F.col("code").isNotNull(), F.col("code"))
        .when(gone | (newest_code == "TERM"), "TERM")
        .when((F.col("day") > F.col("first_day")) & F.col("agent_id").isNotNull(), "OFF")
    )
    left = (F.col("code") == "TERM") & (F.col("last_day").isNull() | (F.col("day") > F.col("last_day")))
    return j.withColumn("code", code).select(
        "employee_id", "agent_id", F.coalesce(F.lower(F.trim(F.coalesce("email", "own_email"))), F.col("hr_email")).alias("email"), "day", "code",
        F.min(F.when(left, F.col("day"))).over(person).alias("termination_date"),
    )


def roster_trace(days: DataFrame, requests: DataFrame) -> DataFrame:
    """Code of every agent-day after each stage: raw, restored base shift, swaps applied,
    leave overlaid, and the final code."""
    raw = days.filter(F.col("agent_id").isNotNull()).select("employee_id", "agent_id", "day", F.col("code").alias("raw_code"))
    restored = restore_base_shift(days).select("employee_id", "day", F.col("new_code").alias("restored_code"))
    base = days.join(restored, ["employee_id", "day"], "left").withColumn("code", F.coalesce("restored_code", "code"))
    swapped = apply_swaps(base, requests).select("agent_id", "day", F.col("code_after").alias("swapped_code"))
    leave = approved_leave(requests)
    j = raw.join(restored, on=["employee_id", "day"], how="left").join(swapped, on=["agent_id", "day"], how="left").join(
        leave, on=["agent_id", "day"], how="left"
    )
    after_restore = F.coalesce(F.col("restored_code"), F.col("raw_code"))
    after_swaps = F.when(F.col("swapped_code").isNotNull(), F.col("swapped_code")).otherwise(after_restore)
    is_off = F.coalesce(after_swaps == "OFF", F.lit(False))
    after_leave = F.when(F.col("request_code").isNotNull() & ~is_off, F.col("request_code")).otherwise(after_swaps)
    return j.select(
        "agent_id", "day", "raw_code", after_restore.alias("restored_code"), after_swaps.alias("swapped_code"),
        after_leave.alias("leave_code"), after_leave.alias("final_code"),
    )
