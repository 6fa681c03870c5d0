"""KPIs and scorecards per LOB and week, with dated targets and score bands.

Measures are computed once per group from the distinct contact rows and then
compared with the KPI setting in force on the group's last day. The settings
table is a small dated dimension of fixed size (LOBs x metrics x revisions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotaflow.plans import contacts as C

LOWER_IS_BETTER = ("AHT", "LC")
SCORED_METRICS = {"AHT": "aht", "NPS": "nps", "DUET": "duet", "LC": "long_rate"}


def kpi_summary(contacts: DataFrame, survey: DataFrame, employees: DataFrame, period: str = "week") -> DataFrame:
    """Volume, AHT, NPS, resolution, contact-flag rates and DUET per LOB and period."""
    rows = C.with_lob(C.distinct_contacts(contacts), employees)
    rows = rows.withColumn("week_start", F.trunc(F.col("joined").cast("date"), period))
    flags = rows.select("*", *C.flag_columns(), *C.nps_columns())
    keys = ["lob", "week_start"]
    base = flags.groupBy(*keys).agg(
        F.count_distinct("conversation_id").alias("volume"),
        F.avg(F.col("long").cast("double")).alias("long_rate"),
        F.avg(F.col("short").cast("double")).alias("short_rate"),
        F.avg(F.col("long_hold").cast("double")).alias("hold_rate"),
        F.avg(F.col("transferred").cast("double")).alias("transfer_rate"),
    )
    per_conv = rows.groupBy(*keys, "conversation_id").agg(F.max("handle_s").alias("conv_handle_s"))
    answers = C.survey_answers(survey).select("conversation_id", F.coalesce("resolved", F.lit(False)).alias("resolved"))
    per_conv = per_conv.join(answers, on="conversation_id", how="left")
    per_conv = per_conv.join(C.duet_scores(survey).select("conversation_id", "duet"), on="conversation_id", how="left")
    conv = per_conv.groupBy(*keys).agg(
        F.avg("conv_handle_s").alias("aht"),
        F.count_if(F.col("resolved")).alias("__res_yes"),
        F.count(F.col("resolved")).alias("__res_n"),
        F.avg("duet").alias("duet"),
    )
    # NPS sums come from the per-contact counts (one row per contact key)
    surveyed = C.with_lob(C.keyed_contacts(contacts), employees).filter(F.col("surveys") > 0)
    nps = surveyed.withColumn("week_start", F.trunc(F.col("joined").cast("date"), period)).select(
        *keys, "surveys", *C.nps_columns()).groupBy(*keys).agg(
        F.sum("promoters").alias("__p"), F.sum("detractors").alias("__d"), F.sum("surveys").alias("__s"))
    j = base.join(conv, on=keys, how="left").join(nps, on=keys, how="left")
    return j.select(
        "lob", "week_start", "volume", "aht",
        F.when(F.col("__s") > 0, (F.col("__p") - F.col("__d")) / F.col("__s")).alias("nps"),
        F.when(F.col("__res_n") > 0, F.col("__res_yes") / F.col("__res_n")).alias("resolved_rate"),
        "long_rate", "short_rate", "hold_rate", "transfer_rate", F.col("duet").cast("double").alias("duet"),
    )


def kpi_long(summary: DataFrame) -> DataFrame:
    """Scored metrics in long form: ``lob, week_start, metric, value``."""
    stack = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).cast("double").alias("value")) for m, c in SCORED_METRICS.items()])
    return summary.select("lob", "week_start", F.inline(stack))


def settings_in_force(values: DataFrame, settings: DataFrame) -> DataFrame:
    """The KPI setting of each row's LOB and metric with the latest effective date on or before the week's Sunday."""
    s = settings.distinct().select(
        "lob", "metric", "effective_date", "target", "weight", "band_lower", "band_score"
    )
    j = values.join(s, on=["lob", "metric"], how="left").filter(
        F.col("effective_date").isNull() | (F.col("effective_date") <= F.date_add("week_start", 6))
    )
    keys = ["lob", "week_start", "metric"]
    picked = j.groupBy(*keys).agg(
        F.max_by(F.struct("target", "weight", "band_lower", "band_score"), F.col("effective_date")).alias("s")
    )
    return values.join(picked, on=keys, how="left").select(
        *values.columns, F.col("s.target").alias("target"), F.col("s.weight").alias("weight"),
        F.col("s.band_lower").alias("band_lower"), F.col("s.band_score").alias("band_score"),
    )


def attainment(value: Column, target: Column, metric: Column) -> Column:
    lower = metric.isin(*LOWER_IS_BETTER)
    ratio = F.when(lower, F.when(value != 0, target / value)).otherwise(F.when(target != 0, value / target))
    # least() skips nulls, so a zero divisor must stay null explicitly
    return F.when(value.isNull() | target.isNull() | ratio.isNull(), F.lit(None)).otherwise(F.least(F.lit(1.0), ratio))


def target_attainment(summary: DataFrame, settings: DataFrame) -> DataFrame:
    d = settings_in_force(kpi_long(summary), settings)
    att = attainment(F.col("value"), F.col("target"), F.col("metric"))
    return d.select("lob", "week_start", "metric", "value", "target", "weight", att.alias("attainment"), (att >= 1).alias("met"))


def band_score(value: Column, lowers: Column, scores: Column) -> Column:
    """Score of the band with the greatest lower bound at or below ``value``; null below all bands."""
    pairs = F.arrays_zip(lowers.alias("lo"), scores.alias("sc"))
    eligible = F.filter(pairs, lambda p: p["lo"] <= value)
    best = F.array_max(F.transform(eligible, lambda p: F.struct(p["lo"].alias("lo"), p["sc"].alias("sc"))))
    return F.when(value.isNull() | lowers.isNull(), F.lit(None)).otherwise(best.getField("sc"))


def score_bands(summary: DataFrame, settings: DataFrame) -> DataFrame:
    d = settings_in_force(kpi_long(summary), settings)
    return d.select("lob", "week_start", "metric", "value", band_score(F.col("value"), F.col("band_lower"), F.col("band_score")).cast("int").alias("score"))


@dataclass(frozen=True)
class LevelGrid:
    """Weighted score thresholds for the scorecard level, highest first."""

    levels: tuple = ((2.5, "Exceeds"), (1.75, "Meets"), (1.0, "Developing"), (0.0, "Below"))
    over_target_bonus: float = 0.5


DEFAULT_GRID = LevelGrid()


def weighted_scorecard(summary: DataFrame, settings: DataFrame, grid: LevelGrid = DEFAULT_GRID) -> DataFrame:
    """Per LOB and week: weighted attainment, weighted score (with a bonus when a target is beaten),
    volume-weighted score across LOBs of the week, mean attainment and a level."""
    d = settings_in_force(kpi_long(summary), settings)
    att = attainment(F.col("value"), F.col("target"), F.col("metric"))
    sc = band_score(F.col("value"), F.col("band_lower"), F.col("band_score"))
    beaten = F.when(F.col("metric").isin(*LOWER_IS_BETTER), F.col("value") < F.col("target")).otherwise(F.col("value") > F.col("target"))
    points = sc + F.when(F.coalesce(beaten, F.lit(False)), grid.over_target_bonus).otherwise(0.0)
    d = d.select("lob", "week_start", "weight", att.alias("att"), points.alias("pts"))
    w = F.col("weight")
    per = d.groupBy("lob", "week_start").agg(
        (F.sum(F.when(F.col("att").isNotNull(), F.col("att") * w)) / F.sum(F.when(F.col("att").isNotNull(), w))).alias("weighted_attainment"),
        (F.sum(F.when(F.col("pts").isNotNull(), F.col("pts") * w)) / F.sum(F.when(F.col("pts").isNotNull(), w))).alias("weighted_score"),
        F.avg("att").alias("mean_attainment"),
        F.count(F.col("att")).alias("metrics_scored"),
    )
    per = per.join(summary.select("lob", "week_start", "volume"), on=["lob", "week_start"], how="left")
    wk = Window.partitionBy("week_start")
    vol_w = F.sum(F.col("weighted_score") * F.col("volume")).over(wk) / F.sum(F.when(F.col("weighted_score").isNotNull(), F.col("volume"))).over(wk)
    level = None
    for lo, name in grid.levels:
        level = F.when(F.col("weighted_score") >= lo, name) if level is None else level.when(F.col("weighted_score") >= lo, name)
    return per.select(
        "lob", "week_start", "volume", "weighted_attainment", "weighted_score", "mean_attainment", "metrics_scored",
        vol_w.alias("week_volume_weighted_score"), level.alias("level"),
    )


#: Least weighted attainment of each scorecard level.
LEVELS = ((0.0, "Starter"), (0.25, "Bronze"), (0.4, "Silver"), (0.5, "Gold"), (0.6, "Platinum"))


def scorecard_levels(summary: DataFrame, settings: DataFrame, levels=LEVELS) -> DataFrame:
    """Weighted attainment and score per LOB and week, the score with a bonus for beating targets, and the level reached.

    The bonus is the share of the target by which it was beaten. Metrics without a value, score or weight add nothing;
    a sum without any term is null.
    """
    d = settings_in_force(kpi_long(summary), settings)
    value, target, weight, metric = (F.col(c) for c in ("value", "target", "weight", "metric"))
    beaten = F.when(metric.isin(*LOWER_IS_BETTER), target - value).otherwise(value - target) / target
    bonus = F.when(target > 0, F.greatest(beaten, F.lit(0.0))).otherwise(0.0)
    score = band_score(value, F.col("band_lower"), F.col("band_score"))
    per = d.groupBy("lob", "week_start").agg(
        F.sum(attainment(value, target, metric) * weight).alias("weighted_attainment"),
        F.sum(score * weight).alias("weighted_score"),
        F.sum(F.when(value.isNotNull(), (F.coalesce(score, F.lit(0)) + bonus) * F.coalesce(weight, F.lit(0.0)))).alias("bonus_score"),
    )
    level = F.lit(None).cast("string")
    for least, name in sorted(levels):
        level = F.when(F.round("weighted_attainment", 9) >= round(least, 9), name).otherwise(level)
    return per.withColumn("level", level)


def quarterly_targets(contacts: DataFrame, employees: DataFrame, factor: float = 0.95) -> DataFrame:
    rows = C.with_lob(C.distinct_contacts(contacts), employees)
    q = rows.groupBy("lob", F.trunc(F.col("joined").cast("date"), "quarter").alias("quarter_start")).agg(
        (F.sum("handle_s") / F.sum("handles")).alias("aht")
    )
    w = Window.partitionBy("lob").orderBy("quarter_start")
    return q.withColumn("target", F.lag("aht").over(w) * factor)


def nps_tiers(contacts: DataFrame, cuts=((75, "Q1"), (50, "Q2"), (25, "Q3"))) -> DataFrame:
    rows = C.keyed_contacts(contacts).withColumn("month", F.trunc(F.col("joined").cast("date"), "month"))
    d = rows.select("email", "month", "surveys", *C.nps_columns())
    surveyed = F.col("surveys") > 0
    g = d.groupBy("email", "month").agg(
        F.sum(F.when(surveyed, F.col("promoters"))).alias("p"),
        F.sum(F.when(surveyed, F.col("detractors"))).alias("d"),
        F.sum(F.when(surveyed, F.col("surveys"))).alias("s"),
    )
    nps = F.when(F.col("s") > 0, 100.0 * (F.col("p") - F.col("d")) / F.col("s"))
    g = g.withColumn("nps", nps)
    tier = None
    for lo, name in cuts:
        tier = F.when(F.col("nps") >= lo, name) if tier is None else tier.when(F.col("nps") >= lo, name)
    tier = F.when(F.col("nps").isNull(), F.lit(None)).otherwise(tier.otherwise("Q4"))
    return g.select("email", "month", "nps", tier.alias("tier"))


def handle_time_quantiles(contacts: DataFrame, employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile handle time per LOB and day (rank error about 1/accuracy)."""
    rows = C.with_lob(C.distinct_contacts(contacts), employees)
    q = F.percentile_approx("handle_s", [0.5, 0.9], accuracy)
    return rows.groupBy("lob", F.col("joined").cast("date").alias("date")).agg(q.alias("q")).select(
        "lob", "date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
