"""Contact, survey and KPI jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.jobs.common import Workforce
from rotaflow.plans import contacts as C
from rotaflow.plans import adherence, fact, groupings, kpis
from rotaflow.plans.headcount import DEFAULT_SPAN, Span, headcount_days
from rotaflow.sources.scratch import new_folder
from rotaflow.sources.sinks import write_periods
from rotaflow.sources.tables import Tables


def contact_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow-up, short, long, hold and transfer flags per contact row."""
    return C.contact_flags(Tables(spark, tables_dir).contacts)


def delayed_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle time beyond the grace, banded, with closure counts per agent and day."""
    return C.delayed_closure(Tables(spark, tables_dir).contacts)


def nps_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoter, detractor and neutral counts per surveyed contact row."""
    return C.nps_counts(Tables(spark, tables_dir).contacts)


def apportion_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation's survey offer divided among its agent rows."""
    return C.apportion_offers(Tables(spark, tables_dir).contacts)


def duet_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delight, usability, ease, trust and DUET per conversation."""
    return C.duet_scores(Tables(spark, tables_dir).survey_responses)


def survey_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolved flag and cleaned comment per conversation."""
    return C.survey_answers(Tables(spark, tables_dir).survey_responses)


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return kpis.kpi_summary(t.contacts, t.survey_responses, t.employees)


def kpi_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs per LOB and week."""
    return _summary(spark, tables_dir)


def target_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target, weight, attainment and met flag per LOB, week and metric."""
    return kpis.target_attainment(_summary(spark, tables_dir), Tables(spark, tables_dir).kpi_settings)


def score_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score 0-3 per LOB, week and metric from the band set in force."""
    return kpis.score_bands(_summary(spark, tables_dir), Tables(spark, tables_dir).kpi_settings)


def weighted_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted attainment, weighted score and level per LOB and week."""
    return kpis.weighted_scorecard(_summary(spark, tables_dir), Tables(spark, tables_dir).kpi_settings)


def weighted_scorecard_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted scorecard per LOB and week with the bonus for beaten targets and the level reached."""
    return kpis.scorecard_levels(_summary(spark, tables_dir), Tables(spark, tables_dir).kpi_settings)


def quarterly_aht_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AHT per LOB and quarter and the next quarter's target."""
    t = Tables(spark, tables_dir)
    return kpis.quarterly_targets(t.contacts, t.employees)


def nps_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPS per agent and month in fixed tiers."""
    return kpis.nps_tiers(Tables(spark, tables_dir).contacts)


def handle_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile handle time per LOB and day."""
    t = Tables(spark, tables_dir)
    return kpis.handle_time_quantiles(t.contacts, t.employees)


def _span(contacts: DataFrame) -> Span:
    """All business dates of the contacts; those of a night shift lie a day before."""
    first, last = contacts.agg(F.date_sub(F.min("joined").cast("date"), 1), F.max("joined").cast("date")).first()
    return Span(first, last) if first else DEFAULT_SPAN


def contact_fact_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide contact fact with headcount, lifecycle, shift, survey and flag columns."""
    w = Workforce(spark, tables_dir)
    t = w.t
    hc = headcount_days(t.employees, t.staffing_changes, _span(t.contacts))
    return fact.contact_fact(t.contacts, t.survey_responses, t.employees, hc, w.schedule_days)


def write_contact_fact(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes the contact fact by month; stored contacts that the input doesn't have stay."""
    write_periods(contact_fact_build(spark, tables_dir), out_path, "business_date", period="month", keys=C.CONTACT_KEY)


def contact_arrival_state(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """What each agent was doing when a contact reached them."""
    w = Workforce(spark, tables_dir, typed_states)
    return C.arrival_states(w.t.contacts, w.states)


def write_kpi_partials(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Writes the table from which ``groupings.kpis_by`` answers any grouping, by month."""
    t = Tables(spark, tables_dir)
    rows = groupings.kpi_partials(t.contacts, t.employees)
    write_periods(rows, out_path, "month", period="month", partition_col="stored_month", keys=["conversation_id", *groupings.DIMENSIONS])


def kpi_by_grouping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contact KPIs from the whole centre to one agent's month, all from one stored table."""
    folder = new_folder(spark)
    write_kpi_partials(spark, tables_dir, folder)
    return groupings.kpis_by(spark.read.parquet(folder))


def team_month_review(spark: SparkSession, tables_dir: str, typed_states: str | None = None) -> DataFrame:
    """Monthly review of every team lead's team."""
    w = Workforce(spark, tables_dir, typed_states)
    slots = adherence.slot_adherence(w.schedule_slots, w.activity_slots, w.employees)
    return groupings.team_month_review(slots, w.t.contacts, w.employees, headcount_days(w.employees, w.t.staffing_changes))
