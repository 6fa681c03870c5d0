"""Which HR record represents an employee, an e-mail or a WFM agent id.

The HR export can hold an employee twice (an older Inactive record from another
LOB and a current Active one) plus exact repeats. Every job resolves this the
same way: an Active record beats an Inactive one, then the latest export wins,
then the greater LOB text, so results never depend on file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.functions.text import email_key
from rotaflow.operators.relational import dedupe_by


def _active_rank() -> Column:
    return F.when(F.col("status") == "Active", 1).otherwise(0)


def distinct_records(employees: DataFrame) -> DataFrame:
    """Exact repeated HR rows count once."""
    return employees.distinct()


def current_records(employees: DataFrame) -> DataFrame:
    """One HR record per ``employee_id``: Active first, then latest ``exported_at``, then greater LOB."""
    recs = distinct_records(employees).filter(F.col("employee_id").isNotNull())
    return dedupe_by(
        recs,
        ["employee_id"],
        [_active_rank(), F.col("exported_at"), F.col("last_working_day"), F.col("lob"), F.col("email"), F.col("agent_id")],
    )


def directory_by_email(employees: DataFrame) -> DataFrame:
    """One record per trimmed, lower-cased e-mail: Active first, latest export, larger id.

    Columns: ``email_key, employee_id, agent_id, site, lob, role, status``.
    """
    recs = distinct_records(employees).withColumn("email_key", email_key(F.col("email")))
    recs = recs.filter(F.col("email_key").isNotNull())
    picked = dedupe_by(
        recs.select("email_key", "employee_id", "agent_id", "site", "lob", "role", "status", "exported_at"),
        ["email_key"],
        [_active_rank(), F.col("exported_at"), F.col("employee_id"), F.col("lob")],
    )
    return picked.drop("exported_at")


def directory_by_agent(employees: DataFrame) -> DataFrame:
    """One record per WFM ``agent_id``: Active first, latest export, larger employee id.

    Columns: ``agent_id, employee_id, email_key, site, lob, status``.
    """
    recs = distinct_records(employees).filter(F.col("agent_id").isNotNull())
    recs = recs.withColumn("email_key", email_key(F.col("email")))
    picked = dedupe_by(
        recs.select("agent_id", "employee_id", "email_key", "site", "lob", "status", "exported_at"),
        ["agent_id"],
        [_active_rank(), F.col("exported_at"), F.col("employee_id"), F.col("lob")],
    )
    return picked.drop("exported_at")


def lob_by(employees: DataFrame, key: str) -> DataFrame:
    """The LOB of each ``email`` or ``agent_id``: an Active record first, then the latest last working day, then the smallest LOB."""
    value = email_key(F.col("email")) if key == "email" else F.col(key)
    order = F.struct(-_active_rank(), -F.unix_date(F.coalesce("last_working_day", F.lit("0001-01-01").cast("date"))), F.col("lob").alias("lob"))
    return employees.select(value.alias(key), order.alias("o")).where(F.col(key).isNotNull()).groupBy(key).agg(F.min("o")["lob"].alias("lob"))
