"""Mailbox reports: exit notices and how many messages each folder gets.

Messages are a table ``folder, received, sender, subject, attachments`` with one row per message; ``attachments`` lists file names.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rotaflow.operators.relational import densify
from rotaflow.sources.sinks import write_csv_report

EXIT_NOTICE = "Exit Notice & Account Removal"
PROJECTIONS = "Schedule Projections"
#: An employee id in a subject: 8 to 10 digits that touch no further digit.
ID_PATTERN = r"(?<!\d)\d{8,10}(?!\d)"


def _phrase(text: str) -> str:
    """Pattern for ``text`` in any case."""
    return f"(?iu){re.escape(text)}"


def exit_notices(messages: DataFrame, notice: str = EXIT_NOTICE) -> DataFrame:
    """``received, sender, employee_id, name, subject`` of every exit notice, so that the leaver's accounts can be removed.

    Replies and forwards are left out. The name is what a subject says before the id, besides the notice itself, in upper case;
    id and name are null where a subject has none. A notice that was sent twice is listed twice.
    """
    subject = F.col("subject")
    before_id = F.regexp_replace(subject, f"(?s){ID_PATTERN}.*", "")
    words = F.regexp_replace(F.regexp_replace(before_id, _phrase(notice), ""), _phrase("EID:"), "")
    letters = F.regexp_replace(F.regexp_replace(words, r"(?U)[^\p{L}\p{M}\s]", ""), r"(?U)\s+", " ")
    return messages.where(subject.rlike(_phrase(notice)) & ~subject.rlike("(?i)^(re|fw):")).select(
        "received", "sender", F.nullif(F.regexp_extract(subject, ID_PATTERN, 0), F.lit("")).cast("bigint").alias("employee_id"),
        F.nullif(F.upper(F.trim(letters)), F.lit("")).alias("name"), "subject",
    )


def brings_file(phrase: str, endings: tuple[str, ...]) -> Column:
    """Whether the subject holds ``phrase`` and an attachment's name has one of ``endings``, in any case; false for nulls."""
    names = "|".join(re.escape(e) for e in endings)
    attached = F.exists("attachments", lambda name: F.coalesce(name.rlike(rf"(?i)({names})\z"), F.lit(False)))
    return F.coalesce(F.col("subject").rlike(_phrase(phrase)) & attached, F.lit(False))


def message_volume(messages: DataFrame, phrase: str = PROJECTIONS, endings: tuple[str, ...] = (".xlsx", ".csv")) -> DataFrame:
    """``folder, day, messages, projections``: messages per folder and day, and those that bring a schedule projection file.

    Every folder has a row for every day on which any folder got a message. Messages without a folder or a time count under null.
    """
    counts = messages.groupBy("folder", F.to_date("received").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(brings_file(phrase, endings)).alias("projections")
    )
    days = messages.agg(F.array_sort(F.collect_set(F.to_date("received")))).scalar()
    zero = F.lit(0).cast("bigint")
    grid = densify(messages.select("folder").distinct(), {"day": days}).select("folder", "day", zero.alias("messages"), zero.alias("projections"))
    return counts.unionByName(grid).groupBy("folder", "day").agg(F.sum("messages").alias("messages"), F.sum("projections").alias("projections"))


def volume_matrix(volume: DataFrame) -> DataFrame:
    """Message counts with one row per folder and one column per day."""
    return volume.where("day is not null").groupBy("folder").pivot("day").agg(F.first("messages")).orderBy("folder")


def write_volume_matrix(messages: DataFrame, out_path: str) -> None:
    """Writes the folder-by-day matrix as a CSV report."""
    write_csv_report(volume_matrix(message_volume(messages)), out_path)
