"""Choosing rows by id without moving the texts of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Classes that ids are hashed into: the largest number of rows that is broadcast.
CLASSES = 1 << 21


def _split(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    label = F.pmod(F.xxhash64(key), F.lit(CLASSES)).cast("int")
    labels = ids.select(label.alias("__class")).distinct()
    return rows.withColumn("__class", label).join(F.broadcast(labels), "__class", how).drop("__class")


def perhaps_in(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """All rows whose id is in ``ids``, and few others: a first sieve before a join that shuffles."""
    return _split(rows, ids, key, "left_semi")


def without(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose id isn't in ``ids``. Only those that the sieve can't tell are shuffled; null ids stay."""
    doubtful = perhaps_in(rows, ids, key).join(ids.select(key), key, "left_anti").select(rows.columns)
    return _split(rows, ids, key, "left_anti").select(rows.columns).unionByName(doubtful)
