"""A stored table that grows by loads, each switched in whole.

A load writes its rows to folders of its own and then adds its line to a record of all loads. Readers take the rows of
recorded loads only, so a load that stops midway changes nothing. The record also names the exports that a load
held: an export that is loaded again replaces its own rows and no others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.sources.sinks import period_column, stored_table


class Loads:
    """The table in ``folder``: ``rows`` by month and load, and ``record`` with one line per load and export."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def record(self) -> DataFrame | None:
        """Lines of all loads, the newest of every export; None before the first load."""
        lines = stored_table(self.spark, f"{self.folder}/record")
        if lines is None:
            return None
        newest = lines.groupBy("export").agg(F.max("load_no").alias("load_no"))
        return lines.join(newest, ["export", "load_no"])

    def rows(self) -> DataFrame | None:
        """Rows of the loads in force, with their ``month`` and ``load``; None before the first load."""
        record = self.record()
        if record is None or (rows := stored_table(self.spark, f"{self.folder}/rows")) is None:
            return None
        return rows.join(record.select("load").distinct(), "load", "left_semi")

    def add(self, rows: DataFrame, date_col: str, lines: DataFrame) -> None:
        """Stores ``rows`` by the month of ``date_col``, then the record's ``lines``, one for each ``export`` held.

        Rows without a date have a month of their own. Nothing that is stored already is touched.
        """
        load, last = f"load-{uuid.uuid4().hex}", self.record()
        number = 1 + ((last.agg(F.max("load_no")).first()[0] or 0) if last is not None else 0)
        placed = rows.withColumns({"month": period_column(F.col(date_col), "month"), "load": F.lit(load)})
        placed.hint("rebalance", "month").write.mode("append").partitionBy("month", "load").parquet(f"{self.folder}/rows")
        lines.withColumns({"load": F.lit(load), "load_no": F.lit(number)}).coalesce(1).write.mode("append").parquet(f"{self.folder}/record")
