"""Exact duplicates, with the frequent texts split off before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.sources.scratch import stored

#: Deleted before texts are compared: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """One row per document: the row that stays of its group of equal texts, the group's size and the text's digest.

    Texts are equal when they agree after white space is deleted. The longest original stays, then the smallest id.

    A Misra-Gries summary names every digest that holds more than ``support`` of the rows, at most ``1 / support`` of
    them. Their groups are counted exactly and the winners broadcast, so rows of a frequent text never meet in a
    shuffle; the rest is grouped and joined by digest.

    A null text counts as empty, and all empty texts form one group. Rows that share an id are rows of their own;
    if the kept id repeats, each of its rows is kept. An empty table gives no rows. Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(
        F.col(id_col).alias("doc_id"),
        F.char_length(text).cast("long").alias("length"),
        F.sha2(F.translate(text, WHITE_SPACE, ""), 256).alias("text_sha256"),
    ))
    frequent = rows.stat.freqItems(["text_sha256"], support).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = F.broadcast(_winners(rows.join(F.broadcast(frequent), "text_sha256", "left_semi")))
    rest = rows.join(winners, "text_sha256", "left_anti")
    both = rows.join(winners, "text_sha256").unionByName(rest.join(_winners(rest), "text_sha256"))
    return both.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def _winners(rows: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id"))
    return rows.groupBy("text_sha256").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("group_size"))


def document_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
