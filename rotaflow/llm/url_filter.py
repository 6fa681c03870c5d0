"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Host and path of a rule, and what it says.
PAGE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """One row per input row: ``(page_id, host, path, rule, verdict)``.

    ``rules`` has ``host, path, verdict``. A rule fits its host and all subdomains where the path starts with the
    rule's. The longest rule wins, then the one with the longer host, then ``block``. Without a rule the verdict is ``default``.

    Each distinct host and path is expanded into host suffixes joined with path prefixes, of the lengths that occur
    in the rules. Expressions meet the rules on four bytes of their SHA-256; the full digest then confirms the match.
    Rules may be as many as the URLs: Spark broadcasts them only when it finds them small.

    Null URLs and those without ``://`` have an empty host and path. Repeated rows are all answered, an empty table
    or an empty rule list is no error, and other columns are ignored.
    """
    found = lambda k: F.coalesce(F.regexp_extract(url_col, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    pages = urls.select(F.col(id_col).alias("page_id"), F.translate(found(1), string.ascii_uppercase, string.ascii_lowercase).alias("host"), found(2).alias("path"))
    rule = F.concat("host", "path")
    known = rules.select(rule.alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("cut"), F.length("host").alias("host_length"), "verdict")
    best = F.max(F.struct(F.length("rule").alias("size"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict"))
    # a few label counts times the distinct path lengths: bounded by the longest host and path, not by the number of rules
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.cut).alias("cut")) for r in known.select("labels", "cut").distinct().collect()]
    if not shapes:
        return pages.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    parts = pages.where("host <> ''").select("host", "path").distinct()
    fits = lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["cut"] <= F.length("path"))
    spread = parts.select("host", "path", F.explode(F.filter(F.array(*shapes), fits)).alias("s"))
    suffix = F.expr("substring_index(host, '.', -s.labels)")
    spread = spread.select("host", "path", F.sha2(F.concat(suffix, F.expr("substring(path, 1, s.cut)")), 256).alias("digest"))
    known = known.withColumn("rule_digest", F.sha2("rule", 256)).withColumn("short", F.substring("rule_digest", 1, 8))
    hits = spread.withColumn("short", F.substring("digest", 1, 8)).join(known, "short").where("digest = rule_digest")
    judged = hits.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")
    return pages.join(judged, ["host", "path"], "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts of the page rules on every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), rules)
