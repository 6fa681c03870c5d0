"""Benchmark passages in training text, found through a positional inverted index of the rarest test terms."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from rotaflow.llm.ids import perhaps_in
from rotaflow.sources.scratch import stored

#: What stands between words: all of ASCII but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rare terms of a window that must meet before words are compared.
LISTS = 2
#: Windows of an item that share one set of bits, and words of a document in which terms meet.
PART, STRETCH = 32, 20


def written_words(text: Column) -> Column:
    """The words of a text as they are written; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def lowered(word: Column) -> Column:
    """A word with A-Z lower-cased and all other letters as they are. Most words need no change, which is cheap to see."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text as they are compared."""
    return F.transform(written_words(text), lowered)


def _rarest(tests: DataFrame, texts: DataFrame, window: int, near: int | None) -> DataFrame:
    """Every window of the items with the places of its rarest terms and how many of them a match must hold.

    One row per item, ``part`` and ``start``: a part is ``PART`` windows in a row, so that a place in it is a bit of ``mask``.
    """
    terms = tests.select("item_no", F.size("item").alias("length"), F.posexplode("item").alias("at", "term"))
    counts = texts.select(F.explode("words").alias("term")).select(lowered(F.col("term")).alias("term")).join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item_no").orderBy("at").rowsBetween(0, window - 1)
    ranked = terms.join(counts, "term", "left").withColumn("ranked", F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "at")).over(ahead)))
    windows = ranked.where(F.col("at") <= F.greatest(F.col("length") - window, F.lit(0))).withColumn("different", F.array_distinct(F.transform("ranked", lambda x: x["term"])))
    missing = F.lit(0) if near is None else F.greatest(F.size("different") - near, F.lit(0))
    windows = windows.withColumn("rare", F.slice("different", F.lit(1), missing + LISTS)).withColumn("part", F.floor(F.col("at") / PART).cast("int"))
    return windows.select(
        "item_no", "part", F.col("at").alias("start"), F.least(F.lit(LISTS), F.size("different") - missing).alias("least"),
        F.filter("ranked", lambda x: F.array_contains("rare", x["term"])).alias("rare"),
    )


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place - F.col("part") * PART)


def _meetings(texts: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Stretches of documents in which enough of a window's rarest terms stand together: ``(doc_id, item_no, stretch, starts)``.

    A stretch ``s`` has the words from ``s * STRETCH`` on and ``window - 1`` more, so any ``window`` words in a row lie in the one where they begin.
    """
    places = windows.select("item_no", "part", F.explode("rare").alias("rare")).select("item_no", "part", "rare.term", _bit(F.col("rare.at")).alias("place"))
    lists = stored(places.groupBy("term", "item_no", "part").agg(F.bit_or("place").alias("places")))
    mask = F.aggregate("rare", F.lit(0).cast("long"), lambda m, x: m.bitwiseOR(_bit(x["at"])))
    parts = stored(windows.groupBy("item_no", "part").agg(F.collect_list(F.struct("start", "least", mask.alias("mask"))).alias("windows")))
    postings = texts.select("doc_id", F.posexplode("words").alias("pos", "term")).withColumn("term", lowered(F.col("term"))).join(lists, "term")
    stretch = F.floor(F.col("pos") / STRETCH).cast("int")
    both = F.when(F.col("pos") % STRETCH < window - 1, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))
    together = postings.select("doc_id", "item_no", "part", "places", F.explode(both).alias("stretch")).groupBy("doc_id", "item_no", "part", "stretch").agg(F.bit_or("places").alias("places"))
    enough = F.filter("windows", lambda w: F.bit_count(w["mask"].bitwiseAND(F.col("places"))) >= w["least"])
    return together.join(parts, ["item_no", "part"]).select("doc_id", "item_no", "stretch", F.transform(enough, lambda w: w["start"]).alias("starts")).where("size(starts) > 0 and stretch >= 0")


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = 10, near: int | None = None) -> DataFrame:
    """``(doc_id, item_id, first, last, exact)`` for every passage of an item in a document, in word positions from 0.

    A document and an item match where ``window`` consecutive words agree; an item of fewer words must agree as a
    whole. With ``near``, places count too (``exact`` false) where at least so many different words of an item's
    window stand within ``window`` consecutive words, in any order.

    The terms of the items are counted over all documents, and documents' postings are kept for the rarest terms of each
    window only: ``LISTS``, and with ``near`` as many more as a match may lack. These lists are intersected by document and place.
    Only where enough terms of one window meet, the words themselves are compared, so matches are exact and none is missed.

    Null or wordless texts and items match nothing; repeated items with the same id count once per place. Extra columns
    are ignored. Empty tables on either side are no error. Documents that share an id share their matches.
    """
    if window > 65 - PART:
        raise ValueError(f"a window has at most {65 - PART} words")
    texts = docs.select("doc_id", written_words(F.col("text")).alias("words"))
    tests = items.select("item_id", words(F.col("text")).alias("item")).where("size(item) > 0").distinct()
    tests = stored(tests.withColumn("item_no", F.monotonically_increasing_id()))
    met = stored(_meetings(texts, stored(_rarest(tests, texts, window, near)), window))
    stretch = F.transform(F.slice(written_words(F.col("text")), F.col("stretch") * STRETCH + 1, F.lit(STRETCH + window - 1)), lowered)
    rows = perhaps_in(docs.select("doc_id", "text"), met).join(met, "doc_id").select("doc_id", "item_no", "stretch", "starts", stretch.alias("words")).join(tests, "item_no")
    size = F.least(F.lit(window), F.size("item"))
    begins = F.sequence(F.lit(0), F.least(F.lit(STRETCH), F.size("words")) - 1)
    run = lambda source, at, n: F.slice(source, at + 1, n)
    phrases = F.transform("starts", lambda s: F.array_join(run("item", s, size), " "))
    exact = F.filter(begins, lambda t: F.array_contains(phrases, F.array_join(run("words", t, size), " ")))
    found = F.transform(exact, lambda t: F.struct(t.alias("at"), size.alias("length"), F.lit(True).alias("exact")))
    if near is not None:
        common = lambda s, part: F.size(F.array_intersect(run("item", s, F.lit(window)), part)) >= near
        likely = F.filter("starts", lambda s: common(s, F.col("words")))
        close = F.filter(begins, lambda t: F.exists(likely, lambda s: common(s, run("words", t, F.lit(window)))))
        first = F.slice(F.when(F.size(exact) == 0, close).otherwise(F.array().cast("array<int>")), 1, 1)
        found = F.concat(found, F.transform(first, lambda t: F.struct(t.alias("at"), F.lit(window).alias("length"), F.lit(False).alias("exact"))))
    begin = F.col("stretch") * STRETCH + F.col("found.at")
    return rows.where("size(words) > 0").select("doc_id", "item_id", "stretch", F.explode(found).alias("found")).select(
        "doc_id", "item_id", begin.alias("first"), (begin + F.col("found.length") - 1).alias("last"), "found.exact",
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, near: int | None = None) -> DataFrame:
    """Per document: its words, those inside a benchmark passage, and the items they come from.

    With ``near``, ``n_near_items`` counts the items of which so many words of a window stand close together, in any order.
    """
    exact, none = F.col("exact"), F.struct(F.lit(0).alias("hit"), F.lit(-1).alias("end"))
    found = phrase_matches(docs, items, window, near).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(exact, F.struct("first", "last")))).alias("spans"),
        F.array_sort(F.collect_set(F.when(exact, F.col("item_id").cast("string")))).alias("items"),
        F.count_distinct("item_id").alias("near_items"),
    )
    covered = F.aggregate("spans", none, lambda s, m: F.struct(
        (s["hit"] + F.greatest(m["last"] - F.greatest(m["first"] - 1, s["end"]), F.lit(0))).alias("hit"), F.greatest(s["end"], m["last"]).alias("end"),
    ))["hit"]
    every = docs.select("doc_id", F.size(written_words(F.col("text"))).cast("long").alias("n_words")).join(found, "doc_id", "left")
    count = lambda c: F.coalesce(c.cast("long"), F.lit(0).cast("long"))
    return every.select(
        "doc_id", "n_words", count(covered).alias("n_hit"), count(F.size("items")).alias("n_items"), F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        F.coalesce(covered > 0, F.lit(False)).alias("contaminated"), *([] if near is None else [count(F.col("near_items")).alias("n_near_items")]),
    )


def document_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in all documents, and those with one word in ten changed."""
    return contamination(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"), near=9)
