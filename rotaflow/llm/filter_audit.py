"""What each document filter removes alone and together with others, kept up to date while files arrive."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import ceil, factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.sources.scratch import new_folder, stored

SPACE = r"[\x20\x09-\x0D]+"
#: Label of the filter that removes repeated texts; it comes last in a mask.
REPEATED = "E"


def text_rules(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails: too short, too repetitive, too many capitals, symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


#: What a counter counts apart: part, failed filters as bits, and the document's labels.
COUNTER = ["part", "mask", "good", "toxic"]


def count_failures(spark: SparkSession, path: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """``(part, mask, good, toxic, n)``: documents of the Parquet table ``path`` by the set of filters that they fail.

    The files arrive as a stream of about ``batches`` micro-batches, in any order. ``folder``, shared by the cluster, holds
    the smallest document id seen of every text. All rows count as repeated at first, but for the smallest of each text;
    when a batch brings a smaller id, the counters take back what they said of the document before. Every batch writes its
    own changes once, so a run that is stopped goes on where it was, and a second run with the same folder reads new files only.

    ``labels`` (``doc_id, quality, toxic``) may lack documents or repeat them; the greatest label counts. Null texts and
    parts are empty strings. Of rows that share an id and a text, one is the first. Without rows there are no counters.
    """
    files = spark.read.parquet(path)
    schema = files.select("doc_id", "text", "source").schema
    last, _, name = path.rstrip("/").rpartition("/")
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max(1, ceil(len(files.inputFiles()) / batches)))
        .parquet(f"{last}/{name[:-1]}[{name[-1]}]")  # a pattern may name a file or a folder
    )
    rated = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    rules = list(text_rules(F.col("text")).values())
    described = stream.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    mask = sum((F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules)), F.lit(0))
    described = described.select("doc_id", "part", F.sha2("text", 256).alias("text"), mask.alias("mask"))
    repeated = 1 << len(rules)
    firsts, changes = f"{folder}/firsts", f"{folder}/changes"

    def update(batch: DataFrame, number: int) -> None:
        known = batch.join(rated, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
        rows = stored(known)
        new = rows.groupBy("text").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_id"), *COUNTER)).alias("first"))
        if number:
            before = batch.sparkSession.read.schema("text string, first struct<doc_id: bigint, part: string, mask: int, good: boolean, toxic: boolean>, batch int").parquet(firsts)
            before = before.where(F.col("batch") < number).groupBy("text").agg(F.min("first").alias("before"))
            new = new.join(before, "text", "left").where("before is null or first.doc_id < before.doc_id")
        else:
            new = new.withColumn("before", F.lit(None).cast(new.schema["first"].dataType))
        new.write.mode("overwrite").parquet(f"{firsts}/batch={number}")
        new = batch.sparkSession.read.schema(new.schema).parquet(f"{firsts}/batch={number}")

        def count(rows: DataFrame, source: str, n: int, extra: int) -> DataFrame:
            cells = [F.col(f"{source}{c}").alias(c) for c in COUNTER]
            return rows.select(*cells).groupBy(*COUNTER).agg((n * F.count("*")).alias("n")).withColumn("mask", F.col("mask") + extra)

        replaced = new.where("before is not null")
        parts = [count(rows, "", 1, repeated), count(new, "first.", -1, repeated), count(new, "first.", 1, 0), count(replaced, "before.", -1, 0), count(replaced, "before.", 1, repeated)]
        all_parts = parts[0]
        for part in parts[1:]:
            all_parts = all_parts.unionByName(part)
        all_parts.groupBy(*COUNTER).agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{changes}/batch={number}")

    query = described.writeStream.foreachBatch(update).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    found = spark.read.schema("part string, mask int, good boolean, toxic boolean, n bigint, batch int").parquet(changes)
    return found.groupBy(*COUNTER).agg(F.sum("n").alias("n")).where("n != 0")


def filter_orders(counters: DataFrame, filters: Sequence[str]) -> DataFrame:
    """What every filter removes in every order of the filters, per part: one row per part, order and step.

    ``filters`` names the bits of ``mask`` from the lowest. ``kept`` passes all filters so far, ``removed`` fails this one first,
    ``redundant`` fails it but was gone already, ``unique_fails`` fails no other, ``good_lost`` and ``toxic_lost`` are the labelled among
    the removed, and ``shapley`` adds up what the filter removes over all orders. A part has at most four counters per set of filters, whatever its size.
    """
    bits = {name: 1 << i for i, name in enumerate(filters)}
    steps = [
        ("".join(order), at + 1, bits[name], sum(bits[x] for x in order[:at]))
        for order in permutations(filters) for at, name in enumerate(order)
    ]
    plan = F.broadcast(counters.sparkSession.createDataFrame([(i, *s) for i, s in enumerate(steps)], "place int, filter_order string, step int, own int, earlier int"))
    cells = counters.groupBy("part").agg(F.collect_list(F.struct("mask", "good", "toxic", "n")).alias("cells"))
    cells = cells.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1))))
    has = lambda c, b: c["mask"].bitwiseAND(F.col(b)) != 0
    removed = lambda c: has(c, "own") & ~has(c, "earlier")
    orders = F.lit(factorial(len(filters)))
    tests = {
        "kept": lambda c: ~has(c, "own") & ~has(c, "earlier"),
        "removed": removed,
        "redundant": lambda c: has(c, "own") & has(c, "earlier"),
        "unique_fails": lambda c: c["mask"] == F.col("own"),
        "good_lost": lambda c: removed(c) & c["good"],
        "toxic_lost": lambda c: removed(c) & c["toxic"],
    }
    total = lambda value: F.aggregate("cells", F.lit(0).cast("long"), lambda s, c: s + value(c))
    sums = {name: total(lambda c, t=test: F.when(t(c), c["n"]).otherwise(0)) for name, test in tests.items()}
    # among the filters that a document fails, each is the first in equally many orders
    share = total(lambda c: F.when(has(c, "own"), (c["n"] * orders / F.greatest(F.bit_count(c["mask"]), F.lit(1))).cast("long")).otherwise(0))
    return cells.join(plan, "place").select("part", "filter_order", "step", *(v.alias(k) for k, v in sums.items()), share.alias("shapley"))


def document_filters(spark: SparkSession, tables: str) -> DataFrame:
    """Five filters over all documents, in all their orders, per source."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    counters = count_failures(spark, f"{tables}/documents.parquet", labels, new_folder(spark))
    return filter_orders(counters, [*text_rules(F.lit("")), REPEATED])
