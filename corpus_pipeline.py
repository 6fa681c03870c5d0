"""From raw documents to token ids: quality, duplicates, benchmark passages, tokens.

Every stage takes ``(spark, docs, tables)``, works on all documents that the one before kept, and is written before the next
one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm import byte_bpe, decontaminate, exact_dedup, jaccard_join, quality
from rotaflow.llm.ids import without
from rotaflow.sources.scratch import stored


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops what the quality classifier rejects; it learns from the labels of the documents at hand."""
    model = quality.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.good_documents(docs, model)


def different_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return without(docs, stored(exact_dedup.exact_duplicates(docs).where("not kept").select("doc_id")))


def distinct_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates."""
    return without(docs, stored(jaccard_join.near_duplicates(docs).where("doc_id != component_id").select("doc_id")))


def unseen_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents with a passage of the benchmark."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return without(docs, stored(found.where("contaminated").select("doc_id")))


def tokenized_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    vocabulary = byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = stored(byte_bpe.encode_texts(docs, vocabulary).withColumn("text", digest))  # else a task would hold two databases at once
    decoded = byte_bpe.decode_ids(encoded, vocabulary)
    intact = F.sha2("decoded", 256) == F.col("text")
    return decoded.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", different_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("byte-level BPE", tokenized_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents of the folder ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables))
    return docs
