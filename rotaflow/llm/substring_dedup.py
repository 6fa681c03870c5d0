"""Removal of passages that occur more than once, after a count-min sketch has set single ones aside."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm import windows
from rotaflow.llm.repeats import covered, ranges, repeated_segments, with_spans, word_units


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: each text without the words of any window that occurs elsewhere too.

    Words stand between white space (space, tab to carriage return). All copies of a repeated window of ``window`` words
    go, in the same document or in others; what is left is joined by single spaces. Windows are judged on the input.

    Windows are sketched by their anchor, a third of the window chosen by content: a window's count never exceeds its
    anchor's estimate, so none is lost. Only windows estimated repeated are grouped exactly: first as whole runs that
    share an anchor, then one by one where such runs differ.

    Null texts have no words. Ids are integers; rows that repeat an id are taken as further copies. Texts shorter than the
    window stay as they are, an empty table gives no rows, and other columns are ignored.
    """
    docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc_id"), "text")  # tells rows apart that repeat an id

    def hashes(t: windows.Texts, codes: np.ndarray, found: windows.Segments) -> pa.Array:
        at, bounds = ranges(found.start, found.count)
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), windows.window_hashes(codes, window)[at].view(np.int64))

    whole, varied = repeated_segments(docs, word_units, window, window // 3, hashes, "array<long>")
    single = varied.select("anchor", "copies", "first", F.posexplode("content").alias("at", "hash"))
    repeated = single.groupBy("anchor", "hash").agg(F.count("*").alias("places")).where("places > 1")
    parts = single.where("copies = 1").join(repeated, ["anchor", "hash"]).select("first.doc_id", (F.col("first.start") + F.col("at")).alias("start"), F.lit(1).alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            out = []
            for text, starts, counts in zip(*(t.rows.column(c) for c in ("text", "starts", "counts")), strict=True):
                own = (text.as_py() or "").encode().split()
                start = starts.values.to_numpy()
                gone = covered(start, start + counts.values.to_numpy() + window - 1, len(own)) if len(start) else np.zeros(len(own), bool)
                out.append((b" ".join(w for w, g in zip(own, gone, strict=True) if not g) if len(start) else b" ".join(own), len(own), int(gone.sum())))
            text, n, removed = zip(*out, strict=True)
            yield pa.RecordBatch.from_pydict({"doc_id": t.rows.column("doc_id"), "text": pa.array(text, pa.binary()).cast(pa.string()), "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    left = with_spans(docs, whole.select("doc_id", "start", "n").unionByName(parts)).mapInArrow(cut, f"doc_id {kind}, text string, n_words long, n_removed long")
    return left.select("doc_id.doc_id", "text", "n_words", "n_removed")


def document_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents without passages of 35 words that occur more than once."""
    left = remove_repeated_passages(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
