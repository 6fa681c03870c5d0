"""Hard negatives for training embeddings: vectors of another label that score nearly as high as an anchor's positives.

Scores are bounded before they are computed. A vector is cut into segments, and each segment's mean and deviation are stored.
The inner product of two segments lies within the product of their deviations of the product of their means, so short
summaries tell which vectors can't be among the best. Segments get shorter step by step, and only what is left after the
shortest ones is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotaflow.sources.scratch import stored

#: Lengths of the segments that are summarised, longest first; each divides the one before.
SEGMENTS = (64, 16, 4)
#: Largest size of a scaled component; beyond it scores would leave 64 bits.
LARGEST = 1 << 24
#: Vectors and anchors that one task compares at most.
ROWS, ANCHORS = 1 << 17, 1 << 16
FOUND = "anchor_id long, key long, other_id long, score long"


def summaries(vectors: np.ndarray) -> np.ndarray:
    """Means of all segments of each length, then their deviations, each times the root of the length."""
    means, spreads = [], []
    for length in SEGMENTS:
        parts = vectors.reshape(len(vectors), vectors.shape[1] // length, length).astype(np.float64)
        mean = parts.mean(2)
        means.append(mean * length**0.5)
        spreads.append(np.sqrt(((parts - mean[:, :, None]) ** 2).sum(2)))
    return np.concatenate([*means, *spreads], 1).astype(np.float32)


class _Vectors:
    """Vectors of one task with their summaries, one row per id."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("vec_id", "ascending"), ("label", "descending"), ("vector", "descending")]).combine_chunks()
        ids = rows.column("vec_id").to_numpy()
        if (same := ids[1:] == ids[:-1]).any():
            rows = rows.filter(pa.array(np.concatenate([[True], ~same])))
        self.ids, self.labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        read = lambda c, kind: np.frombuffer(b"".join(rows.column(c).to_pylist()), kind).reshape(len(self.ids), -1)
        self.vectors = read("vector", np.int32).astype(np.int64)
        stored_summaries = read("summary", np.float32)
        counts = [self.vectors.shape[1] // length for length in SEGMENTS]
        parts = np.split(stored_summaries, np.cumsum(counts * 2)[:-1], axis=1)
        self.levels = [(np.ascontiguousarray(m), np.ascontiguousarray(s)) for m, s in zip(parts[: len(counts)], parts[len(counts) :], strict=True)]
        self.norms = np.sqrt((self.vectors.astype(np.float64) ** 2).sum(1))

    def best(self, anchors: _Vectors, a: int, at: np.ndarray, ranges: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each range of scores the ``k`` best of the rows ``at``: highest score first, then smallest id."""
        slack = 1e-5 * anchors.norms[a] * self.norms + 1  # what rounding of the summaries may hide
        for (means, spreads), (mean, spread) in zip(self.levels, ((m[a], s[a]) for m, s in anchors.levels), strict=True):
            middle, reach = means[at] @ mean, spreads[at] @ spread + slack[at]
            low, high = middle - reach, middle + reach
            open_ = np.zeros(len(at), bool)
            for least, most in ranges:
                sure = low[(low >= least) & (high <= most)]
                if len(sure) >= k:
                    least = np.partition(sure, len(sure) - k)[len(sure) - k]
                open_ |= (high >= least) & (low <= most)
            at = at[open_]
        scores = self.vectors[at] @ anchors.vectors[a]
        for least, most in ranges:
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            if len(fits) > k:
                fits = fits[scores[fits] >= np.partition(scores[fits], len(fits) - k)[len(fits) - k]]
            fits = fits[np.lexsort((self.ids[at[fits]], -scores[fits]))][:k]
            yield self.ids[at[fits]], scores[fits]


def summarised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, label, vector, summary)`` of all vectors that take part, scaled to whole numbers.

    Rows with a null label, a null vector or a null or infinite component or one that is no number take no part. Shorter vectors are filled up with
    zeros. A component x becomes ``floor(scale * x)``, at most ``LARGEST`` in size.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number))
    whole = whole.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("x"))
    longest = whole.agg(F.max(F.size("x"))).first()[0] or 1
    width = ceil(max(longest, 1) / SEGMENTS[0]) * SEGMENTS[0]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("x")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
            numbers = np.zeros((len(batch), width))
            numbers[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            numbers = np.clip(np.floor(numbers * scale), -LARGEST, LARGEST).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"),
                "vector": pa.array([v.tobytes() for v in numbers], pa.binary()), "summary": pa.array([v.tobytes() for v in summaries(numbers)], pa.binary()),
            })

    return whole.mapInArrow(describe, "vec_id long, label long, vector binary, summary binary")


def best_in_ranges(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best rows of each anchor's label, or of all others, in each of the anchor's ranges of scores.

    ``anchors`` are rows of ``rows`` with ``ranges``, an array of ``(key, least, most)``. Returns ``(anchor_id, key, other_id, score, rank)``.
    Both sides are dealt by id to blocks of bounded size, and every block of rows meets every block of anchors once; a
    block returns its own best only, so no task or group grows with the data.
    """
    spark = rows.sparkSession
    size, asked = rows.count(), anchors.count()
    row_blocks = max(ceil(size / ROWS), 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    anchor_blocks = max(ceil(asked / ANCHORS), 1)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("rows", block(row_blocks)).withColumn("anchors", every(anchor_blocks))
    right = anchors.withColumn("anchors", block(anchor_blocks)).withColumn("rows", every(row_blocks))

    def compare(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = [[np.zeros(0, np.int64)] for _ in range(4)]
        if len(rows) and len(anchors):
            ranges = dict(zip(anchors.column("vec_id").to_pylist(), anchors.column("ranges").to_pylist(), strict=True))
            others, asked = _Vectors(rows), _Vectors(anchors)
            for a, anchor in enumerate(asked.ids):
                same = others.labels == asked.labels[a]
                at = np.flatnonzero((same if same_label else ~same) & (others.ids != anchor))
                wanted = ranges[anchor]
                for r, (ids, scores) in zip(wanted, others.best(asked, a, at, np.array([(r["least"], r["most"]) for r in wanted], np.int64), k), strict=True):
                    for column, values in zip(found, (np.full(len(ids), anchor), np.full(len(ids), r["key"]), ids, scores), strict=True):
                        column.append(values)
        return pa.table(dict(zip(("anchor_id", "key", "other_id", "score"), map(np.concatenate, found), strict=True)))

    found = left.groupBy("rows", "anchors").cogroup(right.groupBy("rows", "anchors")).applyInArrow(compare, FOUND)
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for the rows of ``vectors`` (``vec_id, embedding, label``) where ``is_anchor`` holds.

    A score is the inner product of two vectors of whole numbers (see ``summarised``). An anchor's positives are the
    ``positives`` best others of its label. Each gets the ``negatives`` best rows of other labels whose score lies between
    ``band`` percent of the positive's; higher ones may be unlabelled positives. Ties go to the smaller id.

    All rows are searched, and the result is exact. Rows that take no part, see ``summarised``, are neither anchors nor found. Of rows that share an id, the one with
    the greatest label and vector counts. Anchors without a positive or without negatives in the band return no rows. Other columns are not read.
    """
    table = stored(summarised(vectors, scale))
    asked = table.join(vectors.where(is_anchor).select("vec_id").distinct(), "vec_id", "left_semi")
    asked = stored(asked.groupBy("vec_id").agg(F.max(F.struct("label", "vector", "summary")).alias("row")).select("vec_id", "row.*"))
    span = lambda key, least, most: F.struct(key.cast("long").alias("key"), least.cast("long").alias("least"), most.cast("long").alias("most"))
    everything = F.array(span(F.lit(0), F.lit(-(2**62)), F.lit(2**62)))
    near = stored(best_in_ranges(table, asked.withColumn("ranges", everything), positives, same_label=True))
    low, high = band
    limits = span(F.col("other_id"), F.ceil(F.col("score") * low / 100), F.floor(F.col("score") * high / 100))
    ranges = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(limits).alias("ranges"))
    found = best_in_ranges(table, asked.join(ranges, "vec_id"), negatives, same_label=False)
    scores = near.select("anchor_id", F.col("other_id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
