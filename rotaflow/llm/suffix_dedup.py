"""Removal of byte strings that occurred before, by suffix arrays of many short texts."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm import windows
from rotaflow.llm.repeats import byte_units, covered, ranges, repeated_segments, whole_keys, with_spans
from rotaflow.sources.scratch import stored

#: Bytes that one suffix array is built over, as far as segments with one anchor fit into it.
COLLECTION = 1 << 20
#: Segments of one anchor beyond which their windows are grouped by digest, spread over the cluster.
CROWD = 2000


def equal_windows(data: np.ndarray, bounds: np.ndarray, window: int) -> np.ndarray:
    """A class for every byte of a collection of texts: windows that start there are equal just when their classes are.

    Builds the collection's Burrows-Wheeler transform column by column: round ``k`` inserts the suffix of ``k`` bytes of
    every text at once, at the place that the counts of its first byte give, and updates the common prefixes with both
    neighbours (up to ``window``). Transform and prefixes live in two files that each round reads and writes in order.
    Bytes nearer than ``window`` to their text's end get classes of their own.
    """
    lengths, ends, texts = np.diff(bounds), bounds[1:], len(bounds) - 1
    small = np.min_scalar_type(window)
    symbols = np.concatenate([[0], data.astype(np.uint8) + 1]).astype(np.uint8)  # UTF-8 has no byte 255; 0 ends a text
    before = lambda own, k: np.where(lengths[own] > k, symbols[ends[own] - k], 0).astype(np.uint8)
    with tempfile.TemporaryDirectory() as folder:
        files = [os.path.join(folder, name) for name in ("transform", "prefixes")]
        own, at = np.arange(texts), np.arange(texts)
        before(own, 0).tofile(files[0])
        np.zeros(texts, small).tofile(files[1])
        for k in range(1, int(lengths.max(initial=0)) + 1):
            transform, prefixes = np.fromfile(files[0], np.uint8), np.fromfile(files[1], small)
            own, at = own[live := transform[at] > 0], at[live]
            order, rank = _ranked(transform)
            mine = rank[at]
            new = mine + (texts - (len(transform) - np.count_nonzero(transform)))
            common = []
            for side in (-1, 1):
                other = np.clip(mine + side, 0, len(order) - 1)
                near = order[other]
                same = (other != mine) & (transform[near] == transform[at])
                low, high = np.where(same, np.minimum(near, at), at - 1) + 1, np.where(same, np.maximum(near, at), at) + 1
                least = np.minimum.reduceat(np.append(prefixes, small.type(0)), np.stack([low, high], 1).ravel())[::2]
                common.append(np.where(same, np.minimum(least.astype(np.int64) + 1, window), 0))
            old = np.ones(len(transform) + len(new), bool)
            old[new] = False
            for path, values, added in ((files[0], transform, before(own, k)), (files[1], prefixes, common[0])):
                grown = np.empty(len(old), values.dtype)
                grown[old], grown[new] = values, added
                if values is prefixes:
                    after = new + 1 < len(old)
                    grown[new[after] + 1] = common[1][after]
                grown.tofile(path)
            sort = np.argsort(new)
            own, at = own[sort], new[sort]
        transform, prefixes = np.fromfile(files[0], np.uint8), np.fromfile(files[1], small)
    classes = np.cumsum(prefixes < window)
    _, rank = _ranked(transform)
    place = rank + (texts - (len(transform) - np.count_nonzero(transform)))
    out = np.empty(len(data), np.int64)
    own, at = np.arange(texts), np.arange(texts)
    for k in range(1, int(lengths.max(initial=0)) + 1):
        own, at = own[live := lengths[own] >= k], place[at[live]]
        out[ends[own] - k] = classes[at]
    return out


def _ranked(transform: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(transform, kind="stable")
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    return order, rank


def remove_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)``: each text's UTF-8 bytes without those that repeat earlier text.

    A byte goes when it lies in a string of ``window`` bytes that also starts earlier: in a document of a smaller id, or
    earlier in its own. Strings never cross documents and are judged on the input, so the first copy of all text stays.
    ``kept`` is binary, as a cut may split a character.

    Column-wise construction takes as many rounds as the longest text has bytes, so it runs over short segments: runs of
    windows that share an anchor, chosen by content, so that equal windows are always in segments of one anchor. Segments
    equal as a whole are settled by grouping; suffix arrays are built where different segments share an anchor, over the
    part of each between its first and last window whose hash is not unique there. An
    anchor with more than ``CROWD`` different segments would fill a task; its windows are grouped by a 128-bit digest.

    Null texts count as empty. Ids are integers, and unique. An empty table gives no rows; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")

    def content(t: windows.Texts, _: np.ndarray, found: windows.Segments) -> pa.Array:
        at, bounds = ranges(found.start, found.count + window - 1)
        return pa.Array.from_buffers(pa.binary(), len(found.start), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(t.data[at])])

    whole, varied = repeated_segments(docs, byte_units, window, window // 3, content, "binary")
    again = whole.where("first.doc_id <> doc_id or first.start <> start").select("doc_id", "start", "n")
    varied = stored(varied.select("anchor", "segments", "first.doc_id", "first.start", "content"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = f"doc_id {kind}, start int, n int"

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "anchor", "content", COLLECTION):
            data, bounds = _joined(rows.column("content"))
            first, last = _perhaps_repeated(data, bounds, window)
            some = np.flatnonzero(last >= first)
            if not len(some):
                continue
            first, size = first[some], (last - first)[some] + window
            at, cut = ranges(bounds[some] + first, size)
            classes = equal_windows(data[at], cut, window)
            at, row_bounds = ranges(cut[:-1], size - window + 1)
            row = np.repeat(np.arange(len(some)), np.diff(row_bounds))
            doc, start = rows.column("doc_id").to_numpy()[some][row], (rows.column("start").to_numpy()[some] + first)[row] + at - cut[row]
            order = np.lexsort((start, doc, classes[at]))
            repeated = order[1:][classes[at][order[1:]] == classes[at][order[:-1]]]
            yield pa.RecordBatch.from_pydict({"doc_id": doc[repeated], "start": start[repeated].astype(np.int32), "n": np.ones(len(repeated), np.int32)})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            data, bounds = _joined(rows.column("content"))
            at, row_bounds = ranges(bounds[:-1], np.diff(bounds) - window + 1)
            row = np.repeat(np.arange(len(rows)), np.diff(row_bounds))
            a, b = (windows.window_hashes(windows.BYTE_CODES[data], window, base)[at].view(np.int64) for base in windows.BASES)
            yield pa.RecordBatch.from_pydict({"doc_id": rows.column("doc_id").to_numpy()[row], "start": (rows.column("start").to_numpy()[row] + at - bounds[row]).astype(np.int32), "a": a, "b": b})

    few = varied.where(F.col("segments") <= CROWD).repartition("anchor").sortWithinPartitions("anchor").drop("segments").mapInArrow(later, spans)
    crowd = varied.where(F.col("segments") > CROWD).mapInArrow(digests, f"doc_id {kind}, start int, a long, b long")
    earliest = crowd.groupBy("a", "b").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("places")).where("places > 1")
    crowd = crowd.join(earliest, ["a", "b"]).where("first.doc_id <> doc_id or first.start <> start").select("doc_id", "start", F.lit(1).alias("n"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            out = []
            for k, (starts, counts) in enumerate(zip(t.rows.column("starts"), t.rows.column("counts"), strict=True)):
                own, start = t.data[t.bounds[k] : t.bounds[k + 1]], starts.values.to_numpy()
                gone = covered(start, start + counts.values.to_numpy() + window - 1, len(own)) if len(start) else np.zeros(len(own), bool)
                out.append((own[~gone].tobytes(), len(own), int(gone.sum()), int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())))
            kept, n, removed, runs = zip(*out, strict=True)
            yield pa.RecordBatch.from_pydict({"doc_id": t.rows.column("doc_id"), "kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())})

    return with_spans(docs, again.unionByName(few).unionByName(crowd)).mapInArrow(cut, f"doc_id {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def _perhaps_repeated(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and last window of each text whose hash another window shares; the last is before the first if none is."""
    at, windows_of = ranges(bounds[:-1], np.diff(bounds) - window + 1)
    hashes = windows.window_hashes(windows.BYTE_CODES[data], window)[at]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    shared = np.zeros(len(at), bool)
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    place = at - np.repeat(bounds[:-1], np.diff(windows_of))
    return np.minimum.reduceat(np.where(shared, place, len(data)), windows_of[:-1]), np.maximum.reduceat(np.where(shared, place, -1), windows_of[:-1])


def _joined(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if isinstance(content, pa.ChunkedArray):
        content = content.combine_chunks()
    content = content.cast(pa.large_binary())
    bounds = np.frombuffer(content.buffers()[1], np.int64)[content.offset : content.offset + len(content) + 1] if len(content) else np.zeros(1, np.int64)
    return np.frombuffer(content.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def document_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of all documents without strings of 100 bytes that occurred before."""
    left = remove_repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
