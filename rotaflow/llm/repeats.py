"""Windows that occur more than once, with most of the text left out before anything is shuffled."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotaflow.llm import windows
from rotaflow.sources.scratch import stored

#: Cells of a sketch for each key expected, and the most that it may have: two bits for each in a task, one in the broadcast.
CELLS_PER_KEY, MOST_CELLS = 8, 1 << 29
#: Cells in one row of a sketch when partitions are merged.
SLICE = 1 << 16

Units = Callable[[windows.Texts], tuple[np.ndarray, np.ndarray]]


def byte_units(t: windows.Texts) -> tuple[np.ndarray, np.ndarray]:
    return windows.BYTE_CODES[t.data], t.bounds


def word_units(t: windows.Texts) -> tuple[np.ndarray, np.ndarray]:
    return windows.word_codes(t.data, t.bounds)


def _cells(keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """A key's cell in each of the sketch's two rows."""
    half = np.uint64(cells // 2)
    return (keys & (half - np.uint64(1))).astype(np.int64), ((keys >> np.uint64(32)) * np.uint64(0x9E3779B1) & (half - np.uint64(1)) | half).astype(np.int64)


def mark(once: np.ndarray, twice: np.ndarray, cells: np.ndarray) -> None:
    """Sets the bits of ``cells`` in ``once``, and in ``twice`` those that are hit again."""
    cell, n = np.unique(cells, return_counts=True)
    at, bit = cell >> 3, (1 << (cell & 7)).astype(np.uint8)
    again = (n > 1) | (once[at] & bit > 0)
    np.bitwise_or.at(twice, at[again], bit[again])
    np.bitwise_or.at(once, at, bit)


def gaps(bits: np.ndarray) -> bytes:
    """The bits set in a slice as the steps between them: its size follows the keys that a task saw, not the sketch.

    All low bytes come before the high ones, most of which are 0 and vanish when the shuffle is compressed.
    """
    some = np.flatnonzero(bits)
    row, bit = np.nonzero(np.unpackbits(bits[some, None], axis=1, bitorder="little"))
    return np.diff(8 * some[row] + bit, prepend=0).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()


def merged(once: Iterable[bytes], twice: Iterable[bytes]) -> bytes:
    """The bits of a slice that are hit more than once in all tasks together, each of which gives its ``gaps``."""
    seen, again = np.zeros(SLICE, bool), np.zeros(SLICE, bool)
    for a, b in zip(once, twice, strict=True):
        at = _set_bits(a)
        again[at] |= seen[at]
        seen[at] = True
        again[_set_bits(b)] = True
    return np.packbits(again, bitorder="little").tobytes()


def _set_bits(steps: bytes) -> np.ndarray:
    low, high = np.frombuffer(steps, np.uint8).reshape(2, -1).astype(np.int64)
    return np.cumsum(low + 256 * high)


def repeated_keys(docs: DataFrame, keys: Callable[[windows.Texts], np.ndarray], expected: int) -> Broadcast:
    """A count-min sketch of 64-bit keys that tells only whether a count may reach two, for ``may_repeat``.

    Each partition fills its own sketch; the sketches are added slice by slice. Collisions only raise a count, so no
    repeated key is missed. Its size follows ``expected`` up to ``MOST_CELLS``; beyond, more single keys pass as repeated.
    """
    cells = min(MOST_CELLS, max(2 * SLICE, 1 << (CELLS_PER_KEY * max(expected, 1) - 1).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(cells // 8, np.uint8), np.zeros(cells // 8, np.uint8)
        for t in windows.texts(batches):
            for row in _cells(keys(t), cells):
                mark(once, twice, row)
        for k, part in enumerate(once.reshape(-1, SLICE // 8)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "once": [gaps(part)], "twice": [gaps(twice[k * SLICE // 8 : (k + 1) * SLICE // 8])]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"slice": [parts["slice"].iloc[0]], "twice": [merged(parts["once"], parts["twice"])]})

    slices = docs.select("text").mapInArrow(fill, "slice int, once binary, twice binary").groupBy("slice").applyInPandas(add, "slice int, twice binary")
    bits = np.zeros(cells // 8, np.uint8)
    for r in slices.toLocalIterator():
        bits[r["slice"] * SLICE // 8 : (r["slice"] + 1) * SLICE // 8] = np.frombuffer(r["twice"], np.uint8)
    return docs.sparkSession.sparkContext.broadcast(bits)


def may_repeat(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's estimated count is two or more; never false for a repeated key."""
    return np.logical_and(*(sketch[c >> 3] >> (c & 7).astype(np.uint8) & 1 for c in _cells(keys, len(sketch) * 8))).astype(bool)


def repeated_segments(docs: DataFrame, units: Units, window: int, anchor: int, content: Callable[[windows.Texts, np.ndarray, windows.Segments], pa.Array], kind: str) -> tuple[DataFrame, DataFrame]:
    """Segments of ``docs`` (doc_id, text) that may hold a repeated window, in two tables.

    A segment is a run of consecutive windows with the same anchor. The first table has every segment that occurs more
    than once as a whole: ``doc_id, start, n`` (windows) and ``first``, the ``(doc_id, start)`` where it occurs first.
    The second has the different segments (one row each, with ``copies`` and ``first``) whose anchor also occurs in other
    segments, with their ``content``: only these can share a part of their windows.
    """
    length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    per_unit = 1 if units is byte_units else 4
    sketch = repeated_keys(docs, lambda t: windows.segments(*units(t), window, anchor).anchor, 2 * length // per_unit // (window - anchor))

    def find(with_content: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for t in windows.texts(batches):
                codes, bounds = units(t)
                found = windows.segments(codes, bounds, window, anchor)
                found = windows.Segments(*(x[may_repeat(sketch.value, found.anchor)] for x in found))
                row = np.searchsorted(bounds, found.start, "right") - 1
                out = {
                    "doc_id": t.rows.column("doc_id").take(pa.array(row)),
                    "start": (found.start - bounds[row]).astype(np.int32),
                    "n": found.count.astype(np.int32),
                    "anchor": found.anchor.view(np.int64),
                    "key": windows.range_hashes(codes, found.start, found.start + found.count + window - 1, windows.BASES[1]).view(np.int64),
                }
                yield pa.RecordBatch.from_pydict(out | ({"content": content(t, codes, found)} if with_content else {}))

        return run

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int, n int, anchor long, key long"
    each = ["anchor", "key", "n"]
    different = docs.mapInArrow(find(True), f"{schema}, content {kind}").groupBy(*each).agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("copies"), F.first("content").alias("content"),
    )
    different = stored(different)
    varied = different.groupBy("anchor").agg(F.count("*").alias("segments")).where("segments > 1")
    whole = docs.mapInArrow(find(False), schema).join(different.where("copies > 1").select(*each, "first"), each)
    return whole.select("doc_id", "start", "n", "first"), different.join(varied, "anchor")


def ranges(start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers ``start, start + 1, ...`` of every range end to end, and the bounds of each range among them."""
    bounds = np.concatenate([[0], np.cumsum(count)])
    return np.repeat(start - bounds[:-1], count) + np.arange(bounds[-1]), bounds


def covered(start: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """Which of ``length`` units lie in one of the ranges."""
    change = np.zeros(length + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:length]) > 0


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with all ``(start, n)`` of each document in two arrays, empty ones without any."""
    grouped = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans"))
    none = F.array().cast("array<struct<start: int, n: int>>")
    return docs.join(grouped, "doc_id", "left").select("doc_id", "text", F.coalesce("spans", none).alias("spans")).select("doc_id", "text", F.col("spans.start").alias("starts"), F.col("spans.n").alias("counts"))


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, measured: str, size: int) -> Iterator[pa.Table]:
    """Rows that are sorted by ``key`` in tables that hold about ``size`` bytes of column ``measured``, no key in two of them."""
    waiting: list[pa.RecordBatch] = []
    held, last = 0, None
    for batch in batches:
        keys = batch.column(key).to_numpy()
        if not len(keys):
            continue
        starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if held >= size and keys[a] != last:
                yield _joined(waiting)
                held = 0
            waiting.append(batch.slice(a, b - a))
            held, last = held + waiting[-1].column(measured).nbytes, keys[a]
    if waiting:
        yield _joined(waiting)


def _joined(batches: list[pa.RecordBatch]) -> pa.Table:
    """One table of all batches; the list is emptied, so that the rows aren't held twice."""
    table = pa.Table.from_batches(batches).combine_chunks()
    batches.clear()
    return table
