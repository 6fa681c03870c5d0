"""Words, windows and their hashes over whole columns of text at once, with numpy.

A text column arrives as its UTF-8 bytes end to end and the bounds of each text in them. Words are numbered the same way:
all words of a column end to end, and the bounds of each text among them. Hashes are polynomials over 64-bit codes modulo
2**64, so every range of bytes or words is hashed from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text handled at once; a longer text is handled alone.
PIECE = 1 << 20
#: Most rows that Spark hands to Python at once.
BATCH = 2000
#: Bytes from which a word gets a digest: modulo 2**64, some different words of 1024 letters have equal polynomials in any base.
LONG_WORD = 512
#: Low bits of an anchor's order that hold its position.
PLACE = 28
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class Texts(NamedTuple):
    rows: pa.RecordBatch
    data: np.ndarray
    bounds: np.ndarray


class Segments(NamedTuple):
    """Runs of consecutive windows with one anchor: first unit, number of windows, the anchor's place and hash."""

    start: np.ndarray
    count: np.ndarray
    place: np.ndarray
    anchor: np.ndarray


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``; its session hands at most ``BATCH`` rows to Python at once from now on, as whole texts soon fill a task's memory."""
    conf, rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(rows)) <= BATCH:
        conf.set(rows, str(BATCH))
    return docs


def texts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[Texts]:
    """The batches in pieces of about ``PIECE`` bytes; null counts as empty."""
    for batch in batches:
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
        at = 0
        while at < len(text):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, "right")) - 1)
            yield Texts(batch.slice(at, end - at), data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
            at = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over all others; ``x`` is overwritten."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASES[0]))


def _sums(codes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(codes)
    if len(_powers.get(base, ((),))[0]) <= n:
        size = max(n + 1, PIECE)
        _powers[base] = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))]) for b in (base, pow(base, -1, 2**64)))
    power, inverse = _powers[base]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * power[:n], out=sums[1:])
    return sums, inverse


def range_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray, base: int = BASES[0]) -> np.ndarray:
    """The hash of each range ``codes[start:end]``; equal ranges have equal hashes wherever they stand."""
    sums, inverse = _sums(codes, base)
    return mix((sums[end] - sums[start]) * inverse[start])


def window_hashes(codes: np.ndarray, size: int, base: int = BASES[0]) -> np.ndarray:
    """The hash of every run of ``size`` units, equal to that of ``range_hashes``."""
    sums, inverse = _sums(codes, base)
    n = max(0, len(codes) - size + 1)
    return mix((sums[size : size + n] - sums[:n]) * inverse[:n])


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word between bytes of ``gap``, and the bounds of each text among the words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    space = gap[data]
    before, after = np.concatenate([[True], space[:-1]]), np.concatenate([space[1:], [True]])
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner], after[inner - 1] = True, True
    start, end = np.flatnonzero(~space & before), np.flatnonzero(~space & after) + 1
    return start, end, np.searchsorted(start, bounds)


def word_codes(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word, and the bounds of each text among them."""
    start, end, words = word_spans(data, bounds, gap)
    codes = range_hashes(BYTE_CODES[data], start, end)
    for k in np.flatnonzero(end - start >= LONG_WORD).tolist():
        codes[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest(), "little")
    return codes, words


def inside(bounds: np.ndarray, units: int, window: int) -> np.ndarray:
    """For each start, whether a window of so many units ends in the same text."""
    n = units - window + 1
    if n <= 0:
        return np.zeros(0, bool)
    change = np.zeros(n + 1, np.int64)
    inner = np.unique(bounds[(bounds > 0) & (bounds < units)])
    np.add.at(change, np.clip(inner - window + 1, 0, n), 1)
    np.add.at(change, np.minimum(inner, n), -1)
    return np.cumsum(change[:n]) == 0


def segments(codes: np.ndarray, bounds: np.ndarray, window: int, anchor: int) -> Segments:
    """Groups the windows of each text by their anchor: the part of ``anchor`` units with the lowest hash, the first of several.

    Equal windows have equal anchors at the same place in them. So a window can only occur twice where its anchor does.
    """
    whole = inside(bounds, len(codes), window)
    if not whole.any():
        none = np.zeros(0, np.int64)
        return Segments(none, none, none, none.astype(np.uint64))
    parts = window_hashes(codes, anchor)
    low = parts & ~np.uint64((1 << PLACE) - 1)
    low |= np.arange(len(parts), dtype=np.uint64)
    width, span = window - anchor + 1, 1
    while span * 2 <= width:
        low, span = np.minimum(low[:-span], low[span:]), span * 2
    if span < width:
        low = np.minimum(low[: len(low) - (width - span)], low[width - span :])
    place = (low & np.uint64((1 << PLACE) - 1)).astype(np.int64)
    new = whole.copy()
    new[1:] &= (place[1:] != place[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    stop = np.flatnonzero(whole & ~np.concatenate([whole[1:] & ~new[1:], [False]])) + 1
    return Segments(first, stop - first, place[first], parts[place[first]])
