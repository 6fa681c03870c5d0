"""Document quality from two classifiers, of text and of page metadata, that teach each other."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm import windows
from rotaflow.sources.scratch import stored

#: Buckets that words are hashed into, and of a page's source and language.
WORDS, SOURCES, LANGUAGES = 1 << 18, 64, 16
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
SYMBOLS = ~LETTERS & ~windows.SPACE
UPPER = windows.LOWER != np.arange(256)
#: Standard errors by which a word must be more common among good or bad documents to count.
EVIDENCE = 5.0
#: Steps of a score in which documents are counted, and the log-odds from which a view is sure.
STEPS, SURE = np.arange(-15, 15, 0.01), 2
#: Documents whose words are looked up at once: arrays over all words of thousands would stay in the memory of Spark's driver.
PIECE = 200
#: Numbers in one row when sums are added up.
SLICE = 1 << 14


class Model(NamedTuple):
    """Word weights, the logistic weights of both views, and those that combine their scores."""

    words: np.ndarray
    text: np.ndarray
    page: np.ndarray
    both: np.ndarray


def _word_buckets(t: windows.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and all runs of symbols of each text, end to end, with the bounds of each."""
    data = windows.LOWER[t.data]
    parts = [windows.word_codes(data, t.bounds, gap) for gap in (~LETTERS, ~SYMBOLS)]
    row = np.concatenate([np.repeat(np.arange(len(b) - 1), np.diff(b)) for _, b in parts])
    codes = np.concatenate([c for c, _ in parts]) % np.uint64(WORDS)
    return codes[np.argsort(row, kind="stable")].astype(np.int32), parts[0][1] + parts[1][1]


def _page_features(t: windows.Texts) -> np.ndarray:
    """Layout in numbers, then source and language as one bucket each."""
    size = np.diff(t.bounds)
    share = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[t.data])])[t.bounds]) / np.maximum(size, 1)
    codes, bounds = windows.word_codes(t.data, t.bounds)
    words = np.diff(bounds)
    again = np.concatenate([[0], np.cumsum(codes[1:] == codes[:-1]), [0]])  # words that repeat the one before
    stutter = (again[np.maximum(bounds[1:] - 1, 0)] - again[np.minimum(bounds[:-1], np.maximum(len(codes) - 1, 0))]) / np.maximum(words, 1)
    numbers = [np.log1p(size), np.log1p(words), size / np.maximum(words, 1) / 10, *(10 * share(x) for x in (UPPER, SYMBOLS, np.arange(256) == 10)), 10 * stutter * (words > 0)]
    out = [np.minimum(np.stack(numbers, 1), 20)]
    for column, buckets in (("source", SOURCES), ("lang", LANGUAGES)):
        names = [(x or "").encode() for x in t.rows.column(column).to_pylist()]
        bounds = np.concatenate([[0], np.cumsum([len(n) for n in names])])
        codes = windows.range_hashes(windows.BYTE_CODES[np.frombuffer(b"".join(names), np.uint8)], bounds[:-1], bounds[1:])
        out.append(np.eye(buckets)[(codes % np.uint64(buckets)).astype(np.int64)])
    return np.concatenate(out, 1)


def _text_features(buckets: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The strongest evidence against and for each text, and the mean and number of words that count against it."""
    if not len(bounds) - 1:
        return np.zeros((0, 4))
    own = np.append(weights[buckets], 0.0)
    some = np.diff(bounds) > 0
    pick = lambda f: np.where(some, f.reduceat(own, bounds[:-1]), 0.0)
    against = np.add.reduceat(own > 1, bounds[:-1]) * some
    return np.stack([pick(np.maximum), pick(np.minimum), 5 * pick(np.add) / np.maximum(np.diff(bounds), 1), np.log1p(against)], 1)


def _slopes(x: np.ndarray, bad: np.ndarray, w: np.ndarray) -> np.ndarray:
    """What these rows add to Newton's equations: a square matrix and, as its last row, the right side."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1)
    p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
    return np.concatenate([(x * (p * (1 - p) + 1e-6)[:, None]).T @ x, [x.T @ (bad - p)]])


def _fit(known: list[tuple[np.ndarray, np.ndarray]], penalty: float = 1.0, taught: DataFrame | None = None) -> list[np.ndarray]:
    """Logistic regressions by Newton's method, one for each pair of features and labels; the last weight is the constant.

    ``taught`` has more rows for them (``view, bad, x``), of which only sums leave the tasks.
    """
    fits = [np.zeros(x.shape[1] + 1) for x, _ in known]
    for _ in range(25):
        sums = [_slopes(x, bad, w) for (x, bad), w in zip(known, fits, strict=True)]
        if taught is not None:

            def add(rows: pa.RecordBatch, fits: list[np.ndarray] = fits) -> np.ndarray:
                view, bad = (rows.column(c).to_numpy() for c in ("view", "bad"))
                xs = [_numbers(rows.column("x").filter(pa.array(view == k)), np.float32).reshape(-1, len(w) - 1) for k, w in enumerate(fits)]
                return np.concatenate([_slopes(x, bad[view == k], fits[k]).ravel() for k, x in enumerate(xs)])

            more = np.split(_total(taught, add, sum(x.size for x in sums)), np.cumsum([x.size for x in sums])[:-1])
            sums = [x + m.reshape(x.shape) for x, m in zip(sums, more, strict=True)]
        ridges = [np.diag([penalty] * (len(w) - 1) + [1e-3]) for w in fits]
        steps = [np.linalg.solve(x[:-1] + ridge, x[-1] - ridge @ w) for x, ridge, w in zip(sums, ridges, fits, strict=True)]
        fits = [w + step for w, step in zip(fits, steps, strict=True)]
        if max(np.abs(step).max() for step in steps) < 1e-6:
            break
    return [np.round(w, 9) for w in fits]  # the order in which tasks are added up leaves no trace


def _total(rows: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], size: int) -> np.ndarray:
    """The sum over all batches of the ``size`` numbers that ``add`` makes of each."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += add(batch)
        for k in range(0, size, SLICE):
            if total[k : k + SLICE].any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([k], pa.int32()), "sums": [total[k : k + SLICE].tobytes()]})

    def merge(parts: pa.Table) -> pa.Table:
        return pa.table({"slice": parts.column("slice")[:1], "sums": [sum(np.frombuffer(x.as_py()) for x in parts.column("sums")).tobytes()]})

    total = np.zeros(size)
    for r in rows.mapInArrow(fill, "slice int, sums binary").groupBy("slice").applyInArrow(merge, "slice int, sums binary").collect():
        total[r["slice"] : r["slice"] + SLICE] = np.frombuffer(r["sums"])
    return total


def _numbers(column: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _logit(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -15, 15)


class _Sample(NamedTuple):
    """Word buckets, page features and half of some documents."""

    buckets: np.ndarray
    bounds: np.ndarray
    page: np.ndarray
    half: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch | pa.Table) -> _Sample:
        words = rows.column("words").to_pylist()
        page = _numbers(rows.column("page"), np.float32).reshape(len(words), -1 if words else 0)
        return cls(np.frombuffer(b"".join(words), np.int32), np.concatenate([[0], np.cumsum([len(w) // 4 for w in words])]).astype(np.int64), page, rows.column("half").to_numpy())

    def take(self, chosen: np.ndarray) -> _Sample:
        """The documents for which ``chosen`` is true."""
        size = np.diff(self.bounds)
        bounds = np.concatenate([[0], np.cumsum(size[chosen])])
        return _Sample(self.buckets[np.repeat(chosen, size)], bounds, self.page[chosen], self.half[chosen])

    def pieces(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """A few documents at a time: which, their word buckets and the bounds of each."""
        for k in range(0, max(len(self.half), 1), PIECE):
            bounds = self.bounds[k : k + PIECE + 1]
            yield slice(k, k + PIECE), self.buckets[bounds[0] : bounds[-1]], bounds - bounds[0]

    def text(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([_text_features(buckets, bounds, weights) for _, buckets, bounds in self.pieces()])

    def crossed(self, halves: list[np.ndarray]) -> np.ndarray:
        """Text features by the words weighed on the other half."""
        return np.where(self.half[:, None] == 0, self.text(halves[1]), self.text(halves[0]))

    def counts(self, bad: np.ndarray) -> np.ndarray:
        """Documents with each bucket, and all of them at the end, by half and label."""
        group = (2 * self.half + bad).astype(np.int64)
        counts = np.bincount(group * (WORDS + 1) + WORDS, minlength=4 * (WORDS + 1))
        for rows, buckets, bounds in self.pieces():
            row, bucket = np.divmod(np.unique(np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * WORDS + buckets), WORDS)
            np.add.at(counts, group[rows][row] * (WORDS + 1) + bucket, 1)
        return counts.reshape(2, 2, WORDS + 1)

    def scores(self, weights: np.ndarray, text: np.ndarray, page: np.ndarray) -> list[np.ndarray]:
        """For the text and the page view what the other one, which teaches it, finds."""
        return [_logit(self.page, page), _logit(self.text(weights), text)]


def _labelled(rows: DataFrame) -> tuple[_Sample, np.ndarray]:
    """The rows and which of them are bad, by id."""
    found = rows.toArrow().sort_by("doc_id")
    return _Sample.of(found), found.column("bad").to_numpy().astype(np.int64)


def _weigh(counts: np.ndarray) -> np.ndarray:
    """Log-odds of each bucket's presence in bad against good texts, where the difference is beyond chance."""
    counts, n = counts[:, :-1], counts[:, -1:] + 1.0
    share, overall = (counts + 0.5) / n, (counts.sum(0) + 0.5) / n.sum()
    error = np.sqrt(overall * (1 - np.minimum(overall, 0.999)) * (1 / n).sum())
    return np.where(np.abs(share[1] - share[0]) > EVIDENCE * error, np.log(share[1] / share[0]), 0.0).astype(np.float32)


def _limits(others: DataFrame, views: tuple[np.ndarray, ...], part: float, share: float) -> list[tuple[float, float]]:
    """For each view the scores up to which documents are taught as good and from which as bad: the surest ``part`` of all."""
    size = len(STEPS) + 1
    step = lambda score: np.bincount(np.searchsorted(STEPS, score, "right"), minlength=size)
    found = _total(others, lambda rows: np.concatenate([step(x) for x in _Sample.of(rows).scores(*views)]), 2 * size).reshape(2, -1)
    limits = []
    for n in found:
        best = np.searchsorted(np.cumsum(n), n.sum() * part * (1 - share))
        worst = size - 1 - np.searchsorted(np.cumsum(n[::-1]), n.sum() * part * share)
        limits.append((min(STEPS[min(best, size - 2)], -SURE), max(STEPS[max(worst - 1, 0)], SURE)))
    return limits


def _teach(others: DataFrame, views: tuple[np.ndarray, ...], limits: list[tuple[float, float]], own: _Sample, bad: np.ndarray) -> tuple[np.ndarray, ...]:
    """Both views, fitted on the labelled documents and on all others that the view before was sure of."""

    def sure(rows: pa.RecordBatch) -> Iterator[tuple[_Sample, np.ndarray]]:
        s = _Sample.of(rows)
        for score, (best, worst) in zip(s.scores(*views), limits, strict=True):
            at = (score < best) | (score >= worst)
            yield s.take(at), (score[at] > 0).astype(np.int64)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if len(rows):
                (text, text_bad), (page, page_bad) = sure(rows)
                for view, x, labels in ((0, text.crossed(halves), text_bad), (1, page.page, page_bad)):
                    yield pa.RecordBatch.from_pydict({"view": pa.array([view] * len(x), pa.int32()), "bad": pa.array(labels, pa.int64()), "x": pa.array([v.tobytes() for v in x.astype(np.float32)], pa.binary())})

    counts = own.counts(bad) + _total(others, lambda rows: (lambda s, b: s.counts(b).ravel())(*next(sure(rows))), 4 * (WORDS + 1)).reshape(2, 2, -1)
    halves = [_weigh(c) for c in counts]
    taught = stored(others.mapInArrow(features, "view int, bad long, x binary"))
    return _weigh(counts.sum(0)), *_fit([(own.crossed(halves), bad), (own.page, bad)], taught=taught)


def train(docs: DataFrame, labels: DataFrame, most_labelled: int = 6000, rounds: int = 3) -> Model | None:
    """Fits both views on documents with labels (``doc_id, quality, toxic``), then lets each teach the other.

    A document is good with quality 1 and without toxicity. At most ``most_labelled`` labelled documents, chosen by a hash of
    their id, come to the driver as numbers. In every round each view scores all other documents and labels those
    it is surest of, about a tenth of all in the last round, for the other view's next fit; only sums over them leave the
    tasks. A third of the labelled documents is held back to calibrate both scores and combine them. None without examples
    of both kinds.
    """
    rated = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max(((F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).cast("int")).alias("bad"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            buckets, bounds = _word_buckets(t)
            words = [np.sort(buckets[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_pydict({"doc_id": t.rows.column("doc_id"), "words": pa.array(words, pa.binary()), "page": [x.tobytes() for x in _page_features(t).astype(np.float32)]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    described = windows.in_small_batches(docs).select("doc_id", "text", "source", "lang").mapInArrow(describe, f"doc_id {kind}, words binary, page binary")
    table = stored(described.withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")))
    some = F.broadcast(stored(table.select("doc_id").distinct().join(rated, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)))
    others = table.join(some, "doc_id", "left_anti").select("words", "page", "half")
    sample, bad = _labelled(table.join(some, "doc_id"))
    held = np.arange(len(bad)) % 3 == 0
    if min(np.bincount(bad[~held], minlength=2).min(), np.bincount(bad[held], minlength=2).min()) < 2:
        return None
    fit, check, bad, known = sample.take(~held), sample.take(held), bad[~held], bad[held]
    counts = fit.counts(bad)
    views = _weigh(counts.sum(0)), *_fit([(fit.crossed([_weigh(c) for c in counts]), bad), (fit.page, bad)])
    for k in range(0 if others.isEmpty() else rounds):
        views = _teach(others, views, _limits(others, views, (k + 1) / (10 * rounds), bad.mean()), fit, bad)
    both = _fit([(np.stack(check.scores(*views)[::-1], 1), known)], 0.1)[0]
    return Model(*views, both)


def _judge(t: windows.Texts, m: Model) -> list[np.ndarray]:
    """The chance of a good document by its text, by its page and by both."""
    views = np.stack([_logit(_text_features(*_word_buckets(t), m.words), m.text), _logit(_page_features(t), m.page)], 1)
    return [1 / (1 + np.exp(x)) for x in (views[:, 0], views[:, 1], _logit(views, m.both))]


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``(doc_id, text_score, page_score, quality, accepted)`` for every row; ``quality`` is the chance of a good document.

    Documents of at least even chance are accepted. Null texts, sources and languages count as empty. Without a model all
    are accepted with quality 1. An empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        return docs.select("doc_id", *(F.lit(1.0).alias(c) for c in ("text_score", "page_score", "quality")), F.lit(True).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            good = _judge(t, shared.value)
            yield pa.RecordBatch.from_pydict({"doc_id": t.rows.column("doc_id"), "text_score": good[0], "page_score": good[1], "quality": good[2], "accepted": good[2] >= 0.5})

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(run, f"doc_id {kind}, text_score double, page_score double, quality double, accepted boolean")


def good_documents(docs: DataFrame, model: Model | None) -> DataFrame:
    """The rows of ``docs`` that ``score`` accepts, with all their columns."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in windows.texts(batches):
            yield t.rows.filter(pa.array(_judge(t, shared.value)[2] >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score(docs, train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
