import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rotaflow.llm import quality
from rotaflow.llm.quality import score, train


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up documents: every fifth shouts, every seventh insults with an invented word; half have labels."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(400)]
    rows, labels = [], []
    for i in range(3000):
        text = rng.choices(words, k=rng.randrange(20, 200))
        if i % 5 == 0:
            text = [w.upper() + "!!" for w in text]
        if i % 7 == 0:
            text[rng.randrange(len(text))] = "zounds"
        rows.append((i, " ".join(text), "en", f"src{i % 9}"))
        if i % 2:
            labels.append((i, int(i % 5 > 0), int(i % 7 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_told_apart(rated):
    docs, labels = rated
    model = train(docs, labels)
    got = score(docs.where("doc_id % 2 = 0"), model).select("accepted", (F.expr("doc_id % 5 = 0 or doc_id % 7 = 0")).alias("bad")).collect()
    assert sum(r.accepted != r.bad for r in got) >= 0.97 * len(got)
    assert sum(r.accepted for r in got if not r.bad) >= 0.98 * sum(not r.bad for r in got)


def test_odd_rows_and_no_labels(rated, odd_docs, no_docs):
    docs, labels = rated
    model = train(docs, labels)
    assert score(odd_docs, model).where("quality between 0 and 1").count() == odd_docs.count()
    assert score(no_docs, model).count() == 0
    assert train(docs, labels.where("false")) is None
    assert train(no_docs, labels) is None
    assert score(odd_docs, None).where("accepted").count() == odd_docs.count()


def test_words_of_documents_without_labels_are_learnt(spark, monkeypatch):
    """Made-up pages of which only 600 have labels: the bad ones come from one source, and those without a label share a word."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=40) + ["gadzooks"] * (i % 4 == 0 and i >= 600) + ["zounds"] * (i % 4 == 0)), "en", "spam" if i % 4 == 0 else "news") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) quality", "0 toxic")
    seen = []
    plain = quality._teach
    monkeypatch.setattr(quality, "_teach", lambda others, *rest: seen.append(others.count()) or plain(others, *rest))
    model = train(docs, labels)
    assert seen == [8400] * 3
    word = quality._word_buckets(next(quality.windows.texts(iter([pa.RecordBatch.from_pydict({"text": ["gadzooks"]})]))))[0]
    assert model.words[word] > 1


def test_many_words_need_little_memory_besides_their_own():
    rng = np.random.default_rng(6)
    n, words = 4000, 1000
    sample = quality._Sample(rng.integers(0, quality.WORDS, n * words, np.int32), np.arange(n + 1) * words, np.zeros((n, 1)), np.arange(n) % 2)
    weights = np.ones(quality.WORDS, np.float32)
    tracemalloc.start()
    counts, text, part = sample.counts(np.arange(n) % 4 // 2), sample.text(weights), sample.take(np.arange(n) % 3 > 0)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * sample.buckets.nbytes
    assert counts[:, :, -1].sum() == n == len(text) and len(part.buckets) == part.bounds[-1] == len(part.half) * words
