import os
from zlib import crc32

from pyspark.sql import functions as F

from rotaflow.llm.language_id import document_languages, held_out, identify_languages, learn_languages


def test_held_out_documents_get_their_language(spark, sf001):
    found = document_languages(spark, sf001)
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    rows = found.join(docs.select("doc_id", "text", "lang"), "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.lang and r.text]
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.97 * len(tested) > 100
    sure = [r for r in tested if r.sure]
    assert len(sure) > 0.9 * len(tested) and sum(r.lang == r.lang_pred for r in sure) >= 0.98 * len(sure)


def test_odd_texts(spark, odd_docs, odd_texts):
    learnt = spark.createDataFrame([("the cat and the other hat were there", "en"), ("der hund und die andere katze", "de"), (None, "fr"), ("12 !", "es"), ("word", None)], "text string, lang string")
    samples = learn_languages(learnt)
    assert set(samples) == {"de", "en"}
    got = {r.doc_id: r for r in identify_languages(odd_docs, samples).collect()}
    assert set(got) == {i for i, _ in odd_texts}
    assert all((got[i].lang_pred == "und") == (not any(c.isalpha() for c in t or "")) for i, t in odd_texts)
    assert {r.lang_pred for r in identify_languages(odd_docs, {}).collect()} == {"und"}
    assert identify_languages(odd_docs.where("false"), samples).count() == 0
    assert learn_languages(learnt.where("false")) == {}


def test_samples_ignore_copies_and_order(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).where(~held_out(F.col("doc_id")))
    assert learn_languages(docs.union(docs).repartition(5)) == learn_languages(docs)


def test_long_texts_count_to_their_end(spark):
    samples = {"a": b"lorem ipsum dolor sit amet " * 9, "b": b"quick brown foxes jump over dogs " * 9}
    text = "lorem ipsum dolor " + "quick brown foxes jump over dogs. " * 5000
    assert identify_languages(spark.createDataFrame([(1, text)], "doc_id long, text string"), samples).first().lang_pred == "b"
