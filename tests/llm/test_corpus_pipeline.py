import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, left, sf001))
        assert kept.columns == columns
        assert 0 < kept.count() < left.count(), name
        assert kept.join(left, columns, "left_anti").isEmpty()
        left = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, sf001)
    assert tokens.where("intact and n_tokens > 0").count() == left.count()
    assert left.groupBy("text").count().where("count > 1").isEmpty()
