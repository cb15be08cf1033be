"""The whole pipeline on a small data folder."""

import corpus_pipeline
from ordermart.llm import jobs


def test_stages_keep_columns_and_pack_what_is_left(spark, sf0001):
    docs = jobs.table(spark, sf0001, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf0001)
        assert left.columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {r["doc_id"] for r in left.select("doc_id").collect()}
    assert 0 < left.count() < docs.count()
