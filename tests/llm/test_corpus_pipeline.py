from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents_and_keep_clean_ones(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert docs.columns == columns
        after = docs.count()
        assert 0.7 * before < after <= before, name
        before = after


def test_odd_and_empty_documents_pass_through(spark, sf001, odd_docs):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, sf001), "stage")
        assert {"doc_id", "token_ids"} <= set(docs.columns)
        assert docs.filter("NOT exact").count() == 0
