"""The whole pipeline on the smallest tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_only_drop_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and after <= before and len(after) > 0.6 * len(before)
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == before


def test_run_packs_documents(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.columns[:2] == ["doc_id", "piece"]
    used = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert used and max(r[1] for r in used) <= 4096
