"""All stages of the corpus pipeline, one after the other, on rows that include odd ones."""

import os

import corpus_pipeline
from tests.llm.rows import DOCUMENTS, document_rows

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def test_stages_pass_documents_on(spark, scratch_dir):
    rows = document_rows()
    spark.createDataFrame(rows, DOCUMENTS).select(*COLUMNS).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    given = {r[0]: r[1] for r in rows}
    docs = spark.read.parquet(os.path.join(scratch_dir, "documents.parquet"))
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch_dir).write.parquet(os.path.join(scratch_dir, name))
        docs = spark.read.parquet(os.path.join(scratch_dir, name))
        left[name] = docs.collect()
        assert {r.doc_id for r in left[name]} <= set(given)
        assert name == "tokens" or docs.columns == COLUMNS
    assert {r.doc_id for r in left["quality rules"]} > {r.doc_id for r in left["near copies"]}
    assert sum(r.text == given[0] for r in left["near copies"]) <= 1
    assert [r.text for r in left["tokens"]] and sorted(r.text for r in left["tokens"]) == sorted(r.text for r in left["source mix"])
    assert all(r.n_tokens == len(r.tokens) for r in left["tokens"])


def test_no_documents(spark, scratch_dir):
    spark.createDataFrame([], DOCUMENTS).select(*COLUMNS).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
