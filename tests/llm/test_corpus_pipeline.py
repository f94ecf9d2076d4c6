"""The whole corpus pipeline on a small table."""

from __future__ import annotations

import os

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer folder")
def test_every_stage_works_on_what_the_last_one_kept(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    known, columns = {r.doc_id for r in docs.collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.documents.stored(stage(spark, docs, tables), "pipeline-test")
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= {r.doc_id for r in before.select("doc_id").collect()} <= known, name
        assert len(kept) > 0.5 * len(known) and (name == "tokens" or docs.columns == columns), name
