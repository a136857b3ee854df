"""The stages one after another on the smallest corpus and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from clickflow.llm.tables import read_corpus


def test_stages_hand_on_documents(spark, small_dir):
    docs = read_corpus(spark, small_dir, "documents")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "src1", 0), (-2, "", "en", "src1", 0)], docs.schema)
    docs = docs.unionByName(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.schema.simpleString() == docs.schema.simpleString()
        before, rows = {r.doc_id for r in docs.collect()}, left.collect()
        assert rows and {r.doc_id for r in rows} <= before
        docs = spark.createDataFrame(rows, docs.schema)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir).collect()
    assert {r.doc_id for r in pieces} == {r.doc_id for r in rows}
