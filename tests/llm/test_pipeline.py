"""The whole pipeline over a small table, stage by stage."""

from __future__ import annotations

import os

from corpus_pipeline import STAGES, run


def test_stages_keep_columns_and_thin_out(spark, tiny):
    documents = spark.read.parquet(os.path.join(tiny, "documents.parquet"))
    rows = documents.collect()
    left, columns = {r["doc_id"]: r["text"] for r in rows}, documents.columns
    for name, stage in STAGES[:-1]:
        documents = stage(spark, documents, tiny)
        assert documents.columns == columns, name
        got = {r["doc_id"]: r for r in documents.collect()}
        assert got.keys() <= left.keys() and all(len(got[d]["text"] or "") <= len(left[d] or "") for d in got)
        assert all(r["n_chars"] == len(r["text"] or "") for r in got.values())
        left = {d: r["text"] for d, r in got.items()}
    assert 0 < len(left) < len(rows)
    assert {r["doc_id"] for r in run(spark, tiny).collect()} == left.keys()
