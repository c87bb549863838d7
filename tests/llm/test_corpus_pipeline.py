"""The whole preparation: every stage keeps the documents' columns and does what it says."""

from __future__ import annotations

import corpus_pipeline
from geopanel.session import materialize
from geopanel.sources.tables import read_table


def test_stages_on_odd_documents(spark, data_dir):
    root = f"{data_dir}/odd"
    docs = read_table(spark, root, "documents").selectExpr(
        "*", "1 as n_lines", "'x' as runs", "2 as kept", "3 as copy_doc", "4 as copy_text", "5 as _id", "6 as id", "7 as text_id", "8 as row", "9 as `a.b`"
    )
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, root), "stage")
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left == sorted(left, reverse=True)
    assert left[-1] > 0.5 * left[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_table(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(spark, stage(spark, docs, root), "stage")
        assert docs.count() == 0
