"""Stages of the corpus pipeline on small rows."""

from __future__ import annotations

import corpus_pipeline


def test_documents_go_only_if_repeated_lines_leave_nothing(spark):
    shared = "this passage of several words stands in many documents"
    rows = [(1, shared), (2, f"{shared}\nOwn words"), (3, f"{shared}\n \t"), (4, f"{shared}\n昔々ある所にお爺さんが"), (5, "short")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars long")
    got = {tuple(r) for r in corpus_pipeline.without_repeated_lines(spark, docs, "").collect()}
    assert got == {(1, shared, len(shared)), (2, "Own words", 9), (4, "昔々ある所にお爺さんが", 11), (5, "short", 5)}
