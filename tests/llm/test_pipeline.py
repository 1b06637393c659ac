"""Every pipeline stage on odd rows, no rows, and columns named like a stage's own."""

from __future__ import annotations

import pytest

import corpus_pipeline
from bazaar.llm.shipping import ship_package


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_clean_documents(spark, odd, stage):
    ship_package(spark)
    clean = " ".join(f"w{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10]}" for i in range(90))
    rows = [(1, clean, "en", "s", 1, "x", "y"), (2, None, None, None, None, None, None), (3, "", "en", "s", 0, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string, spans string")
    found = stage(spark, docs, odd)
    assert found.dtypes == docs.dtypes
    assert [(r["text"], r["kept"]) for r in found.where("doc_id = 1").collect()] == [(clean, "x")]
    assert stage(spark, docs.limit(0), odd).count() == 0


def test_repeated_rows_are_kept_once(spark, odd):
    ship_package(spark)
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (3, "g h i j k l"), (None, "m n"), (None, "m n")]
    found = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), odd)
    assert sorted(r["doc_id"] or 0 for r in found.collect()) == [0, 0, 1, 3]
