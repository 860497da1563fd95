"""All pipeline stages on odd documents, made up for the test."""

from __future__ import annotations

import os

import pytest

from tests.llm.conftest import prose

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR")


def test_pipeline_on_odd_documents(spark, tmp_path):
    import corpus_pipeline

    passage = prose(80, 1)
    texts = {1: f"{prose(90, 2)} {passage}", 2: f"{passage} {prose(200, 3)}", 3: None, 4: "", 5: "too short", 6: prose(150, 4), 7: prose(150, 4)}
    rows = [(i, text, "en", "site", len(text or ""), "x") for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long, row string"
    docs = spark.createDataFrame(rows + rows[-1:], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in schema.split(", ")], name
    left = {r["doc_id"]: r for r in docs.collect()}
    assert {i: r["text"] for i, r in left.items()} == {1: texts[1], 2: prose(200, 3), 6: texts[6]}
    assert all(r["n_chars"] == len(r["text"]) for r in left.values())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {1, 2, 6}

    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
