"""The pipeline from end to end, on documents made up for this test."""

from __future__ import annotations

import os

import pytest

from restwave.llm import common
from tests.llm.test_operators import prose

corpus_pipeline = pytest.importorskip("corpus_pipeline")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_drop_what_they_should_and_leave_no_tables(spark, frame, scratch):
    passage = prose(900, 30)
    texts = {i: prose(i, 90 + i) for i in range(60)}
    texts |= {100: texts[7], 101: f"{prose(60, 80)} {passage}", 102: None, 103: "", 104: "too short"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    frame([("a", passage), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = frame(rows, DOCUMENT)
    for name, stage in corpus_pipeline.STAGES:
        docs = common.written(stage(spark, docs, scratch), name)
    assert {r["doc_id"] % 93 for r in docs.select("doc_id").collect()} == set(range(60))
    common.remove_intermediate(spark)
    assert not common.intermediate


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_an_empty_table_gives_an_empty_result(spark, frame, scratch):
    frame([], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    frame([], DOCUMENT).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
