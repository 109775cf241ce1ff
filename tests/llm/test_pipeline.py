"""The corpus pipeline on odd documents: every stage's decision takes effect."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with a piece model")


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    # Made-up additions: a copy, personal data, and texts that no language has.
    text = " ".join(f"the thing and that thin hand {i}" for i in range(80))
    other = " ".join(f"which {i} would there be about" for i in range(80, 160))
    more = [(-1, text, "en", "src1"), (-2, text, None, "src1"), (-3, f"{other} mail me@home.example now", "en", "src2"), (-4, "123 456", "en", "src1"), (-5, None, "en", "src1")]
    added = spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t, lang, source in more], docs.schema)
    found = docs.unionByName(added)
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, found, odd).persist()
        seen[name] = {r.doc_id: r for r in found.collect()}
        if name != "pieces":
            assert found.columns == docs.columns
    assert {-1, -2, -3} <= set(seen["language"]) and not {-4, -5} & set(seen["language"])
    assert -2 in seen["near-duplicates"] and -1 not in seen["near-duplicates"]
    assert "mail <email> now" in seen["personal-data"][-3].text and len(seen["personal-data"]) == len(seen["near-duplicates"])
    assert set(seen["mix"]) < set(seen["personal-data"])
    assert set(seen["pieces"]) == set(seen["mix"]) and all(r.restored for r in seen["pieces"].values())


def test_one_row_stays_of_repeated_rows_and_missing_ids(spark, odd):
    # Made-up texts, far apart from each other.
    texts = {name: " ".join(f"{name}{i * i}" for i in range(60)) for name in "abcd"}
    rows = [(1, "a"), (1, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "c"), (7, "d"), (7, "a")]
    docs = spark.createDataFrame([(i, texts[t], "en", "src1", len(texts[t])) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = corpus_pipeline.one_of_each_group(spark, docs, odd).collect()
    assert sorted((r.text[0], r.doc_id) for r in found) == [("a", 1), ("b", None), ("c", 5), ("d", 7)]


def test_empty_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
    assert docs.collect() == []
