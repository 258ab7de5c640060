"""The stages over the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_what_they_should(spark, tiny_root, tmp_path):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet")
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        kept = stage(spark, docs, tiny_root)
        if k < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns, name
        kept.write.parquet(f"{tmp_path}/{k}")
        before, docs = docs.count(), spark.read.parquet(f"{tmp_path}/{k}")
        assert docs.count() > 0.8 * before, name
    assert corpus_pipeline.run(spark, tiny_root).count() > 0


def test_unlabelled_texts_stay(spark, tiny_root):
    rows = [(1, "some words", None), (2, "漢字", None), (3, "12 !?", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.in_known_language(spark, docs, tiny_root).collect()} == {1, 2}


def test_rows_are_kept_apart_whatever_their_ids(spark, tiny_root):
    words = [f"text{i} " + " ".join(f"w{i}x{k}" for k in range(60)) for i in range(6)]
    near = words[3] + " end"
    rows = [(1, words[0]), (1, words[1]), (1, words[1]), (None, words[2]), (None, words[3]), (7, words[3]), (8, near), (9, words[4]), (9, words[4]),
            (None, None), (None, ""), (5, words[5])]
    docs = spark.createDataFrame([(i, t, "en", "one", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    left = docs
    for name in ("exact duplicates", "near duplicates", "mix"):
        left = spark.createDataFrame(stages[name](spark, left, tiny_root).collect(), docs.schema)
        texts = [r["text"] for r in left.collect()]
        assert all(texts.count(w) == 1 for w in (*words[:3], *words[4:])), name
        assert texts.count(words[3]) + texts.count(near) == (2 if name == "exact duplicates" else 1)


def test_stages_without_documents(spark, tiny_root):
    docs = spark.read.parquet(f"{tiny_root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny_root).count() == 0
