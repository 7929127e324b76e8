"""The whole corpus pipeline on made-up documents."""

from __future__ import annotations

import os

import corpus_pipeline

from .conftest import invented_text


def test_pipeline_builds_shards_from_raw_documents(spark, rng, tmp_path, pieces_file, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(pieces_file))
    item = invented_text(rng, 20)
    texts = [invented_text(rng, 60, "ab"[i % 2] * 2) for i in range(120)]
    rows = [(i, t, "ab"[i % 2] * 2, "web") for i, t in enumerate(texts)]
    rows += [(200 + i, texts[0], "aa", "copy") for i in range(5)] + [(300, f"{texts[1]} {item} {texts[2]}", "bb", "leak"), (301, "12 ... !", None, "junk"), (302, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, lang_pred string, score int, size int, path string, letters int"
    docs = spark.createDataFrame([(*r, "clash", 1, 2, "clash", 3) for r in rows], columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([("q", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    held = spark.read.parquet(str(tmp_path / "documents.parquet"))
    expected = [set(range(120)) | set(range(200, 205)) | {300}, set(range(120)) | {300}, set(range(120))]
    for (_, stage), left in zip(corpus_pipeline.STAGES, expected):
        result = stage(spark, held, str(tmp_path))
        assert result.columns == docs.columns
        held = corpus_pipeline.stored(spark, result, "test")
        assert {r["doc_id"] for r in held.select("doc_id").collect()} == left

    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in placed} <= expected[-1] and len(placed) > 60
    for shard in {r["shard"] for r in placed if r["folder"]}:
        own = [r for r in placed if r["shard"] == shard]
        files = spark.read.parquet(own[0]["folder"]).select("doc_id", "text").collect()
        assert sorted(r["doc_id"] for r in files) == sorted(r["doc_id"] for r in own)
        assert all(r["text"] == texts[r["doc_id"]] for r in files)
    assert any(r["folder"] for r in placed)
