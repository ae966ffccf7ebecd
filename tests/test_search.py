"""Approximate search against exact search, and the embedding index upkeep."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from callqa.operators import search as srch
from callqa.plans import search
from support import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_search_recall_and_rows(spark, scale):
    root = data_root(scale)
    exact = search.search_calls(spark, root).collect()
    approx = search.approximate_call_search(spark, root).collect()
    truth: dict[str, set] = {}
    for r in exact:
        truth.setdefault(r["question_key"], set()).add(r["file_path"])
    got: dict[str, list] = {}
    for r in approx:
        got.setdefault(r["question_key"], []).append(r)
    recalls = [len(truth[q] & {r["file_path"] for r in got.get(q, [])}) / len(truth[q])
               for q in truth]
    assert sum(recalls) / len(recalls) >= 0.9
    for q, paths in truth.items():
        if len(paths) == 5:
            assert len(got[q]) == 5
    # Every returned similarity is the true cosine of its pair.
    exact_sims = {(r["question_key"], r["file_path"]): r["similarity"] for r in exact}
    for q, rows in got.items():
        for r in rows:
            if (q, r["file_path"]) in exact_sims:
                assert abs(exact_sims[(q, r["file_path"])] - r["similarity"]) < 1e-9


def test_sync_leaves_nothing_to_embed(spark, tmp_path):
    root = data_root("sf0.01")
    index = search.sync_transcript_embeddings(spark, root, target=str(tmp_path / "idx"))
    gold = spark.read.parquet(f"{root}/enriched_calls.parquet")
    as_cache = index.select(F.lit("transcript").alias("source_kind"),
                            F.col("file_path").alias("source_key"), "text_sha", "embedding")
    plan = srch.embedding_sync_plan(gold, as_cache)
    assert plan.where(F.col("action") == "embed").count() == 0
    assert plan.where(F.col("action") == "drop").count() == 0
    gold_paths = {r[0] for r in gold.where(F.col("transcription").isNotNull())
                  .select("file_path").distinct().collect()}
    assert {r[0] for r in index.select("file_path").collect()} == gold_paths
    same = ["file_path", *search.CALL_DETAILS]
    assert index.select(same).exceptAll(gold.select(same).distinct()).count() == 0


def test_hashed_embedding_is_unit_length(spark):
    # Made-up sentences for the test.
    df = spark.createDataFrame([("I understand, let me help",), ("",), (None,)], "t STRING")
    rows = df.select(srch.hashed_embedding(F.col("t")).alias("e")).collect()
    norm = sum(x * x for x in rows[0]["e"]) ** 0.5
    assert len(rows[0]["e"]) == 32 and abs(norm - 1) < 1e-5
    assert all(x == 0 for x in rows[1]["e"])


def test_search_in_blocks_finds_the_same(spark):
    root = data_root("sf0.01")
    index = spark.read.parquet(f"{root}/embedding_cache.parquet")
    gold = spark.read.parquet(f"{root}/enriched_calls.parquet")
    rows = lambda found: sorted((r.question_key, r["rank"], r.file_path) for r in found.collect())
    n = srch.questions(index).count()
    assert rows(srch.search_calls(index, gold, block_questions=n // 3)) == rows(srch.search_calls(index, gold))


def test_approximate_search_takes_any_number_of_questions(spark):
    root = data_root("sf0.01")
    index = spark.read.parquet(f"{root}/embedding_cache.parquet")
    gold = spark.read.parquet(f"{root}/enriched_calls.parquet")
    rows = lambda found: sorted((r.question_key, r["rank"], r.file_path) for r in found.collect())
    # With all lists probed, the answers are the exact ones.
    found = srch.approximate_search(index, gold, lists=6, probes=6, block_questions=srch.questions(index).count() // 3)
    assert rows(found) == rows(srch.search_calls(index, gold))


def test_sync_keeps_vectors_of_one_model(spark, tmp_path):
    index = search.sync_transcript_embeddings(spark, data_root("sf0.01"), target=str(tmp_path / "idx"))
    assert [r.model for r in index.select("model").distinct().collect()] == ["hashing-32"]


def test_long_texts_are_embedded_in_one_pass(spark):
    """Words that were made up for the test. One with known hashes checks buckets and signs."""
    words = [f"word{i % 700}" for i in range(100_000)]
    df = spark.createDataFrame([(" ".join(words),)] * 40, "t STRING")
    hashes = [r.h for r in spark.createDataFrame([(w,) for w in words[:700]], "w STRING").select(F.xxhash64("w").alias("h")).collect()]
    sums = [0] * 32
    for i, h in enumerate(hashes):
        sums[h % 32] += (-1 if h >> 16 & 1 else 1) * (143 if i < 600 else 142)
    norm = sum(x * x for x in sums) ** 0.5
    started = time.monotonic()
    rows = df.select(srch.hashed_embedding(F.col("t")).alias("e")).collect()
    assert time.monotonic() - started < 30
    assert all(r.e == pytest.approx([x / norm for x in sums], abs=1e-6) for r in rows)
