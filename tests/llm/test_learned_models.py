"""Learned models: languages, quality and word n-grams."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callqa.llm import ngram_model
from callqa.llm.language import identify_languages
from callqa.llm.ngram_model import STEPS, Sequence, Trie, _pack, score_texts
from callqa.llm.quality import kth_largest, select_by_importance


def prose(rng: random.Random, letters: str, words: int) -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def mixed(spark):
    """Made-up languages: one uses the first letters, the other the last ones."""
    rng = random.Random(5)
    rows = [(i, prose(rng, ("abcdef", "uvwxyz")[i % 2], 30), ("aa", "zz")[i % 2]) for i in range(200)]
    return spark.createDataFrame([*rows, (900, None, None), (901, "123 !", "aa"), (902, "", None)],
                                 "doc_id long, text string, lang string")


def test_languages(mixed):
    out = {r.doc_id: r for r in identify_languages(mixed, mixed.where("doc_id % 3 = 0")).collect()}
    assert all(out[i].lang_pred == ("aa", "zz")[i % 2] and 0.5 < out[i].score <= 1 for i in range(200))
    assert all((out[i].lang_pred, out[i].score) == ("und", 0) for i in (900, 901, 902))
    assert {r.lang_pred for r in identify_languages(mixed, mixed.limit(0)).collect()} == {"und"}


def test_quality_keeps_what_reads_like_the_targets(spark, mixed):
    targets = mixed.where("lang = 'aa' and doc_id < 100").select("doc_id")
    kept = {r.doc_id for r in select_by_importance(mixed, targets).collect()} - {900, 901, 902}
    # The line rests on ten held-out targets here, so a few of the others may fall below it.
    assert not kept & set(range(1, 200, 2)) and len(kept) >= 85
    assert select_by_importance(mixed, targets.limit(0)).count() == mixed.count()
    assert select_by_importance(mixed.limit(0), targets).count() == 0


def test_kth_largest(spark):
    values = [random.Random(1).gauss(0, 5) for _ in range(3000)] + [2.5] * 50
    table = spark.createDataFrame([(v,) for v in values], "x double")
    for k in (1, 700, 1000, 3050):
        assert kth_largest(table, "x", k) == sorted(values, reverse=True)[k - 1]


@pytest.mark.parametrize("n,universe", [(1, 10), (5, 5), (3000, 10**6), (5000, 6000), (9000, 10**12)])
def test_sequence_finds_its_values(n, universe):
    rng = np.random.default_rng(n)
    values = np.unique(np.concatenate([rng.integers(0, universe, n), np.arange(min(universe, n) // 2)]))
    asked = np.concatenate([values, rng.integers(0, universe, 3000)])
    wanted = np.where(np.isin(asked, values), np.searchsorted(values, asked), -1)
    made = Sequence(values, universe)
    assert np.array_equal(made.find(asked), wanted)
    assert np.array_equal(made.get(np.arange(len(values))), values)


def test_scores(spark):
    rng = random.Random(2)
    # One phrase recurs, so the n-gram model should like it better than single words do.
    made = {i: " ".join(["the quick fox runs"] * rng.randint(0, 3) + [prose(rng, "abc", rng.randint(0, 9))]) for i in range(300)}
    made |= {300: None, 301: "", 302: "never seen words", 303: "the quick fox runs"}
    docs = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    counts = Counter(t for i, text in made.items() if i < 250 for t in tokens(text))
    total, bottom = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    out = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 250).collect()}
    for i, text in made.items():
        words, row = tokens(text), out[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / bottom) for w in words))
        assert row.score <= 0
    assert out[303].score > out[303].base_score + 1
    assert score_texts(docs, F.lit(False)).agg({"score": "max"}).first()[0] == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def plain_model(made: dict[int, str], trained: set[int], order: int, prior: float):
    """The score of a text when each context counts ``prior`` words of the next shorter one."""
    tokens = lambda text: (*text.split(), None)
    runs = lambda words, k: [words[i:i + k] for i in range(len(words) - k + 1)]
    counts = Counter(g for i in trained for k in range(1, order + 1) for g in runs(tokens(made[i]), k))
    words = [n for g, n in counts.items() if len(g) == 1]

    def chance(g):
        if len(g) == 1:
            return (counts[g] + 0.5) / (sum(words) + 0.5 * (len(words) + 1))
        return (counts[g] + prior * chance(g[1:])) / (counts[g[:-1]] + prior)
    return lambda text: sum(math.log10(chance(tokens(text)[max(0, i - order + 1):i + 1])) for i in range(len(tokens(text))))


@pytest.mark.parametrize("order,share,chunk", [(3, 1e-5, 10**6), (3, 0.02, 200), (1, 0.1, 50), (4, 0.05, 300)])
def test_scores_equal_a_plain_model(spark, monkeypatch, order, share, chunk):
    """Also when texts come in many chunks, tries in many shards and frequent words are split."""
    rng = random.Random(4)
    made = {i: prose(rng, "ab", rng.randint(0, 30)) for i in range(120)}
    # Rows without an id, or with one that another row has, are texts of their own.
    rows = [*made.items(), (None, made[3]), (None, made[4]), (5, made[5])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name, value in {"FREQUENT_SHARE": share, "CHUNK_TOKENS": chunk, "SHARD_BYTES": chunk * 5}.items():
        monkeypatch.setattr(ngram_model, name, value)
    out = score_texts(docs, F.col("doc_id").between(10, 99), order=order, prior=3.0).collect()
    score = plain_model(made, set(range(10, 100)), order, 3.0)
    assert len(out) == len(rows)
    wanted = sorted((-1 if i is None else i, score(text)) for i, text in rows)
    # Counts of longer n-grams are rounded to steps of 0.05 %.
    assert np.allclose(sorted((-1 if r.doc_id is None else r.doc_id, r.score) for r in out), wanted, rtol=3e-4)


@pytest.mark.parametrize("high", [9, 2**30])
def test_distinct_pairs_and_places_in_their_ranges(high):
    """Also for numbers too large to be sorted together with their places."""
    rng = np.random.default_rng(5)
    first, second = (rng.integers(0, 9, 4000, np.int32) * np.int32(high // 9) for _ in range(2))
    first, second = first[:3000], np.append(second[:2999], np.int32(high))
    one, two, which = ngram_model._distinct_pairs(first, second)
    assert list(zip(one.tolist(), two.tolist())) == sorted(set(zip(first.tolist(), second.tolist())))
    assert np.array_equal(one[which], first) and np.array_equal(two[which], second)
    begin, end = np.searchsorted(one, first), np.searchsorted(one, first, side="right")
    assert np.array_equal(ngram_model.successor(two, second, begin, end), which)
    assert (ngram_model.successor(two, second + 1, begin, begin) == -1).all()
    assert [len(v) for v in ngram_model._distinct_pairs(first[:0], second[:0])] == [0, 0, 0]


def test_tries_find_what_follows_a_context():
    """Two made-up chunks that train and one that is only looked up."""
    def cell(words, parts, n):
        return {"words": np.array(words, np.uint64).tobytes(), "parts": [_pack(np.array(p)) for p in parts],
                "n": [_pack(np.array(v)) for v in n]}
    one = cell([5, 9], [[2, 1], [70, 90, 50]], [[4, 1], [2, 1, 1]])
    two = cell([9, 11], [[1, 1], [90, 50]], [[3, 1], [3, 1]])
    asked = cell([5, 9, 11, 13], [[2, 2, 1, 1], [90, 60, 50, 90, 90, 70]], [[0] * 4, [0] * 6])
    words, pairs = Trie([one, two, asked], 2).look_up(asked)
    assert words.tolist() == [4, 4, 1, 0]
    assert np.rint(np.exp2(pairs / STEPS) - 1).tolist() == [1, 0, 1, 3, 0, 0]


def test_rare_phrases_count_in_a_large_corpus(spark):
    large = spark.range(100).select(F.col("id").alias("doc_id"), F.expr("repeat('one more ', 50000)").alias("text"))
    phrase = spark.createDataFrame([(i, "pale moons rarely sing") for i in range(100, 103)], "doc_id long, text string")
    row = score_texts(large.unionAll(phrase), F.lit(True)).where("doc_id = 100").first()
    assert row.train_tokens > 10_000_000 and row.score > row.base_score + 10
