"""Exact and near duplicates against plain versions over made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from callqa.llm.components import connected_components
from callqa.llm.exact_dedup import exact_duplicates
from callqa.llm.near_dedup import near_duplicates

SCHEMA = "doc_id long, text string, kept string, digest int"


def texts() -> dict[int, str | None]:
    """Random prose with copies, near copies, odd white space, nulls and one long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=rng.randint(1, 6)))
    made: list[str | None] = [None, "", " \t\n", "one", "One", "one ", "a b", "A  b", " ".join(word() for _ in range(9000))]
    for _ in range(25):
        base = [word() for _ in range(rng.randint(5, 80))]
        made.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            made.append(rng.choice([" ", "\n"]).join(copy))
    rng.shuffle(made)
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "other", 0) for i, t in texts().items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_exact_duplicates(spark, docs):
    groups: dict[str, list[int]] = {}
    made = texts()
    for i, text in made.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    wanted = set()
    for bare, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(made[i] or ""), i))
        wanted |= {(i, keep, len(ids), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for i in ids}
    assert set(map(tuple, exact_duplicates(docs).collect())) == wanted
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_one_row_of_each_group_is_kept(spark):
    rows = [(None, "same text"), (4, "same text"), (4, "same text"), (None, "no id"), (None, "no id"), (7, "alone")]
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).where("kept")
    assert sorted((r.doc_id or 0, r.group_size) for r in found.collect()) == [(0, 2), (4, 3), (7, 1)]


def test_pipeline_keeps_every_text_once(spark, tmp_path):
    rng = random.Random(8)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(40))
    made = [prose() for _ in range(30)]
    # Half of the table is loaded twice, some rows have no id, and one of them repeats a named one.
    rows = [*enumerate(made[:20]), *enumerate(made[:10]), *((None, t) for t in made[20:]), (None, made[0])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, made[5])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sorted(i for i in ids if i is not None) == [i for i in range(20) if i != 5] and ids.count(None) == 10


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(spark, docs, width):
    sets = {}
    for i, text in texts().items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        sets[i] = {tuple(words[k:k + n]) for k in range(len(words) - n + 1)} if words else set()
    reach = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if linked and reach[b] < reach[a]:
                    reach[a], changed = reach[b], True
    wanted = {(i, len(s), reach[i], reach[i] == i) for i, s in sets.items()}
    assert set(map(tuple, near_duplicates(docs, shingle_words=width).collect())) == wanted


def test_near_duplicates_without_or_with_used_ids(spark):
    """Made-up texts: two near copies without ids, and two different texts under one id."""
    words = [f"w{i}" for i in range(60)]
    near, other = " ".join(words), " ".join(reversed(words))
    rows = [(None, near), (None, near + " end"), (None, near), (5, other), (5, "alone here"), (9, other + " end"), (None, "by itself"), (None, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shingle_words=2)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [
        (None, 59, None, True), (None, 60, None, True), (None, 59, None, True), (5, 59, 5, True), (5, 1, 5, True), (9, 60, 5, False),
        (None, 1, None, True), (None, 0, None, True)]))


def test_near_duplicates_of_nothing(docs):
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
