"""The prefix trie against a plain one that follows every conversation turn by turn."""

from __future__ import annotations

import hashlib
import random

import pytest

from callqa.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, node string, depth int"


def plain_trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(i)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        is_leaf = lambda p: not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p)
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(talks[i]) == len(path)))
        rows.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
                  sum(len(p) == len(path) + 1 for p in below), sum(map(is_leaf, below)), saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up_talks(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Conversations invented for the test: few different turns, so that many openings agree."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no", "ünï 中"]))
    talks = {rng.randrange(-10**6, 10**6): [turn() for _ in range(rng.choice([0, 1, 2, 4, 5, 8, 9, 13]))] for _ in range(60)}
    shared = [("system", "the same start")] * 6
    talks |= {i: shared + [turn() for _ in range(rng.randrange(4))] for i in range(200_000, 200_040)}
    return talks | {i: shared for i in range(70_000, 70_030)}


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_against_plain_trie(spark, block_turns):
    talks = made_up_talks(block_turns)
    rows = [(i, n or None, r or None, t or None, "x", 1) for i, turns in talks.items() for n, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in talks] * 2 + [(None,)], "conv_id long")
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x", 1)], SCHEMA).repartition(5)
    found = [tuple(r) for r in prefix_trie(turns, ids, block_turns).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(talks)


def test_ties_and_repeated_rows(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "assistant", "a"), (1, None, None, None), (1, 2, "user", "c"), (1, 2, "user", "c"),
            (2, 1, "assistant", "a"), (2, 1, "user", "b"), (2, None, "", "")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    talk = [("", ""), ("assistant", "a"), ("user", "b"), ("user", "c"), ("user", "c")]
    assert set(map(tuple, found.collect())) == plain_trie({1: talk, 2: talk[:3]})


def test_without_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none).count() == 0
    alone = prefix_trie(none, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert set(map(tuple, alone)) == plain_trie({7: [], 3: []})
