"""Ranked search against a plain version that scores every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callqa.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(map(bool, (c for _, c in counted))), sum(c.total() for _, c in counted)
    spread = Counter(t for _, c in counted for t in c)
    wanted: dict = {}
    for i, text in items:
        wanted.setdefault(i, set()).update(terms(text))
    rows = set()
    for item, query in wanted.items():
        hits = []
        for i, held in counted:
            m = 10 + 90 * held.total() * n_docs // n_words if n_words else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * spread[t] + 1)))
                        * (10**9 * held[t] // (1000 * held[t] + 8 * m)) for t in query if held[t])
            hits += [(-score, i is None, i or 0, i)] * (score > 0)
        rows |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(hits)[:k], 1)}
    return rows


def made_up(seed: int) -> tuple[list[tuple], list[tuple]]:
    """Texts invented for the test: words from common to rare, copies, quotes and odd rows."""
    rng = random.Random(seed)
    words = [f"{rng.choice(['Tea', 'Éa', 'x9', '中', 'to'])}{i}" for i in range(300)]
    text = lambda n: rng.choice([" ", ", ", "\n"]).join(words[int(rng.paretovariate(0.6)) % 300] for _ in range(n))
    docs = [text(rng.randint(1, 60)) for _ in range(250)]
    docs += [docs[0]] * 30 + [None, "", " .,;", "the " * 20_000, words[7].upper()]
    items = [text(rng.randint(1, 40)) for _ in range(25)] + [docs[3], docs[0], None, "", "nowhere", words[7] * 2]
    rows = [*enumerate(docs), (3, "tea0 under a used id"), (None, docs[3]), (None, docs[3])]
    return rows, [*enumerate(items), (1, docs[5]), (None, docs[6])]


@pytest.mark.parametrize("block_docs, part_bytes", [(7, 10**6), (400, 500)])
def test_against_plain_ranking(spark, monkeypatch, block_docs, part_bytes):
    monkeypatch.setattr(ranked_search, "PART_BYTES", part_bytes)
    docs, items = made_up(block_docs)
    table = spark.createDataFrame([(i, t, 5, "x") for i, t in docs], "doc_id long, text string, score int, terms string")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    small = lambda batches: ranked_search._index(batches, block_docs=block_docs)
    index = ranked_search.id_and_text(table.repartition(3), "doc_id", "text").mapInArrow(small, ranked_search.INDEX_SCHEMA)
    found = [tuple(r) for r in ranked_search.search(index, asked, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranking(docs, items, 4)


def test_whole_texts_are_ranked(spark):
    docs, items = made_up(1)
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert set(map(tuple, found.collect())) == plain_ranking(docs, items, 10)


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.rank_documents(docs, items).count() == 1


def test_index_files_hold_few_blocks(spark):
    """A task reads all blocks of a file at once, so a large file would need as much memory."""
    docs = spark.range(0, ranked_search.BLOCK_DOCS * 5, 1, 1).selectExpr("id as doc_id", "'tea' as text")
    files = ranked_search.build_index(docs).groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 5 and max(f["count"] for f in files) <= ranked_search.FILE_BLOCKS
