"""Benchmark decontamination: a BM25 index of test items that every training passage queries.

The index holds one posting list per word, cut into blocks of items with the largest
weight of each block. A passage first adds up block maxima: only blocks whose sum can
reach the threshold are scored item by item, as in block-max WAND. Weights are divided by
the score of an item against itself, so one threshold serves long and short items. What
is retrieved counts as a leak once enough of the item's phrases stand in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, text_bytes
from callqa.llm.index_words import phrases, positions, script_words

BLOCK_ITEMS = 32
#: Bytes of item text per index. Larger benchmarks are indexed in parts, one pass each.
PART_BYTES = 4_000_000
PHRASE_WORDS = 3


@dataclass
class Index:
    """Posting lists of one part of the benchmark. ``starts`` and ``block_starts`` give the
    range of each word in the postings and in their block maxima."""

    item_ids: list
    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_max: np.ndarray
    phrases: list[np.ndarray]
    widths: list[int]
    passage_words: int


def build_index(item_ids: list, texts: list[bytes], k1: float = 1.2, b: float = 0.75) -> Index:
    """Index test items for BM25, each with a score of 1 against itself."""
    words = [script_words(t) for t in texts]
    found = [np.unique(w, return_counts=True) for w in words]
    item = np.repeat(np.arange(len(words)), [len(u) for u, _ in found])
    vocabulary, word = np.unique(np.concatenate([u for u, _ in found]), return_inverse=True)
    count = np.concatenate([c for _, c in found]).astype(float)
    length = np.array([len(w) for w in words], float)
    spread = np.bincount(word, minlength=len(vocabulary))
    idf = np.log(1 + (len(words) - spread + 0.5) / (spread + 0.5))
    weight = idf[word] * count * (k1 + 1) / (count + k1 * (1 - b + b * length[item] / max(length.mean(), 1)))
    weight /= np.bincount(item, weight, len(words))[item]
    order = np.lexsort((item, word))
    word, item, weight = word[order], item[order], weight[order]
    block = word.astype(np.int64) * (len(words) // BLOCK_ITEMS + 1) + item // BLOCK_ITEMS
    first = np.nonzero(np.append(True, block[1:] != block[:-1]))[0] if len(block) else np.zeros(0, int)
    bounds = np.arange(len(vocabulary) + 1)
    return Index(item_ids, vocabulary, np.searchsorted(word, bounds), item, weight,
                 np.searchsorted(word[first], bounds), item[first] // BLOCK_ITEMS,
                 np.maximum.reduceat(weight, first) if len(first) else weight,
                 [np.unique(phrases(w, PHRASE_WORDS)) for w in words],
                 [min(PHRASE_WORDS, len(w)) for w in words], int(2 * length.max(initial=1)))


def _spread(starts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of ``words``, and which word each belongs to."""
    sizes = starts[words + 1] - starts[words]
    owner = np.repeat(np.arange(len(words)), sizes)
    return starts[words][owner] + np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner], owner


def search(index: Index, text: bytes, threshold: float, overlap: float) -> list[tuple]:
    """Items quoted in a text: (item id, BM25 share, phrase share, first word of the passage)."""
    words = script_words(text)
    word = positions(index.words, words)
    hits = np.nonzero(word >= 0)[0]
    if not len(hits):
        return []
    # Passages overlap by half, so a quoted item lies whole in one of them.
    stride = (index.passage_words + 1) // 2
    passage = np.concatenate([hits // stride, hits // stride - 1])
    pairs = np.unique((passage * len(index.words) + np.tile(word[hits], 2))[passage >= 0])
    passage, word = pairs // len(index.words), pairs % len(index.words)
    n_blocks = len(index.item_ids) // BLOCK_ITEMS + 1
    at, owner = _spread(index.block_starts, word)
    reach, place = np.unique(passage[owner] * n_blocks + index.blocks[at], return_inverse=True)
    reach = reach[np.bincount(place, index.block_max[at]) >= threshold]
    if not len(reach):
        return []
    open_passages = np.isin(passage, reach // n_blocks)
    passage, word = passage[open_passages], word[open_passages]
    at, owner = _spread(index.starts, word)
    live = np.isin(passage[owner] * n_blocks + index.items[at] // BLOCK_ITEMS, reach)
    at, owner = at[live], owner[live]
    key, place = np.unique(passage[owner] * len(index.item_ids) + index.items[at], return_inverse=True)
    score = np.bincount(place, index.weights[at])
    best: dict[int, tuple] = {}
    for k in np.nonzero(score >= threshold)[0].tolist():
        item, begin = int(key[k] % len(index.item_ids)), int(key[k] // len(index.item_ids)) * stride
        wanted = index.phrases[item]
        there = phrases(words[begin:begin + 2 * stride], index.widths[item])
        shared = float(np.isin(wanted, there).mean()) if len(wanted) else 0.0
        if shared >= overlap:
            best[item] = max(best.get(item, ()), (shared, float(score[k]), -begin))
    return [(index.item_ids[i], s, o, -b) for i, (o, s, b) in sorted(best.items())]


def _scan(index: Index, threshold: float, overlap: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *hit) for doc, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch))
                    for hit in search(index, text, threshold, overlap)]
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds)],
                ["doc_id", "item_id", "score", "overlap", "passage_start"])
    return run


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", question_col: str = "text", answer_col: str | None = None,
               threshold: float = 0.5, overlap: float = 0.6) -> DataFrame:
    """Training documents that quote test items.

    Returns one row per document and item: doc_id, item_id, score (BM25 of the best passage
    as a share of the item's own), overlap (share of the item's three-word phrases found
    there; a shorter item is one phrase) and passage_start (its first word). With ``answer_col`` question and answer
    count as one text. Items without words are skipped, null and empty texts quote nothing, and
    an empty table on either side gives an empty result. Whole texts are searched, however long.
    Every row with a repeated or null id gives the items that its own text quotes.
    """
    wanted = F.concat_ws(" ", *[F.col(c) for c in (question_col, answer_col) if c])
    items = items.select(F.col(item_col).cast("long").alias("item_id"), wanted.alias("text")).where(
        F.col("text").rlike(r"[^\s\p{Punct}]"))
    parts = int((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) + 1
    docs = id_and_text(docs, id_col, text_col)
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        index = build_index([r.item_id for r in rows], [r.text.encode() for r in rows]) if rows else None
        hits = (docs if index else docs.limit(0)).mapInArrow(
            _scan(index, threshold, overlap),
            "doc_id long, item_id long, score double, overlap double, passage_start long")
        found = hits if found is None else found.unionByName(hits)
    return found
