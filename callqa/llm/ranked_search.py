"""Ranked lexical search with an inverted index and MaxScore over bounds of term pairs.

Documents are indexed in blocks, each with the postings of all its terms. For a set of queries,
postings become impacts, and terms that queries use together are stored as pairs with the
documents that hold both and their highest joint impact. A query adds up the bounds of its
pairs. A pair seldom reaches the sum of its two maxima, so the lists that can't lift a document
into the results are known earlier than from the maxima of single terms; and where even the
better term alone is too little, only documents in the intersection are looked at.

Scores are whole numbers, so that they are equal on every machine and in any order.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, small_batches, text_bytes, write_out

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_APART = bytes(b for b in range(128) if not chr(b).isalnum())
_TABLE = bytes.maketrans(_APART + string.ascii_uppercase.encode(), b" " * len(_APART) + string.ascii_lowercase.encode())

#: Text in one block of the index, and documents.
BLOCK_BYTES, BLOCK_DOCS = 8_000_000, 50_000
#: Blocks in one file of the index: a task holds all blocks of a file in memory.
FILE_BLOCKS = 4
#: Query text that is held in memory at once; each such part reads the postings once.
PART_BYTES = 4_000_000
INDEX_SCHEMA = ("doc_ids array<long>, lengths array<long>, terms array<string>, sizes array<long>, "
                "docs array<int>, counts array<int>")
IMPACT_SCHEMA = ("doc_ids array<long>, starts array<long>, docs array<int>, impacts array<long>, "
                 "pair_starts array<long>, pair_docs array<int>, pair_max array<long>")


def _row(schema: str, **lists) -> pa.RecordBatch:
    """One row of lists."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = {}
    for part in schema.split(", "):
        name, kind = part.split(" array<")
        values = pa.array(lists[name], kinds[kind[:-1]])
        columns[name] = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return pa.RecordBatch.from_pydict(columns)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of index or impact tables: lists as arrays, terms and ids as Arrow ones."""
    for batch in batches:
        for i in range(batch.num_rows):
            lists = {name: batch.column(name)[i].values for name in batch.schema.names}
            yield {name: v if name in ("terms", "doc_ids") else v.to_numpy() for name, v in lists.items()}


def _index_block(ids: list, texts: list[bytes]) -> pa.RecordBatch:
    words = pc.split_pattern(pa.array([t.translate(_TABLE) for t in texts], pa.binary()), b" ")
    doc = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    coded = words.flatten().dictionary_encode()
    keys, counts = np.unique(coded.indices.to_numpy().astype(np.int64) * len(texts) + doc, return_counts=True)
    term, doc = keys // len(texts), keys % len(texts)
    # Neighbouring separators leave an empty word between them.
    real = term != pc.index(coded.dictionary, b"").as_py()
    term, doc, counts = term[real], doc[real], counts[real]
    used, sizes = np.unique(term, return_counts=True)
    return _row(INDEX_SCHEMA, doc_ids=ids, lengths=np.bincount(doc, counts, len(texts)).astype(np.int64),
                terms=coded.dictionary.take(pa.array(used)).cast(pa.string()), sizes=sizes, docs=doc, counts=counts)


def _index(batches: Iterator[pa.RecordBatch], block_docs: int = BLOCK_DOCS) -> Iterator[pa.RecordBatch]:
    ids, texts, size = [], [], 0
    for batch in small_batches(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= BLOCK_BYTES or len(ids) == block_docs:
                yield _index_block(ids, texts)
                ids, texts, size = [], [], 0
    if ids:
        yield _index_block(ids, texts)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index whole texts, in the session's shared folder: one row per block of documents, with
    their ids and lengths in terms, the terms, and for each term, one after the other, the
    documents that hold it (as places in the block) and how often."""
    return write_out(id_and_text(docs, id_col, text_col).mapInArrow(_index, INDEX_SCHEMA), "search-index", FILE_BLOCKS)


@dataclass
class Queries:
    """Queries over numbered terms. A unit is a pair of terms, or a term that is left over;
    ``units`` numbers the pairs first, then the terms."""

    ids: list
    terms: list[str]
    weights: np.ndarray
    pairs: np.ndarray
    units: list[np.ndarray]


def plan_queries(rows: list[tuple], n_docs: int) -> Queries:
    """Weigh the terms of queries, given as (id, [(term, documents with it)]), and pair those
    of similar weight: rare terms seldom meet, so that their joint impact is far below the sum."""
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for _, terms in rows for t, df in terms}
    terms = sorted(t for t, w in weight.items() if w > 0)
    number = {t: i for i, t in enumerate(terms)}
    own = [sorted((number[t] for t, _ in wanted if t in number), key=lambda i: (-weight[terms[i]], i)) for _, wanted in rows]
    pairs = {p: i for i, p in enumerate(sorted({p for o in own for p in zip(o[::2], o[1::2])}))}
    units = [[pairs[p] for p in zip(o[::2], o[1::2])] + [len(pairs) + i for i in o[len(o) // 2 * 2:]] for o in own]
    return Queries([i for i, _ in rows], terms, np.array([weight[t] for t in terms], np.int64),
                   np.array(list(pairs), np.int64).reshape(-1, 2), [np.array(u, np.int64) for u in units])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges with these starts and sizes, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _weigh(queries: Queries, n_docs: int, n_words: int):
    """Turn the postings of each block into impacts of the terms that ``queries`` use, and store
    the intersection and the highest joint impact of each pair."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(queries.terms, pa.string())
        for row in _rows(batches):
            number = pc.fill_null(pc.index_in(row["terms"], wanted), -1).to_numpy()
            place = np.nonzero(number >= 0)[0]
            place = place[np.argsort(number[place])]
            sizes = row["sizes"][place]
            take = _ranges((np.cumsum(row["sizes"]) - row["sizes"])[place], sizes)
            docs, count = row["docs"][take], row["counts"][take].astype(np.int64)
            damping = 10 + 90 * row["lengths"] * n_docs // n_words
            impacts = np.repeat(queries.weights[number[place]], sizes) * (10**9 * count // (1000 * count + 8 * damping[docs]))
            starts = np.zeros(len(wanted) + 1, np.int64)
            starts[number[place] + 1] = sizes
            starts = np.cumsum(starts)

            met, best, of_first, first = [], np.zeros(len(queries.pairs), np.int64), np.zeros(len(row["lengths"]), np.int64), None
            for i, (a, b) in enumerate(queries.pairs.tolist()):
                if a != first:
                    of_first[:] = 0
                    of_first[docs[starts[a]:starts[a + 1]]] = impacts[starts[a]:starts[a + 1]]
                    first = a
                second = slice(starts[b], starts[b + 1])
                both = of_first[docs[second]] > 0
                met.append(docs[second][both])
                best[i] = (of_first[met[-1]] + impacts[second][both]).max(initial=0)
            yield _row(IMPACT_SCHEMA, doc_ids=row["doc_ids"], starts=starts, docs=docs, impacts=impacts, pair_max=best,
                       pair_starts=np.cumsum([0, *map(len, met)]), pair_docs=np.concatenate([docs[:0], *met]))
    return run


def _search(queries: Queries, k: int):
    """The ``k`` best documents of every query in the blocks of a task. What one block finds
    raises the bar for the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries.ids]
        for row in _rows(batches):
            found = Block(queries.pairs, row)
            for query, units in enumerate(queries.units):
                top = best[query]
                docs, scores = found.candidates(units, top[-1][0] if len(top) == k else 1)
                if len(docs):
                    if len(docs) > k:
                        high = scores >= np.partition(scores, -k)[-k]
                        docs, scores = docs[high], scores[high]
                    top += zip(scores.tolist(), row["doc_ids"].take(pa.array(docs)).to_pylist())
                    top.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
                    del top[k:]
        rows = [(i, doc, score) for i, top in zip(queries.ids, best) for score, doc in top]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * 3],
                                         ["item_id", "doc_id", "score"])
    return run


class Block:
    """The impacts of one block of documents, with the bounds of all units."""

    def __init__(self, pairs: np.ndarray, row: dict):
        self.pairs, self.row = pairs, row
        full = np.diff(row["starts"]) > 0
        single = np.zeros(len(full), np.int64)
        if full.any():
            single[full] = np.maximum.reduceat(row["impacts"], row["starts"][:-1][full])
        #: The most that a unit adds to a document with one of its terms, and with any.
        self.alone = np.concatenate([single[pairs].max(1, initial=0), single])
        self.bound = np.concatenate([np.maximum(self.alone[:len(pairs)], row["pair_max"]), single])

    def lists(self, unit: int) -> list[slice]:
        terms = self.pairs[unit] if unit < len(self.pairs) else [unit - len(self.pairs)]
        return [slice(self.row["starts"][t], self.row["starts"][t + 1]) for t in terms]

    def candidates(self, units: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``bar`` or more, with their scores."""
        units = units[np.argsort(self.bound[units])]
        bounds = self.bound[units]
        reach = np.cumsum(bounds)
        # Documents without any of the later units stay below the bar.
        needed = int(np.searchsorted(reach, bar))
        if needed == len(units):
            return _NONE, _NONE
        seen = np.zeros(len(self.row["doc_ids"]), bool)
        for unit, bound in zip(units[needed:].tolist(), bounds[needed:].tolist()):
            if reach[-1] - bound + self.alone[unit] >= bar:
                for postings in self.lists(unit):
                    seen[self.row["docs"][postings]] = True
            else:  # only both terms together can lift a document to the bar
                seen[self.row["pair_docs"][self.row["pair_starts"][unit]:self.row["pair_starts"][unit + 1]]] = True
        docs = np.nonzero(seen)[0]
        scores = np.zeros(len(docs), np.int64)
        for unit, left in zip(units[::-1].tolist(), (reach - bounds)[::-1].tolist()):
            for postings in self.lists(unit):
                held = self.row["docs"][postings]
                if len(held):
                    at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                    scores += np.where(held[at] == docs, self.row["impacts"][postings][at], 0)
            high = scores + left >= bar
            docs, scores = docs[high], scores[high]
        return docs, scores


_NONE = np.zeros(0, np.int64)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """The ``k`` documents that match each item best, among all documents.

    Returns item_id, rank (from 1), doc_id and score, a BM25 score in whole numbers: a term
    with weight w = floor(1000 ln((2N + 2) / (2df + 1))) adds w * (10^9 tf div (1000 tf + 8m)),
    where m is 10 plus 90 times the length of the document over the mean length. Each term of
    an item counts once. Only scores above 0 are listed, equal ones by doc_id, null ids last.

    Null and empty texts match nothing. Rows with repeated ids are ranked each by their own
    text. Items that share an id are one item with the terms of all. An empty table on either
    side gives an empty result.
    """
    return search(build_index(docs, id_col, text_col), items, k, item_col, query_col)


def search(index: DataFrame, items: DataFrame, k: int = 10, item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """Rank the documents of an index from ``build_index`` as ``rank_documents`` does."""
    count = lambda lengths: F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    n_docs, n_words = index.agg(F.sum(F.size(F.filter("lengths", lambda n: n > 0))), F.sum(count("lengths"))).first()
    lowered = F.translate(F.col(query_col), string.ascii_uppercase, string.ascii_lowercase)
    terms = items.select(F.col(item_col).cast("long").alias("item_id"),
                         F.explode(F.regexp_extract_all(lowered, F.lit(TERM), F.lit(0))).alias("term")).distinct()
    postings = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).select("t.terms", "t.sizes")
    spread = (postings.join(terms.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
              .groupBy(F.col("terms").alias("term")).agg(F.sum("sizes").alias("df")))
    terms = write_out(terms.join(spread, "term"), "search-terms")
    parts = (terms.agg(F.sum(F.octet_length("term"))).first()[0] or 0) // PART_BYTES + 1
    found = []
    for part in range(parts):
        rows = (terms.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
                .groupBy("item_id").agg(F.collect_list(F.struct("term", "df"))).collect())
        queries = plan_queries([tuple(r) for r in rows], n_docs or 0)
        impacts = write_out(index.mapInArrow(_weigh(queries, n_docs or 0, n_words or 1), IMPACT_SCHEMA), "search-impacts",
                            FILE_BLOCKS)
        found.append(impacts.mapInArrow(_search(queries, k), "item_id long, doc_id long, score long"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
