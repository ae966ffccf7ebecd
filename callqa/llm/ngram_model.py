"""A word n-gram language model as tries in shards, and scores of texts under it.

Counts cover every training text and every n-gram, so the model grows with its texts. Texts are
handled in chunks. The n-grams of a chunk form a small trie, which is cut up and sent once to the
shards that hold its branches. A shard merges them, and looks the n-grams of each chunk up.

A branch lies in the shard of its first word. Below words and phrases that make up a fixed share
of all tokens, branches are dealt out by their next word, so no shard holds a whole frequent word.

A shard keeps each length of n-grams as one level: monotone pointers in Elias-Fano form give every
n-gram the range of the words that follow it, and a word is searched in the range of its context
only. First words are told apart by 64 bits; within a context, 31 bits of a rare word are enough.

Counts become probabilities by a Dirichlet prior: each context counts ``prior`` further words, dealt
out as the next shorter context expects them. This needs no sums over the words of a context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import small_batches, text_bytes, word_hashes, write_out

#: Hash of the end of a text, which counts as a token.
END = np.uint64(0)
#: Tokens handled at a time. A longer text is a chunk of its own.
CHUNK_TOKENS = 1_500_000
#: Bytes of text for each shard of the model.
SHARD_BYTES = 16_000_000
#: Branches below n-grams with this share of the tokens are dealt out; at most 2 / share are.
FREQUENT_SHARE = 1e-5
#: Steps of a doubling in which the counts of longer n-grams are kept.
STEPS = 1500


def _nth_one(bits: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th one, counted from 1, in each 64-bit number."""
    at = np.zeros(len(bits), np.int64)
    for step in (32, 16, 8, 4, 2, 1):
        count = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
        skip = count < n
        n = np.where(skip, n - count, n)
        at += skip * step
        bits = np.where(skip, bits >> np.uint64(step), bits)
    return at


class Sequence:
    """A rising sequence of integers in Elias-Fano form: low bits as they are, high bits as a
    unary bit string. A lookup searches just the values that share its high bits."""

    def __init__(self, values: np.ndarray, universe: int):
        n = max(len(values), 1)
        low_bits = max(0, int(universe // n).bit_length() - 1)
        high = (values >> low_bits).astype(np.int64)
        size = n + int(universe >> low_bits) + 66
        bits = np.zeros(-(-size // 64) * 64, np.uint8)
        bits[high + np.arange(len(values))] = 1
        width = next(t for b, t in ((8, np.uint8), (16, np.uint16), (32, np.uint32), (64, np.uint64)) if low_bits <= b)
        self.low_bits, self.low = low_bits, (values & ((1 << low_bits) - 1)).astype(width)
        self.high = np.packbits(bits, bitorder="little").view("<u8")
        self.ones = np.append(0, np.cumsum(np.bitwise_count(self.high), dtype=np.int64))
        self.zeros = 64 * np.arange(len(self.ones)) - self.ones

    def get(self, places: np.ndarray) -> np.ndarray:
        """The values at these places."""
        word = np.searchsorted(self.ones, places, side="right") - 1
        high = word * 64 + _nth_one(self.high[word], places - self.ones[word] + 1) - places
        return (high << self.low_bits) | self.low[places].astype(np.int64)

    def _group(self, high: np.ndarray) -> np.ndarray:
        """Where the ones of the values with these high bits begin: after as many zeros."""
        word = np.maximum(np.searchsorted(self.zeros, high, side="left") - 1, 0)
        return np.where(high > 0, word * 64 + _nth_one(~self.high[word], high - self.zeros[word]) + 1, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value in the sequence, or -1."""
        if not len(self.low) or not len(values):
            return np.full(len(values), -1)
        high, low = (values >> self.low_bits).astype(np.int64), values & ((1 << self.low_bits) - 1)
        begin, end = self._group(high) - high, self._group(high + 1) - high - 1
        return successor(self.low, low, begin, end)


def successor(rising: np.ndarray, values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Place of each value in its own range of ``rising``, whose ranges rise each, or -1."""
    begin, low, high, of = begin.copy(), begin, end, np.arange(len(begin))
    while len(of := of[open_ := low < high]):
        # Only values whose place is still open are looked at again.
        low, high = low[open_], high[open_]
        middle = (low + high) // 2
        below = rising[middle] < values[of]
        low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
        begin[of] = low
    found = begin < end
    found[found] = rising[begin[found]] == values[found]
    return np.where(found, begin, -1)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches, one at a time."""
    return (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))


def _narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the fewest bytes."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers, with their width and size in front."""
    values = _narrow(values)
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return bytes([values.itemsize]) + len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data[9:], int.from_bytes(data[1:9], "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(data[0], -1).T).view(f"<u{data[0]}").ravel()


def _encode(size: int):
    """Chunks of whole texts, of about ``size`` tokens: their ids, whether they train, their distinct
    words, most frequent first, and their tokens as places in that list."""
    def chunk(number: int, ids: list, trains: list, parts: list) -> pa.RecordBatch:
        words, tokens, n = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        row = [number, ids, trains, words[order].tobytes(), _pack(place[tokens])]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _CHUNK.values())], list(_CHUNK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, trains, parts, held = [], [], [], 0
        for batch in small_batches(batches):
            columns = batch.column("doc_id").to_pylist(), batch.column("trains").to_pylist(), text_bytes(batch)
            for doc_id, train, text in zip(*columns):
                ids.append(doc_id)
                trains.append(train)
                parts += word_hashes(text), np.array([END])
                held += len(parts[-2]) + 1
                if held >= size:
                    yield chunk(number, ids, trains, parts)
                    number += 1
                    ids, trains, parts, held = [], [], [], 0
        if parts:
            yield chunk(number, ids, trains, parts)
    return run


_CHUNK = {"chunk": pa.int64(), "ids": pa.list_(pa.int64()), "trains": pa.list_(pa.bool_()),
          "words": pa.binary(), "tokens": pa.binary()}


class Level:
    """The distinct n-grams of one length in a chunk, sorted by context and last word."""

    def __init__(self, context: np.ndarray, word: np.ndarray, key: np.ndarray, node: np.ndarray, place: np.ndarray):
        self.context, self.word = context, word  #: of each n-gram
        self.key = key  #: hash of each n-gram
        self.node, self.place = node, place  #: of each occurrence: its n-gram, and where its last token stands


class Chunk:
    """A chunk of texts and the trie of its n-grams."""

    def __init__(self, row: dict, order: int):
        self.ids, self.words, self.tokens = row["ids"], np.frombuffer(row["words"], np.uint64), _unpack(row["tokens"]).astype(np.int32)
        closed = self.words[self.tokens] == END
        self.text = np.cumsum(closed, dtype=np.int32) - closed
        self.trains = np.array(row["trains"], bool)[self.text]
        every = np.arange(len(self.words), dtype=np.int32)
        self.levels = [Level(np.zeros_like(every), every, self.words, self.tokens, np.arange(len(closed), dtype=np.int32))]
        for _ in range(order - 1):
            last = self.levels[-1]
            longer = ~closed[last.place]
            place = last.place[longer] + np.int32(1)
            context, word, node = _distinct_pairs(last.node[longer], self.tokens[place])
            key = last.key[context] * np.uint64(0x9E3779B97F4A7C15) ^ self.words[word]
            self.levels.append(Level(context, word, key ^ key >> np.uint64(29), node, place))

    def cells(self, frequent: Frequent, bits: int) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray]]]:
        """The part of the trie that each shard holds: the shard, its n-grams of each length, and
        which of them are its own. Others are just there as contexts."""
        homes = [_home(self.words, bits)]
        for above, level in zip(self.levels, self.levels[1:]):
            split = frequent.rank(above.key) >= 0
            homes.append(np.where(split[level.context], _home(level.key, bits), homes[-1][level.context]))
        dealt = [(np.argsort(_narrow(h), kind="stable"), np.append(0, np.cumsum(np.bincount(h, minlength=1 << bits)))) for h in homes]
        for shard in range(1 << bits):
            nodes, needed = [], np.zeros(0, np.int64)
            for k in reversed(range(len(homes))):
                order, cuts = dealt[k]
                own = order[cuts[shard]:cuts[shard + 1]]
                held = np.insert(own, np.searchsorted(own, needed), needed) if len(needed) else own
                nodes.insert(0, held)
                if k:  # Contexts that lie in other shards, as their branches are dealt out.
                    context = self.levels[k].context[held]
                    needed = _distinct(context[homes[k - 1][context] != shard])
            if len(nodes[0]):
                yield shard, nodes, [h[n] == shard for h, n in zip(homes, nodes)]


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Both parts of the distinct pairs, in order, and which of them each pair is."""
    width, bits = int(second.max(initial=0)).bit_length(), len(first).bit_length()
    keys = first.astype(np.int64) << width | second
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        pairs, which = np.unique(keys, return_inverse=True)
    else:  # Numbers that carry their place in the lowest bits are sorted faster than places.
        keys = np.sort(keys << bits | np.arange(len(keys)))
        place, keys = keys & ((1 << bits) - 1), keys >> bits
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        pairs, which = keys[new], np.empty(len(keys), np.int32)
        which[place] = np.cumsum(new, dtype=np.int32) - 1
    return [v.astype(np.int32) for v in (pairs >> width, pairs & ((1 << width) - 1), which)]


def _distinct(rising: np.ndarray) -> np.ndarray:
    return rising[np.append(True, rising[1:] != rising[:-1])] if len(rising) else rising


def _home(keys: np.ndarray, bits: int) -> np.ndarray:
    """The shard of an n-gram that is dealt out by its own key."""
    return ((keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int32)


class Frequent:
    """The frequent n-grams, most frequent first."""

    def __init__(self, keys: np.ndarray):
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each n-gram, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Short names of words: the rank of a frequent one, 31 bits of the hash of others."""
        rank = self.rank(words)
        return np.where(rank >= 0, rank, (words >> np.uint64(33)).astype(np.int64) | 1 << 31)


def _frequent(order: int, share: float):
    """N-grams that make up a fixed share of their chunk, as whatever does so in all texts does in
    some chunk; the first row of a chunk brings its number of tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row, order)
            counts = [np.bincount(level.node, minlength=len(level.key)) for level in chunk.levels]
            key, n = np.concatenate([level.key for level in chunk.levels]), np.concatenate(counts)
            often = n >= share * len(chunk.tokens)
            often[0] = True
            tokens = np.zeros(often.sum(), np.int64)
            tokens[0] = len(chunk.tokens)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (key[often].view(np.int64), n[often], tokens))), ["key", "n", "tokens"])
    return run


def _send(frequent: Broadcast, order: int, bits: int):
    """Cut the tries of chunks up by shard, with the counts of training."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            chunk = Chunk(row, order)
            counts = [np.bincount(v.node[chunk.trains[v.place]], minlength=len(v.key)) for v in chunk.levels]
            codes = frequent.value.codes(chunk.words)
            places = [np.zeros(len(v.key), np.int32) for v in chunk.levels]
            for shard, nodes, _ in chunk.cells(frequent.value, bits):
                parts = []
                for place, above, level, n in zip(places, nodes, chunk.levels[1:], nodes[1:]):
                    place[above] = np.arange(len(above))
                    # How many n-grams follow each context, and their last words.
                    parts += np.bincount(place[level.context[n]], minlength=len(above)), codes[level.word[n]]
                cell = [shard, row["chunk"], chunk.words[nodes[0]].tobytes(), [_pack(p) for p in parts],
                        [_pack(c[n]) for c, n in zip(counts, nodes)]]
                kinds = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(cell, kinds)],
                                                 ["shard", "chunk", "words", "parts", "n"])
    return run


class Trie:
    """The n-grams of one shard by length: first words, and for each further length pointers to
    what follows each context, last words and counts."""

    def __init__(self, cells: list[dict], order: int):
        """Merge the tries of many chunks, leaving out what only texts outside of training hold."""
        counts = [_unpack(c["n"][0]) for c in cells]
        words = np.concatenate([np.frombuffer(c["words"], np.uint64) for c in cells])
        above, n, self.first = self._merge(words, counts)
        self.words, self.n, self.levels = Sequence(self.first, 1 << 64), n, []
        for k in range(1, order):
            keys = np.concatenate([np.repeat(a, _unpack(c["parts"][2 * k - 2])) << 32 | _unpack(c["parts"][2 * k - 1]).astype(np.int64)
                                   for a, c in zip(above, cells)])
            size = len(n)
            above, n, nodes = self._merge(keys, [_unpack(c["n"][k]) for c in cells])
            pointers = Sequence(np.searchsorted(nodes >> 32, np.arange(size + 1)), len(nodes) + 1)
            # Words are counted exactly, longer n-grams in even steps of the logarithm.
            self.levels.append((pointers, _narrow(nodes & 0xFFFFFFFF), np.rint(np.log2(n + 1) * STEPS).astype(np.uint16)))

    @staticmethod
    def _merge(keys: np.ndarray, counts: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Where the n-grams of each cell are in the merged level, or -1; their counts; their keys."""
        n = np.concatenate(counts)
        known = n > 0
        merged, place = np.unique(keys[known], return_inverse=True)
        places = np.full(len(keys), -1)
        places[known] = place
        total = np.bincount(place, n[known], len(merged)).astype(np.int64)
        return np.split(places, np.cumsum([len(c) for c in counts])[:-1]), total, merged

    def look_up(self, cell: dict) -> list[np.ndarray]:
        """The kept counts of all n-grams of a cell, by length; 0 for those not in the trie."""
        above = self.words.find(np.frombuffer(cell["words"], np.uint64))
        found = [np.where(above >= 0, self.n[above], 0) if len(self.n) else np.zeros(len(above), np.int64)]
        for (pointers, words, kept), follow, last in zip(self.levels, cell["parts"][::2], cell["parts"][1::2]):
            follow, last = _unpack(follow), _unpack(last)
            context, follows = above[above >= 0], follow[above >= 0]
            known, above = np.repeat(above >= 0, follow), np.full(len(last), -1)
            if len(context):
                begin, end = pointers.get(context), pointers.get(context + 1)
                above[known] = successor(words, last[known], np.repeat(begin, follows), np.repeat(end, follows))
            found.append(np.where(above >= 0, kept[above], 0) if len(kept) else np.zeros(len(last), np.int64))
        return found


def _answer(order: int, bits: int):
    """Merge what all chunks sent to a shard, and look the n-grams of each chunk up."""
    def run(table: pa.Table) -> pa.Table:
        cells = list(_rows(table.to_batches()))
        trie, shard = Trie(cells, order), cells[0]["shard"]
        own = _home(trie.first, bits) == shard
        # The totals of the shard travel with its first row.
        totals = [[int(v)] + [0] * (len(cells) - 1) for v in (trie.n[own].sum(), own.sum())]
        found = pa.array([[_pack(v) for v in trie.look_up(cell)] for cell in cells], pa.list_(pa.binary()))
        return pa.table([table.column("chunk"), table.column("shard"), found, *map(pa.array, totals)],
                        ["chunk", "shard", "found", "n_tokens", "n_words"])
    return run


_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def _score(frequent: Broadcast, order: int, bits: int, bottom: float, prior: float):
    """Put the answers of the shards together and score the texts of a chunk."""
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        chunk = Chunk(next(_rows(chunks.to_batches())), order)
        found = {row["shard"]: row["found"] for row in _rows(answers.to_batches())}
        counts = [np.zeros(len(level.key)) for level in chunk.levels]
        for shard, nodes, own in chunk.cells(frequent.value, bits):
            for count, n, o, packed in zip(counts, nodes, own, found.get(shard) or []):
                count[n[o]] = _unpack(packed)[o]
        for count in counts[1:]:
            count[:] = np.exp2(count / STEPS) - 1
        chance = ((counts[0] + 0.5) / bottom)[chunk.tokens]
        add = lambda values: np.bincount(chunk.text, values, len(chunk.ids))
        base, known = add(np.log10(chance)), add(counts[0][chunk.tokens] > 0)
        for level, of, count in zip(chunk.levels[1:], counts, counts[1:]):
            # Each longer context corrects what the shorter one expects.
            chance[level.place] = ((count[level.node] + prior * chance[level.place]) / (of[level.context[level.node]] + prior))
        columns = pa.array(chunk.ids, pa.int64()), np.bincount(chunk.text), known.astype(np.int64), base, add(np.log10(chance))
        return pa.table(list(map(pa.array, columns)), ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3, prior: float = 20.0) -> DataFrame:
    """Score every text of ``docs`` under a model of all those that meet the condition ``trains``.

    Returns one row per document: doc_id, n_tokens (words and one end), n_known (tokens
    that training holds), train_tokens, base_score (each token by its own smoothed count)
    and score (the model of n-grams up to ``order`` words), both as log10 probabilities.

    Null texts count as empty: just an end. Rows without an id, or with one that other rows have,
    are texts of their own. A text of any length is scored whole. Without training texts every
    token has the same score of log10(1) = 0. An empty table gives an empty result.
    """
    if order < 1:
        raise ValueError("an n-gram has at least one word")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(trains, F.lit(False)).alias("trains"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(size // SHARD_BYTES).bit_length())
    chunks = write_out(texts.mapInArrow(
        _encode(CHUNK_TOKENS), "chunk long, ids array<long>, trains array<boolean>, words binary, tokens binary"), "text-chunks")

    # At most 2 / FREQUENT_SHARE n-grams: each one makes up half the share in all texts.
    seen = chunks.mapInArrow(_frequent(max(order - 1, 1), FREQUENT_SHARE), "key long, n long, tokens long")
    tokens = seen.agg(F.sum("tokens")).first()[0] or 0
    often = seen.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_SHARE / 2 * tokens)
    keys = [row.key for row in often.orderBy(F.desc("n"), "key").collect()]
    frequent = docs.sparkSession.sparkContext.broadcast(Frequent(np.array(keys, np.int64).view(np.uint64)))

    answers = write_out(
        chunks.mapInArrow(_send(frequent, order, bits), "shard long, chunk long, words binary, parts array<binary>, n array<binary>")
        .groupBy("shard").applyInArrow(
            _answer(order, bits), "chunk long, shard long, found array<binary>, n_tokens long, n_words long"), "ngram-counts")
    n_tokens, n_words = (int(v or 0) for v in answers.agg(F.sum("n_tokens"), F.sum("n_words")).first())
    scores = chunks.groupBy("chunk").cogroup(answers.select("chunk", "shard", "found").groupBy("chunk")).applyInArrow(
        _score(frequent, order, bits, n_tokens + 0.5 * (n_words + 1), prior), _SCORES)
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
