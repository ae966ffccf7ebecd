"""Near duplicates: an LSH forest over MinHash signatures, confirmed on full shingle sets.

1. Documents with the same shingle set collapse into one node, so copies cost nothing later.
2. The signature of each node is written in several orders. Each order is sorted over the
   whole cluster; nodes that share the start of their signature stand next to each other.
   A region is a stretch with a common prefix. Crowded regions need a longer prefix, so
   that no region outgrows a task; neighbours across such a cut are still compared.
   Nodes of a region whose signatures mostly agree fall into one loose cluster.
3. The texts of each loose cluster are brought together once, and every pair inside is
   decided on its full sets by a matrix product. Clusters too large for one task are dealt
   out as pairs of blocks.

Two texts of similarity 0.8 share three values in at least one of twenty orders with a
probability above 0.999999.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, key_runs, text_bytes, word_hashes, write_out
from callqa.llm.components import connected_components

ORDERS = 20
MIN_PREFIX = 3
SIGNATURE = ORDERS * MIN_PREFIX
#: Most nodes that are compared with each other in one region, and in one block of a cluster.
REGION_ROWS = 2048
BLOCK_ROWS = 2048
#: Share of equal signature values from which two nodes belong to one loose cluster. A pair
#: of similarity 0.8 falls below it about once in a million.
LOOSE = 0.55

_random = np.random.default_rng(20)
_FLIP = _random.integers(0, 2**63, SIGNATURE, dtype=np.uint64)
_SPREAD = _random.integers(0, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``width`` words; a shorter text is one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ words[i:len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    """One byte per hash function: the low part of the smallest hash of the set."""
    low = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, len(shingles), 4096):
        part = shingles[begin:begin + 4096]
        for k in range(SIGNATURE):
            low[k] = min(low[k], ((part ^ _FLIP[k]) * _SPREAD[k]).min())
    return ((low * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(56)).astype(np.uint8).tobytes()


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "text_key", "n_shingles", "set_key", "signature"])
    return run


def _roots(parent: np.ndarray, rows: np.ndarray) -> np.ndarray:
    at = parent[rows]
    while True:
        up = parent[at]
        if np.array_equal(up, at):
            return at
        at = up


def _unite(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the groups of each pair of rows; the smaller row number leads a group."""
    left, right = _roots(parent, left), _roots(parent, right)
    apart = left != right
    for a, b in zip(left[apart].tolist(), right[apart].tolist()):
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        parent[max(a, b)] = min(a, b)


def _region_ends(shared: np.ndarray) -> np.ndarray:
    """For each row the end of its region. ``shared`` is the length of the prefix that a row
    has in common with the one before it. Crowded regions are cut at longer prefixes."""
    n = len(shared)
    cut = shared < MIN_PREFIX
    for depth in range(MIN_PREFIX, SIGNATURE + 1):
        starts = np.nonzero(cut)[0]
        sizes = np.diff(np.append(starts, n))
        crowded = np.repeat(sizes > REGION_ROWS, sizes)
        if not crowded.any():
            break
        cut |= crowded & (shared <= depth)
    starts = np.nonzero(cut)[0]
    sizes = np.diff(np.append(starts, n))
    # Equal signatures of different sets can still crowd a region: cut it by row count.
    return np.minimum(np.repeat(starts + sizes, sizes), np.arange(n) + REGION_ROWS)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Loose clusters among sorted signatures, as edges to one node of each."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    n = table.num_rows
    node = table.column("node").to_numpy()
    order = table.column("order_no").to_numpy()
    values = np.frombuffer(b"".join(table.column("turned").to_pylist()), np.uint8).reshape(n, SIGNATURE)
    equal = values[1:] == values[:-1]
    shared = np.where(equal.all(1), SIGNATURE, equal.argmin(1))
    shared[order[1:] != order[:-1]] = 0
    shared = np.append(0, shared)
    parent = np.arange(n)
    least = int(np.ceil(LOOSE * SIGNATURE))
    close = np.nonzero((shared[1:] >= MIN_PREFIX) & (equal.sum(1) >= least))[0]
    _unite(parent, close, close + 1)
    ends, live, step = _region_ends(shared), np.arange(n), 2
    while len(live := live[ends[live] > live + step]):
        for part in np.array_split(live, len(live) // 100_000 + 1):
            close = part[(values[part] == values[part + step]).sum(1) >= least]
            _unite(parent, close, close + step)
        step += 1
    lead = _roots(parent, np.arange(n))
    linked = np.nonzero(lead != np.arange(n))[0]
    yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[lead[linked]])], ["a", "b"])


def linked_rows(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group rows by links: 100 * intersection >= percent * union. Returns each row's lead row."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    column = np.where(several, np.cumsum(several) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, 4_000_000 // len(sets))
    for begin in range(0, int(several.sum()), width):
        lo, hi = np.searchsorted(column, [begin, begin + width])
        block = np.zeros((len(sets), width), np.float32)
        block[row[lo:hi], column[lo:hi] - begin] = 1
        both += block @ block.T
    parent = np.arange(len(sets))
    for i in range(len(sets) - 1):
        common = both[i, i + 1:].astype(np.int64)
        near = np.nonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common))[0] + i + 1
        _unite(parent, np.full(len(near), i), near)
    return _roots(parent, np.arange(len(sets)))


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_runs(batches, "place"):
            # Equal rows without an id can stand for one set several times.
            _, one = np.unique(group.column("node").to_numpy(), return_index=True)
            if len(one) < 2:
                continue
            group = group.take(pa.array(one))
            node = group.column("node").to_numpy()
            sets = [shingle_set(t, width) for b in group.to_batches() for t in text_bytes(b)]
            lead = linked_rows(sets, percent)
            linked = np.nonzero(lead != np.arange(len(node)))[0]
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[lead[linked]])], ["a", "b"])
    return run


def _place_in_blocks(members: DataFrame) -> DataFrame:
    """One row per node and task: clusters of one block meet once, larger ones block by block."""
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    return (members.join(sizes, "component").select("node", "component", F.explode(pairs).alias("pair"))
            .select("node", F.xxhash64("component", "pair").alias("place")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word shingles.

    Returns one row per document: doc_id, n_shingles (size of its set), component_id (the
    smallest id it can reach over links, itself included) and kept (whether it is that
    one). Two documents are linked if 100 * intersection >= percent * union of their sets.
    A text with fewer words than a shingle is one shingle. Documents without words, null
    texts among them, have an empty set and stand alone. An empty table gives an empty
    result. Rows that share an id are linked by their own texts. Rows without an id take part
    too; where no row of a component has one, component_id is null and all its rows are kept.
    """
    text_key = F.xxhash64("text").alias("text_key")
    docs = id_and_text(docs, id_col, text_col).withColumn("text_key", text_key)
    sketches = write_out(docs.mapInArrow(
        _sketch(shingle_words), "doc_id long, text_key long, n_shingles long, set_key binary, signature binary"), "sketches")
    # A node is a set of shingles; one document that has it stands for all.
    one = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")).alias("one")
    nodes = write_out(sketches.where("set_key is not null").groupBy("set_key").agg(one, F.first("signature").alias("signature"))
                      .select("set_key", "one.doc_id", "one.text_key", "signature", F.monotonically_increasing_id().alias("node")), "shingle-sets")
    turned = F.concat(F.expr(f"substring(signature, order_no * {MIN_PREFIX} + 1)"),
                      F.expr(f"substring(signature, 1, order_no * {MIN_PREFIX})"))
    loose = (nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order_no"))
             .select("order_no", turned.alias("turned"), "node")
             .repartitionByRange("order_no", "turned").sortWithinPartitions("order_no", "turned")
             .mapInArrow(_neighbours, "a long, b long"))
    members = write_out(_place_in_blocks(connected_components(loose))
                        .join(nodes.select("node", F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "node"), "cluster-members")
    # Without the hint a small corpus would send its members to every task, a large one not.
    same = members.id.eqNullSafe(docs.doc_id) & (members.key == docs.text_key)
    links = (members.hint("merge").join(docs, same).select("place", "node", "text")
             .repartition("place").sortWithinPartitions("place")
             .mapInArrow(_confirm(shingle_words, percent), "a long, b long"))
    found = nodes.select("set_key", "node", "doc_id").join(connected_components(links), "node", "left")
    alone = found.where("component is null").select("set_key", F.col("doc_id").alias("component_id"))
    reached = found.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = alone.unionByName(found.join(reached, "component").select("set_key", "component_id"))
    component = F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept")))
