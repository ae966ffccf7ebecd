"""The prefix trie of conversations: which openings they share, and what caching them saves.

Conversations are first grouped by blocks of several turns: equal blocks after equal openings
become one row with a count. Single turns are looked at only where a block has siblings, that
is where conversations part; elsewhere every turn of a block has the block's own members.

A prefix is known by two 64-bit sums of turn digests, mixed with the turns' positions. Every
node belongs to its smallest member, whose nodes form one unbroken run down to its end, so
figures of a whole subtree are running sums along such runs, plus the totals of the runs that
branch off below. No step follows the trie level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.llm.batches import write_out

#: Parts into which the children of one node are dealt for a join with that node.
PARTS = 16
#: Ids of one range of 2^16 are written as one piece of text before they are digested.
PIECE_BITS = 16


def _prefix(a: Column | int, b: Column | int) -> Column:
    as_column = lambda x: F.lit(x).cast("long") if isinstance(x, int) else x
    return F.struct(as_column(a).alias("a"), as_column(b).alias("b"))


def _root() -> Column:
    return _prefix(0, 0)


def turn_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    """One row per conversation and block of turns: conv_id, the prefixes before (``start``)
    and after it (``end``), ``last`` on the final block, and its turns with depth, parent,
    node and chars. Texts are digested before conversations are brought together."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.length(text).alias("chars"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = (turns.withColumn("depth", F.row_number().over(order).cast("long"))
             .withColumn("last", F.lead("chars").over(order).isNull())
             .withColumn("p", F.xxhash64("depth", "x", "y")).withColumn("q", F.xxhash64("y", "x", "depth"))
             .withColumn("a", F.bit_xor("p").over(so_far)).withColumn("b", F.bit_xor("q").over(so_far)))
    turn = F.struct("depth", _prefix(F.col("a").bitwiseXOR(F.col("p")), F.col("b").bitwiseXOR(F.col("q"))).alias("parent"),
                    _prefix(F.col("a"), F.col("b")).alias("node"), "chars")
    return (turns.groupBy("conv_id", F.floor((F.col("depth") - 1) / block_turns).alias("block"))
            .agg(F.array_sort(F.collect_list(turn)).alias("turns"), F.max("last").alias("last"))
            .select("conv_id", F.col("turns")[0].parent.alias("start"),
                    F.element_at("turns", -1).node.alias("end"), "last", "turns"))


def _join_parts(many: DataFrame, few: DataFrame, key: str, how: str) -> DataFrame:
    """Join rows with the one row of their key, with the rows of a key dealt to several tasks."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    many = many.withColumn("part", F.pmod(F.xxhash64("conv_id"), F.lit(PARTS)).cast("int"))
    return many.join(few.withColumn("part", parts), [key, "part"], how).drop("part")


def trie_nodes(blocks: DataFrame) -> DataFrame:
    """Every node below the root: node, parent, depth, chars of its last text, n_convs and
    conv_id, its smallest member."""
    groups = blocks.groupBy("start", "end").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns"))
    forks = groups.groupBy("start").agg(F.count("*").alias("n_blocks")).where("n_blocks > 1")
    turns = (_join_parts(groups, forks, "start", "left")
             .select("n_blocks", "conv_id", "n_convs", F.explode("turns").alias("turn"))
             .select("n_blocks", "conv_id", "n_convs", "turn.*"))
    shared = (turns.where("n_blocks is not null").groupBy("node", "parent", "depth", "chars")
              .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    return shared.unionByName(turns.where("n_blocks is null").select(shared.columns))


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the pieces of each node, which arrive in order; holds one piece at a time."""
    names, node, digest = ["a", "b", "ends_sha256"], None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done], _DIGESTS)
    if node:
        yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, digest.hexdigest())))], _DIGESTS)


_DIGESTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])


def _ended(ends: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node. Ids are joined to text in many tasks; only that
    text passes through one task, in order, as SHA-256 demands."""
    pieces = (ends.groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .select("node.a", "node.b", "piece", "ids"))
    return (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
            .mapInArrow(_digest_pieces, "a long, b long, ends_sha256 string")
            .select(_prefix(F.col("a"), F.col("b")).alias("node"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> DataFrame:
    """The trie of all openings of a table of turns (conv_id, turn, role, text).

    Returns one row per distinct sequence of first turns, from the empty one at depth 0:
    conv_id (its smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves (in its
    subtree, itself included), saved_tokens (code points that need no second reading if all of
    its subtree is cached) and ends_sha256, a digest of the ids of conversations that end there.

    Turns follow each other by ``turn``, null first; of equal numbers by role, then by a digest of
    the text, and repeated rows are turns of their own. Null roles and texts count as empty.
    Rows without a conv_id are left out. ``conversations`` (conv_id) adds those that have no
    turns; they end at the root. Without any conversation the result is empty.
    """
    blocks = write_out(turn_blocks(turns, block_turns), "turn-blocks")
    ends = blocks.where("last").select("conv_id", F.col("end").alias("node"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
        ends = ids.join(ends, "conv_id", "full").withColumn("node", F.coalesce("node", _root()))
    top = (ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
           .select(_root().alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"),
                   F.lit(0).cast("long").alias("depth"), F.lit(0).alias("chars"), "n_convs", "conv_id"))
    nodes = trie_nodes(blocks).unionByName(top)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    run = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = write_out(
        nodes.join(children, "node", "left").fillna(0, ["n_children"])
        .withColumn("n_leaves", F.sum((F.col("n_children") == 0).cast("long")).over(run))
        .withColumn("saved_tokens", F.sum((F.col("n_convs") - 1) * F.col("chars")).over(run)), "trie-nodes")

    # The first node of each member's run tells where the run branches off and what it holds.
    runs = nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", "parent", "n_leaves", "saved_tokens"), "depth").alias("first"))
    below = (blocks.join(runs, "conv_id").where("turns[0].depth <= first.depth")
             .select("first", F.explode(F.filter("turns", lambda t: t.depth <= F.col("first.depth"))).alias("turn"))
             .groupBy(F.col("turn.parent").alias("node"))
             .agg(F.sum("first.n_leaves").alias("more_leaves"), F.sum("first.saved_tokens").alias("more_saved")))
    hosts = nodes.where("n_children > 0 and n_convs > 1").select(F.col("node").alias("parent"), F.col("conv_id").alias("host"))
    branches = (_join_parts(runs.select("conv_id", "first.depth", "first.parent"), hosts, "parent", "inner")
                .select("conv_id", "depth", "host"))
    add = lambda own, more: (F.col(own) + F.coalesce(F.col(more), F.lit(0))).alias(own)
    above = F.when(F.col("depth") > 0, F.coalesce("host", "conv_id")).alias("parent_conv_id")
    return (nodes.join(below, "node", "left").join(_ended(ends), "node", "left")
            .join(branches, ["conv_id", "depth"], "left")
            .select("conv_id", "depth", above, "n_convs", "n_children", add("n_leaves", "more_leaves"),
                    add("saved_tokens", "more_saved"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
