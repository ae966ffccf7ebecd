"""Exact duplicates: a tree merge of sorted digest runs.

Every partition of the input starts as one run of text digests. Runs then trade parts
in rounds: in each round a run hands its digests to the runs that differ from it in one
digit of their number, chosen by a digit of the digest, and each receiver merges what it
gets, keeping the best row of every digest and adding up the copies. After
log(partitions) rounds each digest lives in one run. A text that a third of all rows
share costs each merge at most one row per sender, never one row per copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, write_out

WHITESPACE = r"[\x20\x09-\x0D]+"
#: Runs that meet in one merge; one digit of a run number, as a power of two.
FAN_IN, DIGIT_BITS = 16, 4


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """SHA-256 of each text without its white space, with the lengths before and after."""
    bare = F.regexp_replace("text", WHITESPACE, "")
    return id_and_text(docs, id_col, text_col).select(
        "doc_id", F.length("text").alias("n_chars"), F.length(bare).alias("n_bare"),
        F.unhex(F.sha2(bare, 256)).alias("digest"), F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"))


def merge_runs(runs: DataFrame) -> DataFrame:
    """One row per digest: the row to keep and the number of copies.

    ``runs`` holds run, digest, n_bare, n_chars, doc_id and row, a number of its own for each row. Two rows count as copies only
    if the lengths of their bare texts agree as well as the digests.
    """
    last = runs.agg(F.max("run")).first()[0] or 0
    best = F.struct((-F.col("n_chars")).alias("rank"), F.col("doc_id").isNull().alias("nameless"),
                    F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"))
    runs = runs.select("run", "digest", "n_bare", best.alias("best"), F.lit(1).cast("long").alias("group_size"))
    place, digit = 1, 0
    while place <= last or digit == 0:
        wanted = F.pmod(F.shiftright(F.xxhash64("digest"), DIGIT_BITS * digit), F.lit(FAN_IN))
        own = F.pmod(F.floor(F.col("run") / place), F.lit(FAN_IN))
        runs = (runs.withColumn("run", F.col("run") + (wanted - own) * place)
                .groupBy("run", "digest", "n_bare")
                .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size")))
        place, digit = place * FAN_IN, digit + 1
    return runs.select("digest", "n_bare", "best.keep_id", "best.keep_row", "group_size")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal without white space.

    Returns one row per document: doc_id, keep_id (the document of its group that stays:
    the most code points, then the smallest id, null ids last), group_size, kept and
    text_sha256 of the text without white space. Null and white-space texts are all equal to
    the empty text. An empty table gives an empty result. Exactly one row of each group is
    kept, also where rows share their id or have none.
    """
    digests = write_out(text_digests(docs, id_col, text_col), "text-digests")
    groups = merge_runs(digests)
    return (digests.join(groups, ["digest", "n_bare"], "left")
            .select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
