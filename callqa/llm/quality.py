"""Quality selection by importance resampling.

Two generative models over hashed n-grams are learned: one from documents labelled as
good, one from all documents. The weight of a document is the ratio of its likelihoods
under the two. Gumbel noise on the logarithm of the weights and a top-k cut then draw k
documents without replacement, each in proportion to its weight.

Features are the three-byte groups of the text, its words, and one feature that counts
three-word phrases seen before in the same document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, text_bytes, word_hashes, write_out

BUCKETS = 1 << 16
_REPEATED = 0


def features(text: bytes) -> np.ndarray:
    """Bucket numbers of the features of one text, one entry per occurrence."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    groups = (raw[:-2] | (raw[1:-1] << np.uint32(8)) | (raw[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
    words = word_hashes(text)
    phrases = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
    repeats = len(phrases) - len(np.unique(phrases))
    return np.concatenate([groups >> np.uint32(16), (words >> np.uint64(48)).astype(np.uint32),
                           np.full(repeats, _REPEATED, np.uint32)])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        wanted = batch.column("is_target").to_pylist()
        found = [features(t) for t in text_bytes(batch)]
        total[0] += np.bincount(np.concatenate(found), minlength=BUCKETS)
        found = [f for f, target in zip(found, wanted) if target]
        if found:
            total[1] += np.bincount(np.concatenate(found), minlength=BUCKETS)
    bucket = np.nonzero(total[0])[0]
    yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[0, bucket]), pa.array(total[1, bucket])],
                                     ["bucket", "n_all", "n_target"])


def _weigh(ratio: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratio[features(t)].sum()) for t in text_bytes(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights, pa.float64())],
                                             ["doc_id", "log_weight"])
    return run


def kth_largest(table: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, found by counting in ever finer bins."""
    low, high = table.agg(F.min(column), F.max(column)).first()
    rank = k
    while high > low:
        width = (high - low) / 1000
        bin_no = F.least(F.floor((F.col(column) - low) / width), F.lit(999))
        inside = table.where((F.col(column) >= low) & (F.col(column) <= high))
        bins = sorted(inside.groupBy(bin_no.alias("bin"))
                      .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                      .collect(), reverse=True)
        for row in bins:
            if row.n >= rank:
                low, high = row.low, row.high
                break
            rank -= row.n
    return low


def select_by_importance(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         target_rows: int = 20_000, keep_targets: float = 0.998, seed: int = 7) -> DataFrame:
    """Draw the documents that read like the target documents.

    ``targets`` holds the ids of good documents, of which at most ``target_rows`` are used,
    chosen by hash. Four of five train the target model. The others set the size of the draw:
    as many documents as weigh at least what a share of ``keep_targets`` of them do. The model of all text counts every
    document. Returns doc_id, log_weight and sample_key (log weight plus noise) of the drawn
    documents. The noise depends on the id and ``seed`` alone, so a repeated task draws the
    same. Equal keys at the cut all stay. Empty and null texts weigh as neutral. Without
    targets in ``docs`` every document is drawn; an empty table gives an empty result.
    """
    docs = id_and_text(docs, id_col, text_col)
    chosen = (targets.select(F.col(id_col).cast("long").alias("doc_id")).where("doc_id is not null")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows).distinct()
              .withColumn("is_target", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(5)) > 0))
    counts = (docs.join(F.broadcast(chosen), "doc_id", "left")
              .select("text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
              .mapInArrow(_count, "bucket long, n_all long, n_target long")
              .groupBy("bucket").agg(F.sum("n_all"), F.sum("n_target")).toPandas().to_numpy(np.int64))
    total = np.zeros((2, BUCKETS))
    total[:, counts[:, 0]] = counts[:, 1:].T
    share = (total + 1) / (total.sum(1, keepdims=True) + BUCKETS)
    ratio = np.log(share[1] / share[0]) if total[1].any() else np.zeros(BUCKETS)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    scored = write_out(docs.mapInArrow(_weigh(ratio.astype(np.float32)), "doc_id long, log_weight double")
                       .withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "quality-weights")
    line = (scored.join(F.broadcast(chosen.where("not is_target")), "doc_id")
            .agg(F.percentile_approx("log_weight", 1 - keep_targets, 100_000)).first()[0])
    if line is None:
        return scored
    size = scored.where(F.col("log_weight") >= line).count()
    return scored.where(F.col("sample_key") >= kth_largest(scored, "sample_key", size))
