"""Similarity search over transcript embeddings and the embedding index upkeep.

Exact search compares every saved question with every indexed transcript. The
questions are shipped to the executors in blocks of bounded size; the transcript
side is scanned in place. Each partition keeps only its own best k
per question (NumPy over an Arrow batch), so the shuffle that produces the final
top k carries questions x k x partitions rows, never questions x transcripts.

Approximate search partitions the transcripts into inverted lists around k-means
centroids (Spark MLlib) and compares each question only with the transcripts of
its nearest lists, a list and its questions in one matrix product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callqa.session import new_work_dir
from callqa.sources.sinks import write_replace

DIM = 32
# Questions that are shipped to the tasks at a time, and that one matrix product takes.
BLOCK_QUESTIONS, PRODUCT_QUESTIONS = 20_000, 512

QA_COLUMNS = ["agent_id", "call_category", "sentiment", "overall_qa_score", "requires_human_review"]


def valid_vector(col: str = "embedding", dim: int = DIM) -> F.Column:
    return F.col(col).isNotNull() & (F.size(col) == dim)


def candidates(index: DataFrame, gold: DataFrame) -> DataFrame:
    """Indexed transcripts of calls still in gold: one vector per path (latest
    embedded_at, then largest embedding_id)."""
    t = index.where((F.col("source_kind") == "transcript") & valid_vector())
    latest = (t.groupBy("source_key")
              .agg(F.max(F.struct("embedded_at", "embedding_id", "embedding")).alias("e"))
              .select(F.col("source_key").alias("file_path"), F.col("e.embedding").alias("embedding")))
    return latest.join(gold.select("file_path").distinct(), "file_path", "left_semi")


def questions(index: DataFrame) -> DataFrame:
    """Saved analyst questions with a usable vector."""
    return (index.where((F.col("source_kind") == "question") & valid_vector())
            .select(F.col("source_key").alias("question_key"), "embedding"))


def latest_gold_qa(gold: DataFrame, more: list[str] | None = None) -> DataFrame:
    """QA columns, and any ``more``, of each gold path's row with the latest evaluated_at."""
    columns = QA_COLUMNS + (more or [])
    return (gold.groupBy("file_path")
            .agg(F.max(F.struct("evaluated_at", *columns)).alias("g"))
            .select("file_path", *[F.col(f"g.{c}").alias(c) for c in columns]))


def _as_matrix(rows: list) -> tuple[list[str], np.ndarray]:
    keys = [r["question_key"] for r in rows]
    mat = np.array([r["embedding"] for r in rows], dtype=np.float64).reshape(len(rows), DIM)
    return keys, mat


def _top_k_mask(sims: np.ndarray, k: int) -> np.ndarray:
    """Mask of entries among the ``k`` largest of their column, ties with the k-th
    included (so a later merge can still break ties by path)."""
    if sims.shape[0] <= k:
        return ~np.isnan(sims)
    filled = np.where(np.isnan(sims), -np.inf, sims)
    kth = -np.partition(-filled, k - 1, axis=0)[k - 1]
    return (filled >= kth[None, :]) & ~np.isnan(sims)


def _best(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` most similar transcripts of every question, ties with the k-th included."""
    rows = pd.concat(found, ignore_index=True)
    return rows[rows.groupby("q")["similarity"].rank(method="min", ascending=False) <= k]


def _partition_top_k(keys: list[str], qmat: np.ndarray, k: int):
    """mapInPandas function: per partition, the best ``k`` transcripts of every
    question. Matrix products take a slice of the questions at a time and the best
    are picked as batches arrive, so memory doesn't grow with the partition."""
    qnorm = np.linalg.norm(qmat, axis=1) if len(keys) else np.zeros(0)
    key_arr = np.array(keys, dtype=object)

    def run(batches):
        found, limit = [], 4 * k * len(keys)
        for pdf in batches:
            if pdf.empty or not len(keys):
                continue
            cmat = np.array(pdf["embedding"].tolist(), dtype=np.float64)
            cnorm, paths = np.linalg.norm(cmat, axis=1), pdf["file_path"].to_numpy()
            for begin in range(0, len(keys), PRODUCT_QUESTIONS):
                part = slice(begin, begin + PRODUCT_QUESTIONS)
                with np.errstate(divide="ignore", invalid="ignore"):
                    sims = (cmat @ qmat[part].T) / np.outer(cnorm, qnorm[part])
                rows, cols = np.nonzero(_top_k_mask(sims, k))
                found.append(pd.DataFrame({"q": cols + begin, "file_path": paths[rows],
                                           "similarity": sims[rows, cols]}))
            if sum(map(len, found)) > limit:
                found = [_best(found, k)]
                limit = 2 * len(found[0]) + 4 * k * len(keys)
        if found:
            best = _best(found, k)
            yield pd.DataFrame({"question_key": key_arr[best["q"].to_numpy()],
                                "file_path": best["file_path"].to_numpy(),
                                "similarity": best["similarity"].to_numpy()})
    return run


def search_calls(index: DataFrame, gold: DataFrame, k: int = 5,
                 block_questions: int = BLOCK_QUESTIONS) -> DataFrame:
    """For each saved question, the ``k`` most similar gold transcripts (ties by
    path), ranked from 1, with their QA columns. Questions go through the transcripts
    in blocks of about ``block_questions``, so there may be any number of them."""
    qs, cands = questions(index), candidates(index, gold)
    blocks = max(1, -(-qs.count() // block_questions))
    block = F.pmod(F.xxhash64("question_key", "embedding"), F.lit(blocks))
    partial = None
    for number in range(blocks):
        keys, qmat = _as_matrix(qs.where(block == number).collect())
        found = cands.mapInPandas(_partition_top_k(keys, qmat, k),
                                  "question_key STRING, file_path STRING, similarity DOUBLE")
        partial = found if partial is None else partial.unionByName(found)
    return rank_and_describe(partial, gold, k)


def rank_and_describe(pairs: DataFrame, gold: DataFrame, k: int) -> DataFrame:
    """Final top ``k`` per question from candidate pairs, with QA columns."""
    w = Window.partitionBy("question_key").orderBy(F.col("similarity").desc(), F.col("file_path"))
    top = (pairs.dropDuplicates(["question_key", "file_path"])
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    return (top.join(latest_gold_qa(gold), "file_path", "left")
            .select("question_key", F.col("rank").cast("int").alias("rank"), "file_path",
                    "similarity", *QA_COLUMNS))


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine similarity row by row. Sums run in order of the elements, so that equal
    pairs get equal values wherever they stand."""
    dot = lambda x, y: np.cumsum(x * y, axis=1)[:, -1]
    return dot(a, b) / (np.sqrt(dot(a, a)) * np.sqrt(dot(b, b)))


def _first(found: list[pd.DataFrame], k: int) -> pd.DataFrame:
    """The ``k`` most similar transcripts of every question, equal ones by path."""
    rows = pd.concat(found, ignore_index=True).sort_values(["q", "similarity", "file_path"], ascending=[True, False, True])
    return rows.groupby("q").head(k)


def _lists_top_k(keys: list[str], qmat: np.ndarray, probed: np.ndarray, k: int):
    """mapInPandas function: per partition, the best ``k`` transcripts of every question
    among the lists that it probes (``probed``: questions x lists)."""
    def run(batches):
        unit = lambda m: m / np.linalg.norm(m, axis=1, keepdims=True)
        found, limit, bar = [], 4 * k * len(keys), np.full(len(keys), -np.inf)
        for pdf in batches:
            vectors, paths = np.array(pdf["embedding"].tolist(), dtype=np.float64).reshape(-1, DIM), pdf["file_path"].to_numpy()
            for number, rows in pdf.groupby("list").indices.items():
                asked = np.nonzero(probed[:, number])[0]
                for begin in range(0, len(asked), PRODUCT_QUESTIONS):
                    q = asked[begin:begin + PRODUCT_QUESTIONS]
                    sims = unit(qmat[q]) @ unit(vectors[rows]).T
                    if len(rows) >= k:
                        bar[q] = np.maximum(bar[q], np.partition(sims, -k, axis=1)[:, -k])
                    # Products may differ in their last digits for equal pairs.
                    at, row = np.nonzero(sims >= bar[q][:, None] - 1e-9)
                    found.append(pd.DataFrame({"q": q[at], "file_path": paths[rows[row]],
                                               "similarity": _cosine(qmat[q[at]], vectors[rows[row]])}))
                if sum(map(len, found)) > limit:
                    found = [_first(found, k)]
                    limit = 2 * len(found[0]) + 4 * k * len(keys)
                    last = found[0].groupby("q")["similarity"].agg(["size", "min"]).query("size == @k")["min"]
                    bar[last.index] = np.maximum(bar[last.index], last)
        if found:
            best = _first(found, k)
            yield pd.DataFrame({"question_key": np.array(keys, dtype=object)[best["q"].to_numpy(dtype=np.int64)],
                                "file_path": best["file_path"].to_numpy(), "similarity": best["similarity"].to_numpy()})
    return run


MAX_LISTS = 1024
TRAIN_VECTORS = 200_000


def approximate_search(index: DataFrame, gold: DataFrame, k: int = 5, lists: int | None = None,
                       probes: int | None = None, seed: int = 7, block_questions: int = BLOCK_QUESTIONS) -> DataFrame:
    """Inverted-list search: transcripts are clustered by k-means on unit vectors;
    each question is compared only with the transcripts of its ``probes`` nearest
    lists. A question whose probed lists hold fewer than ``k`` transcripts is
    answered exactly, so every question with at least ``k`` candidates gets ``k``
    rows. Returned similarities are the true cosine of the returned pair.

    Recall grows with ``probes / lists``; the defaults (about sqrt(n) lists, at
    most ``MAX_LISTS``, a quarter of them probed) keep recall of the exact top 5
    above 90% on 32-dim embeddings. Centroids are trained on a random subset of at
    most ``TRAIN_VECTORS`` vectors; every transcript is then assigned to its nearest
    list, so no candidate is left out. Questions go through the lists in blocks of
    about ``block_questions``, so there may be any number of them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = index.sparkSession
    qs = questions(index)
    n_questions = qs.count()
    # An all-zero vector (of an empty transcript) has no direction, so nothing is near it.
    cands = candidates(index, gold).where(F.exists("embedding", lambda x: x != 0))
    unit = F.transform("embedding", lambda x: x / F.sqrt(F.aggregate(
        F.transform("embedding", lambda y: y * y), F.lit(0.0), lambda a, v: a + v)))
    cands = cands.withColumn("features", array_to_vector(unit))
    n = cands.count()
    empty = spark.createDataFrame([], "question_key STRING, file_path STRING, similarity DOUBLE")
    if n == 0 or not n_questions:
        return rank_and_describe(empty, gold, k)
    lists = min(lists or max(1, min(int(round(n ** 0.5)), MAX_LISTS)), n)
    probes = min(probes or max(1, (lists + 3) // 4), lists)
    train = cands if n <= TRAIN_VECTORS else cands.sample(fraction=TRAIN_VECTORS / n, seed=seed)
    model = KMeans(k=lists, seed=seed, featuresCol="features", predictionCol="list",
                   maxIter=20).fit(train)
    centers = np.array([c.tolist() for c in model.clusterCenters()], dtype=np.float64)
    # Sorted by list, so that a batch holds few lists; a very long one is split.
    assigned = write_replace(model.transform(cands).select("file_path", "embedding", "list")
                             .repartitionByRange("list", "file_path").sortWithinPartitions("list"),
                             f"{new_work_dir(spark, 'approximate_search')}/lists")
    sizes = np.zeros(len(centers), dtype=np.int64)
    for row in assigned.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    blocks = -(-n_questions // block_questions)
    block = F.pmod(F.xxhash64("question_key", "embedding"), F.lit(blocks))
    pairs = empty
    for number in range(blocks):
        keys, qmat = _as_matrix(qs.where(block == number).collect())
        with np.errstate(divide="ignore", invalid="ignore"):
            near = (qmat @ centers.T) / np.outer(np.linalg.norm(qmat, axis=1), np.linalg.norm(centers, axis=1))
        nearest = np.argsort(-np.nan_to_num(near, nan=-2.0), axis=1, kind="stable")[:, :probes]
        probed = np.zeros(near.shape, dtype=bool)
        np.put_along_axis(probed, nearest, True, axis=1)
        probed[probed @ sizes < k] = True
        pairs = pairs.unionByName(assigned.mapInPandas(_lists_top_k(keys, qmat, probed, k), empty.schema))
    return rank_and_describe(pairs, gold, k)


# ------------------------------------------------------------- index upkeep

def transcript_hashes(gold: DataFrame) -> DataFrame:
    """Per gold path with a transcript: the hex SHA-256 of its UTF-8 text."""
    return (gold.where(F.col("transcription").isNotNull())
            .select("file_path", F.sha2(F.col("transcription"), 256).alias("text_sha"))
            .groupBy("file_path").agg(F.min("text_sha").alias("text_sha")))


def embedding_sync_plan(gold: DataFrame, index: DataFrame) -> DataFrame:
    """'embed' for each gold transcript without a current vector (same path, same
    text hash, a 32-element vector); 'drop' for each cached path no longer in gold."""
    cached = index.where(F.col("source_kind") == "transcript")
    current = cached.where(valid_vector()).select(
        F.col("source_key").alias("file_path"), "text_sha").distinct()
    embed = (transcript_hashes(gold).join(current, ["file_path", "text_sha"], "left_anti")
             .select("file_path", F.lit("embed").alias("action"), "text_sha"))
    gone = (cached.select(F.col("source_key").alias("file_path")).distinct()
            .join(gold.select("file_path").distinct(), "file_path", "left_anti")
            .select("file_path", F.lit("drop").alias("action"),
                    F.lit(None).cast("string").alias("text_sha")))
    return embed.unionByName(gone)


def hashed_embedding(text: F.Column, dim: int = DIM) -> F.Column:
    """Offline text embedding: signed feature hashing of lower-cased word tokens
    into ``dim`` buckets, L2-normalised. Deterministic; stands in for an embedding
    model where none is configured. Spark hashes the words, and NumPy adds them up
    for a batch of texts at a time."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}']+")
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))

    @F.arrow_udf("array<float>")
    def embed(batch: pa.Array) -> pa.Array:
        h, row = batch.flatten().to_numpy(), np.repeat(np.arange(len(batch)), batch.value_lengths().to_numpy())
        sums = np.bincount(row * dim + h % dim, 1.0 - 2 * (h >> 16 & 1), len(batch) * dim).reshape(-1, dim)
        norm = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        unit = (sums / np.where(norm > 0, norm, 1)).astype(np.float32)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, unit.size + 1, dim), pa.int32()), pa.array(unit.ravel()))

    return embed(hashes)
