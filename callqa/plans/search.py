"""Search and embedding-index jobs: ``job(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.operators import search as srch
from callqa.session import new_work_dir, run_time
from callqa.sources.sinks import write_replace
from callqa.sources.tables import read_table


def search_calls(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Exact top five transcripts per saved question, with QA columns."""
    return srch.search_calls(read_table(spark, root, "embedding_cache"),
                             read_table(spark, root, "enriched_calls"), k)


def approximate_call_search(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Inverted-list top five per saved question for large indexes."""
    return srch.approximate_search(read_table(spark, root, "embedding_cache"),
                                   read_table(spark, root, "enriched_calls"), k)


def embedding_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """Which gold transcripts need embedding and which cached vectors to drop."""
    return srch.embedding_sync_plan(read_table(spark, root, "enriched_calls"),
                                    read_table(spark, root, "embedding_cache"))


# Columns of the index that answer for a call beside those that searches return.
CALL_DETAILS = ["filename", "queue_type", "sentiment_confidence", "topics", "coaching_notes"]
INDEX_COLUMNS = ["file_path", "text_sha", "model", "embedding", *srch.QA_COLUMNS, *CALL_DETAILS, "embedded_at"]


def sync_transcript_embeddings(spark: SparkSession, root: str, target: str | None = None,
                               model: str = "hashing-32", embedded_at=None) -> DataFrame:
    """Bring the transcript vector index in line with gold.

    Embeds new or changed gold transcripts (the offline hashing embedder stands in
    for a model), keeps current cached vectors of the same model (those of another one
    can't be compared with them), drops vectors of calls no longer in
    gold, and stores each vector with the call's QA columns. The new index version
    is written to ``target`` and returned.
    """
    embedded_at = embedded_at or run_time()
    target = target or f"{new_work_dir(spark, 'sync_transcript_embeddings')}/transcript_index"
    gold = read_table(spark, root, "enriched_calls")
    index = read_table(spark, root, "embedding_cache").where(F.col("model") == model)
    plan = srch.embedding_sync_plan(gold, index)
    to_embed = plan.where(F.col("action") == "embed").select("file_path", "text_sha")
    texts = (gold.where(F.col("transcription").isNotNull())
             .select("file_path", F.sha2("transcription", 256).alias("text_sha"), "transcription")
             .dropDuplicates(["file_path", "text_sha"]))
    fresh = (texts.join(to_embed, ["file_path", "text_sha"], "left_semi")
             .select("file_path", "text_sha", F.lit(model).alias("model"),
                     srch.hashed_embedding(F.col("transcription")).alias("embedding"),
                     F.lit(embedded_at).cast("timestamp").alias("embedded_at")))
    hashes = srch.transcript_hashes(gold)
    kept = (index.where((F.col("source_kind") == "transcript") & srch.valid_vector())
            .select(F.col("source_key").alias("file_path"), "text_sha", "model", "embedding",
                    "embedded_at", "embedding_id")
            .join(hashes, ["file_path", "text_sha"], "left_semi")
            .groupBy("file_path")
            .agg(F.max(F.struct("embedded_at", "embedding_id", "text_sha", "model", "embedding"))
                 .alias("e"))
            .select("file_path", "e.text_sha", "e.model", "e.embedding", "e.embedded_at"))
    vectors = kept.unionByName(fresh)
    out = (vectors.join(srch.latest_gold_qa(gold, CALL_DETAILS), "file_path", "inner").select(*INDEX_COLUMNS))
    return write_replace(out, target)
