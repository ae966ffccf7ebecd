"""Incremental audio layers: bronze (ingested files) -> silver (transcripts) -> gold
(enriched calls).

Each step works only on what the next layer lacks: a left anti join on the
normalised recording path finds pending work, so reruns add nothing, and bytes or
model replies are fetched only for pending files. Paths are compared after dropping
a leading storage scheme, because the same file is listed under several schemes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.functions import replies as R
from callqa.functions.text import (file_name, length_class, normal_path, trimmed_length,
                                   word_count)
from callqa.operators import replies as rp
from callqa.sources.recordings import (agent_id, recording_bytes, speaker_number,
                                       wav_duration_seconds, wav_recordings)
from callqa.sources.sinks import backfill_nulls

BRONZE_COLUMNS = ["call_id", "filename", "file_path", "agent_id", "queue_type",
                  "call_duration_seconds", "file_size_bytes", "call_timestamp", "ingested_at"]

GOLD_COLUMNS = ["filename", "file_path", "call_id", "agent_id", "queue_type", "transcription",
                "sentiment", "topics", "call_category", "compliance_flags", "coaching_notes",
                "overall_qa_score", "sentiment_confidence", "greeting_score", "empathy_score",
                "accuracy_score", "escalation_score", "compliance_score",
                "requires_human_review", "evaluated_at"]

SILVER_MIN_CHARS = 5
GOLD_MIN_CHARS = 10


def stable_call_id(path: Column) -> Column:
    """A UUID-shaped id derived from the normal path: the same on every rerun."""
    h = F.md5(path)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def _bronze_paths(bronze: DataFrame) -> DataFrame:
    return bronze.select(normal_path(F.col("file_path")).alias("normal_path")).distinct()


def pending_recordings(recordings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Listed WAV rows whose normal path is not yet in bronze (every listed row)."""
    return wav_recordings(recordings).join(_bronze_paths(bronze), "normal_path", "left_anti")


def new_bronze_rows(recordings: DataFrame, bronze: DataFrame, ingested_at) -> DataFrame:
    """One bronze row per pending WAV file.

    New files are found by the listing's path columns alone. Header bytes are then
    looked up for those files only, and never shuffled for the others.
    """
    file = ["path", "length", "modificationTime"]
    new = (pending_recordings(recordings.select(file), bronze).groupBy("normal_path")
           .agg(F.min(F.struct(file)).alias("r")).select("normal_path", "r.*"))
    heads = recordings.select(*[F.col(c).alias(f"head_{c}") for c in file], "head")
    same = [F.col(c).eqNullSafe(F.col(f"head_{c}")) for c in file]
    one = new.join(heads, same).groupBy("normal_path").agg(
        F.min(F.struct(*file, "head")).alias("r"))
    name = file_name(F.col("normal_path"))
    return one.select(
        stable_call_id(F.col("normal_path")).alias("call_id"),
        name.alias("filename"),
        F.col("normal_path").alias("file_path"),
        agent_id(speaker_number(name)).alias("agent_id"),
        F.lit("Unknown").alias("queue_type"),
        wav_duration_seconds(F.col("r.head")).alias("call_duration_seconds"),
        F.col("r.length").alias("file_size_bytes"),
        F.col("r.modificationTime").alias("call_timestamp"),
        F.lit(ingested_at).cast("timestamp").alias("ingested_at"))


def pending_bytes(recordings: DataFrame, bronze: DataFrame) -> DataFrame:
    """Stored bytes of exactly the recordings still waiting for ingestion."""
    return recording_bytes(pending_recordings(recordings, bronze))


def duration_by_path(recordings: DataFrame) -> DataFrame:
    """Per normal path, the header duration of its listed rows (largest when a file
    is listed twice)."""
    return (recordings.select(normal_path(F.col("path")).alias("normal_path"),
                              wav_duration_seconds(F.col("head")).alias("d"))
            .groupBy("normal_path").agg(F.max("d").alias("d")))


def backfill_durations(bronze: DataFrame, recordings: DataFrame) -> DataFrame:
    """Every bronze row with NULL durations filled from the recording headers; no
    row added or removed, other columns unchanged."""
    updates = duration_by_path(recordings).select(
        F.col("normal_path").alias("__np"), F.col("d").alias("call_duration_seconds"))
    keyed = bronze.withColumn("__np", normal_path(F.col("file_path")))
    return backfill_nulls(keyed, updates, "__np", "call_duration_seconds").drop("__np")


def first_by_name(files: DataFrame, n: int | None) -> DataFrame:
    """The first ``n`` files by name, then path; all of them, in any order, without ``n``."""
    if n is None:
        return files
    return files.orderBy(F.col("filename").asc_nulls_last(), F.col("file_path").asc()).limit(n)


def write_in_parts(files: DataFrame, size: int, folder: str) -> tuple[str, int | None]:
    """Write ``files`` in order of name, then path, as folders ``part=0``, ``part=1`` and so on of
    ``size`` files each. Returns where they are and the number of the last part, None without files."""
    spark = files.sparkSession
    # These ids hold the number of the sorted partition and, in the lower 33 bits, the place in it.
    ordered = files.orderBy(F.col("filename").asc_nulls_last(), F.col("file_path").asc())
    ordered.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered").withColumn("piece", F.shiftright("id", 33))
    earlier = Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy("piece").count().select("piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("id").bitwiseAND((1 << 33) - 1)
    parts = ordered.join(F.broadcast(starts), "piece").withColumn("part", F.floor(place / size).cast("int"))
    parts.drop("piece", "start", "id").repartition("part").write.partitionBy("part").parquet(f"{folder}/parts")
    last = ordered.count()
    return f"{folder}/parts", (last - 1) // size if last else None


def pending_transcription(bronze: DataFrame, silver: DataFrame, n: int | None = 100) -> DataFrame:
    """Bronze files without a transcript: one row per normal path (earliest
    ingested, then smallest call id), first ``n`` by file name then path."""
    done = silver.select(normal_path(F.col("file_path")).alias("np")).distinct()
    keyed = bronze.withColumn("np", normal_path(F.col("file_path")))
    pending = keyed.join(done, "np", "left_anti")
    one = (pending.groupBy("np")
           .agg(F.min(F.struct("ingested_at", "call_id", "filename", "agent_id")).alias("b"))
           .select(F.col("b.call_id").alias("call_id"), F.col("b.filename").alias("filename"),
                   F.col("np").alias("file_path"), F.col("b.agent_id").alias("agent_id")))
    return first_by_name(one, n)


def latest_silver(silver: DataFrame) -> DataFrame:
    """One silver row per file_path: the latest transcribed_at."""
    cols = ["transcribed_at", "call_id", "filename", "agent_id", "transcription",
            "call_duration_seconds"]
    return (silver.groupBy("file_path").agg(F.max(F.struct(*cols)).alias("s"))
            .select("file_path", *[F.col(f"s.{c}").alias(c) for c in cols]))


def pending_enrichment(silver: DataFrame, gold: DataFrame, n: int | None = 100) -> DataFrame:
    """Usable silver transcripts (over 10 characters trimmed) not yet in gold, latest
    per file, first ``n`` by file name then path."""
    usable = silver.where(trimmed_length(F.col("transcription")) > GOLD_MIN_CHARS)
    pending = usable.join(gold.select("file_path").distinct(), "file_path", "left_anti")
    one = latest_silver(pending).select("call_id", "filename", "file_path", "agent_id",
                                        "transcription", "transcribed_at")
    return first_by_name(one, n)


def transcript_stats(silver: DataFrame) -> DataFrame:
    """Word count and length class of every stored transcription."""
    wc = word_count(F.col("transcription"))
    return silver.select("call_id", "file_path", wc.alias("word_count"),
                         length_class(wc).alias("duration_hint"))


def usable_transcripts(silver: DataFrame) -> DataFrame:
    """Whether each transcription is long enough for silver (>5) and gold (>10)."""
    n = trimmed_length(F.col("transcription"))
    return silver.select("call_id", "file_path", n.alias("n_chars"),
                         F.coalesce(n > SILVER_MIN_CHARS, F.lit(False)).alias("usable_silver"),
                         F.coalesce(n > GOLD_MIN_CHARS, F.lit(False)).alias("usable_gold"))


def transcription_status(recordings: DataFrame, silver: DataFrame) -> DataFrame:
    """Files, transcribed rows, pending files and up to 5 pending names; writes nothing.

    One shuffle: listed WAV paths and silver paths are tagged, unioned and grouped
    by normal path; one global aggregate then gives every count. The five sample
    names are a top-5 (per-partition top-5, then merged) read on the driver.
    """
    wav = (wav_recordings(recordings.select("path"))
           .select("normal_path", F.lit(1).alias("w"), F.lit(0).alias("s")))
    done = silver.select(normal_path(F.col("file_path")).alias("normal_path"),
                         F.lit(0).alias("w"), F.lit(1).alias("s"))
    per_path = (wav.unionByName(done).groupBy("normal_path")
                .agg(F.max("w").alias("w"), F.sum("s").alias("s")))
    pending = (F.col("w") == 1) & (F.col("s") == 0) & F.col("normal_path").isNotNull()
    sample = [file_name(F.lit(r[0])) for r in per_path.where(pending).select("normal_path")
              .orderBy("normal_path").limit(5).collect()]
    counts = per_path.agg(
        F.count_if((F.col("w") == 1) & F.col("normal_path").isNotNull()).alias("total_files"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("transcribed"),
        F.count_if(pending).alias("pending"))
    return counts.select("total_files", "transcribed", "pending",
                         F.array(*sample).cast("array<string>").alias("pending_sample"),
                         F.when(F.col("pending") == 0, "complete").otherwise("pending").alias("status"))


def enrichment_status(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver and gold counts and the usable transcripts awaiting enrichment, from
    one shuffle of tagged paths and one global aggregate."""
    s = silver.select("file_path", F.lit(1).alias("s"), F.lit(0).alias("g"),
                      (trimmed_length(F.col("transcription")) > GOLD_MIN_CHARS).cast("int")
                      .alias("u"))
    g = gold.select("file_path", F.lit(0).alias("s"), F.lit(1).alias("g"), F.lit(0).alias("u"))
    per_path = (s.unionByName(g).groupBy("file_path")
                .agg(F.sum("s").alias("s"), F.sum("g").alias("g"), F.max("u").alias("u")))
    counts = per_path.agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("long").alias("silver_count"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("long").alias("gold_count"),
        F.count_if(F.col("file_path").isNotNull() & (F.col("g") == 0) & (F.col("u") == 1))
        .alias("pending_count"))
    return counts.select("silver_count", "gold_count", "pending_count",
                         F.when(F.col("pending_count") == 0, "up_to_date")
                         .otherwise("pending_enrichment").alias("status"))


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame,
                 index: DataFrame) -> DataFrame:
    """Row counts of the four audio layers, in order."""
    parts = [bronze.agg(F.lit("bronze").alias("layer"), F.count(F.lit(1)).alias("row_count")),
             silver.agg(F.lit("silver").alias("layer"), F.count(F.lit(1)).alias("row_count")),
             gold.agg(F.lit("gold").alias("layer"), F.count(F.lit(1)).alias("row_count")),
             index.agg(F.lit("index").alias("layer"), F.count(F.lit(1)).alias("row_count"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def queue_by_path(bronze: DataFrame) -> DataFrame:
    """Per normal path, the queue of its latest bronze row (then smallest call id)."""
    newest_first = -F.unix_micros(F.col("ingested_at"))
    return (bronze.withColumn("np", normal_path(F.col("file_path")))
            .groupBy("np").agg(F.min(F.struct(newest_first.alias("t"), F.col("call_id"),
                                              F.col("queue_type"))).alias("q"))
            .select("np", F.col("q.queue_type").alias("queue_type")))


def enrichment_reply_fields(replies: DataFrame, keys) -> DataFrame:
    """Per file path holding a reply for all four enrichment tasks: the typed gold
    fields parsed from the latest reply of each task (one aggregate, no pivot)."""
    r = replies.where(F.col("task").isin(*rp.ENRICHMENT_TASKS) & F.col("reply").isNotNull())
    picks = [F.max(F.when(F.col("task") == t, F.struct("requested_at", "reply_id", "reply")))
             .alias(t) for t in rp.ENRICHMENT_TASKS]
    per_file = r.groupBy(F.col("subject_id").alias("file_path")).agg(*picks)
    complete = per_file.where(F.col("sentiment_detail").isNotNull() & F.col("topics").isNotNull()
                              & F.col("audio_category").isNotNull()
                              & F.col("rubric_assessment").isNotNull())
    replies_of = complete.select(
        "file_path", *[F.col(f"{t}.reply").alias(f"_r_{t}") for t in rp.ENRICHMENT_TASKS])
    # Parse each JSON reply once; every field below reads the parsed column.
    parsed = replies_of.select("*", *[R.parse_object(F.col(f"_r_{t}")).alias(f"_v_{t}")
                                      for t in rp.ENRICHMENT_TASKS if t != "audio_category"])
    values: dict[str, Column] = {}
    for t in rp.ENRICHMENT_TASKS:
        v = None if t == "audio_category" else F.col(f"_v_{t}")
        values.update(rp.enrichment_values(t, F.col(f"_r_{t}"), v))
    scores = rp.criterion_scores(F.col("_r_rubric_assessment"), keys, F.col("_v_rubric_assessment"))
    return parsed.select(
        "file_path",
        *[values[c].alias(c) for c in ["sentiment", "topics", "call_category", "compliance_flags",
                                       "coaching_notes", "overall_qa_score",
                                       "sentiment_confidence"]],
        *scores,
        values["requires_human_review"].alias("requires_human_review"))


def enrich_from_replies(pending: DataFrame, bronze: DataFrame, replies: DataFrame, keys,
                        evaluated_at) -> DataFrame:
    """Gold rows for pending silver transcripts whose four enrichment replies exist.
    Only the replies of pending files are grouped and parsed."""
    wanted = pending.select(F.col("file_path").alias("subject_id"))
    fields = enrichment_reply_fields(replies.join(wanted, "subject_id", "left_semi"), keys)
    queues = queue_by_path(bronze)
    joined = (pending.join(fields, "file_path", "inner")
              .withColumn("np", normal_path(F.col("file_path")))
              .join(queues, "np", "left"))
    return joined.select(
        "filename", "file_path", "call_id", "agent_id",
        F.coalesce(F.col("queue_type"), F.lit("Unknown")).alias("queue_type"),
        "transcription", "sentiment", "topics", "call_category", "compliance_flags",
        "coaching_notes", "overall_qa_score", "sentiment_confidence", "greeting_score",
        "empathy_score", "accuracy_score", "escalation_score", "compliance_score",
        "requires_human_review", F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"))


def furthest_layer(recordings: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """Per listed WAV file (``file_path`` without a scheme), the last of ``layers`` that holds it,
    or 'none'. One shuffle of paths serves all tables."""
    names = ["none", *layers]
    paths = [wav_recordings(recordings.select("path")).select("normal_path", F.lit(0).alias("rank"))]
    paths += [table.select(normal_path(F.col("file_path")).alias("normal_path"), F.lit(rank).alias("rank"))
              for rank, table in enumerate(layers.values(), 1)]
    return (reduce(DataFrame.unionByName, paths).groupBy("normal_path").agg(F.min("rank").alias("least"), F.max("rank").alias("rank"))
            .where("least = 0 and normal_path is not null")
            .select(F.col("normal_path").alias("file_path"), F.element_at(F.array(*map(F.lit, names)), F.col("rank") + 1).alias("layer")))
