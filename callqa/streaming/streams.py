"""Structured Streaming jobs: catalogue, monitor, enrich and stitch as data arrives.

Every stream keeps its progress in a checkpoint under the shared checkpoint
folder and runs with ``trigger(availableNow=True)``: it processes everything that
has arrived, then stops, so a scheduler can run it like a batch job while a
restart or rerun never repeats work. Sinks are file sinks (exactly-once through
the sink's own log) or ``foreachBatch`` writers made idempotent by an anti join
on the target's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.functions.text import file_name, is_wav, parse_utc_time, utc_date
from callqa.operators import conversations as conv
from callqa.operators import evaluation as ev
from callqa.operators import incremental as inc
from callqa.operators import judges as jd
from callqa.operators.replies import audio_rubric_keys, judge_score, with_parsed
from callqa.session import new_work_dir
from callqa.sources.sinks import Layer, table_exists, upsert_partitions, write_replace
from callqa.sources.tables import read_table, schema_of, table_path


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root`` with its declared schema.

    A table stored as a folder is streamed as it grows. The path is given as a pattern,
    which Spark resolves in the path's own file system to a folder or to a single file.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    folder, _, file = path.rpartition("/")
    return reader.parquet(f"{folder}/[{file[0]}]{file[1:]}")


def _run(writer, target: str | None = None) -> None:
    query = writer.trigger(availableNow=True).start(target) if target else \
        writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _folders(spark: SparkSession, job: str, target: str | None, checkpoint: str | None):
    work = None
    if target is None or checkpoint is None:
        work = new_work_dir(spark, job)
    return target or f"{work}/output", checkpoint or f"{work}/checkpoint"


# ------------------------------------------------------------ file catalogue

def catalog_rows(listing: DataFrame) -> DataFrame:
    """Catalogue rows of listed WAV files: name, path as listed, size, times."""
    return (listing.where(is_wav(F.col("path")))
            .select(file_name(F.col("path")).alias("filename"), F.col("path").alias("file_path"),
                    F.col("length").alias("file_size_bytes"),
                    F.col("modificationTime").alias("modified_time"),
                    F.current_timestamp().alias("ingested_at")))


def stream_recording_catalog(spark: SparkSession, root: str, target: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Catalogue every listed WAV file once; a restart or rerun adds nothing."""
    target, checkpoint = _folders(spark, "stream_recording_catalog", target, checkpoint)
    listing = read_stream(spark, root, "recordings").select("path", "length", "modificationTime")
    _run(catalog_rows(listing).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"), target)
    return spark.read.parquet(target)


def stream_recording_folder(spark: SparkSession, folder: str, target: str, checkpoint: str,
                            glob: str = "*") -> DataFrame:
    """Catalogue the files of a landing folder as they appear (binaryFile source;
    the content column is pruned, so no audio is read)."""
    listing = (spark.readStream.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(folder)
               .select("path", "length", "modificationTime"))
    _run(catalog_rows(listing).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"), target)
    return listing.sparkSession.read.parquet(target)


# -------------------------------------------------------------- drift monitor

def drift_rows(replies: DataFrame) -> DataFrame:
    """Per judge reply: parsed score and whether it passes the drift check."""
    judge = with_parsed(replies.where((F.col("task") == "judge") & F.col("reply").isNotNull()),
                        "reply", raw=True)
    score = judge_score(F.col("reply"), F.col("_raw"), F.col("_v"))
    return judge.select("reply_id", F.col("subject_id").alias("interaction_id"),
                        score.alias("judge_score"), jd.drift_ok(score).alias("drift_ok"),
                        "requested_at")


def stream_score_drift(spark: SparkSession, root: str, target: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Flag extreme judge scores as replies arrive; restartable without duplicates."""
    target, checkpoint = _folders(spark, "stream_score_drift", target, checkpoint)
    _run(drift_rows(read_stream(spark, root, "model_replies")).writeStream.format("parquet")
         .option("checkpointLocation", checkpoint).outputMode("append"), target)
    return spark.read.parquet(target)


# ------------------------------------------------------- evaluation monitor

def sampled(key: F.Column, percent: int) -> F.Column:
    """Deterministic sample of ``percent``% of keys (a hash, so reruns and restarts
    pick the same records)."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent


def monitor_rows(scorecards: DataFrame, judge_percent: int = 50) -> DataFrame:
    """Monitoring verdicts of new evaluation records: the empathy guideline judge on
    a ``judge_percent``% sample, the drift check on every record."""
    records = ev.build_eval_set(scorecards)
    guideline = jd.empathy_judge(F.col("transcript"))
    drift = jd.drift_ok(F.col("expected_score"))
    pairs = F.array(
        F.when(sampled(F.col("interaction_id"), judge_percent),
               F.struct(F.lit("guideline_empathy").alias("scorer"),
                        (guideline["value"] == "yes").alias("value"),
                        guideline["rationale"].alias("rationale"))),
        F.struct(F.lit("score_drift_detector").alias("scorer"), drift.alias("value"),
                 F.lit("extreme scores 1 and 5 fail").alias("rationale")))
    return (records.select("interaction_id", F.explode(F.filter(pairs, lambda p: p.isNotNull()))
                           .alias("p"))
            .select("interaction_id", "p.scorer", "p.value", "p.rationale",
                    F.current_timestamp().alias("checked_at")))


def monitor_scores_stream(spark: SparkSession, root: str, target: str | None = None,
                          checkpoint: str | None = None, judge_percent: int = 50) -> DataFrame:
    """Apply the guideline judge to half and the drift check to all new records."""
    target, checkpoint = _folders(spark, "monitor_scores_stream", target, checkpoint)
    _run(monitor_rows(read_stream(spark, root, "scorecards"), judge_percent)
         .writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append"), target)
    return spark.read.parquet(target)


# -------------------------------------------------------- gold enrichment

def stream_enrich_from_replies(spark: SparkSession, root: str, gold_target: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Enrich silver transcripts into gold as they arrive, from stored replies.

    Each micro-batch keeps the latest usable transcript per path, drops paths the
    gold table already holds (so a replayed batch or a transcript that arrives twice
    is never enriched twice), and appends the enriched rows. Returns the rows this
    stream appended.
    """
    work = new_work_dir(spark, "stream_enrich_from_replies")
    checkpoint = checkpoint or f"{work}/checkpoint"
    if gold_target is None:
        gold = Layer(spark, schema_of("enriched_calls"), f"{work}/enriched_calls",
                     table_path(root, "enriched_calls"))
    else:
        gold = Layer(spark, schema_of("enriched_calls"), gold_target)
    replies = read_table(spark, root, "model_replies")
    bronze = read_table(spark, root, "bronze_calls")
    keys = audio_rubric_keys(read_table(spark, root, "rubric_criteria"))

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        pending = inc.pending_enrichment(batch, gold.read(), None)
        rows = (inc.enrich_from_replies(pending, bronze, replies, keys, None)
                .withColumn("evaluated_at", F.current_timestamp()))
        gold.append(rows, f"{work}/batches/{batch_id}")

    stream = read_stream(spark, root, "speech_transcripts")
    _run(stream.writeStream.foreachBatch(enrich_batch).option("checkpointLocation", checkpoint))
    if gold_target is None:
        return gold.appended()
    before = read_table(spark, root, "enriched_calls").select("file_path").distinct()
    return gold.read().join(before, "file_path", "left_anti").select(*inc.GOLD_COLUMNS)


# ------------------------------------------------------- conversation stitching

def _start_date(start: Column) -> Column:
    return utc_date(parse_utc_time(start))


def stream_stitch_conversations(spark: SparkSession, root: str, target: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Stitch calls as export files arrive, however late a line comes.

    The lines of each call are kept in Spark's state store, so a micro-batch reads only its own
    lines and the state of their calls. A call that got new lines replaces its earlier row in
    the table at ``target``, which is laid out by call date. State is never dropped, as a
    line may come at any time; ``build_session`` keeps it on disk instead of in memory.
    """
    target, checkpoint = _folders(spark, "stream_stitch_conversations", target, checkpoint)
    staging = f"{target.rstrip('/')}-staging"
    metadata = read_table(spark, root, "interactions")
    # A call's row stands under the start time that one of its lines gave.
    starts = F.collect_set(F.coalesce("transcript_start_time", F.lit(""))).alias("starts")
    stitched = conv.stitch_conversations(read_stream(spark, root, "utterances"), starts)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        calls = write_replace(batch, f"{staging}/calls")
        days = [r[0] for r in calls.select(F.explode("starts").alias("s")).select(_start_date(F.col("s"))).distinct().collect()]
        if days:
            rows = (conv.attach_metadata(calls, metadata)
                    .withColumn("call_date", _start_date(F.col("transcript_start_time"))))
            upsert_partitions(rows, target, "interaction_id", "call_date", days, staging, batch_id)

    _run(stitched.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint))
    if not table_exists(spark, target):  # no lines have arrived yet
        none = conv.silver_conversations(read_table(spark, root, "utterances").limit(0), metadata)
        return none.withColumn("call_date", F.lit(None).cast("date"))
    return spark.read.parquet(target)
