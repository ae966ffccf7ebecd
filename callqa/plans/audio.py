"""Audio pipeline jobs: recordings -> bronze -> silver -> gold, their status
reports and data-quality checks. Each job reads a folder of tables:
``job(spark, root)``. Jobs that append to a layer read the input table as a
read-only base and append to a delta folder under the shared checkpoint folder (or
to a ``target`` layer given by the caller); rewrites go to a new version folder.
Every writing job returns exactly the rows it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callqa.operators import checks as chk
from callqa.operators import incremental as inc
from callqa.operators import scoring as sc
from callqa.operators.lookup import find_recordings as resolve_requests
from callqa.operators.replies import audio_rubric_keys
from callqa.session import new_work_dir, run_time
from callqa.sources import recordings as rec
from callqa.sources.sinks import Layer, table_exists, write_replace
from callqa.sources.tables import SCHEMAS, read_table, schema_of, stored_column_count, table_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------ listings

def recording_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct WAV files of the landing folder listing; no audio bytes are read."""
    return rec.recording_catalog(_t(spark, root, "recordings"))


def recording_durations(spark: SparkSession, root: str) -> DataFrame:
    """Whole-second duration of each listed file from its WAV header."""
    return rec.recording_durations(_t(spark, root, "recordings"))


def recording_identity(spark: SparkSession, root: str) -> DataFrame:
    """Normal path, file name, speaker number and agent id of each listed file."""
    return rec.recording_identity(_t(spark, root, "recordings"))


def read_recording_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of exactly the recordings still waiting for ingestion."""
    return inc.pending_bytes(_t(spark, root, "recordings"), _t(spark, root, "bronze_calls"))


def speaker_requests(spark: SparkSession) -> DataFrame:
    """The standard analyst requests: 'speaker 0' .. 'speaker 99' and three free-text
    forms."""
    words = [f"speaker {n}" for n in range(100)] + ["Speaker_0005", "file 7 please", "hello"]
    return spark.createDataFrame([(w,) for w in words], "request STRING")


def find_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the standard speaker requests to recordings."""
    return resolve_requests(_t(spark, root, "recordings"), speaker_requests(spark))


# ------------------------------------------------------------------- bronze

def layer(spark: SparkSession, root: str, name: str, work: str, target: str | None) -> Layer:
    """The layer table a job appends to: ``target`` itself when given, else the
    input table under ``root`` as a read-only base with a new delta folder."""
    if target is not None:
        return Layer(spark, schema_of(name), target)
    return Layer(spark, schema_of(name), f"{work}/{name}", table_path(root, name))


def ingest_new_recordings(spark: SparkSession, root: str, ingested_at=None,
                          target: str | None = None) -> DataFrame:
    """Append one bronze row per WAV recording not yet ingested; returns the rows
    appended. A second run on the same layer appends nothing."""
    ingested_at = ingested_at or run_time()
    work = new_work_dir(spark, "ingest_new_recordings")
    bronze = layer(spark, root, "bronze_calls", work, target)
    rows = inc.new_bronze_rows(_t(spark, root, "recordings"), bronze.read(), ingested_at)
    return bronze.append(rows, f"{work}/staging")


def backfill_recording_durations(spark: SparkSession, root: str,
                                 target: str | None = None) -> DataFrame:
    """Fill NULL bronze durations from the WAV headers, written as a new version of
    the bronze table; no row is added or removed."""
    target = target or f"{new_work_dir(spark, 'backfill_recording_durations')}/bronze_calls_v2"
    filled = inc.backfill_durations(_t(spark, root, "bronze_calls"), _t(spark, root, "recordings"))
    return write_replace(filled, target)


# Rounds that one part of the list of pending recordings lasts for.
PART_ROUNDS = 20


def drain_pending_in_batches(spark: SparkSession, root: str, batch_size: int = 50,
                             ingested_at=None, max_rounds: int | None = None) -> DataFrame:
    """Ingest pending recordings in rounds of ``batch_size`` until none remain.

    Each round takes the first ``batch_size`` files by file name then path that the
    target of the earlier rounds lacks, and appends them. The result is every row
    appended, with its round number.

    What is pending at the start is listed once, in order and in parts. A round reads
    one part and what was appended from it, so its cost doesn't grow with the tables.
    """
    work = new_work_dir(spark, "drain_pending_in_batches")
    bronze = layer(spark, root, "bronze_calls", work, None)
    rows = inc.new_bronze_rows(_t(spark, root, "recordings"), bronze.read(), ingested_at or run_time())
    waiting, last_part = inc.write_in_parts(rows, batch_size * PART_ROUNDS, f"{work}/waiting")
    n_round = 0
    while last_part is not None and (max_rounds is None or n_round < max_rounds):
        part = min(n_round // PART_ROUNDS, last_part)
        pending = spark.read.schema(bronze.schema).parquet(f"{waiting}/part={part}")
        appended = [f"{bronze.delta}/round={n}" for n in range(part * PART_ROUNDS + 1, n_round + 1)]
        if appended:
            done = spark.read.schema(bronze.schema).parquet(*appended).select("file_path")
            pending = pending.join(F.broadcast(done), "file_path", "left_anti")
        taken = Observation()
        (inc.first_by_name(pending, batch_size).select(*bronze.schema.fieldNames())
         .observe(taken, F.count(F.lit(1)).alias("files")).write.parquet(f"{bronze.delta}/round={n_round + 1}"))
        if not taken.get["files"]:
            break
        n_round += 1
    columns = ("file_path STRING, filename STRING, agent_id STRING, call_duration_seconds INT, "
               "file_size_bytes BIGINT, call_timestamp TIMESTAMP, round INT")
    if n_round == 0:
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(bronze.delta)


# ------------------------------------------------------------------- silver

def transcript_stats(spark: SparkSession, root: str) -> DataFrame:
    """Word count and length class of every stored transcription."""
    return inc.transcript_stats(_t(spark, root, "speech_transcripts"))


def usable_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """Which transcriptions are long enough for silver and for gold."""
    return inc.usable_transcripts(_t(spark, root, "speech_transcripts"))


def pending_transcription(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The next ``n`` ingested recordings without a transcript."""
    return inc.pending_transcription(_t(spark, root, "bronze_calls"),
                                     _t(spark, root, "speech_transcripts"), n)


def transcription_status(spark: SparkSession, root: str) -> DataFrame:
    """Files, transcribed rows and pending files; writes nothing."""
    return inc.transcription_status(_t(spark, root, "recordings"),
                                    _t(spark, root, "speech_transcripts"))


# --------------------------------------------------------------------- gold

def pending_enrichment(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The next ``n`` usable silver transcripts not yet in gold."""
    return inc.pending_enrichment(_t(spark, root, "speech_transcripts"),
                                  _t(spark, root, "enriched_calls"), n)


def enrichment_status(spark: SparkSession, root: str) -> DataFrame:
    """Silver and gold counts and the transcripts awaiting enrichment; writes nothing."""
    return inc.enrichment_status(_t(spark, root, "speech_transcripts"),
                                 _t(spark, root, "enriched_calls"))


def enrich_pending_from_replies(spark: SparkSession, root: str, evaluated_at=None,
                                target: str | None = None) -> DataFrame:
    """Append gold rows for pending transcripts from their stored model replies.

    Only files whose four enrichment replies exist are enriched; the rest stay
    pending. A rerun finds nothing pending and appends nothing.
    """
    evaluated_at = evaluated_at or run_time()
    work = new_work_dir(spark, "enrich_pending_from_replies")
    gold = layer(spark, root, "enriched_calls", work, target)
    pending = inc.pending_enrichment(_t(spark, root, "speech_transcripts"), gold.read(), None)
    keys = audio_rubric_keys(_t(spark, root, "rubric_criteria"))
    rows = inc.enrich_from_replies(pending, _t(spark, root, "bronze_calls"),
                                   _t(spark, root, "model_replies"), keys, evaluated_at)
    return gold.append(rows, f"{work}/staging")


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the bronze, silver, gold and vector-index layers."""
    index = _t(spark, root, "embedding_cache").where(F.col("source_kind") == "transcript")
    return inc.layer_counts(_t(spark, root, "bronze_calls"), _t(spark, root, "speech_transcripts"),
                            _t(spark, root, "enriched_calls"), index)


def audio_weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted audio rubric score, integer score and review flag per gold call."""
    return sc.audio_weighted_scores(_t(spark, root, "enriched_calls"),
                                    _t(spark, root, "rubric_criteria"))


def rubric_prompt_text(spark: SparkSession, root: str) -> DataFrame:
    """The prompt block of each rubric set."""
    return sc.rubric_text(_t(spark, root, "rubric_criteria"))


# ------------------------------------------------------------------- checks

def check_rubric(spark: SparkSession, root: str) -> DataFrame:
    """Size, weight and completeness checks of each rubric set."""
    return chk.check_rubric(_t(spark, root, "rubric_criteria"))


def check_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Layer order and orphan checks of bronze, silver and gold."""
    return chk.check_lineage(_t(spark, root, "bronze_calls"), _t(spark, root, "speech_transcripts"),
                             _t(spark, root, "enriched_calls"))


def check_gold(spark: SparkSession, root: str) -> DataFrame:
    """Label, score and transcript checks of the gold table."""
    return chk.check_gold(_t(spark, root, "enriched_calls"))


def profile_exports(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the two raw call exports."""
    return chk.profile_exports(
        _t(spark, root, "utterances"), _t(spark, root, "interactions"),
        stored_column_count(spark, root, "utterances"),
        stored_column_count(spark, root, "interactions"))


# Required columns of each audio layer.
LAYER_CONTRACTS = {
    "bronze_calls": SCHEMAS["bronze_calls"],
    "speech_transcripts": SCHEMAS["speech_transcripts"],
    "enriched_calls": SCHEMAS["enriched_calls"],
    "embedding_cache": "source_kind STRING, source_key STRING, text_sha STRING, "
                       "embedding ARRAY<FLOAT>",
}


def layer_schema_check(spark: SparkSession, root: str, history: str | None = None) -> DataFrame:
    """Required columns and types of each audio layer, each check's latest result,
    and the totals of pass, fail and skip with the pass rate.

    Results are appended to a check history (``history`` folder, or a fresh one);
    the report keeps the latest result per check.
    """
    history = history or f"{new_work_dir(spark, 'layer_schema_check')}/check_history"
    layers = {}
    for name in LAYER_CONTRACTS:
        path = f"{root.rstrip('/')}/{name}.parquet"
        layers[name] = spark.read.parquet(path) if table_exists(spark, path) else None
    rows = chk.schema_checks(layers, LAYER_CONTRACTS)
    checked_at = run_time()
    results = spark.createDataFrame(
        [(c, layer, status, detail, checked_at) for c, layer, status, detail in rows],
        "check STRING, layer STRING, status STRING, detail STRING, checked_at TIMESTAMP")
    results.write.mode("append").parquet(history)
    latest = (spark.read.parquet(history).groupBy("check")
              .agg(F.max(F.struct("checked_at", "layer", "status", "detail")).alias("r"))
              .select("check", "r.layer", "r.status", "r.detail", "r.checked_at"))
    # The check list is one row per required column: its totals are read on the driver.
    t = latest.agg(F.count_if(F.col("status") == "PASS").alias("passed"),
                   F.count_if(F.col("status") == "FAIL").alias("failed"),
                   F.count_if(F.col("status") == "SKIP").alias("skipped"),
                   F.count(F.lit(1)).alias("total")).first()
    rate = t["passed"] / t["total"] if t["total"] else None
    return (latest.select("*", F.lit(t["passed"]).alias("passed"), F.lit(t["failed"]).alias("failed"),
                          F.lit(t["skipped"]).alias("skipped"), F.lit(t["total"]).alias("total"),
                          F.lit(rate).cast("double").alias("pass_rate"))
            .orderBy("check"))


# ---------------------------------------------------------------- seeding

def seed_rubric_tables(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Create the bronze, silver, gold and rubric tables under ``target_root`` when
    absent, and load the rubric only when the rubric table is empty. Running it
    twice leaves the same tables as once. Returns the rubric table's content."""
    target_root = target_root or new_work_dir(spark, "seed_rubric_tables")
    for name in ("bronze_calls", "speech_transcripts", "enriched_calls"):
        path = f"{target_root}/{name}"
        if not table_exists(spark, path):
            spark.createDataFrame([], schema_of(name)).write.mode("overwrite").parquet(path)
    rubric_path = f"{target_root}/rubric_criteria"
    if not table_exists(spark, rubric_path) or spark.read.parquet(rubric_path).isEmpty():
        write_replace(_t(spark, root, "rubric_criteria"), rubric_path)
    return spark.read.schema(schema_of("rubric_criteria")).parquet(rubric_path)
