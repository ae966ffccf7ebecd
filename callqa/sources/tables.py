"""Declared schemas and readers for the call-quality tables.

Every table is read with a declared schema, never inferred, so that a changed
export fails loudly instead of silently changing types downstream. Readers only
declare the columns; Catalyst prunes the ones a job does not use and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    # One exported transcript line.
    "utterances": (
        "interaction_id STRING, conversation_id STRING, line_num BIGINT, date_time STRING, "
        "participant STRING, participant_type STRING, transcribed_text STRING, direction STRING, "
        "interaction_type STRING, internal_participants STRING, external_participants STRING, "
        "transcript_duration STRING, transcript_start_time STRING, transcript_end_time STRING, "
        "exported_at TIMESTAMP"),
    # Call metadata export.
    "interactions": (
        "Conversation_ID STRING, Users STRING, Queue STRING, Skills STRING, Languages STRING, "
        "Wrap_up STRING, Division STRING, Duration BIGINT, Date STRING, End_Date STRING, "
        "Direction STRING, Remote STRING, ANI STRING, DNIS STRING, Abandoned STRING, "
        "Transferred STRING, Voicemail STRING, Consulted STRING, Flagged STRING, "
        "Authenticated STRING, Survey_Score BIGINT, Promoter_Score BIGINT, MOS DOUBLE, "
        "Total_Queue BIGINT, Total_Talk BIGINT, Total_Hold BIGINT, Total_ACW BIGINT, "
        "Total_Handle BIGINT, Disconnect_Type STRING, Wrap_up_Notes STRING, Session_ID STRING, "
        "SIP_Call_ID STRING, Provider STRING"),
    "rubric_criteria": (
        "rubric_set STRING, rubric_id INT, category STRING, criterion STRING, "
        "score_1_desc STRING, score_3_desc STRING, score_5_desc STRING, weight DOUBLE"),
    # Listing of the recording folder (binaryFile shape, with the first bytes only).
    "recordings": "path STRING, modificationTime TIMESTAMP, length BIGINT, head BINARY",
    "bronze_calls": (
        "call_id STRING, filename STRING, file_path STRING, agent_id STRING, queue_type STRING, "
        "call_duration_seconds INT, file_size_bytes BIGINT, call_timestamp TIMESTAMP, "
        "ingested_at TIMESTAMP"),
    "speech_transcripts": (
        "call_id STRING, filename STRING, file_path STRING, agent_id STRING, transcription STRING, "
        "call_duration_seconds INT, transcribed_at TIMESTAMP"),
    # Raw speech-to-text replies, one per request.
    "speech_replies": (
        "reply_id BIGINT, file_path STRING, model STRING, reply STRING, error STRING, "
        "requested_at TIMESTAMP"),
    "enriched_calls": (
        "filename STRING, file_path STRING, call_id STRING, agent_id STRING, queue_type STRING, "
        "transcription STRING, sentiment STRING, topics STRING, call_category STRING, "
        "compliance_flags STRING, coaching_notes STRING, overall_qa_score DOUBLE, "
        "sentiment_confidence DOUBLE, greeting_score INT, empathy_score INT, accuracy_score INT, "
        "escalation_score INT, compliance_score INT, requires_human_review BOOLEAN, "
        "evaluated_at TIMESTAMP"),
    "scorecards": (
        "interaction_id STRING, agent_name STRING, queue STRING, direction STRING, division STRING, "
        "num_utterances BIGINT, call_duration_seconds INT, full_transcript STRING, sentiment STRING, "
        "call_category STRING, disposition STRING, protocol_adherence STRING, greeting_score INT, "
        "identity_verification_score INT, empathy_score INT, commitment_score INT, "
        "branding_score INT, compliance_score INT, resolution_score INT, "
        "further_assistance_score INT, closing_score INT, customer_service_score INT, "
        "overall_qa_score DOUBLE, coaching_notes STRING, requires_human_review BOOLEAN, "
        "greeting_adherence DOUBLE, closing_adherence DOUBLE, call_summary STRING, "
        "redacted_transcript STRING, evaluated_at TIMESTAMP"),
    "model_replies": (
        "reply_id BIGINT, subject_id STRING, task STRING, model STRING, request_hash STRING, "
        "reply STRING, error STRING, requested_at TIMESTAMP"),
    "reviewer_scores": (
        "review_id BIGINT, interaction_id STRING, reviewer STRING, criterion STRING, score STRING, "
        "status STRING, comment STRING, reviewed_at TIMESTAMP"),
    "gate_runs": (
        "run_id BIGINT, evaluated_at TIMESTAMP, total_evaluated BIGINT, mean_absolute_error DOUBLE, "
        "pct_within_1_point DOUBLE, pct_exact_match DOUBLE, avg_pipeline_score DOUBLE, "
        "avg_judge_score DOUBLE, quality_gate STRING, safety_mean DOUBLE, "
        "empathy_check_mean DOUBLE, frustration_handling_mean DOUBLE, score_accuracy_mean DOUBLE, "
        "score_inflation_check_mean DOUBLE, rubric_completeness_mean DOUBLE, "
        "summary_quality_mean DOUBLE"),
    "embedding_cache": (
        "embedding_id BIGINT, source_kind STRING, source_key STRING, text_sha STRING, model STRING, "
        "embedding ARRAY<FLOAT>, question_text STRING, embedded_at TIMESTAMP"),
}

# The scorer mean columns of the gate history, in table order.
SCORER_MEAN_COLUMNS = [
    "safety_mean", "empathy_check_mean", "frustration_handling_mean", "score_accuracy_mean",
    "score_inflation_check_mean", "rubric_completeness_mean", "summary_quality_mean",
]


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema.

    With ``strict`` the stored schema is compared first (a footer read, no data) and
    a missing or retyped declared column raises instead of reading as NULL.
    """
    path = table_path(root, name)
    declared = schema_of(name)
    if strict:
        require_columns(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def require_columns(stored: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise when a declared column is missing from, or typed differently in, ``stored``."""
    have = {f.name: f.dataType for f in stored.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{name}: required columns missing: {missing}")
    retyped = [f.name for f in declared.fields
               if have[f.name].simpleString() != f.dataType.simpleString()
               and not (isinstance(f.dataType, T.TimestampType)
                        and isinstance(have[f.name], (T.TimestampType, T.TimestampNTZType)))]
    if retyped:
        raise ValueError(f"{name}: columns with unexpected types: {retyped}")


def stored_column_count(spark: SparkSession, root: str, name: str) -> int:
    """Number of columns the stored export actually has (footer read only)."""
    return len(spark.read.parquet(table_path(root, name)).schema.fields)


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read an export of table ``name`` from ``path`` with the declared schema: a
    Parquet folder or file, or a CSV file with a header row (for example reviewer
    scores typed into a form and exported)."""
    reader = spark.read.schema(schema_of(name))
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)
