"""Text pipeline jobs: exported utterances -> silver conversations -> scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.operators import conversations as conv
from callqa.operators import scorecards as sc
from callqa.operators import scoring
from callqa.session import new_work_dir, run_time
from callqa.sources.sinks import write_replace
from callqa.sources.tables import read_table


def load_call_exports(spark: SparkSession, root: str) -> DataFrame:
    """Typed utterance export; fails when a declared column is missing."""
    return conv.typed_utterances(read_table(spark, root, "utterances", strict=True))


def silver_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Stitched conversations with call metadata (not written)."""
    return conv.silver_conversations(read_table(spark, root, "utterances", strict=True),
                                     read_table(spark, root, "interactions", strict=True))


def build_silver_conversations(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stitch the exports and replace the silver conversations table at ``target``
    (a fresh folder under the shared checkpoint folder by default)."""
    target = target or f"{new_work_dir(spark, 'silver_conversations')}/silver_conversations"
    return write_replace(silver_conversations(spark, root), target)


def script_lines(spark: SparkSession, root: str) -> DataFrame:
    """Agent greeting and closing line of every exported call."""
    return conv.script_lines(read_table(spark, root, "utterances"))


def call_transcript_lines(spark: SparkSession, root: str, interaction_id: str | None = None) -> DataFrame:
    """Lines of one call in order; by default the call with the smallest id."""
    utterances = read_table(spark, root, "utterances")
    if interaction_id is None:
        interaction_id = utterances.agg(F.min("interaction_id")).first()[0]
    return conv.call_transcript_lines(utterances, interaction_id)


def assemble_text_scorecards(spark: SparkSession, root: str, evaluated_at=None,
                             target: str | None = None) -> DataFrame:
    """Gold scorecards of stitched calls from their stored replies, replacing the
    gold scorecard table at ``target``; no model request is made."""
    evaluated_at = evaluated_at or run_time()
    target = target or f"{new_work_dir(spark, 'assemble_text_scorecards')}/scorecards"
    cards = sc.assemble_scorecards(silver_conversations(spark, root),
                                   read_table(spark, root, "model_replies"), evaluated_at)
    return write_replace(cards.select(*sc.SCORECARD_COLUMNS), target)


def agent_scores_from_replies(spark: SparkSession, root: str) -> DataFrame:
    """Per-agent score summary from the newest scorecard replies."""
    return sc.agent_scores_from_replies(read_table(spark, root, "model_replies"),
                                        read_table(spark, root, "interactions"))


def text_weighted_scores(spark: SparkSession, root: str) -> DataFrame:
    """Weighted text rubric score and review flag of every scorecard."""
    return scoring.text_weighted_scores(read_table(spark, root, "scorecards"),
                                        read_table(spark, root, "rubric_criteria"))
