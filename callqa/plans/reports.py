"""Report jobs: each reads a folder of tables and returns one report DataFrame.

Every job has the signature ``job(spark, root)`` where ``root`` is the folder that
holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.operators import conversations as conv
from callqa.operators import reports as rep
from callqa.sources.tables import read_table


def _scorecards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "scorecards")


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "enriched_calls")


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return conv.silver_conversations(read_table(spark, root, "utterances"),
                                     read_table(spark, root, "interactions"))


def agent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per-agent quality leaderboard of the text scorecards, best first."""
    return rep.agent_leaderboard(_scorecards(spark, root))


def queue_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-queue quality of the text scorecards."""
    return rep.queue_performance(_scorecards(spark, root))


def coaching_effect(spark: SparkSession, root: str) -> DataFrame:
    """Whether agents' scores moved after they were first flagged for coaching."""
    return rep.coaching_effect(_scorecards(spark, root))


def coaching_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Agent and criterion pairs that need coaching, worst first."""
    return rep.coaching_opportunities(_scorecards(spark, root))


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs of the text scorecards."""
    return rep.kpi_summary(_scorecards(spark, root))


def text_scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Health summary of the text scorecard table."""
    return rep.text_scoring_summary(_scorecards(spark, root))


def flagged_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls flagged for human review, lowest score first."""
    return rep.flagged_calls(_scorecards(spark, root))


def worst_scored_calls(spark: SparkSession, root: str) -> DataFrame:
    """The 20 lowest-scored text calls."""
    return rep.worst_scored_calls(_scorecards(spark, root), 20)


def score_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Sample analyst question: the 10 agent/queue pairs with the lowest inbound
    empathy mean among pairs with at least 5 calls."""
    return rep.score_breakdown(_scorecards(spark, root), ["agent_name", "queue"],
                               "empathy_score", F.col("direction") == "inbound",
                               min_calls=5, top_n=10, lowest=True)


def audio_coaching_opportunities(spark: SparkSession, root: str) -> DataFrame:
    """Agent and criterion pairs of audio calls that need coaching."""
    return rep.audio_coaching_opportunities(_enriched(spark, root))


def audio_scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the enriched audio calls."""
    return rep.audio_scoring_summary(_enriched(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume and quality of audio evaluations, newest first."""
    return rep.daily_trend(_enriched(spark, root))


def sentiment_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Call count and mean score per category and sentiment."""
    return rep.sentiment_by_category(_enriched(spark, root))


def value_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts of audio calls per queue, sentiment and category value."""
    return rep.value_distribution(_enriched(spark, root),
                                  ["queue_type", "sentiment", "call_category"])


def longest_recordings(spark: SparkSession, root: str) -> DataFrame:
    """The 15 longest ingested recordings."""
    return rep.longest_recordings(read_table(spark, root, "bronze_calls"), 15)


def latest_transcripts(spark: SparkSession, root: str) -> DataFrame:
    """The ten most recent transcriptions with previews."""
    return rep.latest_transcripts(read_table(spark, root, "speech_transcripts"), 10)


def conversation_stats(spark: SparkSession, root: str) -> DataFrame:
    """Size profile of the stitched conversations."""
    return conv.conversation_stats(_silver(spark, root))


def longest_conversations(spark: SparkSession, root: str) -> DataFrame:
    """The five longest stitched conversations with previews."""
    return conv.longest_conversations(read_table(spark, root, "utterances"), read_table(spark, root, "interactions"), 5)


def agent_weekly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly calls and mean score per agent, with the week-over-week change."""
    return rep.agent_weekly_trend(_scorecards(spark, root))


def audio_kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Headline KPIs of the enriched audio calls."""
    return rep.audio_kpi_summary(_enriched(spark, root))


def audio_agent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per-agent leaderboard of the audio calls, best first."""
    return rep.audio_agent_leaderboard(_enriched(spark, root))


def audio_flagged_calls(spark: SparkSession, root: str) -> DataFrame:
    """Audio calls flagged for review, lowest score first."""
    return rep.audio_flagged_calls(_enriched(spark, root))


def audio_queue_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per-queue quality of the audio calls."""
    return rep.audio_queue_performance(_enriched(spark, root))


def queue_handle_time_quality(spark: SparkSession, root: str) -> DataFrame:
    """Mean handle time beside mean score per queue of the scored calls."""
    return rep.queue_handle_time_quality(_scorecards(spark, root),
                                         read_table(spark, root, "interactions"))


def repeat_caller_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per queue, the share of calls followed by another call from the same number
    within seven days."""
    return rep.repeat_caller_rate(read_table(spark, root, "interactions"), 7)
