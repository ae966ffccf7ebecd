"""Utterance rows -> ordered conversations.

A call's transcript is assembled from its exported lines. Line order is taken from
``line_num`` inside each call's group (``array_sort`` of collected structs), never
from the order rows happen to reach an aggregate, so the result does not depend on
input order or partitioning. One shuffle on the call id serves both the stitch and
the join to the call metadata, which is deduplicated by the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions.numeric import mean_half_up
from callqa.functions.text import parse_utc_time, strip_ws, whole_number

SILVER_COLUMNS = [
    "interaction_id", "direction", "transcript_start_time", "transcript_end_time",
    "transcript_duration", "full_transcript", "num_utterances", "agent_name", "queue", "skills",
    "language", "wrap_up", "division", "call_duration_seconds",
]


def speaker_label(participant_type: Column) -> Column:
    """INTERNAL / EXTERNAL label as written in a transcript line."""
    return F.upper(F.trim(participant_type))


def render_line(date_time: Column, participant_type: Column, text: Column) -> Column:
    """'[time] SPEAKER: text', leaving out the bracket prefix when time is NULL."""
    body = F.concat(speaker_label(participant_type), F.lit(": "), text)
    return F.when(date_time.isNull(), body).otherwise(
        F.concat(F.lit("["), date_time, F.lit("] "), body))


def stitch_conversations(utterances: DataFrame, *more: Column) -> DataFrame:
    """One row per call: header values, the ordered transcript and the line count, and the
    named aggregates over the call's lines that ``more`` asks for.

    Header values come from the call's line with the smallest ``line_num``, of several
    the one exported last. Lines with NULL text are left out of the transcript but counted
    in ``num_utterances``; repeated rows appear (and count) twice. The text is shuffled
    once, by call.
    """
    header = F.min(F.struct(
        F.col("line_num"), (-F.unix_micros("exported_at")).alias("newest"), F.col("direction"),
        F.col("transcript_start_time"), F.col("transcript_end_time"), F.col("transcript_duration")))
    line = F.when(F.col("transcribed_text").isNotNull(), F.struct(
        F.col("line_num"), F.col("transcribed_text").alias("text"),
        render_line(F.col("date_time"), F.col("participant_type"),
                    F.col("transcribed_text")).alias("rendered")))
    grouped = utterances.groupBy("interaction_id").agg(
        header.alias("h"), F.array_sort(F.collect_list(line)).alias("lines"),
        F.count(F.lit(1)).alias("num_utterances"), *more)
    added = [c for c in grouped.columns if c not in ("interaction_id", "h", "lines", "num_utterances")]
    return grouped.select(
        "interaction_id",
        F.col("h.direction").alias("direction"),
        F.col("h.transcript_start_time").alias("transcript_start_time"),
        F.col("h.transcript_end_time").alias("transcript_end_time"),
        F.col("h.transcript_duration").alias("transcript_duration"),
        F.array_join(F.transform("lines", lambda x: x["rendered"]), "\n").alias("full_transcript"),
        F.col("num_utterances").cast("long").alias("num_utterances"), *added)


def call_metadata(interactions: DataFrame) -> DataFrame:
    """One metadata row per call id; repeated export rows collapse to one.

    When repeated rows disagree, the smallest tuple of values is kept, which makes
    the choice deterministic.
    """
    i = interactions
    pick = F.min(F.struct(
        i.Users.alias("agent_name"), i.Queue.alias("queue"), i.Skills.alias("skills"),
        i.Languages.alias("language"), i.Wrap_up.alias("wrap_up"), i.Division.alias("division"),
        i.Duration.alias("call_duration_seconds")))
    return (i.where(i.Conversation_ID.isNotNull())
            .groupBy(i.Conversation_ID.alias("interaction_id")).agg(pick.alias("m"))
            .select("interaction_id", "m.*"))


def attach_metadata(stitched: DataFrame, interactions: DataFrame) -> DataFrame:
    """Inner join of stitched calls with their metadata; calls without metadata drop out."""
    return stitched.join(call_metadata(interactions), "interaction_id", "inner").select(
        *SILVER_COLUMNS)


def silver_conversations(utterances: DataFrame, interactions: DataFrame) -> DataFrame:
    """Stitch and attach metadata: the silver conversations table."""
    return attach_metadata(stitch_conversations(utterances), interactions)


def typed_utterances(utterances: DataFrame) -> DataFrame:
    """Typed view of the utterance export for downstream jobs.

    Times are read as UTC 'yyyy-MM-dd HH:mm:ss' (other forms give NULL); the speaker
    is 'internal' or 'external' (else NULL); the duration is a whole number of seconds.
    """
    u = utterances
    speaker = F.lower(strip_ws(u.participant_type))
    return u.select(
        "interaction_id", "line_num",
        parse_utc_time(u.date_time).alias("utterance_time"),
        F.when(speaker.isin("internal", "external"), speaker).alias("speaker"),
        "transcribed_text",
        parse_utc_time(u.transcript_start_time).alias("call_start"),
        parse_utc_time(u.transcript_end_time).alias("call_end"),
        whole_number(u.transcript_duration).alias("duration_seconds"),
        "direction", "exported_at")


def script_lines(utterances: DataFrame) -> DataFrame:
    """The agent's first (greeting) and last (closing) utterance per call.

    One aggregate with partial (map-side) combining: the min and max of
    (line_num, text) over agent lines. NULL when a call has no agent line.
    """
    u = utterances
    agent = (F.lower(F.trim(u.participant_type)) == "internal") & u.transcribed_text.isNotNull()
    key = F.when(agent, F.struct(u.line_num.alias("n"), u.transcribed_text.alias("t")))
    return u.groupBy("interaction_id").agg(
        F.min(key)["t"].alias("greeting"), F.max(key)["t"].alias("closing"))


def call_transcript_lines(utterances: DataFrame, interaction_id: str) -> DataFrame:
    """All lines of one call in line order (the filter reaches the Parquet scan)."""
    u = utterances
    return (u.where(u.interaction_id == F.lit(interaction_id))
            .select("line_num", "date_time", "participant", "participant_type", "transcribed_text")
            .orderBy(F.col("line_num").asc(), F.col("transcribed_text").asc_nulls_last()))


def conversation_stats(silver: DataFrame) -> DataFrame:
    """Size and length profile of the stitched conversations (one row)."""
    n = F.col("num_utterances")
    return silver.agg(
        F.count(F.lit(1)).alias("total_conversations"),
        F.sum(n).alias("total_utterances"),
        F.min(n).alias("shortest_call_lines"),
        F.max(n).alias("longest_call_lines"),
        mean_half_up("num_utterances", 1).alias("avg_lines_per_call"),
        mean_half_up("call_duration_seconds", 0).alias("avg_duration_sec"),
        F.count_if(n <= 5).alias("short_calls"),
        F.count_if(n >= 12).alias("extended_calls"))


def longest_conversations(utterances: DataFrame, interactions: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` calls with the most lines, with a 300-character preview. Calls are ranked by a
    count of their lines, so only the transcripts of ``k`` calls are put together."""
    known = interactions.select(F.col("Conversation_ID").alias("interaction_id"))
    longest = (utterances.groupBy("interaction_id").count().join(known, "interaction_id", "left_semi")
               .orderBy(F.desc("count"), "interaction_id").limit(k).select("interaction_id"))
    calls = silver_conversations(utterances.join(longest, "interaction_id", "left_semi"), interactions)
    return (calls.orderBy(F.desc("num_utterances"), "interaction_id")
            .select("interaction_id", "agent_name", "queue", "transcript_start_time",
                    "transcript_end_time", "transcript_duration", "num_utterances",
                    F.substring("full_transcript", 1, 300).alias("transcript_preview")))
