"""Gold text scorecards assembled from stored model replies.

Scoring a call takes five model requests (sentiment, category, disposition,
protocol adherence and the rubric scorecard). Their replies are stored first; this
module turns the latest stored reply of each task into the typed scorecard row, so
rebuilding the gold table after a parser fix costs no model calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.functions import replies as R
from callqa.functions.numeric import DOUBLE_SCALE, mean_half_up
from callqa.functions.text import strip_ws
from callqa.operators import replies as rp
from callqa.operators.conversations import call_metadata

LABEL_TASKS = ["sentiment", "call_category", "disposition", "protocol_adherence", "scorecard"]

SCORECARD_COLUMNS = [
    "interaction_id", "agent_name", "queue", "direction", "division", "call_duration_seconds",
    "num_utterances", "sentiment", "call_category", "disposition", "protocol_adherence",
    *[f"{c}_score" for c in rp.TEXT_CRITERIA],
    "overall_qa_score", "coaching_notes", "requires_human_review", "full_transcript", "evaluated_at",
]


def text_sentiment(reply) -> F.Column:
    """Lower-cased trimmed label when it is one of the four sentiments, else 'unknown'."""
    t = F.lower(strip_ws(reply))
    return F.when(t.isin(*rp.TEXT_SENTIMENTS), t).otherwise("unknown")


def latest_task_replies(replies: DataFrame, tasks: list[str]) -> DataFrame:
    """Per subject, the latest non-NULL reply of each task as one column per task
    (one aggregate: no pivot and no self-join)."""
    r = replies.where(F.col("task").isin(*tasks) & F.col("reply").isNotNull())
    picks = [F.max(F.when(F.col("task") == t, F.struct("requested_at", "reply_id", "reply")))
             ["reply"].alias(t) for t in tasks]
    return r.groupBy("subject_id").agg(*picks)


def assemble_scorecards(silver: DataFrame, replies: DataFrame, evaluated_at) -> DataFrame:
    """One gold scorecard per stitched call holding all five stored replies."""
    per_call = latest_task_replies(replies, LABEL_TASKS)
    complete = per_call
    for t in LABEL_TASKS:
        complete = complete.where(F.col(t).isNotNull())
    complete = rp.with_parsed(complete, "scorecard")
    card = rp.scorecard_fields(F.col("scorecard"), F.col("_v"))
    joined = silver.join(complete.withColumnRenamed("subject_id", "interaction_id"),
                         "interaction_id", "inner")
    return joined.select(
        "interaction_id", "agent_name", "queue", "direction", "division",
        F.col("call_duration_seconds").cast("int").alias("call_duration_seconds"),
        "num_utterances",
        text_sentiment(F.col("sentiment")).alias("sentiment"),
        R.label_in(F.col("call_category"), rp.TEXT_CATEGORIES).alias("call_category"),
        R.label_in(F.col("disposition"), rp.DISPOSITIONS).alias("disposition"),
        R.label_in(F.col("protocol_adherence"), rp.PROTOCOL_ADHERENCE).alias("protocol_adherence"),
        *card[1:11],
        card[11].alias("overall_qa_score"),
        card[12], card[13],
        "full_transcript",
        F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"))


def agent_scores_from_replies(replies: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per agent: calls, mean (2 dp), min and max of the overall score of each call's
    latest scorecard reply, for calls present in the call metadata."""
    latest = rp.with_parsed(rp.latest_reply_per_subject(replies, "scorecard"), "reply")
    scored = latest.select(F.col("subject_id").alias("interaction_id"),
                           R.number_value(F.col("_v"), "overall_score").alias("overall_score"))
    meta = call_metadata(interactions).select("interaction_id", "agent_name")
    joined = scored.where(F.col("overall_score").isNotNull()).join(meta, "interaction_id", "inner")
    s = F.col("overall_score")
    return (joined.groupBy("agent_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 mean_half_up("overall_score", 2, DOUBLE_SCALE).alias("avg_score"),
                 F.min(s).alias("min_score"), F.max(s).alias("max_score"))
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("agent_name").asc_nulls_last()))
