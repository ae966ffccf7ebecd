"""Answers about calls, from a configured model or from the offline rules.

Jobs name the tasks they need answered per call. With a ``Model`` each task becomes a
request that goes through a reply store: what is stored is not sent again. Without one the
offline rules answer in the same formats, so the same parsers read both.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.operators import judges, offline
from callqa.operators import replies as rp
from callqa.operators.inference import Client, infer, missing_requests, with_request_keys
from callqa.session import new_work_dir, run_time
from callqa.sources.sinks import table_exists, write_append
from callqa.sources.tables import schema_of

_ONLY_LABEL = ". Reply with the label only."

#: What a model is asked, by task. The call's transcript follows.
PROMPTS = {
    "sentiment": "Classify the customer's overall sentiment as positive, negative, neutral or mixed" + _ONLY_LABEL,
    "call_category": "Classify the call into exactly one of: " + ", ".join(rp.TEXT_CATEGORIES) + _ONLY_LABEL,
    "disposition": "Choose the call disposition, exactly one of: " + ", ".join(rp.DISPOSITIONS) + _ONLY_LABEL,
    "protocol_adherence": "Rate protocol adherence, exactly one of: " + ", ".join(rp.PROTOCOL_ADHERENCE) + _ONLY_LABEL,
    "sentiment_detail": 'Return JSON {"sentiment": Positive|Negative|Neutral|Mixed, "confidence": 0-1} '
                        "for the customer's overall sentiment.",
    "topics": 'Return JSON {"topics": [2-5 short topics], "intent": the customer\'s intent, '
              '"improvement_areas": [0-3 agent improvement areas]}.',
    "audio_category": "Classify the call into exactly one of: " + ", ".join(rp.AUDIO_CATEGORIES) + ", Other" + _ONLY_LABEL,
    "rubric_assessment": 'Assess the call against the rubric. Return JSON {"overall_score": 1-5, "assessment": text, '
                         '"criterion_scores": {category: 1-5}, "compliance_flags": [..], "coaching_notes": text, '
                         '"requires_human_review": bool}.',
    "summary": "Summarise the call in at most 20 words.",
    "judge": 'Score how well the agent handled the call from 1 to 5. Return JSON {"score": 1-5, "summary": one sentence}.',
} | {task: f'Judge the record by this guideline: {rule} Return JSON {{"value": "yes" or "no", "rationale": text}}.'
     for task, rule in judges.GUIDELINES.items()}

#: The offline reply of each task, from the transcript and its signals.
OFFLINE: dict[str, Callable[[Column, offline.Signals], Column]] = {
    "sentiment": offline.sentiment_reply,
    "call_category": lambda text, _: offline.text_category_reply(text),
    "disposition": offline.disposition_reply,
    "protocol_adherence": offline.protocol_reply,
    "sentiment_detail": offline.sentiment_detail_reply,
    "topics": offline.topics_reply,
    "audio_category": lambda text, _: offline.audio_category_reply(text),
    "summary": offline.summary_reply,
    "judge": offline.judge_reply,
}


@dataclass(frozen=True)
class Model:
    """A model that answers requests: ``factory`` opens its client in a task (see ``infer``),
    ``name`` tells its replies apart, and ``store`` is the folder of the reply store, for a
    lasting one. ``limits`` are the limits on parallel requests and their rate, as ``infer`` takes them."""

    factory: Callable[[], Client]
    name: str = "configured-model"
    store: str | None = None
    limits: dict = field(default_factory=dict)


def stored_answers(requests: DataFrame, model: Model) -> DataFrame:
    """Add ``reply`` to ``requests`` (task, request and any other columns), NULL where the
    model failed. Only requests without a stored reply are sent, equal ones once, and what comes back is
    stored before it is used. A failed request is sent again on the next run."""
    spark, schema = requests.sparkSession, schema_of("model_replies")
    work = new_work_dir(spark, "model-answers")
    store = model.store or f"{work}/model_replies"
    requests = with_request_keys(requests, "task", "request", model.name)
    stored = spark.read.schema(schema).parquet(store) if table_exists(spark, store) else spark.createDataFrame([], schema)
    subject = F.col("subject_id") if "subject_id" in requests.columns else F.lit("")
    new = missing_requests(requests.select(subject.alias("subject_id"), "task", "request", "request_hash"), stored)
    asked = infer(new.dropDuplicates(["request_hash"]), "task", "request", model.factory, **model.limits)
    now = run_time()
    write_append(asked.select(F.xxhash64("request_hash", F.lit(str(now))).alias("reply_id"), "subject_id", "task",
                              F.lit(model.name).alias("model"), "request_hash", "reply", "error",
                              F.lit(now).cast("timestamp").alias("requested_at")), store, f"{work}/staging")
    newest = (spark.read.schema(schema).parquet(store).where("reply is not null").groupBy("request_hash")
              .agg(F.max(F.struct("requested_at", "reply_id", "reply"))["reply"].alias("reply")))
    return requests.join(newest, "request_hash", "left").drop("request_hash")


def with_answers(calls: DataFrame, key: list[str], text: str, tasks: dict[str, str | None],
                 model: Model | None = None) -> DataFrame:
    """``calls`` with a column ``<task>_reply`` for each of ``tasks``; the reply is NULL where the
    task's SQL condition is false. ``key`` names the columns that tell calls apart."""
    asked = lambda task, reply: reply if tasks[task] is None else F.when(F.expr(tasks[task]), reply)
    if model is None:
        signals = offline.Signals.columns()
        return offline.with_signals(calls, text).select(*calls.columns, *[
            asked(task, OFFLINE[task](F.col(text), signals)).alias(f"{task}_reply") for task in tasks])
    request = lambda task: F.struct(F.lit(task).alias("task"), F.concat(
        F.lit(PROMPTS[task] + "\n\nTranscript:\n"), F.coalesce(F.col(text), F.lit(""))).alias("request"))
    wanted = F.filter(F.array(*[asked(task, request(task)) for task in tasks]), lambda r: r.isNotNull())
    requests = (calls.select(*key, F.col(key[-1]).cast("string").alias("subject_id"), F.explode(wanted).alias("r"))
                .select(*key, "subject_id", "r.*"))
    replies = stored_answers(requests, model).groupBy(*key).agg(
        *[F.max(F.when(F.col("task") == task, F.col("reply"))).alias(f"{task}_reply") for task in tasks])
    return calls.join(replies, key, "left")
