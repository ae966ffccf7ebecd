"""Stored model replies -> typed tables.

Replies are kept as raw text, one row per request attempt, so that parser fixes and
reruns cost no model calls. These operators choose the reply that counts for each
(subject, task) and turn it into typed columns without ever failing on bad input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions import replies as R

# The ten text scorecard criteria, in rubric order.
TEXT_CRITERIA = [
    "greeting", "identity_verification", "empathy", "commitment", "branding", "compliance",
    "resolution", "further_assistance", "closing", "customer_service",
]

# Label lists of the text pipeline's classifiers.
TEXT_CATEGORIES = [
    "Billing Dispute", "Appointment Scheduling", "Clinical Triage", "Complaint",
    "General Inquiry", "Insurance Question", "Prescription Refill",
]
DISPOSITIONS = ["escalate_to_supervisor", "routine", "coaching_opportunity"]
PROTOCOL_ADHERENCE = ["compliant", "partially_compliant", "non_compliant"]
TEXT_SENTIMENTS = ["positive", "negative", "neutral", "mixed"]

# Audio call categories; anything else is 'Other'.
AUDIO_CATEGORIES = [
    "Sales", "Support", "Billing", "Technical", "Complaints", "Retention", "Account Management",
]
AUDIO_SENTIMENTS = ["Positive", "Negative", "Neutral", "Mixed"]

# Tasks whose replies feed one enriched audio call.
ENRICHMENT_TASKS = ["sentiment_detail", "topics", "audio_category", "rubric_assessment"]


def latest_replies(replies: DataFrame, tasks: list[str]) -> DataFrame:
    """The reply that counts per (subject_id, task): non-NULL reply, latest
    requested_at, then largest reply_id. Columns: subject_id, task, reply_id, reply.

    An aggregate (partial max per partition, then final) rather than a window, so a
    subject with many retries never has to be sorted as one group.
    """
    r = replies.where(F.col("task").isin(*tasks) & F.col("reply").isNotNull())
    best = F.max(F.struct("requested_at", "reply_id", "reply")).alias("b")
    return (r.groupBy("subject_id", "task").agg(best)
            .select("subject_id", "task", F.col("b.reply_id").alias("reply_id"),
                    F.col("b.reply").alias("reply")))


def unanswered(replies: DataFrame, needed: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """The needed requests (tasks -> their subject_id) without a non-NULL reply: subject_id, task,
    attempts and last_error, the error of the newest attempt."""
    wanted = reduce(DataFrame.unionByName, [
        subjects.select("subject_id", F.explode(F.array(*map(F.lit, tasks))).alias("task")) for tasks, subjects in needed.items()])
    tried = replies.groupBy("subject_id", "task").agg(
        F.count("*").alias("attempts"), F.count("reply").alias("replies"),
        F.max(F.struct("requested_at", "reply_id", "error"))["error"].alias("last_error"))
    return (wanted.join(tried, ["subject_id", "task"], "left").where("coalesce(replies, 0) = 0")
            .select("subject_id", "task", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_error"))


def latest_reply_per_subject(replies: DataFrame, task: str) -> DataFrame:
    """``latest_replies`` of one task: subject_id, reply_id, reply."""
    return latest_replies(replies, [task]).drop("task")


# ----------------------------------------------------------------- scorecards

def with_parsed(df: DataFrame, reply: str, raw: bool = False) -> DataFrame:
    """``df`` with ``_v``, the reply's JSON object parsed once (and ``_raw``, the
    trimmed reply, with ``raw``). Later projections read these columns instead of
    re-parsing the reply for every field. A key that a reply repeats counts with its
    last value."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.regexp_replace(F.col(reply), r"^\s+|\s+$", "") if raw else F.col(reply)
    cols = [text.alias("_raw")] if raw else []
    return df.select("*", *cols, R.parse_object(text).alias("_v"))


def scorecard_fields(reply: Column, v: Column | None = None) -> list[Column]:
    """Typed scorecard fields of one reply: parse_ok, ten scores, overall score,
    coaching notes and review flag (all NULL when the JSON object is invalid).
    ``v`` may be the reply already parsed (see ``with_parsed``)."""
    v = R.parse_object(reply) if v is None else v
    cols = [v.isNotNull().alias("parse_ok")]
    for c in TEXT_CRITERIA:
        cols.append(R.int_value(v, f"{c}_score", digit_strings=True).alias(f"{c}_score"))
    cols += [
        R.number_value(v, "overall_score").alias("overall_score"),
        R.string_value(v, "coaching_notes").alias("coaching_notes"),
        R.bool_value(v, "requires_human_review").alias("requires_human_review"),
    ]
    return cols


def parse_text_scorecards(replies: DataFrame) -> DataFrame:
    """One typed row per non-empty scorecard reply; malformed replies stay, with
    parse_ok false and NULL fields."""
    r = replies.where((F.col("task") == "scorecard") & F.col("reply").isNotNull()
                      & (F.regexp_replace("reply", r"^\s+|\s+$", "") != ""))
    parsed = with_parsed(r.select("reply_id", "subject_id", "reply"), "reply")
    return parsed.select("reply_id", F.col("subject_id").alias("interaction_id"),
                         *scorecard_fields(F.col("reply"), F.col("_v")))


# ---------------------------------------------------------------------- judge

def judge_score(reply: Column, raw: Column | None = None, v: Column | None = None) -> Column:
    """Integer 1-5 read from a free-form judge reply, NULL when there is none.

    A JSON object: the first present key of score / Score / overall_score, and the
    first digit 1-5 of its value written as text (4.8 -> 4, '2/5' -> 2, 10 -> 1).
    Otherwise the digit after '"score":', else the first standalone digit 1-5.
    ``raw`` (the trimmed reply) and ``v`` (its parsed object) may come from
    ``with_parsed(..., raw=True)``.
    """
    raw = F.regexp_replace(reply, r"^\s+|\s+$", "") if raw is None else raw
    v = R.parse_object(raw) if v is None else v
    value = (F.when(R.is_present(v, "score"), R.text_value(v, "score"))
             .when(R.is_present(v, "Score"), R.text_value(v, "Score"))
             .when(R.is_present(v, "overall_score"), R.text_value(v, "overall_score")))
    from_json = F.regexp_extract(F.coalesce(value, F.lit("")), r"([1-5])", 1)
    keyed = F.regexp_extract(raw, r'"score"\s*:\s*([1-5])', 1)
    alone = F.regexp_extract(raw, r"\b([1-5])\b", 1)
    fallback = F.when(keyed != "", keyed).otherwise(alone)
    digit = F.when(v.isNotNull(), from_json).otherwise(fallback)
    return F.when(digit != "", digit.cast("int"))


def judge_summary(reply: Column, raw: Column | None = None, v: Column | None = None) -> Column:
    """Summary of a judge reply: key summary / Summary of a JSON object, else ''; for
    other replies the quoted text after '"summary":', else 'Score assessment'."""
    raw = F.regexp_replace(reply, r"^\s+|\s+$", "") if raw is None else raw
    v = R.parse_object(raw) if v is None else v
    from_json = F.coalesce(R.text_value(v, "summary"), R.text_value(v, "Summary"), F.lit(""))
    quoted = F.regexp_extract(raw, r'"summary":\s*"([^"]*)"', 1)
    quoted_present = raw.rlike(r'"summary":\s*"[^"]*"')
    fallback = F.when(quoted_present, quoted).otherwise(F.lit("Score assessment"))
    return F.when(v.isNotNull(), from_json).otherwise(fallback)


def parse_judge_replies(replies: DataFrame) -> DataFrame:
    """One row per judge reply: interaction_id, judge_score (1-5 or NULL), summary."""
    r = replies.where((F.col("task") == "judge") & F.col("reply").isNotNull())
    parsed = with_parsed(r.select("reply_id", "subject_id", "reply"), "reply", raw=True)
    return parsed.select("reply_id", F.col("subject_id").alias("interaction_id"),
                         *judge_fields())


def judge_fields(reply: str = "reply") -> list[Column]:
    """judge_score and summary from a frame prepared by ``with_parsed(raw=True)``."""
    raw, v = F.col("_raw"), F.col("_v")
    return [judge_score(F.col(reply), raw, v).alias("judge_score"),
            judge_summary(F.col(reply), raw, v).alias("summary")]


# ----------------------------------------------------------------- enrichment

def enrichment_values(task: str, reply: Column, v: Column | None = None) -> dict[str, Column]:
    """Typed fields of one enrichment task's reply, with the audio defaults. ``v``
    may be the reply already parsed (see ``with_parsed``)."""
    if task == "audio_category":
        return {"call_category": F.coalesce(R.label_in(reply, AUDIO_CATEGORIES), F.lit("Other"))}
    v = R.parse_object(reply) if v is None else v
    if task == "sentiment_detail":
        return {
            "sentiment": F.coalesce(R.text_value(v, "sentiment"), F.lit("Unknown")),
            "sentiment_confidence": F.coalesce(R.number_value(v, "confidence"), F.lit(0.0)),
        }
    if task == "topics":
        return {
            "topics": F.coalesce(R.array_json(v, "topics"), F.lit("[]")),
            "intent": F.coalesce(R.text_value(v, "intent"), F.lit("Unknown")),
        }
    if task == "rubric_assessment":
        return {
            "overall_qa_score": F.coalesce(R.number_value(v, "overall_score"), F.lit(0.0)),
            "compliance_flags": F.coalesce(R.array_json(v, "compliance_flags"), F.lit("[]")),
            "coaching_notes": F.coalesce(R.string_value(v, "coaching_notes"), F.lit("")),
            "requires_human_review": F.coalesce(R.bool_value(v, "requires_human_review"),
                                                F.lit(False)),
        }
    raise ValueError(f"not an enrichment task: {task}")


ENRICHMENT_FIELD_ORDER = ["sentiment", "sentiment_confidence", "topics", "intent", "call_category",
                          "overall_qa_score", "compliance_flags", "coaching_notes",
                          "requires_human_review"]


def enrichment_fields(task: Column, reply: Column, v: Column | None = None) -> list[Column]:
    """Typed enrichment fields of a reply of any enrichment task; fields of other
    tasks are NULL."""
    by_field: dict[str, Column] = {}
    for t in ENRICHMENT_TASKS:
        for name, value in enrichment_values(t, reply, v).items():
            by_field[name] = F.when(task == t, value)
    return [by_field[name].alias(name) for name in ENRICHMENT_FIELD_ORDER]


def parse_enrichment_replies(replies: DataFrame) -> DataFrame:
    """One typed row per enrichment reply (sentiment, topics, category, rubric)."""
    r = replies.where(F.col("task").isin(*ENRICHMENT_TASKS) & F.col("reply").isNotNull())
    parsed = with_parsed(r.select("reply_id", "subject_id", "task", "reply"), "reply")
    return parsed.select("reply_id", F.col("subject_id").alias("file_path"), "task",
                         *enrichment_fields(F.col("task"), F.col("reply"), F.col("_v")))


# ------------------------------------------------------------ criterion scores

AUDIO_SCORE_COLUMNS = ["greeting_score", "empathy_score", "accuracy_score", "escalation_score",
                       "compliance_score"]


def audio_rubric_keys(rubric: DataFrame) -> list[tuple[str, str] | None]:
    """(category, criterion) of audio rubric ids 1-5, None for a missing id.

    The rubric is a handful of rows (checked: at most 5 are read), collected once to
    generate the column expressions.
    """
    rows = (rubric.where((F.col("rubric_set") == "audio") & F.col("rubric_id").between(1, 5))
            .groupBy("rubric_id").agg(F.min(F.struct("category", "criterion")).alias("k"))
            .collect())
    by_id = {r["rubric_id"]: (r["k"]["category"], r["k"]["criterion"]) for r in rows}
    return [by_id.get(i) for i in range(1, 6)]


def criterion_scores(reply: Column, keys: list[tuple[str, str] | None],
                     v: Column | None = None) -> list[Column]:
    """The five audio score columns from a rubric reply's criterion_scores object:
    the value under the category key, else under the criterion sentence, when it is
    an integer; otherwise 0."""
    v = R.parse_object(reply) if v is None else v
    scores = R.field(v, "criterion_scores")
    cols = []
    for name, key in zip(AUDIO_SCORE_COLUMNS, keys):
        if key is None:
            cols.append(F.lit(0).alias(name))
            continue
        category, sentence = key
        present_cat = R.is_present(scores, category) & (R.field_type(scores, category) != "VOID")
        chosen = F.when(present_cat, R.int_value(scores, category)).otherwise(
            R.int_value(scores, sentence))
        cols.append(F.coalesce(chosen, F.lit(0)).alias(name))
    return cols


def criterion_columns(replies: DataFrame, rubric: DataFrame) -> DataFrame:
    """Per rubric assessment reply, the five audio criterion score columns."""
    keys = audio_rubric_keys(rubric)
    r = replies.where((F.col("task") == "rubric_assessment") & F.col("reply").isNotNull())
    parsed = with_parsed(r.select("reply_id", "subject_id", "reply"), "reply")
    return parsed.select("reply_id", F.col("subject_id").alias("file_path"),
                         *criterion_scores(F.col("reply"), keys, F.col("_v")))
