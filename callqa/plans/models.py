"""Model-backed jobs: labelling, scoring, summarising, masking and judging calls.

Every job runs over whole tables. Without a configured model the offline rule
backend (``callqa.operators.offline``) writes the replies, in the same formats a
model is asked for, and the real reply parsers turn them into typed columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.functions import replies as R
from callqa.functions.text import file_name, normal_path, trimmed_length
from callqa.operators import conversations as conv
from callqa.operators import evaluation as ev
from callqa.operators import incremental as inc
from callqa.operators import judges as jd
from callqa.operators import offline as off
from callqa.operators import replies as rp
from callqa.operators.answers import OFFLINE, PROMPTS, Model, stored_answers, with_answers
from callqa.operators.inference import infer
from callqa.operators.redaction import introduced_names
from callqa.operators.redaction import mask_pii as mask_text
from callqa.operators.redaction import script_similarity
from callqa.operators import scorecards as sc
from callqa.operators import scoring
from callqa.operators.replies import audio_rubric_keys
from callqa.operators.scorecards import text_sentiment
from callqa.plans.audio import layer
from callqa.session import new_work_dir, run_time
from callqa.sources.sinks import write_replace
from callqa.sources.tables import read_table, schema_of

# Scripted agent lines that greetings and closings are compared with, unless others are given.
GREETING_SCRIPT = "Hello and thanks for calling customer care. Who am I speaking with, and how can I help?"
CLOSING_SCRIPT = "Before we finish, is there something more I can do for you? Thanks for your call, and take care."

JUDGE_INPUT_CHARS = 20_000


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def call_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every call transcript of both pipelines: source ('text' or 'audio'), call_key
    (interaction id or recording path) and transcript."""
    silver = conv.silver_conversations(_t(spark, root, "utterances"), _t(spark, root, "interactions"))
    text = silver.select(F.lit("text").alias("source"), F.col("interaction_id").alias("call_key"),
                         F.col("full_transcript").alias("transcript"))
    audio = (inc.latest_silver(_t(spark, root, "speech_transcripts"))
             .where(trimmed_length(F.col("transcription")) > inc.SILVER_MIN_CHARS)
             .select(F.lit("audio").alias("source"), F.col("file_path").alias("call_key"),
                     F.col("transcription").alias("transcript")))
    return text.unionByName(audio)


_CALL = ["source", "call_key"]
_TEXT, _AUDIO = "source = 'text'", "source = 'audio'"


def label_sentiment(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Overall sentiment of every call; audio calls also get a confidence. Like the other jobs
    that take a ``model``, it falls back on the offline rules."""
    calls = with_answers(call_texts(spark, root), _CALL, "transcript",
                         {"sentiment": _TEXT, "sentiment_detail": _AUDIO}, model)
    calls = rp.with_parsed(calls, "sentiment_detail_reply")
    audio = rp.enrichment_values("sentiment_detail", F.col("sentiment_detail_reply"), F.col("_v"))
    return calls.select(
        *_CALL, F.when(F.expr(_TEXT), text_sentiment(F.col("sentiment_reply"))).otherwise(audio["sentiment"]).alias("sentiment"),
        F.when(F.expr(_AUDIO), audio["sentiment_confidence"]).alias("confidence"))


def explain_sentiment(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """The mood of every call's customer: sentiment, confidence, the phrases of the call that show
    it, and a sentence about it. A ``model`` gives sentiment, confidence and sentence; the phrases
    are always the customer's own."""
    calls = call_texts(spark, root).withColumn("said", off.customer_words(F.col("transcript")))
    label, confidence, phrases = off.explained_sentiment(F.col("said"))
    calls = calls.select("*", label.alias("sentiment"), confidence.alias("confidence"), phrases.alias("phrases"))
    topics = F.array_join(F.slice(off.customer_topics(F.col("transcript")), 1, 3), ", ")
    sentence = F.concat(F.lit("The customer's mood is "), F.col("sentiment"), F.when(topics != "", F.concat(F.lit(" about "), topics))
                        .otherwise(""), F.lit("."))
    if model is not None:
        calls = with_answers(calls.drop("sentiment", "confidence"), _CALL, "transcript", {"sentiment_detail": None, "summary": None}, model)
        said = rp.enrichment_values("sentiment_detail", F.col("sentiment_detail_reply"), F.col("_v"))
        calls = rp.with_parsed(calls, "sentiment_detail_reply").select(
            *_CALL, F.lower(said["sentiment"]).alias("sentiment"), said["sentiment_confidence"].alias("confidence"), "phrases",
            "summary_reply")
        sentence = F.col("summary_reply")
    return calls.select(*_CALL, "sentiment", "confidence", "phrases", sentence.alias("summary"))


def classify_calls(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """One category per call from its pipeline's list; text calls also get a
    disposition and a protocol-adherence label."""
    calls = with_answers(call_texts(spark, root), _CALL, "transcript", {
        "call_category": _TEXT, "disposition": _TEXT, "protocol_adherence": _TEXT, "audio_category": _AUDIO}, model)
    audio = rp.enrichment_values("audio_category", F.col("audio_category_reply"))
    return calls.select(
        *_CALL, F.when(F.expr(_TEXT), R.label_in(F.col("call_category_reply"), rp.TEXT_CATEGORIES))
        .otherwise(audio["call_category"]).alias("call_category"),
        R.label_in(F.col("disposition_reply"), rp.DISPOSITIONS).alias("disposition"),
        R.label_in(F.col("protocol_adherence_reply"), rp.PROTOCOL_ADHERENCE).alias("protocol_adherence"))


def extract_topics_intent(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Topics (2-5), customer intent and agent improvement areas (0-3) per call."""
    calls = with_answers(call_texts(spark, root), _CALL, "transcript", {"topics": None}, model)
    calls = rp.with_parsed(calls, "topics_reply")
    fields = rp.enrichment_values("topics", F.col("topics_reply"), F.col("_v"))
    return calls.select(*_CALL, fields["topics"].alias("topics"), fields["intent"].alias("intent"),
                        F.coalesce(R.array_json(F.col("_v"), "improvement_areas"), F.lit("[]"))
                        .alias("improvement_areas"))


def summarize_calls(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """A summary of at most 20 words per call."""
    calls = with_answers(call_texts(spark, root), _CALL, "transcript", {"summary": None}, model)
    words = F.slice(F.filter(F.split("summary_reply", r"\s+"), lambda w: w != ""), 1, 20)
    return calls.select(*_CALL, F.array_join(words, " ").alias("summary"), F.size(words).alias("n_words"))


def _agent_names(utterances: DataFrame) -> DataFrame:
    """Per call, the distinct agent names of its lines."""
    agent = F.lower(F.trim(F.col("participant_type"))) == "internal"
    return (utterances.where(agent & F.col("participant").isNotNull())
            .groupBy("interaction_id").agg(F.collect_set("participant").alias("names")))


def _redacted() -> Column:
    """The transcript without personal data, given the agents' ``names``."""
    t = F.col("full_transcript")
    names = F.coalesce("names", F.array().cast("array<string>"))
    return mask_text(t, F.array_union(names, introduced_names(t))).alias("redacted_transcript")


def mask_pii(spark: SparkSession, root: str) -> DataFrame:
    """A redacted copy of every stitched call transcript."""
    utterances = _t(spark, root, "utterances")
    silver = conv.silver_conversations(utterances, _t(spark, root, "interactions"))
    names = _agent_names(utterances)
    masked = silver.join(names, "interaction_id", "left").select(
        "interaction_id", _redacted())
    return masked.select("interaction_id", "redacted_transcript",
                         F.regexp_count(F.col("redacted_transcript"),
                                        F.lit(r"\[(SSN|PHONE|DOB|ACCOUNT|ADDRESS|PERSON)\]"))
                         .alias("n_masked"))


def _adherence(greeting_script: str, closing_script: str) -> list[Column]:
    return [script_similarity(F.col("greeting"), greeting_script).cast("double").alias("greeting_adherence"),
            script_similarity(F.col("closing"), closing_script).cast("double").alias("closing_adherence")]


def script_adherence(spark: SparkSession, root: str, greeting_script: str = GREETING_SCRIPT,
                     closing_script: str = CLOSING_SCRIPT) -> DataFrame:
    """Similarity (0-1) of each call's agent greeting and closing to the scripts."""
    lines = conv.script_lines(_t(spark, root, "utterances"))
    return lines.select("interaction_id", "greeting", "closing", *_adherence(greeting_script, closing_script))


def judge_calls(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """An independent 1-5 score and summary for every scored call, judged from its
    transcript cut at 20,000 characters, beside the pipeline's rounded score."""
    cut = _t(spark, root, "scorecards").select(
        "interaction_id", "overall_qa_score",
        F.substring(F.col("full_transcript"), 1, JUDGE_INPUT_CHARS).alias("judge_input"))
    judged = with_answers(cut, ["interaction_id"], "judge_input", {"judge": None}, model).withColumnRenamed("judge_reply", "reply")
    return rp.with_parsed(judged, "reply", raw=True).select(
        "interaction_id", F.round(F.col("overall_qa_score"), 0).alias("pipeline_score"), *rp.judge_fields(), "reply")


def _model_verdicts(records: DataFrame, summary: str, judges: list[str], model: Model) -> DataFrame:
    """interaction_id, judge, value and rationale as a model judges them by the written
    guidelines; value is NULL for a failed or unclear reply."""
    text = F.concat_ws("\n\nSummary:\n", F.coalesce("transcript", F.lit("")), F.coalesce(summary, F.lit("")))
    answered = with_answers(records.select("interaction_id", text.alias("record")), ["interaction_id"], "record",
                            dict.fromkeys(judges), model)
    pairs = F.array(*[F.struct(F.lit(j).alias("judge"), F.col(f"{j}_reply").alias("reply")) for j in judges])
    rows = rp.with_parsed(answered.select("interaction_id", F.explode(pairs).alias("p"))
                          .select("interaction_id", "p.*"), "reply")
    said = F.coalesce(R.string_value(F.col("_v"), "value"), F.col("reply"))
    value = F.nullif(F.lower(F.regexp_extract(said, r"(?i)\b(yes|no)\b", 1)), F.lit(""))
    return rows.select("interaction_id", "judge", value.alias("value"),
                       F.coalesce(R.string_value(F.col("_v"), "rationale"), F.col("reply")).alias("rationale"))


def guideline_and_safety_judges(spark: SparkSession, root: str, model: Model | None = None) -> DataFrame:
    """Pass/fail verdicts of the empathy, frustration-handling, format,
    faithfulness and safety judges for every evaluation record."""
    records = ev.build_eval_set(_t(spark, root, "scorecards"))
    if model is not None:
        return _model_verdicts(records, "expected_summary", list(jd.GUIDELINES), model)
    return jd.judge_records(records, "transcript", "expected_summary")


def evaluate_scorers_run(spark: SparkSession, root: str, work: str | None = None,
                         model: Model | None = None) -> DataFrame:
    """All seven scorers over the whole evaluation set: per-record verdicts with a
    rationale, and each scorer's pass rate on every row of that scorer.

    The seven verdicts come from one projection over the records; the per-record
    results are written once (so the pass rates and the returned rows read the same
    values) and the seven pass rates are joined back as a broadcast of seven rows.
    """
    work = work or new_work_dir(spark, "evaluate_scorers_run")
    records = jd.with_judge_signals(
        ev.evaluation_records(_t(spark, root, "scorecards"), _t(spark, root, "model_replies")))
    code = ev.code_scorer_columns(F.col("score"), F.col("summary"))
    judges = ["safety", "empathy_check", "frustration_handling"]
    judged = jd.judge_verdicts() if model is None else {}
    verdicts = {name: judged[name] for name in judges if name in judged}
    pairs = [F.struct(F.lit(name).alias("scorer"), (v["value"] == "yes").alias("value"),
                      v["rationale"].alias("rationale")) for name, v in verdicts.items()]
    pairs += [F.struct(F.lit(name).alias("scorer"), code[name].alias("value"),
                       F.lit("code check").alias("rationale"))
              for name in ["score_accuracy", "score_inflation_check", "rubric_completeness",
                           "summary_quality"]]
    results = (records.select("interaction_id", F.explode(F.array(*pairs)).alias("p"))
               .select("interaction_id", "p.scorer", "p.value", "p.rationale"))
    if model is not None:
        results = results.unionByName(_model_verdicts(records, "summary", judges, model).select(
            "interaction_id", F.col("judge").alias("scorer"), (F.col("value") == "yes").alias("value"), "rationale"))
    results = write_replace(results, f"{work}/results")
    rates = ev.pass_rates(results).select("scorer", "pass_rate")
    # At most seven rows: one per scorer.
    return results.join(F.broadcast(rates), "scorer", "left").select(
        "interaction_id", "scorer", "value", "rationale", "pass_rate")


TEXT_LABELS = ["sentiment", "call_category", "disposition", "protocol_adherence"]


def text_requests(silver: DataFrame, rubric: DataFrame) -> DataFrame:
    """The five model requests of each stitched call: four labels and the rubric
    scorecard (subject_id, task, request)."""
    labels = silver.select(
        F.col("interaction_id").alias("subject_id"),
        F.explode(F.array(*[F.struct(F.lit(task).alias("task"), F.concat(
            F.lit(PROMPTS[task] + "\n\nTranscript:\n"), F.coalesce(F.col("full_transcript"), F.lit("")))
            .alias("request")) for task in TEXT_LABELS])).alias("r")
    ).select("subject_id", "r.task", "r.request")
    return labels.unionByName(scoring.scoring_requests(silver, rubric, "text"))


def store_replies(answered: DataFrame, model: str, requested_at, target: str) -> DataFrame:
    """Write answered requests to a reply store in the ``model_replies`` layout."""
    rows = answered.select(
        F.xxhash64("subject_id", "task", F.lit(model)).alias("reply_id"), "subject_id", "task",
        F.lit(model).alias("model"),
        F.sha2(F.concat_ws("\x1f", F.lit(model), F.col("task"), F.col("request")), 256)
        .alias("request_hash"),
        "reply", "error", F.lit(requested_at).cast("timestamp").alias("requested_at"))
    return write_replace(rows, target)


def score_conversations(spark: SparkSession, root: str, evaluated_at=None, target: str | None = None,
                        model: Model | None = None, greeting_script: str = GREETING_SCRIPT,
                        closing_script: str = CLOSING_SCRIPT) -> DataFrame:
    """Score every stitched call: labels, ten-criterion scorecard, notes, summary,
    script adherence and redacted transcript; replaces the gold scorecard table.

    With a ``model`` the five requests per call go to it through its reply store, and the gold
    rows are assembled from the stored replies. Without one the offline rules answer in the
    same formats, and weigh the criteria as ``rubric_criteria`` says.
    """
    evaluated_at = evaluated_at or run_time()
    work = new_work_dir(spark, "score_conversations")
    target = target or f"{work}/scorecards"
    utterances, rubric = _t(spark, root, "utterances"), _t(spark, root, "rubric_criteria")
    silver = conv.silver_conversations(utterances, _t(spark, root, "interactions"))
    lines = conv.script_lines(utterances)
    names = _agent_names(utterances)
    columns = [f.name for f in schema_of("scorecards").fields]
    t = F.col("full_transcript")
    if model is not None:
        silver = write_replace(silver, f"{work}/silver")
        answered = stored_answers(text_requests(silver, rubric), model).withColumn("error", F.lit(None).cast("string"))
        replies = store_replies(answered, model.name, evaluated_at, f"{work}/model_replies")
        cards = sc.assemble_scorecards(silver, replies, evaluated_at)
        extras = (silver.join(lines, "interaction_id", "left").join(names, "interaction_id", "left")
                  .select("interaction_id", *_adherence(greeting_script, closing_script),
                          off.summary_reply(t).alias("call_summary"), _redacted()))
        return write_replace(cards.join(extras, "interaction_id", "left").select(*columns), target)
    calls = off.with_signals(
        silver.join(lines, "interaction_id", "left").join(names, "interaction_id", "left"),
        "full_transcript")
    sig = off.Signals.columns()
    # Columns of their own, as an expression is worked out anew wherever it is used.
    calls = calls.withColumn("_said", off.customer_words(t)).withColumns({
        "_topics": off.topics_in(F.col("_said")), "_category": off.text_category_reply(F.col("_words"))})
    crit = off.criterion_scores(t, F.col("greeting"), F.col("closing"), sig)
    calls = calls.select("*", *[v.alias(f"_c_{k}") for k, v in crit.items()])
    weights = scoring.rubric_weights(rubric, "text", spark.createDataFrame([], schema_of("scorecards")))
    reply = off.scorecard_reply({k: F.col(f"_c_{k}") for k in crit}, weights)
    # The reply is written once and parsed once; every field reads the parsed value.
    calls = rp.with_parsed(calls.select("*", reply.alias("_reply")), "_reply")
    card = rp.scorecard_fields(F.col("_reply"), F.col("_v"))
    scored = calls.select(
        "interaction_id", "agent_name", "queue", "direction", "division",
        F.col("num_utterances"), F.col("call_duration_seconds").cast("int").alias("call_duration_seconds"),
        "full_transcript",
        text_sentiment(off.sentiment_reply(t, sig)).alias("sentiment"),
        R.label_in(F.col("_category"), rp.TEXT_CATEGORIES).alias("call_category"),
        R.label_in(off.disposition_reply(t, sig), rp.DISPOSITIONS).alias("disposition"),
        R.label_in(off.protocol_reply(t, sig), rp.PROTOCOL_ADHERENCE).alias("protocol_adherence"),
        *card[1:11], card[11].alias("overall_qa_score"), card[12], card[13],
        *_adherence(greeting_script, closing_script), off.summary_reply(t, sig, F.col("_topics")).alias("call_summary"), _redacted(),
        F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"))
    return write_replace(scored.select(*columns), target)


# ------------------------------------------------------------- generic model call

def offline_client_factory():
    """Factory of the offline rule client for ``infer``: keyword sentiment for
    'sentiment' requests, a refusal for tasks it has no rule for."""
    positive = ("thank", "great", "perfect", "appreciate", "helpful", "wonderful", "resolved")
    negative = ("frustrat", "ridiculous", "unacceptable", "angry", "upset", "complaint", "cancel")

    def client(tasks, requests):
        out = []
        for task, req in zip(tasks, requests):
            if task != "sentiment":
                out.append((None, f"no offline rule for task {task!r}"))
                continue
            low = (req or "").lower()
            p = sum(low.count(w) for w in positive)
            n = sum(low.count(w) for w in negative)
            label = ("neutral" if p == n == 0 else "mixed" if p and n and min(p, n) * 2 >= max(p, n)
                     else "positive" if p > n else "negative" if n > p else "mixed")
            out.append((label, None))
        return out

    return client


def model_inference(spark: SparkSession, root: str, fail_on_error: bool = False) -> DataFrame:
    """One model request per stitched call (its sentiment), returned with every
    call row, the reply and any error; failed rows survive unless
    ``fail_on_error``."""
    silver = conv.silver_conversations(_t(spark, root, "utterances"), _t(spark, root, "interactions"))
    requests = silver.select(
        "interaction_id", "agent_name", "queue", F.lit("sentiment").alias("task"),
        F.concat(F.lit("Classify the overall customer sentiment of this call as positive, "
                       "negative, neutral or mixed. Reply with the label only.\n\n"),
                 F.coalesce(F.col("full_transcript"), F.lit(""))).alias("request"))
    return infer(requests, "task", "request", offline_client_factory, fail_on_error=fail_on_error)


# ---------------------------------------------------------------- transcription

def new_transcripts(bronze: DataFrame, silver: DataFrame, recordings: DataFrame, replies: DataFrame,
                    transcribed_at, speech_factory=None) -> DataFrame:
    """Silver rows of the ingested recordings without a transcript: their newest stored speech
    reply or, with a ``speech_factory``, what the speech model replies."""
    pending = inc.pending_transcription(bronze, silver, None)
    stored = (replies.where("reply is not null")
              .groupBy(normal_path(F.col("file_path")).alias("file_path"))
              .agg(F.max(F.struct("requested_at", "reply_id", "reply"))["reply"].alias("reply")))
    files = pending.join(stored, "file_path", "left")
    if speech_factory is not None:
        asked = infer(files.where("reply is null").drop("reply")
                      .select("*", F.lit("transcribe").alias("task"), F.col("file_path").alias("request")),
                      "task", "request", speech_factory)
        files = files.where("reply is not null").unionByName(asked.select(*files.columns))
    durations = inc.duration_by_path(recordings).select(F.col("normal_path").alias("file_path"), "d")
    own = bronze.groupBy("call_id").agg(F.min("call_duration_seconds").alias("own"))
    return (files.where(trimmed_length(F.col("reply")) > inc.SILVER_MIN_CHARS)
            .join(own, "call_id", "left").join(durations, "file_path", "left")
            .select("call_id", "filename", "file_path", "agent_id", F.col("reply").alias("transcription"),
                    F.coalesce("own", "d").cast("int").alias("call_duration_seconds"),
                    F.lit(transcribed_at).cast("timestamp").alias("transcribed_at")))


def transcribe_pending_recordings(spark: SparkSession, root: str, speech_factory=None,
                                  transcribed_at=None, target: str | None = None) -> DataFrame:
    """Append a transcript of every ingested recording that has none to the silver table.

    A file's transcript is its newest stored speech reply. With a ``speech_factory``
    (see ``infer``) files without a stored reply are sent to the speech model: a request is
    the file's path, and the model's client reads the whole audio on the executor. Returns
    the appended rows. Files whose transcript has five characters or fewer, or that have
    none, stay pending; a second run on the same input appends nothing.
    """
    work = new_work_dir(spark, "transcribe_pending_recordings")
    silver = layer(spark, root, "speech_transcripts", work, target)
    rows = new_transcripts(_t(spark, root, "bronze_calls"), silver.read(), _t(spark, root, "recordings"),
                           _t(spark, root, "speech_replies"), transcribed_at or run_time(), speech_factory)
    return silver.append(rows, f"{work}/staging")


AUDIO_LAYERS = {"bronze": "bronze_calls", "silver": "speech_transcripts", "gold": "enriched_calls"}


def process_new_recordings(spark: SparkSession, root: str, speech_factory=None,
                           targets: dict[str, str] | None = None, run_at=None) -> DataFrame:
    """Take every new recording as far as it gets in one run: ingest it, transcribe it, and enrich
    it from stored replies. Returns each listed WAV file with the layer it was in and is in.

    ``targets`` names the layer tables to append to ('bronze', 'silver', 'gold'); without it
    the tables under ``root`` stay as they are and new rows go to a folder of this run. A file
    that can't go on stays in its layer and stops no other. A second run appends nothing.
    """
    run_at = run_at or run_time()
    work = new_work_dir(spark, "process_new_recordings")
    bronze, silver, gold = layers = [layer(spark, root, table, work, (targets or {}).get(name))
                                     for name, table in AUDIO_LAYERS.items()]
    recordings, rubric = _t(spark, root, "recordings"), _t(spark, root, "rubric_criteria")
    reached = lambda: inc.furthest_layer(recordings, {name: one.read() for name, one in zip(AUDIO_LAYERS, layers)})
    before = write_replace(reached().withColumnRenamed("layer", "layer_before"), f"{work}/before")
    bronze.append(inc.new_bronze_rows(recordings, bronze.read(), run_at), f"{work}/staging")
    silver.append(new_transcripts(bronze.read(), silver.read(), recordings, _t(spark, root, "speech_replies"), run_at,
                                  speech_factory), f"{work}/staging")
    pending = inc.pending_enrichment(silver.read(), gold.read(), None)
    gold.append(inc.enrich_from_replies(pending, bronze.read(), _t(spark, root, "model_replies"),
                                        audio_rubric_keys(rubric), run_at), f"{work}/staging")
    return (before.join(reached().withColumnRenamed("layer", "layer_after"), "file_path")
            .select("file_path", file_name(F.col("file_path")).alias("filename"), "layer_before", "layer_after"))


# ---------------------------------------------------------------- enrichment

AUDIO_TASKS = ["sentiment_detail", "topics", "audio_category", "rubric_assessment"]


def audio_requests(pending: DataFrame, rubric: DataFrame) -> DataFrame:
    """The four model requests of each transcribed recording (subject_id, task, request);
    the assessment carries the rubric."""
    block = "\n\nRubric:\n" + scoring.rubric_block(rubric, "audio")
    request = lambda task: F.struct(F.lit(task).alias("task"), F.concat(
        F.lit(PROMPTS[task] + (block if task == "rubric_assessment" else "") + "\n\nTranscript:\n"),
        F.coalesce("transcription", F.lit(""))).alias("request"))
    return (pending.select(F.col("file_path").alias("subject_id"), F.explode(F.array(*map(request, AUDIO_TASKS))).alias("r"))
            .select("subject_id", "r.*"))


def offline_audio_replies(pending: DataFrame, rubric: DataFrame) -> DataFrame:
    """The offline rules' replies to ``audio_requests`` (subject_id, task, request, reply)."""
    weights = scoring.rubric_weights(rubric, "audio", pending.sparkSession.createDataFrame([], schema_of("enriched_calls")))
    t, sig = F.coalesce("transcription", F.lit("")), off.Signals.columns()
    reply = lambda task: off.rubric_assessment_reply(t, weights, sig) if task == "rubric_assessment" else OFFLINE[task](t, sig)
    replies = F.array(*[F.struct(F.lit(task).alias("task"), F.lit("").alias("request"), reply(task).alias("reply"))
                        for task in AUDIO_TASKS])
    return (off.with_signals(pending, "transcription").select(F.col("file_path").alias("subject_id"), F.explode(replies).alias("r"))
            .select("subject_id", "r.*"))


def enrich_pending_recordings(spark: SparkSession, root: str, model: Model | None = None, evaluated_at=None,
                              target: str | None = None) -> DataFrame:
    """Enrich every usable silver transcript not yet in gold: four requests per file
    (sentiment, topics, category, rubric assessment), replies stored first, then the
    gold rows built from the stored replies and appended. Without a ``model`` the
    offline rules answer. A rerun finds nothing pending and requests nothing."""
    evaluated_at = evaluated_at or run_time()
    work = new_work_dir(spark, "enrich_pending_recordings")
    gold = layer(spark, root, "enriched_calls", work, target)
    pending = write_replace(inc.pending_enrichment(_t(spark, root, "speech_transcripts"),
                                                   gold.read(), None), f"{work}/pending")
    rubric = _t(spark, root, "rubric_criteria")
    answered = (offline_audio_replies(pending, rubric) if model is None
                else stored_answers(audio_requests(pending, rubric), model))
    replies = store_replies(answered.withColumn("error", F.lit(None).cast("string")),
                            model.name if model else "offline-rules", evaluated_at, f"{work}/model_replies")
    rows = inc.enrich_from_replies(pending, _t(spark, root, "bronze_calls"), replies, audio_rubric_keys(rubric),
                                   evaluated_at)
    return gold.append(rows, f"{work}/staging")


# ------------------------------------------------------------- requests still owed

def owed_model_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request of both pipelines that no stored reply answers yet, with the attempts made
    and the last error. Reads ids and paths, no transcripts, and asks no model."""
    known = _t(spark, root, "interactions").select(F.col("Conversation_ID").alias("subject_id"))
    calls = (_t(spark, root, "utterances").select(F.col("interaction_id").alias("subject_id")).distinct()
             .join(known, "subject_id", "left_semi"))
    scored = _t(spark, root, "scorecards").where("full_transcript is not null").select(F.col("interaction_id").alias("subject_id"))
    files = inc.pending_enrichment(_t(spark, root, "speech_transcripts"), _t(spark, root, "enriched_calls"), None)
    return rp.unanswered(_t(spark, root, "model_replies"), {
        (*TEXT_LABELS, "scorecard"): calls, ("judge",): scored.distinct(),
        tuple(AUDIO_TASKS): files.select(F.col("file_path").alias("subject_id"))})


def answer_owed_requests(spark: SparkSession, root: str, model: Model | None = None,
                         target: str | None = None) -> DataFrame:
    """Send every owed request with its call's transcript, and append each reply or error to the
    reply table. Failed requests are owed again on the next run. Without a ``model`` the offline
    rules answer all of them."""
    now, work = run_time(), new_work_dir(spark, "answer_owed_requests")
    store = layer(spark, root, "model_replies", work, target)
    rubric = _t(spark, root, "rubric_criteria")
    owed = write_replace(owed_model_requests(spark, root), f"{work}/owed").select("subject_id", "task")
    silver = conv.silver_conversations(_t(spark, root, "utterances"), _t(spark, root, "interactions"))
    cards = _t(spark, root, "scorecards").where("full_transcript is not null").select(
        "interaction_id", F.substring("full_transcript", 1, JUDGE_INPUT_CHARS).alias("judge_input"))
    files = inc.latest_silver(_t(spark, root, "speech_transcripts"))
    due = lambda table, key: table.join(owed.select(F.col("subject_id").alias(key)), key, "left_semi")
    silver, cards, files = due(silver, "interaction_id"), due(cards, "interaction_id"), due(files, "file_path")
    if model is None:
        labels = with_answers(silver, ["interaction_id"], "full_transcript", dict.fromkeys(TEXT_LABELS))
        line = F.regexp_extract_all("full_transcript", F.lit("INTERNAL: ([^\n]*)"), F.lit(1))
        scores = off.criterion_scores(F.col("full_transcript"), F.get(line, F.lit(0)), F.get(F.reverse(line), F.lit(0)))
        weights = scoring.rubric_weights(rubric, "text", spark.createDataFrame([], schema_of("scorecards")))
        labels = labels.withColumn("scorecard_reply", off.scorecard_reply(scores, weights))
        judged = with_answers(cards, ["interaction_id"], "judge_input", {"judge": None})
        as_rows = lambda table, key, tasks: table.select(F.col(key).alias("subject_id"), F.explode(F.create_map(
            *[x for task in tasks for x in (F.lit(task), F.col(f"{task}_reply"))])).alias("task", "reply"))
        answered = (as_rows(labels, "interaction_id", [*TEXT_LABELS, "scorecard"])
                    .unionByName(as_rows(judged, "interaction_id", ["judge"]))
                    .unionByName(offline_audio_replies(files, rubric).drop("request"))
                    .withColumns({"request": F.lit(""), "error": F.lit(None).cast("string")})
                    .join(owed, ["subject_id", "task"], "left_semi"))
    else:
        judge = F.concat(F.lit(PROMPTS["judge"] + "\n\nTranscript:\n"), F.col("judge_input"))
        requests = (text_requests(silver, rubric).unionByName(audio_requests(files, rubric))
                    .unionByName(cards.select(F.col("interaction_id").alias("subject_id"), F.lit("judge").alias("task"),
                                              judge.alias("request"))))
        answered = infer(requests.join(owed, ["subject_id", "task"], "left_semi"), "task", "request",
                         model.factory, **model.limits)
        answered = answered.withColumn("error", F.when(F.col("reply").isNull(), F.coalesce("error", F.lit("no reply"))))
    name = model.name if model else "offline-rules"
    rows = answered.select(
        F.xxhash64("subject_id", "task", F.lit(str(now))).alias("reply_id"), "subject_id", "task", F.lit(name).alias("model"),
        F.sha2(F.concat_ws("\x1f", F.lit(name), "task", "request"), 256).alias("request_hash"), "reply", "error",
        F.lit(now).cast("timestamp").alias("requested_at"))
    return store.append(rows, f"{work}/staging").select("subject_id", "task", "reply", "error")


def coaching_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """Which agents need coaching, and on what, straight from the raw call exports:
    stitch the utterances, score every call (offline rules unless a model is wired
    in), then report agent and criterion pairs below 3.5."""
    from callqa.operators.reports import coaching_opportunities

    return coaching_opportunities(score_conversations(spark, root))


SENTIMENT_RANK = {"negative": 0, "mixed": 1, "neutral": 1, "positive": 2}


def sentiment_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per exported call: the customer's sentiment over the first and the last third of
    its lines (offline lexicon rules unless a model is wired in) and whether the call
    improved, worsened or stayed the same, to find calls an agent turned around."""
    return sentiment_shift_of(_t(spark, root, "utterances"))


def sentiment_shift_of(utterances: DataFrame) -> DataFrame:
    """Customer sentiment of the opening and closing thirds of each call's lines.

    Lines are ordered inside each call's group (line number, then text) and the
    thirds are array slices, so no window over a call is needed."""
    line = F.struct(F.col("line_num"), F.coalesce(F.col("transcribed_text"), F.lit("")).alias("text"),
                    F.upper(F.trim(F.col("participant_type"))).alias("speaker"))
    calls = (utterances.groupBy("interaction_id")
             .agg(F.array_sort(F.collect_list(line)).alias("lines"))
             .withColumn("n", F.size("lines"))
             .withColumn("third", F.ceil(F.col("n") / F.lit(3)).cast("int")))

    def customer_text(part: Column) -> Column:
        said = F.filter(part, lambda x: x["speaker"] == "EXTERNAL")
        return F.array_join(F.transform(said, lambda x: x["text"]), " ")

    opening = customer_text(F.slice("lines", F.lit(1), F.col("third")))
    closing = customer_text(F.slice("lines", F.col("n") - F.col("third") + 1, F.col("third")))
    texts = calls.select("interaction_id", "n", opening.alias("_open"), closing.alias("_close"))
    labelled = texts.select("interaction_id", F.col("n").cast("long").alias("n_lines"),
                            off.sentiment_reply(F.col("_open")).alias("opening_sentiment"),
                            off.sentiment_reply(F.col("_close")).alias("closing_sentiment"))

    def rank(c: Column) -> Column:
        expr = None
        for label, r in SENTIMENT_RANK.items():
            expr = F.when(c == label, r) if expr is None else expr.when(c == label, r)
        return expr

    o, c = rank(F.col("opening_sentiment")), rank(F.col("closing_sentiment"))
    return labelled.select("*", F.when(c > o, "improved").when(c < o, "worsened")
                           .otherwise("unchanged").alias("shift"))
