"""Model jobs driven by a fake model, and the limits on requests."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from callqa.operators.answers import Model
from callqa.operators.inference import infer
from callqa.plans import models
from support import data_root

# What the fake model says for each task; made up for the test.
REPLIES = {
    "sentiment": " Mixed", "sentiment_detail": '{"sentiment": "Mixed", "confidence": 0.7}', "call_category": "complaint",
    "disposition": "routine", "protocol_adherence": "compliant", "audio_category": "Billing", "judge": '{"score": 2, "summary": "cold"}',
    "topics": '{"topics": ["lost card", "fees"], "intent": "new card", "improvement_areas": []}', "summary": "word " * 30,
    "safety": "no", "empathy_check": '{"value": "yes", "rationale": "kind"}',
}


def fake_model(log: str):
    def factory():
        def client(tasks, requests):
            with open(log, "a") as file:
                file.writelines(f"{task}\n" for task in tasks)
            return [(REPLIES.get(task, "Yes."), None) for task in tasks]
        return client
    return factory


JOBS = {
    "explain_sentiment": ("sentiment", {"mixed"}),
    "label_sentiment": ("sentiment", {"mixed", "Mixed"}), "classify_calls": ("call_category", {"Complaint", "Billing"}),
    "extract_topics_intent": ("intent", {"new card"}), "summarize_calls": ("n_words", {20}), "judge_calls": ("judge_score", {2}),
    "guideline_and_safety_judges": ("value", {"yes", "no"}), "evaluate_scorers_run": ("scorer", None),
}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_a_model_answers_and_is_asked_once(spark, tmp_path, job):
    log = f"{tmp_path}/sent"
    model = Model(fake_model(log), store=f"{tmp_path}/store")
    run = getattr(models, job)
    column, wanted = JOBS[job]
    root = data_root("sf0.001")
    found = run(spark, root, model=model)
    rows = found.count()
    values = {r[0] for r in found.select(column).distinct().collect()}
    assert rows == run(spark, root).count() and (wanted is None or values == wanted)
    if job == "evaluate_scorers_run":
        assert {r.value for r in found.where("scorer = 'safety'").collect()} == {False}
    sent = os.path.getsize(log)
    assert run(spark, root, model=model).count() == rows and os.path.getsize(log) == sent > 0


def test_phrases_show_the_mood(spark):
    """Made-up things that customers say."""
    from callqa.operators.offline import explained_sentiment
    said = {"Thanks, that was helpful.": ("positive", ["Thanks", "helpful"]), "I am not really happy": ("negative", ["not really happy"]),
            "Not a problem, great!": ("positive", ["great", "Not a problem"]), "It isn't wrong. It is terrible, terrible": ("mixed", ["isn't wrong", "terrible"]),
            "The bill came.": ("neutral", []), None: ("neutral", [])}
    label, confidence, phrases = explained_sentiment(F.col("t"))
    rows = spark.createDataFrame([(t,) for t in said], "t string").select("t", label.alias("l"), phrases.alias("p"), confidence.alias("c")).collect()
    assert {r.t: (r.l, r.p) for r in rows} == said and all(0.5 <= r.c <= 1 for r in rows)


def test_every_phrase_stands_in_its_call(spark):
    root = data_root("sf0.01")
    calls = models.explain_sentiment(spark, root).join(models.call_texts(spark, root), ["source", "call_key"])
    assert calls.where("exists(phrases, p -> not contains(transcript, p))").count() == 0
    assert calls.where("size(phrases) > 0").count() > 0 and calls.where("(size(phrases) = 0) <> (sentiment = 'neutral')").count() == 0


def test_the_rubric_weighs_the_criteria(spark, tmp_path):
    source, root = data_root("sf0.001"), str(tmp_path)
    for table in ("utterances", "interactions", "speech_transcripts", "enriched_calls", "bronze_calls"):
        os.symlink(f"{source}/{table}.parquet", f"{root}/{table}.parquet")
    rubric = spark.read.parquet(f"{source}/rubric_criteria.parquet")
    only = rubric.withColumn("weight", F.when(F.col("category").isin("greeting"), 1.0).otherwise(0.0))
    only.write.parquet(f"{root}/rubric_criteria.parquet")
    cards = models.score_conversations(spark, root)
    assert cards.count() and cards.where("overall_qa_score <> greeting_score").count() == 0
    gold = models.enrich_pending_recordings(spark, root)
    assert gold.count() and gold.where("overall_qa_score <> greeting_score").count() == 0


def test_requests_keep_their_limits(spark, tmp_path):
    log = f"{tmp_path}/calls"

    def factory():
        # Made up for the test: fails twice, then answers; notes when each call begins and ends.
        failures = {"n": 2}

        def client(tasks, requests):
            begin = time.monotonic()
            time.sleep(0.05)
            with open(log, "a") as file:
                file.write(json.dumps([begin, time.monotonic(), requests[0]]) + "\n")
            if requests[0] == "0" and failures["n"]:
                failures["n"] -= 1
                raise OSError("busy")
            return [("done", None) for _ in requests]
        return client

    rows = spark.range(12).select(F.lit("t").alias("task"), F.col("id").cast("string").alias("request")).coalesce(1)
    found = infer(rows, "task", "request", factory, batch_size=1, parallel=3, per_second=40, first_wait=0.2).collect()
    assert [r.request for r in found] == [str(i) for i in range(12)] and {r.reply for r in found} == {"done"}
    calls = [json.loads(line) for line in open(log)]
    open_at = lambda moment: sum(a <= moment < b for a, b, _ in calls)
    assert 1 < max(open_at(a) for a, _, _ in calls) <= 3
    starts = sorted(a for a, _, _ in calls)
    assert starts[-1] - starts[0] >= (len(calls) - 1) / 40 - 0.01
    tries = [c for c in calls if c[2] == "0"]
    waits = [b[0] - a[1] for a, b in zip(tries, tries[1:])]
    assert waits[0] >= 0.2 and waits[1] >= 0.4
