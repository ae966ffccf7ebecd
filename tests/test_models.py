"""Model-backed jobs on the offline rules: outputs stay inside their label sets and
limits, masking removes what it promises, and the SQL functions equal the DataFrame
operators they expose."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from callqa.functions.registry import register_sql_functions
from callqa.operators import offline as off
from callqa.operators.replies import (AUDIO_CATEGORIES, DISPOSITIONS, PROTOCOL_ADHERENCE,
                                      TEXT_CATEGORIES)
from callqa.plans import audio, evaluation, models
from support import data_root


def test_labels_come_from_their_lists(spark):
    root = data_root("odd")
    sentiments = {r[0] for r in models.label_sentiment(spark, root).select("sentiment").distinct().collect()}
    assert sentiments <= {"positive", "negative", "neutral", "mixed", "unknown",
                          "Positive", "Negative", "Neutral", "Mixed", "Unknown"}
    rows = models.classify_calls(spark, root).collect()
    for r in rows:
        if r["source"] == "text":
            assert r["call_category"] in TEXT_CATEGORIES
            assert r["disposition"] in DISPOSITIONS
            assert r["protocol_adherence"] in PROTOCOL_ADHERENCE
        else:
            assert r["call_category"] in AUDIO_CATEGORIES + ["Other"]
            assert r["disposition"] is None


def test_summaries_have_at_most_twenty_words(spark):
    rows = models.summarize_calls(spark, data_root("sf0.01")).collect()
    assert rows and all(1 <= r["n_words"] <= 20 for r in rows)
    assert all(len(r["summary"].split()) == r["n_words"] for r in rows)


def test_topics_are_two_to_five(spark):
    import json
    rows = models.extract_topics_intent(spark, data_root("sf0.01")).collect()
    for r in rows:
        topics = json.loads(r["topics"])
        assert 2 <= len(topics) <= 5 and r["intent"].endswith(" request")
        assert len(json.loads(r["improvement_areas"])) <= 3


def test_mask_pii_removes_identifiers_and_agent_names(spark):
    root = data_root("sf0.01")
    masked = {r["interaction_id"]: r["redacted_transcript"]
              for r in models.mask_pii(spark, root).collect()}
    names = {}
    for r in (spark.read.parquet(f"{root}/utterances.parquet")
              .where(F.lower(F.trim("participant_type")) == "internal")
              .select("interaction_id", "participant").distinct().collect()):
        if r["participant"]:
            names.setdefault(r["interaction_id"], set()).add(r["participant"])
    for call, text in masked.items():
        assert not re.search(r"\b\d{3}-\d{2}-\d{4}\b", text or "")
        assert not re.search(r"\b\d{1,2}/\d{1,2}/\d{2,4}\b", text or "")
        assert not re.search(r"\bMB\d{6,}\b", text or "")
        for name in names.get(call, ()):
            assert name not in (text or "")
        assert not re.search(r"(?i:this is|my name is|i'm) [A-Z]\w+", text or "")


def test_introduced_names_are_masked_everywhere_and_ordinary_words_stay(spark):
    """Made-up call."""
    from callqa.operators.redaction import introduced_names, mask_pii
    said = "Hi, this is Mára O'Neil. This is The best. I'm Friday's guest. Is Mára there? Thanks, this is fine. Marathon."
    t = F.col("t")
    masked = spark.createDataFrame([(said,), (None,)], "t string").select(mask_pii(t, introduced_names(t))).collect()
    assert masked[0][0] == ("Hi, this is [PERSON]. This is The best. I'm Friday's guest. Is [PERSON] there? "
                            "Thanks, this is fine. Marathon.") and masked[1][0] is None


def test_judge_scores_are_one_to_five(spark):
    rows = models.judge_calls(spark, data_root("odd")).collect()
    assert rows and all(r["judge_score"] in (1, 2, 3, 4, 5) for r in rows)


def test_sql_functions_equal_the_operators(spark):
    root = data_root("sf0.01")
    register_sql_functions(spark, root)
    spark.read.parquet(f"{root}/recordings.parquet").createOrReplaceTempView("t_recordings")
    spark.read.parquet(f"{root}/model_replies.parquet").createOrReplaceTempView("t_replies")
    spark.read.parquet(f"{root}/speech_transcripts.parquet").createOrReplaceTempView("t_silver")
    sql = {r["path"]: (r["d"], r["a"]) for r in spark.sql(
        "SELECT path, callqa_wav_duration(head) AS d, callqa_agent_id(path) AS a "
        "FROM t_recordings").collect()}
    api_d = {r["path"]: r["duration_seconds"] for r in audio.recording_durations(spark, root).collect()}
    api_a = {r["path"]: r["agent_id"] for r in audio.recording_identity(spark, root).collect()}
    assert sql == {p: (api_d[p], api_a[p]) for p in api_d}
    judged = {r["reply_id"]: r["s"] for r in spark.sql(
        "SELECT reply_id, callqa_judge_score(reply) AS s FROM t_replies "
        "WHERE task = 'judge' AND reply IS NOT NULL").collect()}
    api = {r["reply_id"]: r["judge_score"]
           for r in evaluation.parse_judge_replies(spark, root).collect()}
    assert judged == api
    words = sorted(r[0] for r in spark.sql("SELECT callqa_word_count(transcription) FROM t_silver").collect())
    assert words == sorted(r["word_count"] for r in audio.transcript_stats(spark, root).collect())


def test_rules_in_sql_equal_the_jobs(spark):
    import json
    root = data_root("odd")
    register_sql_functions(spark, root)
    models.call_texts(spark, root).createOrReplaceTempView("t_calls")
    sql = {r.call_key: r for r in spark.sql(
        "SELECT *, callqa_sentiment(transcript) AS s, callqa_text_category(transcript) AS t, callqa_topics(transcript) AS topics, "
        "callqa_audio_category(transcript) AS a FROM t_calls").collect()}
    assert {k: r.s for k, r in sql.items()} == {r.call_key: r.sentiment.lower() for r in models.label_sentiment(spark, root).collect()}
    assert {k: r.t if r.source == "text" else r.a for k, r in sql.items()} == {
        r.call_key: r.call_category for r in models.classify_calls(spark, root).collect()}
    assert {k: r.topics for k, r in sql.items()} == {
        r.call_key: json.loads(r.topics) for r in models.extract_topics_intent(spark, root).collect()}
    gold = models.enrich_pending_recordings(spark, root)
    gold.createOrReplaceTempView("t_gold")
    assert gold.count() and spark.sql("SELECT * FROM t_gold WHERE callqa_assess_rubric(transcription) <> overall_qa_score "
                                      "OR callqa_criterion_scores(transcription)['empathy'] <> empathy_score").count() == 0


def test_a_model_can_be_asked_from_sql(spark):
    from callqa.operators.answers import Model
    # A model made up for the test: it repeats the last word it is sent.
    factory = lambda: lambda tasks, requests: [(f"{t} {r.split()[-1]}", None) for t, r in zip(tasks, requests)]
    assert "callqa_ask" in register_sql_functions(spark, data_root("odd"), model=Model(factory))
    found = spark.sql("SELECT callqa_ask('sentiment', text) AS reply FROM VALUES ('all good'), (NULL) AS t(text)").collect()
    assert [r.reply for r in found] == ["sentiment good", "sentiment Transcript:"]


def test_coaching_from_exports_scores_and_reports(spark):
    rows = models.coaching_from_exports(spark, data_root("sf0.001")).collect()
    assert all(r["avg_criterion_score"] < 3.5 for r in rows)
    assert all(r["action_needed"] == ("URGENT" if r["avg_criterion_score"] < 2.5 else "COACH")
               for r in rows if r["avg_criterion_score"] not in (2.5,))
    means = [r["avg_criterion_score"] for r in rows]
    assert means == sorted(means)


def test_sentiment_shift_matches_a_plain_python_count(spark):
    import math

    import pandas as pd

    from callqa.operators.offline import NEGATIVE_WORDS, POSITIVE_WORDS

    root = data_root("sf0.01")
    got = {r["interaction_id"]: (r["n_lines"], r["opening_sentiment"], r["closing_sentiment"])
           for r in models.sentiment_shift(spark, root).collect()}
    u = pd.read_parquet(f"{root}/utterances.parquet")

    def label(text: str) -> str:
        low = text.lower()
        p = len(re.findall(r"\b(" + "|".join(POSITIVE_WORDS) + ")", low))
        n = len(re.findall(r"\b(" + "|".join(NEGATIVE_WORDS) + ")", low))
        if p == 0 and n == 0:
            return "neutral"
        if p > 0 and n > 0 and min(p, n) * 2 >= max(p, n):
            return "mixed"
        return "positive" if p > n else "negative" if n > p else "mixed"

    for call, g in u.groupby("interaction_id"):
        lines = sorted(zip(g["line_num"], g["transcribed_text"].fillna(""),
                           g["participant_type"].fillna("").str.strip(" ").str.upper()))
        third = math.ceil(len(lines) / 3)

        def said(part):
            return " ".join(t for _, t, s in part if s == "EXTERNAL")

        want = (len(lines), label(said(lines[:third])), label(said(lines[len(lines) - third:])))
        assert got[call] == want


def test_known_topics_give_the_same_summary(spark):
    # Made-up calls for the test; the second has no topic, and 'planet' is no keyword.
    df = spark.createDataFrame([("INTERNAL: Hello\nEXTERNAL: My bill is wrong, and I need a refill",),
                                ("EXTERNAL: What a nice planet",), (None,)], "t STRING")
    said = off.customer_words(F.col("t"))
    rows = df.select(off.summary_reply(F.col("t")).alias("a"), off.topics_in(said).alias("topics"),
                     off.summary_reply(F.col("t"), topics=off.topics_in(said)).alias("b")).collect()
    assert all(r.a == r.b for r in rows)
    assert rows[0].topics == ["billing dispute", "prescription refill"] and rows[1].topics == []


def test_a_call_is_searched_once_for_all_topics_categories_and_names(spark):
    from callqa.functions.text import matches
    from callqa.operators.redaction import introduced_names, mask_pii
    # Calls made up for the test.
    calls = ["Thanks! My bills and BILLING, the bill-payment; a billboard, rebooked plans", "Booked. Ann Lee: this is Ann Lee, Ann", "", None,
             "I’m Zoë Ay. i understand; xi understand. so i'm sorry, wasted my time: waste of my time"]
    df = spark.createDataFrame([(c,) for c in calls], "t string")
    low, t = F.lower(F.coalesce("t", F.lit(""))), F.col("t")
    for columns, search in [(off.topics_in(t), "lower("), (off.text_category_reply(t), "lower("),
                            (mask_pii(t, introduced_names(t)), "regexp_extract_all(")]:
        plan = df.select(columns)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count(search + "t#") + plan.count(search + "coalesce(t#") == 1
    lists = [off.POSITIVE_WORDS, off.NEGATIVE_WORDS, *off.TEXT_CATEGORY_KEYWORDS.values()]
    count = lambda text, words: F.regexp_count(text, F.lit(off.words_pattern(words)))
    rows = df.select(F.array(*[count(low, w) for w in lists]).alias("text"),
                     F.array(*[count(off.known_words(low), w) for w in lists]).alias("words")).collect()
    assert [r.text for r in rows] == [r.words for r in rows] and sum(rows[0].text) == 6
    phrases = [rf"\b{p}\b" for p in off.EMPATHY_PATTERNS + off.FRUSTRATION_PATTERNS] + list(off.FLAG_PATTERNS.values())
    rows = df.select(F.array(*[matches(low, p) for p in phrases]).alias("found"),
                     F.array(*[low.rlike(p) for p in phrases]).alias("plain")).collect()
    assert [r.found for r in rows] == [r.plain for r in rows] and sum(rows[4].found) == 3
