"""Hand-worked cases for thresholds, parsers and headers, on rows built here.

All transcripts, replies, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import struct

import pytest
from pyspark.sql import functions as F

from callqa.operators import conversations as conv
from callqa.operators import evaluation as ev
from callqa.operators import incremental as inc
from callqa.operators import replies as rp
from callqa.operators import reports as rep
from callqa.operators import scoring as sc
from callqa.sources.tables import schema_of


def _utt(rows):
    utt = schema_of("utterances")
    base = dict.fromkeys(utt.fieldNames())
    out = []
    for r in rows:
        d = dict(base)
        d.update(r)
        d.setdefault("exported_at", dt.datetime(2026, 1, 1))
        out.append(tuple(d[f] for f in utt.fieldNames()))
    return out


def test_stitch_orders_lines_and_keeps_null_rules(spark):
    # Made-up call lines.
    rows = _utt([
        dict(interaction_id="c1", line_num=2, date_time=None, participant_type=" external",
             transcribed_text="second\nline", direction="inbound"),
        dict(interaction_id="c1", line_num=1, date_time="2026-01-01 10:00:00",
             participant_type="internal", transcribed_text="hello", direction="inbound",
             transcript_start_time="2026-01-01 10:00:00"),
        dict(interaction_id="c1", line_num=3, date_time="2026-01-01 10:01:00",
             participant_type="internal", transcribed_text=None, direction="outbound"),
        dict(interaction_id="c1", line_num=2, date_time=None, participant_type=" external",
             transcribed_text="second\nline", direction="inbound"),
    ])
    df = spark.createDataFrame(rows, schema_of("utterances"))
    out = conv.stitch_conversations(df).collect()[0]
    assert out["full_transcript"] == ("[2026-01-01 10:00:00] INTERNAL: hello\n"
                                      "EXTERNAL: second\nline\nEXTERNAL: second\nline")
    assert out["num_utterances"] == 4
    assert out["direction"] == "inbound"
    assert out["transcript_start_time"] == "2026-01-01 10:00:00"


def test_stitch_ignores_input_order_and_partitioning(spark, tiny):
    from callqa.sources.tables import read_table
    u = read_table(spark, tiny, "utterances")
    rows = u.collect()
    random.Random(3).shuffle(rows)
    shuffled = spark.createDataFrame(rows, u.schema).repartition(7)
    a = sorted(tuple(r) for r in conv.stitch_conversations(u).collect())
    b = sorted(tuple(r) for r in conv.stitch_conversations(shuffled).collect())
    assert a == b


def _cards(spark, agent_scores):
    schema = schema_of("scorecards")
    rows = []
    for i, (agent, score) in enumerate(agent_scores):
        d = dict.fromkeys(schema.fieldNames())
        d.update(interaction_id=f"i{i}", agent_name=agent, greeting_score=score,
                 num_utterances=1, call_duration_seconds=1, evaluated_at=dt.datetime(2026, 1, 1))
        rows.append(tuple(d[f] for f in schema.fieldNames()))
    return spark.createDataFrame(rows, schema)


def test_coaching_bands_at_the_edges(spark):
    data = []
    data += [("a249", 2)] * 51 + [("a249", 3)] * 49          # mean 2.49 -> URGENT
    data += [("a250", 2), ("a250", 3)]                        # mean 2.50 -> COACH
    data += [("a349", 3)] * 51 + [("a349", 4)] * 49          # mean 3.49 -> COACH
    data += [("a350", 3), ("a350", 4)]                        # mean 3.50 -> absent
    out = rep.coaching_opportunities(_cards(spark, data)).where(
        F.col("criterion") == "Greeting").collect()
    got = {r["agent_name"]: (r["avg_criterion_score"], r["action_needed"]) for r in out}
    assert got == {"a249": (2.49, "URGENT"), "a250": (2.5, "COACH"), "a349": (3.49, "COACH")}
    assert [r["agent_name"] for r in out] == ["a249", "a250", "a349"]


def test_mean_rounds_half_up_exactly(spark):
    # 2.125 -> 2.13 (half-up), 2.115 -> 2.12
    data = [("x", 2)] * 7 + [("x", 3)] * 1                    # 17/8 = 2.125
    data += [("y", 2)] * 177 + [("y", 3)] * 23                # 423/200 = 2.115
    out = {r["agent_name"]: r["avg_greeting"]
           for r in rep.agent_leaderboard(_cards(spark, data)).collect()}
    assert out == {"x": 2.13, "y": 2.12}


JUDGE_CASES = [
    ('{"score": 4.8, "summary": "ok"}', 4, "ok"),
    ('{"Score": "2/5", "Summary": "Adequate."}', 2, "Adequate."),
    ('{"overall_score": 10}', 1, ""),
    ('{"score": 0, "summary": "none"}', None, "none"),
    ("5\n", 5, "Score assessment"),
    ('```json\n{"score": 5, "summary": "Polite but slow"\n```', 5, "Polite but slow"),
    ("I would give this call a 3 overall.", 3, "Score assessment"),
    ("no digits here", None, "Score assessment"),
    ("{'score': 4}", 4, "Score assessment"),
]


@pytest.mark.parametrize("reply,score,summary", JUDGE_CASES)
def test_judge_reply_parsing(spark, reply, score, summary):
    df = spark.createDataFrame([(reply,)], "reply STRING")
    r = df.select(rp.judge_score(F.col("reply")).alias("s"),
                  rp.judge_summary(F.col("reply")).alias("m")).first()
    assert (r["s"], r["m"]) == (score, summary)


def test_scorecard_parsing_is_tolerant(spark):
    good = ('Here it is:\n```json\n{"greeting_score": " 4 ", "empathy_score": 4.8, '
            '"identity_verification_score": 3, "overall_score": 3.6, "coaching_notes": "x", '
            '"requires_human_review": "yes"}\n```')
    rows = [(1, "a", "scorecard", good), (2, "b", "scorecard", '{"greeting_score": 4'),
            (3, "c", "scorecard", "   "), (4, "d", "scorecard", None),
            (5, "e", "scorecard", "{'greeting_score': 4}")]
    df = spark.createDataFrame(rows, "reply_id BIGINT, subject_id STRING, task STRING, reply STRING")
    out = {r["reply_id"]: r for r in rp.parse_text_scorecards(df).collect()}
    assert set(out) == {1, 2, 5}
    assert out[1]["parse_ok"] and out[1]["greeting_score"] == 4
    assert out[1]["empathy_score"] is None and out[1]["identity_verification_score"] == 3
    assert out[1]["overall_score"] == 3.6 and out[1]["requires_human_review"] is None
    assert not out[2]["parse_ok"] and out[2]["greeting_score"] is None
    assert not out[5]["parse_ok"]


def _wav(rate=8000, align=2, data=16000 * 3, fmt=1, extra=b""):
    return (b"RIFF" + struct.pack("<I", 36 + data) + b"WAVE" + b"fmt " + struct.pack("<I", 16)
            + struct.pack("<HHIIHH", fmt, 1, rate, rate * align, align, 16) + extra
            + b"data" + struct.pack("<I", data))


def test_word_count_and_usable_edges(spark):
    texts = [" ".join(["w"] * n) for n in (99, 100, 499, 500)] + [None, "  ", "ab cd", "12345",
                                                                   "123456", "1234567890",
                                                                   " 12345678901 "]
    df = spark.createDataFrame([(f"c{i}", "p", t) for i, t in enumerate(texts)],
                               "call_id STRING, file_path STRING, transcription STRING")
    stats = {r["call_id"]: r["duration_hint"] for r in inc.transcript_stats(df).collect()}
    assert [stats[f"c{i}"] for i in range(4)] == ["short", "medium", "medium", "long"]
    u = {r["call_id"]: (r["n_chars"], r["usable_silver"], r["usable_gold"])
         for r in inc.usable_transcripts(df).collect()}
    assert u["c4"] == (None, False, False)
    assert u["c7"] == (5, False, False)
    assert u["c8"] == (6, True, False)
    assert u["c9"] == (10, True, False)
    assert u["c10"] == (11, True, True)


def test_weighted_scores(spark, tiny):
    from callqa.sources.tables import read_table
    rubric = read_table(spark, tiny, "rubric_criteria")
    schema = schema_of("enriched_calls")
    d = dict.fromkeys(schema.fieldNames())
    d.update(file_path="p", greeting_score=4, empathy_score=5, accuracy_score=4,
             escalation_score=3, compliance_score=4, compliance_flags="[]")
    e = dict(d, file_path="q", greeting_score=0, compliance_flags='["x"]', empathy_score=None)
    df = spark.createDataFrame([tuple(x[f] for f in schema.fieldNames()) for x in (d, e)], schema)
    out = {r["file_path"]: r for r in sc.audio_weighted_scores(df, rubric).collect()}
    assert out["p"]["weighted_score"] == 4.0 and out["p"]["qa_score"] == 4
    assert not out["p"]["flagged"] and out["q"]["flagged"] and out["q"]["has_violation"]


def test_gate_raises_without_runs_and_on_fail(spark):
    schema = schema_of("gate_runs")
    empty = spark.createDataFrame([], schema)
    with pytest.raises(ev.GateClosed):
        ev.gate_status(empty)
    d = dict.fromkeys(schema.fieldNames())
    d.update(run_id=1, evaluated_at=dt.datetime(2026, 1, 1), total_evaluated=0, quality_gate="FAIL")
    failed = spark.createDataFrame([tuple(d[f] for f in schema.fieldNames())], schema)
    with pytest.raises(ev.GateClosed):
        ev.gated(lambda: failed, failed)


def test_agreement_metrics_half_up_and_gate(spark):
    rows = [("a", 3.0, 1), ("b", 4.0, 4), ("c", 2.0, 3), ("d", 5.0, None)]
    df = spark.createDataFrame(rows, "interaction_id STRING, pipeline_score DOUBLE, judge_score INT")
    m = ev.agreement_metrics(df).first()
    assert m["total_evaluated"] == 3
    assert m["mean_absolute_error"] == 1.0
    assert m["pct_within_1_point"] == 66.7 and m["pct_exact_match"] == 33.3
    assert m["avg_pipeline_score"] == 3.0 and m["avg_judge_score"] == 2.67
    assert m["quality_gate"] == "PASS"


def test_gate_minimum_agreement_option(spark):
    rows = [("a", 3.0, 3), ("b", 4.0, 2), ("c", 2.0, 2), ("d", 5.0, 5)]
    df = spark.createDataFrame(rows, "interaction_id STRING, pipeline_score DOUBLE, judge_score INT")
    assert ev.agreement_metrics(df).first()["quality_gate"] == "PASS"
    assert ev.agreement_metrics(df, min_within_1=75.0).first()["quality_gate"] == "PASS"
    assert ev.agreement_metrics(df, min_within_1=75.01).first()["quality_gate"] == "FAIL"
    empty = df.where(F.lit(False))
    assert ev.agreement_metrics(empty).first()["quality_gate"] == "FAIL"


def test_repeat_caller_edges(spark):
    schema = schema_of("interactions")
    # Made-up calls from made-up numbers.
    calls = [("a1", "+1-0", "Q", "2026-01-01 10:00:00"),   # next a2 same day later -> repeat
             ("a2", "+1-0", "Q", "2026-01-01 11:00:00"),   # a3 exactly 7 days later -> repeat
             ("a3", "+1-0", "Q", "2026-01-08 11:00:00"),   # a4 7 days + 1 s later -> not
             ("a4", "+1-0", "Q", "2026-01-15 11:00:01"),
             ("b1", "+1-1", "Q", "2026-02-01 09:00:00"),   # b2 same second -> not
             ("b2", "+1-1", "Q", "2026-02-01 09:00:00"),
             ("c1", "", "Q", "2026-02-01 09:00:00"),       # no number -> not counted
             ("d1", "+1-2", "R", "01/02/2026 09:00")]      # unreadable time -> not counted
    rows = []
    for cid, ani, queue, date in calls:
        d = dict.fromkeys(schema.fieldNames())
        d.update(Conversation_ID=cid, ANI=ani, Queue=queue, Date=date, Direction="inbound",
                 Duration=1)
        rows.append(tuple(d[f] for f in schema.fieldNames()))
    out = rep.repeat_caller_rate(spark.createDataFrame(rows, schema), 7).collect()
    assert [(r["queue"], r["calls"], r["repeat_calls"], r["repeat_rate_pct"]) for r in out] == [
        ("Q", 6, 2, 33.3)]


def test_times_replies_and_sentences_with_quotes(spark):
    from callqa.functions import replies
    from callqa.functions.text import parse_utc_time
    row = spark.createDataFrame([("2026-01-01 10:00:60", '{"a": 1, "a": 2, "Didn\'t interrupt": 4}')], "t string, r string")
    v = replies.parse_object(F.col("r"))
    assert tuple(row.select(parse_utc_time(F.col("t")), replies.int_value(v, "a"),
                            replies.int_value(v, "Didn't interrupt")).first()) == (None, 2, 4)


def test_masking_topics_and_summary_of_a_made_up_call(spark):
    from callqa.functions.registry import _masked
    from callqa.operators import offline
    from callqa.operators.redaction import mask_pii
    text = ("[t] INTERNAL: Hello, how can I help?\n[t] EXTERNAL: My name is Anna calling about an appointment.\n"
            "[t] EXTERNAL: My number is 555-010-1234, 12 Oak Street.\n[t] INTERNAL: Done.\n"
            "[t] EXTERNAL: And my bill is wrong.")
    call = spark.createDataFrame([(text,)], "t string")
    masked = call.select(mask_pii(F.col("t")), F.expr(_masked("t"))).first()
    assert masked[0] == masked[1] and "[PERSON] calling about" in masked[0]
    assert "555" not in masked[0] and "Oak" not in masked[0]
    topics, summary, short = call.select(offline.customer_topics(F.col("t")), offline.summary_reply(F.col("t")),
                                         offline.summary_reply(F.expr("left(t, 150)"))).first()
    assert topics == ["billing dispute", "appointment scheduling"]
    assert summary != short and len(summary.split()) <= 20
