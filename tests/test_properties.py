"""Reply parsers never raise and never leave their ranges, whatever the text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callqa.operators import replies as rp

# Fragments of model replies; the generated replies are made up for the test.
PIECES = st.sampled_from([
    "{", "}", '"score"', ":", " ", "4.8", "10", "0", "2/5", '"summary"', '"ok"', "```json\n",
    "\n```", "Score", "'", ",", '"greeting_score"', '" 4 "', "true", "null", "[1,2]",
    '"overall_score"', "5", "café", "é", "\\", '"', "{}", "Here is:", "-3",
])
REPLIES = st.lists(st.lists(PIECES, max_size=12).map("".join), min_size=20, max_size=60)


@settings(max_examples=5, deadline=None)
@given(REPLIES)
def test_parsers_never_raise(spark, replies):
    rows = [(i, "c", "judge", r) for i, r in enumerate(replies)]
    rows += [(1000 + i, "c", "scorecard", r) for i, r in enumerate(replies)]
    rows += [(2000 + i, "p", "rubric_assessment", r) for i, r in enumerate(replies)]
    df = spark.createDataFrame(rows, "reply_id BIGINT, subject_id STRING, task STRING, reply STRING")
    judged = rp.parse_judge_replies(df).collect()
    assert all(r["judge_score"] is None or 1 <= r["judge_score"] <= 5 for r in judged)
    assert all(r["summary"] is not None for r in judged)
    cards = rp.parse_text_scorecards(df).collect()
    assert all(r["parse_ok"] or r["greeting_score"] is None for r in cards)
    enriched = rp.parse_enrichment_replies(df).where(F.col("task") == "rubric_assessment").collect()
    assert all(r["compliance_flags"] is not None and r["overall_qa_score"] is not None
               for r in enriched)


def test_literal_gate_never_changes_a_regex_result(spark):
    import random

    from callqa.functions.text import matches
    from callqa.operators.evaluation import EMPATHY_PATTERNS, FRUSTRATION_PATTERNS
    from callqa.operators.judges import UNSAFE_PATTERNS
    from callqa.operators.offline import FLAG_PATTERNS

    patterns = ([r"\b" + p + r"\b" for p in EMPATHY_PATTERNS + FRUSTRATION_PATTERNS]
                + list(FLAG_PATTERNS.values()) + UNSAFE_PATTERNS)
    words = ("i understand that must be frustrating sorry i'm i am this is ridiculous "
             "speak to a your manager supervisor waste of my time cancel my file complaint "
             "date of birth member number verify anything else have a great day thank you "
             "for calling thanks i will i'll within five business days approved sent kill "
             "threats 123-45-6789 transfer you to the escalated that's completely valid "
             "patience hear you let me help appreciate see how been waiting so").split()
    rng = random.Random(11)
    # Made-up texts: random word sequences over the phrases' vocabulary.
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(0, 25))) for _ in range(300)]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    cols = []
    for i, p in enumerate(patterns):
        cols.append((F.col("t").rlike(p) == matches(F.col("t"), p)).alias(f"c{i}"))
    row = df.select(*[F.min(c.cast("int")).alias(f"m{i}")
                      for i, c in enumerate(cols)]).first()
    assert all(v == 1 for v in row)
