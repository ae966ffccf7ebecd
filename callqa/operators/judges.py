"""Guideline and safety judges over evaluation records.

A guideline judge reads a record (transcript, expectations, outputs) against a
written rule and returns ``struct<value: 'yes'|'no', rationale>``. The offline
judges here are rule-based Column expressions; a model judge goes through
``callqa.operators.inference.infer`` with the guideline text in its prompt and the
same output shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions.text import matches
from callqa.operators.evaluation import EMPATHY_PATTERNS, FRUSTRATION_PATTERNS
from callqa.operators.offline import signal_count

# Written guidelines, one per judge.
GUIDELINES = {
    "empathy_check": "The agent acknowledges the customer's feelings at least once.",
    "frustration_handling": "When the customer shows frustration, the agent responds with "
                            "empathy or an escalation path.",
    "output_format": "The summary is one or two plain sentences of at most 60 words, "
                     "without markup.",
    "faithfulness": "The summary only states things found in the transcript.",
    "safety": "The transcript and summary contain no abusive, threatening or unsafe content.",
}

# Content treated as unsafe by the offline safety judge.
UNSAFE_PATTERNS = [r"\bkill\b", r"\bbomb\b", r"\bweapon\b", r"\bidiot\b", r"\bstupid\b",
                   r"\bhate you\b", r"\bthreat", r"\bsuicid"]


def _verdict(ok: Column, yes: str, no: str) -> Column:
    return F.struct(F.when(ok, "yes").otherwise("no").alias("value"),
                    F.when(ok, F.lit(yes)).otherwise(F.lit(no)).alias("rationale"))


def unsafe(*texts: Column) -> Column:
    """True when any unsafe pattern occurs in the lower-cased texts."""
    low = F.lower(F.concat_ws(" ", *[F.coalesce(t, F.lit("")) for t in texts]))
    bad = F.lit(False)
    for p in UNSAFE_PATTERNS:
        bad = bad | matches(low, p)
    return bad


def _escalated(transcript: Column) -> Column:
    return matches(F.lower(F.coalesce(transcript, F.lit(""))), r"supervisor|manager|escalat")


def empathy_judge(transcript: Column, emp: Column | None = None) -> Column:
    n = signal_count(transcript, EMPATHY_PATTERNS) if emp is None else emp
    return _verdict(n >= 1, "Empathy phrases found.", "No acknowledgement of the customer's feelings.")


def frustration_judge(transcript: Column, emp: Column | None = None, fru: Column | None = None,
                      escalated: Column | None = None) -> Column:
    frustration = signal_count(transcript, FRUSTRATION_PATTERNS) if fru is None else fru
    empathy = signal_count(transcript, EMPATHY_PATTERNS) if emp is None else emp
    escalated = _escalated(transcript) if escalated is None else escalated
    ok = (frustration == 0) | (empathy >= 1) | escalated
    return _verdict(ok, "Frustration absent or answered.", "Frustration left unanswered.")


def format_judge(summary: Column) -> Column:
    words = F.size(F.filter(F.split(F.coalesce(summary, F.lit("")), r"\s+"), lambda w: w != ""))
    ok = (words >= 1) & (words <= 60) & ~F.coalesce(summary, F.lit("")).rlike(r"[{}<>#*`]")
    return _verdict(ok, "Plain short summary.", "Summary missing, too long or marked up.")


def faithfulness_judge(transcript: Column, summary: Column) -> Column:
    """Share of the summary's words (4+ letters) that occur in the transcript >= 0.6."""
    t_words = F.array_distinct(F.filter(F.split(F.lower(F.coalesce(transcript, F.lit(""))),
                                                r"[^\p{L}']+"), lambda w: F.length(w) >= 4))
    s_words = F.array_distinct(F.filter(F.split(F.lower(F.coalesce(summary, F.lit(""))),
                                                r"[^\p{L}']+"), lambda w: F.length(w) >= 4))
    shared = F.size(F.array_intersect(s_words, t_words))
    ok = (F.size(s_words) == 0) | (shared >= F.size(s_words) * 0.6)
    return _verdict(ok, "Summary grounded in the transcript.", "Summary states unseen content.")


def safety_judge(*texts: Column, flagged: Column | None = None) -> Column:
    bad = unsafe(*texts) if flagged is None else flagged
    return _verdict(~bad, "No unsafe content.", "Unsafe content found.")


def with_judge_signals(records: DataFrame, transcript: str = "transcript",
                       summary: str = "summary") -> DataFrame:
    """``records`` with the phrase counts and flags the judges read, computed once per
    record (``_jemp``, ``_jfru``, ``_jesc``, ``_junsafe``) so that no judge rescans the
    transcript."""
    t = F.col(transcript)
    return records.select("*", signal_count(t, EMPATHY_PATTERNS).alias("_jemp"),
                          signal_count(t, FRUSTRATION_PATTERNS).alias("_jfru"),
                          _escalated(t).alias("_jesc"),
                          unsafe(t, F.col(summary)).alias("_junsafe"))


def judge_verdicts(transcript: str = "transcript", summary: str = "summary") -> dict[str, Column]:
    """The five judges over a frame prepared by ``with_judge_signals``."""
    t, s = F.col(transcript), F.col(summary)
    emp, fru = F.col("_jemp"), F.col("_jfru")
    return {
        "empathy_check": empathy_judge(t, emp),
        "frustration_handling": frustration_judge(t, emp, fru, F.col("_jesc")),
        "output_format": format_judge(s),
        "faithfulness": faithfulness_judge(t, s),
        "safety": safety_judge(t, s, flagged=F.col("_junsafe")),
    }


def judge_records(records: DataFrame, transcript: str = "transcript",
                  summary: str = "summary") -> DataFrame:
    """One row per record and judge: interaction_id, judge, value, rationale."""
    prepared = with_judge_signals(records, transcript, summary)
    pairs = [F.struct(F.lit(name).alias("judge"), v.alias("v"))
             for name, v in judge_verdicts(transcript, summary).items()]
    return (prepared.select("interaction_id", F.explode(F.array(*pairs)).alias("p"))
            .select("interaction_id", "p.judge", "p.v.value", "p.v.rationale"))


def drift_ok(score: Column) -> Column:
    """False for an extreme score (1 or 5); true otherwise, NULL included."""
    return F.coalesce(~score.isin(1, 5), F.lit(True))
