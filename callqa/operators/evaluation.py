"""Judge evaluation, quality gate, code scorers and human review.

The pipeline's own scores are checked against an independent judge model and
against human reviewers. Judge replies are parsed once and joined to the
scorecards; the gate, the triage queue and the code scorers all read that one
joined table. Scorers are Column expressions, so all of them run in one projection
over the evaluation set and their results are rows of (record, scorer, value).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.functions.numeric import (DOUBLE_SCALE, half_up_ratio, mean_half_up, pct_half_up,
                                      round_half_up_int)
from callqa.functions.text import matches, strip_ws, utc_date
from callqa.operators.replies import (judge_score, judge_summary, latest_reply_per_subject,
                                      with_parsed)

REVIEW_CRITERIA = ["overall", "greeting", "empathy", "resolution", "compliance"]

# Phrases that signal agent empathy, each matched between word edges in lower-cased text.
EMPATHY_PATTERNS = [
    r"i understand",
    r"(i'm|i am) sorry",
    r"that must be",
    r"i appreciate",
    r"i can see how",
    r"frustrating",
    r"let me help",
    r"thank you for (your )?patience",
    r"i hear you",
    r"(that's|that is) (completely )?(understandable|valid)",
]

# Phrases that signal customer frustration, matched the same way.
FRUSTRATION_PATTERNS = [
    r"this is ridiculous",
    r"(i've|i have) been waiting",
    r"speak to (a |your )?(manager|supervisor)",
    r"(i'm|i am) (so )?frustrated",
    r"this is unacceptable",
    r"waste (of )?my time",
    r"cancel my",
    r"file a complaint",
]

CODE_SCORERS = ["score_accuracy", "score_inflation_check", "rubric_completeness",
                "summary_quality", "score_drift_detector"]


# ------------------------------------------------------------------ eval set

def build_eval_set(scorecards: DataFrame) -> DataFrame:
    """Evaluation records: transcript, expected overall and criterion scores, summary."""
    return scorecards.select(
        "interaction_id",
        F.col("full_transcript").alias("transcript"),
        round_half_up_int(F.col("overall_qa_score")).alias("expected_score"),
        F.col("greeting_score").alias("expected_greeting"),
        F.col("empathy_score").alias("expected_empathy"),
        F.col("resolution_score").alias("expected_resolution"),
        F.col("compliance_score").alias("expected_compliance"),
        F.col("call_summary").alias("expected_summary"))


def judge_outputs(replies: DataFrame) -> DataFrame:
    """Per call: the parsed score and summary of its latest judge reply."""
    latest = with_parsed(latest_reply_per_subject(replies, "judge"), "reply", raw=True)
    raw, v = F.col("_raw"), F.col("_v")
    return latest.select(F.col("subject_id").alias("interaction_id"),
                         judge_score(F.col("reply"), raw, v).alias("judge_score"),
                         judge_summary(F.col("reply"), raw, v).alias("judge_summary"))


def judged_calls(scorecards: DataFrame, replies: DataFrame) -> DataFrame:
    """Scorecard rows with pipeline_score (rounded overall) and judge_score."""
    return (scorecards.select("interaction_id", "overall_qa_score", "full_transcript")
            .join(judge_outputs(replies), "interaction_id", "left")
            .select("interaction_id",
                    F.round(F.col("overall_qa_score"), 0).alias("pipeline_score"),
                    "judge_score", "judge_summary", "full_transcript"))


def agreement_metrics(judged: DataFrame, min_within_1: float | None = None) -> DataFrame:
    """One row of agreement figures over rows with both scores (exact, half-up).

    The gate passes when the exact means differ by at most 1.0 and, if
    ``min_within_1`` is given, at least that percentage of calls agree within one
    point; with no judged calls it fails. Rows without both scores are masked inside
    the aggregate rather than filtered out before it, so the judge-reply parsing
    above it stays one compact projection.
    """
    both = F.col("pipeline_score").isNotNull() & F.col("judge_score").isNotNull()
    p = F.col("pipeline_score").cast("long")
    j = F.col("judge_score").cast("long")
    diff = F.abs(p - j)
    agg = judged.agg(F.count_if(both).alias("total_evaluated"),
                     F.sum(F.when(both, diff)).alias("_sd"),
                     F.count_if(both & (diff <= 1)).alias("_w1"),
                     F.count_if(both & (diff == 0)).alias("_eq"),
                     F.sum(F.when(both, p)).alias("_sp"), F.sum(F.when(both, j)).alias("_sj"))
    total = F.col("total_evaluated")
    return agg.select(
        "total_evaluated",
        half_up_ratio(F.col("_sd"), total, 2).alias("mean_absolute_error"),
        pct_half_up(F.col("_w1"), total, 1).alias("pct_within_1_point"),
        pct_half_up(F.col("_eq"), total, 1).alias("pct_exact_match"),
        half_up_ratio(F.col("_sp"), total, 2).alias("avg_pipeline_score"),
        half_up_ratio(F.col("_sj"), total, 2).alias("avg_judge_score"),
        # |mean_p - mean_j| <= 1  <=>  |sum_p - sum_j| <= n (exact, integer scores)
        F.when((total > 0) & (F.abs(F.col("_sp") - F.col("_sj")) <= total)
               & _agreement_floor(F.col("_w1"), total, min_within_1), "PASS")
        .otherwise("FAIL").alias("quality_gate"))


def _agreement_floor(within: Column, total: Column, min_pct: float | None) -> Column:
    """within / total * 100 >= min_pct, exactly (percent given to 2 decimals)."""
    if min_pct is None:
        return F.lit(True)
    return within * F.lit(10_000) >= total * F.lit(int(round(min_pct * 100)))


def quality_gate(judged: DataFrame, evaluated_at, min_within_1: float | None = None) -> DataFrame:
    """The gate row of one evaluation run."""
    m = agreement_metrics(judged, min_within_1)
    return m.select(F.lit(evaluated_at).cast("timestamp").alias("evaluated_at"), *m.columns)


def triage_queue(judged: DataFrame) -> DataFrame:
    """Calls to review: disagreement of 2+ is HIGH, 1 is LOW, no judge score is
    UNJUDGED; agreement (NONE) is left out. Largest disagreement first."""
    d = F.abs(F.col("pipeline_score") - F.col("judge_score"))
    priority = (F.when(F.col("judge_score").isNull(), "UNJUDGED")
                .when(d >= 2, "HIGH").when(d == 1, "LOW").when(d == 0, "NONE")
                .otherwise("UNJUDGED"))
    return (judged.select("interaction_id", "pipeline_score", "judge_score",
                          d.cast("double").alias("disagreement"), priority.alias("review_priority"),
                          F.substring("full_transcript", 1, 150).alias("transcript_preview"))
            .where(F.col("review_priority") != "NONE")
            .orderBy(F.col("disagreement").desc_nulls_last(), F.col("interaction_id").asc()))


# -------------------------------------------------------------- code scorers

def code_scorer_columns(score: Column, summary: Column) -> dict[str, Column]:
    """The five code scorers over an evaluation record with outputs ``score`` and
    ``summary``; each gives a BOOLEAN."""
    exp = F.col("expected_score")
    return {
        "score_accuracy": F.coalesce(F.abs(score - exp) <= 1, F.lit(False)),
        "score_inflation_check": F.coalesce(score - exp <= 1, F.lit(True)),
        "rubric_completeness": (F.col("expected_greeting").isNotNull()
                                & F.col("expected_empathy").isNotNull()
                                & F.col("expected_resolution").isNotNull()
                                & F.col("expected_compliance").isNotNull()),
        "summary_quality": F.coalesce((F.length(summary) >= 10) & ~summary.rlike(r"^[0-9]+$"),
                                      F.lit(False)),
        "score_drift_detector": F.coalesce(~score.isin(1, 5), F.lit(True)),
    }


def evaluation_records(scorecards: DataFrame, replies: DataFrame) -> DataFrame:
    """Evaluation records with the judge's score and summary as outputs."""
    outputs = judge_outputs(replies).select(
        "interaction_id", F.col("judge_score").alias("score"),
        F.col("judge_summary").alias("summary"))
    return build_eval_set(scorecards).join(outputs, "interaction_id", "left")


def scorer_results(records: DataFrame, scorers: dict[str, Column]) -> DataFrame:
    """One (interaction_id, scorer, value) row per record and scorer, from a single
    projection over the records."""
    pairs = [F.struct(F.lit(name).alias("scorer"), col.cast("boolean").alias("value"))
             for name, col in scorers.items()]
    return (records.select("interaction_id", F.explode(F.array(*pairs)).alias("r"))
            .select("interaction_id", "r.scorer", "r.value"))


def pass_rates(results: DataFrame) -> DataFrame:
    """Per scorer: records, passes and the unrounded pass rate."""
    return (results.groupBy("scorer")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.count_if(F.col("value")).alias("n_passed"))
            .select("scorer", "n_records", "n_passed",
                    F.when(F.col("n_records") > 0,
                           F.col("n_passed") / F.col("n_records")).alias("pass_rate"))
            .orderBy("scorer"))


def _signal_count(text: Column, patterns: list[str]) -> Column:
    lowered = F.lower(F.coalesce(text, F.lit("")))
    hits = [F.when(matches(lowered, r"\b" + p + r"\b"), 1).otherwise(0) for p in patterns]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return total.cast("int")


def empathy_signals(scorecards: DataFrame) -> DataFrame:
    """Empathy phrase count per call and whether the expected empathy score fits the
    range it predicts (or any phrase occurs)."""
    s = F.col("signals")
    low = F.when(s >= 3, 4).when(s >= 1, 3).otherwise(1)
    high = F.when(s >= 3, 5).when(s >= 1, 4).otherwise(2)
    e = F.coalesce(F.col("empathy_score"), F.lit(0))
    count = _signal_count(F.col("full_transcript"), EMPATHY_PATTERNS)
    return (scorecards.select("interaction_id", "empathy_score", count.alias("signals"))
            .select("interaction_id", "signals", low.alias("predicted_low"),
                    high.alias("predicted_high"),
                    (e.between(low, high) | (F.col("signals") > 0)).alias("passed")))


def frustration_signals(scorecards: DataFrame) -> DataFrame:
    """Customer frustration phrase count per call; fails strong frustration (3+)
    paired with a high expected score (4+)."""
    s = _signal_count(F.col("full_transcript"), FRUSTRATION_PATTERNS)
    exp = F.coalesce(round_half_up_int(F.col("overall_qa_score")), F.lit(0))
    return scorecards.select(
        "interaction_id", s.alias("signals"), exp.alias("expected_score"),
        (~((s >= 3) & (exp >= 4))).alias("passed"))


# ------------------------------------------------------------- human reviews

def approved_reviews(reviews: DataFrame) -> DataFrame:
    """Approved reviews with a single-digit 1-5 score, typed."""
    status = F.lower(strip_ws(F.col("status")))
    score = strip_ws(F.col("score"))
    return (reviews.where((status == "approved") & score.rlike(r"^[1-5]$"))
            .select("review_id", "interaction_id",
                    F.lower(strip_ws(F.col("reviewer"))).alias("reviewer"),
                    "criterion", score.cast("int").alias("score"), "reviewed_at"))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per (call, criterion): the latest approved review (ties: largest review_id)
    and the number of approved reviews."""
    ok = approved_reviews(reviews)
    return (ok.groupBy("interaction_id", "criterion")
            .agg(F.max(F.struct("reviewed_at", "review_id", "score")).alias("b"),
                 F.count(F.lit(1)).alias("n_reviews"))
            .select("interaction_id", "criterion", F.col("b.score").alias("human_score"),
                    F.col("b.review_id").alias("review_id"), "n_reviews"))


def latest_scorecards(scorecards: DataFrame) -> DataFrame:
    """One scorecard per call: the row with the latest evaluated_at."""
    cols = [c for c in scorecards.columns if c != "interaction_id"]
    best = F.max(F.struct("evaluated_at", *[c for c in cols if c != "evaluated_at"]))
    return (scorecards.groupBy("interaction_id").agg(best.alias("b"))
            .select("interaction_id", "b.*"))


def golden_set(scorecards: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per call and review criterion: the model expectation, replaced by the latest
    approved human score where one exists."""
    model = latest_scorecards(scorecards.select(
        "interaction_id", "evaluated_at", "overall_qa_score", "greeting_score", "empathy_score",
        "resolution_score", "compliance_score"))
    pairs = [F.struct(F.lit("overall").alias("criterion"),
                      round_half_up_int(F.col("overall_qa_score")).alias("model_score"))]
    pairs += [F.struct(F.lit(c).alias("criterion"), F.col(f"{c}_score").cast("int")
                       .alias("model_score")) for c in REVIEW_CRITERIA[1:]]
    long = model.select("interaction_id", F.explode(F.array(*pairs)).alias("p")).select(
        "interaction_id", "p.criterion", "p.model_score")
    human = latest_reviews(reviews)
    joined = long.join(human, ["interaction_id", "criterion"], "left")
    return joined.select(
        "interaction_id", "criterion",
        F.coalesce("human_score", "model_score").alias("expected_score"),
        F.when(F.col("human_score").isNotNull(), "human").otherwise("model").alias("source"),
        F.when(F.col("human_score").isNotNull(), F.col("review_id")).alias("review_id"),
        F.coalesce("n_reviews", F.lit(0)).cast("long").alias("n_reviews"))


def human_overall(reviews: DataFrame) -> DataFrame:
    """Per call: the latest approved overall human score."""
    return (latest_reviews(reviews).where(F.col("criterion") == "overall")
            .select("interaction_id", "human_score"))


def calibration_sample(scorecards: DataFrame, reviews: DataFrame, n: int = 10,
                       salt_buckets: int = 64) -> DataFrame:
    """Up to ``n`` calls per model score band (rounded overall 1-5), chosen by a hash
    of the call id, paired with the approved human overall score.

    The choice is an exact top-n by hash in two steps: first within (band, salt)
    sub-groups, then within each band over at most ``salt_buckets * n`` survivors, so
    no band (there are only five) ever lands whole in one task.
    """
    band = round_half_up_int(F.col("overall_qa_score"))
    calls = (scorecards.select("interaction_id", band.alias("score_band"))
             .where(F.col("score_band").between(1, 5))
             .dropDuplicates(["interaction_id", "score_band"])
             .withColumn("h", F.sha2(F.col("interaction_id"), 256))
             .withColumn("salt", F.abs(F.xxhash64("interaction_id")) % salt_buckets))
    w1 = Window.partitionBy("score_band", "salt").orderBy("h", "interaction_id")
    stage1 = calls.withColumn("r", F.row_number().over(w1)).where(F.col("r") <= n)
    w2 = Window.partitionBy("score_band").orderBy("h", "interaction_id")
    chosen = stage1.withColumn("r", F.row_number().over(w2)).where(F.col("r") <= n)
    return (chosen.join(human_overall(reviews), "interaction_id", "left")
            .select("interaction_id", "score_band", F.col("score_band").alias("model_score"),
                    "human_score"))


def human_model_agreement(scorecards: DataFrame, reviews: DataFrame) -> DataFrame:
    """Agreement of approved human overall scores with rounded model scores."""
    model = scorecards.where(F.col("overall_qa_score").isNotNull()).select(
        "interaction_id", round_half_up_int(F.col("overall_qa_score")).alias("m"))
    pairs = model.join(human_overall(reviews), "interaction_id", "inner")
    m = F.col("m").cast("long")
    h = F.col("human_score").cast("long")
    diff = F.abs(m - h)
    agg = pairs.agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(diff).alias("_sd"),
                    F.count_if(diff <= 1).alias("_w1"), F.count_if(diff == 0).alias("_eq"),
                    F.sum(m).alias("_sm"), F.sum(h).alias("_sh"))
    n = F.col("n_pairs")
    return agg.select(
        "n_pairs",
        half_up_ratio(F.col("_sd"), n, 2).alias("mean_absolute_error"),
        pct_half_up(F.col("_w1"), n, 1).alias("pct_within_1_point"),
        pct_half_up(F.col("_eq"), n, 1).alias("pct_exact_match"),
        half_up_ratio(F.col("_sm"), n, 2).alias("avg_model_score"),
        half_up_ratio(F.col("_sh"), n, 2).alias("avg_human_score"))


# --------------------------------------------------------------- gate history

def agreement_alerts(history: DataFrame, threshold: float = 80.0) -> DataFrame:
    """Runs whose within-1-point agreement fell below ``threshold``, with the change
    from the previous run.

    The gate history holds two runs a day, so ordering it as one window is cheap.
    """
    w = Window.orderBy("evaluated_at", "run_id")
    prev = F.lag("pct_within_1_point").over(w)
    return (history.select("run_id", "evaluated_at", "pct_within_1_point",
                           prev.alias("previous_pct"))
            .where(F.col("pct_within_1_point").isNotNull()
                   & (F.col("pct_within_1_point") < threshold))
            .select("run_id", "evaluated_at", "pct_within_1_point", "previous_pct",
                    (F.col("pct_within_1_point") - F.col("previous_pct")).alias("change"))
            .orderBy("evaluated_at", "run_id"))


SCORER_PANEL = ["safety", "empathy_check", "frustration_handling", "score_accuracy",
                "score_inflation_check", "rubric_completeness", "summary_quality"]


def latest_run_panel(history: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest runs with their scorer pass rates as whole percentages."""
    pct = [F.round(F.col(f"{s}_mean").cast("decimal(30,12)") * 100, 0).cast("int")
           .alias(f"{s}_pct") for s in SCORER_PANEL]
    return (history.orderBy(F.col("evaluated_at").desc(), F.col("run_id").desc()).limit(k)
            .select("run_id", "evaluated_at", "quality_gate", "total_evaluated", *pct))


def newest_run(history: DataFrame) -> DataFrame:
    """The newest run (latest evaluated_at, then largest run_id) as a one-row frame."""
    return (history.orderBy(F.col("evaluated_at").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "evaluated_at", "quality_gate",
                    (F.col("quality_gate") == "PASS").alias("released")))


class GateClosed(RuntimeError):
    """Raised when reports may not be released."""


def gate_status(history: DataFrame) -> DataFrame:
    """The newest run's gate; raises when the history is empty.

    Reads one row on the driver: the decision gates every report after it.
    """
    newest = newest_run(history)
    if newest.first() is None:
        raise GateClosed("No quality-gate run found: evaluate the judge before releasing reports.")
    return newest


def gated(report, history: DataFrame) -> DataFrame:
    """Return ``report()`` only when the newest run passed; otherwise raise."""
    row = newest_run(history).first()
    if row is None:
        raise GateClosed("Report withheld: no quality-gate run exists.")
    if row["quality_gate"] != "PASS":
        raise GateClosed(f"Report withheld: newest quality gate (run {row['run_id']}) is "
                         f"{row['quality_gate']}.")
    return report()


def reviewer_agreement(reviews: DataFrame) -> DataFrame:
    """How often each reviewer agrees (within one point) with the other reviewers of
    the same call and criterion.

    Each reviewer's latest approved score per (call, criterion) is compared with the
    mean of the other reviewers' scores there, taken from the group's sum and count
    (no reviewer pairs are formed). Only groups with two or more reviewers count.
    """
    ok = approved_reviews(reviews)
    latest = (ok.groupBy("reviewer", "interaction_id", "criterion")
              .agg(F.max(F.struct("reviewed_at", "review_id", "score")).alias("b"))
              .select("reviewer", "interaction_id", "criterion", F.col("b.score").alias("score")))
    groups = (latest.groupBy("interaction_id", "criterion")
              .agg(F.sum("score").alias("gs"), F.count(F.lit(1)).alias("gn"))
              .where(F.col("gn") >= 2))
    cmp = latest.join(groups, ["interaction_id", "criterion"], "inner")
    # |score - (gs - score)/(gn - 1)| <= 1  <=>  |score*(gn-1) - (gs - score)| <= gn - 1
    diff = F.abs(F.col("score") * (F.col("gn") - 1) - (F.col("gs") - F.col("score")))
    agg = cmp.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_compared"),
        F.count_if(diff <= F.col("gn") - 1).alias("_w1"),
        F.avg(diff / (F.col("gn") - 1)).alias("_mad"))
    return (agg.select("reviewer", "n_compared",
                       pct_half_up(F.col("_w1"), F.col("n_compared"), 1).alias("pct_within_1_point"),
                       F.round(F.col("_mad"), 2).alias("mean_abs_diff"))
            .orderBy(F.col("pct_within_1_point").asc(), F.col("reviewer").asc()))


def judge_bias_by_agent(judged: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Per agent: judged calls, mean pipeline and judge scores, and their gap
    (pipeline minus judge), largest over-rating first."""
    agents = scorecards.select("interaction_id", "agent_name").dropDuplicates(["interaction_id"])
    both = F.col("pipeline_score").isNotNull() & F.col("judge_score").isNotNull()
    p, j = F.col("pipeline_score").cast("long"), F.col("judge_score").cast("long")
    agg = (judged.join(agents, "interaction_id", "inner").groupBy("agent_name")
           .agg(F.count_if(both).alias("judged_calls"),
                F.sum(F.when(both, p)).alias("_sp"), F.sum(F.when(both, j)).alias("_sj"))
           .where(F.col("judged_calls") > 0))
    n = F.col("judged_calls")
    gap = F.col("_sp") - F.col("_sj")
    # Half-up away from zero on the exact gap (it may be negative).
    exact_gap = F.when(gap >= 0, half_up_ratio(gap, n, 2)).otherwise(-half_up_ratio(-gap, n, 2))
    return (agg.select("agent_name", "judged_calls",
                       half_up_ratio(F.col("_sp"), n, 2).alias("avg_pipeline_score"),
                       half_up_ratio(F.col("_sj"), n, 2).alias("avg_judge_score"),
                       (gap / n).alias("_gap"), exact_gap.alias("score_gap"))
            .select("agent_name", "judged_calls", "avg_pipeline_score", "avg_judge_score",
                    "score_gap", "_gap")
            .orderBy(F.col("_gap").desc(), F.col("agent_name").asc_nulls_last())
            .drop("_gap"))


def gate_monthly_summary(history: DataFrame) -> DataFrame:
    """Per UTC month of the gate history: runs, passed runs, pass rate (1 dp) and the
    exact mean within-1-point agreement of runs that have one (1 dp)."""
    month = F.date_trunc("month", utc_date(F.col("evaluated_at")).cast("timestamp")).cast("date")
    return (history.groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("quality_gate") == "PASS").alias("passed"),
                 pct_half_up("count_if(quality_gate = 'PASS')", "count(1)", 1).alias("pass_rate_pct"),
                 mean_half_up("pct_within_1_point", 1, DOUBLE_SCALE).alias("avg_pct_within_1_point"))
            .orderBy("month"))
