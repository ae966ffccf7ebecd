"""Evaluation jobs: reply parsing, judge agreement and gate, code scorers, human
review and the gate history. Each job reads a folder of tables: ``job(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.functions.numeric import half_up_ratio
from callqa.operators import calibration
from callqa.operators import evaluation as ev
from callqa.operators import judges as jd
from callqa.operators import replies as rp
from callqa.operators.reports import agent_leaderboard as leaderboard
from callqa.session import new_work_dir, run_time
from callqa.sources.sinks import Layer, write_replace
from callqa.sources.tables import SCORER_MEAN_COLUMNS, read_table, schema_of, table_path


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# ------------------------------------------------------------------ parsers

def parse_text_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every non-empty scorecard reply."""
    return rp.parse_text_scorecards(_t(spark, root, "model_replies"))


def parse_judge_replies(spark: SparkSession, root: str) -> DataFrame:
    """Score 1-5 and summary of every judge reply."""
    return rp.parse_judge_replies(_t(spark, root, "model_replies"))


def parse_enrichment_replies(spark: SparkSession, root: str) -> DataFrame:
    """Typed audio enrichment fields of every enrichment reply."""
    return rp.parse_enrichment_replies(_t(spark, root, "model_replies"))


def criterion_columns(spark: SparkSession, root: str) -> DataFrame:
    """The five audio criterion scores of every rubric assessment reply."""
    return rp.criterion_columns(_t(spark, root, "model_replies"),
                                _t(spark, root, "rubric_criteria"))


# --------------------------------------------------------------- judge, gate

def build_eval_set(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation records of every scored call."""
    return ev.build_eval_set(_t(spark, root, "scorecards"))


def _judged(spark: SparkSession, root: str) -> DataFrame:
    return ev.judged_calls(_t(spark, root, "scorecards"), _t(spark, root, "model_replies"))


def judge_agreement_gate(spark: SparkSession, root: str, evaluated_at=None,
                         work: str | None = None, history: str | None = None) -> DataFrame:
    """Judge agreement metrics and the gate of this run.

    Judge scores are persisted once (so the gate and the triage queue of a run read
    the same values) and the run is appended to the gate history with the next run id.
    ``history`` is the folder that new runs are appended to (see ``gate_history``).
    """
    evaluated_at = evaluated_at or run_time()
    work = work or new_work_dir(spark, "judge_agreement_gate")
    judged = write_replace(_judged(spark, root), f"{work}/judge_scores")
    gate = write_replace(ev.quality_gate(judged, evaluated_at), f"{work}/gate")
    runs = gate_history(spark, root, history or f"{work}/gate_runs")
    row = gate.select(_next_run_id(runs), *gate.columns)
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in runs.schema.fields if f.name not in row.columns]
    runs.append(row.select("*", *missing), f"{work}/staging")
    return gate


def gate_history(spark: SparkSession, root: str, new_runs: str) -> Layer:
    """The gate history: the runs stored under ``root`` and those appended to the folder
    ``new_runs``. Jobs that share the folder see each other's runs."""
    return Layer(spark, schema_of("gate_runs"), new_runs, table_path(root, "gate_runs"))


def _next_run_id(runs: Layer) -> Column:
    last = runs.read().agg(F.max("run_id")).first()[0] or 0
    return F.lit(last + 1).cast("long").alias("run_id")


def review_triage_queue(spark: SparkSession, root: str, judge_scores: str | None = None) -> DataFrame:
    """Calls where pipeline and judge disagree or the judge gave no score.

    ``judge_scores`` is the folder a gate run persisted its judged calls to
    (``<work>/judge_scores`` of ``judge_agreement_gate``); reading it makes the queue
    and that run's gate use the very same judge scores. Without it the judged calls
    are derived from the stored replies.
    """
    judged = spark.read.parquet(judge_scores) if judge_scores else _judged(spark, root)
    return ev.triage_queue(judged)


def evaluation_scorer_results(spark: SparkSession, root: str) -> DataFrame:
    """Five code-scorer verdicts per evaluation record."""
    records = ev.evaluation_records(_t(spark, root, "scorecards"), _t(spark, root, "model_replies"))
    return ev.scorer_results(records, ev.code_scorer_columns(F.col("score"), F.col("summary")))


def code_scorer_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    """Pass rate of each code scorer over the evaluation set."""
    return ev.pass_rates(evaluation_scorer_results(spark, root))


def empathy_signal_check(spark: SparkSession, root: str) -> DataFrame:
    """Empathy phrases per scored transcript against the expected empathy score."""
    return ev.empathy_signals(_t(spark, root, "scorecards"))


def frustration_signal_check(spark: SparkSession, root: str) -> DataFrame:
    """Customer frustration phrases per scored transcript against the expected score."""
    return ev.frustration_signals(_t(spark, root, "scorecards"))


# ------------------------------------------------------------- human reviews

def approved_reviewer_scores(spark: SparkSession, root: str) -> DataFrame:
    """Approved reviews with a valid 1-5 score, typed."""
    return ev.approved_reviews(read_table(spark, root, "reviewer_scores", strict=True))


def apply_reviewer_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Golden evaluation set: model expectations replaced by the latest approved review."""
    return ev.golden_set(_t(spark, root, "scorecards"), _t(spark, root, "reviewer_scores"))


def calibration_sample(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Up to ``n`` calls per model score band, with their human overall score."""
    return ev.calibration_sample(_t(spark, root, "scorecards"), _t(spark, root, "reviewer_scores"), n)


def human_vs_model_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Agreement between approved human overall scores and rounded model scores."""
    return ev.human_model_agreement(_t(spark, root, "scorecards"), _t(spark, root, "reviewer_scores"))


# -------------------------------------------------------------- gate history

def agreement_alerts(spark: SparkSession, root: str, threshold: float = 80.0) -> DataFrame:
    """Gate runs whose agreement fell below ``threshold``."""
    return ev.agreement_alerts(_t(spark, root, "gate_runs"), threshold)


def latest_run_panel(spark: SparkSession, root: str) -> DataFrame:
    """The five newest gate runs with whole-percent scorer pass rates."""
    return ev.latest_run_panel(_t(spark, root, "gate_runs"), 5)


def gate_status(spark: SparkSession, root: str) -> DataFrame:
    """The newest gate run and whether reports may be released."""
    return ev.gate_status(_t(spark, root, "gate_runs"))


def gated_agent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The agent leaderboard, released only when the newest gate run passed."""
    history = _t(spark, root, "gate_runs")
    return ev.gated(lambda: leaderboard(_t(spark, root, "scorecards")), history)


def record_run_metrics(spark: SparkSession, root: str, evaluated_at=None,
                       work: str | None = None, with_judges: bool = False,
                       history: str | None = None) -> DataFrame:
    """Append this run (agreement metrics and code-scorer means) to the gate history.

    Returns the whole history. ``history`` is the folder that new runs are appended to (see
    ``gate_history``); an older history without scorer columns gains them (NULL for
    older runs). The safety, empathy and
    frustration-handling means come from the guideline judges: NULL unless
    ``with_judges`` runs them (offline rules) over the evaluation set.
    """
    evaluated_at = evaluated_at or run_time()
    work = work or new_work_dir(spark, "record_run_metrics")
    runs = gate_history(spark, root, history or f"{work}/gate_runs")
    gate = ev.quality_gate(_judged(spark, root), evaluated_at)
    # One row per code scorer (five at most) is read on the driver.
    rates = {r["scorer"]: r for r in code_scorer_pass_rates(spark, root).collect()}

    def mean_of(scorer: str):
        r = rates.get(scorer)
        if r is None or not r["n_records"]:
            return F.lit(None).cast("double")
        return half_up_ratio(F.lit(r["n_passed"]), F.lit(r["n_records"]), 4)

    means = {c: F.lit(None).cast("double") for c in SCORER_MEAN_COLUMNS}
    for scorer in ["score_accuracy", "score_inflation_check", "rubric_completeness",
                   "summary_quality"]:
        means[f"{scorer}_mean"] = mean_of(scorer)
    if with_judges:
        records = jd.with_judge_signals(
            ev.evaluation_records(_t(spark, root, "scorecards"), _t(spark, root, "model_replies")))
        verdicts = jd.judge_verdicts()
        judged_rates = records.agg(
            F.count(F.lit(1)).alias("n"),
            *[F.count_if(verdicts[name]["value"] == "yes").alias(name)
              for name in ("safety", "empathy_check", "frustration_handling")]).first()
        for name in ("safety", "empathy_check", "frustration_handling"):
            if judged_rates["n"]:
                means[f"{name}_mean"] = half_up_ratio(F.lit(judged_rates[name]),
                                                      F.lit(judged_rates["n"]), 4)
    new_row = gate.select(_next_run_id(runs), *gate.columns, *[v.alias(k) for k, v in means.items()])
    runs.append(new_row.select(*[F.col(f.name).cast(f.dataType) for f in runs.schema.fields]), f"{work}/staging")
    return runs.read()


def reviewer_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per reviewer: agreement with the other reviewers of the same calls."""
    return ev.reviewer_agreement(_t(spark, root, "reviewer_scores"))


def judge_bias_by_agent(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: how far the pipeline's scores sit above or below the judge's."""
    return ev.judge_bias_by_agent(_judged(spark, root), _t(spark, root, "scorecards"))


def gate_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pass rate and agreement of the quality-gate history."""
    return ev.gate_monthly_summary(_t(spark, root, "gate_runs"))


def human_calibrated_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every scored call with the score that a human reviewer would be expected to give."""
    return calibration.human_calibrated_scores(_t(spark, root, "scorecards"), _t(spark, root, "reviewer_scores"))
