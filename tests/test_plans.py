"""Physical plan properties: one scan per criterion report, no Python stage in the
reports, no cartesian product or nested-loop join anywhere in the report jobs."""

from __future__ import annotations

import pytest

from callqa.plans import audio, evaluation, reports, search, text
from support import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")

REPORT_JOBS = [reports.agent_leaderboard, reports.queue_performance, reports.coaching_opportunities,
               reports.audio_coaching_opportunities, reports.kpi_summary, reports.daily_trend,
               reports.sentiment_by_category, reports.value_distribution, reports.score_breakdown,
               reports.flagged_calls, reports.worst_scored_calls, reports.agent_weekly_trend,
               reports.audio_kpi_summary, reports.audio_agent_leaderboard,
               reports.audio_queue_performance, reports.conversation_stats,
               evaluation.review_triage_queue, evaluation.apply_reviewer_corrections,
               evaluation.human_vs_model_agreement, evaluation.evaluation_scorer_results,
               evaluation.calibration_sample, evaluation.judge_bias_by_agent,
               audio.transcription_status, audio.enrichment_status, audio.check_lineage,
               audio.check_gold, audio.pending_transcription, audio.pending_enrichment,
               search.embedding_sync_plan, text.script_lines, reports.repeat_caller_rate]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORT_JOBS, ids=lambda j: j.__name__)
def test_no_python_stage_and_no_pair_join(spark, job):
    plan = _plan(job(spark, data_root("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIR_JOINS)


@pytest.mark.parametrize("job", [reports.coaching_opportunities, reports.audio_coaching_opportunities,
                                 reports.kpi_summary, audio.check_gold, reports.value_distribution])
def test_one_scan_for_all_criteria(spark, job):
    assert _plan(job(spark, data_root("sf0.001"))).count("FileScan") == 1


def test_filters_and_columns_reach_the_scan(spark):
    from pyspark.sql import functions as F
    from callqa.sources.tables import read_table
    df = read_table(spark, data_root("sf0.001"), "scorecards").where(
        F.col("direction") == "inbound").select("agent_name", "empathy_score")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(direction), EqualTo(direction,inbound)]" in plan
    assert "ReadSchema: struct<agent_name:string,direction:string,empathy_score:int>" in plan
