"""Reviewer agreement against a brute-force computation over reviewer pairs, and weekly trends."""

from __future__ import annotations

import pandas as pd

from callqa.operators import reports as operators
from callqa.plans import evaluation
from support import data_root


def _brute(root: str) -> dict:
    df = pd.read_parquet(f"{root}/reviewer_scores.parquet")
    ok = df[df["status"].fillna("").str.strip().str.lower().eq("approved")
            & df["score"].fillna("").str.strip().str.fullmatch(r"[1-5]")].copy()
    ok["score"] = ok["score"].str.strip().astype(int)
    ok["reviewer"] = ok["reviewer"].str.strip().str.lower()
    ok = ok.sort_values(["reviewed_at", "review_id"]).groupby(
        ["reviewer", "interaction_id", "criterion"]).tail(1)
    out: dict = {}
    for _, g in ok.groupby(["interaction_id", "criterion"]):
        if len(g) < 2:
            continue
        for _, r in g.iterrows():
            others = g[g["reviewer"] != r["reviewer"]]["score"]
            diff = abs(r["score"] - others.mean())
            n, w, s = out.get(r["reviewer"], (0, 0, 0.0))
            out[r["reviewer"]] = (n + 1, w + (diff <= 1 + 1e-12), s + diff)
    return {k: (n, round(100 * w / n + 1e-9, 1), round(s / n, 2)) for k, (n, w, s) in out.items()}


def test_reviewer_agreement_matches_pairwise(spark):
    root = data_root("sf0.1")
    got = {r["reviewer"]: (r["n_compared"], r["pct_within_1_point"], r["mean_abs_diff"])
           for r in evaluation.reviewer_agreement(spark, root).collect()}
    want = _brute(root)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < 0.051
        assert abs(got[k][2] - want[k][2]) < 0.011


def test_weekly_change_skips_weeks_without_scores(spark):
    # Made-up scores for the test: the second week has a call but no score.
    rows = [("Ann", "2024-01-02 10:00:00", 3.0), ("Ann", "2024-01-09 10:00:00", None),
            ("Ann", "2024-01-16 10:00:00", 4.5)]
    cards = (spark.createDataFrame(rows, "agent_name string, at string, overall_qa_score double")
             .selectExpr("agent_name", "cast(at as timestamp) as evaluated_at", "overall_qa_score"))
    assert [r.change for r in operators.agent_weekly_trend(cards).collect()] == [None, None, 1.5]
