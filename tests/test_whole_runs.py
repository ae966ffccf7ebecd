"""Runs over several steps: how far each recording gets, and that nothing is owed or done twice."""

from __future__ import annotations

import os

import pytest

from callqa.operators import replies as rp
from callqa.operators.answers import Model
from callqa.plans import audio, evaluation, models
from callqa.sources.tables import schema_of
from support import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recordings_go_as_far_as_they_can(spark, tmp_path, scale):
    root = data_root(scale)
    targets = {}
    for name, table in models.AUDIO_LAYERS.items():
        targets[name] = str(tmp_path / table)
        spark.read.schema(schema_of(table)).parquet(f"{root}/{table}.parquet").write.parquet(targets[name])
    rank = ["none", *models.AUDIO_LAYERS].index
    first = {r.file_path: r for r in models.process_new_recordings(spark, root, targets=targets).collect()}
    size = {name: spark.read.parquet(path).count() for name, path in targets.items()}
    assert set(first) == {r.file_path for r in audio.recording_catalog(spark, root).collect()}
    assert all(r.layer_after != "none" and rank(r.layer_after) >= rank(r.layer_before) for r in first.values())
    moved = [r for r in first.values() if r.layer_before == "none" and r.layer_after != "bronze"]
    assert moved or scale == "sf0.001"
    again = models.process_new_recordings(spark, root, targets=targets).collect()
    assert all(r.layer_before == r.layer_after == first[r.file_path].layer_after for r in again) and len(again) == len(first)
    assert size == {name: spark.read.parquet(path).count() for name, path in targets.items()}


def test_owed_requests_are_answered_once(spark, tmp_path):
    """The model is made up for the test and refuses to judge."""
    source, root = data_root("odd"), str(tmp_path)
    for table in os.listdir(source):
        if table != "model_replies.parquet":
            os.symlink(f"{source}/{table}", f"{root}/{table}")
    store = f"{root}/model_replies.parquet"
    spark.read.schema(schema_of("model_replies")).parquet(f"{source}/model_replies.parquet").write.parquet(store)

    def factory():
        return lambda tasks, requests: [(None, "refused") if t == "judge" else ("neutral", None) for t in tasks]

    owed = models.owed_model_requests(spark, root)
    n, judged = owed.count(), owed.where("task = 'judge'").count()
    answers = models.answer_owed_requests(spark, root, Model(factory, limits={"max_retries": 0}), store).collect()
    assert len(answers) == n and all((r.reply is None) != (r.error is None) for r in answers)
    left = models.owed_model_requests(spark, root).collect()
    assert len(left) == judged and {(r.task, r.last_error) for r in left} <= {("judge", "refused")}


def test_offline_answers_can_be_read(spark, tmp_path):
    source, root = data_root("odd"), str(tmp_path)
    for table in os.listdir(source):
        os.symlink(f"{source}/{table}", f"{root}/{table}")
    os.remove(f"{root}/model_replies.parquet")
    spark.createDataFrame([], schema_of("model_replies")).write.parquet(f"{root}/model_replies.parquet")
    answers = models.answer_owed_requests(spark, root, target=f"{root}/model_replies.parquet")
    assert answers.where("reply is null or error is not null").count() == 0
    assert models.owed_model_requests(spark, root).count() == 0
    cards = evaluation.parse_text_scorecards(spark, root)
    scores = [f"{c}_score" for c in rp.TEXT_CRITERIA]
    assert cards.count() and cards.where(" or ".join(f"{s} is null or {s} not between 1 and 5" for s in scores)).count() == 0
    assert evaluation.parse_judge_replies(spark, root).where("judge_score is null").count() == 0
    audio_scores = evaluation.criterion_columns(spark, root)
    assert audio_scores.count() and audio_scores.where(" or ".join(
        f"{c} not between 1 and 5" for c in audio_scores.columns if c.endswith("_score"))).count() == 0
