"""Incremental layers and the inference contract."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callqa.operators.inference import infer
from callqa.plans import audio
from support import data_root


def test_ingest_rerun_appends_nothing(spark, tmp_path):
    root = data_root("odd")
    target = str(tmp_path / "bronze")
    spark.read.parquet(f"{root}/bronze_calls.parquet").write.parquet(target)
    first = audio.ingest_new_recordings(spark, root, target=target)
    second = audio.ingest_new_recordings(spark, root, target=target)
    assert first.count() > 0 and second.count() == 0
    paths = first.select("file_path").distinct().count()
    assert paths == first.count()
    ids = spark.read.parquet(target).select("call_id")
    assert ids.distinct().count() == ids.count() - (
        spark.read.parquet(f"{root}/bronze_calls.parquet").count()
        - spark.read.parquet(f"{root}/bronze_calls.parquet").select("call_id").distinct().count())


def test_drain_equals_single_ingest(spark):
    root = data_root("sf0.01")
    drained = audio.drain_pending_in_batches(spark, root, batch_size=7)
    single = audio.ingest_new_recordings(spark, root)
    cols = ["file_path", "filename", "agent_id", "call_duration_seconds", "file_size_bytes",
            "call_timestamp"]
    assert sorted(tuple(r) for r in drained.select(*cols).collect()) == sorted(
        tuple(r) for r in single.select(*cols).collect())
    n = single.count()
    rounds = drained.agg(F.max("round")).first()[0]
    assert rounds == (n + 6) // 7


def test_drain_goes_through_its_parts_in_order(spark, monkeypatch):
    monkeypatch.setattr(audio, "PART_ROUNDS", 3)
    drained = audio.drain_pending_in_batches(spark, data_root("sf0.01"), batch_size=5).collect()
    files = sorted((r.filename, r.file_path, r.round) for r in drained)
    assert len(files) > 15 and [f[2] for f in files] == [i // 5 + 1 for i in range(len(files))]


def test_backfill_never_adds_rows_and_keeps_known_durations(spark):
    root = data_root("odd")
    before = spark.read.parquet(f"{root}/bronze_calls.parquet")
    after = audio.backfill_recording_durations(spark, root)
    assert after.count() == before.count()
    known = before.where(F.col("call_duration_seconds").isNotNull())
    kept = after.join(known.select("call_id", F.col("call_duration_seconds").alias("d")), "call_id")
    assert kept.where(F.col("d") != F.col("call_duration_seconds")).count() == 0


def test_infer_one_request_per_row_and_isolates_failures(spark):
    def factory():
        # A fake model client, made up for the test: echoes upper-cased requests,
        # fails requests containing 'bad', and fails 'flaky' requests once.
        seen = set()

        def client(tasks, requests):
            out = []
            for r in requests:
                if "bad" in r:
                    out.append((None, "rejected"))
                elif "flaky" in r and r not in seen:
                    seen.add(r)
                    out.append((None, "timeout"))
                else:
                    out.append((r.upper(), None))
            return out
        return client

    rows = [(i, "t", f"req {i}") for i in range(20)] + [(20, "t", "bad one"), (21, "t", "flaky")]
    df = spark.createDataFrame(rows, "id INT, task STRING, request STRING").coalesce(1)
    out = {r["id"]: r for r in infer(df, "task", "request", factory, max_retries=1).collect()}
    assert len(out) == 22
    assert out[3]["reply"] == "REQ 3" and out[3]["error"] is None
    assert out[20]["reply"] is None and out[20]["error"] == "rejected"
    assert out[21]["reply"] == "FLAKY"
    with pytest.raises(Exception) as exc:
        infer(df, "task", "request", factory, max_retries=0, fail_on_error=True).collect()
    assert "requests failed" in str(exc.value)


def test_infer_sends_each_row_once(spark, tmp_path):
    log = str(tmp_path / "requests.log")

    def factory():
        # A fake model client, made up for the test, that logs every request it gets.
        def client(tasks, requests):
            with open(log, "a") as fh:
                fh.writelines(r + "\n" for r in requests)
            return [("ok", None) for _ in requests]
        return client

    df = spark.createDataFrame([(f"r{i}",) for i in range(50)], "request STRING") \
        .withColumn("task", F.lit("t")).repartition(4)
    assert infer(df, "task", "request", factory).count() == 50
    with open(log) as fh:
        sent = fh.read().split()
    assert sorted(sent) == sorted(f"r{i}" for i in range(50))


def test_read_reviewer_export_csv(spark, tmp_path):
    from callqa.operators.evaluation import approved_reviews
    from callqa.sources.tables import read_export
    path = tmp_path / "reviews.csv"
    # Made-up reviewer form export.
    path.write_text(
        "review_id,interaction_id,reviewer,criterion,score,status,comment,reviewed_at\n"
        "1,c1,Ann ,overall, 4,Approved,,2026-01-02 10:00:00\n"
        "2,c1,ann,overall,4.0,approved,,2026-01-02 11:00:00\n"
        "3,c2,bo,empathy,n/a,APPROVED ,,2026-01-03 09:00:00\n"
        "4,c2,bo,empathy,5,pending,,2026-01-03 09:00:00\n")
    rows = approved_reviews(read_export(spark, str(path), "reviewer_scores", "csv")).collect()
    assert [(r["review_id"], r["reviewer"], r["score"]) for r in rows] == [(1, "ann", 4)]


def test_score_conversations_with_a_model_backend(spark):
    from callqa.operators.answers import Model
    from callqa.plans import models

    def factory():
        # A fake model, made up for the test, answering every task in its format.
        import json

        def client(tasks, requests):
            out = []
            for t in tasks:
                if t == "scorecard":
                    card = {f"{c}_score": 4 for c in (
                        "greeting", "identity_verification", "empathy", "commitment", "branding",
                        "compliance", "resolution", "further_assistance", "closing",
                        "customer_service")}
                    card.update(overall_score=4.0, coaching_notes="Keep it up.",
                                requires_human_review=False)
                    out.append(("```json\n" + json.dumps(card) + "\n```", None))
                else:
                    out.append(({"sentiment": " Positive", "call_category": "complaint",
                                 "disposition": "routine"}.get(t, "Category: compliant"), None))
            return out
        return client

    root = data_root("sf0.001")
    gold = models.score_conversations(spark, root, model=Model(factory))
    rows = gold.collect()
    assert rows and all(r["sentiment"] == "positive" and r["call_category"] == "Complaint"
                        and r["protocol_adherence"] is None and r["greeting_score"] == 4
                        for r in rows)
    assert gold.columns == [f.name for f in spark.read.parquet(f"{root}/scorecards.parquet").schema]


def test_stored_replies_are_not_requested_again(spark, tmp_path):
    from callqa.operators.answers import Model
    from callqa.plans import models
    log = str(tmp_path / "sent.log")

    def factory():
        # A fake model, made up for the test, that logs each request it receives.
        def client(tasks, requests):
            with open(log, "a") as fh:
                fh.writelines(t + "\n" for t in tasks)
            return [("neutral" if t != "scorecard" else '{"greeting_score": 3}', None)
                    for t in tasks]
        return client

    root = data_root("sf0.001")
    store = str(tmp_path / "replies")
    first = models.score_conversations(spark, root, model=Model(factory, store=store))
    with open(log) as fh:
        sent_first = len(fh.read().split())
    assert sent_first == 5 * first.count()
    second = models.score_conversations(spark, root, model=Model(factory, store=store))
    with open(log) as fh:
        assert len(fh.read().split()) == sent_first
    assert second.count() == first.count()


def test_transcripts_come_from_stored_replies_then_from_the_model(spark, tmp_path):
    from callqa.plans import models
    root, silver = data_root("sf0.01"), str(tmp_path / "silver")
    stored = models.transcribe_pending_recordings(spark, root, target=silver)
    assert stored.count() > 0 and stored.where("length(trim(transcription)) <= 5").count() == 0
    assert models.transcribe_pending_recordings(spark, root, target=silver).count() == 0

    def factory():
        # A fake speech model, made up for the test: it repeats the path it was sent.
        def client(tasks, requests):
            return [(f"Agent: this is {path}", None) for path in requests]
        return client

    asked = models.transcribe_pending_recordings(spark, root, speech_factory=factory, target=silver).collect()
    assert asked and all(r.transcription == f"Agent: this is {r.file_path}" for r in asked)
    assert models.transcribe_pending_recordings(spark, root, speech_factory=factory, target=silver).count() == 0


def test_gate_runs_are_added_to_one_history(spark, tmp_path):
    from callqa.plans import evaluation
    root, history = data_root("sf0.01"), str(tmp_path / "runs")
    old = evaluation.gate_history(spark, root, history).read().count()
    evaluation.judge_agreement_gate(spark, root, history=history)
    out = evaluation.record_run_metrics(spark, root, history=history)
    assert out.count() == old + 2 and out.select("run_id").distinct().count() == old + 2


def test_gate_and_triage_read_the_same_judge_scores(spark, tmp_path):
    from callqa.plans import evaluation
    root = data_root("sf0.01")
    work = str(tmp_path / "run")
    gate = evaluation.judge_agreement_gate(spark, root, work=work).first()
    queue = evaluation.review_triage_queue(spark, root, judge_scores=f"{work}/judge_scores")
    derived = evaluation.review_triage_queue(spark, root)
    assert sorted(map(tuple, queue.collect())) == sorted(map(tuple, derived.collect()))
    judged = spark.read.parquet(f"{work}/judge_scores")
    both = judged.where(F.col("pipeline_score").isNotNull() & F.col("judge_score").isNotNull())
    assert gate["total_evaluated"] == both.count()
    history = evaluation.gate_history(spark, root, f"{work}/gate_runs").read()
    assert history.count() == spark.read.parquet(f"{root}/gate_runs.parquet").count() + 1


def test_record_run_metrics_appends_one_run(spark):
    from callqa.plans import evaluation
    root = data_root("sf0.01")
    before = spark.read.parquet(f"{root}/gate_runs.parquet")
    after = evaluation.record_run_metrics(spark, root, with_judges=True)
    assert after.count() == before.count() + 1
    new = after.orderBy(F.col("run_id").desc()).first()
    assert new["run_id"] == before.agg(F.max("run_id")).first()[0] + 1
    assert all(new[f"{s}_mean"] is not None for s in ("safety", "empathy_check", "score_accuracy"))
    old_ids = {r[0] for r in before.select("run_id").collect()}
    assert old_ids <= {r[0] for r in after.select("run_id").collect()}
    plain = evaluation.record_run_metrics(spark, root).orderBy(F.col("run_id").desc()).first()
    assert plain["safety_mean"] is None and plain["score_accuracy_mean"] == new["score_accuracy_mean"]


def test_layer_schema_check_keeps_latest_result_and_skips_missing_layers(spark, tmp_path):
    import shutil
    from callqa.plans import audio
    root = data_root("sf0.001")
    history = str(tmp_path / "history")
    first = audio.layer_schema_check(spark, root, history=history)
    assert {r["status"] for r in first.collect()} == {"PASS"}
    assert first.first()["pass_rate"] == 1.0
    # A copy of the tables without the gold layer, made for the test.
    partial = tmp_path / "partial"
    partial.mkdir()
    for name in ("bronze_calls", "speech_transcripts", "embedding_cache"):
        shutil.copy(f"{root}/{name}.parquet", partial / f"{name}.parquet")
    second = audio.layer_schema_check(spark, str(partial), history=history)
    statuses = {r["check"]: r["status"] for r in second.collect()}
    assert len(statuses) == first.count()
    assert all(v == "SKIP" for k, v in statuses.items() if k.startswith("enriched_calls."))
    assert second.first()["skipped"] > 0


def test_layer_reads_base_and_delta_and_appends_only_to_delta(spark, tmp_path):
    from callqa.sources.sinks import Layer
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL("k STRING, v INT")
    base = str(tmp_path / "base")
    spark.createDataFrame([("a", 1), ("b", 2)], schema).write.parquet(base)
    layer = Layer(spark, schema, str(tmp_path / "delta"), base)
    assert layer.read().count() == 2 and layer.appended().count() == 0
    added = layer.append(spark.createDataFrame([("c", 3)], schema), str(tmp_path / "stage"))
    assert [tuple(r) for r in added.collect()] == [("c", 3)]
    assert sorted(tuple(r) for r in layer.read().collect()) == [("a", 1), ("b", 2), ("c", 3)]
    assert spark.read.parquet(base).count() == 2
