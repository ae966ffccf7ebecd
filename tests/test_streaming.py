"""Streams: equal to their batch counterparts, and a restart or rerun adds nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callqa.plans import audio, evaluation
from callqa.streaming import streams
from support import data_root


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_catalog_stream_restart_adds_nothing(spark, tmp_path):
    root = data_root("odd")
    target, ckpt = str(tmp_path / "cat"), str(tmp_path / "ckpt")
    first = streams.stream_recording_catalog(spark, root, target, ckpt).count()
    again = streams.stream_recording_catalog(spark, root, target, ckpt).count()
    listed = spark.read.parquet(f"{root}/recordings.parquet")
    wav = listed.where(F.lower(F.regexp_extract("path", r"([^/]*)$", 1)).endswith(".wav")).count()
    assert first == again == wav


def test_drift_stream_equals_parser(spark, tmp_path):
    root = data_root("odd")
    target, ckpt = str(tmp_path / "drift"), str(tmp_path / "ckpt")
    out = streams.stream_score_drift(spark, root, target, ckpt)
    again = streams.stream_score_drift(spark, root, target, ckpt)
    parsed = evaluation.parse_judge_replies(spark, root)
    assert again.count() == out.count() == parsed.count()
    expected = parsed.select("reply_id", "judge_score",
                             (~F.coalesce(F.col("judge_score").isin(1, 5), F.lit(False)))
                             .alias("drift_ok"))
    assert _rows(out, ["reply_id", "judge_score", "drift_ok"]) == _rows(
        expected, ["reply_id", "judge_score", "drift_ok"])


def test_enrich_stream_equals_batch(spark, tmp_path):
    root = data_root("sf0.01")
    ckpt = str(tmp_path / "ckpt")
    gold = str(tmp_path / "gold")
    spark.read.parquet(f"{root}/enriched_calls.parquet").write.parquet(gold)
    streamed = streams.stream_enrich_from_replies(spark, root, gold, ckpt)
    rerun = streams.stream_enrich_from_replies(spark, root, gold, ckpt)
    batch = audio.enrich_pending_from_replies(spark, root)
    cols = [c for c in batch.columns if c != "evaluated_at"]
    assert _rows(streamed, cols) == _rows(batch, cols)
    assert rerun.count() == streamed.count()
    total = spark.read.parquet(gold)
    assert total.count() == total.select("file_path").distinct().count() + (
        spark.read.parquet(f"{root}/enriched_calls.parquet").count()
        - spark.read.parquet(f"{root}/enriched_calls.parquet").select("file_path").distinct().count())


def test_monitor_stream_samples_half_and_checks_all(spark, tmp_path):
    root = data_root("sf0.01")
    out = streams.monitor_scores_stream(spark, root, str(tmp_path / "m"), str(tmp_path / "c"))
    n = spark.read.parquet(f"{root}/scorecards.parquet").count()
    drift = out.where(F.col("scorer") == "score_drift_detector").count()
    judged = out.where(F.col("scorer") == "guideline_empathy").count()
    assert drift == n
    assert 0.3 * n < judged < 0.7 * n
    again = streams.monitor_scores_stream(spark, root, str(tmp_path / "m"), str(tmp_path / "c"))
    assert again.count() == out.count()


def test_stitched_stream_equals_the_batch_whatever_the_order_of_files(spark, tmp_path):
    import shutil
    from callqa.operators.conversations import SILVER_COLUMNS
    from callqa.plans import text
    whole = data_root("sf0.001")
    wanted = sorted(map(str, text.silver_conversations(spark, whole).select(*SILVER_COLUMNS).collect()))
    halves = spark.read.parquet(f"{whole}/utterances.parquet").randomSplit([0.5, 0.5], seed=1)
    for order in (halves, halves[::-1]):
        root = tmp_path / str(len(list(tmp_path.iterdir())))
        root.mkdir()
        shutil.copy(f"{whole}/interactions.parquet", root)
        for half in order:
            half.write.mode("append").parquet(f"{root}/utterances.parquet")
            out = streams.stream_stitch_conversations(spark, f"file:{root}", f"{root}/out", f"{root}/progress")
        again = streams.stream_stitch_conversations(spark, f"file:{root}", f"{root}/out", f"{root}/progress")
        for rows in (out, again):
            assert sorted(map(str, rows.select(*SILVER_COLUMNS).collect())) == wanted


def test_a_late_line_moves_its_call_to_another_day(spark, tmp_path):
    """Made-up lines: a later file brings the first line of a call, with another start."""
    from callqa.sources.tables import schema_of
    root, schema = str(tmp_path), schema_of("utterances")
    line = lambda call, n, start, text: tuple({
        "interaction_id": call, "line_num": n, "transcript_start_time": start, "transcribed_text": text,
        "participant_type": "internal", "exported_at": dt.datetime(2026, 5, 1)}.get(f) for f in schema.fieldNames())
    info = schema_of("interactions")
    (spark.createDataFrame([tuple({"Conversation_ID": c}.get(f) for f in info.fieldNames()) for c in "ab"], info)
     .write.parquet(f"{root}/interactions.parquet"))
    batches = [[line("a", 2, "2026-05-02 10:00:00", "two"), line("b", 1, "2026-05-03 10:00:00", "only")],
               [line("a", 1, None, "one")], [line("a", 3, "2026-05-03 10:00:00", "three")]]
    for new, days in zip(batches, [("2026-05-02", "2026-05-03"), (None, "2026-05-03"), (None, "2026-05-03")]):
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(f"{root}/utterances.parquet")
        out = streams.stream_stitch_conversations(spark, f"file:{root}", f"{root}/out", f"{root}/progress")
        found = {r.interaction_id: (r.call_date and str(r.call_date), r.num_utterances) for r in out.collect()}
        assert out.count() == 2 and tuple(found[c][0] for c in "ab") == days
    assert found["a"][1] == 3


def test_a_broken_off_update_is_finished(spark, tmp_path):
    from callqa.sources.sinks import upsert_partitions
    schema, target, staging = "id string, n int, day string", str(tmp_path / "t"), str(tmp_path / "s")
    put = lambda rows, days, version: upsert_partitions(spark.createDataFrame(rows, schema), target, "id", "day", days, staging, version)
    put([("a", 1, "x"), ("b", 1, "x"), ("c", 1, "y")], ["x", "y"], 0)
    put([("a", 2, "y")], ["x", "y"], 1)
    # As if the job had died while it replaced partition y: some of its rows are gone.
    spark.createDataFrame([("a", 2)], "id string, n int").write.mode("overwrite").parquet(f"{target}/day=y")
    put([("a", 2, "y")], ["x", "y"], 1)
    rows = spark.read.schema(schema).parquet(target).collect()
    assert sorted(map(tuple, rows)) == [("a", 2, "y"), ("b", 1, "x"), ("c", 1, "y")]


def test_drift_stream_matches_sql(spark, tmp_path):
    from callqa.plans.sql import load
    from compare import assert_same, duck_rows, spark_rows
    from support import duck
    root = data_root("sf0.01")
    out = streams.stream_score_drift(spark, root, str(tmp_path / "d"), str(tmp_path / "c"))
    cols = ["reply_id", "interaction_id", "judge_score", "drift_ok", "requested_at"]
    assert_same(spark_rows(out.select(*cols)), duck_rows(duck(root), load("stream_score_drift")),
                ordered=False)
