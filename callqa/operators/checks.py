"""Data-quality checks over the exports, the rubric and the audio layers.

Checks return rows, never raise: (check, status, detail)-style tables a scheduler
can store and alert on. Each check set scans its table once: every condition is a
``count_if`` inside one aggregate, turned into rows afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callqa.functions.numeric import half_up_ratio
from callqa.functions.text import normal_path, strip_ws
from callqa.operators.replies import AUDIO_CATEGORIES, AUDIO_SENTIMENTS


def _status(ok) -> F.Column:
    return F.when(ok, "PASS").otherwise("FAIL")


def check_rubric(rubric: DataFrame) -> DataFrame:
    """Per rubric set: at least 5 rows, weights summing to 1 (within 0.01), and no
    NULL criterion or score-1 / score-5 anchor."""
    agg = rubric.groupBy("rubric_set").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("weight").cast("decimal(20,6)")).alias("w"),
        F.count_if(F.col("weight").isNull()).alias("null_w"),
        F.count_if(F.col("criterion").isNull() | F.col("score_1_desc").isNull()
                   | F.col("score_5_desc").isNull()).alias("missing"))
    weight_ok = (F.col("null_w") == 0) & (F.abs(F.col("w") - F.lit(1)) <= F.lit(0.01))
    rows = F.array(
        F.struct(F.lit("row_count").alias("check"), _status(F.col("n") >= 5).alias("status"),
                 F.concat(F.col("n").cast("string"), F.lit(" criteria")).alias("detail")),
        F.struct(F.lit("weight_sum").alias("check"), _status(weight_ok).alias("status"),
                 F.concat(F.lit("weights sum to "), F.coalesce(F.col("w").cast("string"),
                                                               F.lit("NULL"))).alias("detail")),
        F.struct(F.lit("required_fields").alias("check"),
                 _status(F.col("missing") == 0).alias("status"),
                 F.concat(F.col("missing").cast("string"),
                          F.lit(" rows missing text or anchors")).alias("detail")))
    return agg.select("rubric_set", F.explode(rows).alias("c")).select(
        "rubric_set", "c.check", "c.status", "c.detail")


def check_lineage(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Layers shrink in order (bronze >= silver >= gold distinct paths) and no lower
    layer holds paths its upper layer lacks."""
    def tag(df: DataFrame, layer: str) -> DataFrame:
        return df.select(normal_path(F.col("file_path")).alias("p"),
                         *[F.lit(1 if t == layer else 0).alias(t) for t in ("b", "s", "g")])

    # One shuffle: every layer's paths, tagged, grouped once by path; each path's
    # layer membership then gives all four figures in one more (global) aggregate.
    tagged = (tag(bronze, "b").unionByName(tag(silver, "s")).unionByName(tag(gold, "g"))
              .where(F.col("p").isNotNull())
              .groupBy("p").agg(F.max("b").alias("b"), F.max("s").alias("s"), F.max("g").alias("g")))
    agg = tagged.agg(F.sum("b").alias("nb"), F.sum("s").alias("ns"), F.sum("g").alias("ng"),
                     F.count_if((F.col("s") == 1) & (F.col("b") == 0)).alias("so"),
                     F.count_if((F.col("g") == 1) & (F.col("s") == 0)).alias("go"))
    nb, ns, ng = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("nb", "ns", "ng"))
    rows = F.array(
        F.struct(F.lit("bronze_ge_silver").alias("check"), (nb - ns).alias("value")),
        F.struct(F.lit("silver_ge_gold").alias("check"), (ns - ng).alias("value")),
        F.struct(F.lit("silver_orphans").alias("check"), F.col("so").cast("long").alias("value")),
        F.struct(F.lit("gold_orphans").alias("check"), F.col("go").cast("long").alias("value")))
    out = agg.select(F.explode(rows).alias("c")).select("c.check", "c.value")
    ok = F.when(F.col("check").endswith("orphans"), F.col("value") == 0).otherwise(F.col("value") >= 0)
    return out.select("check", "value", _status(ok).alias("status"))


def check_gold(gold: DataFrame) -> DataFrame:
    """Label, score and transcript checks over the enriched calls, one scan."""
    sentiment, category, score = F.col("sentiment"), F.col("call_category"), F.col("overall_qa_score")
    conditions = [
        ("null_sentiment", sentiment.isNull()),
        ("null_category", category.isNull()),
        ("null_or_zero_score", score.isNull() | (score == 0)),
        ("invalid_sentiment", sentiment.isNotNull() & ~sentiment.isin(*AUDIO_SENTIMENTS, "Unknown")),
        ("invalid_category", category.isNotNull() & ~category.isin(*AUDIO_CATEGORIES, "Other")),
        ("score_out_of_range", (score > 0) & ((score < 1) | (score > 5))),
        ("short_transcript", F.col("transcription").isNull()
         | (F.length(strip_ws(F.col("transcription"))) < 10)),
    ]
    aggs = [F.count_if(cond).alias(name) for name, cond in conditions]
    aggs.append(F.count(category).alias("__present"))
    agg = gold.agg(*aggs)
    pairs = [F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("failing_rows"))
             for name, _ in conditions]
    pairs.append(F.struct(F.lit("categories_present").alias("check"),
                          F.when(F.col("__present") == 0, 1).otherwise(0).cast("long")
                          .alias("failing_rows")))
    return (agg.select(F.explode(F.array(*pairs)).alias("c"))
            .select("c.check", "c.failing_rows",
                    F.when(F.col("c.failing_rows") == 0, "PASS").otherwise("FAIL").alias("status")))


def profile_exports(utterances: DataFrame, interactions: DataFrame, utterance_columns: int,
                    interaction_columns: int) -> DataFrame:
    """Rows, columns, missing keys, distinct queues and agents and lines per call of
    the two raw exports."""
    u = utterances.agg(
        F.lit("utterances").alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(utterance_columns).alias("n_columns"),
        F.count_if(F.col("interaction_id").isNull()).alias("null_keys"),
        F.lit(None).cast("long").alias("distinct_queues"),
        F.count_distinct("internal_participants").alias("distinct_agents"),
        half_up_ratio(F.count(F.lit(1)), F.count_distinct("interaction_id"), 2)
        .alias("avg_lines_per_call"))
    i = interactions.agg(
        F.lit("interactions").alias("table_name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(interaction_columns).alias("n_columns"),
        F.count_if(F.col("Conversation_ID").isNull()).alias("null_keys"),
        F.count_distinct("Queue").alias("distinct_queues"),
        F.count_distinct(F.when(F.col("Users") != "", F.col("Users"))).alias("distinct_agents"),
        F.lit(None).cast("double").alias("avg_lines_per_call"))
    return u.unionByName(i)


def schema_checks(layers: dict[str, DataFrame], contracts: dict[str, str]) -> DataFrame:
    """Per layer and required column: PASS when present with the declared type, FAIL
    when missing or retyped, SKIP when the layer itself is absent (None)."""
    rows = []
    for layer, ddl in contracts.items():
        df = layers.get(layer)
        required = T.StructType.fromDDL(ddl)
        have = {} if df is None else {f.name: f.dataType.simpleString() for f in df.schema.fields}
        for f in required.fields:
            check = f"{layer}.{f.name}"
            if df is None:
                rows.append((check, layer, "SKIP", "layer table not found"))
            elif f.name not in have:
                rows.append((check, layer, "FAIL", "column missing"))
            elif have[f.name] != f.dataType.simpleString():
                rows.append((check, layer, "FAIL",
                             f"type {have[f.name]}, expected {f.dataType.simpleString()}"))
            else:
                rows.append((check, layer, "PASS", f.dataType.simpleString()))
    return rows
