"""Quality reports over the text scorecards and the enriched audio calls.

Every report is one aggregate (Spark combines partial sums map-side before the
shuffle, so a hot agent or queue costs one row per partition, not one per call)
followed, where the report is ordered, by a sort of the small aggregated result.
Criterion reports read the table once and turn criteria into rows with
an exploded array of structs rather than scanning once per criterion. Means are exact and rounded
half-up (see ``callqa.functions.numeric``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callqa.functions.numeric import DOUBLE_SCALE, half_up_ratio, mean_half_up, pct_half_up
from callqa.functions.text import parse_utc_time, utc_date, word_count

# Text scorecard criteria shown on the coaching report, with their labels.
TEXT_COACHING_CRITERIA = [
    ("greeting_score", "Greeting"),
    ("identity_verification_score", "Identity Verification"),
    ("empathy_score", "Empathy"),
    ("compliance_score", "Compliance"),
    ("resolution_score", "Resolution"),
]

# Audio criteria and their labels.
AUDIO_COACHING_CRITERIA = [
    ("greeting_score", "Greeting & ID"),
    ("empathy_score", "Empathy"),
    ("accuracy_score", "Accuracy"),
    ("escalation_score", "Escalation"),
    ("compliance_score", "Compliance"),
]

# Coaching bands for audio calls, as (upper bound of the mean, label), tested in order.
AUDIO_COACHING_BANDS = [
    (2.0, "URGENT - Immediate coaching required"),
    (3.0, "WARNING - Coaching recommended"),
    (3.5, "MONITOR - Room for improvement"),
]

# Text coaching bands: URGENT below 2.5, COACH below 3.5.
TEXT_COACHING_BANDS = [(2.5, "URGENT"), (3.5, "COACH")]


def _mean2(c: str) -> Column:
    return mean_half_up(c, 2)


def _dmean(c: str, dp: int) -> Column:
    return mean_half_up(c, dp, DOUBLE_SCALE)


def agent_leaderboard(scorecards: DataFrame) -> DataFrame:
    """Per agent: calls, mean/min/max score, criterion means and flagged calls, best first."""
    agg = scorecards.groupBy("agent_name").agg(
        F.count(F.lit(1)).alias("calls_evaluated"),
        _dmean("overall_qa_score", 2).alias("avg_score"),
        F.min("overall_qa_score").alias("min_score"),
        F.max("overall_qa_score").alias("max_score"),
        _mean2("greeting_score").alias("avg_greeting"),
        _mean2("identity_verification_score").alias("avg_id_verify"),
        _mean2("empathy_score").alias("avg_empathy"),
        _mean2("compliance_score").alias("avg_compliance"),
        _mean2("resolution_score").alias("avg_resolution"),
        F.count_if(F.col("requires_human_review")).alias("flagged_calls"))
    return agg.orderBy(F.col("avg_score").desc_nulls_last(), F.col("agent_name").asc_nulls_last())


def queue_performance(scorecards: DataFrame) -> DataFrame:
    """Per queue: calls, mean score and empathy, excellent / poor counts, flagged calls."""
    s = F.col("overall_qa_score")
    agg = scorecards.groupBy("queue").agg(
        F.count(F.lit(1)).alias("total_calls"),
        _dmean("overall_qa_score", 2).alias("avg_score"),
        _mean2("empathy_score").alias("avg_empathy"),
        F.count_if(s >= 4).alias("excellent_calls"),
        F.count_if(s < 3).alias("poor_calls"),
        F.count_if(F.col("requires_human_review")).alias("flagged"))
    return (agg.select("queue", "total_calls", "avg_score", "avg_empathy", "excellent_calls",
                       pct_half_up("excellent_calls", "total_calls", 1).alias("pct_excellent"),
                       "poor_calls", "flagged")
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("queue").asc_nulls_last()))


def _criterion_sums(df: DataFrame, group: list[str], criteria: list[tuple[str, str]]) -> DataFrame:
    """One scan: per group, the sum and count of each criterion; then one row per
    (group, criterion) by exploding an array of per-criterion structs."""
    aggs = []
    for col, _ in criteria:
        aggs.append(F.sum(F.col(col).cast("long")).alias(f"{col}__s"))
        aggs.append(F.count(col).alias(f"{col}__n"))
    wide = df.groupBy(*group).agg(*aggs)
    pairs = [F.struct(F.lit(label).alias("criterion"), F.col(f"{col}__s").alias("s"),
                      F.col(f"{col}__n").alias("n")) for col, label in criteria]
    return (wide.select(*group, F.explode(F.array(*pairs)).alias("p"))
            .select(*group, "p.criterion", "p.s", "p.n")
            .where(F.col("n") > 0))


def _band(s: Column, n: Column, bands: list[tuple[float, str]]) -> Column:
    """Label of the first band whose bound exceeds the exact mean s/n (integer test)."""
    expr = None
    for bound, label in bands:
        # mean < bound  <=>  s * 10 < bound * 10 * n (bounds have one decimal)
        test = s * F.lit(10) < F.lit(int(round(bound * 10))) * n
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr


def _coaching(df: DataFrame, group: str, criteria, bands, label_col: str) -> DataFrame:
    long = _criterion_sums(df, [group], criteria)
    top = bands[-1][0]
    return (long.where(F.col("s") * F.lit(10) < F.lit(int(round(top * 10))) * F.col("n"))
            .select(group, "criterion",
                    half_up_ratio("s", "n", 2).alias("avg_criterion_score"),
                    _band(F.col("s"), F.col("n"), bands).alias(label_col),
                    (F.col("s") / F.col("n")).alias("_m"))
            .orderBy(F.col("_m").asc(), F.col(group).asc_nulls_last(), F.col("criterion").asc())
            .drop("_m"))


def coaching_opportunities(scorecards: DataFrame) -> DataFrame:
    """Agent x criterion pairs with a mean text score below 3.5, worst first."""
    return _coaching(scorecards, "agent_name", TEXT_COACHING_CRITERIA, TEXT_COACHING_BANDS,
                     "action_needed")


def audio_coaching_opportunities(enriched: DataFrame) -> DataFrame:
    """Agent x criterion pairs of audio calls with a mean below 3.5 (zeros count)."""
    return _coaching(enriched, "agent_id", AUDIO_COACHING_CRITERIA, AUDIO_COACHING_BANDS,
                     "coaching_priority")


def coaching_effect(scorecards: DataFrame) -> DataFrame:
    """Per agent and criterion that ever fell below the coaching line: the mean score up to the
    end of the first such week, and the mean of all later scores.

    Calls are summed up by week first, so the running sums of a pair cover weeks, not calls."""
    day = utc_date(F.col("evaluated_at"))
    weekly = _criterion_sums(scorecards.withColumn("week", F.trunc(day, "week")), ["agent_name", "week"],
                             TEXT_COACHING_CRITERIA)
    pair = Window.partitionBy("agent_name", "criterion")
    so_far = pair.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = TEXT_COACHING_BANDS[-1][0]
    flagged = (weekly.withColumns({"s1": F.sum("s").over(so_far), "n1": F.sum("n").over(so_far),
                                   "s2": F.sum("s").over(pair), "n2": F.sum("n").over(pair)})
               .where(F.col("s1") * 10 < F.col("n1") * int(line * 10))
               .groupBy("agent_name", "criterion")
               .agg(F.min(F.struct("week", "s1", "n1", (F.col("s2") - F.col("s1")).alias("s2"),
                                   (F.col("n2") - F.col("n1")).alias("n2"))).alias("first"))
               .select("agent_name", "criterion", "first.*"))
    gain = "CAST(s2 AS DECIMAL(38,0)) * n1 - CAST(s1 AS DECIMAL(38,0)) * n2"
    return flagged.select(
        "agent_name", "criterion", F.col("week").alias("flagged_week"), F.col("n1").alias("scores_before"),
        half_up_ratio("s1", "n1", 2).alias("avg_before"), F.col("n2").alias("scores_after"),
        half_up_ratio("s2", "n2", 2).alias("avg_after"),
        (F.expr(f"sign({gain})") * half_up_ratio(f"abs({gain})", "CAST(n1 AS DECIMAL(38,0)) * n2", 2)).alias("change"))


def kpi_summary(scorecards: DataFrame) -> DataFrame:
    """Headline KPIs of the text scorecards (one row)."""
    return scorecards.agg(
        F.count(F.lit(1)).alias("total_calls_evaluated"),
        _dmean("overall_qa_score", 2).alias("avg_qa_score"),
        F.count_if(F.col("requires_human_review")).alias("flagged_for_review"),
        pct_half_up("count_if(requires_human_review)", "count(1)", 1).alias("pct_flagged"),
        _mean2("greeting_score").alias("avg_greeting"),
        _mean2("identity_verification_score").alias("avg_identity_check"),
        _mean2("empathy_score").alias("avg_empathy"),
        _mean2("compliance_score").alias("avg_compliance"),
        _mean2("resolution_score").alias("avg_resolution"),
        _dmean("greeting_adherence", 3).alias("avg_script_adherence"))


def text_scoring_summary(scorecards: DataFrame) -> DataFrame:
    """One-row health summary of a scorecard table after a scoring run."""
    return scorecards.agg(
        F.count(F.lit(1)).alias("total_scored"),
        F.count("greeting_score").alias("scores_parsed_ok"),
        _dmean("overall_qa_score", 2).alias("avg_overall_qa"),
        _dmean("greeting_adherence", 3).alias("avg_greeting_adherence"),
        F.count_if(F.col("requires_human_review")).alias("flagged_for_review"))


def flagged_calls(scorecards: DataFrame) -> DataFrame:
    """Calls flagged for review, lowest score first, then newest."""
    cols = ["interaction_id", "agent_name", "queue", "overall_qa_score", "sentiment",
            "coaching_notes", "greeting_score", "identity_verification_score", "empathy_score",
            "compliance_score", "resolution_score", "call_summary", "evaluated_at"]
    return (scorecards.where(F.col("requires_human_review"))
            .select(*cols)
            .orderBy(F.col("overall_qa_score").asc_nulls_last(), F.col("evaluated_at").desc(),
                     F.col("interaction_id").asc()))


def worst_scored_calls(scorecards: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` lowest-scored calls (a top-k, planned as TakeOrderedAndProject)."""
    cols = ["interaction_id", "agent_name", "queue", "sentiment", "call_category", "disposition",
            "protocol_adherence", "overall_qa_score", "greeting_score", "empathy_score",
            "resolution_score", "requires_human_review", "call_summary", "coaching_notes"]
    return (scorecards.where(F.col("overall_qa_score").isNotNull())
            .orderBy(F.col("overall_qa_score").asc(), F.col("interaction_id").asc())
            .limit(k).select(*cols))


def score_breakdown(scorecards: DataFrame, dimensions: list[str], metric: str,
                    where: Column | None = None, min_calls: int = 5, top_n: int = 10,
                    lowest: bool = True) -> DataFrame:
    """An analyst's question: mean of ``metric`` by ``dimensions``, filtered, with a
    minimum group size, keeping the ``top_n`` lowest (or highest) groups."""
    df = scorecards if where is None else scorecards.where(where)
    agg = (df.groupBy(*dimensions)
           .agg(F.count(F.lit(1)).alias("calls"), F.count(metric).alias("_n"),
                F.avg(F.col(metric).cast("double")).alias("_m"),
                mean_half_up(metric, 2,
                             0 if _is_integral(df, metric) else DOUBLE_SCALE).alias("avg_metric"))
           .where((F.col("calls") >= min_calls) & (F.col("_n") > 0)))
    order = F.col("_m").asc() if lowest else F.col("_m").desc()
    return (agg.orderBy(order, *[F.col(d).asc_nulls_last() for d in dimensions])
            .limit(top_n).select(*dimensions, "calls", "avg_metric"))


def _is_integral(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("integer", "long", "short", "byte")


# ---------------------------------------------------------------- audio reports

def audio_scoring_summary(enriched: DataFrame) -> DataFrame:
    """One row: rows, mean score, positive and flagged calls, distinct categories."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_rows"),
        _dmean("overall_qa_score", 2).alias("avg_qa_score"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive_calls"),
        F.count_if(F.col("requires_human_review")).alias("flagged_for_review"),
        F.count_distinct("call_category").alias("unique_categories"))


def daily_trend(enriched: DataFrame) -> DataFrame:
    """Per UTC evaluation date: calls, mean score, excellent, poor, flagged; newest first."""
    s = F.col("overall_qa_score")
    return (enriched.groupBy(utc_date(F.col("evaluated_at")).alias("eval_date"))
            .agg(F.count(F.lit(1)).alias("calls_evaluated"),
                 _dmean("overall_qa_score", 2).alias("avg_score"),
                 F.count_if(s >= 4).alias("excellent_calls"),
                 F.count_if(s < 3).alias("poor_calls"),
                 F.count_if(F.col("requires_human_review")).alias("flagged_calls"))
            .orderBy(F.col("eval_date").desc_nulls_last()))


def sentiment_by_category(enriched: DataFrame) -> DataFrame:
    """Call count and mean score per (category, sentiment) pair."""
    return (enriched.groupBy("call_category", "sentiment")
            .agg(F.count(F.lit(1)).alias("call_count"),
                 _dmean("overall_qa_score", 2).alias("avg_qa_score"))
            .orderBy(F.col("call_category").asc_nulls_last(), F.col("sentiment").asc_nulls_last()))


def value_distribution(df: DataFrame, dimensions: list[str]) -> DataFrame:
    """Counts per distinct value of each dimension column, largest first.

    One scan and one aggregate for all dimensions: each row is expanded to one
    (dimension, value) pair per dimension before grouping.
    """
    pairs = [F.struct(F.lit(i).alias("o"), F.lit(d).alias("dimension"),
                      F.col(d).cast("string").alias("value")) for i, d in enumerate(dimensions)]
    return (df.select(F.explode(F.array(*pairs)).alias("p"))
            .groupBy("p.o", "p.dimension", "p.value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("o"), F.col("n").desc(), F.col("value").asc_nulls_last())
            .select("dimension", "value", "n"))


def longest_recordings(bronze: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` ingested recordings with the longest duration."""
    return (bronze.where(F.col("call_duration_seconds").isNotNull())
            .orderBy(F.col("call_duration_seconds").desc(), F.col("file_path").asc(),
                     F.col("call_id").asc())
            .limit(k)
            .select("call_id", "filename", "file_path", "agent_id", "call_duration_seconds"))


def latest_transcripts(transcripts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently transcribed recordings with a 120-character preview."""
    return (transcripts.where(F.col("transcribed_at").isNotNull())
            .orderBy(F.col("transcribed_at").desc(), F.col("file_path").asc(),
                     F.col("call_id").asc())
            .limit(k)
            .select("filename", "agent_id", word_count(F.col("transcription")).alias("word_count"),
                    F.substring("transcription", 1, 120).alias("transcription_preview"),
                    "transcribed_at"))


def agent_weekly_trend(scorecards: DataFrame) -> DataFrame:
    """Per agent and week (Monday of the UTC evaluation date): calls, exact mean
    overall score (2 dp) and the change from the agent's previous scored week.

    The window runs over the weekly aggregate, so a busy agent contributes one row
    per week to it, never one per call.
    """
    from pyspark.sql import Window

    week = F.date_trunc("week", utc_date(F.col("evaluated_at")).cast("timestamp")).cast("date")
    weekly = (scorecards.groupBy("agent_name", week.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("calls"),
                   _dmean("overall_qa_score", 2).alias("avg_score")))
    w = Window.partitionBy("agent_name").orderBy("week_start")
    prev = F.last("avg_score", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (weekly.select("agent_name", "week_start", "calls", "avg_score",
                          F.round(F.col("avg_score") - prev, 2).alias("change"))
            .orderBy(F.col("agent_name").asc_nulls_last(), F.col("week_start").asc_nulls_last()))


AUDIO_CRITERIA = ["greeting", "empathy", "accuracy", "escalation", "compliance"]


def _audio_criterion_means() -> list[Column]:
    return [_mean2(f"{c}_score").alias(f"avg_{c}") for c in AUDIO_CRITERIA]


def audio_kpi_summary(enriched: DataFrame) -> DataFrame:
    """Headline KPIs of the enriched audio calls (one row)."""
    return enriched.agg(
        F.count(F.lit(1)).alias("total_calls_evaluated"),
        _dmean("overall_qa_score", 2).alias("avg_qa_score"),
        F.count_if(F.col("requires_human_review")).alias("flagged_for_review"),
        pct_half_up("count_if(requires_human_review)", "count(1)", 1).alias("pct_flagged"),
        *_audio_criterion_means())


def audio_agent_leaderboard(enriched: DataFrame) -> DataFrame:
    """Per audio agent: calls, mean / min / max score, criterion means, flagged
    calls; best first (ties by agent id)."""
    agg = enriched.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("calls_evaluated"),
        _dmean("overall_qa_score", 2).alias("avg_score"),
        F.min("overall_qa_score").alias("min_score"),
        F.max("overall_qa_score").alias("max_score"),
        *_audio_criterion_means(),
        F.count_if(F.col("requires_human_review")).alias("flagged_calls"))
    return agg.orderBy(F.col("avg_score").desc_nulls_last(), F.col("agent_id").asc_nulls_last())


def audio_flagged_calls(enriched: DataFrame) -> DataFrame:
    """Audio calls flagged for review, lowest score first, then newest."""
    cols = ["call_id", "agent_id", "queue_type", "overall_qa_score",
            *[f"{c}_score" for c in AUDIO_CRITERIA], "compliance_flags", "coaching_notes",
            "evaluated_at", "file_path"]
    return (enriched.where(F.col("requires_human_review")).select(*cols)
            .orderBy(F.col("overall_qa_score").asc_nulls_last(), F.col("evaluated_at").desc(),
                     F.col("file_path").asc()))


def audio_queue_performance(enriched: DataFrame) -> DataFrame:
    """Per queue type: calls, mean score, criterion means, flagged calls and the
    share of excellent (>= 4) calls."""
    s = F.col("overall_qa_score")
    agg = enriched.groupBy("queue_type").agg(
        F.count(F.lit(1)).alias("total_calls"),
        _dmean("overall_qa_score", 2).alias("avg_score"),
        *_audio_criterion_means(),
        F.count_if(F.col("requires_human_review")).alias("flagged_calls"),
        F.count_if(s >= 4).alias("_excellent"))
    return (agg.select("queue_type", "total_calls", "avg_score",
                       *[f"avg_{c}" for c in AUDIO_CRITERIA], "flagged_calls",
                       pct_half_up("_excellent", "total_calls", 1).alias("pct_excellent"))
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("queue_type").asc_nulls_last()))


def queue_handle_time_quality(scorecards: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per queue of the scored calls: calls matched to their metadata, exact mean
    handle time (whole seconds) and exact mean overall score (2 dp), to see whether
    longer calls score better. Metadata repeated in the export counts once per call."""
    meta = (interactions.where(F.col("Conversation_ID").isNotNull())
            .groupBy(F.col("Conversation_ID").alias("interaction_id"))
            .agg(F.min("Total_Handle").alias("handle")))
    joined = scorecards.select("interaction_id", "queue", "overall_qa_score").join(
        meta, "interaction_id", "inner")
    return (joined.groupBy("queue")
            .agg(F.count(F.lit(1)).alias("calls"),
                 mean_half_up("handle", 0).alias("avg_handle_seconds"),
                 _dmean("overall_qa_score", 2).alias("avg_score"))
            .orderBy(F.col("queue").asc_nulls_last()))


def repeat_caller_rate(interactions: DataFrame, days: int = 7) -> DataFrame:
    """Per queue: calls with a caller number and start time, how many were followed by
    another call from the same number within ``days`` days, and that share (1 dp).

    No caller's calls are paired with each other and no caller is ordered as one
    group: calls are bucketed by (caller, UTC day), each bucket keeps only its first
    and last start time, and each call probes the ``days + 1`` buckets from its own
    day on. Middle buckets settle it by existing; the first and last compare times.
    """
    call = F.min(F.struct(F.col("Date"), F.col("ANI"), F.col("Queue")))
    calls = (interactions.where(F.col("Conversation_ID").isNotNull())
             .groupBy(F.col("Conversation_ID").alias("interaction_id")).agg(call.alias("c"))
             .select("interaction_id", F.col("c.ANI").alias("ani"), F.col("c.Queue").alias("queue"),
                     parse_utc_time(F.col("c.Date")).alias("t"))
             .where(F.col("t").isNotNull() & F.col("ani").isNotNull() & (F.col("ani") != ""))
             .withColumn("day", F.floor(F.unix_micros("t") / F.lit(86_400_000_000))))
    buckets = calls.groupBy("ani", "day").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    probes = calls.select("interaction_id", "queue", "ani", "t", "day",
                          F.explode(F.sequence(F.lit(0), F.lit(days))).alias("k"))
    hit = (F.when(F.col("k") == 0, F.col("last_t") > F.col("t"))
           .when(F.col("k") == days,
                 F.unix_micros("first_t") <= F.unix_micros("t") + F.lit(days * 86_400_000_000))
           .otherwise(F.col("first_t").isNotNull()))
    joined = probes.join(buckets.withColumnRenamed("day", "bday"),
                         (probes["ani"] == buckets["ani"]) & (probes["day"] + probes["k"] == F.col("bday")),
                         "left").select("interaction_id", "queue", F.coalesce(hit, F.lit(False)).alias("hit"))
    per_call = joined.groupBy("interaction_id", "queue").agg(F.max(F.col("hit").cast("int")).alias("r"))
    return (per_call.groupBy("queue")
            .agg(F.count(F.lit(1)).alias("calls"), F.sum("r").cast("long").alias("repeat_calls"))
            .select("queue", "calls", "repeat_calls",
                    pct_half_up("repeat_calls", "calls", 1).alias("repeat_rate_pct"))
            .orderBy(F.col("queue").asc_nulls_last()))
