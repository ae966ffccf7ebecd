"""Rubric scoring: prompt text and weighted scores computed in Spark.

A rubric is a small table of weighted criteria (a handful of rows per set). It is
read once on the driver to generate column expressions, so scoring a table is a
single projection with no join. Weights are carried as integers of 4 decimals, so
weighted means and the review thresholds are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callqa.functions.numeric import half_up_ratio

WEIGHT_SCALE = 10_000


def rubric_weights(rubric: DataFrame, rubric_set: str, scored: DataFrame) -> dict[str, int]:
    """category -> weight as an integer of 4 decimals, for the criteria of one rubric set
    that ``scored`` has a score column for."""
    categories = [c.removesuffix("_score") for c in scored.columns if c.endswith("_score")]
    rows = (rubric.where((F.col("rubric_set") == rubric_set) & F.col("category").isin(categories))
            .groupBy("category").agg(F.min("weight").alias("weight")).collect())
    return {r["category"]: int(round(r["weight"] * WEIGHT_SCALE)) for r in rows
            if r["weight"] is not None}


def _weighted(weights: dict[str, int], present) -> tuple[Column, Column]:
    """(sum of weight*score, sum of weight) over present criteria, as BIGINT."""
    num, den = F.lit(0).cast("long"), F.lit(0).cast("long")
    for category, w in weights.items():
        score = F.col(f"{category}_score")
        ok = present(score)
        num = num + F.when(ok, score.cast("long") * F.lit(w)).otherwise(0)
        den = den + F.when(ok, F.lit(w)).otherwise(0)
    return num, den


def text_weighted_scores(scorecards: DataFrame, rubric: DataFrame) -> DataFrame:
    """Weighted rubric score (2 dp) over non-NULL criteria and the review flag
    (unrounded score below 3.0), beside the model's own score and flag."""
    weights = rubric_weights(rubric, "text", scorecards)
    num, den = _weighted(weights, lambda s: s.isNotNull())
    return scorecards.select(
        "interaction_id",
        half_up_ratio(num, den, 2).alias("weighted_score"),
        F.when(den > 0, num < F.lit(3) * den).otherwise(F.lit(False)).alias("flagged"),
        F.col("overall_qa_score").alias("model_score"),
        F.col("requires_human_review").alias("model_flag"))


def has_violation(flags: Column) -> Column:
    """True when the flags text is a JSON array with at least one element."""
    return F.coalesce(F.json_array_length(flags) > 0, F.lit(False))


def audio_weighted_scores(enriched: DataFrame, rubric: DataFrame) -> DataFrame:
    """Weighted score over criteria scored 1-5 (0 or NULL is missing), its integer
    form, violations and the review flag (integer score <= 2 or any violation)."""
    weights = rubric_weights(rubric, "audio", enriched)
    num, den = _weighted(weights, lambda s: s.between(1, 5))
    qa = half_up_ratio(num, den, 0).cast("int")
    violation = has_violation(F.col("compliance_flags"))
    return enriched.select(
        "file_path",
        half_up_ratio(num, den, 2).alias("weighted_score"),
        qa.alias("qa_score"),
        violation.alias("has_violation"),
        (F.coalesce(qa <= 2, F.lit(False)) | violation).alias("flagged"))


def rubric_text(rubric: DataFrame) -> DataFrame:
    """One prompt block per rubric set: 'category (weight 0.15): criterion' lines in
    rubric_id order; the audio set adds its score anchors to each line."""
    line = F.concat(
        F.col("category"), F.lit(" (weight "), F.format_string("%.2f", F.col("weight")),
        F.lit("): "), F.col("criterion"),
        F.when(F.col("rubric_set") == "audio", F.concat(
            F.lit(" | 1: "), F.col("score_1_desc"), F.lit(" | 3: "), F.col("score_3_desc"),
            F.lit(" | 5: "), F.col("score_5_desc"))).otherwise(F.lit("")))
    return (rubric.groupBy("rubric_set")
            .agg(F.array_sort(F.collect_list(F.struct(F.col("rubric_id"), line.alias("l"))))
                 .alias("lines"),
                 F.count(F.lit(1)).alias("n_criteria"), F.sum("weight").alias("total_weight"))
            .select("rubric_set",
                    F.array_join(F.transform("lines", lambda x: x["l"]), "\n").alias("prompt_block"),
                    "n_criteria", "total_weight"))


SCORING_INSTRUCTIONS = (
    "You are a contact-centre quality analyst. Score the call transcript below against "
    "each rubric criterion from 1 (poor) to 5 (excellent). Reply with one JSON object with "
    "the keys <criterion>_score for every criterion, overall_score (the weighted mean, one "
    "decimal), coaching_notes (one sentence) and requires_human_review (true when the "
    "overall score is below 3.0 or a critical violation occurred).")


def rubric_block(rubric: DataFrame, rubric_set: str) -> str:
    """The prompt block of one rubric set (a rubric is a handful of rows)."""
    rows = rubric_text(rubric.where(F.col("rubric_set") == rubric_set)).limit(1).collect()
    return rows[0]["prompt_block"] if rows else ""


def scoring_requests(calls: DataFrame, rubric: DataFrame, rubric_set: str = "text",
                     transcript: str = "full_transcript", key: str = "interaction_id") -> DataFrame:
    """One scorecard request per call: instructions, the rubric block and the
    transcript. The rubric text is a literal in the projection, so attaching it to
    every call needs no join."""
    block = rubric_block(rubric, rubric_set)
    request = F.concat(F.lit(SCORING_INSTRUCTIONS + "\n\nRubric:\n" + block + "\n\nTranscript:\n"),
                       F.coalesce(F.col(transcript), F.lit("")))
    return calls.select(F.col(key).alias("subject_id"), F.lit("scorecard").alias("task"),
                        request.alias("request"))
