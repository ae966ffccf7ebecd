"""Model scores put on the scale of human reviewers.

The calibration is the rising function of the model's score with the smallest squared
error against human scores. Reviewed calls are first reduced to one row per model score,
so the fit sees as many rows as there are different scores, however many calls there are.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callqa.operators.evaluation import human_overall


def calibrate(scores: DataFrame, pairs: DataFrame, score: str = "model_score", human: str = "human_score") -> DataFrame:
    """Add ``calibrated_score`` to ``scores``, learned from the rows of ``pairs`` that have both
    scores. It runs in straight lines between the model scores of pairs and stays level beyond
    them. It is NULL for a NULL score, and everywhere if there is no pair."""
    counts = (pairs.where(F.col(score).isNotNull() & F.col(human).isNotNull())
              .groupBy(F.col(score).cast("double").alias("_x"))
              .agg(F.avg(human).alias("_y"), F.count("*").cast("double").alias("_n")))
    if counts.isEmpty():
        return scores.withColumn("calibrated_score", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="_x", labelCol="_y", weightCol="_n", predictionCol="_fit").fit(counts)
    # The model takes no missing scores: give them any value, and leave out what it says.
    filled = scores.withColumn("_x", F.coalesce(F.col(score).cast("double"), F.lit(0.0)))
    return (model.transform(filled).withColumn("calibrated_score", F.when(F.col(score).isNotNull(), F.col("_fit")))
            .drop("_x", "_fit"))


def human_calibrated_scores(scorecards: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per scored call the model's overall score, the latest approved human one, and the score
    that a reviewer would be expected to give."""
    calls = (scorecards.select("interaction_id", F.col("overall_qa_score").alias("model_score"))
             .join(human_overall(reviews), "interaction_id", "left"))
    return calibrate(calls, calls).select("interaction_id", "model_score", "human_score", "calibrated_score")
