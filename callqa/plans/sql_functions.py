"""SQL function registration job: ``register_sql_functions(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callqa.functions.registry import registered_functions


def register_sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the library's SQL functions over the tables under ``root`` (the rubric
    prompt is embedded from its rubric table) and list them."""
    return registered_functions(spark, root)
