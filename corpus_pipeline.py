"""From raw documents to training tokens: five stages, each over all that the last one kept.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes each result
to the session's shared folder and reads it again for the next stage. All stages but the last
return the columns of ``documents`` and row_key, which the first stage gives to every row.
Rows are judged and kept by that key, as ids may be missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.llm import decontamination, encoding, exact_dedup, near_dedup, quality
from callqa.llm.batches import write_out
from callqa.llm.queries import good_documents, read


#: Added to the keys of rows without an id, so that of equal documents one with an id stays.
_NAMELESS = 1 << 62


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Number the rows, and store them so that the numbers stay as they are."""
    number = F.monotonically_increasing_id() + F.when(F.col("doc_id").isNull(), F.lit(_NAMELESS)).otherwise(F.lit(0))
    return write_out(docs.withColumn("row_key", number), "numbered-documents")


def _only(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose keys an operator returned as doc_id."""
    keys = found.select(F.col("doc_id").alias("row_key"))
    return docs.join(keys, "row_key", "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that don't read like those labelled as good."""
    docs = with_row_keys(docs)
    good = docs.join(good_documents(read(spark, sf_dir, "labels")), "doc_id", "left_semi").select("row_key")
    return _only(docs, quality.select_by_importance(docs, good, id_col="row_key"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return _only(docs, exact_dedup.exact_duplicates(docs, id_col="row_key").where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word phrases."""
    return _only(docs, near_dedup.near_duplicates(docs, id_col="row_key").where("kept"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote benchmark items."""
    leaks = decontamination.find_leaks(docs, read(spark, sf_dir, "benchmark"), id_col="row_key")
    keys = leaks.select(F.col("doc_id").alias("row_key")).distinct()
    return docs.join(keys, "row_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoding.encode_texts(docs, model).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark leaks", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns their token ids."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_out(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
