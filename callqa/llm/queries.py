"""The corpus operators as ready-made jobs over the ``documents`` table of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.llm import (decontamination, encoding, exact_dedup, language, licenses, near_dedup, ngram_model,
                        personal_data, quality, ranked_search, secrets, token_counts)
from callqa.session import new_work_dir


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def fold(doc_id: str = "doc_id") -> Column:
    """One of five folds by the checksum of the id, for learning and testing apart."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another one but for white space, and which copy stays."""
    return exact_dedup.exact_duplicates(read(spark, sf_dir, "documents"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_dedup.near_duplicates(read(spark, sf_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from four of five folds of the table."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, docs.where(fold() != 0))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")


def good_documents(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that read like those labelled as good."""
    return quality.select_by_importance(read(spark, sf_dir, "documents"),
                                        good_documents(read(spark, sf_dir, "labels")))


def _digest(items: Column) -> Column:
    """SHA-256 of the items, joined by commas."""
    return F.sha2(F.concat_ws(",", items), 256)


def _as_text(spans: str) -> Column:
    return F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))


def _counts(spans: str, kinds: tuple[str, ...]) -> list[Column]:
    of_kind = lambda kind: F.filter(spans, lambda s: s.kind == kind)
    return [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Email and IP addresses, card and phone numbers in every document."""
    found = personal_data.find_personal_data(read(spark, sf_dir, "documents"))
    return found.select("doc_id", *_counts("certain", personal_data.KINDS),
                        _digest(_as_text("certain")).alias("base_sha256"),
                        F.concat_ws(",", _as_text("spans")).alias("spans"))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is under a language model of four of five folds."""
    docs = read(spark, sf_dir, "documents")
    found = ngram_model.score_texts(docs, fold() != 1)
    return found.select("doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that quote benchmark items, with the items."""
    return decontamination.find_leaks(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(read(spark, sf_dir, "documents"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests, with the bytes its pieces cover."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = encoding.encode_texts(read(spark, sf_dir, "documents"), model)
    covered = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(0)).cast("long")
    found = encoding.decode_texts(found.select("doc_id", "ids", covered.alias("n_bytes")), model)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), "n_bytes")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal tokens in every document."""
    found = secrets.scan_secrets(read(spark, sf_dir, "documents"))
    return found.select("doc_id", *_counts("plain", secrets.KINDS), _digest(_as_text("plain")).alias("base_sha256"),
                        F.concat_ws(",", _as_text("spans")).alias("spans"), "n_unread")


def document_token_counts(spark: SparkSession, sf_dir: str, cache: str | None = None) -> DataFrame:
    """The number of tokens of every document. Name a lasting ``cache`` folder to encode only
    texts that no earlier run has counted; without one, the counts go to a new folder."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read(spark, sf_dir, "documents"), model,
                                     cache or new_work_dir(spark, "token-counts"))


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
