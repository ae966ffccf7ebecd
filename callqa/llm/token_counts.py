"""Token counts with a digest cache: every distinct text is encoded once per tokenizer.

A text is known by the SHA-256 of its normalised form, a tokenizer by the digest of its file
and its library's version. Texts are looked up in the stored counts by both. Only texts that
are missing there are encoded, one of each group of copies, and their counts are appended for
the next run. A new tokenizer version starts a part of its own, so no count can go stale.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from importlib.metadata import version

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.llm.batches import id_and_text, small_batches, write_out
from callqa.llm.encoding import SPACE, share_model
from callqa.sources.sinks import table_exists

CACHE_SCHEMA = "digest binary, n_tokens long"
#: New texts, at about 100 bytes each in memory, up to which their digests are sent to every
#: executor and texts stay where they are. Beyond, texts are shuffled to their digests.
BROADCAST_TEXTS = 1_000_000


def _sentencepiece(path: str) -> Callable[[list[str]], list[int]]:
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]


def _tokenizers(path: str) -> Callable[[list[str]], list[int]]:
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(path)
    model.no_truncation()
    model.no_padding()
    return lambda texts: [len(model.encode(text, add_special_tokens=False).ids) for text in texts]


#: Library and counting function by the ending of a tokenizer's file.
COUNTERS = {".model": ("sentencepiece", _sentencepiece), ".json": ("tokenizers", _tokenizers)}


def _kind(path: str) -> str:
    for ending in COUNTERS:
        if path.endswith(ending):
            return ending
    raise ValueError(f"No tokenizer library for {path}; known endings are {', '.join(COUNTERS)}")


def tokenizer_version(path: str) -> str:
    """Digest of a tokenizer: its file, and the library that reads it."""
    library = COUNTERS[_kind(path)][0]
    with open(path, "rb") as file:
        return hashlib.sha256(f"{library} {version(library)}\n".encode() + file.read()).hexdigest()


def normalised(text: Column, path: str) -> Column:
    """The text as far as it decides the count: SentencePiece writes spaces as ``▁``, so that
    texts which differ in these two characters alone have the same pieces."""
    return F.replace(text, F.lit(SPACE), F.lit(" ")) if _kind(path) == ".model" else text


def _count(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = COUNTERS[_kind(name)][1](SparkFiles.get(name))
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(count(batch.column("text").to_pylist()), pa.int64())],
                ["digest", "n_tokens"])
    return run


def stored_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts of one tokenizer; runs at the same time may have stored a text twice."""
    if not table_exists(spark, folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(folder).dropDuplicates(["digest"])


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 4096,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of whole texts, without begin, end or added special tokens.

    ``tokenizer`` is a SentencePiece ``.model`` or a ``.json`` file of the tokenizers library,
    ``cache`` a folder that every executor can reach. Returns one row per document: doc_id,
    n_bytes of the text in UTF-8, n_tokens, and over_limit, whether n_tokens exceeds ``limit``.
    Null and empty texts have no tokens. Rows with repeated or null ids are all returned, each
    with the count of its own text. An empty table gives an empty result. Other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = f"{cache.rstrip('/')}/tokenizer={tokenizer_version(tokenizer)}"
    texts = id_and_text(docs, id_col, text_col).withColumn(
        "digest", F.unhex(F.sha2(normalised(F.col("text"), tokenizer), 256)))
    contents = write_out(texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")),
                         "text-digests")
    known = stored_counts(spark, folder)

    # One document stands for all copies of a text that has no count yet.
    missing = write_out(contents.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                        .join(known, "digest", "left_anti"), "texts-to-count")
    n_missing = missing.count()
    if n_missing:
        chosen = missing.hint("broadcast" if n_missing <= BROADCAST_TEXTS else "merge")
        same = (texts.digest == chosen.digest) & texts.doc_id.eqNullSafe(chosen.doc_id)
        counted = (texts.join(chosen, same, "left_semi").select("digest", "text")
                   .mapInArrow(_count(share_model(docs, tokenizer)), CACHE_SCHEMA))
        counted.write.parquet(f"{folder}/run={uuid.uuid4().hex}")
        known = stored_counts(spark, folder)
    return (contents.join(known, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
