"""Helpers for functions that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callqa.session import new_work_dir


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under fixed names; a null text is empty."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def text_bytes(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column, without decoding them."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut batches down, for functions whose output is much larger than their input."""
    for batch in batches:
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text, with A-Z in lower case. Words are what
    stands between space, tab, line feed, vertical tab, form feed and return."""
    words = text.lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def write_out(df: DataFrame, job: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back, so that later
    steps neither repeat the work nor depend on the executors that did it.

    Spark writes and reads up to thousands of rows of a file at once. For tables with rows of
    many megabytes, ``file_rows`` limits the rows in a file, and so the memory of a task."""
    spark: SparkSession = df.sparkSession
    path = f"{new_work_dir(spark, job)}/table.parquet"
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split batches that arrive sorted by ``key`` into one table per key value."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        starts = [0, *(np.nonzero(keys[1:] != keys[:-1])[0] + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for begin, end in zip(starts, starts[1:]):
            held.append(batch.slice(begin, end - begin))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)
