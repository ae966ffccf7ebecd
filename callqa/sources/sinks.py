"""Table writers.

Layer tables are Parquet folders. Updates never rewrite a table in place while it is
being read: a changed table is written as a new version folder, and appends add
files next to the existing ones. Every writer returns a DataFrame read back from
what it wrote, so the result is independent of later writes and the lineage is cut.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a Parquet table at ``path``. Only a missing path or a folder
    without data counts as absent; any other failure to read it is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def write_replace(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target``, schema included, and return it read back."""
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def write_append(df: DataFrame, target: str, staging_root: str) -> DataFrame:
    """Append ``df`` to ``target`` and return exactly the appended rows.

    The rows are first written to a staging folder so that the returned DataFrame
    does not re-run the upstream plan (which, for anti-join based increments, would
    find nothing new once the append has landed).
    """
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    batch = df.sparkSession.read.parquet(staging)
    batch.write.mode("append").parquet(target)
    return batch


def append_new(df: DataFrame, target: str, key: str, staging_root: str) -> DataFrame:
    """Append the rows whose ``key`` the target lacks; a rerun appends nothing."""
    spark = df.sparkSession
    if table_exists(spark, target):
        existing = spark.read.parquet(target).select(key)
        df = df.join(existing, key, "left_anti")
    return write_append(df, target, staging_root)


def backfill_nulls(target_df: DataFrame, updates: DataFrame, key: str, column: str) -> DataFrame:
    """Fill ``column`` from ``updates`` only where it is NULL; never adds or removes rows.

    ``updates`` must hold at most one row per key. The result keeps every target
    row (repeats included) and its column order.
    """
    upd = updates.select(F.col(key).alias("__k"), F.col(column).alias("__v"))
    cols = [F.coalesce(F.col(column), F.col("__v")).cast(target_df.schema[column].dataType)
            .alias(column) if c == column else F.col(c) for c in target_df.columns]
    return target_df.join(upd, target_df[key] == upd["__k"], "left").select(*cols)


def upsert_partitions(updates: DataFrame, target: str, key: str, partition: str, touched: list,
                      staging: str, version: int) -> None:
    """Put ``updates`` into the table at ``target``, in place of its rows with the same ``key``.

    The table is laid out by ``partition``. Only the partitions ``touched`` are read and
    rewritten: those that updates go to, and those that may hold their earlier rows. They are
    put together in ``staging`` first. An update that broke off can be repeated under the same
    ``version``: it then continues from there and reads nothing that is half replaced.
    """
    spark, schema = updates.sparkSession, updates.schema
    rows, ready = f"{staging}/rows", f"{staging}/ready"
    if not (table_exists(spark, ready) and spark.read.parquet(ready).first()[0] == version):
        merged = updates
        if table_exists(spark, target):
            values = [v for v in touched if v is not None]
            here = F.col(partition).isin(values) | (F.col(partition).isNull() & F.lit(None in touched))
            kept = spark.read.schema(schema).parquet(target).where(here).join(updates.select(key), key, "left_anti")
            merged = kept.select(updates.columns).unionByName(updates)
        merged.write.mode("overwrite").parquet(rows)
        spark.range(version, version + 1, numPartitions=1).write.mode("overwrite").parquet(ready)
    merged = spark.read.schema(schema).parquet(rows)
    (merged.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(target))
    filled = {r[0] for r in merged.select(partition).distinct().collect()}
    for value in set(touched) - filled:  # all rows have moved to other partitions
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        merged.drop(partition).limit(0).write.mode("overwrite").parquet(f"{target}/{partition}={name}")


class Layer:
    """An append-only layer table: an optional read-only base plus the folder new
    rows are appended to.

    Jobs that must not write into their input folder append to a separate delta
    folder and read ``base UNION delta`` as the layer, so nothing is copied; in
    production ``base`` is None and ``delta`` is the layer table itself.
    """

    def __init__(self, spark: SparkSession, name_schema, delta: str, base: str | None = None):
        self.spark, self.schema, self.delta, self.base = spark, name_schema, delta, base

    def read(self) -> DataFrame:
        """The layer as it is now: base rows and every appended row."""
        parts = []
        if self.base is not None:
            parts.append(self.spark.read.schema(self.schema).parquet(self.base))
        if table_exists(self.spark, self.delta):
            parts.append(self.spark.read.schema(self.schema).parquet(self.delta))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def appended(self) -> DataFrame:
        """Only the rows appended to the delta folder."""
        if table_exists(self.spark, self.delta):
            return self.spark.read.schema(self.schema).parquet(self.delta)
        return self.spark.createDataFrame([], self.schema)

    def append(self, df: DataFrame, staging_root: str) -> DataFrame:
        """Append ``df`` to the delta folder and return exactly the appended rows."""
        return write_append(df.select(*self.schema.fieldNames()), self.delta, staging_root)
