"""Parquet sinks for cleaned batches, the staging area and the published table."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.schema import PUBLISHED_SCHEMA

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_listing = threading.Lock()


def write_new_folder(df: DataFrame, path: str) -> None:
    """Write `df` as Parquet into a folder that must not exist yet; an existing folder fails the write."""
    df.write.mode("errorifexists").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str] = ("batch_id",)) -> None:
    """Write `df` partitioned by `partition_by`, replacing only the partitions present in `df`.

    Rows are clustered by the partition columns with a rebalance, so each task writes few partition
    folders while adaptive execution still splits a very large batch over several tasks. A replayed
    write of the same batches replaces them rather than adding to them.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str] = ("batch_id",)) -> None:
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_partitioned(spark: SparkSession, schema: T.StructType | str, *paths: str, base: str | None = None) -> DataFrame:
    """Read a table with a folder for each batch, as it is now; `base` is the table's root if `paths` lie below it.

    Spark lists the folders when it opens the table, by default with a task for each of them. Starting so
    many tasks takes longer than the listing, so a few tasks list many folders each.
    """
    reader = spark.read.schema(schema)
    if base is not None:
        reader = reader.option("basePath", base)
    with _listing:
        usual = int(spark.conf.get(_LISTING_TASKS))
        spark.conf.set(_LISTING_TASKS, min(usual, _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism))
        try:
            return reader.parquet(*paths)
        finally:
            spark.conf.set(_LISTING_TASKS, usual)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by batch_id with the published schema (an empty folder reads as empty)."""
    return read_partitioned(spark, PUBLISHED_SCHEMA, path).select(*PUBLISHED_SCHEMA.fieldNames())
