"""Patient rows that an earlier batch brought already, found without shuffling all that was published.

A lasting record holds the published rows bucketed by a digest of their twelve values. New deliveries
are dealt out by the same digest and meet the record bucket by bucket.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators import clean
from hearth.plans.cleaning import Inbox
from hearth.plans.workspace import freeze, run_folder
from hearth.schema import DATA_COLUMNS
from hearth.sources.inbox import batch_id_of

# Buckets of a new record. Choose it so that one bucket of the years to come fits a task.
BUCKETS = 64


def _digest() -> Column:
    """Equal rows have equal digests: adding zero turns -0.0 into 0.0."""
    return F.xxhash64(*[F.col(c) + 0.0 if c == "Oldpeak" else F.col(c) for c in DATA_COLUMNS]).alias("digest")


class PublishedRecord:
    """A catalog table with one row per batch and distinct published row, and its smallest run label."""

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int = BUCKETS):
        self.spark, self.name, self.location, self.buckets = spark, name, location, buckets

    def add(self, published: DataFrame) -> int:
        """Add the batches of `published` that the record doesn't have; returns how many those were."""
        new = published.select("batch_id").distinct()
        if self.spark.catalog.tableExists(self.name):
            new = new.join(self.read().select("batch_id").distinct(), "batch_id", "left_anti")
        new = freeze(new, self.spark, "new-batches")
        rows = published.join(new, "batch_id", "left_semi").groupBy("batch_id", *DATA_COLUMNS).agg(F.min("run_label").alias("run_label"))
        dealt = rows.select(_digest(), "batch_id", "run_label", *DATA_COLUMNS).repartition(self.buckets, "digest")
        dealt.write.mode("append").bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.location).saveAsTable(self.name)
        return new.count()

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def first_batches(self, rows: DataFrame) -> DataFrame:
        """For the distinct values in `rows` (digest, 12 values) that were published: the two earliest batches.

        Two are enough to name the earliest batch other than a given one. The record isn't shuffled.
        """
        held = self.read().join(rows.select("digest").distinct(), "digest", "left_semi")
        order = Window.partitionBy("digest", *DATA_COLUMNS).orderBy("run_label", "batch_id")
        return held.withColumn("place", F.row_number().over(order)).where("place <= 2")


def seen_before(delivered: DataFrame, record: PublishedRecord) -> DataFrame:
    """Rows of `delivered` (path, arrived_at, 12 values; distinct per path) that came before, and where.

    published_batch is the earliest published batch, by run label, with an equal row, other than the
    file's own; earlier_path the earliest delivered file with one, if that isn't the file itself.
    """
    keyed = freeze(delivered.select("path", "arrived_at", _digest(), *DATA_COLUMNS), record.spark, "delivered")
    same = ["digest", *DATA_COLUMNS]
    first_file = keyed.groupBy(*same).agg(F.min(F.struct("arrived_at", "path")).alias("first"), F.count(F.lit(1)).alias("files"))
    first_file = first_file.where("files > 1").select(*same, F.col("first.path").alias("first_path"))
    batches = record.first_batches(keyed).groupBy(*same).agg(
        F.min(F.struct("place", "batch_id")).alias("first"), F.max(F.struct("place", "batch_id")).alias("second")
    )
    found = keyed.join(first_file, same, "left").join(batches, same, "left")
    own = batch_id_of(F.col("path"))
    second = F.when(F.col("second.place") == 2, F.col("second.batch_id"))
    return found.select(
        "path", *DATA_COLUMNS,
        F.when(F.col("first.batch_id") != own, F.col("first.batch_id")).otherwise(second).alias("published_batch"),
        F.when(F.col("first_path") != F.col("path"), F.col("first_path")).alias("earlier_path"),
    ).where("published_batch is not null or earlier_path is not null")


def rows_seen_before(spark: SparkSession, tables_dir: str, record: PublishedRecord | None = None) -> DataFrame:
    """For each delivered file, its cleaned rows that a published batch or an earlier file brought already."""
    box = Inbox(spark, tables_dir)
    record = record or PublishedRecord(spark, f"published_record_{uuid.uuid4().hex[:12]}", run_folder(spark, "record"))
    record.add(box.tables.published_rows)
    cleaned = clean.clean_records(box.typed().drop("line_no"), ("path",))
    return seen_before(cleaned.join(box.files.select("path", "arrived_at"), "path"), record)
