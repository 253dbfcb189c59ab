"""Published batches cleaned again from their archived source files, after a change of the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.catalog import VersionedTable
from hearth.plans.cleaning import Inbox
from hearth.plans.figures import Figures
from hearth.plans.publish import DEFAULT_RUN, labelled
from hearth.plans.workspace import exists, run_folder
from hearth.schema import BATCH_SUFFIX, PUBLISHED_COLUMNS
from hearth.sinks.parquet import overwrite_partitions, read_published
from hearth.sources.tables import Tables

ARCHIVE_FOLDER = "archive"


class Archive(Inbox):
    """The archived files of the batches in `published`, read like files of the inbox."""

    def __init__(self, spark: SparkSession, tables_dir: str, published: DataFrame | None = None):
        self.spark = spark
        self.tables = Tables(spark, tables_dir)
        self.lines = self.tables.archive_lines
        published = self.tables.published_rows if published is None else published
        path = F.concat(F.lit(f"{ARCHIVE_FOLDER}/"), "batch_id", F.lit(BATCH_SUFFIX))
        self.files = published.select("batch_id").distinct().select("batch_id", path.alias("path"))

    def batch_files(self) -> DataFrame:
        return self.files


def published_batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per published batch and run, its rows, and how many rows its archived file yields today.

    `recleaned` is null for a batch without an archived file and 0 if no row survives; `drift` is
    the difference to the published rows.
    """
    box = Archive(spark, tables_dir)
    runs = box.tables.published_rows.groupBy("batch_id", "run_label").agg(F.count(F.lit(1)).alias("published"))
    archived = box.lines.select("path").distinct().join(box.files, "path").select("batch_id", F.lit(0).alias("none"))
    kept = box.cleaned().groupBy("batch_id").agg(F.count(F.lit(1)).alias("kept"))
    counted = runs.join(archived, "batch_id", "left").join(kept, "batch_id", "left")
    recleaned = F.coalesce("kept", "none").cast("long")
    return counted.select("batch_id", "run_label", "published", recleaned.alias("recleaned"), (recleaned - F.col("published")).alias("drift"))


def reclean_published(
    spark: SparkSession, tables_dir: str, published_path: str | None = None, run_label: str = DEFAULT_RUN
) -> DataFrame:
    """The published table after every batch was cleaned again from its archived file.

    A batch whose file yields rows is replaced as a whole; one without a file or without a surviving
    row keeps its old rows, and its files are not touched. Running it again changes nothing. A new
    `published_path` starts with the given published table.
    """
    path = published_path or f"{run_folder(spark, 'recleaned')}/published"
    if not exists(spark, path):
        overwrite_partitions(Archive(spark, tables_dir).tables.published_rows.select(*PUBLISHED_COLUMNS), path)
    box = Archive(spark, tables_dir, read_published(spark, path))
    overwrite_partitions(labelled(box.cleaned(), run_label), path)
    return read_published(spark, path)


def switch_to_recleaned(table: VersionedTable, tables_dir: str, run_label: str) -> None:
    """Clean every batch of `table` again from its archived file and switch to the new rows, batch by batch.

    Batches without a file or without a surviving row keep their rows.
    """
    box = Archive(table.spark, tables_dir, table.read())
    table.replace_batches(labelled(box.cleaned(), run_label), run_label)


def reclean_under_open_reader(spark: SparkSession, tables_dir: str, run_label: str = DEFAULT_RUN) -> DataFrame:
    """What two readers find per batch and run: `before` opened the table before its batches were
    replaced and reads afterwards, `after` opens it afterwards."""
    table = VersionedTable.create(spark, Tables(spark, tables_dir).published_rows)
    before = table.read()
    switch_to_recleaned(table, tables_dir, run_label)
    found = before.withColumn("reader", F.lit("before")).union(table.read().withColumn("reader", F.lit("after")))
    return found.groupBy("reader", "batch_id", "run_label").agg(F.count(F.lit(1)).alias("rows"))


def dashboard_figures_refresh(spark: SparkSession, tables_dir: str, run_label: str = DEFAULT_RUN, out_dir: str | None = None) -> DataFrame:
    """The dashboard's figures after batches were replaced; only those are read again.

    The refreshed figures are also written as CSV with a header to `out_dir`.
    """
    table = VersionedTable.create(spark, Tables(spark, tables_dir).published_rows)
    figures = Figures(spark, run_folder(spark, "figures"))
    figures.refresh(table)
    switch_to_recleaned(table, tables_dir, run_label)
    figures.refresh(table)
    current = figures.current(table)
    current.write.option("header", True).csv(out_dir or f"{figures.root}/csv")
    return current
