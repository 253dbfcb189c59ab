"""Jobs that read batch files from the landing tables and clean them.

Each function takes the session and the folder holding the tables, and returns a DataFrame. The
landing folder is given as `inbox_files` (the listing) and `inbox_lines` (each file's text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions import rules
from hearth.operators import clean, impute
from hearth.plans.workspace import freeze, run_folder
from hearth.schema import BATCH_SCHEMA, DATA_COLUMNS
from hearth.sinks.parquet import overwrite_partitions, read_partitioned, write_new_folder
from hearth.sources import inbox
from hearth.sources.tables import Tables


class Inbox:
    """The landing tables, and their files as parsed and cleaned rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.files = self.tables.inbox_files
        self.lines = self.tables.inbox_lines

    @property
    def ledger(self) -> DataFrame:
        return self.tables.run_ledger

    def batch_files(self) -> DataFrame:
        return inbox.batch_files(self.files)

    def pending(self) -> DataFrame:
        return inbox.pending_files(self.files, self.ledger)

    def typed(self, files: DataFrame | None = None) -> DataFrame:
        return inbox.typed_rows(self.lines, self.batch_files() if files is None else files)

    def data_lines(self, files: DataFrame | None = None) -> DataFrame:
        return inbox.data_lines(self.lines, self.batch_files() if files is None else files)

    def text(self, files: DataFrame | None = None) -> DataFrame:
        return inbox.parse_text(self.data_lines(files))

    def cleaned(self, files: DataFrame | None = None) -> DataFrame:
        """Each file cleaned alone, tagged with its batch_id."""
        return clean.clean_records(inbox.with_batch_id(self.typed(files).drop("line_no")), ("batch_id",))

    def cleaned_file(self, path: str) -> DataFrame:
        """One file cleaned, tagged with its batch_id. Other files' row groups are not read."""
        lines = self.lines.where(F.col("path") == path)
        files = self.spark.createDataFrame([(path,)], "path string")
        return clean.clean_records(inbox.with_batch_id(inbox.typed_rows(lines, files).drop("line_no")), ("batch_id",))


def csv_scan_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every `.csv` file in the inbox and processed folders, typed as declared."""
    return Inbox(spark, tables_dir).typed()


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_missing(Inbox(spark, tables_dir).typed())


def filter_castable(spark: SparkSession, tables_dir: str, column: str = "Age") -> DataFrame:
    return clean.filter_castable(Inbox(spark, tables_dir).text(), column)


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_range(Inbox(spark, tables_dir).typed())


def filter_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_domain(Inbox(spark, tables_dir).typed())


def filter_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.filter_flag(Inbox(spark, tables_dir).typed())


def apply_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.apply_rules(Inbox(spark, tables_dir).typed())


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.dedup_rows(Inbox(spark, tables_dir).typed().drop("line_no"), ("path",))


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch file cleaned alone: dedup within the file, drop incomplete rows, apply the rules."""
    return Inbox(spark, tables_dir).cleaned()


def clean_with_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every batch file cleaned alone, with missing cells filled in instead of their rows dropped.

    Each file is deduplicated first. A missing cell takes the usual valid value of its column in the
    file; a missing diagnosis is not guessed. Rows that still miss a value or break a rule go. `filled`
    lists the filled columns; rows without any are exactly those of `clean_records`.
    """
    rows = clean.dedup_rows(Inbox(spark, tables_dir).typed().drop("line_no"))
    return impute.fill_missing(freeze(rows, spark, "distinct-rows")).where(rules.is_clean())


def clean_whole_inbox_as_one_batch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All pending files cleaned together as one batch, written as Parquet and read back."""
    box = Inbox(spark, tables_dir)
    rows = box.typed(box.pending()).select(*DATA_COLUMNS)
    cleaned = clean.clean_records(rows, ())
    out = out_dir or run_folder(spark, "whole-inbox")
    write_new_folder(cleaned, out)
    return spark.read.schema(BATCH_SCHEMA).parquet(out)


def etl_all_pending(spark: SparkSession, tables_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Every pending file cleaned alone and staged as Parquet partitioned by batch_id.

    Only the batches written in this run are replaced in the staging area.
    """
    box = Inbox(spark, tables_dir)
    cleaned = box.cleaned(box.pending())
    staging = staging_dir or run_folder(spark, "staging")
    overwrite_partitions(cleaned, staging)
    return read_staged(spark, staging)


def read_staged(spark: SparkSession, staging: str) -> DataFrame:
    schema = T.StructType([*BATCH_SCHEMA.fields, T.StructField("batch_id", T.StringType())])
    return read_partitioned(spark, schema, staging).select("batch_id", *DATA_COLUMNS)
