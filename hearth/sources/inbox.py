"""The landing folder as two tables: a listing of files and the text of every file, line by line.

A batch file is read the way a CSV reader with a header and a declared schema reads it: the first
line is the header and is skipped whatever it holds, empty lines are skipped, every other line is
one row whose fields bind to the twelve columns by position. Reading is a broadcast join of the
lines with a per-file table, then native column expressions; no task ever holds a whole file, so
one very large delivery spreads over as many tasks as its lines need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.parsing import field_texts, split_fields, text_columns, typed_from_text
from hearth.plans.workspace import freeze
from hearth.schema import BATCH_SUFFIX, DATA_COLUMNS, INBOX_FOLDER, PROCESSED_FOLDER

BATCH_FOLDERS = (INBOX_FOLDER, PROCESSED_FOLDER)


# Path parts use plain string functions, not regular expressions: Catalyst copies file-selection
# predicates onto the (much larger) lines side of a join, where they run once per line.


def name_of(path: Column) -> Column:
    """The part after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Everything before the last slash ('' for a bare name)."""
    return F.substring(path, F.lit(1), F.length(path) - F.length(name_of(path)) - 1)


def batch_id_of(path: Column) -> Column:
    """The file name without its `.csv` suffix."""
    name = name_of(path)
    return F.when(name.endswith(BATCH_SUFFIX), F.substring(name, F.lit(1), F.length(name) - len(BATCH_SUFFIX))).otherwise(name)


def classify(files: DataFrame) -> DataFrame:
    """Add folder, file_name, is_batch_name (ends in `.csv`, case-sensitive) and batch_id."""
    path = F.col("path")
    return files.select(
        "*",
        folder_of(path).alias("folder"),
        name_of(path).alias("file_name"),
        name_of(path).endswith(BATCH_SUFFIX).alias("is_batch_name"),
        batch_id_of(path).alias("batch_id"),
    )


def batch_files(files: DataFrame, folders: Sequence[str] = BATCH_FOLDERS) -> DataFrame:
    """Listed files whose name ends in `.csv` and that sit directly in one of `folders`."""
    c = classify(files)
    return c.where(F.col("is_batch_name") & F.col("folder").isin(*folders))


def first_lines(lines: DataFrame, files: DataFrame, order: str = "line_no") -> DataFrame:
    """Per selected file, the position of its first line (the header, whatever it holds)."""
    return (
        lines.join(files.select("path"), "path", "left_semi")
        .groupBy("path")
        .agg(F.min(order).alias("_first"))
    )


def data_lines(lines: DataFrame, files: DataFrame, order: str = "line_no") -> DataFrame:
    """Lines of the selected files that are rows: not the first line, not empty.

    `order` is the column that orders a file's lines. The per-file table is written first, so that
    Spark knows its size in bytes when it chooses how to join it to the lines.
    """
    return lines_after(lines, freeze(first_lines(lines, files, order), lines.sparkSession, "first-lines"), order)


def lines_after(lines: DataFrame, firsts: DataFrame, order: str = "line_no") -> DataFrame:
    """Lines of the files in `firsts` (`first_lines`) that follow the first one and aren't empty."""
    return (
        lines.join(firsts, "path")
        .where((F.col(order) > F.col("_first")) & (F.col("line") != ""))
        .drop("_first")
    )


def columns_once(df: DataFrame, keep: Sequence[str], columns: list[Column], **kept: Column) -> DataFrame:
    """Evaluate `columns` once per row, next to the `keep` columns (or those that `kept` defines).

    They are produced by `inline` over a one-element array, so later filters refer to the
    output columns and Catalyst cannot copy the expressions into every predicate.
    """
    beside = [kept[name].alias(name) if name in kept else name for name in keep]
    return df.select(*beside, F.inline(F.array(F.struct(*columns))))


def parse_text(rows: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """The twelve fields as text (unquoted, empty as null), next to the `keep` columns."""
    return text_of_fields(rows.select(*keep, field_texts(F.col("line")).alias("_fields")), keep)


def text_of_fields(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The twelve columns as text from the unquoted fields `_fields`, next to the `keep` columns."""
    return columns_once(rows, keep, text_columns(F.col("_fields")))


def parse_typed(rows: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Typed twelve columns of each data line, next to the `keep` columns."""
    return columns_once(parse_text(rows, keep), keep, typed_from_text())


def parse_fields(rows: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """The raw field array of each data line, with the line itself."""
    return rows.select(*keep, "line", split_fields(F.col("line")).alias("fields"))


def typed_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the selected files with path, line_no and the twelve declared-type columns."""
    return parse_typed(data_lines(lines, files))


def with_batch_id(df: DataFrame) -> DataFrame:
    """Replace `path` by batch_id, the file name without `.csv`."""
    return df.select(batch_id_of(F.col("path")).alias("batch_id"), *[c for c in df.columns if c != "path"])


def ingest_paths(ledger: DataFrame) -> DataFrame:
    """Paths that the ledger records as ingested."""
    return ledger.where(F.col("stage") == "ingest").where(F.col("path").isNotNull()).select("path").distinct()


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files waiting directly in the inbox folder, named `.csv`, with no ingest entry for their path."""
    waiting = batch_files(files, (INBOX_FOLDER,))
    return waiting.join(ingest_paths(ledger), "path", "left_anti")


DATA_AND_KEY = ["path", "line_no"] + DATA_COLUMNS
