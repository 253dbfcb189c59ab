"""Data-quality jobs over the landing tables: what fails, where, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.functions.parsing import field_texts, flag_number, typed_from_text
from hearth.operators import clean, quality
from hearth.operators.ordinal import positions
from hearth.plans.cleaning import Inbox
from hearth.plans.workspace import freeze, run_folder
from hearth.schema import CATEGORY_COLUMNS, DATA_COLUMNS
from hearth.sinks.parquet import overwrite_partitions
from hearth.sources import inbox


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file and code (`missing`, R1 to R13): parsed rows and rows failing it."""
    return quality.rule_violation_counts(Inbox(spark, tables_dir).typed())


def clean_with_reject_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per code (`missing`, R1 to R13): rows read and rows failing it, counted while the cleaned batches are written.

    The files are read once. A stage that runs again after a lost executor may count its rows again, so
    these figures are for watching a run; `rule_violation_counts` is exact.
    """
    box, seen, flags = Inbox(spark, tables_dir), Observation(), quality.failure_flags()
    failed = [F.count_if(flag).alias(code) for code, flag in flags]
    typed = box.typed().drop("line_no").observe(seen, F.count(F.lit(1)).alias("rows"), *failed)
    overwrite_partitions(clean.clean_records(inbox.with_batch_id(typed)), out_dir or run_folder(spark, "counted"))
    counts = seen.get
    return spark.createDataFrame([(code, counts["rows"], counts[code]) for code, _ in flags], "rule string, rows long, failed long")


def quarantine_rejected_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every data line cleaning rejects, with its text and reasons, written to its own table."""
    box = Inbox(spark, tables_dir)
    typed = inbox.parse_typed(box.data_lines(), keep=("path", "line_no", "line"))
    # Judged once and written, because the kept lines are looked up among all of them.
    rejected = quality.quarantine(freeze(quality.reasons(typed), spark, "judged-lines"))
    out = out_dir or run_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("path", "line_no", "raw", "reasons")


def lines_per_file(box: Inbox, files: DataFrame) -> DataFrame:
    chosen = files.select("path")
    return box.lines.join(chosen, "path", "left_semi").groupBy("path").agg(F.count(F.lit(1)).alias("lines"))


def batch_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file: lines read and rows left after each cleaning step."""
    box = Inbox(spark, tables_dir)
    counts = lines_per_file(box, box.batch_files())
    return quality.batch_quality(counts, box.typed())


def parse_failure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and numeric column: cells whose text does not read as the declared type."""
    return quality.parse_failures(Inbox(spark, tables_dir).text())


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of each batch file's first line against the declared header."""
    box = Inbox(spark, tables_dir)
    chosen = box.batch_files().select("path")
    return quality.header_check(box.lines.join(chosen, "path", "left_semi"))


def header_rebind_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of files whose header has the declared names in another order, bound by those names.

    kept_by_position and kept_by_name tell whether a line passes cleaning when read either way.
    """
    box = Inbox(spark, tables_dir)
    files = box.batch_files().select("path")
    headers = box.lines.join(files, "path", "left_semi").groupBy("path").agg(F.min_by("line", "line_no").alias("header"))
    reordered = headers.where(quality.header_status(F.col("header")) == "order").select("path", F.split("header", ",", -1).alias("names"))
    reordered = freeze(reordered, spark, "reordered-headers")
    lines = box.data_lines(reordered.select("path")).join(reordered, "path")
    keys = ["path", "line_no", "line", "names"]
    passes = F.coalesce(rules.is_clean(), F.lit(False))
    by_position = inbox.parse_typed(lines, keys).select(*keys, passes.alias("kept_by_position"))
    fields = field_texts(F.col("line"))
    bound = [F.get(F.col("_split"), F.array_position("names", F.lit(name)).cast("int") - 1) for name in DATA_COLUMNS]
    keys = ["path", "line_no", "kept_by_position"]
    split = by_position.select(*keys, "names", fields.alias("_split")).select(*keys, F.array(*bound).alias("_fields"))
    typed = inbox.columns_once(inbox.text_of_fields(split, keys), keys, typed_from_text())
    return typed.select("path", "line_no", *DATA_COLUMNS, "kept_by_position", passes.alias("kept_by_name"))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose field count is not twelve."""
    box = Inbox(spark, tables_dir)
    return quality.field_counts(inbox.parse_fields(box.data_lines()))


def bad_token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: fields that are exactly the placeholder word `test`."""
    return quality.bad_tokens(Inbox(spark, tables_dir).text())


def flag_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.flag_census(Inbox(spark, tables_dir).typed())


def domain_value_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.domain_census(Inbox(spark, tables_dir).typed())


def null_rate_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_rates(Inbox(spark, tables_dir).typed())


def file_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Files directly in the inbox folder that cannot be ingested, with the first reason that applies.

    Reasons in order: not_csv, empty (no lines), no_rows (no parsed row), bad_header (the first
    line has the declared names in another order, or is not a header at all). The list is written
    as a quarantine table. With a store's `quarantine_path` as `out_dir`, later runs on that store skip these files.
    """
    marks = quarantine_reasons(spark, tables_dir)
    out = out_dir or run_folder(spark, "file-quarantine")
    marks.write.mode("errorifexists").parquet(out)
    return spark.read.schema("path string, reason string").parquet(out)


def quarantine_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reason each file directly in the inbox folder cannot be ingested (other files absent)."""
    box = Inbox(spark, tables_dir)
    listed = inbox.classify(box.files).where(F.col("folder") == inbox.INBOX_FOLDER)
    csv = listed.where(F.col("is_batch_name"))
    chosen = csv.select("path")
    in_csv = box.lines.join(chosen, "path", "left_semi")
    line_counts = in_csv.groupBy("path").agg(F.count(F.lit(1)).alias("_lines"))
    rows = box.typed(csv).groupBy("path").agg(F.count(F.lit(1)).alias("_rows"))
    headers = quality.header_check(in_csv)
    reason = (
        F.when(~F.col("is_batch_name"), "not_csv")
        .when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, "empty")
        .when(F.coalesce(F.col("_rows"), F.lit(0)) == 0, "no_rows")
        .when(F.col("status").isin("order", "other"), "bad_header")
    )
    return (
        listed.join(line_counts, "path", "left")
        .join(rows, "path", "left")
        .join(headers, "path", "left")
        .select("path", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient groups and their diagnosis rates before and after cleaning drops rows.

    One row per category column and allowed value, and one (`all`, `all`) over all rows. Before are the
    distinct rows of each file that have a readable diagnosis, kept those that cleaning keeps.
    """
    rows = clean.dedup_rows(Inbox(spark, tables_dir).typed().drop("line_no")).where(rules.is_flag("HeartDisease"))
    judged = rows.select(*CATEGORY_COLUMNS, (flag_number(F.col("HeartDisease")) == 1).cast("int").alias("positive"), rules.is_clean().alias("is_kept"))
    allowed = [(c, F.when(rules.in_domain(c), F.col(c))) for c in CATEGORY_COLUMNS]
    groups = quality.stack(judged, ["positive", "is_kept"], [("all", F.lit("all")), *allowed], ("column", "value")).where("value is not null")
    return groups.groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("before"), F.count_if("is_kept").alias("kept"),
        F.avg("positive").alias("rate_before"), F.avg(F.when(F.col("is_kept"), F.col("positive"))).alias("rate_kept"),
    )


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose content equals that of a file that arrived earlier, with the earliest such file.

    Content is compared by line count and two independent 64-bit fingerprints of (position, text)
    per line, combined with XOR, so no file is ever gathered in one place.
    """
    box = Inbox(spark, tables_dir)
    # Lines are hashed before they are shuffled.
    hashed = box.lines.select("path", "line_no", F.xxhash64("line").alias("_a"), F.xxhash64("line", F.lit("|")).alias("_b"))
    ranked = positions(hashed, "path", "line_no")
    prints = ranked.groupBy("path").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.bit_xor(F.xxhash64("pos", "_a")).alias("_h1"),
        F.bit_xor(F.xxhash64("_b", "pos")).alias("_h2"),
    )
    with_time = prints.join(box.files.select("path", "arrived_at"), "path")
    content = ["_lines", "_h1", "_h2"]
    first = with_time.groupBy(*content).agg(F.min(F.struct("arrived_at", "path")).alias("_first"))
    return (
        with_time.join(first, content)
        .where(F.col("path") != F.col("_first.path"))
        .select("path", F.col("_first.path").alias("original_path"))
    )
