"""Data-quality reports over parsed batch rows: rule failures, censuses, parse failures, headers.

Every report is a grouped aggregation with map-side partial aggregation, so a batch file or a
value that holds a large share of all rows adds only one partial row per task to the shuffle.
Wide-to-long reshaping uses `stack`, a generator evaluated inside the same stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.functions.parsing import trim_ascii_space, typed_value
from hearth.schema import (
    CATEGORY_COLUMNS,
    DATA_COLUMNS,
    DOMAINS,
    EXPECTED_HEADER,
    FLAG_COLUMNS,
    FLAG_PATTERN,
    MEASURE_COLUMNS,
    RULE_CODES,
    RULES,
)


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def stack(df: DataFrame, keep: Sequence[str], pairs: Sequence[tuple[str, Column]], names: tuple[str, str]) -> DataFrame:
    """Turn one column per label into (label, value) rows, next to the `keep` columns."""
    tmp = [f"_v{i}" for i in range(len(pairs))]
    wide = df.select(*keep, *[expr.alias(t) for (_, expr), t in zip(pairs, tmp)])
    args = ", ".join(f"{_sql_str(label)}, {t}" for (label, _), t in zip(pairs, tmp))
    return wide.select(*keep, F.expr(f"stack({len(pairs)}, {args}) as ({names[0]}, {names[1]})"))


def failure_flags() -> list[tuple[str, Column]]:
    """(code, failed) per code: `missing`, then R1 to R13; a null value fails its rule."""
    out = [("missing", rules.has_missing())]
    out += [(code, ~rules.rule(code)) for code, _, _ in RULES]
    return out


def rule_violation_counts(typed: DataFrame) -> DataFrame:
    """Per file and code: the file's parsed rows and how many fail that code."""
    flags = failure_flags()
    per_file = typed.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(f.cast("long")).alias(f"_f_{code}") for code, f in flags],
    )
    long = stack(per_file, ["path", "rows"], [(code, F.col(f"_f_{code}")) for code, _ in flags], ("rule", "failed"))
    return long.select("path", "rule", "rows", F.col("failed").cast("long").alias("failed"))


def reasons(typed: DataFrame) -> DataFrame:
    """Add `reasons`: sorted codes of the rules a row fails (`missing` for any null or NaN)."""
    codes = [F.when(f, F.lit(code)) for code, f in failure_flags()]
    return typed.withColumn("reasons", F.array_sort(F.array_compact(F.array(*codes))))


def quarantine(judged: DataFrame) -> DataFrame:
    """Every data line that cleaning does not keep, with its text and the reasons it was rejected.

    `judged` has the typed columns with path, line_no, line and `reasons`. Of the lines without a
    reason, the first of each distinct row is kept; the others are duplicates.
    """
    kept = judged.where(F.size("reasons") == 0).groupBy("path", *DATA_COLUMNS).agg(F.min("line_no").alias("line_no"))
    rejected = judged.join(kept.select("path", "line_no"), ["path", "line_no"], "left_anti")
    why = F.when(F.size("reasons") == 0, F.array(F.lit("duplicate"))).otherwise(F.col("reasons"))
    return rejected.select("path", "line_no", F.col("line").alias("raw"), why.alias("reasons"))


def batch_quality(lines_per_file: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file: all lines, parsed rows, distinct rows, complete distinct rows and kept rows."""
    distinct = typed.groupBy("path", *DATA_COLUMNS).agg(F.count(F.lit(1)).alias("_copies")).select(
        "path",
        "_copies",
        (~rules.has_missing()).alias("_complete"),
        rules.is_clean().alias("_kept"),
    )
    per_file = distinct.groupBy("path").agg(
        F.sum("_copies").alias("data_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("_complete").cast("long")).alias("complete_rows"),
        F.sum(F.col("_kept").cast("long")).alias("kept_rows"),
    )
    zero = F.lit(0).cast("long")
    return (
        lines_per_file.join(per_file, "path", "left")
        .select(
            "path",
            F.col("lines").cast("long").alias("lines"),
            F.coalesce("data_rows", zero).alias("data_rows"),
            F.coalesce("distinct_rows", zero).alias("distinct_rows"),
            F.coalesce("complete_rows", zero).alias("complete_rows"),
            F.coalesce("kept_rows", zero).alias("kept_rows"),
        )
    )


def parse_failures(text_rows: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Per file and numeric column: cells with text that does not convert, and the smallest such text."""
    pairs = [(c, F.when(F.col(c).isNotNull() & typed_value(c, F.col(c)).isNull(), F.col(c))) for c in columns]
    long = stack(text_rows, ["path"], pairs, ("column", "text")).where(F.col("text").isNotNull())
    return long.groupBy("path", "column").agg(
        F.count(F.lit(1)).alias("failures"), F.min("text").alias("example")
    )


def header_status(first_line: Column) -> Column:
    """exact, bom, case, order or other, the first that applies to a file's first line."""
    expected_sorted = F.array_sort(F.array(*[F.lit(c) for c in DATA_COLUMNS]))
    names = F.split(first_line, ",", -1)
    return (
        F.when(first_line == EXPECTED_HEADER, "exact")
        .when(first_line == F.lit("﻿" + EXPECTED_HEADER), "bom")
        .when(F.translate(first_line, ascii_uppercase, ascii_lowercase) == EXPECTED_HEADER.lower(), "case")
        .when((F.size(names) == len(DATA_COLUMNS)) & (F.array_sort(names) == expected_sorted), "order")
        .otherwise("other")
    )


def header_check(lines: DataFrame) -> DataFrame:
    """Status of each file's first line (smallest line_no) against the declared header."""
    firsts = lines.groupBy("path").agg(F.min_by("line", "line_no").alias("_first"))
    return firsts.select("path", header_status(F.col("_first")).alias("status"))


def bad_tokens(text_rows: DataFrame, token: str = "test") -> DataFrame:
    """Per file and column: fields exactly equal to `token`."""
    pairs = [(c, (F.col(c) == token).cast("int")) for c in DATA_COLUMNS]
    long = stack(text_rows, ["path"], pairs, ("column", "hit")).where(F.col("hit") == 1)
    return long.groupBy("path", "column").agg(F.count(F.lit(1)).alias("cells"))


def flag_census(typed: DataFrame) -> DataFrame:
    """Distinct texts of the two flag columns, with counts and whether the flag rule keeps them."""
    long = stack(typed, [], [(c, F.col(c)) for c in FLAG_COLUMNS], ("column", "value"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column", "value", "rows", F.coalesce(F.col("value").rlike(FLAG_PATTERN), F.lit(False)).alias("passes"))


def domain_census(typed: DataFrame) -> DataFrame:
    """Distinct values of each category column, allowed exactly or nearly (case and spaces)."""
    long = stack(typed, [], [(c, F.col(c)) for c in CATEGORY_COLUMNS], ("column", "value"))
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    allowed = F.lit(False)
    near = F.lit(False)
    for c in CATEGORY_COLUMNS:
        in_set = F.col("value").isin(*DOMAINS[c])
        near_set = F.lower(trim_ascii_space(F.col("value"))).isin(*[v.lower() for v in DOMAINS[c]])
        allowed = F.when(F.col("column") == c, in_set).otherwise(allowed)
        near = F.when(F.col("column") == c, near_set).otherwise(near)
    allowed = F.coalesce(allowed, F.lit(False))
    return counts.select(
        "column", "value", "rows",
        allowed.alias("allowed"),
        (~allowed & F.coalesce(near, F.lit(False))).alias("near"),
    )


def null_rates(typed: DataFrame) -> DataFrame:
    """Share of missing cells per declared column; NaN Oldpeak counts as missing."""
    def missing(c: str) -> Column:
        m = F.col(c).isNull()
        if c == "Oldpeak":
            m = m | F.coalesce(F.isnan(c), F.lit(False))
        return m.cast("long")

    wide = typed.agg(F.count(F.lit(1)).alias("rows"), *[F.sum(missing(c)).alias(c) for c in DATA_COLUMNS])
    long = stack(wide, ["rows"], [(c, F.col(c)) for c in DATA_COLUMNS], ("column", "nulls"))
    nulls = F.coalesce(F.col("nulls"), F.lit(0)).cast("long")
    return long.select(
        "column",
        F.col("rows").cast("long").alias("rows"),
        nulls.alias("nulls"),
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(nulls / F.col("rows")).alias("null_share"),
    )


def field_counts(fields_rows: DataFrame, expected: int = len(DATA_COLUMNS)) -> DataFrame:
    """Data lines whose field count differs from `expected`."""
    return fields_rows.select(
        "path", "line_no", F.size("fields").alias("fields"), F.col("line").alias("raw")
    ).where(F.col("fields") != expected)


__all__ = [
    "RULE_CODES",
    "bad_tokens",
    "batch_quality",
    "domain_census",
    "field_counts",
    "flag_census",
    "header_check",
    "null_rates",
    "parse_failures",
    "quarantine",
    "rule_violation_counts",
    "stack",
]
