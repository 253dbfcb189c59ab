"""Row filters, whole-row deduplication and the cleaning chain, as DataFrame -> DataFrame operators.

Filters are pure row predicates, so Catalyst merges them into one Filter and pushes it below the
single shuffle of the deduplication. Deduplication groups on the scope columns plus all twelve
values, which spreads even one very large batch evenly over the shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.functions.parsing import INT_TEXT, trim_ascii_space
from hearth.schema import DATA_COLUMNS


def drop_missing(df: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Drop rows with a null in any of `columns` or a NaN Oldpeak; nothing is imputed."""
    return df.where(~rules.has_missing(list(columns)))


def filter_castable(df: DataFrame, column: str = "Age") -> DataFrame:
    """Keep rows whose text in `column`, trimmed, is an optional sign and digits fitting 32 bits."""
    text = trim_ascii_space(F.col(column))
    return df.where(F.coalesce(text.rlike(INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False)))


def filter_range(df: DataFrame) -> DataFrame:
    """Keep rows whose measurements all lie within their inclusive bounds."""
    return df.where(rules.all_ranges())


def filter_domain(df: DataFrame) -> DataFrame:
    """Keep rows whose category values all belong to their allowed sets, compared exactly."""
    return df.where(rules.all_domains())


def filter_flag(df: DataFrame) -> DataFrame:
    """Keep rows whose two flag texts both read as the number 0 or 1; the text is not changed."""
    return df.where(rules.all_flags())


def apply_rules(df: DataFrame) -> DataFrame:
    """Keep rows that pass all thirteen rules; an undecidable rule rejects the row."""
    return df.where(rules.all_rules())


def dedup_rows(df: DataFrame, scope: Sequence[str] = ("path",)) -> DataFrame:
    """One row per distinct twelve-value row within each `scope` group.

    Nulls equal nulls, NaN equals NaN and -0.0 equals 0.0 (Spark normalizes grouping keys); the
    Oldpeak written out is one of the group's own values, so a lone -0.0 stays -0.0.
    """
    others = [c for c in DATA_COLUMNS if c != "Oldpeak"]
    grouped = (
        df.withColumn("_oldpeak_key", F.col("Oldpeak"))
        .groupBy(*scope, *others, "_oldpeak_key")
        .agg(F.first("Oldpeak").alias("Oldpeak"))
    )
    return grouped.select(*scope, *DATA_COLUMNS)


def clean_records(df: DataFrame, scope: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Dedup within each scope group, drop incomplete rows, keep rows passing every rule.

    The validity test reads only the twelve values, so filtering before the shuffle keeps the
    same rows as filtering after it and shuffles less.
    """
    return dedup_rows(df.where(rules.is_clean()), scope)
