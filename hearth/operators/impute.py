"""Filling missing cells from the valid values of the same batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.plans.workspace import freeze
from hearth.schema import CATEGORY_COLUMNS, DATA_COLUMNS, INT_COLUMNS, MEASURE_COLUMNS

# The diagnosis is never guessed.
FILLED_COLUMNS = [c for c in DATA_COLUMNS if c != "HeartDisease"]


def _valid(name: str) -> Column:
    if name in MEASURE_COLUMNS:
        return rules.in_range(name)
    return rules.in_domain(name) if name in CATEGORY_COLUMNS else rules.is_flag(name)


def usual_values(rows: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Per `scope` group, each column's usual valid value: measurements' lower median, texts' mode.

    Of equally frequent texts the first in byte order counts. Both come from counts per value, which
    tasks combine before the shuffle, so no task holds a group's rows. Null where no value is valid.
    """

    def usual(name: str) -> Column:
        valid = F.when(_valid(name), F.col(name))
        if name not in MEASURE_COLUMNS:
            return F.mode(valid, deterministic=True)
        median = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY valid_{name})")
        return median.cast("int") if name in INT_COLUMNS else median

    measured = rows.select("*", *[F.when(_valid(c), F.col(c)).alias(f"valid_{c}") for c in MEASURE_COLUMNS])
    return measured.groupBy(*scope).agg(*[usual(c).alias(f"usual_{c}") for c in FILLED_COLUMNS])


def fill_missing(rows: DataFrame, scope: Sequence[str] = ("path",)) -> DataFrame:
    """Missing cells of `rows` filled with their group's usual value; `filled` names the columns, sorted.

    A cell is missing if it is null, or NaN in Oldpeak. It stays missing where the group has no valid value.
    """
    usual = freeze(usual_values(rows, scope), rows.sparkSession, "usual-values")

    def gap(name: str) -> Column:
        return rules.has_missing([name]) & F.col(f"usual_{name}").isNotNull()

    values = [F.when(gap(c), F.col(f"usual_{c}")).otherwise(F.col(c)).alias(c) if c in FILLED_COLUMNS else c for c in DATA_COLUMNS]
    filled = F.array_compact(F.array(*[F.when(gap(c), F.lit(c)) for c in sorted(FILLED_COLUMNS)]))
    return rows.join(usual, list(scope)).select(*scope, *values, filled.alias("filled"))
