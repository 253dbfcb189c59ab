"""Which way of filling in missing measurements comes closest: each known value is hidden and estimated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import rules
from hearth.schema import MEASURE_COLUMNS
from hearth.sources.tables import Tables

# Patients alike in these fields form the groups of `group_median`.
GROUP_COLUMNS = ["Sex", "ChestPainType", "ExerciseAngina"]


def _median_without_own(scope: list[str]) -> Column:
    """Lower median of a scope's other values, for each row of value counts; null if there are none.

    Without one value the lower median is the element at the middle place of all values or, if the
    value lay at or before it, the next one.
    """
    whole = Window.partitionBy(*scope)
    upto, middle = F.col(f"upto_{len(scope)}"), F.floor(F.sum("n").over(whole) / 2)
    at = F.min(F.when(upto >= middle, F.col("value"))).over(whole)
    after = F.min(F.when(upto > middle, F.col("value"))).over(whole)
    return F.when(middle > 0, F.when(F.col("value") <= at, after).otherwise(at))


def compare_methods(rows: DataFrame) -> DataFrame:
    """Per measured column and method, how far its estimates lie from the known values of `rows`.

    A value is known if it lies within its column's bounds. `mean` and `median` (the lower one) estimate
    it from all other known values, `group_median` from those of patients alike in GROUP_COLUMNS, or as
    `median` does where there are none. Columns with fewer than two known values are left out.

    Everything comes from one count per group and distinct value, so the work after the first
    aggregation grows with the number of distinct measurements, not with the rows.
    """
    known = F.array(*[F.struct(F.lit(c).alias("column"), F.when(rules.in_range(c), F.col(c)).cast("double").alias("value")) for c in MEASURE_COLUMNS])
    counts = (
        rows.select(*GROUP_COLUMNS, F.inline(known)).where("value is not null")
        .groupBy("column", *GROUP_COLUMNS, "value").agg(F.count(F.lit(1)).alias("n"))
    )
    alone, alike = ["column"], ["column", *GROUP_COLUMNS]
    running = [F.sum("n").over(Window.partitionBy(*scope).orderBy("value")).alias(f"upto_{len(scope)}") for scope in (alone, alike)]
    column = Window.partitionBy("column")
    known_n = F.sum("n").over(column)
    estimated = counts.select("*", *running).select(
        "column", "value", "n",
        F.when(known_n > 1, (F.sum(F.col("n") * F.col("value")).over(column) - F.col("value")) / (known_n - 1)).alias("mean"),
        _median_without_own(alone).alias("median"),
        _median_without_own(alike).alias("group_median"),
    )
    methods = {"mean": F.col("mean"), "median": F.col("median"), "group_median": F.coalesce("group_median", "median")}
    each = F.array(*[F.struct(F.lit(name).alias("method"), (estimate - F.col("value")).alias("miss")) for name, estimate in methods.items()])
    known_rows = F.sum("n")
    return (
        estimated.where("median is not null").select("column", "n", F.inline(each))
        .groupBy("column", "method")
        .agg(
            known_rows.alias("known"),
            (F.sum(F.col("n") * F.abs("miss")) / known_rows).alias("mean_error"),
            F.sqrt(F.sum(F.col("n") * F.col("miss") * F.col("miss")) / known_rows).alias("rms_error"),
        )
    )


def missing_value_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of three ways of filling in missing measurements, over the clean source table."""
    return compare_methods(Tables(spark, tables_dir).patient_master)
