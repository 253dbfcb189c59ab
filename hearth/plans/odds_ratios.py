"""How strongly each patient field goes with heart disease when all other fields are held equal.

A logistic regression at its maximum likelihood, found by Newton's method: in every step Spark tasks sum
up slope and curvature over their rows, and only those sums, whose size depends on the number of terms,
reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.parsing import flag_number
from hearth.plans.workspace import freeze
from hearth.schema import CATEGORY_COLUMNS, DATA_COLUMNS, FLAG_COLUMNS, MEASURE_COLUMNS
from hearth.sources.tables import Tables

NUMBERS = [*MEASURE_COLUMNS, "FastingBS"]
LIMIT = 1.96  # standard errors on either side: 95% of cases
STEPS = 50
CONVERGED = 1e-8
# Terms whose curvature is nearer to singular than this can't be told apart.
LARGEST_CONDITION = 1e10
# Where a term's curvature falls to this share of its first value, its weight grows without end.
LEAST_CURVATURE = 1e-9
RESULT = "factor string, level string, odds_ratio double, low double, high double"


def _sums(design: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log likelihood at `weights`, its slope and its curvature."""
    width = len(weights)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 + width + width * width)
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            sick = batch.column(0).to_numpy(zero_copy_only=False)
            z = x @ weights
            small = np.exp(-np.abs(z))
            chance = np.where(z >= 0, 1, small) / (1 + small)
            likelihood = (sick * z - np.maximum(z, 0) - np.log1p(small)).sum()
            curve = (x * (small / (1 + small) ** 2)[:, None]).T @ x
            total += np.concatenate([[likelihood], x.T @ (sick - chance), curve.ravel()])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "part": total})

    parts = design.mapInArrow(add_up, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    total = np.array([row.total for row in parts.orderBy("place").collect()])
    return total[0], total[1 : 1 + width], total[1 + width :].reshape(width, width)


def fit(design: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights of largest likelihood and their standard errors; None if no unique finite maximum exists.

    `design` has `sick` (0 or 1) and `terms`, an array of `width` numbers.
    """
    weights = np.zeros(width)
    likelihood, slope, curve = _sums(design, weights)
    least = LEAST_CURVATURE * np.diag(curve)
    for _ in range(STEPS):
        scale = np.sqrt(np.diag(curve))
        if (np.diag(curve) <= least).any() or np.linalg.cond(even := curve / np.outer(scale, scale)) > LARGEST_CONDITION:
            return None
        inverse = np.linalg.inv(even) / np.outer(scale, scale)
        step = inverse @ slope
        if np.abs(step).max() < CONVERGED:
            return weights + step, np.sqrt(np.diag(inverse))
        found = _sums(design, weights + step)
        while found[0] < likelihood - 1e-9 * abs(likelihood):  # stepped too far
            step = step / 2
            found = _sums(design, weights + step)
        weights, (likelihood, slope, curve) = weights + step, found
    return None


def odds_ratios(rows: DataFrame) -> DataFrame:
    """Per term its odds ratio with 95% limits: for a number per unit, for a text against the smallest one.

    Rows that miss a value are left out. There is no result where the data don't fix all terms: in an
    empty table, with a number that never changes, or where a field tells the sick from the healthy without fail.
    """
    spark = rows.sparkSession
    numbers = [flag_number(F.col(c)).cast("double").alias(c) if c in FLAG_COLUMNS else F.col(c).cast("double").alias(c) for c in [*NUMBERS, "HeartDisease"]]
    complete = rows.dropna(subset=DATA_COLUMNS).select(*numbers, *CATEGORY_COLUMNS)
    seen = complete.agg(
        *[F.avg(c).alias(f"mean_{c}") for c in NUMBERS],
        *[F.stddev_pop(c).alias(f"spread_{c}") for c in NUMBERS],
        *[F.collect_set(c).alias(c) for c in CATEGORY_COLUMNS],
    ).first()
    spreads = [seen[f"spread_{c}"] for c in NUMBERS]
    if not all(spreads):
        return spark.createDataFrame([], RESULT)
    levels = [(c, level) for c in CATEGORY_COLUMNS for level in sorted(seen[c], key=str.encode)[1:]]
    terms = [(F.col(c) - seen[f"mean_{c}"]) / spread for c, spread in zip(NUMBERS, spreads)]
    terms += [(F.col(c) == F.lit(level)).cast("double") for c, level in levels]
    design = freeze(complete.select(F.col("HeartDisease").alias("sick"), F.array(F.lit(1.0), *terms).alias("terms")), spark, "regression")
    fitted = fit(design, 1 + len(terms))
    if fitted is None:
        return spark.createDataFrame([], RESULT)
    units = np.array(spreads + [1.0] * len(levels))
    weights, errors = (found[1:] / units for found in fitted)
    limits = np.exp([weights, weights - LIMIT * errors, weights + LIMIT * errors]).T.tolist()
    names = [(c, "") for c in NUMBERS] + levels
    return spark.createDataFrame([(*name, *limit) for name, limit in zip(names, limits)], RESULT)


def disease_odds_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Odds ratios of heart disease over the published table."""
    return odds_ratios(Tables(spark, tables_dir).published_rows)
