"""Seeded, distributed contamination of a clean table, for testing a cleaning job at full size.

Every random choice is a hash of (seed, step, column, record_id): the same seed picks the same
cells under any partitioning. "Pick k distinct rows" is the k smallest (hash, record_id) per
column, found with `selection.rank_values` and applied as a row predicate, so contaminating is a
map over the table plus a few small aggregations; nothing is sorted or shuffled as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.selection import at_or_below, rank_values
from hearth.schema import DATA_COLUMNS, SOURCE_NUMERIC_COLUMNS

KEY = "record_id"
NULL_RATE = 0.001
OUTLIER_RATE = 0.01
OUTLIER_FACTOR = 100
BAD_TOKEN = "test"
SAMPLE_RATE = 0.01
BATCHES = 10


def pick_hash(seed: int, step: str, column: str) -> Column:
    """The sort value that orders rows for one pick: a 64-bit hash of seed, step, column and key."""
    return F.xxhash64(F.lit(seed), F.lit(step), F.lit(column), F.col(KEY))


def pick_thresholds(
    df: DataFrame, seed: int, picks: Sequence[tuple[str, str, int]], n: int | None = None
) -> dict[tuple[str, str], tuple[int, int] | None]:
    """For each (step, column, k): the (hash, key) bound below which exactly k rows are picked.

    `n`, the table's row count, lets the selection skip its bounds pass.
    """
    wanted = [(step, col, k) for step, col, k in picks if k > 0]
    out: dict[tuple[str, str], tuple[int, int] | None] = {(s, c): None for s, c, _ in picks}
    if not wanted:
        return out
    groups = F.array(*[F.struct(F.lit(i).alias("g"), pick_hash(seed, s, c).alias("v")) for i, (s, c, _) in enumerate(wanted)])
    long = df.select(F.col(KEY).alias("key"), F.inline(groups))
    ranks = {i: [k - 1] for i, (_, _, k) in enumerate(wanted)}
    sizes = {g: n for g in ranks} if n is not None else None
    found = rank_values(long, ranks, sizes=sizes)
    for i, (s, c, k) in enumerate(wanted):
        out[(s, c)] = found.get((i, k - 1))
    return out


def picked(seed: int, step: str, column: str, bound: tuple[int, int] | None) -> Column:
    return at_or_below(pick_hash(seed, step, column), F.col(KEY), bound)


def capped(k: int, n: int) -> int:
    return max(0, min(k, n))


def null_count(n: int) -> int:
    return capped(math.floor(NULL_RATE * n), n)


def outlier_count(n: int, columns: int = len(DATA_COLUMNS)) -> int:
    return capped(math.floor(OUTLIER_RATE * n / columns), n)


def inject_nulls(df: DataFrame, seed: int, n: int | None = None, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """In each column, floor(0.001 n) distinct rows picked by seed become null."""
    n = df.count() if n is None else n
    k = null_count(n)
    bounds = pick_thresholds(df, seed, [("null", c, k) for c in columns], n)
    return df.select(
        *[
            F.when(picked(seed, "null", c, bounds[("null", c)]), F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def widened(c: str, dtype) -> Column:
    return F.col(c).cast("double") if dtype.typeName() in ("double", "float") else F.col(c).cast("long")


def inject_outliers(df: DataFrame, seed: int, n: int | None = None, numeric: Sequence[str] = SOURCE_NUMERIC_COLUMNS) -> DataFrame:
    """In each numeric column, floor(0.01 n / 12) rows picked by seed are multiplied by 100.

    Integer columns widen to bigint first, so no value overflows; null stays null, 0 stays 0.
    """
    n = df.count() if n is None else n
    k = outlier_count(n)
    bounds = pick_thresholds(df, seed, [("times100", c, k) for c in numeric], n)
    out = []
    for c in df.columns:
        if c in numeric:
            w = widened(c, df.schema[c].dataType)
            out.append(F.when(picked(seed, "times100", c, bounds[("times100", c)]), w * OUTLIER_FACTOR).otherwise(w).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def as_text(c: Column, dtype_name: str) -> Column:
    """Plain decimal text: integers without a decimal point, doubles in Spark's shortest form."""
    return c.cast("string")


def inject_bad_tokens(df: DataFrame, seed: int, numeric: Sequence[str] = SOURCE_NUMERIC_COLUMNS) -> DataFrame:
    """Each numeric column becomes text, and exactly one row per column, picked by seed, reads `test`."""
    bounds = pick_thresholds(df, seed, [("token", c, 1) for c in numeric])
    out = []
    for c in df.columns:
        if c in numeric:
            text = as_text(F.col(c), df.schema[c].dataType.typeName())
            out.append(F.when(picked(seed, "token", c, bounds.get(("token", c))), F.lit(BAD_TOKEN)).otherwise(text).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def contaminate_cells(df: DataFrame, seed: int, n: int | None = None) -> DataFrame:
    """Nulls in every column, then outliers times 100 and one bad token in each numeric column.

    All picks are found in one selection over the table and applied in one projection. Numeric
    columns come out as text; the source values are kept next to them as `src_<column>`.
    """
    n = df.count() if n is None else n
    k_null, k_out = null_count(n), outlier_count(n)
    picks = [("null", c, k_null) for c in DATA_COLUMNS]
    picks += [("times100", c, k_out) for c in SOURCE_NUMERIC_COLUMNS]
    picks += [("token", c, 1 if n > 0 else 0) for c in SOURCE_NUMERIC_COLUMNS]
    bounds = pick_thresholds(df, seed, picks, n)
    cols = [F.col(KEY)]
    for c in DATA_COLUMNS:
        dtype = df.schema[c].dataType
        is_null = picked(seed, "null", c, bounds[("null", c)])
        if c in SOURCE_NUMERIC_COLUMNS:
            w = widened(c, dtype)
            value = F.when(is_null, F.lit(None)).otherwise(
                F.when(picked(seed, "times100", c, bounds[("times100", c)]), w * OUTLIER_FACTOR).otherwise(w)
            )
            text = F.when(picked(seed, "token", c, bounds.get(("token", c))), F.lit(BAD_TOKEN)).otherwise(
                as_text(value, dtype.typeName())
            )
        else:
            text = F.when(is_null, F.lit(None).cast("string")).otherwise(F.col(c))
        cols.append(text.alias(c))
    return df.select(*cols, *[F.col(c).alias(f"src_{c}") for c in DATA_COLUMNS])


# ----------------------------------------------------------------------------------------------
# Splitting into consecutive batches and sampling within batches.


def batch_size(n: int, batches: int = BATCHES) -> int:
    return n // batches


def split_bounds(df: DataFrame, n: int, batches: int = BATCHES) -> list[tuple[int, int]]:
    """(record_id, record_id) of the first row of batches 1 .. batches-1, in record_id order."""
    s = batch_size(n, batches)
    if s == 0:
        return []
    long = df.select(F.lit("all").alias("g"), F.col(KEY).alias("v"), F.col(KEY).alias("key"))
    found = rank_values(long, {"all": [j * s for j in range(1, batches)]})
    return [found[("all", j * s)] for j in range(1, batches)]


def batch_no_column(bounds: list[tuple[int, int]], batches: int = BATCHES) -> Column:
    """Batch of a row: how many batch starts are at or below its key; every row is in the last
    batch when the table has fewer rows than batches."""
    if not bounds:
        return F.lit(batches - 1).cast("int")
    starts = [F.when(F.col(KEY) >= F.lit(b[1]), 1).otherwise(0) for b in bounds]
    total = starts[0]
    for s in starts[1:]:
        total = total + s
    return total.cast("int")


def split_batches(df: DataFrame, n: int | None = None, batches: int = BATCHES) -> DataFrame:
    """Add batch_no: ten consecutive slices of floor(n/10) rows by record_id; the last takes the rest."""
    n = df.count() if n is None else n
    return df.withColumn("batch_no", batch_no_column(split_bounds(df, n, batches), batches))


def batch_rows(n: int, batches: int = BATCHES) -> dict[int, int]:
    s = batch_size(n, batches)
    if s == 0:
        return {batches - 1: n}
    return {b: (s if b < batches - 1 else n - (batches - 1) * s) for b in range(batches)}


def sample_bounds(df_with_batch: DataFrame, seed: int, n: int, batches: int = BATCHES) -> dict[int, tuple[int, int] | None]:
    """Per batch of m rows, the bound below which floor(0.01 m) rows are drawn."""
    sizes = batch_rows(n, batches)
    ks = {b: math.floor(SAMPLE_RATE * m) for b, m in sizes.items()}
    wanted = {b: [k - 1] for b, k in ks.items() if k > 0}
    long = df_with_batch.select(
        F.col("batch_no").alias("g"), pick_hash(seed, "sample", "row").alias("v"), F.col(KEY).alias("key")
    )
    found = rank_values(long, wanted, sizes={b: sizes[b] for b in wanted}) if wanted else {}
    return {b: found.get((b, ks[b] - 1)) for b in sizes}


def sampled(seed: int, bounds: dict[int, tuple[int, int] | None]) -> Column:
    cond = F.lit(False)
    for b, bound in bounds.items():
        cond = cond | ((F.col("batch_no") == b) & at_or_below(pick_hash(seed, "sample", "row"), F.col(KEY), bound))
    return cond


def sample_exact(df_with_batch: DataFrame, seed: int, n: int) -> DataFrame:
    """Exactly floor(0.01 m) distinct rows of each batch of m rows, drawn by seed."""
    return df_with_batch.where(sampled(seed, sample_bounds(df_with_batch, seed, n)))


def append_duplicates(df_with_batch: DataFrame, seed: int, n: int) -> DataFrame:
    """Every row once, plus each batch's sample once more."""
    return df_with_batch.unionByName(sample_exact(df_with_batch, seed, n))
