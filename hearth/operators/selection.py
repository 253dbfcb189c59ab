"""Exact order statistics at scale: the value at a given rank within each group, without a global sort.

A row's place in an order is (v, key): a 64-bit sort value and a unique tie-break key. To find
the element at rank r of a group, rows are counted per bucket of the value range (one partial
aggregation, a few thousand rows reach the Spark driver), the bucket holding rank r becomes the next
range, and once a range holds few rows they are ranked with a window over that range alone.
Hashed values need one narrowing pass; arbitrary keys need a few. No task ever sorts a whole
group, so a group holding a third of all rows costs the same as any other.

With the element at rank k-1 known, "the k smallest rows" is the row predicate
(v, key) <= (v_k, key_k), evaluated inside the scan with no join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
# Ranges with at most this many rows are ranked directly; larger ones are narrowed first.
FINAL_ROWS = 20_000
# Value range of a 64-bit hash: groups of hashed values need no pass to find their bounds.
HASH_RANGE = (-(2**63), 2**63 - 1)


def _ranges_table(long: DataFrame, ranges: Sequence[tuple[Hashable, int, int]]) -> DataFrame:
    """A small table (rid, g, lo, hi), one row per range; it is broadcast, its size is the target count."""
    g_type = long.schema["g"].dataType.simpleString()
    rows = [(i, g, lo, hi) for i, (g, lo, hi) in enumerate(ranges)]
    return F.broadcast(long.sparkSession.createDataFrame(rows, f"rid int, g {g_type}, lo long, hi long"))


def _in_ranges(long: DataFrame, ranges: Sequence[tuple[Hashable, int, int]]) -> DataFrame:
    """Rows of `long` that fall in one of the (disjoint per group) ranges, tagged with rid, lo, hi."""
    table = _ranges_table(long, ranges)
    cond = (long["g"] == table["g"]) & long["v"].between(table["lo"], table["hi"])
    return long.join(table, cond).select(table["rid"], long["v"], long["key"], table["lo"], table["hi"])


def rank_values(
    long: DataFrame,
    targets: Mapping[Hashable, Sequence[int]],
    buckets: int = BUCKETS,
    final_rows: int = FINAL_ROWS,
    sizes: Mapping[Hashable, int] | None = None,
) -> dict[tuple[Hashable, int], tuple[int, int]]:
    """For each group g and zero-based rank r in `targets[g]`, the (v, key) at that rank.

    `long` has columns g (group), v (bigint sort value) and key (bigint, unique within a group).
    Ranks must be below the group's row count. When `sizes` gives every group's row count and v
    is a 64-bit hash, the first pass over the data (finding each group's bounds) is skipped.
    """
    wanted = [(g, r) for g, ranks in targets.items() for r in ranks]
    if not wanted:
        return {}
    if sizes is not None:
        bounds = {g: (*HASH_RANGE, sizes[g]) for g in targets}
    else:
        bounds = {
            row["g"]: (row["lo"], row["hi"], row["n"])
            for row in long.where(F.col("g").isin(*targets.keys()))
            .groupBy("g")
            .agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
            .collect()
        }
    # state per target: (g, lo, hi, rank within [lo, hi], rows in [lo, hi])
    state = {t: (t[0], bounds[t[0]][0], bounds[t[0]][1], t[1], bounds[t[0]][2]) for t in wanted if t[0] in bounds}
    result: dict[tuple[Hashable, int], tuple[int, int]] = {}

    while state:
        narrow = {t: s for t, s in state.items() if s[4] > final_rows and s[1] < s[2]}
        final = {t: s for t, s in state.items() if t not in narrow}
        if final:
            result.update(_rank_within(long, final))
        if not narrow:
            break
        ranges = sorted({(s[0], s[1], s[2]) for s in narrow.values()}, key=repr)
        tagged = _in_ranges(long, ranges)
        width = F.col("hi").cast("double") - F.col("lo").cast("double") + F.lit(1.0)
        offset = (F.col("v").cast("double") - F.col("lo").cast("double")) / width * F.lit(float(buckets))
        bucket = F.least(F.lit(buckets - 1), F.floor(offset).cast("int"))
        hist = (
            tagged.select("rid", bucket.alias("b"), "v")
            .groupBy("rid", "b")
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("blo"), F.max("v").alias("bhi"))
        )
        before = F.coalesce(
            F.sum("n").over(Window.partitionBy("rid").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        )
        order = list(narrow)
        wanted_rows = [(j, ranges.index((s[0], s[1], s[2])), s[3]) for j, (t, s) in enumerate((t, narrow[t]) for t in order)]
        wanted_df = F.broadcast(long.sparkSession.createDataFrame(wanted_rows, "tid int, rid int, r long"))
        chosen = (
            hist.withColumn("before", before)
            .join(wanted_df, "rid")
            .where((F.col("r") >= F.col("before")) & (F.col("r") < F.col("before") + F.col("n")))
            .select("tid", "blo", "bhi", (F.col("r") - F.col("before")).alias("rest"), "n")
            .collect()
        )
        new_state = {}
        for row in chosen:
            t = order[row["tid"]]
            new_state[t] = (t[0], row["blo"], row["bhi"], row["rest"], row["n"])
        state = new_state
    return result


def _rank_within(long: DataFrame, final: Mapping[tuple[Hashable, int], tuple]) -> dict:
    """Rank the rows of each small final range by (v, key) and return the targeted ones."""
    ranges = sorted({(s[0], s[1], s[2]) for s in final.values()}, key=repr)
    want = defaultdict(set)
    for t, (g, lo, hi, r, _) in final.items():
        want[ranges.index((g, lo, hi))].add(r)
    pick = F.lit(False)
    for i, ranks in want.items():
        pick = pick | ((F.col("rid") == i) & F.col("rn").isin(*[r + 1 for r in ranks]))
    ranked = (
        _in_ranges(long, ranges)
        .select("rid", "v", "key")
        .withColumn("rn", F.row_number().over(Window.partitionBy("rid").orderBy("v", "key")))
        .where(pick)
        .collect()
    )
    found = {(row["rid"], row["rn"] - 1): (row["v"], row["key"]) for row in ranked}
    return {t: found[(ranges.index((s[0], s[1], s[2])), s[3])] for t, s in final.items()}


def at_or_below(v: Column, key: Column, bound: tuple[int, int] | None) -> Column:
    """True for rows whose (v, key) is at or below `bound` in (v, key) order; False if no bound."""
    if bound is None:
        return F.lit(False)
    bv, bk = bound
    return (v < F.lit(bv)) | ((v == F.lit(bv)) & (key <= F.lit(bk)))
