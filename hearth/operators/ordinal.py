"""Positions of rows within a group, computed without a window over the whole group.

Rows are cut into buckets of consecutive keys; bucket sizes are counted (a small table), a
running sum over each group's buckets gives every bucket's offset, and a window inside each
bucket adds the position within it. Each window then holds at most `span` rows, so one very
large group (a file with a tenth of all lines) is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPAN = 4096


def positions(df: DataFrame, group: str, key: str, span: int = SPAN, name: str = "pos") -> DataFrame:
    """Add `name`: the 1-based position of each row within its group in `key` order.

    `key` must be a unique integer within the group.
    """
    bucket = F.floor(F.col(key) / F.lit(span)).cast("long")
    with_bucket = df.withColumn("_bucket", bucket)
    sizes = with_bucket.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        with_bucket.join(offsets, [group, "_bucket"])
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_bucket", "_offset")
    )


def range_tagged(df: DataFrame, key: str) -> DataFrame:
    """Range-partition `df` by `key` and tag each row with its range; freeze the result before
    `positions_in_order` so both of its passes see the same ranges."""
    return df.repartitionByRange(key).withColumn("_range", F.spark_partition_id())


def positions_in_order(tagged: DataFrame, key: str, name: str = "pos") -> DataFrame:
    """1-based positions of all rows in `key` order (unique keys), without a global sort.

    Ranges are ordered by key, so a row's position is the number of rows in earlier ranges plus
    its position inside its own range. Only the per-range counts (one row per range) are combined
    in one place, and they are broadcast back.
    """
    sizes = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_range").orderBy(key)
    return (
        tagged.join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.row_number().over(inside))
        .drop("_range", "_offset")
    )
