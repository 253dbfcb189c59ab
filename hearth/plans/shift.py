"""Deliveries whose valid rows are distributed unlike the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.operators import clean
from hearth.operators.quality import stack
from hearth.plans.cleaning import Inbox
from hearth.schema import CATEGORY_COLUMNS, MEASURE_COLUMNS


def _counts(rows: DataFrame, keep: list[str], columns: list[str], kind: str, name: str) -> DataFrame:
    long = stack(rows, keep, [(c, F.col(c).cast(kind)) for c in columns], ("column", "value"))
    return long.groupBy(*keep, "column", "value").agg(F.count(F.lit(1)).alias(name))


def measure_shift(rows: DataFrame, published: DataFrame) -> DataFrame:
    """Per path and numeric column, the greatest distance between the two cumulative distributions.

    Between two neighbouring values of a file its own distribution is level, so the greatest distance
    lies at one of its values or just below it. The windows run over distinct values, not rows.
    """
    own = _counts(rows, ["path"], MEASURE_COLUMNS, "double", "n")
    all_of = Window.partitionBy("column")
    in_order = all_of.orderBy("value")
    known = _counts(published, [], MEASURE_COLUMNS, "double", "p")
    merged = own.select("column", "value").distinct().join(known, ["column", "value"], "full").fillna(0, "p")
    upto = F.sum("p").over(in_order)
    total = F.sum("p").over(all_of)
    shares = merged.select("column", "value", (upto / total).alias("at"), ((upto - F.col("p")) / total).alias("below"))

    of_file = Window.partitionBy("path", "column")
    reached = own.select(
        "path", "column", "value", "n", F.sum("n").over(of_file.orderBy("value")).alias("upto"), F.sum("n").over(of_file).alias("rows")
    )
    gap = F.greatest(
        F.abs(F.col("upto") / F.col("rows") - F.col("at")), F.abs((F.col("upto") - F.col("n")) / F.col("rows") - F.col("below"))
    )
    return reached.join(shares, ["column", "value"]).groupBy("path", "column").agg(F.max("rows").alias("rows"), F.max(gap).alias("shift"))


def category_shift(rows: DataFrame, published: DataFrame) -> DataFrame:
    """Per path and text column, half the summed distance between the shares of every value."""
    own = _counts(rows, ["path"], CATEGORY_COLUMNS, "string", "n")
    known = _counts(published, [], CATEGORY_COLUMNS, "string", "p")
    shares = known.select("column", "value", (F.col("p") / F.sum("p").over(Window.partitionBy("column"))).alias("share"))
    of_file = own.withColumn("rows", F.sum("n").over(Window.partitionBy("path", "column")))
    share = F.coalesce("share", F.lit(0.0))
    # Values that a file lacks differ by their whole published share.
    absent = F.lit(1.0) - F.sum(share)
    distance = (F.sum(F.abs(F.col("n") / F.col("rows") - share)) + F.greatest(absent, F.lit(0.0))) / 2
    return of_file.join(shares, ["column", "value"], "left").groupBy("path", "column").agg(F.max("rows").alias("rows"), distance.alias("shift"))


def batch_shift_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch file and column, how far its cleaned rows are distributed from the published ones.

    0 means the same distribution and 1 no overlap. Swapped columns and changed units pass every rule
    but show here. Without published rows there is nothing to compare and no row is returned.
    """
    box = Inbox(spark, tables_dir)
    published = box.tables.published_rows
    rows = clean.clean_records(box.typed().drop("line_no"), ("path",))
    if published.isEmpty():
        rows = rows.limit(0)
    return measure_shift(rows, published).unionByName(category_shift(rows, published)).select("path", "column", "rows", "shift")
