"""Dashboard and profiling queries over the published table and the clean source table.

All of them are grouped aggregations whose partial aggregates are combined map-side, so a value
that holds a large share of the rows (Sex M, ChestPainType ASY) costs one partial row per task.
Approximate statistics use Spark's HyperLogLog++ and Greenwald-Khanna sketches, merged across
tasks, never a sort of the whole column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.quality import stack
from hearth.plans.workspace import run_folder
from hearth.schema import DATA_COLUMNS, MEASURE_COLUMNS, SOURCE_NUMERIC_COLUMNS
from hearth.sources.tables import Tables

# Size of the HyperLogLog sketch (2^16 buckets): relative standard error about 0.4%, so a 2%
# error bound is five standard errors. The sketch is one compact binary value per task.
DISTINCT_LG_K = 16
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def _positive_count() -> F.Column:
    """Rows whose HeartDisease text is exactly `1`."""
    return F.sum((F.col("HeartDisease") == "1").cast("long")).alias("positive")


def heart_disease_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis rate per chest pain type and exercise angina over all published rows."""
    published = Tables(spark, tables_dir).published_rows
    g = published.groupBy("ChestPainType", "ExerciseAngina").agg(F.count(F.lit(1)).alias("rows"), _positive_count())
    return g.select("ChestPainType", "ExerciseAngina", "rows", "positive", (F.col("positive") / F.col("rows")).alias("rate"))


def age_band_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, diagnosis rate and mean measurements per ten-year age band."""
    published = Tables(spark, tables_dir).published_rows
    band = (F.floor(F.col("Age") / 10) * 10).cast("int")
    return published.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        _positive_count(),
        F.avg("Cholesterol").alias("mean_cholesterol"),
        F.avg("RestingBP").alias("mean_resting_bp"),
        F.avg("MaxHR").alias("mean_max_hr"),
    )


def heart_disease_by_sex(spark: SparkSession, tables_dir: str, results_dir: str | None = None) -> DataFrame:
    """Patients and positive diagnoses per sex, saved as CSV with a header for a dashboard."""
    t = Tables(spark, tables_dir)
    # Spark names the table itself, so a view of the caller's with that name stays.
    result = spark.sql(HEART_DISEASE_BY_SEX_SQL.replace("published_rows", "{table}"), table=t.published_rows)
    out = results_dir or run_folder(spark, "results")
    result.coalesce(1).write.mode("errorifexists").option("header", True).csv(out)
    return spark.read.schema("Sex string, rows bigint, positive bigint").option("header", True).csv(out)


# Patients and positive diagnoses per sex in the published table.
HEART_DISEASE_BY_SEX_SQL = """
SELECT Sex, COUNT(*) AS rows, SUM(CASE WHEN HeartDisease = '1' THEN 1 ELSE 0 END) AS positive
FROM published_rows
GROUP BY Sex
"""


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of each numeric column of the source table, in one pass."""
    master = Tables(spark, tables_dir).patient_master
    aggs = []
    for c in SOURCE_NUMERIC_COLUMNS:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__non_null"),
            F.sum(v.isNull().cast("long")).alias(f"{c}__nulls"),
            F.sum((v == 0).cast("long")).alias(f"{c}__zeros"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__stddev"),
        ]
    wide = master.agg(*aggs)
    stats = ["non_null", "nulls", "zeros", "min", "max", "mean", "stddev"]
    per_column = F.expr(
        f"stack({len(SOURCE_NUMERIC_COLUMNS)}, "
        + ", ".join(f"'{c}', " + ", ".join(f"`{c}__{s}`" for s in stats) for c in SOURCE_NUMERIC_COLUMNS)
        + f") as (column, {', '.join(stats)})"
    )
    out = wide.select(per_column)
    return out.select(
        "column",
        F.col("non_null").cast("long").alias("non_null"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.col("zeros"), F.lit(0)).cast("long").alias("zeros"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        F.col("mean").cast("double").alias("mean"),
        F.col("stddev").cast("double").alias("stddev"),
    )


def duplicate_profiles_in_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles (the twelve values, nulls equal) held by two or more record ids."""
    master = Tables(spark, tables_dir).patient_master
    return (
        master.groupBy(*DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("first_record_id"))
        .where(F.col("copies") >= 2)
    )


def _sketchable(c: str) -> F.Column:
    """A value the sketch hashes so that equal values hash equally (-0.0 counts as 0.0)."""
    if c == "Oldpeak":
        return F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)).cast("string")
    return F.col(c)


def approx_distinct_profiles(spark: SparkSession, tables_dir: str, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct non-null values per column and distinct profiles of the published table."""
    published = Tables(spark, tables_dir).published_rows
    profile = F.xxhash64(*[_sketchable(c) for c in DATA_COLUMNS])
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(c), lg_k)).alias(c) for c in DATA_COLUMNS]
    aggs.append(F.hll_sketch_estimate(F.hll_sketch_agg(profile, lg_k)).alias("profile"))
    wide = published.agg(*aggs)
    long = stack(wide, [], [(c, F.col(c)) for c in DATA_COLUMNS + ["profile"]], ("column", "estimate"))
    return long.select("column", F.col("estimate").cast("double").alias("estimate"))


def approx_numeric_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of the measured columns of the published table."""
    published = Tables(spark, tables_dir).published_rows
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    wide = published.agg(*[F.percentile_approx(F.col(c).cast("double"), ps, accuracy).alias(c) for c in MEASURE_COLUMNS])
    long = stack(wide, [], [(c, F.col(c)) for c in MEASURE_COLUMNS], ("column", "values"))
    return long.select(
        "column",
        F.posexplode(F.col("values")).alias("_i", "value"),
    ).select("column", F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("_i") + 1).alias("p"), F.col("value").cast("double").alias("value"))
