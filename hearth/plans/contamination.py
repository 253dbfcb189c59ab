"""Make dirty test batches from the clean source table, write them as CSV, and measure cleaning.

The source is `patient_master` (record_id plus the twelve fields, flags as integers). Everything
is seeded: the same seed gives the same batches on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import clean
from hearth.operators import contaminate as C
from hearth.plans.workspace import freeze, run_folder
from hearth.schema import DATA_COLUMNS, FLAG_COLUMNS, SOURCE_NUMERIC_COLUMNS
from hearth.sinks.csv import read_batch_csv, write_batch_csv
from hearth.sources.tables import Tables

DEFAULT_SEED = 42


def source(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    master = Tables(spark, tables_dir).patient_master
    return master, master.count()


def inject_nulls(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    master, n = source(spark, tables_dir)
    return C.inject_nulls(master, seed, n)


def inject_outliers(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    master, n = source(spark, tables_dir)
    return C.inject_outliers(master, seed, n)


def inject_bad_tokens(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    master, _ = source(spark, tables_dir)
    return C.inject_bad_tokens(master, seed)


def split_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    master, n = source(spark, tables_dir)
    return C.split_batches(master.select("record_id"), n).select("record_id", "batch_no")


def split_source(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int]:
    master, n = source(spark, tables_dir)
    return C.split_batches(master, n), n


def sample_exact(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    batched, n = split_source(spark, tables_dir)
    return C.sample_exact(batched, seed, n).select("batch_no", "record_id", *DATA_COLUMNS)


def append_duplicates(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    batched, n = split_source(spark, tables_dir)
    return C.append_duplicates(batched, seed, n).select("batch_no", "record_id", *DATA_COLUMNS)


def contaminated(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> tuple[DataFrame, int]:
    """Cell contamination over the whole table, then the split, then each batch's appended sample.

    Rows carry record_id, batch_no, the twelve values as text and `src_*` source values.
    """
    master, n = source(spark, tables_dir)
    dirty = C.contaminate_cells(master, seed, n)
    batched = dirty.withColumn("batch_no", C.batch_no_column(C.split_bounds(master, n)))
    return C.append_duplicates(batched, seed, n), n


def contaminate(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Dirty test batches written as one CSV file with a header per batch; returns the written rows."""
    rows, n = contaminated(spark, tables_dir, seed)
    # Computed once: both the files and the result are taken from it.
    written = freeze(rows.select("batch_no", "record_id", *DATA_COLUMNS), spark, "dirty-rows")
    if n > 0:
        write_batch_csv(written.drop("record_id"), out_dir or run_folder(spark, "dirty-batches"))
    return written


def csv_sink_batches(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Contaminated batches written as CSV, one file per batch, read back with the declared schema."""
    rows, _ = contaminated(spark, tables_dir, seed)
    out = out_dir or run_folder(spark, "dirty-batches")
    write_batch_csv(rows.select("batch_no", *DATA_COLUMNS), out)
    return read_batch_csv(spark, out).select("batch_no", *DATA_COLUMNS)


def contamination_audit(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per column and kind (null, times100, token, other), the cells the contamination changed.

    Contamination maps each source row to one dirty row, so both sides of the comparison sit in
    the same row and no join is needed; appended copies are not part of this map.
    """
    master, n = source(spark, tables_dir)
    dirty = C.contaminate_cells(master, seed, n)
    kinds = []
    for c in DATA_COLUMNS:
        out, src = F.col(c), F.col(f"src_{c}")
        if c in SOURCE_NUMERIC_COLUMNS:
            num = out.try_cast("double")
            srcd = src.cast("double")
            null = src.isNotNull() & out.isNull()
            token = F.coalesce(out == C.BAD_TOKEN, F.lit(False))
            times = F.coalesce((srcd != 0) & (num == srcd * C.OUTLIER_FACTOR), F.lit(False))
            same = F.coalesce(num == srcd, F.lit(False)) | (src.isNull() & out.isNull())
            other = ~null & ~token & ~times & ~same
        else:
            null = src.isNotNull() & out.isNull()
            token = F.lit(False)
            times = F.lit(False)
            other = ~null & ~out.eqNullSafe(src)
        kinds += [(c, "null", null), (c, "times100", times), (c, "token", token), (c, "other", other)]
    sums = dirty.agg(*[F.sum(cond.cast("long")).alias(f"{c}|{k}") for c, k, cond in kinds])
    stacked = F.expr(
        f"stack({len(kinds)}, " + ", ".join(f"'{c}', '{k}', `{c}|{k}`" for c, k, _ in kinds) + ") as (column, kind, cells)"
    )
    return sums.select(stacked).select("column", "kind", F.coalesce(F.col("cells"), F.lit(0)).cast("long").alias("cells"))


def clean_roundtrip_recovery(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> DataFrame:
    """Contaminate, write the batches as CSV, clean each batch alone, count what comes back intact."""
    rows, n = contaminated(spark, tables_dir, seed)
    out = out_dir or run_folder(spark, "dirty-batches")
    write_batch_csv(rows.select("batch_no", *DATA_COLUMNS), out)
    dirty = read_batch_csv(spark, out)
    cleaned = clean.clean_records(dirty.select("batch_no", *DATA_COLUMNS), ("batch_no",))
    batched, _ = split_source(spark, tables_dir)
    source_rows = batched.select(
        "batch_no", *[F.col(c).cast("string").alias(c) if c in FLAG_COLUMNS else F.col(c) for c in DATA_COLUMNS]
    )
    intact = cleaned.join(source_rows.distinct(), ["batch_no", *DATA_COLUMNS], "left_semi")
    per_batch = [
        batched.groupBy("batch_no").agg(F.count(F.lit(1)).alias("source_rows")),
        dirty.groupBy("batch_no").agg(F.count(F.lit(1)).alias("dirty_rows")),
        cleaned.groupBy("batch_no").agg(F.count(F.lit(1)).alias("clean_rows")),
        intact.groupBy("batch_no").agg(F.count(F.lit(1)).alias("intact")),
    ]
    result = per_batch[0]
    for t in per_batch[1:]:
        result = result.join(t, "batch_no", "left")
    zero = F.lit(0).cast("long")
    return result.select(
        F.col("batch_no").cast("int").alias("batch_no"),
        F.col("source_rows").cast("long").alias("source_rows"),
        F.coalesce("dirty_rows", zero).alias("dirty_rows"),
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("intact", zero).alias("intact"),
    )


def csv_scan_inferred(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the source table as CSV with a header, then read it back inferring every column's type."""
    master, _ = source(spark, tables_dir)
    out = out_dir or run_folder(spark, "source-csv")
    (
        master.select("record_id", *DATA_COLUMNS)
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    return spark.read.option("header", True).option("inferSchema", True).csv(out)

