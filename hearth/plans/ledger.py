"""Reports that reconcile the run ledger with the landing listing and the published table.

The ledger and the listing hold one row per entry or file; the published table is large, so it
only ever contributes its distinct batch ids (a partial aggregation) to these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.parsing import seconds_between
from hearth.schema import DATA_COLUMNS, INBOX_FOLDER, PROCESSED_FOLDER
from hearth.sources import inbox
from hearth.sources.tables import Tables


def ingest_entries(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("stage") == "ingest")


def publish_entries(ledger: DataFrame) -> DataFrame:
    return ledger.where(F.col("stage") == "publish")


def published_batches(published: DataFrame) -> DataFrame:
    return published.select("batch_id").distinct()


def latest_ingest(ledger: DataFrame) -> DataFrame:
    """Per batch_id, the run_label and recorded_at of its latest ingest entry (ties: greater label)."""
    latest = F.max(F.struct("recorded_at", "run_label"))
    return (
        ingest_entries(ledger)
        .groupBy("batch_id")
        .agg(latest.alias("_l"))
        .select("batch_id", F.col("_l.run_label").alias("run_label"), F.col("_l.recorded_at").alias("ingested_at"))
    )


def staged_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batch partitions that no ingest entry records, as a run leaves them that ended too early.

    A partition is a folder `staged/batch_id=B/run_label=L` with at least one `.parquet` file.
    `complete` tells whether its write had ended, `other_runs` how many runs did record the batch.
    """
    t = Tables(spark, tables_dir)
    parts = F.col("parts")
    listed = t.staged_files.select(F.split("path", "/", -1).alias("parts"), "bytes", "written_at").where(
        (F.size("parts") == 4) & (parts[0] == "staged") & parts[1].startswith("batch_id=") & parts[2].startswith("run_label=")
    )
    is_data = parts[3].endswith(".parquet")
    staged = (
        listed.groupBy(
            F.substring(parts[1], F.lit(len("batch_id=") + 1), F.length(parts[1])).alias("batch_id"),
            F.substring(parts[2], F.lit(len("run_label=") + 1), F.length(parts[2])).alias("run_label"),
        )
        .agg(
            F.count_if(is_data).alias("files"),
            F.sum(F.when(is_data, F.col("bytes"))).alias("bytes"),
            F.max(F.when(is_data, F.col("written_at"))).alias("written_at"),
            F.bool_or(parts[3] == "_SUCCESS").alias("complete"),
        )
        .where("files > 0")
    )
    recorded = ingest_entries(t.run_ledger).select("batch_id", "run_label").distinct()
    runs = recorded.groupBy("batch_id").agg(F.count(F.lit(1)).alias("other_runs"))
    published = published_batches(t.published_rows).withColumn("published", F.lit(True))
    return (
        staged.join(recorded, ["batch_id", "run_label"], "left_anti")
        .join(runs, "batch_id", "left").join(published, "batch_id", "left")
        .select(
            "batch_id", "run_label", "files", "bytes", "written_at", "complete",
            F.coalesce("other_runs", F.lit(0)).cast("long").alias("other_runs"), F.coalesce("published", F.lit(False)).alias("published"),
        )
    )


def pending_inbox_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the daily job will do with each listed file: processed, ignored, ingested or pending."""
    t = Tables(spark, tables_dir)
    files = inbox.classify(t.inbox_files)
    done = inbox.ingest_paths(t.run_ledger).withColumn("_ingested", F.lit(True))
    status = (
        F.when(F.col("folder") == PROCESSED_FOLDER, "processed")
        .when(~F.col("is_batch_name"), "ignored")
        .when((F.col("folder") == INBOX_FOLDER) & F.coalesce(F.col("_ingested"), F.lit(False)), "ingested")
        .otherwise("pending")
    )
    return files.join(done, "path", "left").select("path", status.alias("status"))


def replayed_ingest_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches with two or more ingest entries, with the labels of the first and the last."""
    t = Tables(spark, tables_dir)
    key = F.struct("recorded_at", "run_label")
    return (
        ingest_entries(t.run_ledger)
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("entries"), F.min(key).alias("_first"), F.max(key).alias("_last"))
        .where(F.col("entries") >= 2)
        .select("batch_id", "entries", F.col("_first.run_label").alias("first_label"), F.col("_last.run_label").alias("last_label"))
    )


def stuck_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files still waiting in the inbox folder although the ledger records them as ingested."""
    t = Tables(spark, tables_dir)
    waiting = inbox.classify(t.inbox_files).where(F.col("folder") == INBOX_FOLDER).select("path")
    latest = F.max(F.struct("recorded_at", "run_label"))
    entries = (
        ingest_entries(t.run_ledger)
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("entries"), latest.alias("_l"))
    )
    return waiting.join(entries, "path").select("path", "entries", F.col("_l.run_label").alias("last_label"))


def late_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending files older than the last ingest run, which a time-watermarked file stream could skip."""
    t = Tables(spark, tables_dir)
    watermark = ingest_entries(t.run_ledger).agg(F.max("recorded_at").cast("string")).first()[0]
    pending = inbox.pending_files(t.inbox_files, t.run_ledger)
    if watermark is None:
        return pending.where(F.lit(False)).select("path", "arrived_at", F.lit(0).cast("long").alias("lag_seconds"))
    w = F.lit(watermark).cast("timestamp_ntz")
    lag = F.floor(seconds_between(F.col("arrived_at"), w)).cast("long")
    return pending.where(F.col("arrived_at") < w).select("path", "arrived_at", lag.alias("lag_seconds"))


def ledger_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inconsistency between the ledger, the landing listing and the published table."""
    t = Tables(spark, tables_dir)
    ledger = t.run_ledger
    published = published_batches(t.published_rows).withColumn("_pub", F.lit(True))
    pub_entry = publish_entries(ledger).select("batch_id").distinct().withColumn("_pe", F.lit(True))
    ing_entry = ingest_entries(ledger).select("batch_id").distinct().withColumn("_ie", F.lit(True))
    ids = published.select("batch_id").unionByName(pub_entry.select("batch_id")).unionByName(ing_entry.select("batch_id")).distinct()
    flags = ids.join(published, "batch_id", "left").join(pub_entry, "batch_id", "left").join(ing_entry, "batch_id", "left")

    def has(c: str):
        return F.coalesce(F.col(c), F.lit(False))

    issues = F.array_compact(
        F.array(
            F.when(has("_pub") & ~has("_pe"), F.lit("published_unrecorded")),
            F.when(has("_pe") & ~has("_pub"), F.lit("recorded_unpublished")),
            F.when(has("_pe") & ~has("_ie"), F.lit("published_not_ingested")),
        )
    )
    by_flags = flags.select("batch_id", F.explode(issues).alias("issue"))

    listed = inbox.classify(t.inbox_files)
    in_inbox = listed.where(F.col("folder") == INBOX_FOLDER).select(F.col("file_name").alias("_name")).distinct()
    in_processed = listed.where(F.col("folder") == PROCESSED_FOLDER).select(F.col("file_name").alias("_name")).distinct()
    entries = ingest_entries(ledger).select("batch_id", inbox.name_of(F.col("path")).alias("_name"))
    not_moved = (
        entries.join(in_inbox, "_name", "left_semi")
        .join(in_processed, "_name", "left_anti")
        .select("batch_id", F.lit("ingested_not_moved").alias("issue"))
    )
    return by_flags.unionByName(not_moved).distinct()


def published_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches present in the published table under more than one run label."""
    per_label = Tables(spark, tables_dir).published_rows.groupBy("batch_id", "run_label").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_label.groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("labels"), F.sum("_n").alias("rows"), F.max("run_label").alias("latest_label"))
        .where(F.col("labels") >= 2)
        .select("batch_id", "labels", F.col("rows").cast("long").alias("rows"), "latest_label")
    )


def published_rows_per_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run label: distinct batches and rows that reached the published table."""
    per_batch = Tables(spark, tables_dir).published_rows.groupBy("run_label", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy("run_label").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("_n").cast("long").alias("rows")
    )



def cross_batch_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published profiles (the twelve values, text compared exactly) found in two or more batches."""
    published = Tables(spark, tables_dir).published_rows
    per_batch = published.groupBy(*DATA_COLUMNS, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_batch.groupBy(*DATA_COLUMNS)
        .agg(F.count(F.lit(1)).alias("batches"), F.sum("_n").cast("long").alias("rows"))
        .where(F.col("batches") >= 2)
    )
