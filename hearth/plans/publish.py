"""The daily job: ingest pending batch files, stage them, publish them, record progress.

State lives in a `Store`: a staging area and a published table (Parquet partitioned by batch_id)
plus an append-only ledger. Progress is recorded only after the data it describes is written. A run
that finds batches staged completely by a run that stopped adopts them as they lie; batches that were
staged only in part are not visible and are cleaned again. Runs claim their files first, so two runs
at once publish every batch once, and a rerun finds nothing pending.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions import rules
from hearth.operators import clean
from hearth.operators.ordinal import positions_in_order, range_tagged
from hearth.plans import ledger as L
from hearth.plans.claims import CLAIM_HOURS, Claims
from hearth.plans.cleaning import Inbox
from hearth.plans.workspace import exists, freeze, list_files, move, run_folder
from hearth.schema import (
    DATA_COLUMNS,
    INBOX_FOLDER,
    LEDGER_SCHEMA,
    PROCESSED_FOLDER,
    PUBLISHED_COLUMNS,
    PUBLISHED_SCHEMA,
)
from hearth.sinks.parquet import overwrite_partitions, read_partitioned, read_published, write_new_folder
from hearth.sources import inbox

log = logging.getLogger(__name__)

# Label and clock of a run when the caller passes none: after every entry in the given tables.
DEFAULT_RUN = "2027_01_01_000000"
DEFAULT_NOW = dt.datetime(2027, 1, 1, 0, 0, 0)
# A first run when part of the files has arrived, and two more that see every file.
DAILY_RUNS = (
    (dt.datetime(2026, 10, 1, 2), dt.datetime(2026, 10, 1)),
    (dt.datetime(2027, 1, 1, 2), None),
    (dt.datetime(2027, 1, 2, 2), None),
)

# A staged batch file holds the run label and the twelve values; batch_id is its folder.
STAGED_FILE_SCHEMA = T.StructType([f for f in PUBLISHED_SCHEMA.fields if f.name != "batch_id"])


# Batches whose staging write has ended: the staged run they lie in, their file and the label of their rows.
COMPLETE_SCHEMA = "run string, path string, batch_id string, run_label string"
_FIRST_ENTRIES = "entries=first"


class Store:
    """Staging area, published table and ledger under one root folder.

    Each run stages into a folder of its own. A table beside the staging area names the batches that
    are complete there; everything else in it is left over from a write that stopped.
    """

    def __init__(self, spark: SparkSession, root: str, claim_hours: float = CLAIM_HOURS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging = f"{self.root}/staging"
        self.complete_path = f"{self.root}/complete"
        self.published_path = f"{self.root}/published"
        self.ledger_path = f"{self.root}/ledger"
        self.quarantine_path = f"{self.root}/quarantine"
        self.claims = Claims(spark, f"{self.root}/claims", claim_hours)

    @classmethod
    def seeded(cls, spark: SparkSession, published: DataFrame | None, ledger: DataFrame, root: str | None = None) -> "Store":
        """The store at `root`; a new one starts with the given published table and ledger.

        Jobs that never read or write the published table pass None for it; the first job that needs
        it fills it. A fill that stopped half-way is done again.
        """
        store = cls(spark, root or run_folder(spark, "store"))
        if published is not None and not exists(spark, f"{store.published_path}/_SUCCESS"):
            rows = published.select(*PUBLISHED_COLUMNS).hint("rebalance", "batch_id")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(store.published_path)
        first = f"{store.ledger_path}/{_FIRST_ENTRIES}"
        if not exists(spark, f"{first}/_SUCCESS"):
            ledger.select(*LEDGER_SCHEMA.fieldNames()).write.mode("overwrite").parquet(first)
        return store

    def published(self) -> DataFrame:
        return read_published(self.spark, self.published_path)

    def ledger(self) -> DataFrame:
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).select(*LEDGER_SCHEMA.fieldNames())

    def stage(self, rows: DataFrame, files: DataFrame, run: str) -> None:
        """Write cleaned `rows` of `files` (path, batch_id, run_label) as part of the staged run `run`.

        Staging a batch again replaces it. Its files count as complete, also those without rows, once
        all rows are written.
        """
        files = freeze(files.select(F.lit(run).alias("run"), "path", "batch_id", "run_label"), self.spark, "staged-files")
        overwrite_partitions(rows.select(*PUBLISHED_COLUMNS), f"{self.staging}/run={run}")
        files.write.parquet(f"{self.complete_path}/written={uuid.uuid4().hex[:12]}")

    def complete(self, pending: bool = True) -> DataFrame:
        """The batches that were staged completely; by default only in runs that aren't retired."""
        if not exists(self.spark, f"{self.complete_path}/written=*/_SUCCESS"):
            return self.spark.createDataFrame([], COMPLETE_SCHEMA)
        found = self.spark.read.schema(COMPLETE_SCHEMA).parquet(self.complete_path).drop("written").distinct()
        if not pending:
            return found
        return found.where(F.col("run").isin([n.removeprefix("run=") for n in list_files(self.spark, f"{self.staging}/run=*")]))

    def staged(self) -> DataFrame:
        """Rows of all completely staged batches outside `processed`, with the run that staged them."""
        if not exists(self.spark, f"{self.staging}/run=*"):
            return self.spark.createDataFrame([], PUBLISHED_SCHEMA).withColumn("run", F.lit(""))
        schema = T.StructType([*PUBLISHED_SCHEMA.fields, T.StructField("run", T.StringType())])
        rows = read_partitioned(self.spark, schema, f"{self.staging}/run=*", base=self.staging)
        return rows.join(self.complete().select("run", "batch_id"), ["run", "batch_id"], "left_semi").select("run", *PUBLISHED_COLUMNS)

    def retire(self, run: str) -> None:
        """Move a staged run to `processed`, where later scans pass it over."""
        if not move(self.spark, f"{self.staging}/run={run}", f"{self.staging}/processed/run={run}"):
            move(self.spark, f"{self.staging}/run={run}", f"{self.staging}/processed/again={uuid.uuid4().hex[:12]}/run={run}")

    def append_ledger(self, entries: DataFrame) -> None:
        """Add entries as a folder of their own, so that two runs can do so at once."""
        entries.select(*LEDGER_SCHEMA.fieldNames()).write.parquet(f"{self.ledger_path}/entries={uuid.uuid4().hex[:12]}")


class Landing(Inbox):
    """The landing tables, with pending files judged against the store's ledger."""

    def __init__(self, spark: SparkSession, tables_dir: str, store: Store):
        super().__init__(spark, tables_dir)
        self.store = store

    @property
    def ledger(self) -> DataFrame:
        return self.store.ledger()

    def pending(self) -> DataFrame:
        """Pending files, without those that were marked as unfit (`file_quarantine` into the store)."""
        marks = self.store.quarantine_path
        if not exists(self.spark, f"{marks}/_SUCCESS"):
            return super().pending()
        return super().pending().join(self.spark.read.schema("path string").parquet(marks), "path", "left_anti")


def clock(now: dt.datetime) -> F.Column:
    """A wall-clock UTC time as a timestamp without time zone, like the ledger's own times."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def labelled(cleaned: DataFrame, run_label: str) -> DataFrame:
    return cleaned.select("batch_id", F.lit(run_label).alias("run_label"), *DATA_COLUMNS)


def new_entries(
    batches: DataFrame,
    ledger: DataFrame,
    run_label: str | None,
    now: dt.datetime,
    stages: tuple[str, ...] | F.Column = ("ingest", "publish"),
    claim: int = 0,
) -> DataFrame:
    """Ledger entries for `batches` (path, batch_id[, run_label]): one per stage, ids above all existing.

    Ids need only be distinct and greater than every existing id, so each file takes a block of
    two ids starting at a unique, increasing row id: no sort, no single task. A
    `run_label` column in `batches` overrides the run label. Runs that overlap pass their claim's
    number, which sets their ids apart.
    """
    top = ledger.agg(F.coalesce(F.max("entry_id"), F.lit(0)).alias("_top")).first()["_top"] + (claim % 16 << 44)
    label = F.col("run_label") if "run_label" in batches.columns else F.lit(run_label)
    own = [stages.alias("_stages")] if isinstance(stages, F.Column) else []
    files = batches.select("path", "batch_id", label.alias("_label"), F.monotonically_increasing_id().alias("_file"), *own)
    of_file = F.col("_stages") if own else F.array(*[F.lit(s) for s in stages])
    rows = files.select("*", F.posexplode(of_file).alias("_stage", "stage"))
    return rows.select(
        (F.lit(top) + 1 + F.col("_file") * 2 + F.col("_stage")).cast("long").alias("entry_id"),
        "stage",
        F.when(F.col("stage") == "ingest", F.concat(F.lit(INBOX_FOLDER + "/"), inbox.name_of(F.col("path")))).alias("path"),
        "batch_id",
        F.col("_label").alias("run_label"),
        clock(now).alias("recorded_at"),
    )


def record_publish_ledger(
    spark: SparkSession, tables_dir: str, run_label: str = DEFAULT_RUN, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """The ingest and publish entries a clean-and-publish run appends for every pending file."""
    box = Inbox(spark, tables_dir)
    return new_entries(box.pending().select("path", "batch_id"), box.ledger, run_label, now)


# ----------------------------------------------------------------------------------------------
# Staged batches: ingested according to the ledger, with their file still listed.


def staged_batches(files: DataFrame, ledger: DataFrame, published: DataFrame) -> DataFrame:
    """Batches with an ingest entry whose file is listed by name in the inbox or processed folder.

    Columns: batch_id, path (the listed file; the processed copy when both exist), run_label and
    ingested_at of the latest ingest entry, and `published` (a publish entry exists or the batch_id
    occurs in the published table).
    """
    listed = inbox.classify(files).where(F.col("folder").isin(INBOX_FOLDER, PROCESSED_FOLDER))
    names = listed.select(F.col("file_name").alias("_name"), "path", (F.col("folder") == PROCESSED_FOLDER).alias("_retired"))
    entries = L.ingest_entries(ledger).select("batch_id", inbox.name_of(F.col("path")).alias("_name")).distinct()
    chosen = (
        entries.join(names, "_name")
        .groupBy("batch_id")
        .agg(F.max(F.struct("_retired", "path")).alias("_f"))
        .select("batch_id", F.col("_f.path").alias("path"))
    )
    done = (
        L.publish_entries(ledger).select("batch_id")
        .unionByName(L.published_batches(published))
        .distinct()
        .withColumn("published", F.lit(True))
    )
    return (
        chosen.join(L.latest_ingest(ledger), "batch_id")
        .join(done, "batch_id", "left")
        .select("batch_id", "path", "run_label", "ingested_at", F.coalesce("published", F.lit(False)).alias("published"))
    )


def staged_rows(box: Inbox, staged: DataFrame) -> DataFrame:
    """Cleaned rows of the staged batches' files, each file alone, with its batch's id and label."""
    typed = box.typed(staged.select("path")).drop("line_no")
    ids = freeze(staged.select("path", "batch_id", "run_label"), box.spark, "staged-batches")
    rows = typed.join(ids, "path").drop("path")
    return clean.clean_records(rows, ("batch_id", "run_label")).select(*PUBLISHED_COLUMNS)


def publish_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged batches that still need publishing: no publish entry, not in the published table."""
    box = Inbox(spark, tables_dir)
    staged = staged_batches(box.files, box.ledger, box.tables.published_rows)
    return staged.where(~F.col("published")).select("batch_id", "run_label", "ingested_at")


def restage(box: Inbox, store: Store, staged: DataFrame, run: str) -> None:
    """Clean and stage those of the batches `staged` (path, batch_id, run_label) that the store doesn't hold."""
    missing = freeze(staged.join(store.complete(pending=False).select("batch_id"), "batch_id", "left_anti"), box.spark, "to-stage")
    if not missing.isEmpty():
        store.stage(staged_rows(box, missing), missing, run)


def publish_staged(store: Store, batches: DataFrame, run_label: str, now: dt.datetime, claim: int = 0) -> DataFrame:
    """Copy staged `batches` (batch_id) into the published table, record them, retire their runs.

    A batch that the table or a publish entry has already is not copied. Partitions are copied whole or
    not at all, so a copy that stopped goes on where it ended. Entries are added only after the copy,
    also for batches without a row: a publish entry with `run_label`, and an ingest entry with the
    staged rows' label, each unless there is one. Returns the rows copied.
    """
    spark, ledger = store.spark, store.ledger()
    chosen = store.complete().join(batches.select("batch_id").distinct(), "batch_id", "left_semi")
    # If two runs staged a batch, one of them counts.
    chosen = chosen.groupBy("batch_id").agg(F.min(F.struct("run", "path", "run_label")).alias("of")).select("batch_id", "of.*")
    recorded = L.publish_entries(ledger).select("batch_id").distinct().withColumn("recorded", F.lit(True))
    held = L.published_batches(store.published()).withColumn("held", F.lit(True))
    ingested = inbox.ingest_paths(ledger).select(F.col("path").alias("source"), F.lit(True).alias("ingested"))
    source = F.concat(F.lit(f"{INBOX_FOLDER}/"), inbox.name_of(F.col("path")))
    chosen = chosen.withColumn("source", source).join(recorded, "batch_id", "left").join(held, "batch_id", "left").join(ingested, "source", "left")
    chosen = freeze(chosen, spark, "to-publish")
    fresh = chosen.where("recorded is null and held is null").select("run", "batch_id")
    rows = store.staged().join(fresh, ["run", "batch_id"], "left_semi").select(*PUBLISHED_COLUMNS)
    overwrite_partitions(rows, store.published_path)
    missing = F.array_compact(F.array(F.when(F.isnull("ingested"), F.lit("ingest")), F.when(F.isnull("recorded"), F.lit("publish"))))
    entries = new_entries(chosen, ledger, None, now, missing, claim)
    store.append_ledger(entries.withColumn("run_label", F.when(F.col("stage") == "publish", F.lit(run_label)).otherwise(F.col("run_label"))))
    for run in [row.run for row in chosen.select("run").distinct().collect()]:
        store.retire(run)
    return store.published().join(fresh, "batch_id", "left_semi").select(*PUBLISHED_COLUMNS)


def publish_pending(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, run_label: str = DEFAULT_RUN, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Publish staged batches that were ingested but never published, and only those.

    Batches that lie in the store's staging area are copied from there; rows of others are cleaned
    again first. Each gets a publish entry, and its staged run moves to `processed`. Returns the rows added.
    """
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger, store_root)
    staged = freeze(staged_batches(box.files, store.ledger(), store.published()).where(~F.col("published")), spark, "unpublished")
    restage(box, store, staged, f"restaged_{run_label}")
    return publish_staged(store, staged, run_label, now)


def parquet_scan_pending(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Rows of the staged batches that wait for publishing, with batch_id from their folders.

    Staged batches that the store doesn't hold yet are staged first, published ones under `processed`.
    """
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, None, box.ledger, store_root)
    staged = freeze(staged_batches(box.files, store.ledger(), box.tables.published_rows), spark, "staged")
    restage(box, store, staged.where("not published"), "waiting")
    restage(box, store, staged.where("published"), "published")
    store.retire("published")
    return store.staged().select(*PUBLISHED_COLUMNS)


def publish_parquet(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """The published table after copying every pending staged batch into it."""
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger, store_root)
    publish_pending(spark, tables_dir, store.root)
    return store.published()


# ----------------------------------------------------------------------------------------------
# Ingest: pending files are cleaned, staged, and recorded.


def stage_pending(landing: Landing, files: DataFrame, run_label: str) -> None:
    """Clean and stage `files` (path, batch_id), but for those that a run staged completely before it stopped."""
    known = landing.store.complete().select("path")
    files = freeze(files.join(known, "path", "left_anti").withColumn("run_label", F.lit(run_label)), landing.spark, "to-clean")
    if not files.isEmpty():
        landing.store.stage(labelled(landing.cleaned(files.select("path")), run_label), files, run_label)


def ingest_pending(landing: Landing, run_label: str, now: dt.datetime) -> DataFrame:
    """Clean every pending file alone, stage it, then record an ingest entry per file.

    Returns one row per ingested file: path, batch_id, rows_out (cleaned rows, possibly 0), run_label.
    Files that another run holds are left to it.
    """
    spark, store = landing.spark, landing.store
    claim, files = store.claims.take(landing.pending, run_label)
    try:
        if files.isEmpty():
            log.info("no pending batch file")
            return spark.createDataFrame([], "path string, batch_id string, rows_out bigint, run_label string")
        stage_pending(landing, files, run_label)
        staged = freeze(store.complete().join(files.select("path"), "path", "left_semi"), spark, "ingested")
        store.append_ledger(new_entries(staged.select("path", "batch_id", "run_label"), store.ledger(), None, now, ("ingest",), claim))
    finally:
        store.claims.release(claim)
    counts = store.staged().groupBy("run", "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    return staged.join(counts, ["run", "batch_id"], "left").select("path", "batch_id", F.coalesce("_n", F.lit(0)).cast("long").alias("rows_out"), "run_label")


def ingest_once(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, run_label: str = DEFAULT_RUN, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Ingest each pending landing file once, recording it in the ledger after its batch is written."""
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, None, box.ledger, store_root)
    return ingest_pending(Landing(spark, tables_dir, store), run_label, now)


def clean_and_publish_run(landing: Landing, run_label: str, now: dt.datetime) -> DataFrame:
    """One daily run: stage every pending file, publish the new batches, then record both stages.

    A batch whose batch_id is already published or has a publish entry is staged but not copied.
    Files that another run holds are left to it; what a stopped run staged completely is published as
    it lies. With no pending file nothing changes. Returns the published table after the run.
    """
    store = landing.store
    claim, files = store.claims.take(landing.pending, run_label)
    try:
        if files.isEmpty():
            log.info("no pending batch file")
        else:
            stage_pending(landing, files, run_label)
            publish_staged(store, files, run_label, now, claim)
    finally:
        store.claims.release(claim)
    return store.published()


def clean_and_publish(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, run_label: str = DEFAULT_RUN, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """The daily job over the given tables: the published table after one run."""
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger, store_root)
    return clean_and_publish_run(Landing(spark, tables_dir, store), run_label, now)


def publish_with_gate(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, run_label: str = DEFAULT_RUN, now: dt.datetime = DEFAULT_NOW, share: float = 0.5
) -> DataFrame:
    """The daily job for those pending files only of whose distinct rows at least `share` survive cleaning.

    The others are held: nothing of them is published, recorded or retired, so the next run judges them
    again. Returns one row per pending file with its distinct rows, how many of them miss a value, break
    a rule or were kept, and the decision: published, held, or known if the batch was published before.
    """
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger, store_root)
    landing = Landing(spark, tables_dir, store)
    files = landing.pending().select("path", "batch_id")
    distinct = clean.dedup_rows(landing.typed(files).drop("line_no"))
    counts = distinct.groupBy("path").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.count_if(rules.has_missing()).alias("missing_rows"), F.count_if(rules.is_clean()).alias("kept_rows")
    )
    known = L.publish_entries(store.ledger()).select("batch_id").union(L.published_batches(store.published())).distinct()
    judged = files.join(counts, "path", "left").fillna(0).join(known.withColumn("known", F.lit(True)), "batch_id", "left")
    passes = (F.col("distinct_rows") > 0) & (F.col("kept_rows") >= share * F.col("distinct_rows"))
    decision = F.when(~passes, "held").when(F.col("known"), "known").otherwise("published")
    invalid = F.col("distinct_rows") - F.col("missing_rows") - F.col("kept_rows")
    report = judged.select("path", "distinct_rows", "missing_rows", invalid.alias("invalid_rows"), "kept_rows", decision.alias("decision"))
    report = freeze(report, spark, "gate")
    landing.files = landing.files.join(report.where("decision <> 'held'").select("path"), "path", "left_semi")
    clean_and_publish_run(landing, run_label, now)
    return report


def daily_runs_on_one_store(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, runs: tuple[tuple[dt.datetime, dt.datetime | None], ...] = DAILY_RUNS
) -> DataFrame:
    """The daily job run on several days against one lasting store; the published table at the end.

    `runs` gives each run's time, and the time before which files must have arrived for it to see
    them (None: it sees all). Only the first run finds an empty store and fills it.
    """
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger, store_root)
    for now, arrived_before in runs:
        landing = Landing(spark, tables_dir, store)
        if arrived_before is not None:
            landing.files = landing.files.where(F.col("arrived_at") < clock(arrived_before))
        clean_and_publish_run(landing, now.strftime("%Y_%m_%d_%H%M%S"), now)
    return store.published()


def replace_batch_partition(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, run_label: str = DEFAULT_RUN
) -> DataFrame:
    """Upsert by batch: each newly cleaned batch replaces all rows of its batch_id in the published table.

    Batches with rows replace their partition with a dynamic partition overwrite. Where a new batch has
    no surviving row and the table holds the batch, an empty static partition overwrite leaves it empty.
    Applying the same merge twice gives the same table.
    """
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, box.tables.published_rows, box.ledger, store_root)
    replace_batches(spark, store, box.cleaned(box.pending()), box.pending().select("batch_id"), run_label)
    return store.published()


def replace_batches(spark: SparkSession, store: Store, cleaned: DataFrame, batch_ids: DataFrame, run_label: str) -> None:
    """Replace the rows of the batches `batch_ids` by `cleaned`; those without a cleaned row end up empty."""
    rows = freeze(labelled(cleaned, run_label), spark, "replacing-rows")
    # Only a batch that the table holds has to be emptied.
    without_rows = batch_ids.join(rows.select("batch_id").distinct(), "batch_id", "left_anti")
    empty = [r.batch_id for r in L.published_batches(store.published()).join(without_rows, "batch_id", "left_semi").distinct().collect()]
    overwrite_partitions(rows, store.published_path)
    if empty:
        table = f"published_{uuid.uuid4().hex[:12]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in PUBLISHED_SCHEMA.fields)}) "
            f"USING parquet PARTITIONED BY (batch_id) LOCATION '{store.published_path}'"
        )
        for bid in empty:
            quoted = bid.replace("\\", "\\\\").replace("'", "\\'")
            cols = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in STAGED_FILE_SCHEMA.fields)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = '{quoted}') SELECT {cols} WHERE false")
        spark.sql(f"DROP TABLE {table}")


def dedup_published_latest_run(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Keep, per batch, only the rows of its latest run label; only batches that change are rewritten."""
    box = Inbox(spark, tables_dir)
    published = box.tables.published_rows
    store = Store.seeded(spark, published, box.ledger, store_root)
    labels = published.select("batch_id", "run_label").distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("_labels"), F.max("run_label").alias("_latest")
    )
    replayed = labels.where(F.col("_labels") > 1).select("batch_id", F.col("_latest").alias("run_label"))
    keep = published.select(*PUBLISHED_COLUMNS).join(replayed, ["batch_id", "run_label"], "left_semi")
    overwrite_partitions(keep, store.published_path)
    return store.published()


# ----------------------------------------------------------------------------------------------
# The one-file-per-run job.


def candidates(box: Inbox) -> DataFrame:
    """Pending files that yield at least one parsed row, with that row count."""
    pending = box.pending().select("path", "batch_id")
    # Every data line (not the first, not empty) yields exactly one parsed row, so counting the
    # lines needs no parsing.
    rows = box.data_lines(pending.select("path")).groupBy("path").agg(F.count(F.lit(1)).alias("data_rows"))
    return pending.join(rows, "path")


def etl_batch_run(landing: Landing, run_label: str, now: dt.datetime, out_root: str) -> DataFrame | None:
    """One run: clean the pending file with data that has the smallest path, write it to a new folder
    named with the run label, then record the file as ingested. Returns the rows written, or None
    (with a log message) when no file is available.
    """
    spark, store = landing.spark, landing.store
    first = candidates(landing).agg(F.min("path")).first()[0]
    if first is None:
        log.info("no batch file with data is available")
        return None
    chosen = spark.createDataFrame([(first,)], "path string")
    cleaned = labelled(landing.cleaned_file(first), run_label)
    target = f"{out_root.rstrip('/')}/heart_data{run_label}"
    write_new_folder(cleaned, target)
    store.append_ledger(new_entries(chosen.select("path", inbox.batch_id_of(F.col("path")).alias("batch_id")), store.ledger(), run_label, now, ("ingest",)))
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(target).select(*PUBLISHED_COLUMNS)


def etl_batch(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, run_label: str = DEFAULT_RUN, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """One run of the one-file-per-run job over the given tables."""
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, None, box.ledger, store_root)
    out = etl_batch_run(Landing(spark, tables_dir, store), run_label, now, f"{store.root}/parquets")
    return out if out is not None else spark.createDataFrame([], PUBLISHED_SCHEMA)


def drain_inbox_one_per_run(spark: SparkSession, tables_dir: str, store_root: str | None = None, first_run: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every run the daily schedule would make until no pending file with data remains.

    Run k takes the k-th candidate in path order, because each run retires the file it takes and
    the candidate set does not otherwise change between runs. All runs are therefore planned in one
    pass: each run's rows go to their own folder (partitioned by run_no) in one distributed write,
    and each run's ingest entry is appended after that write.
    """
    box = Inbox(spark, tables_dir)
    store = Store.seeded(spark, None, box.ledger, store_root)
    cand = candidates(box).select("path", "batch_id")
    tagged = freeze(range_tagged(cand, "path"), spark, "candidates")
    runs = positions_in_order(tagged, "path", "run_no").withColumn("run_no", F.col("run_no").cast("int"))
    day = clock(first_run) + F.make_interval(days=F.col("run_no") - 1)
    runs = runs.withColumn("run_label", F.date_format(day, "yyyy_MM_dd_HHmmss")).withColumn("recorded_at", day)
    runs = freeze(runs, spark, "runs")
    if runs.isEmpty():
        return spark.createDataFrame([], "run_no int, path string, batch_id string, rows_out bigint")
    cleaned = box.cleaned(runs.select("path")).join(runs.select("batch_id", "run_no", "run_label"), "batch_id")
    out = f"{store.root}/parquets"
    cleaned.hint("rebalance", "run_no").write.mode("errorifexists").partitionBy("run_no").parquet(out)
    top = store.ledger().agg(F.coalesce(F.max("entry_id"), F.lit(0))).first()[0]
    entries = runs.select(
        (F.lit(top) + F.col("run_no")).cast("long").alias("entry_id"),
        F.lit("ingest").alias("stage"),
        F.concat(F.lit(INBOX_FOLDER + "/"), inbox.name_of(F.col("path"))).alias("path"),
        "batch_id", "run_label", "recorded_at",
    )
    store.append_ledger(entries)
    written = read_partitioned(spark, "batch_id string, run_no int", out).groupBy("run_no").agg(F.count(F.lit(1)).alias("_n"))
    return runs.join(written, "run_no", "left").select(
        "run_no", "path", "batch_id", F.coalesce("_n", F.lit(0)).cast("long").alias("rows_out")
    )


def scan_pending_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending batch files that yield at least one parsed row, with their name and row count."""
    cand = candidates(Inbox(spark, tables_dir))
    return cand.select("path", inbox.name_of(F.col("path")).alias("file_name"), F.col("data_rows").cast("long"))


def parquet_sink_batch(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, run_label: str = DEFAULT_RUN
) -> DataFrame:
    """The batch the one-file-per-run job would take, cleaned and written to a new folder named
    with the run label (an existing folder fails the write), read back."""
    box = Inbox(spark, tables_dir)
    first = candidates(box).agg(F.min("path")).first()[0]
    if first is None:
        log.info("no batch file with data is available")
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    target = f"{(out_root or run_folder(spark, 'parquets')).rstrip('/')}/heart_data{run_label}"
    write_new_folder(labelled(box.cleaned_file(first), run_label), target)
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(target).select(*PUBLISHED_COLUMNS)
