"""A published table that gains small files with every run, and is rewritten into few large ones.

Runs publish into a folder partitioned by batch_id. A rewrite gathers many batches into each file, with
batch_id as a column, and sorts them by it in parts, so that a query for one batch still skips most of the data.
Numbered notes in the table's folder say which folders make up the table. Adding a note is the one step
that changes what readers see.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.workspace import create_new, exists, freeze, list_files, read_small, run_folder
from hearth.schema import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA
from hearth.sinks.parquet import overwrite_partitions, read_partitioned, read_published
from hearth.sources.tables import Tables

FILE_BYTES = 128 * 1024 * 1024
_PARTS_PER_FILE = 16


def _fingerprint(rows: DataFrame) -> tuple:
    """The same for the same rows in any order, repeats included."""
    values = [part for c in PUBLISHED_COLUMNS for part in (F.col(c), F.col(c).isNull())]
    digests = [F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)") for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *map(F.sum, digests)).first())


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and total size of the files of a Parquet folder that hold rows."""
    files = read_partitioned(spark, PUBLISHED_SCHEMA, folder).groupBy("_metadata.file_path").agg(F.first("_metadata.file_size").alias("size"))
    return tuple(files.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first())


class CompactedTable:
    """The published table below `root`: rewritten files and the folders that runs published into since."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @classmethod
    def over(cls, spark: SparkSession, published: str, root: str) -> "CompactedTable":
        """Start a table with an existing folder partitioned by batch_id; runs go on publishing into it."""
        table = cls(spark, root)
        table._note(0, None, [published])
        return table

    def _note(self, number: int, rewritten: str | None, published: list[str]) -> None:
        if not create_new(self.spark, f"{self.root}/notes/{number:09d}", json.dumps([rewritten, published])):
            raise RuntimeError(f"another run has changed {self.root}; nothing was changed by this one")

    def _now(self) -> tuple[int, str | None, list[str]]:
        newest = max(list_files(self.spark, f"{self.root}/notes/*"))
        return int(newest), *json.loads(read_small(self.spark, f"{self.root}/notes/{newest}"))

    def folder(self) -> str:
        """Where runs publish now."""
        return self._now()[2][-1]

    def publish(self, rows: DataFrame) -> None:
        """Add new batches; readers see them at once."""
        overwrite_partitions(rows.select(*PUBLISHED_COLUMNS), self.folder())

    def read(self) -> DataFrame:
        """The table as it is now; later rewrites don't disturb the result."""
        _, rewritten, published = self._now()
        return self._rows(rewritten, published)

    def _rows(self, rewritten: str | None, published: list[str]) -> DataFrame:
        if rewritten:
            rows = self.spark.read.schema(PUBLISHED_SCHEMA).parquet(rewritten).select(*PUBLISHED_COLUMNS)
        else:
            rows = self.spark.createDataFrame([], PUBLISHED_SCHEMA)
        for folder in published:
            if exists(self.spark, folder):
                rows = rows.unionAll(read_published(self.spark, folder).select(*PUBLISHED_COLUMNS))
        return rows

    def compact(self, file_bytes: int = FILE_BYTES) -> str:
        """Rewrite all batches published so far into files of about `file_bytes`; returns their folder.

        Runs that start meanwhile publish into a new folder, which the next rewrite takes in. The new
        files count only once they are complete and hold the same rows as the old ones; a rewrite that
        stops before leaves the table as it was. If a run that began earlier is still publishing, the
        rewrite fails and can be repeated. Old files stay for open readers until you remove them.
        """
        number, rewritten, published = self._now()
        later = f"{self.root}/published-{uuid.uuid4().hex[:12]}"
        self._note(number + 1, rewritten, [*published, later])
        rows = self._rows(rewritten, published)
        sources = [f for f in [rewritten, *published] if f and exists(self.spark, f)]
        size = sum(data_files(self.spark, f)[1] for f in sources)
        folder = self._write(rows, size, file_bytes)
        files, size = data_files(self.spark, folder)
        if files > 1 + 2 * size // file_bytes:  # many small files take more room than their rows need
            folder = self._write(rows, size, file_bytes)
        # Listed anew, so that batches which a slow run has added since are noticed.
        if _fingerprint(self._rows(rewritten, published)) != _fingerprint(self._rows(folder, [])):
            raise RuntimeError("the table changed while it was rewritten; its old files stay in use")
        self._note(number + 2, folder, [later])
        return folder

    def _write(self, rows: DataFrame, size: int, file_bytes: int) -> str:
        """Write `rows` into files of about `file_bytes`, each made up of sorted parts.

        Packed rows take many times their room in memory, so no task sorts a whole file: the parts are
        sorted and written by tasks of their own, then only joined.
        """
        folder = f"{self.root}/rewritten-{uuid.uuid4().hex[:12]}"
        files = max(1, -(-size // file_bytes))
        # The hash splits a batch that is larger than a part.
        order = ["batch_id", F.xxhash64(*PUBLISHED_COLUMNS)]
        parts = rows.repartitionByRange(files * _PARTS_PER_FILE, *order).sortWithinPartitions("batch_id")
        freeze(parts, self.spark, "sorted-parts").coalesce(files).write.parquet(folder)
        return folder


def compact_published_table(spark: SparkSession, tables_dir: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """The published rows, stored with a folder for each batch, after a rewrite into few large files."""
    root = run_folder(spark, "compacted")
    published = f"{root}/published"
    overwrite_partitions(Tables(spark, tables_dir).published_rows.select(*PUBLISHED_COLUMNS), published)
    table = CompactedTable.over(spark, published, root)
    table.compact(file_bytes)
    return table.read()
