"""The published Parquet folder as a catalog table that SQL can query.

A table can also keep its batches in versions: new rows go to a folder of their own, and a new list of
which version holds each batch then takes the place of the old one. Readers see a batch's old rows or its
new ones, and files that an open query reads stay where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.plans.workspace import create_new, list_files, read_small, run_folder
from hearth.schema import PUBLISHED_COLUMNS, PUBLISHED_SCHEMA
from hearth.sinks.parquet import overwrite_partitions
from hearth.sources.tables import Tables

_WITH_VERSION = T.StructType([*PUBLISHED_SCHEMA.fields, T.StructField("version", T.StringType())])
_HELD = "batch_id string, version string"


def register_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register an external Parquet table over `location`, partitioned by batch_id, and discover
    its partitions. Call again (or `refresh_table`) after new batches are written."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in PUBLISHED_SCHEMA.fields if f.name != "batch_id")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}, `batch_id` string) "
        f"USING parquet PARTITIONED BY (batch_id) LOCATION '{location}'"
    )
    return refresh_table(spark, name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Make partitions written since registration visible, and drop cached file listings."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_published_table(spark: SparkSession, tables_dir: str, location: str | None = None) -> DataFrame:
    """Store the published rows as a folder partitioned by batch_id, register it, select everything."""
    published = Tables(spark, tables_dir).published_rows
    folder = location or run_folder(spark, "published")
    overwrite_partitions(published.select(*PUBLISHED_COLUMNS), folder)
    table = f"published_{uuid.uuid4().hex[:12]}"
    return register_table(spark, table, folder).select(*PUBLISHED_COLUMNS)


class VersionedTable:
    """A published table whose batches are replaced by switching to new versions below `root`.

    A version is a folder of few files that hold many batches each. A numbered note names the list of the
    versions in use. Adding a note switches all batches of a replacement in one step, however many there are.
    """

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark, self.name, self.root = spark, name, root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, rows: DataFrame, root: str | None = None, name: str | None = None) -> "VersionedTable":
        table = cls(spark, name or f"published_{uuid.uuid4().hex[:12]}", root or run_folder(spark, "published"))
        table.replace_batches(rows, "first")
        return table

    def _newest(self) -> int:
        return max(map(int, list_files(self.spark, f"{self.root}/notes/*")), default=0)

    def _held(self, number: int) -> DataFrame:
        if not number:
            return self.spark.createDataFrame([], _HELD)
        return self.spark.read.schema(_HELD).parquet(read_small(self.spark, f"{self.root}/notes/{number}"))

    def replace_batches(self, rows: DataFrame, version: str) -> None:
        """Write `rows` as a new version and switch all their batches to it in one step."""
        # Begins with a letter, so that it is never taken for a number or a date.
        version = f"v_{version}_{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/rows/version={version}"
        rows.select(*PUBLISHED_COLUMNS).hint("rebalance", "batch_id").write.parquet(folder)
        new = self.spark.read.schema(PUBLISHED_SCHEMA).parquet(folder).select("batch_id", F.lit(version).alias("version")).distinct()
        while True:
            number = self._newest()
            old, held = self._held(number).alias("old"), f"{self.root}/held/{uuid.uuid4().hex}"
            kept = old.join(new.alias("new"), F.col("old.batch_id").eqNullSafe(F.col("new.batch_id")), "left_anti")
            kept.unionByName(new).write.parquet(held)
            if create_new(self.spark, f"{self.root}/notes/{number + 1}", held):
                break
        self._show()

    def _show(self) -> None:
        """Let the catalog's name stand for the newest note, also if another run adds one meanwhile."""
        shown = None
        while shown != (newest := self._newest()):
            held = read_small(self.spark, f"{self.root}/notes/{newest}")
            columns = ", ".join(f"r.`{c}`" for c in PUBLISHED_COLUMNS)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.name} AS SELECT {columns} FROM parquet.`{self.root}/rows` r "
                f"LEFT SEMI JOIN parquet.`{held}` h ON r.batch_id <=> h.batch_id AND r.version = h.version"
            )
            shown = newest

    def held(self) -> DataFrame:
        """Each batch with the version that holds its rows at this moment: batch_id, version."""
        return self._held(self._newest())

    def read(self, held: DataFrame | None = None) -> DataFrame:
        """The table as it is now: later switches don't change what the result reads. By default all batches."""
        return self.read_versions(held).select(*PUBLISHED_COLUMNS)

    def read_versions(self, held: DataFrame | None = None) -> DataFrame:
        """Like `read`, with each row's version. Only folders of versions that `held` names are read."""
        held = self.held() if held is None else held
        folders = [f"{self.root}/rows/version={row.version}" for row in held.select("version").distinct().collect()]
        if not folders:
            return self.spark.createDataFrame([], _WITH_VERSION)
        rows = self.spark.read.option("basePath", f"{self.root}/rows").schema(_WITH_VERSION).parquet(*folders).alias("r")
        same = F.col("r.batch_id").eqNullSafe(F.col("h.batch_id")) & (F.col("r.version") == F.col("h.version"))
        return rows.join(held.alias("h"), same, "left_semi")
