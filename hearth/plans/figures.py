"""The dashboard's figures, kept as sums per batch so that a refresh reads only what changed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans.catalog import VersionedTable
from hearth.plans.workspace import exists, freeze, matching_folders

GROUPS = ["Sex", "ChestPainType", "ExerciseAngina"]
_SUMS = "batch_id string, version string, Sex string, ChestPainType string, ExerciseAngina string, rows bigint, positive bigint, cholesterol bigint"


def _of(left: DataFrame, held: DataFrame, how: str) -> DataFrame:
    """Rows of `left` whose batch and version `held` has (left_semi) or lacks (left_anti)."""
    same = F.col("l.batch_id").eqNullSafe(F.col("h.batch_id")) & (F.col("l.version") == F.col("h.version"))
    return left.alias("l").join(held.alias("h"), same, how)


class Figures:
    """Stored sums per batch and patient group, each with the version of the batch whose rows it counts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.sums_path = f"{self.root}/sums"

    def _stored(self) -> DataFrame:
        """Sums of all refreshes that ended; two that ran at once may have counted the same batch."""
        ended = f"{self.sums_path}/refresh=*/_SUCCESS"
        if not exists(self.spark, ended):
            return self.spark.createDataFrame([], _SUMS)
        return self.spark.read.schema(_SUMS).parquet(*matching_folders(self.spark, ended)).distinct()

    def refresh(self, table: VersionedTable) -> list[str]:
        """Count the batches of `table` that are new or were replaced since; returns their ids."""
        changed = freeze(_of(table.held(), self._stored(), "left_anti"), self.spark, "changed-batches")
        batches = [row.batch_id for row in changed.select("batch_id").collect()]
        if batches:
            sums = table.read_versions(changed).groupBy("batch_id", "version", *GROUPS).agg(
                F.count(F.lit(1)).alias("rows"), F.count_if(F.col("HeartDisease") == "1").alias("positive"), F.sum("Cholesterol").alias("cholesterol")
            )
            sums.write.parquet(f"{self.sums_path}/refresh={uuid.uuid4().hex}")
        return batches

    def current(self, table: VersionedTable) -> DataFrame:
        """Figures per combination of `GROUPS` and per subtotal, where null stands for all values."""
        held = _of(self._stored(), table.held(), "left_semi")
        totals = held.cube(*GROUPS).agg(
            F.sum("rows").alias("rows"), F.count_distinct("batch_id").alias("batches"), F.sum("positive").alias("positive"), F.sum("cholesterol").alias("cholesterol")
        )
        return totals.select(*GROUPS, "rows", "batches", "positive", (F.col("positive") / F.col("rows")).alias("rate"), (F.col("cholesterol") / F.col("rows")).alias("mean_cholesterol"))
