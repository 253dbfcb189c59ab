"""Tables with a folder for each batch."""

import uuid

from hearth.plans.workspace import run_folder
from hearth.sinks.parquet import overwrite_partitions, read_partitioned


def test_few_tasks_list_many_folders(spark):
    path = run_folder(spark, "many-batches")
    overwrite_partitions(spark.range(80).selectExpr("id AS Age", "concat('b', id) AS batch_id"), path)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before, group = spark.conf.get(setting), uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "listing")
    try:
        table = read_partitioned(spark, "Age bigint, batch_id string", path)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.sparkContext.setLocalProperty("spark.job.description", None)
    tracker = spark.sparkContext.statusTracker()
    tasks = [tracker.getStageInfo(stage).numTasks for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(setting) == before
    assert table.count() == 80
