"""CSV batch files: written by batch with a header, read back with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.schema import BATCH_SCHEMA, DATA_COLUMNS


def write_batch_csv(df: DataFrame, path: str) -> None:
    """Write the twelve values of each batch_no under `batch_no=<n>/`, with a header and no index.

    A batch is one file, or several with a header each when it is too large for one task. Values
    are written as they are: nulls as empty fields, no trimming of spaces.
    """
    (
        df.select("batch_no", *DATA_COLUMNS)
        .hint("rebalance", "batch_no")
        .write.mode("errorifexists")
        .partitionBy("batch_no")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_batch_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read batch CSV files with a header and the declared schema; unparsable cells become null.

    The batch number comes from the `batch_no=<n>` folder of each file.
    """
    return (
        spark.read.schema(T.StructType([T.StructField("batch_no", T.IntegerType()), *BATCH_SCHEMA.fields]))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("batch_no", *DATA_COLUMNS)
    )
