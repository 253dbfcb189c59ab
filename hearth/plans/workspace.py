"""Where jobs keep what they write: staged batches, the published table, the ledger, checkpoints.

Every job run gets a fresh folder under the shared folder the cluster names in
`spark.checkpoint.dir`, so nothing lands on a machine-local disk.
"""

from __future__ import annotations

import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of `job` (not created; writers create it)."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path, or anything that matches it as a pattern, exists in its Hadoop file system."""
    hpath, fs = _fs(spark, path)
    return bool(fs.globStatus(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder the job wrote to `target` (its parent is created); False if `target` exists."""
    src, fs = _fs(spark, source)
    dst, _ = _fs(spark, target)
    if fs.exists(dst) or not fs.exists(src):
        return False
    fs.mkdirs(dst.getParent())
    return bool(fs.rename(src, dst))


def list_files(spark: SparkSession, pattern: str) -> dict[str, float]:
    """Names of the files and folders that match `pattern`, with the time of their last change in seconds."""
    hpath, fs = _fs(spark, pattern)
    return {f.getPath().getName(): f.getModificationTime() / 1000 for f in fs.globStatus(hpath) or []}


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that hold a file matching `pattern`."""
    hpath, fs = _fs(spark, pattern)
    return [f.getPath().getParent().toString() for f in fs.globStatus(hpath) or []]


def create_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file; False if it exists already."""
    hpath, fs = _fs(spark, path)
    try:
        out = fs.create(hpath, False)
    except Py4JJavaError:
        if fs.exists(hpath):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_small(spark: SparkSession, path: str) -> str:
    """Text of a small file that another run may just be writing: waits a few seconds while it is empty."""
    hpath, fs = _fs(spark, path)
    for _ in range(10):
        size = fs.getFileStatus(hpath).getLen()
        if size:
            stream = fs.open(hpath)
            text = bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
            stream.close()
            return text
        time.sleep(0.5)
    return ""


def freeze(df, spark: SparkSession, job: str):
    """Write `df` to a new folder under the checkpoint root and read it back.

    Cuts the lineage at a point the job is about to change (a ledger it will append to, a table it
    will overwrite), and survives executor loss, unlike a cache.
    """
    path = run_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
