"""Raw files that tasks write to and read from the shared work folder.

A task writes under a name of its own and reports it in its output rows. Only reported files count,
so a task that is lost or run twice leaves at worst a file that nothing reads.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hearth.plans.workspace import run_folder

# Hadoop's names for object stores, and what Arrow calls them.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def qualified(spark: SparkSession, path: str) -> str:
    """The full URI of a path in the file system where Spark itself would write it.

    A path without a scheme lies in the cluster's default file system, not on a local disk.
    """
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = store.makeQualified(place).toString()
    return uri if "://" in uri else uri.replace(":/", ":///", 1)


def new_folder(spark: SparkSession, job: str) -> str:
    """The URI of a new, unique folder for the files of one run of `job`."""
    return qualified(spark, run_folder(spark, job))


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a URI as Spark writes it, and the path in it."""
    scheme, colon, rest = uri.partition(":")
    return fs.FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + colon + rest)


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file in `folder` (made if missing) as (its URI, an output stream to close)."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = open_store(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, store.open_output_stream(path)


def open_random_access(uri: str) -> pa.NativeFile:
    """A file for reading at any offset; local and mounted folders are memory-mapped."""
    store, path = open_store(uri)
    if isinstance(store, fs.LocalFileSystem):
        return pa.memory_map(path)
    return store.open_input_file(path)
