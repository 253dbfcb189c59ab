"""From raw documents to token files: filter, deduplicate, decontaminate, mix, pack.

Each stage takes the documents that its predecessor kept. `run` writes every stage's result to the
shared work folder and reads it again, so a lost executor costs at most the stage in progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.llm import decontamination, jobs, mixing, quality, simhash, token_files
from hearth.plans.workspace import freeze
from hearth.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, learned from the labels in `folder`, holds to be good text."""
    return quality.keep_good(docs, jobs.quality_model(spark, docs, folder))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without questions of the benchmark in `folder`."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to the target shares of their sources, in random order."""
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS, jobs.OTHER_SOURCES)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents in the order given, and where each document lies in them."""
    return token_files.read_documents(token_files.write_token_files(docs, jobs.default_tokenizer(), by_id=False))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix),
    ("token files", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table `documents` of `folder`; returns the last one's result."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, folder), spark, name.replace(" ", "-"))
    return docs
