"""The operators of this package applied to the tables of a folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import conversations, decontamination, exact_dedup, line_chunks, mixing, passages, quality, ranked_search, secret_scan, simhash, spelling_variants, warc
from hearth.llm import token_files as packed
from hearth.plans.workspace import run_folder
from hearth.sources.tables import read_table

# The largest source is held to a tenth of the text, two trusted ones are raised.
SOURCE_WEIGHTS = {"src0": 0.1, "src1": 0.1, "src2": 0.1}
OTHER_SOURCES = 0.7

# The kinds of secret whose findings are also counted and digested on their own.
COUNTED_SECRETS = ("assign", "access", "hex")


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels are only for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    return quality.learn_quality(docs, read_table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages that an earlier one has, and where they were."""
    return passages.remove_repeated_passages(read_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest doc_id among its near copies."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, as it is or with other numbers, units and names."""
    return decontamination.find_benchmark_copies(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated and shuffled so that sources have their target shares of the text."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, OTHER_SOURCES)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without blocks of lines that occur earlier."""
    return line_chunks.remove_repeated_chunks(read_table(spark, folder, "documents"))


def whole_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that no other one continues, rendered as training text."""
    return conversations.maximal_conversations(read_table(spark, folder, "conversations"))


def token_files(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded into token files and read back: where it starts, its length and checksum."""
    return packed.read_documents(packed.write_token_files(read_table(spark, folder, "documents"), tokenizer_file or default_tokenizer()))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    return warc.read_archives(warc.write_archives(read_table(spark, folder, "pages")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score, learned from labels outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_documents(docs, quality_model(spark, docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Every document with the secrets in it: counts per kind, all spans, and a digest of the counted kinds' spans.

    With a lasting `ledger` folder only texts and rules that it doesn't know are scanned.
    """
    found = secret_scan.scan_versions(read_table(spark, folder, "documents"), ledger or f"{run_folder(spark, 'secrets')}/ledger")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED_SECRETS]
    digest = F.sha2(secret_scan.spans_text(of_kinds(*COUNTED_SECRETS)), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secret_scan.spans_text(F.col("findings")).alias("spans"))


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """For each benchmark item, the 50 documents that rank highest for its words."""
    index = ranked_search.build_index(read_table(spark, folder, "documents"))
    items = read_table(spark, folder, "benchmark").withColumnRenamed("item_id", "query_id")
    return ranked_search.search(index, items).withColumnRenamed("query_id", "item_id")


def spelling_variants_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every longer word that the documents repeat, with the usual form that it is a variant of."""
    return spelling_variants.spelling_variants(read_table(spark, folder, "documents"))
