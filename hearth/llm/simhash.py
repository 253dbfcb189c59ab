"""Near-duplicate documents by SimHash: fingerprints that differ in at most two bits are linked.

A fingerprint is cut into four blocks of 16 bits. Two fingerprints that differ in at most two bits
agree in at least two whole blocks, so joining on each pair of blocks finds every close pair; the
bit distance is then checked. Documents with equal fingerprints are one node, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearth.llm.components import connected_components
from hearth.plans.workspace import freeze

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BLOCK_BITS = 16
# Buckets up to this size compare their members with each other; larger ones meet at one-bit neighbours.
PAIRWISE_BUCKET = 64
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, unsigned.

    ASCII letters are lower-cased, words are separated by ASCII white space, and every run of
    `shingle_words` words counts as often as it occurs. A shorter text is one shingle; a text
    without words (or null) has fingerprint 0. A bit is set if over half the shingle hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    if total == 1:
        shingles = iter([b" ".join(words)])
    else:
        shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle_words))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, _HASHES_AT_ONCE):
        block = np.fromiter(islice(hashes, _HASHES_AT_ONCE), dtype="<u8", count=min(_HASHES_AT_ONCE, total - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash and `print`, the fingerprint as a signed BIGINT, one row per input row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints.view(np.int64))], ["doc_id", "text_hash", "print"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return rows.mapInArrow(of_batches, "doc_id long, text_hash long, print long")


def _bucket_keys(value: Column) -> Column:
    """A bucket per pair of blocks: the pair's number above its 32 bits."""
    block = [F.shiftrightunsigned(value, i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(4)]
    pairs = combinations(range(4), 2)
    return F.array(*[F.lit(n << 2 * BLOCK_BITS) + F.shiftleft(block[i], BLOCK_BITS) + block[j] for n, (i, j) in enumerate(pairs)])


def close_prints(prints: DataFrame) -> DataFrame:
    """Links (node, to) that connect every two values of the distinct column `print` within two bits.

    Within a small bucket each pair is compared. In a crowded bucket every member is filed under
    itself and its one-bit neighbours: two members within two bits share such an entry, members of
    an entry are within two bits of each other, and an entry has at most 65 members. Each links to
    the entry's smallest, so the links stay in proportion to the fingerprints.
    """
    keyed = prints.select("print", F.explode(_bucket_keys(F.col("print"))).alias("bucket"))
    sizes = keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = freeze(keyed.join(sizes, "bucket"), prints.sparkSession, "buckets")
    small = members.where(F.col("members") <= PAIRWISE_BUCKET)
    a = small.select("bucket", F.col("print").alias("node"))
    b = small.select("bucket", F.col("print").alias("to"))
    near = F.bit_count(F.col("node").bitwiseXOR(F.col("to"))) <= MAX_BITS
    pairwise = a.join(b, (a.bucket == b.bucket) & (F.col("node") > F.col("to")) & near).select("node", "to")

    flips = [F.lit((1 << i) - (1 << 64 if i == 63 else 0)) for i in range(64)]
    crowded = members.where(F.col("members") > PAIRWISE_BUCKET).select("print").distinct()
    entries = crowded.select("print", F.explode(F.array(F.lit(0), *flips)).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("entry")
    )
    hubs = entries.groupBy("entry").agg(F.min("print").alias("to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairwise.union(entries.join(hubs, "entry").select(F.col("print").alias("node"), "to"))


def _grouped(docs: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprinted rows, and for each fingerprint its group (the smallest fingerprint reachable)."""
    marked = freeze(fingerprints(docs, shingle_words), docs.sparkSession, "fingerprints")
    prints = marked.select("print").distinct()
    roots = connected_components(close_prints(prints)).withColumnRenamed("node", "print")
    return marked, prints.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, one row per row of `docs`.

    component_id is the smallest doc_id reachable over fingerprints that differ in at most two
    bits, the document itself included. Null and empty texts have fingerprint 0 and are linked like
    any other. Null ids are never the smallest; component_id is null only if no reachable row has
    an id. Repeated rows each get a row. Only the columns doc_id and text of `docs` are read.
    """
    marked, groups = _grouped(docs, shingle_words)
    lowest = marked.groupBy("print").agg(F.min("doc_id").alias("first_id")).join(groups, "print")
    named = lowest.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = groups.join(named, "root").select("print", "component_id")
    return marked.join(component, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of `docs`, all columns, without near copies: of each group the smallest doc_id stays.

    Rows without an id come last, ordered by a hash of their text. Of repeated rows one stays.
    """
    marked, groups = _grouped(docs, shingle_words)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    lowest = marked.groupBy("print").agg(F.min(order).alias("first")).join(groups, "print")
    kept = lowest.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["own_id", "own_hash"]).select("row.*")
