"""Exact copies of documents, found by sorting the texts.

Texts are range-partitioned by their leading characters, digest and id, and each partition is sorted,
so equal texts become neighbours and are compared in full. Because the id is part of the range, a
text with very many copies spreads over several partitions. Only a partition's first and last text
can continue in another one; those few are matched across partitions afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.plans.workspace import freeze

WHITE_SPACE = r"[\x20\x09-\x0D]+"
LEADING_CHARS = 16
_RUN_ROWS = (
    "doc_id long, text_sha256 string, keep_id long, group_size long, kept boolean, part int, at_edge boolean, edge_text string"
)


def normalised(text: Column) -> Column:
    """Every run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _rows(ids: pa.Array, digests: pa.Array, starts: np.ndarray, part: int, edge_text: str | None = None) -> pa.RecordBatch:
    """Output rows of whole runs; `starts` are the positions at which a run begins, from 0."""
    total = len(ids)
    sizes = np.diff(np.append(starts, total))
    first = np.repeat(starts, sizes)
    kept = first == np.arange(total)
    at_edge = edge_text is not None
    texts = pa.array([edge_text] + [None] * (total - 1), pa.string()) if at_edge else pa.nulls(total, pa.string())
    return pa.RecordBatch.from_arrays(
        [ids, digests, ids.take(pa.array(first)), pa.array(np.repeat(sizes, sizes)), pa.array(kept),
         pa.array(np.full(total, part, dtype=np.int32)), pa.array(np.full(total, at_edge)), texts],
        ["doc_id", "text_sha256", "keep_id", "group_size", "kept", "part", "at_edge", "edge_text"],
    )


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal texts in a sorted partition. Of the run still open, only ids and one text are held."""
    part = TaskContext.get().partitionId()
    text: str | None = None
    open_ids: list[pa.Array] = []
    open_digests: list[pa.Array] = []
    is_first = True

    def open_run(at_edge: bool) -> pa.RecordBatch:
        ids, digests = pa.concat_arrays(open_ids), pa.concat_arrays(open_digests)
        return _rows(ids, digests, np.array([0]), part, text if at_edge else None)

    for batch in batches:
        if not batch.num_rows:
            continue
        ids, digests, texts = batch.columns
        differs = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(np.append(text is None or texts[0].as_py() != text, differs))
        if not len(starts):
            open_ids.append(ids)
            open_digests.append(digests)
            continue
        if text is not None:
            open_ids.append(ids.slice(0, starts[0]))
            open_digests.append(digests.slice(0, starts[0]))
            yield open_run(is_first)
            is_first = False
        middle = starts[-1] - starts[0]
        if middle and is_first:
            end = starts[1]
            yield _rows(ids.slice(0, end), digests.slice(0, end), np.array([0]), part, texts[0].as_py())
            is_first = False
            starts, middle = starts[1:], starts[-1] - starts[1]
        if middle:
            yield _rows(ids.slice(starts[0], middle), digests.slice(starts[0], middle), starts[:-1] - starts[0], part)
        text = texts[int(starts[-1])].as_py()
        open_ids, open_digests = [ids.slice(starts[-1])], [digests.slice(starts[-1])]
    if text is not None:
        yield open_run(True)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256, one row per row of `docs`.

    Texts are equal if they are identical once every run of ASCII white space is one space; null
    counts as empty. The row with the smallest doc_id of each group is kept and keep_id names it;
    null ids come last. Of repeated rows with the smallest id exactly one is kept. text_sha256 is
    that of the normalised text. Only the columns doc_id and text of `docs` are read.
    """
    rows = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("text"))
    rows = rows.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text")
    lead, by_id = F.substring("text", 1, LEADING_CHARS), F.asc_nulls_last("doc_id")
    ordered = rows.repartitionByRange(lead, "text_sha256", by_id).sortWithinPartitions(lead, "text_sha256", "text", by_id)
    runs = freeze(ordered.mapInArrow(_compare_neighbours, _RUN_ROWS), docs.sparkSession, "equal-texts")

    # At most two rows per partition, without their texts once they are grouped.
    spanning = (
        runs.where("edge_text is not null")
        .groupBy("edge_text", "text_sha256")
        .agg(F.min(F.struct("part", "keep_id")).alias("first"), F.sum("group_size").alias("total"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
        .select("text_sha256", F.lit(True).alias("at_edge"), "first", "total")
    )
    joined = runs.drop("edge_text").join(F.broadcast(spanning), ["text_sha256", "at_edge"], "left")
    spans = F.col("total").isNotNull()
    return joined.select(
        "doc_id",
        F.when(spans, F.col("first.keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("total", "group_size").alias("group_size"),
        (F.col("kept") & (~spans | (F.col("part") == F.col("first.part")))).alias("kept"),
        "text_sha256",
    )
