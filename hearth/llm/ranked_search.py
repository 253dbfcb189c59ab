"""Ranked search for words over an index whose documents are grouped by length.

A document's score for a query depends on its length only through a whole number m, its length
normaliser. Documents of equal m form a stratum. Within a stratum, a term's documents are listed by
how often they hold it (tf), so what a term adds to the score is computed once per tf instead of once
per document. The highest tf of each term bounds what any document of the stratum can score; strata
are visited from the highest bound down, and those that can't reach a query's best k are skipped.

The index is a table with one row per stratum, or several where a stratum is large. It covers every
term of every document and can be searched any number of times.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.plans.workspace import freeze

TOP = 50
# A row of the index ends after this many postings; a single document is never split.
POSTINGS_PER_ROW = 400_000
# Queries are sent to the tasks in blocks of about this many terms.
QUERY_TERMS_AT_ONCE = 1_000_000
# Documents whose words are counted at a time.
_DOCS_AT_ONCE = 1000
# Stands for a missing document id: such documents come last among equals.
NO_ID = (1 << 63) - 1

# ASCII letters become small, other ASCII characters but digits separate terms.
_FOLD = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
# Terms hold no spaces, so a list of terms is one string with spaces between them.
_INDEX_ROW = (
    "m long, docs array<long>, terms string, doc_counts array<int>, "
    "group_terms array<int>, group_tfs array<int>, group_ends array<int>, members array<int>"
)
_FOUND = "query long, doc long, score long"


class Index(NamedTuple):
    """An index table, its number of documents with terms, and the total of their terms."""

    strata: DataFrame
    documents: int
    total_terms: int


def terms_of(text: str | None) -> list[bytes]:
    """All terms in order, with repeats, in UTF-8: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.cumsum([0, *sizes])


def term_counts(rows: DataFrame) -> DataFrame:
    """id, n (terms with repeats), terms (distinct, one string) and tfs, for `rows` of an id and a text."""

    def of_docs(ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        counts = [Counter(terms_of(text.as_py())) for text in texts]
        terms = pa.array([b" ".join(c) for c in counts], pa.binary()).cast(pa.string())
        tfs = pa.array([tf for c in counts for tf in c.values()], pa.int32())
        tfs = pa.ListArray.from_arrays(pa.array(_offsets([len(c) for c in counts]), pa.int32()), tfs)
        return pa.RecordBatch.from_arrays([ids, pa.array([c.total() for c in counts], pa.int64()), terms, tfs], ["id", "n", "terms", "tfs"])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS_AT_ONCE):
                yield of_docs(*batch.slice(at, _DOCS_AT_ONCE).columns)

    return rows.mapInArrow(of_batches, "id long, n long, terms string, tfs array<int>")


def _terms(joined: pa.Array) -> pa.Array:
    """All terms of the strings of joined terms, in order."""
    return pc.split_pattern(joined, " ").flatten()


def _stratum(docs: pa.Array, sizes: np.ndarray, terms: pa.Array, tfs: pa.Array) -> tuple[str, dict[str, np.ndarray]]:
    """An index row's terms and lists: postings sorted by term and tf, as positions in `docs`."""
    coded = terms.dictionary_encode()
    code, tf = coded.indices.to_numpy(), tfs.to_numpy()
    doc = np.repeat(np.arange(len(docs), dtype=np.int32), sizes)
    order = np.lexsort((tf, code))
    code, tf = code[order], tf[order]
    starts = np.flatnonzero(np.append(True, (np.diff(code) != 0) | (np.diff(tf) != 0)))
    return " ".join(coded.dictionary.to_pylist()), {
        "docs": docs.to_numpy(), "doc_counts": np.bincount(code).astype(np.int32),
        "group_terms": code[starts], "group_tfs": tf[starts],
        "group_ends": np.append(starts[1:], len(code)).astype(np.int32), "members": doc[order],
    }


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows from documents (m, id, terms, tfs) sorted by m."""
    open_m, parts, postings = None, [], 0

    def closed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        docs, terms, tfs = (rows.column(name).combine_chunks() for name in ("id", "terms", "tfs"))
        joined, lists = _stratum(docs, pc.list_value_length(tfs).to_numpy(), _terms(terms), tfs.flatten())
        row = {"m": pa.array([open_m], pa.int64()), "docs": None, "terms": pa.array([joined])}
        row |= {name: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), pa.array(v)) for name, v in lists.items()}
        return pa.RecordBatch.from_pydict(row)

    for batch in batches:
        if not batch.num_rows:
            continue
        ms = batch.column("m").to_numpy()
        ends = np.cumsum(pc.list_value_length(batch.column("tfs")).to_numpy())
        at = 0
        while at < len(ms):
            if parts and (ms[at] != open_m or postings >= POSTINGS_PER_ROW):
                yield closed()
                parts, postings = [], 0
            open_m, before = ms[at], ends[at - 1] if at else 0
            full = np.searchsorted(ends, before + POSTINGS_PER_ROW - postings) + 1
            to = min(np.searchsorted(ms, open_m, side="right"), full)
            parts.append(batch.slice(at, to - at))
            postings += int(ends[to - 1] - before)
            at = to
    if parts:
        yield closed()


def build_index(docs: DataFrame) -> Index:
    """An index of `docs` (doc_id, text), written to the shared folder.

    Null and empty texts have no terms and are not found by any query. Every row counts as a document
    of its own, also where rows or ids repeat. Other columns are not read.
    """
    spark = docs.sparkSession
    ids = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    counted = freeze(term_counts(docs.select(ids.alias("id"), "text")).where("n > 0"), spark, "term-counts")
    documents, total = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not documents:
        return Index(spark.createDataFrame([], _INDEX_ROW), 0, 0)
    m = F.lit(50) + F.expr(f"(50 * n * {documents}L) div {total}L")
    placed = counted.select(m.alias("m"), "id", "terms", "tfs")
    # A stratum with very many postings is dealt out in parts, to several tasks.
    parts = F.ceil(F.sum(F.size("tfs")) / POSTINGS_PER_ROW).cast("int").alias("parts")
    parted = placed.join(freeze(placed.groupBy("m").agg(parts), spark, "strata"), "m")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")
    placed = parted.select("m", own, "id", "terms", "tfs").repartition("m", "part").sortWithinPartitions("m")
    return Index(freeze(placed.mapInArrow(_build, _INDEX_ROW), spark, "length-index"), documents, total)


def weighted_queries(index: Index, queries: DataFrame) -> DataFrame:
    """query, term and weight, for each distinct term of each query (query_id, text) that the index has."""
    asked = term_counts(queries.select(F.col("query_id").cast("long"), "text"))
    asked = freeze(asked.select(F.col("id").alias("query"), F.explode(F.split("terms", " ")).alias("term")).where("term <> ''").distinct(), queries.sparkSession, "query-terms")
    held = index.strata.select(F.inline(F.arrays_zip(F.split("terms", " ").alias("term"), "doc_counts")))
    held = held.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("doc_counts").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("df") + 1)))
    return asked.join(held, "term").select("query", "term", weight.cast("long").alias("weight"))


class _Best:
    """The k highest scores seen so far, equal ones by ascending document id."""

    def __init__(self, k: int):
        self.k, self.docs, self.scores = k, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def floor(self) -> int:
        """What a document must at least score to matter."""
        return self.scores[-1] if len(self.scores) == self.k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        matter = scores >= self.floor
        docs, scores = np.append(self.docs, docs[matter]), np.append(self.scores, scores[matter])
        order = np.lexsort((docs, -scores))[: self.k]
        self.docs, self.scores = docs[order], scores[order]


class _Block:
    """A block of queries: their terms and weights, flat, with where each query starts."""

    def __init__(self, rows: pd.DataFrame):
        number, self.queries = pd.factorize(rows["query"], use_na_sentinel=False)
        rows = rows.iloc[np.argsort(number, kind="stable")]
        self.starts = _offsets(np.bincount(number))
        self.term, vocabulary = pd.factorize(rows["term"])
        self.vocabulary = pa.array(vocabulary, pa.string())
        self.weight = rows["weight"].to_numpy()


class _Stratum:
    """An index row made ready for a block of queries. Sums stay far below 2^53, so doubles are exact."""

    def __init__(self, row: pa.RecordBatch, block: _Block):
        def values(name: str) -> pa.Array:
            return row.column(name).flatten()

        tfs, ends = values("group_tfs").to_numpy().astype(np.int64), values("group_ends").to_numpy()
        impact = (1_000_000_000 * tfs) // (1000 * tfs + 20 * row.column("m")[0].as_py())
        self.docs, self.members = values("docs").to_numpy(), values("members").to_numpy()
        self.impact = np.repeat(impact.astype(np.int32), np.diff(ends, prepend=0))
        to = np.cumsum(values("doc_counts").to_numpy())
        place = pc.index_in(block.vocabulary, _terms(row.column("terms"))).fill_null(-1).to_numpy()
        held = place >= 0
        # Where each of the block's terms has its postings here, and the most that it can add.
        self.end = np.where(held, to[place], 0)
        self.begin = np.where(held, np.append(0, to)[place], 0)
        most = np.where(held, self.impact[self.end - 1], 0)
        self.bounds = np.add.reduceat(most[block.term] * block.weight, block.starts[:-1])

    def score(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        held = [(slice(self.begin[t], self.end[t]), w) for t, w in zip(terms, weights) if self.end[t]]
        members = np.concatenate([self.members[at] for at, _ in held])
        parts = np.concatenate([self.impact[at] * w for at, w in held])
        return self.docs, np.bincount(members, parts, len(self.docs)).astype(np.int64)


def _searching(block: _Block, k: int):
    """A function that finds the best k documents of its partition for every query of the block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in block.queries]
        for batch in batches:
            if not batch.num_rows:
                continue
            strata = [_Stratum(batch.slice(i, 1), block) for i in range(batch.num_rows)]
            bounds = np.stack([s.bounds for s in strata])
            for q, top in enumerate(best):
                own = slice(block.starts[q], block.starts[q + 1])
                for s in np.argsort(-bounds[:, q], kind="stable"):
                    if bounds[s, q] < top.floor:
                        break
                    top.add(*strata[s].score(block.term[own], block.weight[own]))
        sizes = [len(top.docs) for top in best]
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.queries.repeat(sizes), pa.int64(), from_pandas=True),
             pa.array(np.concatenate([t.docs for t in best])), pa.array(np.concatenate([t.scores for t in best]))],
            ["query", "doc", "score"],
        )

    return search


def search(index: Index, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank (from 1), doc_id and score: the `k` highest-scoring documents of each query.

    Only scores above 0 count; equal ones are ranked by ascending doc_id, documents without an id last.
    Each distinct term of a query adds weight * tf / (tf + 0.02 m) in whole numbers, rarer terms weighing
    more. Rows of `queries` (query_id, text) with equal ids are one query with the terms of all of them.
    Queries without a term that the index has return nothing.
    """
    spark = queries.sparkSession
    asked = freeze(weighted_queries(index, queries), spark, "weighted-queries")
    blocks = -(-asked.count() // QUERY_TERMS_AT_ONCE)
    found = []
    for number in range(blocks):
        block = _Block(asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == number).toPandas().astype({"query": "Int64"}))
        if len(block.queries):
            found.append(index.strata.mapInArrow(_searching(block, k), _FOUND))
    found = reduce(DataFrame.union, found or [spark.createDataFrame([], _FOUND)])
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score")
