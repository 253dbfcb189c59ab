"""Passages repeated across documents, found by hashing short units of text.

A unit is a line, cut further at sentence ends, and in long sentences at places that the words choose,
because copied passages are often pasted into the middle of a sentence. Short lines are joined. Units
are compared without regard to case and white space. Of equal units the earliest stays, by doc_id and
then by place in the text. A repeated unit goes only as part of a repeated passage: sentences that
unrelated texts share by chance stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hearth.plans.workspace import freeze

MIN_WORDS = 8
# Repeated units in a row are a passage from this many words on.
PASSAGE_WORDS = 25
_CUT_EVERY = 4
_LINE = re.compile(r"[^\n]+")
_WORD = re.compile(r"\S+")
_SENTENCE_END = re.compile(r"[.!?](?=\s)|[。！？]")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_UNITS = "doc_id long, text_hash long, from_char int, to_char int, high long, low long, again boolean"


def _words(text: str) -> int:
    """The number of words; in scripts without spaces, two characters count as one."""
    return len(text.split()) + (0 if text.isascii() else len(_UNSPACED.findall(text)) // 2)


def _joined(lines: list[tuple[int, int, int]], min_words: int) -> list[tuple[int, int]]:
    """Spans of as few lines in a row as have `min_words` words, from every first and to every last line."""
    found, total, stop = set(), 0, 0
    for start, _, words in lines:
        while stop < len(lines) and total < min_words:
            total += lines[stop][2]
            stop += 1
        if total < min_words:
            break
        found.add((start, lines[stop - 1][1]))
        total -= words
    total = first = 0
    for _, end, words in lines:
        total += words
        while total - lines[first][2] >= min_words:
            total -= lines[first][2]
            first += 1
        if total >= min_words:
            found.add((lines[first][0], end))
    return sorted(found)


def _cut_long(text: str, pieces: list[tuple[int, int]], min_words: int) -> list[tuple[int, int]]:
    """The pieces, those of twice `min_words` words or more cut after words that a checksum picks.

    A copied stretch is thus cut alike from its first such word on, whatever stands before it.
    """
    found = []
    for start, end in pieces:
        words = list(_WORD.finditer(text, start, end))
        since = 0
        for i, word in enumerate(words):
            since += 1
            if since >= min_words and len(words) - i > min_words and not crc32(word[0].lower().encode("utf-8", "surrogatepass")) % _CUT_EVERY:
                found.append((start, word.end()))
                start, since = word.end(), 0
        found.append((start, end))
    return found


def units(text: str, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Character spans of the units of a text, in order.

    A line is cut at the first sentence end that leaves a piece of at least `min_words` words, and so
    on; a shorter rest belongs to the piece before it. Lines of fewer words are joined with such lines
    next to them, and long pieces are cut again. Units of joined lines overlap, so that a copied block of short lines has the same units
    whatever surrounds it.
    """
    size = _words if _UNSPACED.search(text) else lambda piece: len(piece.split())
    found: list[tuple[int, int]] = []
    short: list[tuple[int, int, int]] = []
    for line in _LINE.finditer(text):
        start, end, pieces = line.start(), line.end(), []
        for stop in _SENTENCE_END.finditer(text, start, end):
            if size(text[start : stop.end()]) >= min_words:
                pieces.append((start, stop.end()))
                start = stop.end()
        words = size(text[start:end])
        if words >= min_words:
            pieces.append((start, end))
        elif pieces:
            pieces[-1] = (pieces[-1][0], end)
        elif words:
            short.append((start, end, words))
        if pieces:
            found += _joined(short, min_words) + _cut_long(text, pieces, min_words)
            short = []
    return found + _joined(short, min_words)


def _digests(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    return [xxh3_128_digest(" ".join(text[a:b].lower().split()).encode("utf-8", "surrogatepass")) for a, b in spans]


def _unit_rows(min_words: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, spans, digests, again = [], [], [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                own = units(text, min_words)
                marks = _digests(text, own)
                seen: set[bytes] = set()
                for mark in marks:
                    again.append(mark in seen)
                    seen.add(mark)
                counts.append(len(own))
                spans += own
                digests += marks
            source = pa.array(np.repeat(np.arange(batch.num_rows), counts))
            places = np.array(spans, dtype=np.int32).reshape(-1, 2)
            halves = np.frombuffer(b"".join(digests), dtype="<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(source), batch.column(1).take(source), *map(pa.array, (places[:, 0], places[:, 1])),
                 *(pa.array(np.ascontiguousarray(halves[:, i])) for i in (0, 1)), pa.array(again, pa.bool_())],
                [field.split()[0] for field in _UNITS.split(", ")],
            )

    return rows


def _passages(text: str, spans: list[dict], passage_words: int) -> list[dict]:
    """Those of the ascending spans that lie, with nothing but white space between them, in runs of enough words."""
    found: list[dict] = []
    run: list[dict] = []
    for span in [*spans, None]:
        if run and (span is None or text[run[-1]["to_char"] : span["from_char"]].strip()):
            if _words(text[run[0]["from_char"] : run[-1]["to_char"]]) >= passage_words:
                found += run
            run = []
        run.append(span)
    return found


def _removing(passage_words: int):
    def remove(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        """Each text without the passages among its spans, and those."""
        texts, removed = [], []
        for whole, own in zip(text, spans):
            cut = _passages(whole, list(own), passage_words) if len(own) else []
            kept, here = [], 0
            for span in cut:
                kept.append(whole[here : span["from_char"]])
                here = span["to_char"]
            texts.append("".join(kept) + whole[here:] if cut else whole)
            removed.append(cut)
        return pd.DataFrame({"text": pd.Series(texts, dtype=object), "removed": pd.Series(removed, dtype=object)})

    return F.pandas_udf(remove, "text string, removed array<struct<from_char:int,to_char:int,kept_in:bigint>>")


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """doc_id, text without passages that earlier documents or places have, and what was removed.

    A passage is a run of repeated units with `passage_words` words or more.

    `removed` lists from_char and to_char in the original text and kept_in, the doc_id whose copy
    stays; it is empty for most documents. There is one row per row of `docs`. Null texts stay null.
    Rows without a doc_id rank last and count as one document with regard to each other, as do rows
    that share an id. Only the columns doc_id and text of `docs` are read.
    """
    last = F.lit((1 << 63) - 1)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), last).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInArrow(_unit_rows(min_words), _UNITS)
    first = (
        found.groupBy("high", "low").agg(F.min("doc_id").alias("kept_in"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").drop("copies")
    )
    # Written first: a join of two plain inputs lets Spark split a unit that very many documents have.
    first = freeze(first, docs.sparkSession, "repeated-units")
    repeated = found.join(first, ["high", "low"]).where("doc_id <> kept_in or again")
    removed = (
        repeated.groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_set(F.struct("from_char", "to_char", F.nullif("kept_in", last).alias("kept_in")))).alias("removed"))
    )
    # Where units overlap, the later one begins at the end of the one before.
    begin = lambda r, i: F.greatest(r.from_char, F.coalesce(F.get("removed", i - 1).to_char, F.lit(0)))
    removed = removed.withColumn("removed", F.transform("removed", lambda r, i: r.withField("from_char", begin(r, i))))
    none = F.array().cast("array<struct<from_char:int,to_char:int,kept_in:bigint>>")
    joined = texts.join(removed, ["doc_id", "text_hash"], "left").withColumn("removed", F.coalesce("removed", none))
    result = joined.select(F.nullif("doc_id", last).alias("doc_id"), _removing(passage_words)("text", "removed").alias("result"))
    return result.select("doc_id", "result.*")
