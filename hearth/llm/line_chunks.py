"""Blocks of lines that occur again, found by the hashes of content-defined chunks.

A text is cut wherever a rolling hash over the hashes of its lines says so. The cuts inside a copied
block are therefore the same in every copy, whatever surrounds it. Chunks that occur again are compared
line for line and then extended in both directions for as long as the lines agree. Blocks too short to
hold a chunk are found by finer ones, which begin at every line.
Everything runs as column expressions, joins and aggregations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.plans.workspace import freeze

# The shortest block that is removed.
MIN_LINES = 2
# Chunks with fewer characters, white space aside, recur by chance: ends of functions, brackets, list marks.
MIN_CHARS = 30
# A cut comes about once in so many characters, so that chunks of short lines hold enough text, too.
CHUNK_CHARS = 100


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _cuts(hashes: Column, sizes: Column) -> Column:
    """Where chunks begin and end, from 0 to the number of lines; a cut right after another is passed over.

    The more characters a line has, the likelier is a cut before it.
    """
    chosen = lambda i: F.pmod(F.xxhash64(F.get(hashes, i - 1), F.get(hashes, i)), F.lit(CHUNK_CHARS)) < F.get(sizes, i)
    places = F.when(F.size(hashes) > 1, F.sequence(F.lit(1), F.size(hashes) - 1)).otherwise(F.array().cast("array<int>"))
    return F.concat(F.array(F.lit(0)), F.filter(places, lambda i: chosen(i) & ~chosen(i - 1)), F.array(F.size(hashes)))


def _chunks(text: Column, min_lines: int) -> Column:
    """Array of all chunks with enough text: their lines, those of their neighbours around them, and a digest."""

    def chunk(start: Column, stop: Column, before: Column, after: Column, digest: Column) -> Column:
        named = {"from_line": start, "to_line": stop, "before": before, "after": after, "digest": digest}
        return F.struct(*[value.alias(name) for name, value in named.items()])

    def enough(sizes: Column) -> Callable[[Column], Column]:
        return lambda c: (c.to_line - c.from_line >= min_lines) & (
            F.aggregate(F.slice(sizes, c.from_line + 1, c.to_line - c.from_line), F.lit(0), lambda total, size: total + size) >= MIN_CHARS
        )

    def coarse(hashes: Column, cuts: Column) -> Column:
        def between(k: Column) -> Column:
            start, stop = F.get(cuts, k), F.get(cuts, k + 1)
            # The literal keeps digests apart from those of finer chunks with the same lines.
            digest = F.xxhash64(F.slice(hashes, start + 1, stop - start), F.lit(1))
            # Two neighbours on either side: the next one may be too short to be found by itself.
            return chunk(start, stop, F.get(cuts, F.greatest(k - 2, F.lit(0))), F.get(cuts, F.least(k + 3, F.size(cuts) - 1)), digest)

        return F.transform(F.sequence(F.lit(0), F.size(cuts) - 2), between)

    def fine(hashes: Column) -> Column:
        starts = F.when(F.size(hashes) >= min_lines, F.sequence(F.lit(0), F.size(hashes) - min_lines)).otherwise(F.array().cast("array<int>"))
        digest = lambda i: F.xxhash64(*(F.get(hashes, i + n) for n in range(min_lines)))
        return F.transform(starts, lambda i: chunk(i, i + min_lines, i, i + min_lines, digest(i)))

    def both(hashes: Column, sizes: Column) -> Column:
        return F.filter(F.concat(_let(_cuts(hashes, sizes), lambda cuts: coarse(hashes, cuts)), fine(hashes)), enough(sizes))

    def of_lines(lines: Column) -> Column:
        sizes = F.transform(lines, lambda line: F.length(F.translate(line, " \t\r", "")))
        return _let(F.transform(lines, lambda line: F.xxhash64(line)), lambda hashes: _let(sizes, lambda sizes: both(hashes, sizes)))

    return _let(_lines(text), of_lines)


def _agreeing(one: Column, other: Column) -> Column:
    """How many lines from the start of two arrays are the same."""
    differs = F.array_position(F.zip_with(one, other, lambda a, b: a.eqNullSafe(b)), F.lit(False)).cast("int")
    return F.when(differs == 0, F.size(one)).otherwise(differs - 1)


def _without_lines(text: Column, removed: Column) -> Column:
    """The text without the line ranges `removed`, which may overlap."""

    def kept(lines: Column) -> Column:
        gone = F.flatten(F.transform(removed, lambda r: F.sequence(r.from_line, r.to_line - 1)))
        return F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n")

    return _let(_lines(text), kept)


def _with_marks(docs: DataFrame, marks: DataFrame, how: str) -> DataFrame:
    """The rows of `docs` as `row`, joined with what `marks` holds for their id and text."""
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    return rows.join(marks, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), how)


def _repeated_chunks(docs: DataFrame, min_lines: int) -> DataFrame:
    """Every occurrence of chunks whose digest occurs again, with its lines and its neighbours' lines."""
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash", "from_line")
    found = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), F.inline(_chunks(F.col("text"), min_lines)))
    first = found.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    # Written first: a join of two plain inputs lets Spark split a chunk that very many documents have.
    first = freeze(first, docs.sparkSession, "repeated-chunks")
    chunk = F.struct("from_line", "to_line", "before", "after", "digest", (place == F.col("first")).alias("is_first"))
    marks = found.join(first, "digest").groupBy("id", "text_hash").agg(F.collect_set(chunk).alias("chunks"))

    def with_lines(lines: Column) -> Column:
        part = lambda start, stop: F.slice(lines, start + 1, stop - start)
        return F.transform("chunks", lambda c: F.struct(
            c.digest.alias("digest"), c.is_first.alias("is_first"), c.from_line.alias("from_line"), c.to_line.alias("to_line"),
            part(c.from_line, c.to_line).alias("lines"),
            F.reverse(part(c.before, c.from_line)).alias("above"), part(c.to_line, c.after).alias("below"),
        ))

    return _with_marks(docs, marks, "inner").select("id", "text_hash", F.inline(_let(_lines(F.col("row.text")), with_lines)))


def remove_repeated_chunks(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """The rows of `docs`, all columns, without blocks of `min_lines` lines or more that occur earlier.

    The earliest occurrence is that in the smallest doc_id (rows without one come last), then the
    smallest text hash, then the earliest line. Of every line that is removed, the earliest copy stays.
    Rows equal in doc_id and text are one document and keep the same lines. Blocks with fewer than
    MIN_CHARS characters stay, and so may runs of such lines inside a block too short to hold a whole
    chunk. A text may become empty; null texts stay null.
    """
    again = freeze(_repeated_chunks(docs, min_lines), docs.sparkSession, "line-chunks")
    held = again.where("is_first").select("digest", *[F.col(c).alias(f"held_{c}") for c in ("lines", "above", "below")]).distinct()
    held = freeze(held, docs.sparkSession, "first-chunks")
    start = F.col("from_line") - _agreeing(F.col("above"), F.col("held_above"))
    stop = F.col("to_line") + _agreeing(F.col("below"), F.col("held_below"))
    removed = (
        again.where("not is_first").join(held, "digest").where("lines = held_lines")
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct(start.alias("from_line"), stop.alias("to_line"))).alias("removed"))
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(_without_lines(F.col("row.text"), F.col("removed")))
    return _with_marks(docs, removed, "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")
