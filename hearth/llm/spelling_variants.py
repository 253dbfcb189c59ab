"""Spelling variants: words that are one inserted, deleted or replaced letter apart, and their usual form.

Of two words one edit apart, either the first or the second half of the one stands unchanged in the
other. A search therefore matches one half exactly and goes on across the other, allowing one error.
It runs on an index of the words' suffixes in sorted order: the words that continue what was read so
far are always an interval of suffix ranks, and one more letter narrows it. One index reads words from
the front, another from the back, so each search scheme keeps its direction.

Words are dealt out by the half that must match, so every task indexes only words that its own
searches can reach, and no task holds the vocabulary.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.plans.workspace import freeze

MIN_LETTERS = 7
MIN_COUNT = 2
# A word's form is a near word at least this many times as frequent.
FORM_RATIO = 10
# Words in one suffix index. More words that share a half are dealt to several.
WORDS_PER_INDEX = 30_000
_SEARCHES_AT_ONCE = 4096
_COUNTS_AT_ONCE = 1 << 18
# Each form is FORM_RATIO times as frequent as the word before it, so a chain has under 19 links.
_DOUBLINGS = 5

# Latin-1: A-Z become small, a-z and the letters from U+00C0 to U+00FF stay, all else separates words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_ROW = "word string, n long"


def words_of(doc_id: int | None, text: str | None, shortest: int = MIN_LETTERS) -> list[bytes]:
    """The document's words of at least `shortest` letters, small letters in Latin-1.

    One word in 31, chosen by a checksum of document and word, has lost a letter: that gives even a
    clean corpus misspelt words whose right form is known.
    """
    runs = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
    start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
    words = []
    for run in runs:
        if len(run) >= shortest:
            mark = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
            if mark % 31 == 0:
                at = mark % len(run)
                run = run[:at] + run[at + 1 :]
                if len(run) < shortest:
                    continue
            words.append(run)
    return words


def vocabulary(docs: DataFrame) -> DataFrame:
    """word and n, its occurrences, for all words of `docs` (doc_id, text) that occur at least twice."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                counts.update(words_of(doc_id, text))
                if len(counts) >= _COUNTS_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_batches, _ROW)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class SuffixRanks:
    """The suffixes of reversed words in sorted order, to read words from their first letter on.

    An interval of ranks stands for all words that begin with what was read. Words must not hold NUL,
    which delimits them; equal suffixes are ordered by word, as if each delimiter were a letter of its own.
    """

    def __init__(self, words: list[str]):
        text = _codes("".join(w[::-1] + "\0" for w in words))
        self.alphabet, letters = np.unique(text, return_inverse=True)
        size, ends = len(text), text == 0
        self.words = len(words)
        rank = np.where(ends, np.cumsum(ends) - 1, letters + self.words)
        step = 1
        while True:  # ranks by the first 1, 2, 4, ... letters, until all differ
            after = np.zeros(size, np.int64)
            after[:-step] = rank[step:]
            rank = np.unique(rank * (size + self.words + len(self.alphabet)) + after, return_inverse=True)[1]
            if rank.max() == size - 1:
                break
            step *= 2
        order = np.argsort(rank)
        self.size = size
        # Sorted by preceding letter and rank: a search in it tells where an interval moves.
        self.moves = np.sort(letters[order - 1] * size + np.arange(size))
        self.word_at = np.cumsum(ends)[order] - ends[order]

    def move(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.moves, letter * self.size + rank)

    def letters(self, text: str) -> np.ndarray:
        """Numbers of the text's letters here; those that no word has get a number that leads nowhere."""
        codes = _codes(text)
        at = np.searchsorted(self.alphabet, codes)
        return np.where(self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == codes, at, len(self.alphabet))

    def whole_words(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals that hold a word which ends here: (query, number of the word)."""
        first, last = self.move(np.zeros_like(low), low), self.move(np.zeros_like(high), high)
        is_word = last > first
        return query[is_word], self.word_at[self.moves[first[is_word]]]


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)


def one_error_after_half(index: SuffixRanks, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(number of the query, number of the word) of words that are one edit from a query and share its first half."""
    letters = index.letters("".join(queries))
    length = np.array([len(q) for q in queries])
    start = np.cumsum(length) - length
    choices = np.arange(1, len(index.alphabet))
    none = np.empty(0, np.int64)
    # States are (query, low rank, high rank); all have read `at` letters of their query.
    exact = np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), index.words)
    changed, found, at = (none, none, none), [], 0

    def pick(state: tuple, which: np.ndarray) -> tuple:
        return tuple(part[which] for part in state)

    def read(state: tuple, letter: np.ndarray) -> tuple:
        query, low, high = state
        low, high = index.move(letter, low), index.move(letter, high)
        return pick((query, low, high), low < high)

    def join(*states: tuple) -> tuple:
        return tuple(np.concatenate(parts) for parts in zip(*states))

    while len(exact[0]) or len(changed[0]):
        query = exact[0]
        more = at < length[query]
        expected = np.where(more, letters[np.minimum(start[query] + at, len(letters) - 1)], 0)
        in_second = at >= length[query] // 2
        branching, wanted, goes_on = pick(exact, in_second), expected[in_second], more[in_second]
        each = np.repeat(np.arange(len(wanted)), len(choices))
        letter = np.tile(choices, len(wanted))
        other = letter != wanted[each]
        each, letter = each[other], letter[other]
        low, high = index.move(letter, branching[1][each]), index.move(letter, branching[2][each])
        each, low, high = each[low < high], low[low < high], high[low < high]
        inserted = branching[0][each], low, high
        replaced = pick(inserted, goes_on[each])
        deleted = pick(branching, goes_on)

        changed = join(changed, inserted)
        ended = length[changed[0]] == at
        found.append(index.whole_words(*pick(changed, ended)))
        changed = pick(changed, ~ended)
        changed = join(read(changed, letters[start[changed[0]] + at]), replaced, deleted)
        exact = read(pick(exact, more), expected[more])
        at += 1
    pairs = np.unique(np.stack([np.concatenate(part) for part in zip(*found)]), axis=1)
    return pairs[0], pairs[1]


def _near_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows (backward, box, listed, asks, word, n), sorted by backward and box.

    Boxes are indexed together until an index is full. Rows `listed` are words of the box, rows that
    `asks` search it.
    """

    def pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        listed, asking = rows.filter(rows["listed"]), rows.filter(rows["asks"])
        if not listed.num_rows or not asking.num_rows:
            return
        listed = listed.group_by(["backward", "word", "n"]).aggregate([])
        index = SuffixRanks(listed["word"].to_pylist())
        for at in range(0, asking.num_rows, _SEARCHES_AT_ONCE):
            some = asking.slice(at, _SEARCHES_AT_ONCE)
            query, word = one_error_after_half(index, some["word"].to_pylist())
            one, other = some.take(query), listed.take(word)
            names = ["backward", "word", "n", "near", "near_n"]
            columns = [one["backward"], one["word"], one["n"], other["word"], other["n"]]
            yield from pa.Table.from_arrays(columns, names).to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        box, backward = batch["box"].to_numpy(), batch["backward"].to_numpy(zero_copy_only=False)
        new = np.flatnonzero(np.append(True, (np.diff(box) != 0) | (backward[1:] != backward[:-1])))
        for at, to in zip(new, np.append(new[1:], len(box))):
            if held:
                last = held[-1].slice(held[-1].num_rows - 1)
                same_side = last["backward"][0].as_py() == backward[at]
                same_box = same_side and last["box"][0].as_py() == box[at]
                if not same_side or (not same_box and sum(b.num_rows for b in held) >= WORDS_PER_INDEX):
                    yield from pairs(pa.Table.from_batches(held))
                    held = []
            held.append(batch.slice(at, to - at))
    if held:
        yield from pairs(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near and near_n for all ordered pairs of `words` (distinct word, n) exactly one edit apart."""
    spark = words.sparkSession
    sides = words.select(F.lit(False).alias("backward"), "word", "n").union(words.select(F.lit(True), F.reverse("word"), "n"))
    letters = F.length("word")
    # A word one edit away has one letter more or fewer, or as many, and so at most two lengths of half.
    halves = F.array_distinct(F.array(*[F.floor((letters + d) / 2).cast("int") for d in (-1, 0, 1)]))
    keyed = sides.select("*", F.explode(halves).alias("half"))
    keyed = keyed.select("*", F.substring("word", F.lit(1), F.col("half")).alias("shared"))
    key = ["backward", "half", "shared"]

    crowded = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > WORDS_PER_INDEX)
    parts = F.coalesce(F.ceil(F.col("size") / WORDS_PER_INDEX), F.lit(1)).cast("int")
    dealt = keyed.join(freeze(crowded, spark, "shared-halves"), key, "left").select(
        *keyed.columns, parts.alias("parts"), F.pmod(F.xxhash64("word"), parts).cast("int").alias("own")
    )
    asks = F.col("half") == F.floor(F.length("word") / 2)
    part = F.explode(F.when(asks, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own")))
    rows = dealt.select("*", asks.alias("asks"), part.alias("part")).select(
        "backward", F.xxhash64(*key, "part").alias("box"), (F.col("part") == F.col("own")).alias("listed"), "asks", "word", "n"
    )
    pairs = rows.repartition("box").sortWithinPartitions("backward", "box").mapInArrow(
        _near_in_blocks, "backward boolean, word string, n long, near string, near_n long"
    )
    turned = [F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")]
    # A pair may share both halves, or be met in several indexes.
    return pairs.select(turned[0], "n", turned[1], "near_n").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """word and root for `forms` (word, form): where following forms ends."""
    spark = forms.sparkSession
    roots = freeze(forms.select("word", F.col("form").alias("root")), spark, "forms")
    for _ in range(_DOUBLINGS):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = freeze(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), spark, "forms")
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """word, form, root, n, n_near and form_n, one row per row of `words` (distinct non-null word, n).

    n_near counts the words one edit away. form is the most frequent of them, the first in code-point
    order among equals, if it is at least ten times as frequent as the word; form_n is its count. root
    is where following forms ends, the word itself if it has none.
    """
    words = freeze(words, words.sparkSession, "vocabulary")
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top")
    )
    best_n = -F.col("top.less")
    is_form = best_n >= FORM_RATIO * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("top.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, best_n).alias("form_n"),
    )
    judged = freeze(judged, words.sparkSession, "judged-words")
    roots = _last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """`group_variants` of the words in `docs` (doc_id, text; other columns are not read).

    Null texts have no words. Repeated rows count as often as they occur.
    """
    return group_variants(vocabulary(docs))
