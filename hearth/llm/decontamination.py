"""Benchmark questions found in documents, also when their numbers, units or names were changed.

Texts are reduced to templates: words in lower case, with typed placeholders for numbers, units of
measure and names. A placeholder stands for a value of any length: `$9` reads like `9 dollars`, `45`
like `forty-five`, `Anna` like `Ben Smith`. Windows of both sides are joined on their hashes. What fills
the placeholders must then correspond: within one match, a value of the question always stands for the
same value of the document; two values may become equal. That tells a question with new parameters
from a chance likeness.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hearth.plans.workspace import freeze

# A match of so many template words in a row, or of a whole shorter question, is a copy.
MATCH_WORDS = 13
# Questions with a shorter template are sought word for word; still shorter ones are ordinary text.
TEMPLATE_WORDS = 8
SHORTEST_WORDS = 3
# A window matches with other values only if it has so many words that are no values.
PLAIN_WORDS = 4

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
_UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "kilometre kilometres mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter "
    "liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month "
    "months year years mph kph percent dollar dollars cent cents euro euros degree degrees".split()
)
_SIGNS = {"$": "dollar", "€": "euro", "£": "pound", "%": "percent"}
_NUMBERS = {word: n for n, word in enumerate(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
)}
_NUMBERS |= {word: 10 * n for n, word in enumerate("twenty thirty forty fifty sixty seventy eighty ninety hundred".split(), 2)}
_NUMBERS |= {"thousand": 1_000, "million": 1_000_000, "billion": 1_000_000_000}
# Words that are no names although they begin a sentence.
_FUNCTION_WORDS = frozenset(
    "a an the this that these those i you he she it we they his her its our their my your what which who whom whose when where why "
    "how if and or but so then after before while because although since as at by for from in into of on to with without is are was "
    "were be been do does did has have had can could will would should may might must not no all each every some any many much "
    "there here now also".split()
)
_AMOUNT = re.compile(r"([$€£]?)(\d[\d.,]*)(%|[a-z]*)")

_TEXTS_AT_ONCE = 64
_WORDS_KNOWN = 1_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NOTHING, _PLAIN, _NUMBER, _NUMBER_WORD, _UNIT_WORD, _CAPITAL = range(6)
# What a window is hashed from: the words as they are, template words with their values, or with placeholders.
_WORDS, _VALUES, _TEMPLATE = range(3)
# Windows are first looked up by so many bits of their hash, in a table of fixed size.
_SIEVE_BITS = 24


def _core(word: str) -> str:
    """A word without the punctuation around it; % and currency signs stay."""
    while word and not (word[-1].isalnum() or word[-1] == "%"):
        word = word[:-1]
    while word and not (word[0].isalnum() or word[0] in "%$€£"):
        word = word[1:]
    return word


def _mark(word: str) -> int:
    return xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


def _unit(word: str) -> str:
    return _SIGNS.get(word) or word.removesuffix("s")


def _parts(core: str) -> tuple[int, str, str]:
    """What sort of word it is, its value, and the unit written together with it, if any."""
    low = core.lower()
    amount = _AMOUNT.fullmatch(low)
    if amount and (amount[3] in _UNITS or amount[3] in ("", "%")):
        sign = amount[1] or amount[3]
        return _NUMBER, amount[2].rstrip(".,"), _unit(sign) if sign else ""
    if not core:
        return _NOTHING, "", ""
    if core[0].isdigit() or core[-1].isdigit():
        return _NUMBER, low, ""
    if all(part in _NUMBERS for part in low.split("-")):
        return _NUMBER_WORD, str(sum(_NUMBERS[part] for part in low.split("-"))), ""
    if low in _UNITS or low in _SIGNS:
        return _UNIT_WORD, _unit(low), ""
    is_name = core[0] != core[0].lower() and low not in _FUNCTION_WORDS
    return _CAPITAL if is_name else _PLAIN, low, ""


class _Codes(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = code = len(self)
        return code


@dataclass
class Sequence:
    """Words of some texts in a row, as hashes, and the number of each word's text."""

    marks: np.ndarray
    owner: np.ndarray

    def windows(self, sizes: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size: hashes of all runs of so many words within one text, and where they begin."""
        hashes = self.marks
        for size in range(2, max(sizes, default=0) + 1):
            if len(self.marks) < size:
                return
            hashes = hashes[:-1] * _FACTOR + self.marks[size - 1 :]
            if size in sizes:
                at = np.flatnonzero(self.owner[: len(hashes)] == self.owner[size - 1 :])
                yield size, hashes[at] * _FACTOR + np.uint64(size), at


@dataclass
class Reading:
    """Some texts, word for word and as templates. `values` are what the template words stand for."""

    words: Sequence
    templates: Sequence
    values: np.ndarray
    is_open: np.ndarray

    def windows(self, word_sizes: set[int], template_sizes: set[int]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(kind, size, hashes, first words) of all windows of these sizes.

        Placeholders are used only where enough of a window's words are no values.
        """
        for size, hashes, at in self.words.windows(word_sizes):
            yield _WORDS, size, hashes, at
        for size, hashes, at in Sequence(self.values, self.templates.owner).windows(template_sizes):
            yield _VALUES, size, ~hashes, at
        filled = np.cumsum(np.append(0, self.is_open))
        for size, hashes, at in self.templates.windows(template_sizes):
            values = filled[at + size] - filled[at]
            usable = (values > 0) & (values <= size - PLAIN_WORDS)
            yield _TEMPLATE, size, ~hashes[usable], at[usable]

    def slots(self, at: int, size: int) -> tuple[list[int], list[bool]]:
        """What fills the placeholders of a window of template words, and which of them begin or end the text.

        Around a copied question, its first or last name can run on with a capitalised word beside it.
        """
        end, owner = at + size, self.templates.owner
        values = self.values[at:end][self.is_open[at:end]].view(np.int64).tolist()
        loose = [False] * len(values)
        if self.is_open[at] and (at == 0 or owner[at - 1] != owner[at]):
            loose[0] = True
        if self.is_open[end - 1] and (end == len(owner) or owner[end - 1] != owner[end]):
            loose[-1] = True
        return values, loose


class TemplateReader:
    """Reduces texts to template words; looks at every distinct word once.

    A capitalised word is taken for a name wherever it stands, unless it is a function word, so that a
    question reads the same after any other text. Neighbouring capitalised words are one name, unless
    punctuation parts them. A unit is a known word or sign directly at a number.
    """

    def __init__(self) -> None:
        self.codes = _Codes()
        self.sorts, self.ends = np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=bool)
        self.marks, self.values, self.units = (np.zeros(0, dtype=np.uint64) for _ in range(3))

    def _codes_of(self, words: list[str]) -> np.ndarray:
        if len(self.codes) > _WORDS_KNOWN:
            self.__init__()
        codes = np.fromiter(map(self.codes.__getitem__, words), dtype=np.int64, count=len(words))
        new = self.codes.new
        cores = [word if word.isalnum() else _core(word) for word in new]
        parts = [_parts(core) for core in cores]
        self.sorts = np.append(self.sorts, np.array([sort for sort, _, _ in parts], dtype=np.uint8))
        self.ends = np.append(self.ends, np.array([not word[-1].isalnum() for word in new], dtype=bool))
        self.marks = np.append(self.marks, np.array([_mark(core.lower()) for core in cores], dtype=np.uint64))
        self.values = np.append(self.values, np.array([_mark(value) for _, value, _ in parts], dtype=np.uint64))
        self.units = np.append(self.units, np.array([_mark(unit) if unit else 0 for _, _, unit in parts], dtype=np.uint64))
        new.clear()
        return codes

    def read(self, texts: list[str | None]) -> Reading:
        words: list[str] = []
        counts = []
        for text in texts:
            own = (text or "").split()
            words += own
            counts.append(len(own))
        codes = self._codes_of(words)
        real = self.sorts[codes] != _NOTHING
        codes, owner = codes[real], np.repeat(np.arange(len(texts), dtype=np.int32), counts)[real]
        sorts, marks = self.sorts[codes], self.marks[codes]

        follows = np.zeros(len(codes), dtype=bool)  # directly after a word of the same text
        follows[1:] = owner[1:] == owner[:-1]
        before = np.append(np.uint8(_NOTHING), sorts[:-1])[: len(codes)]
        joined = follows & ~np.append(False, self.ends[codes[:-1]])[: len(codes)]
        name, after_number = sorts == _CAPITAL, (before == _NUMBER) | (before == _NUMBER_WORD)
        number = (sorts == _NUMBER) | (sorts == _NUMBER_WORD)
        unit = (sorts == _UNIT_WORD) & joined & after_number
        is_open = number | unit | name
        continues = joined & ((name & (before == _CAPITAL)) | ((sorts == _NUMBER_WORD) & after_number))

        first = np.flatnonzero(~continues)
        values = np.where(is_open, self.values[codes], marks)
        if len(first):
            depth = np.arange(len(codes)) - np.repeat(first, np.diff(np.append(first, len(codes))))
            values = np.add.reduceat(values * (2 * depth + 1).astype(np.uint64), first)
        templates = values.copy()
        for placeholder, where in ((NUMBER, number), (UNIT, unit), (NAME, name)):
            templates[where[first]] = _mark(placeholder)

        own_unit = self.units[codes[first]]
        size = 1 + (own_unit > 0)
        values, templates, is_open = (np.repeat(column, size) for column in (values, templates, is_open[first]))
        added = np.cumsum(size)[own_unit > 0] - 1
        values[added], templates[added] = own_unit[own_unit > 0], _mark(UNIT)
        return Reading(Sequence(marks, owner), Sequence(templates, np.repeat(owner[first], size)), values, is_open)


_WINDOW = "key long, at int, size int, kind int, slots array<long>, loose array<boolean>"


def _in_parts(batches: Iterator[pa.RecordBatch], windows: Callable[[Reading], Iterator[tuple]], width: int) -> Iterator[pa.RecordBatch]:
    """Rows of `windows`, beside the first `width` columns of their text's row. The next column holds the texts."""
    reader = TemplateReader()
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.bool_())]
    names = [field.split()[0] for field in _WINDOW.split(", ")]
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_AT_ONCE):
            part = batch.slice(start, _TEXTS_AT_ONCE)
            rows = list(windows(reader.read(part.column(width).to_pylist())))
            if rows:
                own, *columns = zip(*rows)
                ids = [part.column(i).take(pa.array(own)) for i in range(width)]
                found = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(ids + found, part.schema.names[:width] + names)


def _rows(reading: Reading, kind: int, size: int, hashes: np.ndarray, at: np.ndarray) -> Iterator[tuple]:
    owner = (reading.words if kind == _WORDS else reading.templates).owner
    for text, key, place in zip(owner[at].tolist(), hashes.view(np.int64).tolist(), at.tolist()):
        yield text, key, place, size, kind, *(([], []) if kind == _WORDS else reading.slots(place, size))


def _question_windows(reading: Reading) -> Iterator[tuple]:
    """Windows by which each question is found: of its template, or of its words if that is short."""
    texts = int(max(reading.words.owner, default=-1)) + 1
    words = np.bincount(reading.words.owner, minlength=texts)
    templates = np.bincount(reading.templates.owner, minlength=texts)
    whole = templates >= TEMPLATE_WORDS
    template_sizes = np.where(whole, np.minimum(templates, MATCH_WORDS), 0)
    word_sizes = np.where(whole | (words < SHORTEST_WORDS), 0, np.minimum(words, MATCH_WORDS))
    for kind, size, hashes, at in reading.windows(set(word_sizes.tolist()), set(template_sizes.tolist())):
        owner, sizes = (reading.words.owner, word_sizes) if kind == _WORDS else (reading.templates.owner, template_sizes)
        own = sizes[owner[at]] == size
        yield from _rows(reading, kind, size, hashes[own], at[own])


def read_questions(benchmark: DataFrame) -> DataFrame:
    """The windows of all questions: key, item_id, at, size, kind, slots and loose, written to the shared folder.

    Of windows that several questions share, with the same values equal to each other, one row stays, with
    the smallest item_id. A phrase common to many questions so gives a document one row, not one for each.
    """
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").cast("long").alias("item_id")).select("item_id", "text")
    windows = items.mapInArrow(lambda batches: _in_parts(batches, _question_windows, 1), f"item_id long, {_WINDOW}")
    pattern = F.transform("slots", lambda value: F.array_position("slots", value))
    first = windows.groupBy("key", "loose", pattern.alias("pattern")).agg(F.min(F.struct("item_id", "at", "size", "kind", "slots")).alias("first"))
    return freeze(first.select("key", "loose", "first.*"), benchmark.sparkSession, "benchmark-windows")


def _sieve(questions: DataFrame) -> bytes:
    """One bit for each possible start of a key, set if a question has such a key: 2 MB at any size."""
    slot = F.shiftrightunsigned("key", 64 - _SIEVE_BITS) + 1
    parts = questions.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    sieve = bytearray(1 << (_SIEVE_BITS - 3))
    for row in parts.collect():
        sieve[(row.part - 1) * len(row.bits) : row.part * len(row.bits)] = row.bits
    return bytes(sieve)


def _document_windows(questions: DataFrame) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives those windows of documents that may be a question's."""
    sizes = questions.select((F.col("kind") == _WORDS).alias("of_words"), "size").distinct().collect()
    word_sizes, template_sizes = {row.size for row in sizes if row.of_words}, {row.size for row in sizes if not row.of_words}
    packed = _sieve(questions)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        may_be = np.unpackbits(np.frombuffer(packed, dtype=np.uint8), bitorder="little").view(bool)

        def windows(reading: Reading) -> Iterator[tuple]:
            for kind, size, hashes, at in reading.windows(word_sizes, template_sizes):
                likely = may_be[hashes >> np.uint64(64 - _SIEVE_BITS)]
                yield from _rows(reading, kind, size, hashes[likely], at[likely])

        return _in_parts(batches, windows, 2)

    return find


def find_benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a question of `benchmark` (item_id, text), one row for each such pair.

    Returns doc_id, text_hash (of the document's text), item_id, matched_words (longest match, in template
    words) and reworded (whether a number, unit or name differs). A match is MATCH_WORDS template words in
    a row, or all of a shorter question. Questions whose template has fewer than TEMPLATE_WORDS words are
    found only as they are, those of fewer than SHORTEST_WORDS words not at all: they can't be told from
    ordinary text. Other values are recognised only where PLAIN_WORDS words of a match are no values;
    unchanged copies always are. A passage that several questions share counts for the smallest item_id.
    Null texts match nothing. Repeated rows of `docs` give one row.
    """
    questions = read_questions(benchmark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    found = texts.mapInArrow(_document_windows(questions), f"doc_id long, text_hash long, {_WINDOW}")
    found = found.select("doc_id", "text_hash", "key", F.col("at").alias("found_at"), F.col("slots").alias("found"))
    values = F.when(F.col("kind") == _TEMPLATE, F.col("found")).otherwise(F.col("slots"))
    pairs = F.arrays_zip(F.col("slots").alias("asked"), values.alias("found"), F.col("loose").alias("loose"))
    # All windows of one copy lie at the same distance in both texts.
    copy = ["doc_id", "text_hash", "item_id", (F.col("found_at") - F.col("at")).alias("distance")]
    copies = found.join(questions, "key").groupBy(*copy).agg(
        (F.max(F.col("at") + F.col("size")) - F.min("at")).alias("matched_words"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
    )
    bound = F.filter("pairs", lambda pair: ~pair["loose"])
    agrees = F.size(bound) == F.size(F.array_distinct(F.transform(bound, lambda pair: pair["asked"])))
    return copies.where(agrees).groupBy("doc_id", "text_hash", "item_id").agg(
        F.max("matched_words").alias("matched_words"),
        F.min(F.exists("pairs", lambda pair: pair["asked"] != pair["found"])).alias("reworded"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns, that hold no question of `benchmark`."""
    found = find_benchmark_copies(docs, benchmark).select(F.col("doc_id").alias("found_id"), "text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("found_id")) & (F.col("own_hash") == F.col("text_hash"))
    return rows.join(found, same, "left_anti").select("row.*")
