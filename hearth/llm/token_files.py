"""Token ids as Arrow stream files of equal-length sequences.

A file holds record batches with two fixed-size-list columns: `input_ids` and `mask` (false on the
padding that ends the file's last sequence). Every batch but the last has the same number of bytes,
so sequence n is found by arithmetic and read without copying from a memory-mapped file.

Documents follow each other without gaps, in ascending doc_id order or as given, each closed by the end id, and
may cross sequence boundaries. A document index beside the files says where each one lies.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hearth.llm.shared_files import create, new_folder, open_random_access
from hearth.plans.workspace import freeze

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 64
END_ID = 2
# Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_SYMBOLS = 10_000
TEXTS_AT_ONCE = 256

_WORD_START = re.compile(r"(?= \S)")
_ODD_SPACE = re.compile(r" (?!\S)")
# Latin letters, then symbols but no apostrophe, perhaps again after a line break. A byte-level
# tokenizer always separates at each of these changes.
_LETTERS, _SYMBOLS = "[A-Za-zÀ-ÖØ-öø-ɏ]+", r"[!-&(-/:-@\[-`{-~]*"
_SIMPLE_WORD = re.compile(rf"({_LETTERS})({_SYMBOLS})(?:\n({_LETTERS})({_SYMBOLS}))?")
_INDEX = "file string, part int, position long, doc_id long, n_tokens long"


class Encoder:
    """Encodes whole texts with a byte-level tokenizer file, remembering the ids of words seen before.

    Such a tokenizer always separates at a space that precedes a visible character. The ids of a
    text are therefore those of its pieces cut there, in order. Most new words are letters and symbols;
    those go straight to the tokenizer's merge model, which is much faster than encoding a text.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        reserved = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_model = (
            isinstance(self.tokenizer.pre_tokenizer, ByteLevel)
            and self.tokenizer.normalizer is None
            and not any(_SIMPLE_WORD.fullmatch("a" + token.strip()) for token in reserved)
        )
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.space, self.line_end = spell(" ")[0][0], self._merged(spell("\n")[0][0]) if self.by_model else b""
        self.spelling = {i: spell(chr(i))[0][0] for i in range(0xC0, 0x250)}
        self.symbols: dict[str, bytes] = {"": b""}

    def _merged(self, piece: str) -> bytes:
        """The ids of one piece, spelled in the tokenizer's byte alphabet."""
        return array(self.dtype.char, [token.id for token in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _letters(self, letters: str, before: str = "") -> bytes:
        return self._merged(before + (letters if letters.isascii() else letters.translate(self.spelling)))

    def _symbols(self, symbols: str) -> bytes:
        if symbols not in self.symbols:
            if len(self.symbols) > REMEMBERED_SYMBOLS:
                self.symbols = {"": b""}
            self.symbols[symbols] = self._merged(symbols)
        return self.symbols[symbols]

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words, each with the space before it."""
        others = []
        for word in words:
            simple = _SIMPLE_WORD.fullmatch(word) if self.by_model else None
            if simple is None:
                others.append(word)
                continue
            letters, symbols, next_letters, next_symbols = simple.groups()
            ids = self.known.get(letters)
            if ids is None:
                ids = self.known[letters] = self._letters(letters, self.space)
            if next_letters:
                self.known[word] = ids + self._symbols(symbols) + self.line_end + self._letters(next_letters) + self._symbols(next_symbols)
            elif symbols:
                self.known[word] = ids + self._symbols(symbols)
        self.known.update(zip(others, self._ids([" " + word for word in others])))

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array(self.dtype.char, e.ids).tobytes() for e in found]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed little-endian numbers of `dtype`."""
        heads, words = [], []
        for text in texts:
            if _ODD_SPACE.search(text):
                head, *rest = _WORD_START.split(text)
                rest = [piece[1:] for piece in rest]
            else:
                head, *rest = text.split(" ")
            heads.append(head)
            words.append(rest)
        seen = set().union(*words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn(seen.difference(self.known))
        return [head + b"".join(map(self.known.__getitem__, rest)) for head, rest in zip(self._ids(heads), words)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> Encoder:
    """A worker keeps its encoder, and with it the words it knows, from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker on every core
    return Encoder(tokenizer_file)


class SequenceWriter:
    """Packs a stream of ids into sequences of one length, a fixed number of them per record batch."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.length, self.dtype, self.sink = length, dtype, sink
        ids = pa.list_(pa.from_numpy_dtype(dtype), length)
        self.schema = pa.schema([pa.field("input_ids", ids), pa.field("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.waiting = bytearray()

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.array(ids), pa.array(np.arange(len(ids)) < real)]
        lists = [pa.FixedSizeListArray.from_arrays(c, self.length) for c in columns]
        self.stream.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        full = self.length * SEQUENCES_PER_BATCH * self.dtype.itemsize
        whole = len(self.waiting) // full * full
        for start in range(0, whole, full):
            batch = np.frombuffer(bytes(self.waiting[start : start + full]), dtype=self.dtype)
            self._write(batch, len(batch))
        del self.waiting[:whole]

    def close(self) -> None:
        rest = np.frombuffer(bytes(self.waiting), dtype=self.dtype)
        if len(rest):
            self._write(np.pad(rest, (0, -len(rest) % self.length)), len(rest))
        self.stream.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of one file, without reading what lies before them."""

    def __init__(self, uri: str):
        self.source = open_random_access(uri)
        reader = pa.ipc.open_stream(self.source)
        self.schema = reader.schema
        self.first = self.source.tell()
        batch = reader.read_next_batch()
        self.batch_bytes = self.source.tell() - self.first
        self.per_batch = batch.num_rows
        self.length = self.schema.field("input_ids").type.list_size
        self._last = (0, batch)

    def _batch(self, number: int) -> pa.RecordBatch:
        if self._last[0] != number:
            self.source.seek(self.first + number * self.batch_bytes)
            self._last = (number, pa.ipc.read_record_batch(pa.ipc.read_message(self.source), self.schema))
        return self._last[1]

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence `number`, counted from 0."""
        row = self._batch(number // self.per_batch).slice(number % self.per_batch, 1)
        return row.column(0).flatten().to_numpy(), row.column(1).flatten().to_numpy(zero_copy_only=False)

    def ids(self, position: int, count: int) -> Iterator[np.ndarray]:
        """`count` ids from `position` on, in views of at most one record batch."""
        in_batch = self.per_batch * self.length
        while count > 0:
            number, skip = divmod(position, in_batch)
            view = self._batch(number).column(0).flatten().to_numpy()[skip : skip + count]
            yield view
            position, count = position + len(view), count - len(view)


def _writer(folder: str, tokenizer_file: str, length: int, end_id: int) -> Callable:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, uri, position = None, None, "", 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                encoder = _encoder(tokenizer_file)
                end = np.array([end_id], dtype=encoder.dtype).tobytes()
                uri, sink = create(folder, ".arrow")
                out = SequenceWriter(sink, encoder.dtype, length)
            sizes = []
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                texts = batch.column(1).slice(start, TEXTS_AT_ONCE).to_pylist()
                for ids in encoder.encode([text or "" for text in texts]):
                    out.add(ids + end)
                    sizes.append(len(ids) // encoder.dtype.itemsize + 1)
            n = np.array(sizes, dtype=np.int64)
            starts = position + np.cumsum(n) - n
            position += int(n.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array([uri] * len(n)), pa.array(np.full(len(n), part, dtype=np.int32)), pa.array(starts), batch.column(0), pa.array(n)],
                ["file", "part", "position", "doc_id", "n_tokens"],
            )
        if out:
            out.close()

    return write


def write_token_files(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH, end_id: int = END_ID, by_id: bool = True
) -> DataFrame:
    """Encode every text into token files; returns the document index.

    The index has a row per input row: file, part (files in ascending order), position (of the
    document's first id in its file), doc_id and n_tokens (with the end id). Null texts are empty
    and hold only the end id; null ids come last; repeated rows are written as often as they occur;
    no rows give no files. Only the columns doc_id and text of `docs` are read. Without `by_id` the
    rows are written in the order in which they come, such as that of a shuffled mix.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long"), "text")
    if by_id:
        key = F.asc_nulls_last("doc_id")
        ordered = ordered.repartitionByRange(key).sortWithinPartitions(key)
    folder = new_folder(spark, "token-files")
    return freeze(ordered.mapInArrow(_writer(folder, tokenizer_file, sequence_length, end_id), _INDEX), spark, "token-index")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    opened = lru_cache(maxsize=4)(SequenceFile)
    for batch in batches:
        sums = []
        for file, position, count in zip(*(batch.column(i).to_pylist() for i in (0, 2, 4))):
            crc = 0
            for ids in opened(file).ids(position, count):
                crc = zlib.crc32(ids.astype("<u4").tobytes(), crc)
            sums.append(crc)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])


def read_documents(index: DataFrame) -> DataFrame:
    """Every document of an index read back: doc_id, start, n_tokens, ids_crc32, file, position.

    start counts the ids of all documents before it over all files. ids_crc32 is the CRC-32 of the
    ids found in the file, as little-endian unsigned 32-bit numbers.
    """
    files = index.groupBy("file", "part").agg(F.sum("n_tokens").alias("in_file"))
    before = F.sum("in_file").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    bases = files.select("file", F.coalesce(before, F.lit(0)).alias("base"))
    read = index.mapInArrow(_checksums, _INDEX + ", ids_crc32 long")
    return read.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("position")).alias("start"), "n_tokens", "ids_crc32", "file", "position"
    )
