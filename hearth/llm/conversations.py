"""Chat logs in which a conversation is saved again after every turn, reduced to whole conversations.

Each conversation gets a rolling hash of its first turn, its first two turns, and so on. If the hash
of a whole conversation is that of the beginning of a longer one, it is an earlier snapshot of it.
Only what remains is rendered as training text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from hearth.plans.workspace import freeze

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
_HASHED = "conv_id long, whole binary, beginnings array<binary>"


def _field(value: str | None) -> bytes:
    """A value with its length, so that neighbouring values can't be taken for one another."""
    if value is None:
        return b"-"
    raw = value.encode("utf-8", "surrogatepass")
    return b"%d:" % len(raw) + raw


def beginnings(turns: list[tuple[str | None, str | None]]) -> list[bytes]:
    """For each turn (role, text), the hash of the conversation up to and with it."""
    found, rolled = [], b""
    for role, text in turns:
        rolled = xxh3_128_digest(rolled + _field(role) + _field(text))
        found.append(rolled)
    return found


def render(turns: list[tuple[str | None, str | None]]) -> str:
    """The conversation as text with turn markers; only these markers are broken up inside a turn's own text."""

    def plain(value: str | None) -> str:
        return (value or "").replace(TURN_START, f"< {TURN_START[1:]}").replace(TURN_END, f"< {TURN_END[1:]}")

    return "".join(f"{TURN_START}{plain(role) or 'unknown'}\n{plain(text)}{TURN_END}\n" for role, text in turns)


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for turns in batch.column(1):
            marks = beginnings([(turn["role"], turn["text"]) for turn in turns.as_py()])
            rows.append((marks[-1], marks[:-1]))
        columns = list(zip(*rows)) or [()] * 2
        kinds = [pa.binary(), pa.list_(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, kinds))],
            [field.split()[0] for field in _HASHED.split(", ")],
        )


def _render_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        said = [[(turn["role"], turn["text"]) for turn in turns.as_py()] for turns in batch.column(1)]
        sizes, texts = pa.array(map(len, said), pa.int32()), pa.array(map(render, said), pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, texts], ["conv_id", "turns", "rendered"])


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, turns and rendered text of every conversation that no other one continues.

    `turns` has conv_id, turn, role and text. Turns are ordered by number, those without one first,
    then by role and text; rows repeated in full count once. Of equal conversations the smallest
    conv_id stays. Null roles are rendered as unknown and null texts as empty. Rows without a
    conv_id belong to no conversation and are passed over.
    """
    gathered = (
        turns.where("conv_id is not null")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("said"))
    )
    gathered = freeze(gathered, turns.sparkSession, "conversations")
    hashed = freeze(gathered.mapInArrow(_hash_conversations, _HASHED), turns.sparkSession, "conversation-hashes")
    continued = hashed.select(F.explode("beginnings").alias("whole")).distinct()
    first = hashed.groupBy("whole").agg(F.min("conv_id").alias("conv_id"))
    maximal = first.join(continued, "whole", "left_anti").select("conv_id")
    whole = gathered.join(maximal, "conv_id", "left_semi")
    return whole.mapInArrow(_render_conversations, "conv_id long, turns int, rendered string")
