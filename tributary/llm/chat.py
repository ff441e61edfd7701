"""Chat conversations as training text with marked turns and a loss mask.

The template writes each turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``.  Control strings inside roles and texts are escaped so that a reader never
takes them for marks, and unescaped on reading.  The bytes of a whole batch are assembled
at once: segment lengths give offsets, offsets give the source of every output byte, and
one copy fills the output buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    """One more backslash within each ``<`` and ``|`` that only backslashes part."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _escaped_role(role: Column) -> Column:
    return F.replace(F.replace(_escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _unescaped_role(role: str) -> str:
    return _unescaped(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role))


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Data, starts and lengths of a string column."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[:-1], np.diff(offsets)


def assemble(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Formatted conversations and the byte spans of the texts to learn from."""
    flat = turns.flatten()
    sizes = np.asarray(turns.value_lengths()).astype(np.int64)
    roles, texts = flat.field("role"), flat.field("text")
    marks = np.frombuffer((START + BREAK + END).encode(), np.uint8)
    role_data, role_at, role_size = _bytes_of(roles)
    text_data, text_at, text_size = _bytes_of(texts)
    source = np.concatenate([marks, role_data, text_data])
    n = len(flat)

    def fixed(value: int) -> np.ndarray:
        return np.full(n, value, np.int64)

    begin = np.stack([
        fixed(0), role_at + len(marks), fixed(len(START)), text_at + len(marks) + len(role_data),
        fixed(len(START) + len(BREAK)),
    ], 1).ravel()
    length = np.stack([fixed(len(START)), role_size, fixed(len(BREAK)), text_size, fixed(len(END))], 1).ravel()
    ends = np.concatenate([[0], np.cumsum(length)])
    out = np.empty(ends[-1], np.uint8)
    np.take(source, np.repeat(begin - ends[:-1], length) + np.arange(ends[-1]), out=out)
    first = np.concatenate([[0], np.cumsum(sizes)])
    bounds = ends[5 * first]
    formatted = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(bounds), pa.py_buffer(out)).cast(pa.string())
    owner = np.repeat(np.arange(len(turns)), sizes)
    learned = np.flatnonzero(pc.equal(roles, LEARNED_ROLE).to_numpy(zero_copy_only=False)) if n else np.zeros(0, np.int64)
    low = ends[5 * learned + 3] - bounds[owner[learned]]
    spans = pa.StructArray.from_arrays([pa.array(low), pa.array(low + text_size[learned])], ["start", "stop"])
    offsets = np.searchsorted(owner[learned], np.arange(len(turns) + 1)).astype(np.int32)
    return formatted, pa.ListArray.from_arrays(pa.array(offsets), spans)


def format_conversations(rows: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): one row for each conversation.

    Turns follow ``turn``; equal turn numbers follow role and text, and repeated rows are
    repeated turns.  Null roles and texts count as empty; rows without conv_id make up one
    conversation without id.  ``loss_spans`` gives the byte ranges of the assistant's texts
    in ``formatted``.
    """
    empty = F.lit("")
    turn = F.struct("turn", _escaped_role(F.coalesce("role", empty)).alias("role"),
                    _escaped(F.coalesce("text", empty)).alias("text"))
    whole = rows.select("conv_id", turn.alias("one")).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *assemble(batch.column(1))], ["conv_id", "formatted", "loss_spans"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, loss_spans array<struct<start: long, stop: long>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, as they were."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, text = part.removesuffix(END).split(BREAK, 1)
        turns.append((_unescaped_role(role), _unescaped(text)))
    return turns


def read_learned(formatted: str, spans: list[dict]) -> list[str]:
    """The texts under the loss mask, as they were."""
    raw = formatted.encode()
    return [_unescaped(raw[s["start"]:s["stop"]].decode()) for s in spans]
