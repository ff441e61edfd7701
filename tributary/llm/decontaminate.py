"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

A test item is cut into windows of consecutive words.  A document word is hit when any
occurrence of a window covers it.  Texts are compared as lower-case words joined by single
spaces, with a space at both ends, so matches begin and end at word bounds.

Search follows Wu and Manber.  For patterns of at least ``m`` bytes, a shift table tells
from the last few bytes of an ``m``-byte stretch how far the stretch can move on without
missing a pattern.  Where the shift is zero, those bytes pick the patterns that have them in
that place, and a direct comparison of all bytes decides.  Many places of a text take
their steps at once, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.columnar import byte_table, text_blocks, words_of
from tributary.llm.storage import saved

#: All ASCII but letters and digits.
_SPLIT = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Slots of the shift table for each pattern: windows overlap, so each adds about a word of new blocks.
_SLOTS = 32
_STRIDE = 512
#: Test text searched for in one pass over the documents; its tables take some 80 times as much.
PASS_BYTES = 4 << 20


class Patterns(NamedTuple):
    """Patterns of similar length with their shift table and suffix buckets."""

    shortest: int
    block: int
    shifts: np.ndarray  # one byte each; a power of two of them
    suffixes: np.ndarray  # sorted; one entry per pattern
    texts: list[bytes]
    items: list[list[int]]


def _blocks(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each position on, as one integer; data ends in padding."""
    kind = "<u8" if width == 8 else "<u4"
    whole = np.ndarray(len(data) - 7, kind, data, strides=(1,))
    return whole if width in (4, 8) else whole & np.uint32((1 << 8 * width) - 1)


def _slot(block: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = block.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - len(shifts).bit_length())).astype(np.int64)


def _padded(data: bytes | np.ndarray, more: int = 8) -> np.ndarray:
    data = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else data
    out = np.zeros(len(data) + more, np.uint8)
    out[:len(data)] = data
    return out


def compile_patterns(windows: dict[bytes, set[int]]) -> list[Patterns]:
    """Search tables for ``windows``, one for each doubling of the pattern length."""
    groups: dict[int, list[bytes]] = {}
    for text in windows:
        groups.setdefault(len(text).bit_length(), []).append(text)
    out = []
    for texts in groups.values():
        m = min(map(len, texts))
        block = 8 if m >= 16 else 3
        shifts = np.full(1 << max(16, (_SLOTS * len(texts)).bit_length()), min(m - block + 1, 255), np.uint8)
        heads = np.frombuffer(b"".join(t[:m] for t in texts) + bytes(8), np.uint8)
        values = _blocks(heads, block)
        starts = np.arange(len(texts)) * m
        # Later blocks allow smaller shifts, so the last one written to a slot is the safe one.
        for at in range(m - block + 1):
            shifts[_slot(values[starts + at], shifts)] = min(m - block - at, 255)
        suffix = values[starts + m - block]
        order = np.argsort(suffix, kind="stable")
        texts = [texts[i] for i in order]
        out.append(Patterns(m, block, shifts, suffix[order], texts, [sorted(windows[t]) for t in texts]))
    return out


def search(data: np.ndarray, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """(positions, pattern numbers) of every occurrence in ``data``."""
    m, block = patterns.shortest, patterns.block
    stop = len(data) - m + 1
    if stop <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    raw, values = data.tobytes(), _blocks(_padded(data), block)
    at = np.arange(0, stop, _STRIDE)
    ends = np.minimum(at + _STRIDE, stop)
    places, numbers = [], []
    while len(at):
        here = values[at + m - block]
        shift = patterns.shifts[_slot(here, patterns.shifts)]
        still = np.flatnonzero(shift == 0)
        if len(still):
            low = np.searchsorted(patterns.suffixes, here[still], "left")
            high = np.searchsorted(patterns.suffixes, here[still], "right")
            some = np.flatnonzero(high > low)
            for p, a, b in zip(at[still[some]].tolist(), low[some].tolist(), high[some].tolist(), strict=True):
                for n in range(a, b):
                    if raw.startswith(patterns.texts[n], p):
                        places.append(p)
                        numbers.append(n)
        at = at + np.maximum(shift, 1)
        going = at < ends
        at, ends = at[going], ends[going]
    return np.array(places, np.int64), np.array(numbers, np.int64)


def item_windows(items: list[tuple[int, str | None]], window: int) -> dict[bytes, set[int]]:
    """Each window's bytes, with the places in ``items`` that hold it."""
    out: dict[bytes, set[int]] = {}
    if not items:
        return out
    for row, _, data, bounds in text_blocks(pa.array([t for _, t in items], pa.string()), end="\n"):
        words = words_of(data, bounds, _SPLIT)
        joined = words.joined.tobytes()
        for i, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)):
            for k in range(a, max(b - window + 1, min(a + 1, b))):
                text = joined[words.starts[k]:words.ends[min(k + window, b) - 1]]
                out.setdefault(b" " + text + b" ", set()).add(row + i)
    return out


def _hits(column: pa.Array, tables: list[Patterns]) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
    """For each text: its number of words, the word ranges hit, and the items found."""
    for row, stop, data, bounds in text_blocks(column, end="\n"):
        words = words_of(data, bounds, _SPLIT)
        count = np.diff(words.first)
        # Each text gets a space before its first word and a zero byte after its last space.
        texts = np.flatnonzero(count)
        edges = np.repeat(words.starts[words.first[:-1][texts]], 2)
        framed = np.insert(words.joined, edges, np.tile(np.array([0, 32], np.uint8), len(texts)))
        rank = np.repeat(np.arange(1, len(texts) + 1), count[texts])
        starts = words.starts + 2 * rank
        found: dict[int, tuple[list[tuple[int, int]], set[int]]] = {}
        for table in tables:
            places, numbers = search(framed, table)
            first = np.searchsorted(starts, places + 1)
            owner = np.searchsorted(words.first, first, "right") - 1
            for p, n, a, d in zip(places.tolist(), numbers.tolist(), first.tolist(), owner.tolist(), strict=True):
                spans, items = found.setdefault(d, ([], set()))
                begin = a - int(words.first[d])
                spans.append((begin, begin + table.texts[n].count(b" ") - 1))
                items.update(table.items[n])
        for d in range(stop - row):
            spans, items = found.get(d, ([], set()))
            yield int(count[d]), _union(spans), items


def _passes(benchmark: DataFrame, pass_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in lists of about ``pass_bytes`` of text, read one after another."""
    held, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        held.append((item, text))
        size += len(text or "")
        if size >= pass_bytes:
            yield held
            held, size = [], 0
    yield held


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with columns n_words, hit_spans and hit_items.

    ``hit_spans`` lists the word ranges (first, stop) that windows of ``benchmark`` cover,
    merged and in order; ``hit_items`` the item_ids found, as sorted strings.  An item of
    fewer words than ``window`` is one window; null, empty and wordless texts have none.
    Items without item_id count as hits but are not named.  ``docs`` keeps all its rows and
    columns, which must not have these names.  Test sets beyond ``pass_bytes`` take several
    passes, whose hits are merged.
    """
    spark = docs.sparkSession
    found = "n_words long, hit_spans array<struct<first: long, stop: long>>, hit_items array<string>"
    for turn, items in enumerate(_passes(benchmark, pass_bytes)):
        shared = spark.sparkContext.broadcast((compile_patterns(item_windows(items, window)), [i for i, _ in items]))
        if turn:
            docs = saved(docs, "passages")

        def run(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            tables, names = shared.value
            for batch in batches:
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                words, spans, named = [], [], []
                for n, pieces, hit in _hits(columns["text"], tables):
                    words.append(n)
                    spans.append(pieces)
                    named.append({names[i] for i in hit} - {None})
                if turn:
                    for i, (old, ids) in enumerate(zip(columns["hit_spans"].to_pylist(), columns["hit_items"].to_pylist(), strict=True)):
                        named[i].update(ids)
                        spans[i] = _union(spans[i] + [(s["first"], s["stop"]) for s in old])
                kind = pa.list_(pa.struct([("first", pa.int64()), ("stop", pa.int64())]))
                columns |= {
                    "n_words": pa.array(words, pa.int64()),
                    "hit_spans": pa.array([[{"first": a, "stop": b} for a, b in s] for s in spans], kind),
                    "hit_items": pa.array([sorted(s) for s in named], pa.list_(pa.string())),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        docs = docs.mapInArrow(run, docs.schema if turn else _with(docs, found))
    return docs


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _with(docs: DataFrame, more: str) -> str:
    """The columns of ``docs`` and ``more`` as a schema string."""
    return ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), more])


def contamination(found: DataFrame, share: float = 0.05) -> DataFrame:
    """``found`` with n_hit, n_items and contaminated.

    A document is contaminated if test windows cover at least ``share`` of its words, and
    at least one.
    """
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["first"])
    return found.withColumn("n_hit", hit).withColumns({
        "n_items": F.size("hit_items").cast("long"),
        "contaminated": (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(share) * F.col("n_words")),
    })
