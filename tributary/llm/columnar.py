"""Whole texts as flat byte arrays: word spans and hashes without per-word Python.

A text column arrives from Spark as one byte buffer with offsets.  The helpers here
keep it that way: they find words, join them by single spaces and hash spans of them
for thousands of texts in a few numpy calls.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BREAK = 255

_P1, _P2, _P3, _P4, _P5 = (
    np.uint64(p)
    for p in (
        11400714785074694791, 14029467366897019727, 1609587929392839161,
        9650029242287828579, 2870177450012600261,
    )
)


def text_blocks(column: pa.Array, end: str = "", max_bytes: int = BLOCK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, stop row, bytes, bounds) for runs of whole texts.

    A run holds about ``max_bytes``, or one text if that is longer.  Text ``i`` of a
    run is ``bytes[bounds[i]:bounds[i + 1]]``; ``end`` is added to each.  Null counts
    as empty.
    """
    column = column.cast(pa.large_string())
    nothing, end = pa.scalar("", pa.large_string()), pa.scalar(end, pa.large_string())
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) + len(end.as_py().encode())
    ends = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < len(column):
        stop = int(np.searchsorted(ends, ends[first] - sizes[first] + max_bytes, "right"))
        stop = max(stop, first + 1)
        # Only this run is copied, not the whole column.
        run = pc.binary_join_element_wise(pc.fill_null(column[first:stop], ""), nothing, end)
        _, offsets, data = run.buffers()
        bounds = np.frombuffer(offsets, np.int64)[run.offset:run.offset + len(run) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        yield first, stop, data[bounds[0]:bounds[-1]], bounds - bounds[0]
        first = stop


def byte_table(separators: bytes) -> bytes:
    """A translation table: A-Z to lower case, ``separators`` to a byte that UTF-8 never has."""
    table = bytearray(bytes(range(256)).lower())
    for b in separators:
        table[b] = _BREAK
    return bytes(table)


class Words(NamedTuple):
    """Words of a run of texts, each followed by one space in ``joined``."""

    joined: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i] up to first[i + 1]


def words_of(data: np.ndarray, bounds: np.ndarray, table: bytes) -> Words:
    """Split a run of texts, each ending in a separator, into words."""
    mapped = np.frombuffer(data.tobytes().translate(table), np.uint8)
    inside = mapped != _BREAK
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    joined = mapped[inside | before]
    ends = np.flatnonzero(joined == _BREAK)
    joined[ends] = 32
    starts = np.empty_like(ends)
    starts[:1] = 0
    starts[1:] = ends[:-1] + 1
    first = np.searchsorted(np.flatnonzero(inside & ~before), bounds)
    return Words(joined, starts, ends, first)


def run_sums(values: np.ndarray, counts: np.ndarray, dtype: type = np.float32) -> np.ndarray:
    """Sums of consecutive runs of ``values``; an empty run gives zero."""
    out = np.zeros((len(counts), *values.shape[1:]), dtype)
    full = np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=0, dtype=dtype)
    return out


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _round(acc: np.ndarray | np.uint64, lane: np.ndarray) -> np.ndarray:
    return _rotl(acc + lane * _P2, 31) * _P1


def _xxh64_same_length(eight: np.ndarray, four: np.ndarray, data: np.ndarray,
                       at: np.ndarray, length: int, seed: int) -> np.ndarray:
    seed64 = np.uint64(seed)
    end = at + length
    with np.errstate(over="ignore"):
        if length >= 32:
            acc = [seed64 + _P1 + _P2, seed64 + _P2, seed64, seed64 - _P1]
            for _ in range(length // 32):
                acc = [_round(a, eight[at + 8 * i]) for i, a in enumerate(acc)]
                at = at + 32
            h = _rotl(acc[0], 1) + _rotl(acc[1], 7) + _rotl(acc[2], 12) + _rotl(acc[3], 18)
            for a in acc:
                h = (h ^ _round(np.uint64(0), a)) * _P1 + _P4
        else:
            h = np.full(len(at), seed64 + _P5)
        h = h + np.uint64(length)
        rest = length % 32
        for _ in range(rest // 8):
            h = _rotl(h ^ _round(np.uint64(0), eight[at]), 27) * _P1 + _P4
            at = at + 8
        if rest % 8 >= 4:
            h = _rotl(h ^ (four[at].astype(np.uint64) * _P1), 23) * _P2 + _P3
            at = at + 4
        for _ in range(rest % 4):
            h = _rotl(h ^ (data[at].astype(np.uint64) * _P5), 11) * _P1
            at = at + 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        assert not len(at) or at[0] == end[0]
        return h ^ (h >> np.uint64(32))


def xxh64(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 42) -> np.ndarray:
    """The XXH64 hash of every span ``data[starts[i]:ends[i]]``, as uint64.

    Spans of one length take the same steps, so each length is one vectorised pass.
    """
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,))
    lengths = ends - starts
    out = np.empty(len(starts), np.uint64)
    short = lengths < 1 << 16
    order = np.flatnonzero(short)[np.argsort(lengths[short].astype(np.uint16), kind="stable")]
    order = np.concatenate([order, np.flatnonzero(~short)])
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        for c in range(a, b, 1 << 15):
            these = order[c:min(b, c + (1 << 15))]
            out[these] = _xxh64_same_length(
                eight, four, padded, starts[these], int(lengths[these[0]]), seed
            )
    return out
