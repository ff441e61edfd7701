"""Removal of byte passages that an earlier document already has, by suffix arrays.

Suffix arrays need all copies of a string in one place, which no single task can hold.  The
corpus is therefore dealt out by content.  Every window of ``length`` bytes picks an anchor:
the 16-byte piece with the smallest hash in it.  Equal windows pick equal anchors, so:

1. Documents are stored in compressed blocks; each block lists its anchors' hashes.
2. Anchors found once in the corpus belong to windows without a copy, and are done with.
3. The stretches around the other anchors go to the shard of their anchor.  Equal
   stretches count once; where an anchor has several, the shard's suffix array and common
   prefixes show which windows they share, and the smallest document that has each.
4. The windows to remove return to their blocks, which cut the covered bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.columnar import run_sums, text_blocks, xxh64
from tributary.llm.storage import saved
from tributary.llm.suffix_array import permuted_common_prefixes, suffix_array

ANCHOR = 16
BLOCK_BYTES = 1 << 20
SLICE = 1 << 15
#: Text for each shard, which one task holds as a whole.
SHARD_BYTES = 32 << 20
#: Places of an anchor in its window that are tried together.
STEP = 9
#: Stands for a missing doc_id: larger than any other.
NO_ID = np.iinfo(np.int64).max
#: A byte that UTF-8 text never has.
_GAP = 255


def _pack(data: np.ndarray, level: int = 3) -> bytes:
    """Compressed bytes of ``data``: of numbers, all first bytes, then all second ones and so on."""
    planes = data.reshape(-1, 1).view(np.uint8).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), level)


def _unpack(packed: bytes, kind: type = np.uint8) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        ids = batch.column(0).fill_null(NO_ID).to_numpy()
        for row, stop, data, bounds in text_blocks(batch.column(1), max_bytes=BLOCK_BYTES):
            yield pa.RecordBatch.from_pydict({
                "block": [number], "size": [len(data)], "ids": [ids[row:stop].tobytes()], "bounds": [bounds.tobytes()],
                "data": [_pack(data, 6)],
            })
            number += 1


class _Block(NamedTuple):
    ids: np.ndarray
    bounds: np.ndarray
    data: np.ndarray


def _read(batch: pa.RecordBatch) -> Iterator[tuple[int, _Block, int]]:
    """(block number, block, row) for each row of a batch."""
    for row in range(batch.num_rows):
        number, ids, bounds, data = (batch.column(c)[row].as_py() for c in ("block", "ids", "bounds", "data"))
        yield number, _Block(np.frombuffer(ids, np.int64), np.frombuffer(bounds, np.int64), _unpack(data)), row


class Anchors(NamedTuple):
    """Runs of window starts, first to last, that share an anchor, in order of (shard, mark)."""

    first: np.ndarray
    last: np.ndarray
    shard: np.ndarray
    mark: np.ndarray
    entry: np.ndarray  # number of the run's (shard, mark) among the distinct ones


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each place on."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).copy()
    grams = len(data) - ANCHOR + 1
    with np.errstate(over="ignore"):
        hashes = eight[:grams] * np.uint64(0x9E3779B97F4A7C15)
        hashes = (hashes ^ (hashes >> np.uint64(29)) ^ eight[8:8 + grams]) * np.uint64(0xD6E8FEB86659FD93)
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _picked_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of each window's anchor, found in slices that fit a processor's cache."""
    out = np.empty(len(data) - length + 1, np.uint64)
    # The low bits carry the place, so that the least value tells where it was found.
    place = np.uint64((1 << (SLICE + length).bit_length()) - 1)
    for begin in range(0, len(out), SLICE):
        hashes = _piece_hashes(data[begin:begin + SLICE + length - 1])
        least, width, reach = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64), length - ANCHOR + 1, 1
        while 2 * reach <= width:
            least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
        least = np.minimum(least[:len(least) - width + reach], least[width - reach:])
        out[begin:begin + SLICE] = hashes[(least & place).astype(np.int64)]
    return out


def find_anchors(data: np.ndarray, bounds: np.ndarray, length: int, shards: int) -> Anchors:
    """The anchors of all windows that lie within one document."""
    fits = np.zeros(max(0, len(data) - length + 1), bool)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        fits[begin:max(begin, end - length + 1)] = True
    starts = np.flatnonzero(fits)
    if not len(starts):
        return Anchors(*[np.zeros(0, np.int64)] * 5)
    picked = _picked_hashes(data, length)[starts]
    begins = np.flatnonzero((np.diff(picked, prepend=~picked[:1]) != 0) | (np.diff(starts, prepend=-2) != 1))
    first, last, picked = starts[begins], starts[np.append(begins[1:], len(starts)) - 1], picked[begins]
    shard = (picked & np.uint64(0xFFFFFFFF)).astype(np.int64) % shards
    mark = (picked >> np.uint64(32)).astype(np.int64)
    order = np.argsort(shard << 32 | mark, kind="stable")
    first, last, shard, mark = first[order], last[order], shard[order], mark[order]
    entry = np.cumsum(np.diff(shard << 32 | mark, prepend=-1) != 0) - 1
    return Anchors(first, last, shard, mark, entry)


def _by_shard(shard: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(shard, first, stop) for each run of equal values."""
    cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
    yield from ((int(shard[a]), int(a), int(b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def _repeated_marks(rows: pa.Table) -> pa.Table:
    """For each block's distinct marks in a shard, which of them another block has too."""
    marks = [np.cumsum(_unpack(m, np.uint32), dtype=np.uint32) for m in rows["marks"].to_pylist()]
    _, place, count = np.unique(np.concatenate(marks), return_inverse=True, return_counts=True)
    flags = np.split(count[place] > 1, np.cumsum([len(m) for m in marks])[:-1])
    found = [np.packbits(f).tobytes() for f in flags]
    return pa.table({"block": rows["block"], "shard": rows["shard"], "found": pa.array(found, pa.binary())})


def _ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs that begin at ``starts``, run by run."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def _may_share(text: np.ndarray, sizes: np.ndarray, marks: np.ndarray, length: int) -> np.ndarray:
    """Which of these different stretches may have a window in common with another one.

    A window that two stretches share has their anchor and, for one of the steps below, at
    least ``before`` bytes before and ``after`` bytes behind it.  So they share these too.
    """
    others = length - ANCHOR
    ends = np.cumsum(sizes)
    hashes = _piece_hashes(text)
    at = np.flatnonzero((hashes >> np.uint64(32)).astype(np.uint32) == np.repeat(marks.astype(np.uint32), sizes)[:len(hashes)])
    owner = np.searchsorted(ends, at, "right")
    out = np.zeros(len(sizes), bool)
    for before in range(0, others + 1, STEP):
        after = max(0, others - before - STEP + 1)
        low, high = at - before, at + ANCHOR + after
        inside = (low >= (ends - sizes)[owner]) & (high <= ends[owner])
        _, same, count = np.unique(xxh64(text, low[inside], high[inside]), return_inverse=True, return_counts=True)
        out[owner[inside][count[same] > 1]] = True
    return out


def shared_windows(data: np.ndarray, sizes: np.ndarray, marks: np.ndarray, docs: np.ndarray,
                   length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, first, last): runs of windows in stretches that a smaller document has too.

    Stretch ``i`` has ``sizes[i]`` bytes of ``data``, anchor ``marks[i]`` and document
    ``docs[i]``; ``first`` and ``last`` count from its start.
    """
    ends = np.cumsum(sizes)
    _, one, same = np.unique(xxh64(data, ends - sizes, ends), return_index=True, return_inverse=True)
    least = np.full(len(one), NO_ID)
    np.minimum.at(least, same, docs)
    later = np.flatnonzero(docs > least[same])
    whole = (later, np.zeros(len(later), np.int64), sizes[later] - length)
    # Only anchors with several different stretches can share some windows and not others.
    _, anchor, variants = np.unique(marks[one], return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(variants[anchor] > 1)
    if len(mixed):
        size = sizes[one[mixed]]
        text = data[_ragged((ends - sizes)[one[mixed]], size)]
        mixed = mixed[_may_share(text, size, marks[one[mixed]], length)]
    if not len(mixed):
        return whole
    size = sizes[one[mixed]]
    begins = np.cumsum(size + 1) - size - 1
    text = np.full(int((size + 1).sum()), _GAP, np.uint8)
    text[_ragged(begins, size)] = data[_ragged((ends - sizes)[one[mixed]], size)]
    suffixes = suffix_array(text, length)
    owner = np.repeat(np.arange(len(mixed)), size + 1)
    suffixes = suffixes[suffixes + length <= (begins + size)[owner[suffixes]]]
    fresh = permuted_common_prefixes(text, suffixes, length) < length
    fresh[:1] = True
    document = least[mixed][owner[suffixes]]
    smallest = np.minimum.reduceat(document, np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
    taken = np.sort(suffixes[smallest < document]).astype(np.int64)
    if not len(taken):
        return whole
    cuts = (np.diff(taken, prepend=-2) != 1) | (np.diff(owner[taken], prepend=-1) != 0)
    first, last = taken[cuts], taken[np.append(np.flatnonzero(cuts)[1:], len(taken)) - 1]
    stretch = owner[first]
    # Give each run to every stretch with that text in its smallest document.
    keepers = np.flatnonzero(docs == least[same])
    slot = np.full(len(one), -1)
    slot[mixed] = np.arange(len(mixed))
    keepers = keepers[slot[same[keepers]] >= 0]
    low, high = (np.searchsorted(stretch, slot[same[keepers]], side) for side in ("left", "right"))
    runs = _ragged(low, high - low)
    part = (np.repeat(keepers, high - low), (first - begins[stretch])[runs], (last - begins[stretch])[runs])
    return tuple(np.concatenate(x) for x in zip(whole, part, strict=True))


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    ``kept`` is the text as UTF-8 without each byte covered by a string of ``length`` bytes
    that also starts in a document with a smaller doc_id.  Strings are judged on the whole
    input, not on what is left, and never cross documents; ``n_spans`` counts the maximal
    removed runs.  Null texts count as empty.  Rows with the same doc_id do not affect each
    other; rows without one count as later than all others.
    """
    spark = docs.sparkSession
    blocks = saved(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _blocks, "block long, size long, ids binary, bounds binary, data binary"), "blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    shards = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // SHARD_BYTES))

    def list_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block, _ in _read(batch):
                anchors = find_anchors(block.data, block.bounds, length, shards)
                one = np.flatnonzero(np.diff(anchors.entry, prepend=-1))
                parts = [(s, _pack(np.diff(anchors.mark[one[a:b]], prepend=0).astype(np.uint32))) for s, a, b in _by_shard(anchors.shard[one])]
                yield pa.RecordBatch.from_pydict({
                    "block": pa.array([number] * len(parts), pa.int64()), "shard": pa.array([s for s, _ in parts], pa.int32()),
                    "marks": pa.array([m for _, m in parts], pa.binary()),
                })

    found = blocks.mapInArrow(list_marks, "block long, shard int, marks binary").groupBy("shard").applyInArrow(
        _repeated_marks, "block long, shard int, found binary")
    found = found.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "found"))).alias("found"))

    def deal_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block, row in _read(batch):
                anchors = find_anchors(block.data, block.bounds, length, shards)
                count = np.bincount(anchors.entry)
                entries = anchors.shard[np.flatnonzero(np.diff(anchors.entry, prepend=-1))]
                flags = batch.column("found")[row].as_py()
                repeated = np.concatenate([
                    np.unpackbits(np.frombuffer(f["found"], np.uint8), count=b - a)
                    for f, (_, a, b) in zip(flags, _by_shard(entries), strict=True)
                ]).astype(bool) | (count > 1)
                some = repeated[anchors.entry]
                first, last, shard, mark = (x[some] for x in anchors[:4])
                size = last - first + length
                owner = block.ids[np.searchsorted(block.bounds, first, "right") - 1]
                parts = [
                    (s, _pack(np.concatenate([x[a:b] for x in (mark, first, size, owner)])),
                     _pack(block.data[_ragged(first[a:b], size[a:b])]))
                    for s, a, b in _by_shard(shard)
                ]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([p[0] for p in parts], pa.int32()), "block": pa.array([number] * len(parts), pa.int64()),
                    "numbers": pa.array([p[1] for p in parts], pa.binary()), "texts": pa.array([p[2] for p in parts], pa.binary()),
                })

    def judge(rows: pa.Table) -> pa.Table:
        numbers = [_unpack(n, np.int64).reshape(4, -1) for n in rows["numbers"].to_pylist()]
        texts = np.concatenate([_unpack(t) for t in rows["texts"].to_pylist()])
        mark, first, size, owner = np.concatenate(numbers, 1)
        stretch, low, high = shared_windows(texts, size, mark, owner, length)
        order = np.argsort(stretch, kind="stable")
        stretch, low, high = stretch[order], low[order] + first[stretch[order]], high[order] + first[stretch[order]]
        source = np.repeat(np.arange(len(numbers)), [n.shape[1] for n in numbers])[stretch]
        parts = list(_by_shard(source))
        return pa.table({
            "block": rows["block"].take(pa.array([s for s, _, _ in parts], pa.int64())),
            "runs": pa.array([_pack(np.concatenate([low[a:b], high[a:b]])) for _, a, b in parts], pa.binary()),
        })

    runs = blocks.join(found, "block").mapInArrow(deal_stretches, "shard int, block long, numbers binary, texts binary")
    runs = runs.groupBy("shard").applyInArrow(judge, "block long, runs binary")
    runs = runs.groupBy("block").agg(F.collect_list("runs").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block, row in _read(batch):
                change = np.zeros(len(block.data) + 1, np.int32)
                for packed in batch.column("runs")[row].as_py() or []:
                    low, high = _unpack(packed, np.int64).reshape(2, -1)
                    np.add.at(change, low, 1)
                    np.add.at(change, high + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                sizes = np.diff(block.bounds)
                begins = gone & ~np.concatenate([[False], gone[:-1]])
                edges = block.bounds[:-1][sizes > 0]
                begins[edges] = gone[edges]
                removed = run_sums(gone, sizes, np.int64)
                kept, ends = block.data[~gone].tobytes(), np.concatenate([[0], np.cumsum(sizes - removed)]).tolist()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(block.ids, mask=block.ids == NO_ID), "n_bytes": sizes, "n_removed": removed,
                    "n_spans": run_sums(begins, sizes, np.int64),
                    "kept": pa.array([kept[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                })

    return blocks.join(runs, "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
