"""Exact top-k inner-product search over a bit-sliced index.

Each attribute of the quantised vectors is stored as bit slices: one bitmap over the rows
for each binary digit.  For a query, the slices are added with bitmap arithmetic, each as
often as the query's value says, which gives the slices of all rows' scores at once.  The
top rows are then selected from the most significant score slice downward; rows that still
tie at the boundary after the last slice have equal scores, and the smallest ids win.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import saved

ROWS_PER_INDEX = 1 << 14
QUERIES_PER_TASK = 512
#: Scaled components from here on could overflow a 64-bit score.
TOO_LARGE = 1 << 26


class BitSlices(NamedTuple):
    """Rows in id order: slices of (value - low) for each attribute, as 64-bit words."""

    ids: np.ndarray
    low: np.ndarray
    width: int
    slices: np.ndarray  # attribute, binary digit, word


def build(ids: np.ndarray, values: np.ndarray) -> BitSlices:
    order = np.argsort(ids, kind="stable")
    values = values[order]
    low = values.min(0)
    above = (values - low).T
    width = max(1, int(above.max()).bit_length())
    padded = np.zeros((above.shape[0], -(-above.shape[1] // 64) * 64), np.int64)
    padded[:, :above.shape[1]] = above
    slices = [np.packbits((padded >> b & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8") for b in range(width)]
    return BitSlices(ids[order], low, width, np.stack(slices, 1))


def _score_slices(index: BitSlices, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of each row's score less a constant, least significant first, and the constant."""
    top = (1 << index.width) - 1
    size = np.abs(query)
    constant = int(query @ index.low) - int(size[query < 0].sum()) * top
    # A negative factor adds the complement of the slices instead.
    flipped = np.where(query < 0, np.uint64(2**64 - 1), np.uint64(0))
    waiting: dict[int, list[np.ndarray]] = {}
    for a in range(int(size.max()).bit_length() if len(size) else 0):
        some = np.flatnonzero(size >> a & 1)
        for b in range(index.width):
            waiting.setdefault(a + b, []).append(index.slices[some, b] ^ flipped[some, None])
    out, weight = [], 0
    while waiting:
        rows = np.concatenate(waiting.pop(weight, [np.zeros((0, index.slices.shape[2]), np.uint64)]))
        while len(rows) > 2:
            third = len(rows) // 3
            x, y, z = rows[:third], rows[third:2 * third], rows[2 * third:3 * third]
            odd = x ^ y
            waiting.setdefault(weight + 1, []).append((x & y) | (odd & z))
            rows = np.concatenate([odd ^ z, rows[3 * third:]])
        if len(rows) == 2:
            waiting.setdefault(weight + 1, []).append((rows[0] & rows[1])[None])
            rows = rows[:1] ^ rows[1:]
        out.append(rows[0] if len(rows) else np.zeros(index.slices.shape[2], np.uint64))
        weight += 1
    return out, constant


def _rows(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(index: BitSlices, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` best rows whose id is not ``own_id``, in no order."""
    scores, constant = _score_slices(index, query)
    bits = np.ones(len(index.slices[0, 0]) * 64, np.uint8)
    bits[len(index.ids):] = 0
    bits[slice(*np.searchsorted(index.ids, [own_id, own_id + 1]))] = 0
    open_rows = np.packbits(bits, bitorder="little").view("<u8")
    chosen, have = np.zeros_like(open_rows), 0
    for one in reversed(scores):
        high = open_rows & one
        n = int(np.bitwise_count(high).sum())
        if have + n > k:
            open_rows = high
        else:
            chosen, have = chosen | high, have + n
            open_rows = open_rows & ~one
    rows = np.concatenate([_rows(chosen), _rows(open_rows)[:k - have]])
    value = np.full(len(rows), constant, np.int64)
    for weight, one in enumerate(scores):
        value += (one[rows >> 6] >> (rows & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
    return index.ids[rows], value


def quantised(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, value): each component x of ``embedding`` as floor(scale * x).

    Rows whose id or vector is null are left out, and so are vectors with components that
    are null, not finite or too large to score (2**26 and more once scaled).
    """
    whole = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) * scale >= TOO_LARGE))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(
        F.col("vec_id").cast("long").alias("vec_id"), whole.alias("value"))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists as rows of ``width`` numbers, zeros after the end of shorter ones."""
    lists = column.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def top_k(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other rows of each query row.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; all rows are searched
    but those with the query's own id.  Equal scores rank by smaller ``vec_id``; a shorter
    vector counts as ending in zeros.  A repeated row is found, and asks, as often as it
    appears.
    """
    rows = saved(quantised(vectors, scale).withColumn("row", F.monotonically_increasing_id()), "vectors")
    total, width = rows.agg(F.count("*"), F.max(F.size("value"))).first()
    # Vectors without components count as one zero.
    width, parts = width or 1, max(1, -(-total // ROWS_PER_INDEX))
    blocks = max(1, -(-total // every // QUERIES_PER_TASK))

    def index_part(rows: pa.Table) -> pa.Table:
        index = build(rows["vec_id"].to_numpy(), _matrix(rows["value"], width))
        return pa.table({
            "part": rows["part"].slice(0, 1), "ids": [index.ids.tobytes()], "low": [index.low.tobytes()],
            "width": pa.array([index.width], pa.int32()), "slices": [index.slices.tobytes()],
        })

    index = saved(
        rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")).groupBy("part")
        .applyInArrow(index_part, "part int, ids binary, low binary, width int, slices binary"), "slices",
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Each block of queries meets each part of the index once.
    asked = rows.filter(F.col("vec_id") % every == 0).select(
        "row", "vec_id", "value", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
    )

    def search(slices: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        for held in slices.to_pylist() if queries.num_rows else []:
            ids, low = np.frombuffer(held["ids"], np.int64), np.frombuffer(held["low"], np.int64)
            packed = np.frombuffer(held["slices"], "<u8").reshape(len(low), held["width"], -1)
            index = BitSlices(ids, low, held["width"], packed)
            values = _matrix(queries["value"], width)
            for row, own, query in zip(queries["row"].to_pylist(), queries["vec_id"].to_pylist(), values, strict=True):
                best, scores = top_rows(index, query, own, k)
                found.append((np.full(len(best), row), np.full(len(best), own), best, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(["row", "query_id", "vec_id", "score"], columns, strict=True)))

    found = index.groupBy("part", "block").cogroup(asked.groupBy("part", "block")).applyInArrow(
        search, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
