"""Near-duplicate texts by SimHash fingerprints and covering hash tables.

Each text's word shingles vote on the 64 bits of its fingerprint.  Two fingerprints
link when they differ in few bits.  To find such pairs without comparing all of them,
every fingerprint is put in 2^(r+1) - 1 tables, keyed by the bits that the table's mask
keeps.  The masks come from a small linear code: bit i carries a non-zero (r+1)-bit
vector, and the mask of vector v keeps the bits whose vector has an odd overlap with v.
Any r differing bits leave some v that overlaps evenly with all of them, so every pair
within radius r shares a key in at least one table.  No pair can be missed.

Candidates are confirmed without listing pairs.  Two fingerprints differ in at most two
bits exactly when flipping at most one bit of each gives a common value, so members of a
shared bucket meet at those values, of which each has at most 65 members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.columnar import byte_table, run_sums, text_blocks, words_of, xxh64
from tributary.llm.components import components
from tributary.llm.storage import saved

BITS = 64
#: Bytes of text whose words, and shingles whose hashes, are in memory together.
BLOCK, SLICE = 1 << 19, 1 << 15
_SPLIT = byte_table(b" \t\n\v\f\r")


def _votes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each text, with ``counts`` of the shingles, how many of its hashes have each bit set."""
    votes, stops = np.zeros((len(counts), BITS), np.int32), np.cumsum(counts)
    for a in range(0, len(starts), SLICE):
        b = min(a + SLICE, len(starts))
        low = starts[a]
        hashes = xxh64(data[low:ends[a:b].max()], starts[a:b] - low, ends[a:b] - low)
        ones = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, BITS)
        first, stop = np.searchsorted(stops, a, "right"), np.searchsorted(stops, b) + 1
        inside = np.minimum(stops[first:stop], b) - np.maximum((stops - counts)[first:stop], a)
        votes[first:stop] += run_sums(ones, inside, np.int32)
    return votes


def text_fingerprints(column: pa.Array, shingle: int = 3) -> np.ndarray:
    """The fingerprint of every text, as int64.

    Words are separated by white space; A-Z count as a-z.  A text of fewer words than
    ``shingle`` is one shingle; null or wordless texts have fingerprint zero.
    """
    out = np.zeros(len(column), np.uint64)
    for row, stop, data, bounds in text_blocks(column, end="\n", max_bytes=BLOCK):
        words = words_of(data, bounds, _SPLIT)
        count = np.diff(words.first)
        begins = np.repeat(words.first[:-1], count)
        stops = np.repeat(words.first[1:], count)
        at = np.arange(len(words.starts))
        last = np.minimum(at + shingle, stops) - 1
        real = (at + shingle <= stops) | (at == begins)
        starts, ends = words.starts[real], words.ends[last[real]]
        shingles = np.maximum(count - shingle + 1, np.minimum(count, 1))
        filled = np.flatnonzero(shingles)
        if not len(filled):
            continue
        majority = 2 * _votes(words.joined, starts, ends, shingles[filled]) > shingles[filled][:, None]
        out[row:stop][filled] = np.packbits(majority, axis=1, bitorder="little").view("<u8")[:, 0]
    return out.view(np.int64)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, simhash) for every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array(text_fingerprints(batch.column(1), shingle))
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["doc_id", "simhash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, simhash long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` bits are all left out by at least one."""
    vectors = 2 ** (radius + 1) - 1
    carried = [1 + i % vectors for i in range(BITS)]
    return [
        sum(1 << i for i, c in enumerate(carried) if (c & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def near_links(marks: DataFrame, radius: int = 2) -> DataFrame:
    """(low, high) links that join all distinct ``simhash`` values within ``radius`` bits.

    Each set of values that lie around a common one is joined as a star, so the links
    give the same groups as all pairs would.  ``radius`` is 1 or 2.
    """
    if radius not in (1, 2):
        raise ValueError("radius must be 1 or 2")
    masks = covering_masks(radius)
    keyed = marks.select("simhash").distinct().select(
        "simhash",
        F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(_signed(m))) for m in masks])).alias("table", "key"),
    )
    shared = keyed.groupBy("table", "key").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    members = keyed.join(shared, ["table", "key"])
    free = F.array(*[
        F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS) if not m >> i & 1])
        for m in masks
    ])
    around = members.select(
        "simhash", F.explode(F.element_at(free, F.col("table") + 1)).alias("flip")
    ).select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("centre"),
             (F.col("flip") == 0).alias("own"))
    met = around.groupBy("centre").agg(F.collect_set("simhash").alias("near"), F.max("own").alias("own"))
    met = met.filter(F.size("near") > 1)
    if radius == 1:
        # Only links through the centre itself differ in one bit.
        met = met.filter("own").select(F.col("centre").alias("low"), F.explode("near").alias("high"))
    else:
        met = met.select(F.array_min("near").alias("low"), F.explode("near").alias("high"))
    return met.filter("low <> high").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over fingerprints that differ in at
    most ``radius`` bits, the row's own included.  Null, empty and wordless texts have
    fingerprint zero and link like any other.  Rows without doc_id get a component_id
    from the others in their group, or null.  Repeated rows stay; other columns of
    ``docs`` are ignored.
    """
    marks = saved(fingerprints(docs, shingle), "fingerprints")
    roots = components(near_links(marks, radius)).toDF("simhash", "root")
    firsts = marks.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    grouped = firsts.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "root").select("simhash", "component_id")
    return marks.join(named, "simhash").select("doc_id", "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one doc_id, or without
    any, are judged one by one.  Of rows alike in both, one stays.  Rows without doc_id
    stay only if no row of their group has one.
    """
    text = F.xxhash64("text"), F.hash("text")
    row = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", text[0].alias("key"), text[1].alias("key2"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle, radius)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id").alias("_kept")).agg(F.count("*").alias("_rows"))
    kept = saved(kept, "kept")
    found = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept.doc_id"]) & (text[0] == kept["_kept.key"]) & (text[1] == kept["_kept.key2"]))
    once = found.filter("_rows = 1").select(*[docs[c] for c in docs.columns])
    repeated = found.filter("_rows > 1").dropDuplicates(["_kept"]).select(*[F.col(f"`{c}`") for c in docs.columns])
    return once.union(repeated)
