"""Text quality by gradient-boosted trees over document statistics.

Statistics such as the share of capitals, symbols or repeated words are counted for many
texts at once.  Trees are grown on histograms of binned statistics and kept as flat arrays,
so all texts walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.columnar import byte_table, run_sums, text_blocks, words_of, xxh64
from tributary.llm.sampling import training_sample

_WORDS = byte_table(b" \t\n\v\f\r")
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _kind(b: int) -> int:
    c = chr(b)
    if b > 127 or c.islower():
        return 0
    tests = (c.isupper(), c.isdigit(), c == "\n", c.isspace(), c in ".,;:'\"-()?", c == "!")
    return tests.index(True) + 1 if any(tests) else 7


_KINDS = np.array([_kind(b) for b in range(256)], np.uint8)
SYMBOL = 7


def _distinct_share(owner: np.ndarray, keys: np.ndarray, texts: int) -> np.ndarray:
    """For each text, its distinct keys over all its keys (1 if it has none)."""
    with np.errstate(over="ignore"):
        mixed = (keys ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    _, first = np.unique(mixed, return_index=True)
    every = np.bincount(owner, minlength=texts)
    return np.where(every, np.bincount(owner[first], minlength=texts) / np.maximum(every, 1), 1.0)


def _line_keys(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray) -> np.ndarray:
    """A 64-bit key of every line, from all its bytes and their places.

    Hashing each length of line in turn would take a pass for almost every line.
    """
    sizes = breaks + 1 - starts
    place = np.arange(len(data), dtype=np.uint64) - np.repeat(starts, sizes).astype(np.uint64)
    with np.errstate(over="ignore"):
        mixed = (place * np.uint64(256) + data) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(29)
        return np.add.reduceat(mixed, starts)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text; null counts as empty."""
    out = np.zeros((len(column), 16), np.float32)
    for row, stop, data, bounds in text_blocks(column, end="\n"):
        n, size = stop - row, np.diff(bounds)
        kinds = _KINDS[data]
        shares = [run_sums((kinds == k).view(np.uint8), size, np.int64) / size for k in range(1, 8)]
        words = words_of(data, bounds, _WORDS)
        count = np.diff(words.first)
        lengths = words.ends - words.starts
        owner = np.repeat(np.arange(n), count)
        letters = np.diff(words_of(data, bounds, _LETTERS).first)
        breaks = np.flatnonzero(data == 10)
        lines = np.diff(np.searchsorted(breaks, bounds))
        starts = np.concatenate([[0], breaks[:-1] + 1])
        symbols = np.concatenate([[0], np.cumsum(words.joined[words.ends - 1] < 48)])
        out[row:stop] = np.stack([
            np.log1p(size), np.log1p(count), run_sums(lengths, count, np.int64) / np.maximum(count, 1),
            *shares, _distinct_share(owner, xxh64(words.joined, words.starts, words.ends), n),
            np.log(size / lines), _distinct_share(np.repeat(np.arange(n), lines), _line_keys(data, starts, breaks), n),
            letters / np.maximum(count, 1), np.diff(symbols[words.first]) / np.maximum(count, 1),
            np.sqrt(run_sums(lengths.astype(np.float64) ** 2, count, np.float64) / np.maximum(count, 1)),
        ], 1)
    return out


@dataclass
class BoostedTrees:
    """Complete trees of one depth as arrays: a row per tree, a column per node or leaf."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def grow(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
         rate: float = 0.15, penalty: float = 5.0) -> BoostedTrees:
    """Fit trees to 0/1 ``labels`` by boosting on the logistic loss."""
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    model = BoostedTrees(*(np.zeros((0, 2 ** depth - x)) for x in (1, 1, 0)), float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    edges = np.quantile(rows, np.arange(1, bins) / bins, axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(rows.shape[1])], 1)
    total, grown = np.full(len(rows), model.base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        features, cuts = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, np.inf, np.float32)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.zeros(width)
            for f in range(rows.shape[1]):
                slot = (node - first) * bins + binned[:, f]
                left = [np.bincount(slot, w, width * bins).reshape(width, bins).cumsum(1) for w in (slope, bend)]
                whole = [x[:, -1:] for x in left]
                gain = (
                    left[0] ** 2 / (left[1] + penalty) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + penalty)
                    - whole[0] ** 2 / (whole[1] + penalty)
                )[:, :-1]
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best + 1e-9
                best = np.where(better, gain[np.arange(width), at], best)
                features[first:first + width][better] = f
                cuts[first:first + width][better] = edges[at[better], f]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > cuts[node])
        leaf = node - (2 ** depth - 1)
        values = rate * np.bincount(leaf, slope, 2 ** depth) / (np.bincount(leaf, bend, 2 ** depth) + penalty)
        total += values[leaf]
        grown.append((features, cuts, values))
    return BoostedTrees(*(np.stack(x) for x in zip(*grown, strict=True)), model.base)


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 20_000) -> BoostedTrees:
    """Trees fitted on at most ``rows`` labelled documents, a bounded sample."""
    sample = training_sample(docs, labels, label, rows)
    return grow(statistics(sample["text"].combine_chunks()), sample["label"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """(doc_id, score) for every row: the probability that the text is of good quality.

    Null and empty texts are scored as texts without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(statistics(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(run, f"doc_id {kind}, score double")
