"""A linear text classifier over averaged subword embeddings, trained in numpy.

A word is the bag of its character n-grams, so a misspelt or unseen word shares most of
its vector with known ones.  Hashed n-grams index the embedding table; a word's vector is
the mean over its n-grams, a text's the mean over its words, and a softmax layer on top
gives the class.  Embeddings and layer are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tributary.llm.columnar import Words, byte_table, run_sums, text_blocks, words_of

#: All ASCII but letters.
_SPLIT = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))
GRAMS = (3, 5, 7)
#: Bytes of text whose n-grams are in memory together; each byte starts up to three.
SLICE_BYTES = 1 << 18


def _gram_counts(words: Words) -> np.ndarray:
    """How many n-grams of each length every word has, its bounds included."""
    size = words.ends - words.starts + 2
    return np.stack([np.maximum(size - n + 1, 1 if n == GRAMS[0] else 0) for n in GRAMS], 1)


def _buckets(eight: np.ndarray, shift: np.ndarray | np.uint64, bits: int) -> np.ndarray:
    """Hashes of the n-grams that start eight-byte stretches; ``shift`` cuts off the rest."""
    with np.errstate(over="ignore"):
        mixed = ((eight << shift) ^ shift) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - bits)).astype(np.int32)


def _shift(n: int) -> np.uint64:
    return np.uint64(64 - 8 * n)


def _stretches(joined: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, with a space before the first."""
    padded = np.zeros(len(joined) + 9, np.uint8)
    padded[0], padded[1:-8] = 32, joined
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))


def _grams(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, counts): the hashed n-grams of each word with its bounds, word by word."""
    # Each word is followed by a space; another before it makes both bounds visible.
    eight, counts = _stretches(words.joined), _gram_counts(words)
    flat = counts.ravel()
    ends = np.cumsum(flat)
    at = np.repeat(np.repeat(words.starts, len(GRAMS)) - ends + flat, flat) + np.arange(ends[-1] if len(ends) else 0)
    shift = np.repeat(np.tile(np.array([_shift(n) for n in GRAMS]), len(words.starts)), flat)
    return _buckets(eight[at], shift, bits), counts.sum(1)


def _gram_slices(words: Words, bits: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first word, stop word, buckets, counts), a slice of the text at a time.

    A word longer than a slice comes alone, its n-grams spread over several slices.
    """
    long = np.flatnonzero(words.ends - words.starts > SLICE_BYTES)
    cuts = np.searchsorted(words.starts, np.arange(0, len(words.joined), SLICE_BYTES))
    cuts = np.unique(np.concatenate([cuts, long, long + 1, [len(words.starts)]]))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        low, high = words.starts[a], words.ends[b - 1] + 1
        if high - low <= SLICE_BYTES + 1 or b - a > 1:
            some = Words(words.joined[low:high], words.starts[a:b] - low, words.ends[a:b] - low, words.first)
            yield a, b, *_grams(some, bits)
            continue
        eight = _stretches(words.joined[low:high])
        for n in GRAMS:
            last = high - low + 2 - n
            for i in range(0, last, SLICE_BYTES):
                part = _buckets(eight[i:min(i + SLICE_BYTES, last)], _shift(n), bits)
                yield a, b, part, np.array([len(part)])


@dataclass
class SubwordClassifier:
    """Class scores per n-gram bucket, after the embeddings went through the layer."""

    classes: list
    bits: int
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def _word_scores(self, words: Words) -> np.ndarray:
        """The mean score of each word's n-grams, a slice of the words at a time."""
        out = np.zeros((len(words.starts), len(self.classes)), np.float32)
        for a, b, buckets, grams in _gram_slices(words, self.bits):
            out[a:b] += run_sums(self.scores[buckets], grams)
        return out / np.maximum(_gram_counts(words).sum(1), 1)[:, None].astype(np.float32)

    def logits(self, column: pa.Array) -> np.ndarray:
        out = np.tile(self.bias, (len(column), 1)).astype(np.float32)
        for row, stop, data, bounds in text_blocks(column, end="\n"):
            words = words_of(data, bounds, _SPLIT)
            count = np.diff(words.first)
            out[row:stop] += run_sums(self._word_scores(words), count) / np.maximum(count, 1)[:, None]
        return out * self.sharpness

    def probabilities(self, column: pa.Array) -> np.ndarray:
        return softmax(self.logits(column))


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _long_bag(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bag of a text longer than a slice."""
    weight, each = np.zeros(1 << bits), 1 / np.maximum(_gram_counts(words).sum(1), 1)
    for a, b, buckets, grams in _gram_slices(words, bits):
        weight += np.bincount(buckets, np.repeat(each[a:b], grams), 1 << bits)
    some = np.flatnonzero(weight)
    return some.astype(np.int32), (weight[some] / max(1, len(words.starts))).astype(np.float32)


def _bags(texts: pa.Array, bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text as n-gram buckets and weights whose product with the table is its vector."""
    out = []
    for row, stop, data, bounds in text_blocks(texts, end="\n", max_bytes=SLICE_BYTES):
        words = words_of(data, bounds, _SPLIT)
        if len(data) > SLICE_BYTES:
            out.append(_long_bag(words, bits))
            continue
        buckets, grams = _grams(words, bits)
        weights = np.repeat(1 / np.maximum(grams, 1), grams)
        ends = np.concatenate([[0], np.cumsum(grams)])[words.first]
        for i in range(stop - row):
            some, back = np.unique(buckets[ends[i]:ends[i + 1]], return_inverse=True)
            weight = np.bincount(back, weights[ends[i]:ends[i + 1]], len(some))
            out.append((some, (weight / max(1, words.first[i + 1] - words.first[i])).astype(np.float32)))
    return out


def train(texts: pa.Array, labels: list, bits: int = 17, dim: int = 8, epochs: int = 20,
          rate: float = 0.3, batch: int = 32, seed: int = 7) -> SubwordClassifier:
    """Fit a classifier on ``texts`` and calibrate its sharpness on a tenth of them.

    With no text at all the classifier has the one class None.
    """
    classes = sorted(set(labels)) or [None]
    target = np.array([classes.index(x) for x in labels], np.int64)
    bags = _bags(texts, bits)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(bags))
    held, order = order[:len(bags) // 10], order[len(bags) // 10:]
    table = (rng.standard_normal((1 << bits, dim)) * 0.1).astype(np.float32)
    layer = (rng.standard_normal((dim, len(classes))) * 0.1).astype(np.float32)
    bias = np.zeros(len(classes), np.float32)
    seen_table, seen_layer, seen_bias = np.full(table.shape, 1e-8, np.float32), 1e-8, 1e-8
    for epoch in range(epochs if len(classes) > 1 else 0):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(order)
        for first in range(0, len(order), batch):
            chosen = order[first:first + batch]
            counts = np.array([len(bags[i][0]) for i in chosen])
            buckets = np.concatenate([bags[i][0] for i in chosen])
            weights = np.concatenate([bags[i][1] for i in chosen])[:, None]
            mean = run_sums(table[buckets] * weights, counts)
            error = softmax(mean @ layer + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = error @ layer.T
            some, place = np.unique(buckets, return_inverse=True)
            pull = np.repeat(back, counts, axis=0) * weights
            slope = np.stack([np.bincount(place, pull[:, d], len(some)) for d in range(dim)], 1).astype(np.float32)
            seen_table[some] += slope ** 2
            table[some] -= step * slope / np.sqrt(seen_table[some])
            slope = mean.T @ error
            seen_layer = seen_layer + slope ** 2
            layer -= step * slope / np.sqrt(seen_layer)
            seen_bias = seen_bias + error.sum(0) ** 2
            bias -= step * error.sum(0) / np.sqrt(seen_bias)
    model = SubwordClassifier(classes, bits, table @ layer, bias)
    if len(held):
        logits = model.logits(texts.take(pa.array(held)))
        rates = np.geomspace(0.05, 20, 60)
        loss = [-np.log(softmax(logits * r)[np.arange(len(held)), target[held]] + 1e-9).mean() for r in rates]
        model.sharpness = float(rates[int(np.argmin(loss))])
    return model
