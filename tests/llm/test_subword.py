"""Texts and words longer than a slice get the same bags and scores as in one piece."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tributary.llm import subword

# Made up: words of many lengths, one without any break, and texts without words.
TEXTS = pa.array(["x" * 9 + " short words " * 30, "ab" * 700, "one " + "longer" * 90 + " end", "", None, "é" * 333, "a"])


def model(bits=12):
    scores = np.random.default_rng(3).standard_normal((1 << bits, 3)).astype(np.float32)
    return subword.SubwordClassifier(["a", "b", "c"], bits, scores, np.zeros(3, np.float32))


def test_slices_do_not_change_results(monkeypatch):
    whole, bags = model().logits(TEXTS), subword._bags(TEXTS, 12)
    for size in (50, 64, 331):
        monkeypatch.setattr(subword, "SLICE_BYTES", size)
        np.testing.assert_allclose(model().logits(TEXTS), whole, atol=1e-5)
        for (some, weight), (want, known) in zip(subword._bags(TEXTS, 12), bags, strict=True):
            np.testing.assert_array_equal(some, want)
            np.testing.assert_allclose(weight, known, atol=1e-6)


def test_memory_of_a_long_word_is_a_few_times_its_size():
    text = pa.array(["汉" * 2_000_000])
    tracemalloc.start()
    model().logits(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * text.nbytes
