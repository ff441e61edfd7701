"""Shares of distinct words and lines, counted over whole words and lines."""

import numpy as np
import pyarrow as pa

from tributary.llm.quality import statistics

DISTINCT_WORDS, DISTINCT_LINES = 10, 12


def test_words_and_lines_count_as_repeats_only_when_equal_as_a_whole():
    # Made up: long words and lines that differ in the middle alone, and short lines that repeat.
    texts = ["considerably considerable", "same same other", "a\nb\na\nb", "first line x here\nfirst line y here", "", None]
    texts += [" ".join(f"prefix{i % 40:03d}suffix" for i in range(60))]
    got = statistics(pa.array(texts))
    words = [len(set((t or "").split())) / len((t or "").split()) if (t or "").split() else 1 for t in texts]
    lines = [len(set((t or "").split("\n"))) / len((t or "").split("\n")) for t in texts]
    assert np.allclose(got[:, DISTINCT_WORDS], words) and np.allclose(got[:, DISTINCT_LINES], lines)
