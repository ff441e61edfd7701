import random

import numpy as np

from tributary.llm.repeated_passages import remove_repeated_passages
from tributary.llm.suffix_array import permuted_common_prefixes, suffix_array


def shared_bytes(a: bytes, b: bytes, most: int) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y or i == most), min(len(a), len(b), most))


def test_suffixes_are_in_order_and_prefixes_counted():
    rng = np.random.default_rng(3)
    for trial in range(150):
        text = rng.integers(97, 97 + rng.integers(1, 5), rng.integers(1, 200)).astype(np.uint8)
        if trial % 3 == 0:
            text = np.tile(text[:9], 9)
        raw, order = text.tobytes(), suffix_array(text, 50)
        assert sorted(order.tolist()) == list(range(len(raw)))
        heads = [raw[i:i + 50] for i in order]
        assert heads == sorted(heads)
        shared = permuted_common_prefixes(text, order, 50)
        assert shared[1:].tolist() == [shared_bytes(raw[a:], raw[b:], 50) for a, b in zip(order[:-1], order[1:])]


def expected(rows, length=50):
    least = {}
    for key, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            s = raw[i:i + length]
            least[s] = min(least.get(s, float("inf")), float("inf") if key is None else key)
    out = []
    for key, text in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if least[raw[i:i + length]] < (float("inf") if key is None else key):
                gone[i:i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(raw), sum(gone), spans, bytes(b for b, g in zip(raw, gone) if not g)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    words = ["der", "the", "été", "x", "ninety", "  ", "\n", "a"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 60))) for _ in range(12)]
    rows = [(None, passages[0]), (3, None), (4, ""), (5, "short"), (6, "a" * 400), (7, "b" + "a" * 120), (7, "b" + "a" * 120), (8, "ab" * 90), (9, "ab" * 40)]
    for key in range(10, 90):
        rows.append((rng.choice([key, key, key - 3]), " ".join(rng.choices(passages + words, k=rng.randint(1, 7)))))
    docs = spark.createDataFrame([(k, t, "extra") for k, t in rows], "doc_id long, text string, block string")
    got = [tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=repr) == sorted(expected(rows), key=repr)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
