"""Ranked search against the scores of every document for every query."""

import math
import random
import re
from collections import Counter

from tributary.llm.ranked_search import search_ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(docs, queries, k=10):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    filled, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held, wanted, out = Counter(t for _, c in counts for t in c), {}, []
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    for item, known in wanted.items():
        found = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in known if c[t])
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(found)[:k])]
    return sorted(out, key=repr)


def test_equals_scores_of_all_documents(spark):
    rng = random.Random(8)
    words = ["Été", "straße", "x1", *("".join(rng.choices("abcdXYZ", k=3)) for _ in range(80))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60)))) for i in range(300)]
    # Made up: null, empty and wordless texts, a missing id, ties and repeated rows.
    docs += [(900, None), (901, ""), (902, "?!"), (None, words[5]), (903, "zzz"), (904, "zzz"), (904, "zzz")]
    queries = [(i, ", ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(25)]
    queries += [(70, "ZZZ"), (71, None), (72, "unheard"), (None, words[4]), (3, words[9])]
    rows = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    for size in (1 << 20, 60):
        got = sorted(map(tuple, search_ranked(rows, asked, pass_bytes=size).collect()), key=repr)
        assert got == ranked(docs, queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_ranked(docs, items).count() == 0
    assert search_ranked(docs, items.limit(0)).count() == 0
