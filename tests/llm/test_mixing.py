"""Source mixing against targets worked out one by one."""

from collections import Counter, defaultdict

from tributary.llm.mixing import mix_sources, mixed_texts, word_count

DOCS = "doc_id long, text string, source string, taken string"


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Targets by handing out the budget again until no source has too much."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    budget, full = share * sum(sizes.values()), {}
    while True:
        open_ = [s for s in order if s not in full]
        left = budget - sum(full.values())
        each = {s: left * weight[s] / sum(weight[t] for t in open_) for s in open_}
        over = [s for s in open_ if each[s] > most * sizes[s]]
        if not over:
            return full | each
        full |= {s: most * sizes[s] for s in over}


def documents(spark):
    # Made up: a source with most rows, one of a single word, null sources, texts and ids, and repeated rows.
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else f"s{i % 5}", None) for i in range(400)]
    rows += [(500, "word", "tiny", None), (501, None, "blank", None), (502, " \t ", "s1", None), (None, "a b", None, None)]
    rows += [(600, "copy of a row", "s2", None)] * 30 + [(None, None, None, None)] * 3
    return rows, spark.createDataFrame(rows, DOCS)


def test_each_source_meets_its_target(spark):
    rows, docs = documents(spark)
    sized = docs.withColumn("size", word_count())
    got = mix_sources(sized).collect()
    sizes, taken = Counter(), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    want = shared_out(sizes)
    assert len(got) == len(rows)
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6
        assert 0 <= r["taken"] <= 2 * r["size"]
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in sizes)
    again = mix_sources(sized.repartition(5)).select("doc_id", "taken").collect()
    assert Counter(map(tuple, again)) == Counter((r["doc_id"], r["taken"]) for r in got)


def test_texts_of_a_mix_have_the_words_taken(spark):
    _, docs = documents(spark)
    mixed = mix_sources(docs.withColumn("size", word_count()))
    words = defaultdict(int)
    for r in mixed_texts(mixed).collect():
        words[r["source"]] += len(r["text"].split())
    assert words == {r["source"]: r["t"] for r in mixed.groupBy("source").agg({"taken": "sum"}).toDF("source", "t").collect() if r["t"]}


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], DOCS).withColumn("size", word_count())).count() == 0
