"""The corpus pipeline over small made-up documents."""

import random

import pytest

import corpus_pipeline

EXTRA = ("score", "n_words", "n_hit", "n_items", "contaminated", "n_lines", "n_removed", "lang")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(40)
    # Made up: clean, toxic, copied and leaked texts, a notice on all sites, and odd rows.
    rows = [(i, text(60) + "\na notice of all sites") for i in range(200)]
    rows += [(200 + i, text(20) + " grumbleface grumblefaces" * 4) for i in range(60)]
    rows += [(300, rows[0][1]), (301, text(5) + " " + passage), (302, None), (303, ""), (None, text(30))]
    docs = [(i, t, f"s{k % 12}", len(t or ""), *[f"own {c}" for c in EXTRA]) for k, (i, t) in enumerate(rows)]
    columns = ", ".join(f"{c} string" for c in EXTRA)
    spark.createDataFrame(docs, f"doc_id long, text string, source string, n_chars long, {columns}").write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(200 <= i < 260)) for i, _ in rows if i is not None]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_stages_keep_clean_documents_and_all_columns(spark, folder):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
        assert docs.columns == before.columns
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert set(range(1, 200)) <= set(kept) and None in kept
    assert not set(kept) & {*range(200, 260), 301} and len({0, 300} & set(kept)) == 1
    for r in kept.values():
        assert [r[c] for c in EXTRA] == [f"own {c}" for c in EXTRA]
        assert "notice" not in (r["text"] or "") and r["n_chars"] == len(r["text"] or "")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(kept)
