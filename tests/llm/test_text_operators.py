"""Corpus operators against brute-force versions, exact round trips and held-out labels."""

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.chat import format_conversations, read_learned, read_turns
from tributary.llm.decontaminate import contamination, find_passages
from tributary.llm.line_dedup import remove_boilerplate
from tributary.llm.packing import pack
from tributary.llm.quality import score_quality, train_quality
from tributary.llm.simhash import covering_masks, keep_one_of_each, near_duplicates, text_fingerprints
from tributary.llm.text_labels import detect_language, score_toxicity, train_language, train_toxicity
from tributary.llm.topk_search import top_k

DOCS = "doc_id long, text string, source string, rows string"
#: Made up: null, empty and wordless texts, a repeated row and a missing id.
ODD = [(900, None), (901, ""), (902, " \n "), (903, "one"), (903, "one"), (None, "no id here at all")]


def documents(spark, rows):
    return spark.createDataFrame([(i, t, f"s{k % 12}", "extra") for k, (i, t) in enumerate(rows)], DOCS)


def sentences(seed, count, words="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    made = ["".join(rng.choices(words, k=rng.randint(1, 7))) for _ in range(300)]
    return [" ".join(rng.choices(made, k=rng.randint(1, 80))) for _ in range(count)]


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_leave_out_any_two_bits():
    masks = covering_masks(2)
    assert all(any(not m >> a & 1 and not m >> b & 1 for m in masks) for a in range(64) for b in range(64))


def test_near_duplicates_equal_brute_force(spark):
    texts = sentences(1, 60)
    # Made up: a text with NUL characters, which belong to its words.
    rows = [*enumerate(texts + [t + " zz" for t in texts] + texts[:9]), (800, "some\0words hold\0 a \0 NUL"), *ODD]
    docs = documents(spark, rows)
    marks = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = sorted(((i, m, least[g]) for (i, _), m, g in zip(rows, marks, group)), key=repr)
    got = [(r["doc_id"], r["simhash"] % 2**64, r["component_id"]) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=repr) == want
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_rows_without_id_or_with_one_id_are_judged_by_text(spark):
    a, b, c, d = sentences(9, 400)[:300:75]
    # Made up: near copies of the first text, and unique texts, without ids or under a shared one.
    rows = [(1, a), (None, a + "  "), (None, b), (None, c), (7, d), (7, a.upper()), (8, None), (None, None)]
    rows += [(9, c + " and words of its own " * 9)] * 3
    kept = keep_one_of_each(documents(spark, rows).select("doc_id", "text", F.lit(1).alias("simhash"))).select("doc_id", "text")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted({(1, a), (None, b), (None, c), (7, d), (8, None), rows[-1]}, key=repr)


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_passages_equal_brute_force(spark):
    texts = sentences(2, 40)
    items = [(1, texts[0]), (2, texts[1][:200]), (3, "Short, item"), (4, None), (None, texts[2])]
    rows = [*enumerate([t + ". " + texts[k % 4].upper() for k, t in enumerate(texts)] + ["a short item!", "shorter item"]), *ODD]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = []
    for key, text in rows:
        have, hit, found = words_of(text), set(), set()
        for item, passage in items:
            w = words_of(passage)
            for k in range(max(1, len(w) - 12) if w else 0):
                window = w[k:k + 13]
                for at in range(len(have) - len(window) + 1):
                    if have[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(item)
        want.append((key, len(have), len(hit), sorted(str(i) for i in found - {None})))
    for size in (1 << 24, 100):
        got = contamination(find_passages(documents(spark, rows), benchmark, pass_bytes=size))
        got = [(r["doc_id"], r["n_words"], r["n_hit"], r["hit_items"]) for r in got.collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)


def test_boilerplate_goes_and_the_rest_stays(spark):
    # Made up: one line on 12 sites, one on 9, and a text that many sites copy whole.
    rows = [(i, f"own line {i} of this page\nsubscribe now" + ("\nrare" if i < 9 else "") + f"\n\nlast words of page {i}") for i in range(12)]
    rows += [(100 + i, "copied page") for i in range(12)] + ODD
    got = {r["doc_id"]: r for r in remove_boilerplate(documents(spark, rows)).collect()}
    assert "subscribe" not in got[0]["text"] and "rare" in got[0]["text"] and "\n\n" in got[0]["text"]
    assert got[100]["text"] == "copied page" and got[900]["text"] is None and got[900]["n_lines"] == 0
    assert remove_boilerplate(documents(spark, rows)).count() == len(rows)


def test_short_pages_are_cleaned_and_copies_stay(spark):
    # Made up: short pages below a long notice, and a page that sites copy whole or with one line altered.
    notice, body = "this long notice stands on every page of every site", "the body of a page that many sites copy, line"
    rows = [(i, f"own {i}\n{notice}") for i in range(12)]
    rows += [(100 + i, f"{body} 1\n{body} 2") for i in range(12)]
    rows += [(200 + i, f"{body} 1\naltered {i}\n{notice}") for i in range(12)]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_boilerplate(documents(spark, rows)).collect()}
    assert [got[i] for i in range(12)] == [(f"own {i}", 1) for i in range(12)]
    assert [got[100 + i] for i in range(12)] == [(f"{body} 1\n{body} 2", 0)] * 12
    assert [got[200 + i] for i in range(12)] == [(f"{body} 1\naltered {i}", 1) for i in range(12)]


def test_one_copy_of_a_signed_article_stays(spark):
    # Made up: an article on 12 sites, each with a line of its own, and pages below a notice of one line.
    article, notice = "the first line of the article\nand its second line", "this notice stands on every page of the site"
    rows = [(i, f"posted by {i}\n{article}") for i in range(12)] + [(100 + i, f"own {i}\n{notice}") for i in range(12)]
    got = {r["doc_id"]: r["text"] for r in remove_boilerplate(documents(spark, rows)).collect()}
    whole = [i for i in range(12) if got[i] == f"posted by {i}\n{article}"]
    assert len(whole) == 1
    assert all(got[i] == f"posted by {i}" for i in range(12) if i not in whole)
    assert all(got[100 + i] == f"own {i}" for i in range(12))


def cut_lines(rows, min_sites=10):
    """For each text, the places of the lines to cut, and those it loses unless it is the one that keeps them."""
    sites, places, texts = {}, {}, {}
    for k, (_, text) in enumerate(rows):
        texts.setdefault(text, set()).add(f"s{k % 12}")
        for line in (text or "").split("\n"):
            sites.setdefault(line, set()).add(f"s{k % 12}")
    for text in texts:
        lines = (text or "").split("\n")
        found = [i for i, line in enumerate(lines) if line.strip(" ") and len(sites[line]) >= min_sites]
        left = len(text or "") - sum(len(lines[i]) + 1 for i in found)
        places[text] = lines, found, left >= 0.5 * len(text or ""), sum(bool(x.strip(" ")) for x in lines) > len(found)
    mostly = [lines[i] for lines, found, much, _ in places.values() if much for i in found]
    copied = {lines[i] for t, (lines, found, much, own) in places.items() if len(texts[t]) > 1 and not own and not much for i in found}
    copied = {line for line in copied if mostly.count(line) < min_sites}
    sure, unless = {}, {}
    for text, (lines, found, much, own) in places.items():
        cuts = found if much else [i for i in found if lines[i] not in copied] if own else []
        body = not much and any(i + 1 in cuts for i in cuts)
        (unless if body else sure)[text] = cuts
    return sure, unless


def test_boilerplate_equals_brute_force(spark):
    rng = random.Random(11)
    shared = [f"shared line {k} " + "x" * rng.randint(0, 60) for k in range(9)]
    rows = []
    for i in range(500):
        own = [f"own {i} {k} " + "y" * rng.randint(0, 80) for k in range(rng.choice([0, 1, 1, 2, 5]))]
        at = rng.randrange(6)
        lines = own + rng.choice([shared[at:at + 3], rng.sample(shared, rng.randint(0, 3)), [""]])
        rows.append((i, "\n".join(lines)))
    sure, unless = cut_lines(rows)
    after = {r["doc_id"]: r["text"] for r in remove_boilerplate(documents(spark, rows)).collect()}
    groups = {}
    for i, text in rows:
        lines = text.split("\n")
        cuts = sure.get(text, unless.get(text))
        cleaned = "\n".join(line for k, line in enumerate(lines) if k not in cuts)
        if text in sure:
            assert after[i] == cleaned
        else:
            assert after[i] in (text, cleaned)
            groups.setdefault(tuple(lines[k] for k in cuts), set()).update({text} if after[i] == text else set())
    assert groups and all(len(kept) == 1 for kept in groups.values())


def test_packing_gives_every_token_once(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [*enumerate([*sentences(3, 50), "Don't été ÉTÉ İ ½ x\x1cy　z <|endoftext|>", "word " * 900]), *ODD]
    plain = Tokenizer.from_file(file)
    want = sorted((repr(i), [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows)
    pieces = sorted(pack(documents(spark, rows), file, 2, length=64).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    texts, place = [], 0
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["sequence_id"] * 64 + r["offset"] == place and len(ids) == r["length"]
        place += len(ids)
        if r["start"] == 0:
            texts.append((repr(r["doc_id"]), []))
        texts[-1][1].extend(ids)
    assert sorted(texts) == want


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.2, (300, 9)))]
    rows[50:90] = [(i, rows[5][1]) for i in range(50, 90)]
    bad = [(400, None), (420, [None] * 9), (440, [float("nan")] * 9), (460, [float("inf")] * 9), (480, [-1e30] * 9),
           (None, rows[0][1])]
    got = top_k(spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>"), k=7).collect()
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    want = []
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_top_k_of_vectors_without_components(spark):
    rows = [(i, []) for i in range(19, 23)]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=2).collect()
    assert sorted(map(tuple, got)) == [(20, 1, 19, 0), (20, 2, 21, 0)]


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold the template's own marks and its escapes.
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|x|>", "é\n\n", "", None, "<|im_end|>\n"]
    rows = [(c, t, ("user", "assistant")[t % 2], said[(c + t) % 6]) for c in range(6) for t in range(5)] + [(None, 0, None, "x")]
    for r in format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        want = [(role or "", text or "") for c, _, role, text in rows if c == r["conv_id"]]
        assert read_turns(r["formatted"]) == want
        assert read_learned(r["formatted"], r["loss_spans"]) == [text for role, text in want if role == "assistant"]


@pytest.mark.parametrize("kind", ["toxic", "quality"])
def test_classifiers_on_held_out_documents(spark, kind):
    rows = []
    for i, t in enumerate(sentences(5, 700)):
        # Made up: every third text is marked by odd words or shouting.
        marked = i % 3 == 0
        rows.append((i, {"toxic": t + " grumbleface grumblefaces" * 2, "quality": t.upper() + "!!"}[kind] if marked else t))
    docs = documents(spark, rows + ODD)
    labels = docs.filter("doc_id < 700").select("doc_id", ((F.col("doc_id") % 3 == 0) == (kind == "toxic")).cast("int").alias(kind))
    train, score = {"toxic": (train_toxicity, score_toxicity), "quality": (train_quality, score_quality)}[kind]
    got = score(docs, train(docs, labels.filter("doc_id % 2 = 0"), rows=350)).collect()
    held = [(r["score"] > 0.5) == ((r["doc_id"] % 3 == 0) == (kind == "toxic")) for r in got if r["doc_id"] is not None and r["doc_id"] < 700 and r["doc_id"] % 2]
    assert len(got) == len(rows) + len(ODD) and np.mean(held) > 0.9 and all(0 <= r["score"] <= 1 for r in got)


def test_languages_on_held_out_documents(spark):
    rows = [*enumerate(sentences(6, 200, "abcdefgh") + sentences(7, 200, "stuvwxyzé"))]
    docs = documents(spark, rows + ODD + [(950, "12 !")]).withColumn("lang", F.when(F.col("doc_id") < 200, "aa").when(F.col("doc_id") < 400, "bb"))
    got = {r["doc_id"]: r for r in detect_language(docs, train_language(docs.filter("doc_id % 2 = 0"), 200)).collect()}
    assert np.mean([got[i]["lang_pred"] == ("aa" if i < 200 else "bb") for i in range(1, 400, 2)]) > 0.95
    assert {got[i]["lang_pred"] for i in (900, 901, 902, 950)} == {"und"}


def test_empty_tables(spark):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for made in (near_duplicates(docs), find_passages(docs, items), remove_boilerplate(docs), pack(docs, file, 2),
                 top_k(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                 score_toxicity(docs, train_toxicity(docs, labels)), score_quality(docs, train_quality(docs, labels)),
                 detect_language(docs, train_language(docs.withColumn("lang", F.lit("x"))))):
        assert made.count() == 0


def test_fingerprints_take_little_memory_and_long_texts_whole():
    rng = random.Random(5)
    # Made-up words; one text has more shingles than are hashed together.
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(n)) for n in [80_000, 2, 0, *[500] * 2_000]]
    column = pa.array(texts)
    tracemalloc.start()
    try:
        got = text_fingerprints(column).view(np.uint64)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 40 << 20
    for text, mark in list(zip(texts, got, strict=True))[:5]:
        words = text.split()
        shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
        assert int(mark) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
