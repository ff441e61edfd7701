"""Token alignment against a walk over every token's bytes."""

import os
from collections import Counter, defaultdict

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tributary.llm.alignment import align_tokens, score_links
from tributary.llm.storage import saved

#: Made up: odd white space, control strings, bytes without a piece, long runs and repeated rows.
ROWS = [
    (1, None), (2, ""), (3, " "), (4, "a  b \n c\r\nd;\r\r x"), (5, "  lead"), (6, "trail  "), (7, "x\n  y\t\tz \n"),
    (8, "<|endoftext|> </s> <0x41>"), (9, "▁a"), (10, "日本語のテキスト 한국어 é 😀😀"), (11, "\0\x01 \x1c \x85 a\xa0b　c"),
    (12, "don't I'LL we're"), (12, "don't I'LL we're"), (13, "=" * 3000), (14, "ab" * 500 + "1234567890" * 30), (None, "a b"),
]


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def walked(rows):
    a, b = Tokenizer.from_file(files()[0]), SentencePieceProcessor(model_file=files()[1])
    a.encode_special_tokens = True
    aligned, held = [], Counter()
    for key, text in rows:
        whole, groups = (" " + (text or "")).encode(), []
        left, right = [], []
        if text:
            # Each letter of a byte-level entry is one byte.
            left = [(i, len(a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            right = [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)]
        if "▁" in (text or ""):
            # It reads back as a space.
            left = right = []
        ends_a = _ends(left)
        ends_b = _ends(right)
        joint, start = sorted(set(ends_a) & set(ends_b)), 0
        assert not left or joint[-1] == len(whole)
        for end in joint:
            groups.append(([i for (i, _), e in zip(left, ends_a) if start < e <= end], [i for (i, _), e in zip(right, ends_b) if start < e <= end]))
            start = end
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        held.update(links.keys())
        aligned.append((key, len(left), len(right), groups, links))
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [
        (key, n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]),
         sum(n * held[p] for p, n in links.items()), ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups))
        for key, n_a, n_b, groups, links in aligned
    ]


def _ends(tokens):
    ends, at = [], 0
    for _, size in tokens:
        at += size
        ends.append(at)
    return ends


def test_alignment_equals_a_walk_over_the_tokens(spark):
    docs = spark.createDataFrame([(k, t, "extra") for k, t in ROWS], "doc_id long, text string, links string")
    aligned = saved(align_tokens(docs, *files()), "aligned")
    for size in (2_000_000, 7):
        got = score_links(aligned, pairs_per_pass=size)
        got = got.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
        assert sorted(map(tuple, got), key=repr) == sorted(walked(ROWS), key=repr)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(saved(align_tokens(docs, *files()), "aligned")).count() == 0
