"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers cut one row of bytes.  An ordered lookup by byte place, keyed by document,
gives for every token's start the other side's token that covers it; both directions
together give all overlaps.  Where tokens of both sides end together, a group ends.  Tokens
of one group are linked, and over a whole corpus the number of documents that hold a link
tells how well two ids match.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tributary.llm.columnar import text_blocks
from tributary.llm.storage import saved
from tributary.llm.tokens import Places, Pool

#: Ids that a process keeps of stretches it has met; beyond it they are forgotten.
MOST_IDS_KEPT = 3_000_000
#: Linked id pairs whose counts are sent to all tasks at once.
PAIRS_PER_PASS = 2_000_000
TEXT_BYTES = 1 << 20

#: White space before which one of the tokenizers may join characters across.
_ODD_SPACE = re.compile(r"[\r\v\f\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_JOINED = re.compile(r"[^ \n\t][ \n\t]")
_STRETCHES = re.compile(r"[ \n\t]+[^ \n\t]*")


class TokenPair:
    """Ids by a byte-level BPE and by a BPE over pieces, for texts with one space before them.

    When no entry joins a space, tab or line feed to what stands before it, texts are cut
    there, and each distinct stretch is tokenised once.  Texts with other white space are
    one stretch.
    """

    def __init__(self, byte_file: str, piece_file: str) -> None:
        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        with open(byte_file, encoding="utf-8") as f:
            entries = json.load(f)["model"]["vocab"]
        letters = _byte_letters()
        self.bytes_a = [b""] * (max(entries.values()) + 1)
        for entry, place in entries.items():
            self.bytes_a[place] = bytes(letters[c] for c in entry)
        self.bytes_b = [
            bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        if any(b"\n" in t[:-1] or b"\n" in t[1:] for t in self.bytes_b):
            raise ValueError("the piece vocabulary joins line feeds to other characters")
        entries = [t.decode(errors="ignore") for t in [*self.bytes_a, *self.bytes_b]]
        self.by_stretch = not any(_JOINED.search(t) for t in entries if not _ODD_SPACE.search(t))
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in side], np.int64) for side in (self.bytes_a, self.bytes_b))
        self._forget()

    def _forget(self) -> None:
        self.stretches, self.ids_a, self.ids_b = Places(), Pool(), Pool()
        self.spoilt = np.zeros(0, bool)

    def _cut(self, text: str) -> list[str]:
        return _STRETCHES.findall(text) if self.by_stretch and not _ODD_SPACE.search(text) else [text]

    def _learn(self) -> None:
        fresh, self.stretches.fresh = self.stretches.fresh, []
        found_a = [e.ids for e in self.a.encode_batch_fast(fresh, add_special_tokens=False)]
        # The pieces start with an added space and the line feed, which join nothing.
        found_b = [ids[2:] for ids in self.b.encode(["\n" + s for s in fresh], num_threads=1)]
        spoilt = [
            b"".join([self.bytes_a[i] for i in a]) != raw or b"".join([self.bytes_b[i] for i in b]) != raw
            for a, b, raw in zip(found_a, found_b, map(str.encode, fresh), strict=True)
        ]
        self.spoilt = np.concatenate([self.spoilt, np.array(spoilt, bool)])
        for pool, found in ((self.ids_a, found_a), (self.ids_b, found_b)):
            counts = np.fromiter(map(len, found), np.int64, len(found))
            pool.add(np.fromiter(chain.from_iterable(found), np.uint32, counts.sum()), counts)

    def encode(self, texts: list[str]) -> tuple[Side, Side]:
        """Tokens of both sides; a text that either side changes has none."""
        if len(self.ids_a.ids) + len(self.ids_b.ids) > MOST_IDS_KEPT:
            self._forget()
        cut = [self._cut(" " + t) if t else [] for t in texts]
        place = self.stretches.number([s for stretches in cut for s in stretches])
        if self.stretches.fresh:
            self._learn()
        text = np.repeat(np.arange(len(texts)), [len(s) for s in cut])
        bad = np.zeros(len(texts), bool)
        bad[text[self.spoilt[place]]] = True
        kept = ~bad[text]
        place, text = place[kept], text[kept]
        sides = []
        for pool, sizes in ((self.ids_a, self.sizes_a), (self.ids_b, self.sizes_b)):
            ids, ends = pool.take(place)
            ids = ids.astype(np.int64)
            width = sizes[ids]
            sides.append(Side(ids, np.repeat(text, np.diff(ends, prepend=0)), np.cumsum(width) - width))
        return sides[0], sides[1]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own code, and the characters from U+0100
    on for the other bytes in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Side(NamedTuple):
    """One tokenizer's tokens of a run of texts: id, text and byte place in the run."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray


class Aligned(NamedTuple):
    """Overlapping tokens (places ``a[i]`` and ``b[i]``), and the group of every token."""

    a: np.ndarray
    b: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray


def align(a: Side, b: Side) -> Aligned:
    """Overlaps and groups of two sides that cover the same bytes."""
    left, right = (
        pd.DataFrame({"text": s.text, "start": s.start, "begin": s.start, "token": np.arange(len(s.ids))}) for s in (a, b)
    )
    below = pd.merge_asof(left, right, on="start", by="text", suffixes=("", "_other"))
    above = pd.merge_asof(right, left, on="start", by="text", suffixes=("", "_other"))
    joint_a, joint_b = (found["begin"].to_numpy() == found["begin_other"].to_numpy() for found in (below, above))
    # Tokens that start together are found from both sides and count once.
    over_a = np.concatenate([below["token"], above["token_other"].to_numpy()[~joint_b]])
    over_b = np.concatenate([below["token_other"], above["token"].to_numpy()[~joint_b]])
    return Aligned(over_a.astype(np.int64), over_b.astype(np.int64), np.cumsum(joint_a) - 1, np.cumsum(joint_b) - 1)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the counts of each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def linked_ids(a: Side, b: Side, found: Aligned, ids_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, pair, links): how often each text links two ids; a pair is a * ``ids_b`` + b.

    Where a group has one token on a side, its overlaps are all its links.  In other groups
    every token of one side is linked to every one of the other; there, equal ids are
    counted first, so that long groups of few ids stay small.
    """
    groups = int(found.group_a[-1]) + 1 if len(found.group_a) else 0
    plain = (np.bincount(found.group_a, minlength=groups) == 1) | (np.bincount(found.group_b, minlength=groups) == 1)
    one = plain[found.group_a[found.a]]
    text, pair = a.text[found.a[one]], a.ids[found.a[one]] * ids_b + b.ids[found.b[one]]
    many_a, many_b = ~plain[found.group_a], ~plain[found.group_b]
    text_of = np.zeros(groups, np.int64)
    text_of[found.group_a] = a.text
    span = 1 << 32
    key_a, times_a = _summed(found.group_a[many_a] * span + a.ids[many_a], np.ones(many_a.sum(), np.int64))
    key_b, times_b = _summed(found.group_b[many_b] * span + b.ids[many_b], np.ones(many_b.sum(), np.int64))
    low, high = (np.searchsorted(key_b // span, key_a // span, side) for side in ("left", "right"))
    size = high - low
    at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
    times = np.repeat(times_a, size) * times_b[at]
    text = np.concatenate([text, np.repeat(text_of[key_a // span], size)])
    pair = np.concatenate([pair, np.repeat(key_a % span, size) * ids_b + key_b[at] % span])
    # A text number and a pair share one sort key; runs of texts are short enough for both.
    most = int(pair.max()) + 1 if len(pair) else 1
    key, links = _summed(text * most + pair, np.concatenate([np.ones(one.sum(), np.int64), times]))
    return key // most, key % most, links


def _group_strings(a: Side, b: Side, found: Aligned, texts: int, names: tuple[pa.Array, pa.Array]) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2``, from tables of ids with their separators."""
    total = len(a.ids) + len(b.ids)
    groups = np.arange(int(found.group_a[-1]) + 2 if len(found.group_a) else 1)
    at_a = np.arange(len(a.ids)) + np.searchsorted(found.group_b, groups)[found.group_a]
    at_b = np.arange(len(b.ids)) + np.searchsorted(found.group_a, groups, "right")[found.group_b]
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (found.group_a, found.group_b))
    text = np.empty(total, np.int64)
    text[at_a], text[at_b] = a.text, b.text
    # A text's last separator goes.
    closing = np.diff(b.text, append=-1) != 0
    code = np.empty(total, np.int64)
    code[at_a] = 4 * a.ids + last_a
    code[at_b] = 4 * b.ids + np.where(closing, 3, np.where(last_b, 2, 0))
    spelled = names.take(pa.array(code))
    bounds = np.searchsorted(text, np.arange(texts + 1)).astype(np.int64)
    offsets = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset:spelled.offset + total + 1] if total else np.zeros(1, np.int64)
    data = spelled.buffers()[2] if total else pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(np.ascontiguousarray(offsets[bounds])), data])


def _names(ids: int) -> pa.Array:
    """Every id with each separator that may follow it."""
    return pa.array([f"{i}{mark}" for i in range(ids) for mark in (",", "|", ";", "")], pa.large_string())


@lru_cache(maxsize=1)
def _tools(byte_file: str, piece_file: str) -> tuple[TokenPair, pa.Array]:
    """The tokenizers of two files, kept with their stretches for later tasks of this process."""
    # Spark gives each task one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    pair = TokenPair(byte_file, piece_file)
    return pair, _names(max(len(pair.bytes_a), len(pair.bytes_b)))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, ids_a, ids_b, links) for every row.

    Side A is the byte-level BPE of ``byte_file``, side B the BPE over pieces of
    ``piece_file``; both see the text after one space, and special tokens in it as plain
    text.  ``groups`` lists the ids of each group in order, as ``a1,a2|b1;a3|b2,b3``.
    ``links[i]`` tells how many token pairs link ids ``ids_a[i]`` and ``ids_b[i]``;
    ``n_links`` is their sum.  Null and empty texts, and texts that a tokenizer changes,
    have no tokens.  Rows without doc_id and repeated rows are kept; other columns are not.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, names = _tools(byte_file, piece_file)
        ids_b = len(tokenizers.bytes_b)
        for batch in batches:
            for row, stop, data, bounds in text_blocks(batch.column(1), max_bytes=TEXT_BYTES):
                raw, texts = data.tobytes(), stop - row
                a, b = tokenizers.encode([raw[i:j].decode() for i, j in zip(bounds[:-1], bounds[1:], strict=True)])
                found = align(a, b)
                text, pair, links = linked_ids(a, b, found, ids_b)
                cuts = pa.array(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32))
                first = np.flatnonzero(np.diff(found.group_a, prepend=-1))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, texts),
                    *[pa.array(np.bincount(t, minlength=texts)) for t in (a.text, b.text, a.text[first])],
                    pa.array(np.bincount(text, links, texts).astype(np.int64)),
                    _group_strings(a, b, found, texts, names).cast(pa.string()),
                    *[pa.ListArray.from_arrays(cuts, pa.array(v.astype(np.int32))) for v in (pair // ids_b, pair % ids_b, links)],
                ], ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "ids_a", "ids_b", "links"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
             "ids_a array<int>, ids_b array<int>, links array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(id_a, id_b, docs, best): documents that link each pair, and whether no other id_b has more."""
    pairs = aligned.select(F.explode(F.arrays_zip("ids_a", "ids_b")).alias("pair")).groupBy(
        F.col("pair.ids_a").alias("id_a"), F.col("pair.ids_b").alias("id_b")).agg(F.count("*").alias("docs"))
    pairs = saved(pairs, "pairs")
    most = pairs.groupBy("id_a").agg(F.max("docs").alias("most"))
    return pairs.join(most, "id_a").select("id_a", "id_b", "docs", (F.col("docs") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, pairs_per_pass: int = PAIRS_PER_PASS) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of its id lists.

    ``aligned`` is a written table of ``align_tokens``.  ``count_sum`` adds up, over a
    document's links, how many documents hold the same pair; ``n_best`` counts the links
    whose pair is the most frequent of its A id.  Counts are looked up in passes of about
    ``pairs_per_pass`` pairs.
    """
    counts = saved(pair_counts(aligned), "pair_counts")
    passes = max(1, -(-counts.count() // pairs_per_pass))
    out = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    part = F.pmod(F.xxhash64("id_a", "id_b"), F.lit(passes))
    for turn in range(passes):
        table = counts.filter(part == turn).toArrow()
        key = table["id_a"].to_numpy().astype(np.int64) << 32 | table["id_b"].to_numpy()
        order = np.argsort(key)
        shared = aligned.sparkSession.sparkContext.broadcast(
            (key[order], table["docs"].to_numpy()[order], table["best"].to_numpy()[order]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, docs, best = shared.value
            for batch in batches:
                columns = dict(zip(batch.schema.names, batch.columns, strict=True))
                a, b, links = (np.asarray(columns[c].flatten(), np.int64) for c in ("ids_a", "ids_b", "links"))
                row = np.repeat(np.arange(len(batch)), np.asarray(columns["links"].value_lengths()))
                key = a << 32 | b
                at = np.minimum(np.searchsorted(known, key), max(0, len(known) - 1))
                here = np.flatnonzero(known[at] == key) if len(known) else at[:0]
                for name, value in (("n_best", best), ("count_sum", docs)):
                    more = np.zeros(len(batch), np.int64)
                    np.add.at(more, row[here], links[here] * value[at[here]])
                    columns[name] = pa.array(columns[name].to_numpy() + more)
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

        out = out.mapInArrow(run, out.schema)
        if turn + 1 < passes:
            out = saved(out, "link_scores")
    return out.drop("ids_a", "ids_b", "links")
