"""Ranked search turned round: many stated queries, every document read once.

The queries' terms form an inverted index (term to queries) small enough to send to all
tasks.  Each document's term counts stream through it and raise the scores of the queries
that hold those terms.  A task keeps only the best documents of each query it has met so
far; the tasks' lists are merged at the end.  Nothing is sorted or shuffled by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.columnar import byte_table, text_blocks, words_of
from tributary.llm.storage import saved

#: All ASCII but letters and digits parts terms.
_SPLIT = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Query text indexed for one pass over the documents.
PASS_BYTES = 4 << 20
#: Scores held at once while documents stream through the index.
_CELLS = 1 << 20


class Index(NamedTuple):
    """Queries by term: those of term ``t`` are ``queries[starts[t]:starts[t + 1]]``."""

    terms: pa.Array  # each followed by a space
    starts: np.ndarray
    queries: np.ndarray


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of a run of texts, each followed by a space, and the text of each."""
    words = words_of(data, bounds, _SPLIT)
    ends = np.concatenate([words.starts, [len(words.joined)]]).astype(np.int64)
    terms = pa.Array.from_buffers(pa.large_binary(), len(words.starts), [None, pa.py_buffer(ends), pa.py_buffer(words.joined)])
    return terms, np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))


def build_index(texts: list[str | None], numbers: list[int]) -> Index:
    """The index of query texts; texts of one number form one query."""
    terms, owners = [], []
    for row, _, data, bounds in text_blocks(pa.array(texts, pa.string()), end="\n"):
        found, text = _terms(data, bounds)
        terms.append(found)
        owners.append(np.array(numbers, np.int64)[row + text])
    coded = pa.chunked_array(terms, pa.large_binary()).combine_chunks().dictionary_encode()
    pairs = np.unique(np.stack([np.asarray(coded.indices, np.int64), np.concatenate([*owners, np.zeros(0, np.int64)])]), axis=1)
    starts = np.searchsorted(pairs[0], np.arange(len(coded.dictionary) + 1))
    return Index(coded.dictionary, starts, pairs[1])


def term_counts(docs: DataFrame, index: Index) -> DataFrame:
    """(doc_id, n, terms, counts): terms in each document, and how often it has those of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row, stop, data, bounds in text_blocks(batch.column(1), end="\n"):
                terms, text = _terms(data, bounds)
                code = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                kept = code >= 0
                pair, times = np.unique(text[kept] * len(known) + code[kept], return_counts=True)
                cuts = pa.array(np.searchsorted(pair, np.arange(stop - row + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, stop - row),
                    pa.array(np.bincount(text, minlength=stop - row)),
                    pa.ListArray.from_arrays(cuts, pa.array((pair % max(1, len(known))).astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
                ], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The ``k`` best documents of each query so far, best first; rows without id come last."""

    def __init__(self, queries: int, k: int) -> None:
        self.k = k
        self.query = self.score = self.doc = np.zeros(0, np.int64)
        self.nameless = np.zeros(0, bool)
        self.least = np.ones(queries, np.int64)  # the score that a newcomer must reach

    def add(self, scores: np.ndarray, doc: np.ndarray, nameless: np.ndarray) -> None:
        """Take in ``scores``, one row per document and one column per query."""
        if len(scores) > self.k:
            own = np.partition(scores, len(scores) - self.k, axis=0)[len(scores) - self.k]
            new, query = np.nonzero(scores >= np.maximum(self.least, own))
        else:
            new, query = np.nonzero(scores >= self.least)
        if not len(new):
            return
        columns = [
            np.concatenate(pair) for pair in (
                (self.query, query), (self.score, scores[new, query]), (self.doc, doc[new]), (self.nameless, nameless[new]))
        ]
        order = np.lexsort((columns[2], columns[3], -columns[1], columns[0]))
        query = columns[0][order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.score, self.doc, self.nameless = (c[kept] for c in columns)
        full = self.query[rank[rank < self.k] == self.k - 1]
        self.least[full] = self.score[rank[rank < self.k] == self.k - 1]


def _scores(index: Index, weights: np.ndarray, queries: int, terms: np.ndarray, doc: np.ndarray, share: np.ndarray, docs: int) -> np.ndarray:
    """Scores of ``docs`` documents for all queries, from their terms and each term's share."""
    sizes = index.starts[terms + 1] - index.starts[terms]
    at = np.repeat(index.starts[terms] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    cell = np.repeat(doc * queries, sizes) + index.queries[at]
    # Whole numbers below 2^53, so sums in doubles are exact.
    points = np.bincount(cell, np.repeat(weights[terms] * share, sizes), docs * queries)
    return points.astype(np.int64).reshape(docs, queries)


def best_documents(counts: DataFrame, index: Index, weights: np.ndarray, queries: int, k: int) -> DataFrame:
    """(query, doc_id, score): every task's ``k`` best documents of each query.

    ``counts`` has doc_id, m (the length factor in hundredths), terms and counts.
    """
    shared = counts.sparkSession.sparkContext.broadcast((index.starts, index.queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, owners, weights = shared.value
        index, best = Index(None, starts, owners), Best(queries, k)
        for batch in batches:
            ids, m = batch.column(0), batch.column(1).to_numpy()
            nameless = ids.is_null().to_numpy(zero_copy_only=False)
            ids = pc.fill_null(ids, 0).to_numpy()
            step = max(1, _CELLS // queries)
            for a in range(0, len(batch), step):
                part = batch.slice(a, step)
                terms = np.asarray(part.column(2).flatten(), np.int64)
                times = np.asarray(part.column(3).flatten(), np.int64)
                doc = np.repeat(np.arange(len(part)), np.asarray(part.column(2).value_lengths()))
                share = 1_000_000_000 * times // (1000 * times + 8 * m[a:a + step][doc])
                best.add(_scores(index, weights, queries, terms, doc, share, len(part)), ids[a:a + step], nameless[a:a + step])
        yield pa.RecordBatch.from_arrays(
            [pa.array(best.query), pa.array(best.doc, mask=best.nameless), pa.array(best.score)], ["query", "doc_id", "score"])

    return counts.select("doc_id", "m", "terms", "counts").mapInArrow(run, "query long, doc_id long, score long")


def _passes(queries: DataFrame, pass_bytes: int) -> Iterator[tuple[list, list[int], list[str | None]]]:
    """Queries in runs of about ``pass_bytes``: their ids, and the number and text of each row."""
    ids, numbers, texts, size = [], [], [], 0
    for item, text in queries.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if not ids or item != ids[-1]:
            if size >= pass_bytes:
                yield ids, numbers, texts
                ids, numbers, texts, size = [], [], [], 0
            ids.append(item)
        numbers.append(len(ids) - 1)
        texts.append(text)
        size += len((text or "").encode())
    if ids:
        yield ids, numbers, texts


def search_ranked(docs: DataFrame, queries: DataFrame, k: int = 10, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents of ``docs`` for each query.

    ``queries`` has item_id and text.  Terms are runs of letters, digits and non-ASCII
    characters, with A-Z as a-z.  A document gains by each query term it holds, more for a
    rare one, with less gain for each repeat and for documents longer than the average
    (BM25 with k1 = 0.8 and b = 0.9, in whole numbers).  Only scores above 0 count; equal
    ones rank by doc_id, rows without doc_id last.  Null and empty texts are never found
    and find nothing.  Rows of ``queries`` with one item_id are one query, as are those
    without.  Repeated documents each take a rank.  Other columns are ignored.  Queries
    beyond ``pass_bytes`` of text take several passes over the documents.
    """
    kind = queries.schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for ids, numbers, texts in _passes(queries, pass_bytes):
        index = build_index(texts, numbers)
        counts = saved(term_counts(docs, index), "term_counts")
        filled, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = np.zeros(len(index.terms), np.int64)
        # One row per term of the index, which one pass bounds.
        for term, found in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            held[term] = found
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
        size = F.expr(f"10 + cast(90 * n as decimal(20, 0)) * cast({filled} as decimal(18, 0)) div cast({max(total, 1)} as decimal(20, 0))")
        found = best_documents(counts.withColumn("m", size.cast("long")), index, weights, len(ids), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"number long, item_id {kind}")
        out = out.union(ranked.join(names, F.col("query") == F.col("number")).select("item_id", "rank", "doc_id", "score"))
    return out
