"""Packing of tokenised texts into sequences of one length: concatenate and cut.

All documents form one long row of tokens, cut every ``length`` tokens.  A document's
place in that row is known without ordering the corpus: each partition counts its tokens
and each document's offset in the partition, a running sum over the partition totals gives
every partition's start, and the two add up.  A second pass over the stored ids cuts each
document at the sequence bounds.  Only the last sequence can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.columnar import text_blocks
from tributary.llm.storage import saved
from tributary.llm.tokens import word_tokenizer


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive byte strings cut from ``data`` at ``bounds``."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())


def token_table(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """(part, doc_id, before, tokens, width, ids) for every row, written to shared storage.

    ``before`` counts the tokens that the rows above it have in partition ``part``;
    ``ids`` holds ``tokens`` little-endian integers of ``width`` bytes, ``end_id`` last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        width = 2 if max(tokenizer.vocabulary, end_id + 1) <= 1 << 16 else 4
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for row, stop, data, bounds in text_blocks(batch.column(1)):
                raw = data.tobytes()
                texts = [raw[a:b].decode() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                ids, counts = tokenizer.encode(texts)
                ends = np.cumsum(counts)
                ids = np.insert(ids.astype(f"<u{width}"), ends, end_id)
                bounds = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(stop - row, part, np.int32)),
                        batch.column(0).slice(row, stop - row),
                        pa.array(before + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.array(np.full(stop - row, width, np.int32)),
                        _binary(ids.view(np.uint8), bounds * width),
                    ],
                    ["part", "doc_id", "before", "tokens", "width", "ids"],
                )
                before += int(bounds[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return saved(docs.select("doc_id", "text").mapInArrow(
        run, f"part int, doc_id {kind}, before long, tokens long, width int, ids binary"), "tokens")


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096) -> DataFrame:
    """Pieces of documents with their places in sequences of ``length`` tokens.

    Returns (doc_id, start, length, ids, doc_tokens, sequence_id, offset): ``ids`` are the
    piece's ids as little-endian unsigned 32-bit integers, ``start`` counts the document's
    ids before it.  Each document's ids end in ``end_id``; a null or empty text has that id
    alone.  Rows without doc_id and repeated rows are packed like any other.  Every
    sequence but the last is full, and its pieces follow each other without gaps.
    """
    table = token_table(docs, tokenizer_file, end_id)
    totals = table.groupBy("part").agg(F.sum("tokens").alias("total"))
    # One row per partition of the input, so one task can add them up.
    above = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(above), F.lit(0)).alias("base"))
    placed = table.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("before")).alias("place"), "tokens", "width", "ids"
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, tokens, width = (batch.column(i).to_numpy() for i in (1, 2, 3))
            if not len(place):
                continue
            first, last = place // length, (place + tokens - 1) // length
            pieces = last - first + 1
            row = np.repeat(np.arange(len(place)), pieces)
            sequence = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces - first, pieces)
            begin = np.maximum(sequence * length, place[row])
            size = np.minimum((sequence + 1) * length, (place + tokens)[row]) - begin
            # Rows of one batch share a width: it follows from the tokenizer.
            ids = b"".join(batch.column(4).to_pylist())
            ids = np.frombuffer(ids, f"<u{width[0]}").astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(begin - place[row]),
                    pa.array(size),
                    _binary(ids.view(np.uint8), 4 * np.concatenate([[0], np.cumsum(size)])),
                    pa.array(tokens[row]),
                    pa.array(sequence),
                    pa.array(begin - sequence * length),
                ],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, "
                                  "sequence_id long, offset long")
