"""Bounded training samples of labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: str | Column, parts: int) -> Column:
    """A document's part of ``parts``, from the CRC-32 of its id; part 0 for null ids."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % parts, F.lit(0))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> pa.Table:
    """(text, label) of ``rows`` labelled documents, picked evenly by a hash of their id.

    ``labels`` has doc_id and ``label``; null labels and texts take no part.  An id that is
    labelled twice counts once, with its smallest label; one that has two documents gives
    both.  The sample has at most a few more rows than ``rows``, however large the corpus.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.min(label).alias("_label"))
    present = docs.filter("text is not null").select("doc_id").distinct()
    picked = known.join(present, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").filter("text is not null")
    return found.orderBy("doc_id", "text").select("text", F.col("_label").alias("label")).toArrow()
