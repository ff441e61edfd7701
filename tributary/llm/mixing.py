"""Mixing sources of text to target weights, by one hash-random order per source.

Every document gets a random place in its source from a hash of its id.  A running sum of
words in that order tells which documents lie before the source's budget and which one it
cuts; a budget beyond the source's size repeats it.  The sums come from one range sort over
all sources: each range adds up its own rows, and the totals of the ranges before it, one
row per range, are added to them.  So no source needs a task of its own, however large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.storage import saved


def word_count(text: str = "text") -> Column:
    """Words of a text, set apart by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def running_sums(rows: DataFrame, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``rows`` with ``_before_<value>``: the sum of each value over all rows before it.

    The rows are sorted by range and written once, since ranges may be drawn differently
    when they are computed again.  Only one row per range meets in a single task.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranged = saved(ranged, "ranges")
    until = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    bases = ranged.groupBy("_range").agg(*[F.sum(v).alias(v) for v in values]).select(
        F.col("_range").alias("_base_range"), *[F.coalesce(F.sum(v).over(above), F.lit(0)).alias(f"_base_{v}") for v in values])
    summed = ranged.select("*", *[F.coalesce(F.sum(v).over(until), F.lit(0)).alias(f"_in_range_{v}") for v in values])
    return summed.join(F.broadcast(bases), F.col("_range") == F.col("_base_range")).select(
        *rows.columns, *[(F.col(f"_base_{v}") + F.col(f"_in_range_{v}")).alias(f"_before_{v}") for v in values])


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most_repeats: int) -> DataFrame:
    """(source, source_size, before, target) from (source, source_size), one row per source.

    Sources in order of code point, null last, take the ``weights`` in turn.  Together they
    get ``share`` times all words.  None gets more than ``most_repeats`` times its own
    size; what it cannot use goes to the others by weight.  ``before`` counts the words of
    all sources above.
    """
    by_name = [F.col("source").asc_nulls_last()]
    ranked = running_sums(sizes.withColumn("one", F.lit(1).cast("long")), by_name, ["source_size", "one"])
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("_before_one") % len(weights) + 1).cast("int"))
    capped = ranked.select(
        "source", "source_size", F.col("_before_source_size").alias("before"), turn.cast("long").alias("weight"),
        (F.lit(most_repeats) * F.col("source_size")).alias("cap"),
    )
    # All sources grow in step with their weights; those that fill up first come first.
    filling = [F.col("cap") / F.col("weight"), *by_name]
    level = running_sums(capped, filling, ["cap", "weight"])
    level = saved(level, "source_weights")
    words, heft = level.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0))).first()
    budget = share * words
    full = (F.col("_before_cap") + F.col("cap") / F.col("weight") * (F.lit(heft) - F.col("_before_weight"))) <= F.lit(budget)
    used, open_heft = level.agg(
        F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0)),
    ).first()
    each = (budget - used) / open_heft if open_heft else 0.0
    target = F.when(full, F.col("cap")).otherwise(F.least(F.lit(each) * F.col("weight"), F.col("cap")))
    return level.select("source", "source_size", "before", target.cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, most_repeats: int = 2) -> DataFrame:
    """``docs`` with source_size, target and taken: how many words the mix takes of each.

    ``docs`` has doc_id, source and size, its number of words (see ``word_count``).  The
    words taken of a source add up to its ``target`` of ``source_targets``, rounded; a
    document taken more than once counts as often, and the one at the budget's end is cut.
    The same rows give the same mix, whatever their order; rows alike in doc_id and size
    may take each other's place.  Null sources are one source; null sizes count as 0 and stay 0.
    Rows without doc_id and repeated rows take part like any other.  Other columns are kept,
    but for those named source_size, target and taken, which are replaced.
    """
    columns = [c for c in docs.columns if c not in ("source_size", "target", "taken")]
    rows = docs.select(*[F.coalesce("size", F.lit(0)).cast("long").alias("size") if c == "size" else F.col(c) for c in columns])
    targets = source_targets(
        saved(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "source_sizes"), weights, share, most_repeats,
    ).withColumnsRenamed({"source": "_source", "before": "_before"})
    # The row number only parts equal rows, so that many copies of one row fill several ranges.
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    order = [F.col("source").asc_nulls_last(), F.xxhash64("doc_id"), F.col("doc_id"), F.col("size"), F.col("_row")]
    placed = running_sums(numbered, order, ["size"]).join(saved(targets, "targets"), F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - (F.col("_before_size") - F.col("_before"))
    taken = whole * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select(*columns, "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix: each row of ``mix_sources`` as often as it is taken.

    ``mixed`` also has text.  Returns its rows with ``copy`` (from 1); a copy that the
    budget cuts holds its first words, joined by single spaces.
    """
    copies = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    each = mixed.filter("taken > 0").withColumn("copy", F.explode(copies))
    left = (F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    words = F.regexp_extract_all("text", F.lit(r"([^\x20\x09-\x0D]++)"))
    return each.withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), left), " ")))
