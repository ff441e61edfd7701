"""Keyed upsert (merge) of a source batch into a target table.

Matched target rows take the chosen columns from the source, unmatched source
rows are inserted, and other target rows are left alone.  Keys match by plain
equality, so source rows with a NULL key never match and are not inserted;
they are only counted.

The source is first reduced to its newest row per key with a grouped ``max``
(combined map-side, so a key repeated a billion times is one partial row per
task).  After that both join sides have at most one row per key, the
full outer join has no hot key, and presence markers, not ``coalesce``, decide
which side a value comes from, so an update to NULL is kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DuplicateSourceKeys(ValueError):
    """The source repeats a key and no ordering column says which row wins."""


def newest_per_key(source: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """The source row with the greatest ``order_by`` per non-null key."""
    rest = [c for c in source.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias(order_by), *[F.col(c) for c in rest])
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    return (
        source.filter(has_key)
        .groupBy(*keys)
        .agg(F.max(packed).alias("_row"))
        .select(*keys, "_row.*")
        .select(*source.columns)
    )


def null_key_count(source: DataFrame, keys: Sequence[str]) -> Column:
    """An aggregate counting source rows with a NULL key part."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return F.count_if(any_null)


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Mapping[str, Column],
    insert: Mapping[str, Column],
    order_by: str | None = None,
) -> DataFrame:
    """The target after merging ``source``.

    ``update`` maps target columns to expressions for matched rows and
    ``insert`` gives every target column for new rows.  Expressions refer to
    source columns as ``s.<name>`` and target columns as ``t.<name>``.  With
    ``order_by`` the newest source row per key wins; without it a repeated
    source key raises ``DuplicateSourceKeys``.
    """
    keys = list(keys)
    if order_by is not None:
        src = newest_per_key(source, keys, order_by)
    else:
        src = source.filter(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
        dup = src.groupBy(*keys).count().filter("count > 1").limit(1).count()
        if dup:
            raise DuplicateSourceKeys(f"source repeats keys {keys}; pass order_by")
    s = src.select(*[F.col(c).alias(c) for c in src.columns], F.lit(True).alias("_in_s")).alias("s")
    t = target.select(*[F.col(c).alias(c) for c in target.columns], F.lit(True).alias("_in_t")).alias("t")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, on=cond, how="full_outer")
    in_s = F.coalesce(F.col("s._in_s"), F.lit(False))
    in_t = F.coalesce(F.col("t._in_t"), F.lit(False))
    out = []
    for c in target.columns:
        keep = F.col(f"t.{c}")
        matched = update.get(c, keep)
        new = insert.get(c, F.lit(None).cast(target.schema[c].dataType))
        expr = F.when(in_t & in_s, matched).when(in_t, keep).otherwise(new)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)
