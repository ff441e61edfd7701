"""Per-key sequence operations that stay balanced when one key is huge.

Spark's window functions put every row of a ``partitionBy`` key into one
task.  When one customer owns a third of all rows that task holds a third of
the data.  The helpers here cut each key's ordered rows into segments instead:

1. ``repartitionByRange`` on (key, order) sorts all rows globally and cuts
   them into contiguous ranges of about equal size, so a hot key is spread
   over many ranges; the range id becomes the segment number.  The numbered
   rows are checkpointed (a reliable checkpoint in the shared checkpoint
   folder), because Spark samples range bounds anew for every exchange: every
   later use must see the same segment of each row, also after an executor
   loss.
2. The window runs per (key, segment): every task holds at most one range.
3. Rows at a segment edge need a value from a neighbouring segment of the same
   key.  One summary row per (key, segment) carries it, and a window over the
   summary (a key holds at most one row per segment) passes it on.  Only a
   segment's first key can continue an earlier segment, so at most one carried
   row per segment is non-empty: that table is bounded by the number of
   segments and is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import work_root

SEGMENT = "_segment"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def segmented(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
              num_segments: int | None = None) -> DataFrame:
    """Range-partition by (keys, order), number each range, and checkpoint."""
    work_root(df.sparkSession)
    by = _cols(keys) + _cols(order)
    parts = df.repartitionByRange(num_segments, *by) if num_segments else df.repartitionByRange(*by)
    return parts.withColumn(SEGMENT, F.spark_partition_id()).checkpoint(eager=True)


def with_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    name: str,
    direction: str = "next",
    num_segments: int | None = None,
) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the next (or previous) row of
    the same key in ``order``, NULL when there is none.

    ``order`` must be unique within a key so that "next" is well defined.
    The struct is NULL only when no neighbour exists, even if its fields are
    NULL, so callers can tell "no neighbour" from "neighbour with NULLs".
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    seg = segmented(df, keys, [order], num_segments)
    packed = F.struct(*[F.col(v).alias(v) for v in values])
    w = Window.partitionBy(*keys, SEGMENT).orderBy(order)
    inner = F.lead(packed).over(w) if direction == "next" else F.lag(packed).over(w)
    within = seg.withColumn(name, inner)

    edge = F.struct(F.col(order).alias("_o"), packed.alias("_v"))
    if direction == "next":
        summary = seg.groupBy(*keys, SEGMENT).agg(F.min(edge).alias("_edge"))
        carry = F.lead("_edge._v").over(Window.partitionBy(*keys).orderBy(SEGMENT))
    else:
        summary = seg.groupBy(*keys, SEGMENT).agg(F.max(edge).alias("_edge"))
        carry = F.lag("_edge._v").over(Window.partitionBy(*keys).orderBy(SEGMENT))
    carried = summary.select(*keys, SEGMENT, carry.alias("_carry")).filter(F.col("_carry").isNotNull())

    joined = within.join(F.broadcast(carried), on=[*keys, SEGMENT], how="left")
    return joined.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_carry", SEGMENT)


def with_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    num_segments: int | None = None,
) -> DataFrame:
    """Add ``name``: the greatest ``value`` over this row and all earlier rows
    of the same key in ``order`` (NULL values are ignored).

    With ``value`` a struct led by a version number this is "the latest state
    so far", which is what an as-of lookup needs.
    """
    seg = segmented(df, keys, order, num_segments).withColumn("_value", value)
    upto = Window.partitionBy(*keys, SEGMENT).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    within = seg.withColumn(name, F.max("_value").over(upto))

    summary = seg.groupBy(*keys, SEGMENT).agg(F.max("_value").alias("_segmax"))
    before = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, SEGMENT, F.max("_segmax").over(before).alias("_carry")).filter(
        F.col("_carry").isNotNull()
    )

    joined = within.join(F.broadcast(carried), on=[*keys, SEGMENT], how="left")
    return joined.withColumn(name, F.greatest(F.col(name), F.col("_carry"))).drop(
        "_carry", "_value", SEGMENT
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    num_segments: int | None = None,
) -> DataFrame:
    """Replace each of ``values`` by its sum over this row and all earlier rows of the same
    key in ``order``, which must be unique within a key.  A null key is a key of its own."""
    seg = segmented(df, keys, order, num_segments)
    upto = Window.partitionBy(*keys, SEGMENT).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = seg.withColumns({v: F.sum(v).over(upto) for v in values})

    before = Window.partitionBy(*keys).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    totals = seg.groupBy(*keys, SEGMENT).agg(*[F.sum(v).alias(v) for v in values])
    earlier = [F.sum(v).over(before).alias(f"_before_{v}") for v in values]
    carried = totals.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col(SEGMENT).alias("_at"), *earlier)
    carried = carried.filter(F.coalesce(*[F.col(f"_before_{v}") for v in values]).isNotNull())

    same = F.col(SEGMENT) == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    joined = within.join(F.broadcast(carried), same, "left")
    sums = {v: F.col(v) + F.coalesce(F.col(f"_before_{v}"), F.lit(0)) for v in values}
    return joined.withColumns(sums).select(*df.columns)
