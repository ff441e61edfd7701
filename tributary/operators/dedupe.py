"""Removing redelivered rows.

``first_per_key`` keeps one row per key with a grouped ``min`` of a struct led
by the ordering column.  That is an ordinary aggregate, so Spark collapses
copies inside each task before the shuffle: a key with a huge number of
copies costs one partial row per task, not one overloaded task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str, latest: bool = False) -> DataFrame:
    """One row per non-null key: the one with the least (or greatest) ``order_by``.

    Rows whose key has a NULL part are kept as they are, as often as they
    occur.  Ties on ``order_by`` pick the row that sorts first on the
    remaining columns, so the result is deterministic.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order_by]
    packed = F.struct(F.col(order_by).alias(order_by), *[F.col(c) for c in rest])
    pick = F.max(packed) if latest else F.min(packed)
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = (
        df.filter(has_key)
        .groupBy(*keys)
        .agg(pick.alias("_row"))
        .select(*keys, "_row.*")
        .select(*df.columns)
    )
    return keyed.unionByName(df.filter(~has_key))


def first_landed(orders: DataFrame) -> DataFrame:
    """Each order id's first landed copy; rows without an order id pass."""
    return first_per_key(orders, ["order_id"], "landed_at")


def exact_distinct(df: DataFrame) -> DataFrame:
    """Collapse exact duplicate rows (a map-side combined aggregate)."""
    return df.dropDuplicates()
