"""Keyed upserts per micro-batch.

Each micro-batch is merged into the target as it stood after the previous
batch: snapshot ``n`` = merge(snapshot ``n - 1``, batch ``n``).  A replayed
batch finds its snapshot committed and changes nothing, and a crash between
write and commit leaves only an uncommitted folder that the replay replaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.merge import null_key_count
from tributary.streaming.runner import BatchFolders, Snapshots, drain


def upsert_stream(
    spark: SparkSession,
    updates: DataFrame,
    initial: Callable[[], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    keys: list[str],
    snapshots_root: str,
    skipped_root: str,
    checkpoint: str,
) -> DataFrame:
    """Apply ``merge(target, batch)`` to every micro-batch of ``updates``;
    count NULL-key rows per batch; return the final target."""
    snaps = Snapshots(spark, snapshots_root, initial)
    skipped = BatchFolders(spark, skipped_root)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if snaps.apply(batch_id, lambda prev: merge(prev, batch)):
                skipped.write(batch_id, batch.agg(null_key_count(batch, keys).alias("skipped")))
        finally:
            batch.unpersist()

    drain(updates.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return snaps.latest()


def skipped_total(spark: SparkSession, skipped_root: str) -> int:
    row = BatchFolders(spark, skipped_root).read().agg(F.sum("skipped")).first()
    return int(row[0] or 0)
