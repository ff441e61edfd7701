"""Writing each micro-batch to several tables, exactly once each.

The batch is persisted so it is read from the source once, then each sink
gets its rows in a per-batch folder (overwrite mode): a replay after a failure
replaces its own partial output instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming.runner import BatchFolders, drain


def fan_out(
    spark: SparkSession,
    rows: DataFrame,
    routes: Mapping[str, Column],
    roots: Mapping[str, str],
    checkpoint: str,
) -> dict[str, DataFrame]:
    """Send rows matching each route's predicate to that route's table."""

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for name, predicate in routes.items():
                BatchFolders(spark, roots[name]).write(batch_id, batch.filter(predicate))
        finally:
            batch.unpersist()

    drain(rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return {name: BatchFolders(spark, roots[name]).read().drop("batch_id") for name in routes}


def tagged_union(parts: Mapping[str, DataFrame], column: str = "sink") -> DataFrame:
    out = None
    for name, df in parts.items():
        df = df.select(F.lit(name).alias(column), *df.columns)
        out = df if out is None else out.unionByName(df)
    return out


def per_batch_counts(spark: SparkSession, rows: DataFrame, keys: list[str], root: str, checkpoint: str) -> DataFrame:
    """Row counts per ``keys`` value inside every micro-batch, one folder per
    batch; returns all batches' counts (``batch_id``, keys, ``row_count``)."""
    out = BatchFolders(spark, root)

    def each(batch: DataFrame, batch_id: int) -> None:
        out.write(batch_id, batch.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")))

    drain(rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return out.read()
