"""Dropping redelivered copies from a stream, with state that a watermark bounds.

The keys already seen are kept in a small table beside the checkpointed stream.  The watermark
is the newest landing time among them less the delay.  A key expires when the watermark is past
its first copy by the delay: copies are promised to land within it, so no later one can come.
Rows behind the watermark are too late to be told from copies and are dropped.  Rows without a
key pass through unchanged and meet in no state.

Each micro-batch has a folder of its own for its rows and for the keys after it, computed from
the keys before it.  A replay repeats both, so a restart neither loses nor repeats a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.dedupe import first_per_key
from tributary.streaming.runner import BatchFolders, Snapshots, drain, remove_folder


def dedupe_stream(spark: SparkSession, rows: DataFrame, key: str, time_col: str, delay_hours: float,
                  table_path: str, checkpoint: str) -> DataFrame:
    """Drain the stream's first copies into an append-only table; returns the table."""
    table, delay = BatchFolders(spark, table_path), dt.timedelta(hours=delay_hours)
    seen_schema = rows.select(key, time_col).schema
    seen = Snapshots(spark, f"{table_path}/_seen", lambda: spark.createDataFrame([], seen_schema))
    made: set[int] = set()

    def each(batch: DataFrame, batch_id: int) -> None:
        # Streams start with this off; it merges the small partitions of a micro-batch.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        known = seen.previous(batch_id)
        newest = F.lit(known.agg(F.max(time_col)).first()[0]).cast("timestamp")
        late = F.col(key).isNotNull() & F.coalesce(F.col(time_col) <= newest - F.lit(delay), F.lit(False))
        first = first_per_key(batch.filter(~late), [key], time_col)
        table.write(batch_id, first.join(known.select(key), key, "left_anti").select(rows.columns))

        new = spark.read.schema(seen_schema).parquet(table.path(batch_id)).filter(F.col(key).isNotNull())
        expired = F.coalesce(F.col(time_col) <= newest - F.lit(2 * delay), F.lit(False))
        if seen.apply(batch_id, lambda before: before.filter(~expired).union(new).coalesce(8)):
            made.add(batch_id)
        if batch_id - 2 in made:
            remove_folder(spark, seen.path(batch_id - 2))

    drain(rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return table.read(rows.schema).drop("batch_id")
