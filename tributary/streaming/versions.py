"""Append-only tables that can be read as they stood earlier.

Each micro-batch is one commit, and its number is the table's version.  No row replaces
another, so the table at a version is all rows of the commits up to it; Spark prunes the
folders of later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import history
from tributary.streaming.runner import BatchFolders, drain


class VersionedAppends:
    """An append-only table below ``root``; ``commit_time`` names the column of arrival times."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, commit_time: str):
        self.columns = schema.names
        self.commit_time = commit_time
        self.batches = BatchFolders(spark, root)
        self.schema = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])

    def append(self, rows: DataFrame, checkpoint: str) -> None:
        """Drain a stream into the table, one commit per micro-batch."""
        writer = rows.select(*self.columns).writeStream.foreachBatch(lambda batch, number: self.batches.write(number, batch))
        drain(writer.option("checkpointLocation", checkpoint))

    def rows(self) -> DataFrame:
        return self.batches.read(self.schema).withColumnRenamed("batch_id", history.VERSION)

    def commits(self) -> DataFrame:
        """(_version, _commit_ts): a commit's time is its latest arrival."""
        return self.rows().groupBy(history.VERSION).agg(F.max(self.commit_time).alias(history.COMMIT_TS))

    def at_version(self, version: int) -> DataFrame:
        """The table at ``version``; ``HistoryError`` if there is no such version."""
        history.check_readable(version, *history.version_range(self.rows()))
        kept = self.rows().filter(F.col(history.VERSION) <= version)
        return kept.select(F.lit(version).cast("long").alias("version"), *self.columns)

    def at_time(self, when: dt.datetime | Column) -> DataFrame:
        """The table at its last commit up to ``when``; ``HistoryError`` before the first one."""
        return self.at_version(history.version_at(self.commits(), when))
