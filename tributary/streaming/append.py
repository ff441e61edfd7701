"""Append streams: land every arriving row in a table, exactly once.

The Parquet file sink records each micro-batch's files in its own commit log
next to the data, and the checkpoint records which input files each batch
took.  A restart on the same checkpoint therefore continues where the last
run stopped: no row is lost and none is written twice.  Readers of the table
see only committed batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.streaming.runner import drain
from tributary.streaming.sources import landed_files


def append_stream(rows: DataFrame, table_path: str, checkpoint: str, name: str | None = None):
    """Drain a stream into a Parquet table (append mode)."""
    writer = (
        rows.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return drain(writer)


def ingest_landed(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    table_path: str,
    checkpoint: str,
    stamp: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Land every file row unchanged, optionally stamped with the run time in
    column ``stamp``; returns the table as read back."""
    rows = landed_files(spark, landing, schema, max_files_per_batch=max_files_per_batch)
    if stamp:
        rows = rows.withColumn(stamp, F.current_timestamp())
    append_stream(rows, table_path, checkpoint)
    return spark.read.parquet(table_path)


def stamped(rows: DataFrame, name: str, value: Column | None = None) -> DataFrame:
    """Add the processing time (or a given value) as column ``name``."""
    return rows.withColumn(name, F.current_timestamp() if value is None else value)
