"""Streaming sources: files landing in a folder, and tables written by streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def landed_files(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_batch: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Files arriving under ``landing`` (sub-folders included), oldest first.

    The schema is declared, never inferred, so a malformed file cannot change
    the table's columns.  ``max_files_per_batch`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(landing)


def table_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows appended to a stream-written table since this reader's last run.

    A folder written by a streaming file sink carries its own commit log, and
    the file source follows that log; the reader's checkpoint remembers which
    commits it has consumed, so nothing is read twice.
    """
    return spark.readStream.schema(schema).format("parquet").load(path)
