"""Ingesting newly landed JSON-lines change files with a declared schema.

Each line is one change message.  Fields are parsed by name against the
declared schema (missing ones are NULL, extra ones ignored); a line that is
not one JSON object keeps all fields NULL and lands whole in
``corrupt_record``.  Micro-batches take at most ``max_files_per_batch`` new
files, so a backlog of thousands of files is worked off in bounded steps, and
the checkpoint makes every file land exactly once across runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json_changes import parsed
from tributary.streaming.append import append_stream
from tributary.streaming.sources import landed_files

CORRUPT = "corrupt_record"
FIELDS = ("customer_id", "name", "city", "op", "ts_ms")
LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def json_lines(spark: SparkSession, landing: str, max_files_per_batch: int | None = None) -> DataFrame:
    """A stream of parsed lines from JSON files landing under ``landing``; empty lines give no row."""
    lines = landed_files(spark, landing, LINE_SCHEMA, fmt="text", max_files_per_batch=max_files_per_batch)
    found = lines.filter("value <> ''").withColumn("_found", parsed("value"))
    return found.select(*[f"_found.{f}" for f in FIELDS], F.when(F.col("_found").isNull(), F.col("value")).alias(CORRUPT))


def ingest_json_lines(spark: SparkSession, landing: str, table_path: str, checkpoint: str,
                      max_files_per_batch: int | None = 100) -> DataFrame:
    """Append newly landed lines to a table; returns the table read back."""
    append_stream(json_lines(spark, landing, max_files_per_batch=max_files_per_batch), table_path, checkpoint)
    return spark.read.parquet(table_path)
