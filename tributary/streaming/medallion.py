"""The layered order job: bronze lands raw files, silver validates them
incrementally, gold is rebuilt from all of silver.

One triggered run (``run``) advances bronze and silver from their own
checkpoints and then replaces gold, so any split of the input over runs,
stops and restarts ends in the same gold table.

* Bronze: every landed row, unchanged, plus ``bronze_ingested_at``.
* Silver: a stream over bronze's commit log.  Each micro-batch is checked by
  the stacked rules before anything is written: a fail rule aborts the run, a
  drop rule removes rows, a warn rule only counts.  Rows and per-rule counts go
  to per-batch folders, so a replayed batch overwrites its own output.
* Gold: the tiered revenue summary, recomputed from all silver rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.columns import is_completed
from tributary.operators import quality, revenue
from tributary.sources import tables
from tributary.sources.tables import ORDER_SCHEMA
from tributary.streaming.append import ingest_landed
from tributary.streaming.runner import BatchFolders, drain
from tributary.streaming.sources import table_changes

BRONZE_SCHEMA = T.StructType([*ORDER_SCHEMA.fields, T.StructField("bronze_ingested_at", T.TimestampType())])

BRONZE_COMMENT = "Raw orders as landed: every row, bad and repeated ones included, with its ingest time."
SILVER_COMMENT = "Completed orders validated by the order rules, stamped with their processing time."
GOLD_COMMENT = "Per customer and region revenue with tiers, rebuilt from all silver rows each run."


@dataclass(frozen=True)
class OrderTables:
    """Where one deployment of the order job keeps its tables and checkpoints."""

    root: str
    schema: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze_orders"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver_orders"

    @property
    def silver_metrics(self) -> str:
        return f"{self.root}/silver_rule_counts"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold_customer_revenue"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"


def bronze(spark: SparkSession, landing: str, t: OrderTables, max_files_per_batch: int | None = None) -> DataFrame:
    """Land newly arrived order files into bronze; tag the table."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {t.schema}")
    out = ingest_landed(spark, landing, ORDER_SCHEMA, t.bronze, t.checkpoint("bronze"),
                        stamp="bronze_ingested_at", max_files_per_batch=max_files_per_batch)
    tables.register(spark, t.name("bronze_orders"), t.bronze, BRONZE_COMMENT, {"quality": "bronze"})
    return out


def validate_batch(batch: DataFrame, batch_id: int, t: OrderTables, rules=quality.ORDER_RULES) -> dict[str, int]:
    """Silver step for one micro-batch; raises before writing if a fail rule fires."""
    spark = batch.sparkSession
    completed = batch.filter(is_completed("status")).persist()
    try:
        total, counts = quality.count_rows_and_failures(completed, rules)
        quality.check_fail_rules(counts, rules)
        kept = (
            quality.keep_passing(completed, rules)
            .drop("status")
            .withColumn("silver_processed_at", F.current_timestamp())
        )
        BatchFolders(spark, t.silver).write(batch_id, kept)
        report = spark.createDataFrame(
            [(r.name, r.action, total - counts[r.name], counts[r.name]) for r in rules],
            "rule string, action string, passed bigint, failed bigint",
        )
        BatchFolders(spark, t.silver_metrics).write(batch_id, report.coalesce(1))
        return counts
    finally:
        completed.unpersist()


def silver(spark: SparkSession, t: OrderTables) -> DataFrame:
    """Advance silver over bronze rows appended since its last run."""
    rows = table_changes(spark, t.bronze, BRONZE_SCHEMA)
    writer = (
        rows.writeStream.foreachBatch(lambda df, bid: validate_batch(df, bid, t))
        .option("checkpointLocation", t.checkpoint("silver"))
    )
    drain(writer)
    return read_silver(spark, t)


def read_silver(spark: SparkSession, t: OrderTables) -> DataFrame:
    out = BatchFolders(spark, t.silver).read().drop("batch_id")
    tables.register(spark, t.name("silver_orders"), t.silver, SILVER_COMMENT, {"quality": "silver"},
                    partitioned=True)
    return out


def rule_counts(spark: SparkSession, t: OrderTables) -> DataFrame:
    """Passed and failed counts per rule and silver micro-batch."""
    return BatchFolders(spark, t.silver_metrics).read()


def gold(spark: SparkSession, t: OrderTables) -> DataFrame:
    """Replace gold with the summary of all silver rows; tag it."""
    summary = revenue.gold_summary(BatchFolders(spark, t.silver).read().drop("batch_id"))
    path = f"{t.gold}/run-{uuid.uuid4().hex}"
    tables.replace(summary, path)
    tables.register(spark, t.name("gold_customer_revenue"), path, GOLD_COMMENT, {"quality": "gold"})
    return spark.table(t.name("gold_customer_revenue"))


def run(spark: SparkSession, landing: str, t: OrderTables) -> DataFrame:
    """One triggered run: bronze, then silver, then gold."""
    bronze(spark, landing, t)
    silver(spark, t)
    return gold(spark, t)


def layer_tags(spark: SparkSession, t: OrderTables) -> DataFrame:
    """Table name, quality property and comment of the three order tables."""
    rows = []
    for name in ("bronze_orders", "silver_orders", "gold_customer_revenue"):
        full = t.name(name)
        rows.append((name, tables.properties(spark, full).get("quality"), tables.comment(spark, full)))
    return spark.createDataFrame(rows, "table_name string, quality string, comment string")
