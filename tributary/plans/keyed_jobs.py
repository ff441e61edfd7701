"""Keyed upsert of update batches into the keyed table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.columns import utc_date, utc_timestamp
from tributary.operators.merge import null_key_count, upsert
from tributary.plans.common import Run, read
from tributary.sources import tables
from tributary.sources.run_tables import RUN, RunTable

log = logging.getLogger(__name__)

TARGET_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("value", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
])
TARGET_COLUMNS = tuple(TARGET_SCHEMA.names)
COMMIT_SCHEMA = T.StructType([
    T.StructField("committed_at", T.TimestampType()), T.StructField("operation", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("source_rows", "rows_inserted", "rows_updated", "live_rows")],
])


def merge_keyed(target: DataFrame, source: DataFrame, now: Column) -> DataFrame:
    """Merge keyed updates: the newest value per id wins; matched rows keep
    ``ingested_at`` and get ``updated_at = now``; new ids get both times."""
    return upsert(
        target.select(*TARGET_COLUMNS),
        source.select("id", "value"),
        keys=["id"],
        update={"value": F.col("s.value"), "updated_at": now},
        insert={"id": F.col("s.id"), "value": F.col("s.value"), "ingested_at": now, "updated_at": now},
        order_by="value",
    )


def merge_upsert(spark: SparkSession, root: str) -> DataFrame:
    """One merge of all keyed updates into the keyed table, written as a new
    target; NULL-id updates are skipped and counted while the merge runs."""
    run = Run(spark, "merge-upsert")
    skipped = Observation("skipped null-id rows")
    updates = read(spark, root, "keyed_updates")
    source = updates.observe(skipped, null_key_count(updates, ["id"]).alias("skipped"))
    merged = merge_keyed(read(spark, root, "keyed_target"), source, F.current_timestamp())
    out = run.publish(merged, "keyed_target", "Keyed table after the merge.")
    log.info("merge skipped %s null-id source rows", skipped.get.get("skipped"))
    return out


class KeyedTable:
    """The keyed table of a schema and the log of its commits, one row per version.

    Creating it drops an older table of that name and is version 0.  Each upsert writes the
    merged rows to a new folder, points the table to it, and counts its changes in the same
    pass.
    """

    def __init__(self, run: Run, name: str = "keyed_target"):
        self.spark, self.run, self.name = run.spark, run, run.table(name)
        if run.schema not in tables.list_schemas(self.spark):
            raise RuntimeError(f"schema {run.schema} is missing from the catalog")
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        tables.create_if_absent(self.spark, self.name, TARGET_SCHEMA, run.path(f"{name}-0"))
        self.log = RunTable(self.spark, run.table(f"{name}_commits"), run.path(f"{name}_commits"), COMMIT_SCHEMA)
        self.version, self.committed_at = -1, dt.datetime.min.replace(tzinfo=dt.timezone.utc)
        self._commit(self._now(), "CREATE TABLE", 0, 0, 0, 0)

    def _now(self) -> dt.datetime:
        """The time of the next commit, later than that of the last one."""
        return max(dt.datetime.now(dt.timezone.utc), self.committed_at + dt.timedelta(microseconds=1))

    def _commit(self, when: dt.datetime, *line: str | int) -> None:
        self.version, self.committed_at = self.version + 1, when
        row = self.spark.createDataFrame([(when, *line)], COMMIT_SCHEMA)
        self.log.write(f"{self.version:012d}", row.coalesce(1))

    def upsert(self, source: DataFrame) -> None:
        """Merge ``source`` (id, value) as one commit; rows without id change nothing."""
        when = self._now()
        now, read_rows, written = utc_timestamp(when), Observation("source"), Observation("table")
        merged = merge_keyed(self.spark.table(self.name), source.observe(read_rows, F.count(F.lit(1)).alias("rows")), now)
        path = self.run.path(f"{self.name.split('.')[-1]}-{self.version + 1}")
        tables.replace(merged.observe(
            written, F.count(F.lit(1)).alias("live"), F.count_if(F.col("ingested_at") == now).alias("inserted"),
            F.count_if((F.col("updated_at") == now) & (F.col("ingested_at") < now)).alias("updated"),
        ), path)
        tables.register(self.spark, self.name, path)
        counts = written.get
        self._commit(when, "MERGE", read_rows.get["rows"], counts["inserted"], counts["updated"], counts["live"])

    def commits(self) -> DataFrame:
        return self.log.rows().select(F.col(RUN).cast("long").alias("version"), *COMMIT_SCHEMA.names)


def upsert_commit_log(spark: SparkSession, root: str) -> DataFrame:
    """The commit log of a new keyed table after one upsert per day of updates."""
    table = KeyedTable(Run(spark, "keyed-commits"))
    updates = read(spark, root, "keyed_updates").select("id", "value", utc_date("ts").alias("day"))
    # One date per daily commit.
    for day in sorted(r["day"] for r in updates.select("day").distinct().collect()):
        table.upsert(updates.filter(F.col("day") == F.lit(day)))
    return table.commits()


# Reference SQL (views named as the tables); run times are left out.
MERGE_UPSERT_SQL = """
WITH s AS (SELECT id, MAX(value) AS value FROM keyed_updates WHERE id IS NOT NULL GROUP BY id)
SELECT COALESCE(t.id, s.id) AS id, COALESCE(s.value, t.value) AS value,
       CASE WHEN s.id IS NULL THEN t.updated_at END AS updated_at,
       CASE WHEN t.id IS NOT NULL THEN t.ingested_at END AS ingested_at,
       s.id IS NOT NULL AS touched
FROM keyed_target t FULL OUTER JOIN s ON t.id = s.id
"""

UPSERT_COMMIT_LOG_SQL = """
WITH u AS (SELECT id, CAST(timezone('UTC', ts) AS DATE) AS day FROM keyed_updates),
f AS (SELECT id, MIN(day) AS first_day FROM u GROUP BY id),
d AS (SELECT day, COUNT(*) AS source_rows, COUNT(DISTINCT u.id) FILTER (WHERE first_day = day) AS rows_inserted,
             COUNT(DISTINCT u.id) FILTER (WHERE first_day < day) AS rows_updated
      FROM u LEFT JOIN f ON f.id = u.id GROUP BY day)
SELECT 0 AS version, 'CREATE TABLE' AS operation, 0 AS source_rows, 0 AS rows_inserted, 0 AS rows_updated, 0 AS live_rows
UNION ALL
SELECT ROW_NUMBER() OVER (ORDER BY day), 'MERGE', source_rows, rows_inserted, rows_updated,
       SUM(rows_inserted) OVER (ORDER BY day) FROM d
"""
