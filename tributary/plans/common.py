"""Helpers shared by the job entry points: run folders and published tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tributary.session import configure, fresh_dir, run_schema
from tributary.sources import tables


class Run:
    """One job run: a fresh folder for everything it writes, and a catalog schema.

    Each run writes into new folders, so a rerun never reads a half-written
    table of an earlier attempt and never overwrites its own input.  With a lasting
    ``schema``, the tables it publishes take the place of the last run's.
    """

    def __init__(self, spark: SparkSession, name: str, schema: str | None = None):
        self.spark = configure(spark)
        self.name = name
        self.root = fresh_dir(spark, name)
        if schema:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        self.schema = schema or run_schema(spark)

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    def table(self, name: str) -> str:
        return f"{self.schema}.{name}"

    def publish(
        self,
        df: DataFrame,
        name: str,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Write ``df`` as a new table folder, register it, and read it back."""
        path = self.path(name)
        tables.replace(df, path, partition_by)
        tables.register(self.spark, self.table(name), path, comment, properties, bool(partition_by))
        return self.spark.table(self.table(name))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return tables.read_table(configure(spark), root, name)
