"""Row counts of the input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.common import read

INPUT_TABLES = (
    "order_feed", "customer_cdc", "cdc_json_feed", "activity_stream",
    "keyed_target", "keyed_updates", "shop_txns", "account_history",
)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row per input table with its row count (repeated rows counted).

    Each count reads no columns, only Parquet row-group metadata and row
    counts; the per-table counts are unioned into one result.
    """
    counts = [
        read(spark, root, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in INPUT_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


ROW_COUNT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in INPUT_TABLES
)
