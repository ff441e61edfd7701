"""Table I/O: reads by path or name, appends, replaces, properties and DDL.

A table is a Parquet folder, optionally registered in the session catalog so
it can carry a comment and properties.  Writers never overwrite a folder the
same plan reads: replacing writes a new folder and re-points the catalog entry.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schemas of the raw inputs; streams need them up front.
ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_time", T.TimestampType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

CUSTOMER_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("operation", T.StringType()),
        T.StructField("sequence_num", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
    ]
)

JSON_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("record_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

KEYED_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("value", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

SALE_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("batch_id", T.IntegerType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("sale_date", T.TimestampType()),
    ]
)


def table_path(root: str, name: str) -> str:
    """Where a named input table lives below a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a whole input table from a data folder."""
    return spark.read.parquet(table_path(root, name))


def scan(spark: SparkSession, path_or_name: str) -> DataFrame:
    """Read a whole table by folder path or by catalog name."""
    if "/" in path_or_name:
        return spark.read.parquet(path_or_name)
    return spark.table(path_or_name)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register(
    spark: SparkSession,
    name: str,
    path: str,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
    partitioned: bool = False,
) -> None:
    """Point a catalog table at a Parquet folder, with comment and properties.

    An existing entry of that name is replaced; the files are never touched.
    A folder written with ``partitionBy`` has its partitions registered too.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    ddl = f"CREATE TABLE {name} USING parquet LOCATION {_quote(path)}"
    if comment:
        ddl += f" COMMENT {_quote(comment)}"
    if properties:
        props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
        ddl += f" TBLPROPERTIES ({props})"
    spark.sql(ddl)
    if partitioned:
        refresh_partitions(spark, name)


def refresh_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders added since the table was created or last refreshed."""
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.catalog.refreshTable(name)


def set_properties(spark: SparkSession, name: str, properties: Mapping[str, str]) -> None:
    """Add or change string properties of a catalog table."""
    props = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items())
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({props})")


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """The properties of a catalog table (a handful of strings)."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def comment(spark: SparkSession, name: str) -> str | None:
    """The comment of a catalog table, or None."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Comment":
            return r["data_type"]
    return None


def append(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Append a batch to a Parquet table; the first append creates it."""
    writer = df.write.mode("append").format("parquet")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def replace(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> None:
    """Write a table's full contents to a new folder (never over an existing
    one, so neither the plan's input nor anyone's data can be removed)."""
    writer = df.write.mode("errorifexists").format("parquet")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def create_if_absent(spark: SparkSession, name: str, schema: T.StructType, path: str) -> None:
    """Create an empty typed table unless one of that name exists."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION {_quote(path)}")


def create_partitioned(spark: SparkSession, name: str, schema: T.StructType, partition: str, path: str,
                       comment: str | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Create an empty typed table with a string partition column after ``schema``'s columns."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    ddl = f"CREATE TABLE {name} ({cols}, `{partition}` string) USING parquet PARTITIONED BY (`{partition}`) LOCATION {_quote(path)}"
    if comment:
        ddl += f" COMMENT {_quote(comment)}"
    if properties:
        ddl += " TBLPROPERTIES (" + ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in properties.items()) + ")"
    spark.sql(ddl)


def list_schemas(spark: SparkSession) -> list[str]:
    """Names of the schemas in the session catalog."""
    return [d.name for d in spark.catalog.listDatabases()]


def append_batches(df: DataFrame, path: str, batch_col: str, staging: str) -> list[int]:
    """Append ``df`` to ``path`` as one write per value of ``batch_col``, in order.

    The input is first laid out once by batch (one pass, one folder per batch
    under ``staging``); each append then reads only its own folder, so the
    input is scanned twice in total rather than once per batch.  The batch
    values are collected to order the appends: one small value per batch.
    """
    df.write.mode("errorifexists").partitionBy(batch_col).parquet(staging)
    spark = df.sparkSession
    staged = spark.read.parquet(staging)
    batches = sorted(r[0] for r in staged.select(batch_col).distinct().collect())
    for b in batches:
        part = staged.filter(staged[batch_col] == b).select(*df.columns)
        part.write.mode("append").parquet(path)
    return batches


def replace_as_select(spark: SparkSession, name: str, query: DataFrame, path: str) -> None:
    """Create or replace table ``name`` from a query.

    The rows go to a new folder first; only then is the name pointed at it, so
    the replaced table is never the one being read.
    """
    replace(query, path)
    register(spark, name, path)


def write_partitioned(df: DataFrame, path: str, partition_col: str, sort_cols: list[str],
                      tiebreak: list[str] | None = None) -> None:
    """One folder per value of ``partition_col``, rows ordered by ``sort_cols``
    across and within files so each file covers a narrow range of them.

    An empty text gets a folder of its own, apart from null; ``read_partitioned`` gives it back.

    Range partitioning on (partition value, sort columns, tiebreak) keeps each
    task's rows contiguous, so a task writes into one or two folders; the
    tiebreak (a unique column) lets the range cuts split even a single hot
    (partition, sort) value over several tasks.
    """
    by = [partition_col, *sort_cols, *(tiebreak or [])]
    laid_out = df.repartitionByRange(*by).sortWithinPartitions(*by)
    laid_out.withColumn(partition_col, _folder_name(df, partition_col)).write.mode("errorifexists").partitionBy(
        partition_col).parquet(path)


#: Stands for an empty text in folder names, where Spark would write null.
EMPTY_NAME = "__EMPTY__"


def _folder_name(df: DataFrame, column: str) -> Column:
    """The value that names a row's folder; values that look like ``EMPTY_NAME`` get a longer one."""
    value = F.col(column)
    if not isinstance(df.schema[column].dataType, T.StringType):
        return value
    return F.when(value == "", EMPTY_NAME).when(value.rlike(f"^{EMPTY_NAME}_*$"), F.concat(value, F.lit("_"))).otherwise(value)


def read_partitioned(spark: SparkSession, path: str, partition_col: str) -> DataFrame:
    """A table of ``write_partitioned`` by a text column, with every value as it was written.

    A filter on the column still reads only the folders it needs.
    """
    files = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == partition_col else f for f in files.fields])
    name = F.col(partition_col)
    value = F.when(name == EMPTY_NAME, "").when(name.rlike(f"^{EMPTY_NAME}_+$"), F.expr(f"left(`{partition_col}`, length(`{partition_col}`) - 1)"))
    return spark.read.schema(schema).parquet(path).withColumn(partition_col, value.otherwise(name))
