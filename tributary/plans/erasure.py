"""Erasing customers that were deleted at the source from all tables that hold their rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cdc
from tributary.plans.common import Run, read
from tributary.sources.run_tables import RUN, RunTable

TABLES = ("customer_cdc", "order_feed", "shop_txns")


def deleted_customers(changes: DataFrame) -> DataFrame:
    """(customer_id) of those whose latest change event is a delete."""
    state = cdc.latest_state(cdc.orderable(changes, cdc.CUSTOMER_CHANGES), cdc.CUSTOMER_CHANGES)
    return state.filter("_deleted").select("customer_id")


def erase(table: RunTable, gone: DataFrame, key: str = "customer_id") -> DataFrame:
    """Remove the rows of ``gone`` keys from every run of ``table``; returns one row of counts.

    Only runs that hold such rows are written again.  Their old folders are then deleted, if
    this table object wrote them, so that no older version returns an erased row; a folder
    written elsewhere raises an error and is named in it, since it is not ours to delete.
    Rows with a null key stay.
    """
    marked = table.rows().join(gone.withColumn("_gone", F.lit(True)), key, "left")
    runs = marked.groupBy(RUN).agg(F.count("_gone").alias("erased"), F.count(F.lit(1)).alias("rows"))
    # One row per run.
    held = {r[RUN]: (r["erased"], r["rows"]) for r in runs.collect()}
    customers = marked.filter("_gone").select(key).distinct().count()
    left = []
    for run in [r for r, (erased, _) in held.items() if erased]:
        old = table.location(run)
        table.write(run, table.rows().filter(F.col(RUN) == run).join(gone, key, "left_anti"))
        if not table.discard(old):
            left.append(old)
    if left:
        raise RuntimeError(f"these folders still hold erased rows of {table.name}; delete them: {left}")
    before, erased = sum(n for _, n in held.values()), sum(n for n, _ in held.values())
    return table.spark.createDataFrame(
        [(table.name.split(".")[-1], before, erased, before - erased, customers)],
        "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint, customers_erased bigint",
    )


def copies(spark: SparkSession, root: str, run: Run) -> dict[str, RunTable]:
    """The job's own copies of the tables; the given ones are never changed."""
    made = {}
    for name in TABLES:
        rows = read(spark, root, name)
        made[name] = RunTable(spark, run.table(name), run.path(name), rows.schema)
        made[name].write("loaded", rows)
    return made


def erase_everywhere(held: dict[str, RunTable], run: Run) -> DataFrame:
    """Erase deleted customers from all tables; one row of counts for each."""
    # Written first, because the change events of these customers go as well.
    gone = run.publish(deleted_customers(held["customer_cdc"].rows().drop(RUN)), f"deleted_customers_{len(run.spark.catalog.listTables(run.schema))}")
    return reduce(DataFrame.unionByName, [erase(table, gone) for table in held.values()])


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows before and after the erasure, rows erased and customers they belonged to."""
    run = Run(spark, "erasure")
    return erase_everywhere(copies(spark, root, run), run)


ERASE_DELETED_CUSTOMERS_SQL = "WITH gone AS (SELECT customer_id FROM customer_cdc GROUP BY 1 HAVING arg_max(operation, sequence_num) = 'DELETE')" + " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, COUNT(*) AS rows_before, COUNT(g.customer_id) AS rows_erased,
       COUNT(*) - COUNT(g.customer_id) AS rows_after, COUNT(DISTINCT g.customer_id) AS customers_erased
FROM {t} t LEFT JOIN gone g USING (customer_id)""" for t in TABLES)
