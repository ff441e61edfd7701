"""The order job over lasting tables: run after run, with a log, and its backfill.

Bronze and silver are run tables: each run adds one partition.  Silver takes the bronze runs
after the last one it has, so a run that was stopped is tried again by the next.  Gold is
rebuilt from all of silver.  Every run leaves one row in the log, also when it is stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.columns import KNOWN_REGIONS, is_completed, is_known_region, utc_timestamp
from tributary.operators import revenue
from tributary.plans.common import Run, read
from tributary.sources import tables
from tributary.sources.run_tables import RUN, RunTable
from tributary.sources.tables import ORDER_SCHEMA

SILVER_SCHEMA = T.StructType([f for f in ORDER_SCHEMA.fields if f.name != "status"])
LOG_SCHEMA = T.StructType([
    T.StructField("bronze_rows", T.LongType()), T.StructField("silver_rows", T.LongType()),
    T.StructField("dropped_rows", T.LongType()), T.StructField("flagged_rows", T.LongType()),
    T.StructField("gold_rows", T.LongType()), T.StructField("gold_revenue", T.DoubleType()),
    T.StructField("aborted", T.BooleanType()),
])
WEEK = dt.timedelta(days=7)


def corrected_region(region: str = "region") -> Column:
    """A known region code where spaces at the ends or letter case hide it; others as stored."""
    code = F.upper(F.trim(region))
    return F.when(code.isin(*KNOWN_REGIONS), code).otherwise(F.col(region))


class OrderRuns:
    """Lasting bronze, silver, gold and log tables of one deployment of the order job.

    ``run`` gives the schema and folder.  With ``need_ids``, a completed order without an id
    stops silver and gold until it is mended in bronze.
    """

    def __init__(self, run: Run, need_ids: bool = True):
        self.spark, self.run_of, self.need_ids = run.spark, run, need_ids
        self.bronze = self._table("bronze_orders", ORDER_SCHEMA, "Raw orders as landed, one partition per run.")
        self.silver = self._table("silver_orders", SILVER_SCHEMA, "Completed orders with a positive amount.")
        self.log = self._table("order_run_log", LOG_SCHEMA, "What each run of the order job did.")
        self.gold = run.table("gold_customer_revenue")

    def _table(self, name: str, schema: T.StructType, comment: str) -> RunTable:
        return RunTable(self.spark, self.run_of.table(name), self.run_of.path(name), schema, comment,
                        {"quality": name.split("_")[0]})

    def advance(self, landed: DataFrame, run: str) -> None:
        """One run: ``landed`` are the rows that came in since the last one.

        Repeating a run replaces its own rows.
        """
        seen = Observation("landed orders")
        completed, paid = F.coalesce(is_completed("status"), F.lit(False)), F.coalesce(F.col("amount") > 0, F.lit(False))
        self.bronze.write(run, landed.observe(
            seen, F.count(F.lit(1)).alias("bronze_rows"), F.count_if(completed & ~paid).alias("dropped_rows"),
            F.count_if(completed & ~F.coalesce(is_known_region(), F.lit(False))).alias("flagged_rows"),
        ))
        counts = seen.get
        taken = max((r for r in self.silver.runs() if r < run), default="")
        waiting = self.bronze.rows(after=taken, until=run).filter(is_completed("status"))
        stopped = self.need_ids and not waiting.filter("order_id IS NULL").isEmpty()
        silver_rows = 0
        if not stopped:
            kept = Observation("silver orders")
            self.silver.write(run, waiting.filter("amount > 0").observe(kept, F.count(F.lit(1)).alias("rows")))
            silver_rows = kept.get["rows"]
            self.silver.compact([run])
            self.publish_gold()
        self.bronze.compact([run])
        gold_rows, gold_revenue = self.gold_totals()
        line = (counts["bronze_rows"], silver_rows, counts["dropped_rows"], counts["flagged_rows"], gold_rows, gold_revenue, stopped)
        self.log.write(run, self.spark.createDataFrame([line], LOG_SCHEMA).coalesce(1))

    def publish_gold(self) -> None:
        """Rebuild gold from all of silver, as the one gold table of the schema."""
        path = self.run_of.path(f"gold-{len(self.silver.runs())}-{dt.datetime.now().timestamp()}")
        tables.replace(revenue.gold_summary(self.silver.rows()), path)
        tables.register(self.spark, self.gold, path, "Revenue and tier per customer and region.", {"quality": "gold"})

    def gold_totals(self) -> tuple[int, float | None]:
        """Rows and revenue of gold; (0, None) before the first one."""
        if not self.spark.catalog.tableExists(self.gold):
            return 0, None
        return tuple(self.spark.table(self.gold).agg(F.count(F.lit(1)), F.sum("total_revenue")).first())

    def catch_up(self, feed: DataFrame) -> None:
        """Run every week of landing times (from Monday, UTC) that the log does not have yet."""
        weeks = feed.select(F.to_date(F.date_trunc("week", "landed_at")).alias("week")).distinct()
        done = self.log.runs()
        # One date per week of the feed.
        for week in sorted(r["week"] for r in weeks.collect()):
            if not done or week.isoformat() > done[-1]:
                start = dt.datetime.combine(week, dt.time())
                landed = feed.filter((F.col("landed_at") >= utc_timestamp(start)) & (F.col("landed_at") < utc_timestamp(start + WEEK)))
                self.advance(landed, week.isoformat())

    def backfill(self, region: Column) -> None:
        """Rebuild silver and gold from bronze with another ``region``; bronze stays as it is.

        Each silver run gets the rows that it took before, so later runs go on from there.
        """
        taken = self.silver.runs()
        if taken:
            # The run that took a bronze run is the first silver run from it on.
            by = F.array_min(F.filter(F.array(*map(F.lit, taken)), lambda r: r >= F.col(RUN)))
            rows = self.bronze.rows(until=taken[-1]).filter(is_completed("status") & (F.col("amount") > 0))
            self.silver.rewrite(rows.withColumns({"region": region, RUN: by}))
            self.publish_gold()


def weekly_order_runs(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The log of the order job after a run for each week of the order feed."""
    job = OrderRuns(Run(spark, "order-runs", schema))
    job.catch_up(read(spark, root, "order_feed"))
    return job.log.rows().select(F.col(RUN).cast("date").alias("week_start"), *LOG_SCHEMA.names)


def _groups(orders: DataFrame, when: str, other: str) -> DataFrame:
    """Orders and revenue per customer and region, with zeros for the ``other`` side."""
    nothing = [F.lit(0).cast("long").alias(f"orders_{other}"), F.lit(0.0).alias(f"revenue_{other}")]
    return orders.groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias(f"orders_{when}"), F.sum("amount").alias(f"revenue_{when}")).select("*", *nothing)


def order_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Correct the region codes in silver and gold, and list the gold groups that change."""
    run = Run(spark, "order-backfill")
    job = OrderRuns(run, need_ids=False)
    job.advance(read(spark, root, "order_feed"), "loaded")
    before = run.publish(_groups(job.silver.rows(), "before", "after"), "groups_before")
    job.backfill(corrected_region())
    both = before.unionByName(_groups(job.silver.rows(), "after", "before")).groupBy("customer_id", "region").agg(
        *[F.sum(c).alias(c) for c in ("orders_before", "orders_after", "revenue_before", "revenue_after")])
    return both.filter("orders_before <> orders_after")


# Reference SQL over the input tables (views named as the tables).
WEEKLY_ORDER_RUNS_SQL = """
WITH f AS (SELECT *, CAST(date_trunc('week', timezone('UTC', landed_at)) AS DATE) AS week_start FROM order_feed),
w AS (
  SELECT week_start, COUNT(*) AS bronze_rows,
         COUNT(*) FILTER (WHERE status = 'COMPLETED' AND amount > 0) AS kept,
         COUNT(*) FILTER (WHERE status = 'COMPLETED' AND NOT COALESCE(amount > 0, FALSE)) AS dropped_rows,
         COUNT(*) FILTER (WHERE status = 'COMPLETED'
                          AND NOT COALESCE(region IN ('APAC', 'EMEA', 'AMER', 'LATAM'), FALSE)) AS flagged_rows,
         BOOL_OR(status = 'COMPLETED' AND order_id IS NULL) AS bad
  FROM f GROUP BY week_start),
a AS (SELECT *, BOOL_OR(bad) OVER (ORDER BY week_start) AS aborted FROM w),
last AS (SELECT a.week_start, MAX(b.week_start) AS upto FROM a LEFT JOIN a b
         ON b.week_start <= a.week_start AND NOT b.aborted GROUP BY a.week_start),
g AS (
  SELECT l.week_start, COUNT(DISTINCT (f.customer_id, f.region)) FILTER (WHERE f.amount > 0) AS gold_rows,
         SUM(f.amount) AS gold_revenue
  FROM last l LEFT JOIN f ON f.week_start <= l.upto AND f.status = 'COMPLETED' AND f.amount > 0 GROUP BY l.week_start)
SELECT a.week_start, bronze_rows, CASE WHEN aborted THEN 0 ELSE kept END AS silver_rows, dropped_rows, flagged_rows,
       gold_rows, gold_revenue, aborted
FROM a JOIN g USING (week_start)
"""

ORDER_BACKFILL_SQL = """
WITH s AS (
  SELECT customer_id, region, amount, CASE WHEN upper(trim(region, ' ')) IN ('APAC', 'EMEA', 'AMER', 'LATAM')
         THEN upper(trim(region, ' ')) ELSE region END AS corrected
  FROM order_feed WHERE status = 'COMPLETED' AND amount > 0),
u AS (
  SELECT customer_id, region, 1 AS b, 0 AS a, amount AS rb, 0.0 AS ra FROM s
  UNION ALL SELECT customer_id, corrected, 0, 1, 0.0, amount FROM s)
SELECT customer_id, region, SUM(b) AS orders_before, SUM(a) AS orders_after, SUM(rb) AS revenue_before, SUM(ra) AS revenue_after
FROM u GROUP BY customer_id, region HAVING SUM(b) <> SUM(a)
"""
