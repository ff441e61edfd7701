"""Batch jobs over the raw order feed: quality gates, gold summary, tiers.

Silver rows are the raw orders whose status is exactly COMPLETED, checked by
three stacked rules: a fail rule on the order id, a drop rule on the amount
and a warn rule on the region.  Gold is rebuilt from all of silver each run.
Each job takes the folder holding the input tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tributary.functions.columns import is_completed, utc_date
from tributary.operators import quality, revenue
from tributary.operators.dedupe import first_landed
from tributary.plans.common import Run, read
from tributary.sources import tables

log = logging.getLogger(__name__)

GOLD_COMMENT = "Per customer and region revenue summary with tiers, rebuilt from silver on each run."
SILVER_COMMENT = "Validated completed orders; quality rules enforced."
BRONZE_COMMENT = "Every raw order row as landed, bad and repeated rows included."

ORDER_COLUMNS = (
    "order_id", "order_time", "customer_id", "amount", "region", "status", "source_file", "landed_at",
)


def completed_orders(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly COMPLETED; pushed down to the scan."""
    return orders.filter(is_completed("status"))


def silver_rows(orders: DataFrame, rules=quality.ORDER_RULES) -> tuple[DataFrame, dict[str, int]]:
    """Validated silver rows (status dropped) and the failure count per rule.

    Raises ``ExpectationFailed`` before returning when the fail rule fires.
    """
    completed = completed_orders(orders)
    kept, counts = quality.enforce(completed, rules)
    return kept.drop("status"), counts


def gold_customer_revenue(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Rebuild the tiered per-customer, per-region revenue summary from silver.

    One pass over the orders both counts rule failures (an ``Observation`` on
    the completed rows, before any drop) and writes the new gold folder, which is
    then published as the gold table, tagged ``quality=gold``.  Orders without an
    id add to the revenue but not to the number of orders.  With a lasting ``schema`` each
    run replaces its gold table.
    """
    run = Run(spark, "gold", schema)
    rules = quality.ORDER_RULES
    observed = Observation("order rules")
    completed = completed_orders(read(spark, root, "order_feed"))
    checked = completed.observe(observed, *[F.count_if(~r.ok()).alias(r.name) for r in rules])
    gold = revenue.gold_summary(quality.keep_passing(checked, rules).drop("status"))
    path = run.path("gold_customer_revenue")
    tables.replace(gold, path)
    counts = {r.name: int(observed.get[r.name]) for r in rules}
    log.info("silver rule failures: %s", counts)
    tables.register(spark, run.table("gold_customer_revenue"), path, GOLD_COMMENT, {"quality": "gold"})
    return spark.table(run.table("gold_customer_revenue"))


def gold_tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Groups and revenue per customer tier of the gold summary."""
    return revenue.tier_summary(gold_customer_revenue(spark, root))


def revenue_tier(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's total completed revenue over all regions, banded into tiers."""
    orders = completed_orders(read(spark, root, "order_feed"))
    silver = quality.keep_passing(orders, [quality.rule_named(quality.ORDER_RULES, "amount must be positive")])
    return revenue.customer_tiers(silver)


def tier_upgrades(spark: SparkSession, root: str) -> DataFrame:
    """When each customer's completed-order revenue first reached each tier."""
    orders = completed_orders(read(spark, root, "order_feed")).filter("amount > 0")
    return revenue.tier_upgrades(orders)


def flagged_orders(spark: SparkSession, root: str) -> tuple[DataFrame, Observation]:
    """Completed orders with a ``violated`` flag for unknown regions, and an
    ``Observation`` that holds the violation count once the rows are computed."""
    rule = quality.rule_named(quality.ORDER_RULES, "region is known")
    rows = completed_orders(read(spark, root, "order_feed"))
    flagged = quality.flag(rows, rule).select(
        "order_id", "customer_id", "amount", "region", "source_file", "violated"
    )
    observed = Observation(rule.name)
    return flagged.observe(observed, F.count_if("violated").alias("failed")), observed


def expect_warn(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders with a flag for unknown regions; every row kept.

    The violation count is reported through the ``Observation`` of
    ``flagged_orders``, filled when the rows are computed.
    """
    return flagged_orders(spark, root)[0]


def kept_orders(spark: SparkSession, root: str) -> tuple[DataFrame, Observation]:
    """Completed orders whose amount is positive, and an ``Observation`` holding
    the number removed.  It sits after the status filter, so that filter
    still reaches the scan."""
    rule = quality.rule_named(quality.ORDER_RULES, "amount must be positive")
    rows = completed_orders(read(spark, root, "order_feed"))
    observed = Observation(rule.name)
    checked = rows.observe(observed, F.count_if(~rule.ok()).alias("dropped"))
    kept = checked.filter(rule.ok()).select(
        "order_id", "order_time", "customer_id", "amount", "region", "source_file", "landed_at"
    )
    return kept, observed


def expect_drop(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders without the ones whose amount is not positive."""
    return kept_orders(spark, root)[0]


def expect_fail(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """One row for the order-id rule: failures and whether the run aborts.

    The row is published as table ``order_id_check`` of ``schema`` (by default a new one).
    When the run aborts, ``ExpectationFailed`` is raised after that, so nothing else is
    written.
    """
    run = Run(spark, "order-id-check", schema)
    rule = quality.rule_named(quality.ORDER_RULES, "order_id must not be null")
    rows = completed_orders(read(spark, root, "order_feed"))
    failed = quality.count_failures(rows, [rule])[rule.name]
    report = spark.createDataFrame(
        [(rule.name, failed, failed > 0)], "rule string, failed bigint, aborted boolean"
    )
    report = run.publish(report, "order_id_check", "Orders without an id, and whether they stopped the last run.")
    if failed > 0:
        log.error("rule %r failed on %d rows; aborting; see %s", rule.name, failed, run.table("order_id_check"))
        raise quality.ExpectationFailed(rule.name, failed)
    return report


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed counts per rule over the completed orders (one pass)."""
    rows = completed_orders(read(spark, root, "order_feed"))
    return quality.metrics(rows, quality.ORDER_RULES).select("rule", "action", "passed", "failed")


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Rows processed and violations per landing date and rule.

    A landing date (UTC) is one run.  All runs are counted in one grouped
    aggregate and appended to the trend table with their run id.
    """
    run = Run(spark, "quality-trend")
    rows = completed_orders(read(spark, root, "order_feed")).withColumn("run_date", utc_date("landed_at"))
    trend = quality.metrics(rows, quality.ORDER_RULES, group_by=["run_date"]).select(
        F.date_format("run_date", "yyyy-MM-dd").alias("run_id"),
        "run_date", "rule", "rows_processed", "failed",
    )
    path = run.path("quality_trend")
    trend.write.mode("append").partitionBy("run_id").parquet(path)
    return spark.read.parquet(path).select("run_date", "rule", "rows_processed", "failed")


def deduplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-null order id (its first landed copy); null ids pass."""
    return first_landed(read(spark, root, "order_feed"))


def late_order_landings(spark: SparkSession, root: str, late_after_s: int = 3600) -> DataFrame:
    """Per UTC landing date: rows landed, rows that landed more than
    ``late_after_s`` seconds after the order was placed, and the longest delay.

    Late landings are what a watermark on order time would drop; this report
    sizes them per day.  One grouped aggregate, combined map-side.
    """
    orders = read(spark, root, "order_feed")
    delay = F.unix_micros("landed_at") - F.unix_micros("order_time")
    return orders.groupBy(utc_date("landed_at").alias("landing_date")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count_if(delay > F.lit(late_after_s * 1_000_000)).alias("rows_late"),
        (F.max(delay) / F.lit(1_000_000.0)).alias("max_delay_s"),
    )


def micro_batch_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per landed file of the order feed."""
    orders = read(spark, root, "order_feed")
    return orders.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))


# Reference SQL over the input tables (views named as the tables), stating
# what the deterministic order queries return.
COMPLETED_ORDERS_SQL = "SELECT * FROM order_feed WHERE status = 'COMPLETED'"

EXPECT_WARN_SQL = """
SELECT order_id, customer_id, amount, region, source_file,
       COALESCE(region IN ('APAC', 'EMEA', 'AMER', 'LATAM'), FALSE) = FALSE AS violated
FROM order_feed WHERE status = 'COMPLETED'
"""

EXPECT_DROP_SQL = """
SELECT order_id, order_time, customer_id, amount, region, source_file, landed_at
FROM order_feed WHERE status = 'COMPLETED' AND amount > 0
"""

EXPECT_FAIL_SQL = """
SELECT 'order_id must not be null' AS rule, COUNT(*) FILTER (WHERE order_id IS NULL) AS failed,
       COUNT(*) FILTER (WHERE order_id IS NULL) > 0 AS aborted
FROM order_feed WHERE status = 'COMPLETED'
"""

EXPECTATION_METRICS_SQL = """
WITH c AS (SELECT * FROM order_feed WHERE status = 'COMPLETED'),
f AS (
  SELECT 'order_id must not be null' AS rule, 'fail' AS action, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE order_id IS NULL) AS failed FROM c
  UNION ALL
  SELECT 'amount must be positive', 'drop', COUNT(*),
         COUNT(*) FILTER (WHERE NOT COALESCE(amount > 0, FALSE)) FROM c
  UNION ALL
  SELECT 'region is known', 'warn', COUNT(*),
         COUNT(*) FILTER (WHERE NOT COALESCE(region IN ('APAC', 'EMEA', 'AMER', 'LATAM'), FALSE)) FROM c)
SELECT rule, action, n - failed AS passed, failed FROM f
"""

QUALITY_TREND_SQL = """
WITH c AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS run_date
           FROM order_feed WHERE status = 'COMPLETED')
SELECT run_date, 'order_id must not be null' AS rule, COUNT(*) AS rows_processed,
       COUNT(*) FILTER (WHERE order_id IS NULL) AS failed FROM c GROUP BY run_date
UNION ALL
SELECT run_date, 'amount must be positive', COUNT(*),
       COUNT(*) FILTER (WHERE NOT COALESCE(amount > 0, FALSE)) FROM c GROUP BY run_date
UNION ALL
SELECT run_date, 'region is known', COUNT(*),
       COUNT(*) FILTER (WHERE NOT COALESCE(region IN ('APAC', 'EMEA', 'AMER', 'LATAM'), FALSE))
FROM c GROUP BY run_date
"""

GOLD_SUMMARY_SQL = """
SELECT customer_id, region, SUM(amount) AS total_revenue, COUNT(order_id) AS total_orders,
       SUM(amount) / NULLIF(COUNT(order_id), 0) AS avg_order_value,
       CASE WHEN SUM(amount) > 5000 THEN 'PLATINUM' WHEN SUM(amount) > 2000 THEN 'GOLD'
            WHEN SUM(amount) > 500 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier
FROM order_feed WHERE status = 'COMPLETED' AND amount > 0
GROUP BY customer_id, region
"""

GOLD_TIER_SUMMARY_SQL = f"""
SELECT customer_tier, COUNT(*) AS groups, SUM(total_revenue) AS total_revenue
FROM ({GOLD_SUMMARY_SQL}) g GROUP BY customer_tier
"""

REVENUE_TIER_SQL = """
SELECT customer_id, SUM(amount) AS total_revenue,
       CASE WHEN SUM(amount) > 5000 THEN 'PLATINUM' WHEN SUM(amount) > 2000 THEN 'GOLD'
            WHEN SUM(amount) > 500 THEN 'SILVER' ELSE 'STANDARD' END AS customer_tier
FROM order_feed WHERE status = 'COMPLETED' AND amount > 0
GROUP BY customer_id
"""

TIER_UPGRADES_SQL = """
WITH i AS (SELECT customer_id, order_time, SUM(amount) AS amount, COUNT(*) AS n FROM order_feed
           WHERE status = 'COMPLETED' AND amount > 0 GROUP BY customer_id, order_time),
g AS (SELECT customer_id, order_time, ROUND(SUM(amount) OVER w, 2) AS revenue, SUM(n) OVER w AS orders
      FROM i WINDOW w AS (PARTITION BY customer_id ORDER BY order_time)),
t(customer_tier, above) AS (VALUES ('SILVER', 500), ('GOLD', 2000), ('PLATINUM', 5000))
SELECT customer_id, customer_tier, order_time AS reached_at, revenue, CAST(orders AS BIGINT) AS orders
FROM g JOIN t ON revenue > above
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id, customer_tier ORDER BY order_time) = 1
"""

DEDUPLICATE_ORDERS_SQL = """
SELECT order_id, order_time, customer_id, amount, region, status, source_file, landed_at
FROM (SELECT *, ROW_NUMBER() OVER (
        PARTITION BY order_id ORDER BY landed_at, order_time NULLS FIRST, customer_id NULLS FIRST,
        amount NULLS FIRST, region NULLS FIRST, status NULLS FIRST, source_file NULLS FIRST) AS rn
      FROM order_feed WHERE order_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT order_id, order_time, customer_id, amount, region, status, source_file, landed_at
FROM order_feed WHERE order_id IS NULL
"""

LATE_ORDER_LANDINGS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, COUNT(*) AS rows_landed,
       COUNT(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(order_time) > 3600000000) AS rows_late,
       MAX(epoch_us(landed_at) - epoch_us(order_time)) / 1000000.0 AS max_delay_s
FROM order_feed GROUP BY 1
"""

MICRO_BATCH_ROW_COUNTS_SQL = "SELECT source_file, COUNT(*) AS row_count FROM order_feed GROUP BY source_file"
