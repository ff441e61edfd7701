"""Revenue summaries: grouped sums, counts, ratios and tiers.

Each is a single ``groupBy().agg()``: Spark aggregates map-side first, so a hot
customer is pre-summed inside every task before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.columns import TIER_THRESHOLDS, tier
from tributary.operators.ordering import with_running_sums


def grouped_revenue(
    df: DataFrame,
    keys: Sequence[str] = ("customer_id", "region"),
    amount: str = "amount",
    counted: str = "order_id",
) -> DataFrame:
    """Sum of amount, count of non-null ``counted`` and their ratio per group.

    The ratio is ``sum / count`` (NULL when the count is 0), which is not the
    mean of amount when some amounts are NULL: those rows count in the
    denominator only.
    """
    return (
        df.groupBy(*keys)
        .agg(
            F.sum(amount).alias("total_revenue"),
            F.count(counted).alias("total_orders"),
        )
        .withColumn("avg_order_value", F.try_divide(F.col("total_revenue"), F.col("total_orders")))
    )


def with_tier(df: DataFrame, total: str = "total_revenue", name: str = "customer_tier",
              thresholds: Sequence[tuple[str, float]] = TIER_THRESHOLDS) -> DataFrame:
    """Add the tier band of a total."""
    return df.withColumn(name, tier(total, thresholds))


def gold_summary(silver: DataFrame, now: Column | None = None) -> DataFrame:
    """Per customer and region: revenue, order count, average and tier, stamped."""
    now = F.current_timestamp() if now is None else now
    g = with_tier(grouped_revenue(silver))
    return g.select(
        F.col("customer_id").cast("int").alias("customer_id"),
        "region",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("avg_order_value").cast("double").alias("avg_order_value"),
        "customer_tier",
        now.alias("gold_computed_at"),
    )


def customer_tiers(silver: DataFrame) -> DataFrame:
    """Total revenue and tier per customer over all regions."""
    return with_tier(
        silver.groupBy("customer_id").agg(F.sum("amount").alias("total_revenue"))
    ).select("customer_id", "total_revenue", "customer_tier")


def tier_upgrades(orders: DataFrame, time_col: str = "order_time", num_segments: int | None = None) -> DataFrame:
    """When each customer's growing revenue first passed the threshold of each tier.

    ``orders`` have positive amounts.  Orders of one instant are summed first, so they count
    together; a customer with very many orders is split over several tasks.
    """
    instants = orders.groupBy("customer_id", time_col).agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    grown = with_running_sums(instants, ["customer_id"], [time_col], ["revenue", "orders"], num_segments)
    grown = grown.withColumn("revenue", F.round("revenue", 2))
    reached = F.struct(F.col(time_col).alias("reached_at"), "revenue", "orders")
    firsts = grown.groupBy("customer_id").agg(
        *[F.min(F.when(F.col("revenue") > above, reached)).alias(name) for name, above in TIER_THRESHOLDS])
    tiers = [F.struct(F.lit(name).alias("customer_tier"), F.col(name).alias("_first")) for name, _ in TIER_THRESHOLDS]
    return firsts.select("customer_id", F.inline(F.array(*tiers))).filter("_first IS NOT NULL").select(
        "customer_id", "customer_tier", "_first.*")


def tier_summary(gold: DataFrame) -> DataFrame:
    """Groups and revenue per tier of a gold summary."""
    return gold.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def region_totals(df: DataFrame, region: str) -> DataFrame:
    """Row count and revenue of one region through a parameterised SQL query.

    The region is bound as a named parameter, never spliced into the text;
    the filter still reaches the Parquet scan.
    """
    spark = df.sparkSession
    return spark.sql(
        "SELECT region, COUNT(*) AS orders, SUM(amount) AS revenue "
        "FROM {t} WHERE region = :region GROUP BY region",
        args={"region": region},
        t=df,
    )
