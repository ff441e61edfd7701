"""Batch jobs over the user activity table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.windows import windowed_sum
from tributary.plans.common import Run, read
from tributary.streaming.windows import is_late


def windowed_user_totals_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the sum of amount in 30-second event-time windows over the
    whole table; every row counts however late it arrived."""
    events = read(spark, root, "activity_stream")
    return windowed_sum(events, "event_time", "user_id", "amount").select("window", "user_id", "total_amount")


WINDOWED_USER_TOTALS_BATCH_SQL = """
SELECT {'start': time_bucket(INTERVAL 30 SECOND, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00'),
        'end': time_bucket(INTERVAL 30 SECOND, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') + INTERVAL 30 SECOND}
       AS window, user_id, SUM(amount) AS total_amount
FROM activity_stream GROUP BY ALL
"""


def late_window_corrections(spark: SparkSession, root: str) -> DataFrame:
    """The window totals that change when the rows the stream discarded as late are added.

    The job writes the corrected totals of all windows and returns those with late rows.
    Both totals come from the rows themselves, so a repeated job adds nothing twice.
    """
    events = read(spark, root, "activity_stream").withColumn("_late", is_late("event_time", "arrived_at"))
    totals = events.groupBy(F.window("event_time", "30 seconds").alias("window"), "user_id").agg(
        F.count_if("_late").alias("rows_late"),
        F.sum(F.when(~F.col("_late"), F.col("amount"))).alias("total_before"),
        F.sum("amount").alias("total_after"),
    )
    corrected = Run(spark, "late-corrections").publish(
        totals, "corrected_user_totals", "Totals per user and 30-second window, late rows included.")
    return corrected.filter("rows_late > 0")


LATE_WINDOW_CORRECTIONS_SQL = """
WITH e AS (
  SELECT *, time_bucket(INTERVAL 30 SECOND, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS start FROM activity_stream),
l AS (SELECT *, start + INTERVAL 90 SECOND <= arrived_at AS late FROM e)
SELECT {'start': start, 'end': start + INTERVAL 30 SECOND} AS window, user_id, COUNT(*) FILTER (WHERE late) AS rows_late,
       SUM(amount) FILTER (WHERE NOT late) AS total_before, SUM(amount) AS total_after
FROM l GROUP BY start, user_id HAVING COUNT(*) FILTER (WHERE late) > 0
"""


def stream_lag_by_hour(spark: SparkSession, root: str, delay_s: int = 60) -> DataFrame:
    """Per UTC hour of arrival: rows, the watermark and its lag, late rows and the busiest user.

    Rows are counted per hour and user first, combined map-side, so a busy user costs one
    row per task.  Only the hours themselves, one row each, meet in a single task, for the
    watermark that runs on from hour to hour.
    """
    events = read(spark, root, "activity_stream")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / 3600) * 3600)
    users = events.groupBy(hour.alias("hour"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_late("event_time", "arrived_at", delay_s=delay_s)).alias("late"),
        F.max("event_time").alias("newest"), F.max("arrived_at").alias("last"),
    )
    # The most rows first, then the lowest id.
    busiest = F.min(F.struct((-F.col("rows")).alias("rows"), "user_id"))
    hours = users.groupBy("hour").agg(
        F.sum("rows").alias("rows_arrived"), F.sum("late").alias("rows_late"),
        F.max("newest").alias("newest"), F.max("last").alias("last"), busiest.alias("busiest"),
    )
    so_far = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    watermark = F.max("newest").over(so_far) - F.make_dt_interval(secs=F.lit(float(delay_s)))
    return hours.withColumn("watermark", watermark).select(
        "hour", "rows_arrived", "watermark",
        ((F.unix_micros("last") - F.unix_micros("watermark")) / 1_000_000).alias("lag_seconds"),
        "rows_late", F.col("busiest.user_id").alias("busiest_user_id"), (-F.col("busiest.rows")).alias("busiest_user_rows"),
    )


STREAM_LAG_BY_HOUR_SQL = """
WITH e AS (
  SELECT *, date_trunc('hour', arrived_at) AS hour,
         time_bucket(INTERVAL 30 SECOND, event_time, TIMESTAMPTZ '1970-01-01 00:00:00+00')
         + INTERVAL 90 SECOND <= arrived_at AS late FROM activity_stream),
u AS (SELECT hour, user_id, COUNT(*) AS n,
             ROW_NUMBER() OVER (PARTITION BY hour ORDER BY COUNT(*) DESC, user_id) AS place FROM e GROUP BY hour, user_id),
h AS (SELECT hour, COUNT(*) AS rows_arrived, COUNT(*) FILTER (WHERE late) AS rows_late,
             MAX(event_time) AS newest, MAX(arrived_at) AS last FROM e GROUP BY hour),
w AS (SELECT *, MAX(newest) OVER (ORDER BY hour) - INTERVAL 1 MINUTE AS watermark FROM h)
SELECT w.hour, rows_arrived, watermark, (epoch_us(last) - epoch_us(watermark)) / 1000000.0 AS lag_seconds, rows_late,
       u.user_id AS busiest_user_id, u.n AS busiest_user_rows
FROM w JOIN u ON u.hour = w.hour AND u.place = 1
"""
