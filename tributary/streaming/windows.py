"""Tumbling-window totals on a stream, with late rows judged at their arrival.

A row is late when its window's end plus the delay is at or before its arrival time.
This depends on the row alone, so totals are the same however arrivals are cut into
micro-batches.  Late rows add nothing to a total, but their event time still counts
towards the watermark.

``withWatermark`` bounds the state: a window is emitted once, when the watermark (the
greatest event time seen less the delay) reaches its end, and its state is dropped then.
The stream must be read in order of arrival, and no event may arrive before it happens;
the watermark then never passes the window of a row that is not late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.streaming.append import append_stream
from tributary.streaming.fanout import per_batch_counts


def is_late(time_col: str, arrival_col: str, length_s: int = 30, delay_s: int = 60) -> Column:
    """Whether a row's window had been closed for ``delay_s`` seconds when it arrived."""
    second = F.unix_seconds(time_col)
    end = F.timestamp_seconds(second - F.pmod(second, F.lit(length_s)) + F.lit(length_s + delay_s))
    return end <= F.col(arrival_col)


def windowed_totals(
    events: DataFrame,
    time_col: str = "event_time",
    arrival_col: str = "arrived_at",
    key: str = "user_id",
    amount: str = "amount",
    length_s: int = 30,
    delay_s: int = 60,
) -> DataFrame:
    """(window, key, total_amount) of the closed windows that hold a row in time."""
    timely = ~is_late(time_col, arrival_col, length_s, delay_s)
    return (
        events.withColumn("_timely", timely)
        .withWatermark(time_col, f"{delay_s} seconds")
        .groupBy(F.window(time_col, f"{length_s} seconds").alias("window"), key)
        .agg(F.sum(F.when(F.col("_timely"), F.col(amount))).alias("total_amount"), F.count_if("_timely").alias("_rows"))
        .filter("_rows > 0")
        .drop("_rows")
    )


def run_windowed_totals(spark: SparkSession, events: DataFrame, table_path: str, checkpoint: str, **columns) -> DataFrame:
    """Drain the stream into an append-only table of closed windows.

    ``columns`` go to ``windowed_totals``.  A later run on the same checkpoint goes on
    from the open windows that this one leaves.
    """
    append_stream(windowed_totals(events, **columns), table_path, checkpoint)
    return spark.read.parquet(table_path)


def count_late_rows(spark: SparkSession, events: DataFrame, counts_path: str, checkpoint: str,
                    time_col: str = "event_time", arrival_col: str = "arrived_at") -> DataFrame:
    """One row: rows read, rows late, and rows that count, over all runs of the stream."""
    judged = events.withColumn("late", is_late(time_col, arrival_col))
    counts = per_batch_counts(spark, judged, ["late"], counts_path, checkpoint)
    late = F.coalesce(F.sum(F.when(F.col("late"), F.col("row_count"))), F.lit(0))
    read = F.coalesce(F.sum("row_count"), F.lit(0))
    return counts.agg(read.alias("rows_read"), late.alias("rows_late"), (read - late).alias("rows_counted"))
