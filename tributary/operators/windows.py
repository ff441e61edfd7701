"""Event-time window totals, the same plan in batch and in streaming.

Windows are ``[start, start + length)``, aligned to the epoch.  The sum is a
grouped aggregate on (window, key), combined map-side, so a hot user costs
one partial row per task and window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def windowed_sum(df: DataFrame, time_col: str, key: str, amount: str, length: str = "30 seconds",
                 name: str = "total_amount") -> DataFrame:
    """Sum of ``amount`` per key and tumbling window of ``length``."""
    return df.groupBy(F.window(time_col, length).alias("window"), key).agg(F.sum(amount).alias(name))
