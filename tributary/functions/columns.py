"""Column expressions shared by the order and change jobs.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and push down to the Parquet scan where they are filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales region codes an order may carry.
KNOWN_REGIONS = ("APAC", "EMEA", "AMER", "LATAM")

# Customer tiers by total revenue: strictly above each threshold, highest first.
TIER_THRESHOLDS = (("PLATINUM", 5000.0), ("GOLD", 2000.0), ("SILVER", 500.0))
DEFAULT_TIER = "STANDARD"

COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tier(total: str | Column, thresholds: Sequence[tuple[str, float]] = TIER_THRESHOLDS,
         default: str = DEFAULT_TIER) -> Column:
    """Band a total by the first threshold it strictly exceeds; NULL gets the default."""
    total = col_of(total)
    expr = None
    for label, bound in thresholds:
        cond = total > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_known_region(region: str | Column = "region") -> Column:
    """Region exactly one of the known codes; case and spaces matter, NULL stays NULL."""
    return col_of(region).isin(*KNOWN_REGIONS)


def is_completed(status: str | Column = "status") -> Column:
    """Status exactly COMPLETED (not 'completed', not padded)."""
    return col_of(status) == F.lit(COMPLETED)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal; naive datetimes are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = round(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))
