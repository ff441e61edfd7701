"""Queries over a change table: as-of reads, history, change feeds, retention.

A change table is ordinary data: key and payload columns plus ``_version``
(commit number from 0), ``_commit_ts`` (rising with the version),
``_deleted`` (tombstone), ``_operation`` and ``_user``.  There is at most one
row per key and version, so a key holds at most one row per commit: per-key
windows here are bounded by the number of versions, not by the data size.

The snapshot at version ``v`` is, for each key, its row with the greatest
version ``<= v``, unless that row is a tombstone.  It is a grouped ``max`` of
a struct led by the version, combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION = "_version"
COMMIT_TS = "_commit_ts"
DELETED = "_deleted"
OPERATION = "_operation"
USER = "_user"
META = (VERSION, COMMIT_TS, DELETED, OPERATION, USER)

# Table properties a retention run leaves on the table it writes.
CUTOFF_PROPERTY = "retention.cutoff"
MIN_VERSION_PROPERTY = "retention.minReadableVersion"

DEFAULT_RETAIN_HOURS = 168


class HistoryError(ValueError):
    """An as-of read outside the readable versions of a change table."""


def payload_columns(history: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> list[str]:
    skip = set(keys) | set(META) | set(extra)
    return [c for c in history.columns if c not in skip]


def version_range(history: DataFrame) -> tuple[int, int]:
    """Smallest and greatest version (one aggregate row to the driver)."""
    row = history.agg(F.min(VERSION).alias("lo"), F.max(VERSION).alias("hi")).first()
    if row["lo"] is None:
        raise HistoryError("the change table is empty")
    return int(row["lo"]), int(row["hi"])


def check_readable(v: int, earliest: int, latest: int) -> None:
    if v < earliest:
        raise HistoryError(f"version {v} is before the earliest readable version {earliest}")
    if v > latest:
        raise HistoryError(f"version {v} is after the latest version {latest}")


def version_at(history: DataFrame, ts: dt.datetime | Column) -> int:
    """The greatest version committed at or before ``ts``."""
    ts_col = ts if isinstance(ts, Column) else F.lit(ts)
    row = history.filter(F.col(COMMIT_TS) <= ts_col).agg(F.max(VERSION).alias("v")).first()
    if row["v"] is None:
        raise HistoryError(f"{ts} is before the first commit")
    return int(row["v"])


def latest_rows(history: DataFrame, keys: Sequence[str], v: int | None = None) -> DataFrame:
    """Each key's newest row at or before version ``v`` (tombstones included)."""
    payload = payload_columns(history, keys)
    rows = history if v is None else history.filter(F.col(VERSION) <= F.lit(v))
    packed = F.struct(
        F.col(VERSION).alias(VERSION), F.col(DELETED).alias(DELETED), *[F.col(c) for c in payload]
    )
    return rows.groupBy(*keys).agg(F.max(packed).alias("_row")).select(*keys, "_row.*")


def snapshot(history: DataFrame, keys: Sequence[str], v: int | None = None,
             columns: Sequence[str] | None = None) -> DataFrame:
    """The table as it stood at version ``v`` (the latest when None)."""
    live = latest_rows(history, keys, v).filter(~F.col(DELETED))
    cols = list(columns) if columns is not None else [*keys, *payload_columns(history, keys, ("change_kind",))]
    return live.select(*cols)


def with_previous(history: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``_prev``: the key's row at its greatest smaller version, as a struct
    of ``_deleted`` and ``values`` (NULL when there is none)."""
    w = Window.partitionBy(*keys).orderBy(VERSION)
    packed = F.struct(F.col(DELETED).alias(DELETED), *[F.col(v).alias(v) for v in values])
    return history.withColumn("_prev", F.lag(packed).over(w))


def recent_with_previous(history: DataFrame, keys: Sequence[str], values: Sequence[str], after: int, until: int | None = None) -> DataFrame:
    """``with_previous`` for the versions in (``after``, ``until``] only.

    Of the older history, only the keys that changed since are looked at, and each brings
    its latest row alone; so the sort covers the new versions, not all of them.
    """
    columns = [*keys, VERSION, COMMIT_TS, DELETED, *values]
    recent = history.filter(F.col(VERSION) > after)
    if until is not None:
        recent = recent.filter(F.col(VERSION) <= until)
    recent = recent.select(*columns)
    older = history.filter(F.col(VERSION) <= after).join(recent.select(*keys).distinct(), list(keys), "left_semi")
    packed = F.struct(*[F.col(c) for c in columns if c not in keys])
    start = older.groupBy(*keys).agg(F.max(packed).alias("_row")).select(*keys, "_row.*")
    return with_previous(start.unionByName(recent), keys, values).filter(F.col(VERSION) > after)


def summary(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per version: commit time, operation, user and row-change counts."""
    prev = with_previous(history, keys, [])
    live = ~F.col(DELETED)
    had_live_prev = F.coalesce(~F.col(f"_prev.{DELETED}"), F.lit(False))
    return prev.groupBy(VERSION).agg(
        F.max(COMMIT_TS).alias("timestamp"),
        F.max(OPERATION).alias("operation"),
        F.max(USER).alias("user_name"),
        F.count(F.lit(1)).alias("num_output_rows"),
        F.count_if(live & ~had_live_prev).alias("num_inserted"),
        F.count_if(live & had_live_prev).alias("num_updated"),
        F.count_if(~live).alias("num_deleted"),
    ).withColumnRenamed(VERSION, "version")


def retention_cutoff(history: DataFrame, retain_hours: float = DEFAULT_RETAIN_HOURS) -> Column:
    """Greatest commit time minus the retention period, as a one-row column source."""
    return F.max(COMMIT_TS) - F.make_dt_interval(secs=F.lit(retain_hours * 3600.0))


def cutoff_of(history: DataFrame, retain_hours: float = DEFAULT_RETAIN_HOURS) -> dt.datetime:
    return history.agg(retention_cutoff(history, retain_hours).alias("c")).first()["c"]


def with_expiry(history: DataFrame, keys: Sequence[str], cutoff: dt.datetime) -> DataFrame:
    """Add ``_expires``: the key has a later row committed at or before the cutoff.

    Commit times rise with versions, so checking the next row is enough.
    """
    w = Window.partitionBy(*keys).orderBy(VERSION)
    nxt = F.lead(COMMIT_TS).over(w)
    return history.withColumn("_expires", F.coalesce(nxt <= F.lit(cutoff), F.lit(False)))


def min_readable_version(history: DataFrame, cutoff: dt.datetime) -> int | None:
    """The first version committed at or after the cutoff."""
    row = history.filter(F.col(COMMIT_TS) >= F.lit(cutoff)).agg(F.min(VERSION).alias("v")).first()
    return None if row["v"] is None else int(row["v"])


def changes(history: DataFrame, keys: Sequence[str], values: Sequence[str], v1: int, v2: int) -> DataFrame:
    """Row-level changes in versions (v1, v2]: insert, delete, update pre/post images."""
    if not v1 < v2:
        raise HistoryError("the change feed needs v1 < v2")
    prev = recent_with_previous(history, keys, values, v1, v2)
    prev_live = F.coalesce(~F.col(f"_prev.{DELETED}"), F.lit(False))
    own = F.struct(*[F.col(v).alias(v) for v in values])
    before = F.struct(*[F.col(f"_prev.{v}").alias(v) for v in values])
    def image(kind: str, img: Column) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), img.alias("img"))

    events = (
        F.when(F.col(DELETED), F.array(image("delete", before)))
        .when(~prev_live, F.array(image("insert", own)))
        .otherwise(F.array(image("update_preimage", before), image("update_postimage", own)))
    )
    out = prev.select(*keys, VERSION, COMMIT_TS, F.explode(events).alias("_c"))
    return out.select(
        *keys, *[F.col(f"_c.img.{v}").alias(v) for v in values],
        F.col("_c.change_type").alias("change_type"), VERSION, COMMIT_TS,
    )


def restore_rows(history: DataFrame, keys: Sequence[str], values: Sequence[str], n: int) -> DataFrame:
    """Rows that make the latest snapshot equal the snapshot at version ``n``.

    Keys whose values differ (NULL-safe) or that are missing now get a live row
    with the old values; keys present now but absent at ``n`` get a tombstone.
    Columns: keys, values, ``_deleted``.
    """
    then = snapshot(history, keys, n, [*keys, *values])
    now = snapshot(history, keys, None, [*keys, *values])
    t = then.select(*keys, F.struct(*values).alias("_then"))
    c = now.select(*keys, F.struct(*values).alias("_now"))
    both = t.join(c, on=list(keys), how="full_outer")
    differs = F.col("_then").isNotNull() & (F.col("_now").isNull() | ~F.col("_then").eqNullSafe(F.col("_now")))
    gone = F.col("_then").isNull()
    return both.filter(differs | gone).select(
        *keys,
        *[F.when(~gone, F.col(f"_then.{v}")).alias(v) for v in values],
        gone.alias(DELETED),
    )


def stamp_version(rows: DataFrame, version: int, commit_ts: Column, operation: str, user: str) -> DataFrame:
    """Give new rows the bookkeeping columns of one commit."""
    return rows.select(
        "*",
        F.lit(version).cast("long").alias(VERSION),
        commit_ts.alias(COMMIT_TS),
        F.lit(operation).alias(OPERATION),
        F.lit(user).alias(USER),
    )


def live_counts(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Live row count of the snapshot at every version.

    A live row at version ``a`` whose key next changes at version ``b`` counts
    for the versions in ``[a, b)``: +1 at ``a``, -1 at ``b``.  Summing those
    steps per version and taking a running total over the (few) versions gives
    every count from one pass over the history.
    """
    w = Window.partitionBy(*keys).orderBy(VERSION)
    marked = history.select(*keys, VERSION, DELETED, F.lead(VERSION).over(w).alias("_next"))
    live = marked.filter(~F.col(DELETED))
    steps = live.select(F.col(VERSION).alias("version"), F.lit(1).alias("d")).unionByName(
        live.filter(F.col("_next").isNotNull()).select(F.col("_next").alias("version"), F.lit(-1).alias("d"))
    )
    versions = history.select(F.col(VERSION).alias("version")).distinct()
    per_version = versions.join(steps.groupBy("version").agg(F.sum("d").alias("d")), "version", "left")
    # One row per version: an unpartitioned running total over that tiny table.
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_version.select(
        "version", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(running).cast("long").alias("live_rows")
    )
