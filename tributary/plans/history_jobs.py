"""Jobs over the account change table: as-of reads, history, retention,
change feeds, restore and audited deletes.

The change table has one row per account and committed version in which the
account changed (key ``account_id``, payload ``balance`` and ``status``).
Jobs that commit a new version first create their own copy of the table in
the run folder (partitioned by ``_version``) and append to that copy; the
input is never written.
"""

from __future__ import annotations

import datetime as dt
import getpass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.columns import utc_timestamp
from tributary.operators import history as H
from tributary.plans.common import Run, read
from tributary.sources import tables

KEYS = ("account_id",)
VALUES = ("balance", "status")
HISTORY_COLUMNS = (
    "account_id", "balance", "status", "change_kind", "_version", "_commit_ts", "_deleted", "_operation", "_user",
)

# Default time for the as-of-timestamp read (UTC).
AS_OF_TIME = dt.datetime(2025, 3, 16, 12, 0, 0)


def account_history(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "account_history").select(*HISTORY_COLUMNS)


def middle_version(history: DataFrame) -> tuple[int, int, int]:
    lo, hi = H.version_range(history)
    return lo, (lo + hi) // 2, hi


def as_of_version(spark: SparkSession, root: str, v: int | None = None,
                  min_readable: int | None = None) -> DataFrame:
    """The accounts as they stood at version ``v`` (default: the middle version).

    Versions before the earliest readable one (the first version, or the one a
    retention run recorded) or after the latest raise ``HistoryError``.
    """
    hist = account_history(spark, root)
    lo, mid, hi = middle_version(hist)
    v = mid if v is None else v
    H.check_readable(v, lo if min_readable is None else max(lo, min_readable), hi)
    return H.snapshot(hist, KEYS, v, [*KEYS, *VALUES])


def as_of_timestamp(spark: SparkSession, root: str, ts: dt.datetime | None = None) -> DataFrame:
    """The accounts as they stood at a time: the greatest version committed by then."""
    hist = account_history(spark, root)
    v = H.version_at(hist, utc_timestamp(ts or AS_OF_TIME))
    return H.snapshot(hist, KEYS, v, [*KEYS, *VALUES]).withColumn("as_of_version", F.lit(v).cast("long"))


def table_history(spark: SparkSession, root: str) -> DataFrame:
    """Per version: time, operation, user and inserted/updated/deleted counts."""
    return H.summary(account_history(spark, root), KEYS)


def version_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live account count of the snapshot at every version."""
    return H.live_counts(account_history(spark, root), KEYS)


def retention_preview(spark: SparkSession, root: str, retain_hours: float = H.DEFAULT_RETAIN_HOURS) -> DataFrame:
    """History rows a retention run would discard; nothing is written."""
    hist = account_history(spark, root)
    cutoff = H.cutoff_of(hist, retain_hours)
    return H.with_expiry(hist, KEYS, cutoff).filter("_expires").select(
        "account_id", "_version", "_commit_ts", "_deleted"
    )


def expire_history(run: Run, hist: DataFrame, retain_hours: float = H.DEFAULT_RETAIN_HOURS,
                   name: str = "account_history") -> tuple[str, DataFrame]:
    """Write the rows a retention run keeps to a new table of the run, with the
    cutoff and the earliest readable version as table properties."""
    cutoff = H.cutoff_of(hist, retain_hours)
    min_version = H.min_readable_version(hist, cutoff)
    kept = H.with_expiry(hist, KEYS, cutoff).filter(~F.col("_expires")).drop("_expires")
    props = {H.CUTOFF_PROPERTY: cutoff.isoformat(), H.MIN_VERSION_PROPERTY: str(min_version)}
    out = run.publish(kept, name, "Account change table after retention.", props, partition_by=("_version",))
    return run.table(name), out


def retention_apply(spark: SparkSession, root: str, retain_hours: float = H.DEFAULT_RETAIN_HOURS) -> DataFrame:
    """Write the retained history to a new table and record the cutoff on it.

    As-of reads of that table check ``retention.minReadableVersion`` (see
    ``read_retained``) and reject versions committed before the cutoff.
    """
    run = Run(spark, "retention")
    _, kept = expire_history(run, account_history(spark, root), retain_hours)
    return kept.select(*HISTORY_COLUMNS).withColumn("_version", F.col("_version").cast("long"))


def read_retained(spark: SparkSession, table: str, v: int) -> DataFrame:
    """As-of read of a change table written by ``retention_apply``."""
    props = tables.properties(spark, table)
    hist = spark.table(table)
    lo, hi = H.version_range(hist)
    floor = int(props.get(H.MIN_VERSION_PROPERTY, lo))
    H.check_readable(v, max(lo, floor), hi)
    return H.snapshot(hist, KEYS, v, [*KEYS, *VALUES])


def change_feed(spark: SparkSession, root: str, v1: int | None = None, v2: int | None = None) -> DataFrame:
    """Row-level changes between two versions (default: the three versions
    after the one before the middle)."""
    hist = account_history(spark, root)
    _, mid, _ = middle_version(hist)
    v1 = mid - 1 if v1 is None else v1
    v2 = mid + 2 if v2 is None else v2
    return H.changes(hist, KEYS, VALUES, v1, v2)


def _own_copy(run: Run, hist: DataFrame) -> tuple[str, str]:
    """Create the job's own change table from the input, partitioned by version."""
    path = run.path("account_history")
    tables.replace(hist, path, partition_by=("_version",))
    name = run.table("account_history")
    tables.register(run.spark, name, path, "Account change table (one row per account and version).",
                    partitioned=True)
    return name, path


def restore_version(spark: SparkSession, root: str, n: int | None = None) -> DataFrame:
    """Commit a RESTORE version whose snapshot equals version ``n`` (default:
    the middle version); return its rows."""
    run = Run(spark, "restore")
    name, path = _own_copy(run, account_history(spark, root))
    hist = spark.table(name)
    lo, mid, hi = middle_version(hist)
    n = mid if n is None else n
    H.check_readable(n, lo, hi)
    rows = H.restore_rows(hist, KEYS, VALUES, n)
    new = H.stamp_version(rows, hi + 1, F.current_timestamp(), "RESTORE", getpass.getuser())
    tables.append(new.withColumn("change_kind", F.when(F.col("_deleted"), "DELETE").otherwise("UPDATE"))
                  .select(*HISTORY_COLUMNS), path, partition_by=("_version",))
    tables.refresh_partitions(spark, name)
    return spark.table(name).filter(F.col("_version") == hi + 1).select(
        "account_id", "balance", "status", "_deleted", F.col("_version").cast("long").alias("_version"), "_operation"
    )


def delete_audit(spark: SparkSession, root: str, user: str | None = None) -> DataFrame:
    """Delete every closed account of the latest snapshot as one DELETE commit,
    then report each DELETE commit: version, time, user and rows deleted."""
    run = Run(spark, "delete-audit")
    name, path = _own_copy(run, account_history(spark, root))
    hist = spark.table(name)
    _, hi = H.version_range(hist)
    closed = H.snapshot(hist, KEYS, None, [*KEYS, *VALUES]).filter(F.col("status") == "closed")
    tombstones = closed.select(
        *KEYS,
        F.lit(None).cast("double").alias("balance"),
        F.lit(None).cast("string").alias("status"),
        F.lit("DELETE").alias("change_kind"),
        F.lit(True).alias("_deleted"),
    )
    new = H.stamp_version(tombstones, hi + 1, F.current_timestamp(), "DELETE", user or getpass.getuser())
    tables.append(new.select(*HISTORY_COLUMNS), path, partition_by=("_version",))
    tables.refresh_partitions(spark, name)
    audit = spark.table(name).filter(F.col("_operation") == "DELETE")
    return audit.groupBy(F.col("_version").cast("long").alias("version")).agg(
        F.max("_commit_ts").alias("timestamp"),
        F.max("_user").alias("user_name"),
        F.count_if("_deleted").alias("rows_deleted"),
    )


# Reference SQL over the input tables (views named as the tables).
_MID = "(SELECT (MIN(_version) + MAX(_version)) // 2 FROM account_history)"

AS_OF_VERSION_SQL = f"""
SELECT account_id, balance, status FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
  FROM account_history WHERE _version <= {_MID}) WHERE rn = 1 AND NOT _deleted
"""

AS_OF_TIMESTAMP_SQL = """
WITH v AS (SELECT MAX(_version) AS v FROM account_history
           WHERE _commit_ts <= TIMESTAMPTZ '2025-03-16 12:00:00+00')
SELECT account_id, balance, status, v.v AS as_of_version FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
  FROM account_history, v WHERE _version <= v.v) r, v WHERE rn = 1 AND NOT _deleted
"""

TABLE_HISTORY_SQL = """
WITH p AS (SELECT *, LAG(_deleted) OVER (PARTITION BY account_id ORDER BY _version) AS prev_deleted
           FROM account_history)
SELECT _version AS version, MAX(_commit_ts) AS timestamp, MAX(_operation) AS operation,
       MAX(_user) AS user_name, COUNT(*) AS num_output_rows,
       COUNT(*) FILTER (WHERE NOT _deleted AND (prev_deleted IS NULL OR prev_deleted)) AS num_inserted,
       COUNT(*) FILTER (WHERE NOT _deleted AND prev_deleted = FALSE) AS num_updated,
       COUNT(*) FILTER (WHERE _deleted) AS num_deleted
FROM p GROUP BY _version
"""

VERSION_ROW_COUNTS_SQL = """
WITH v AS (SELECT DISTINCT _version AS version FROM account_history)
SELECT v.version, (
  SELECT COUNT(*) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
    FROM account_history h WHERE h._version <= v.version) r
  WHERE rn = 1 AND NOT _deleted) AS live_rows
FROM v
"""

_EXPIRY = """
WITH c AS (SELECT MAX(_commit_ts) - INTERVAL 168 HOUR AS cutoff FROM account_history),
e AS (SELECT h.*, LEAD(_commit_ts) OVER (PARTITION BY account_id ORDER BY _version) <= c.cutoff AS expires
      FROM account_history h, c)
"""

RETENTION_PREVIEW_SQL = _EXPIRY + "SELECT account_id, _version, _commit_ts, _deleted FROM e WHERE expires"

RETENTION_APPLY_SQL = _EXPIRY + """
SELECT account_id, balance, status, change_kind, _version, _commit_ts, _deleted, _operation, _user
FROM e WHERE expires IS NOT TRUE
"""

CHANGE_FEED_SQL = f"""
WITH p AS (
  SELECT *, LAG(_deleted) OVER w AS p_del, LAG(balance) OVER w AS p_bal, LAG(status) OVER w AS p_st
  FROM account_history WINDOW w AS (PARTITION BY account_id ORDER BY _version)),
r AS (SELECT * FROM p WHERE _version > {_MID} - 1 AND _version <= {_MID} + 2)
SELECT account_id, p_bal AS balance, p_st AS status, 'delete' AS change_type, _version, _commit_ts
FROM r WHERE _deleted
UNION ALL
SELECT account_id, balance, status, 'insert', _version, _commit_ts
FROM r WHERE NOT _deleted AND (p_del IS NULL OR p_del)
UNION ALL
SELECT account_id, p_bal, p_st, 'update_preimage', _version, _commit_ts
FROM r WHERE NOT _deleted AND p_del = FALSE
UNION ALL
SELECT account_id, balance, status, 'update_postimage', _version, _commit_ts
FROM r WHERE NOT _deleted AND p_del = FALSE
"""

RESTORE_VERSION_SQL = f"""
WITH s AS (
  SELECT account_id, balance, status, _version, _deleted,
         ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
  FROM account_history WHERE _version <= {_MID}),
n AS (SELECT account_id, balance, status FROM s WHERE rn = 1 AND NOT _deleted),
c AS (SELECT account_id, balance, status FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY _version DESC) AS rn
        FROM account_history) WHERE rn = 1 AND NOT _deleted),
top AS (SELECT MAX(_version) + 1 AS v FROM account_history)
SELECT n.account_id, n.balance, n.status, FALSE AS _deleted, top.v AS _version, 'RESTORE' AS _operation
FROM n LEFT JOIN c ON n.account_id = c.account_id, top
WHERE c.account_id IS NULL OR n.balance IS DISTINCT FROM c.balance OR n.status IS DISTINCT FROM c.status
UNION ALL
SELECT c.account_id, NULL, NULL, TRUE, top.v, 'RESTORE'
FROM c LEFT JOIN n ON n.account_id = c.account_id, top WHERE n.account_id IS NULL
"""
