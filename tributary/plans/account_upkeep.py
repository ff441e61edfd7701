"""Nightly upkeep of one lasting account change table.

Each night adds the day's changes, merges small files and discards history older than the
retention period.  The versions that are past it are folded into one partition, which holds
the newest row of every account among them; later versions keep a partition each.  So only
expired rows go, no readable snapshot changes, and the number of partitions stays level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import history as H
from tributary.plans.common import Run
from tributary.plans.history_jobs import HISTORY_COLUMNS, KEYS, VALUES, account_history
from tributary.sources.run_tables import RUN, RunTable

COUNTS = ("version", "rows_added", "rows_discarded", "rows_kept", "live_accounts", "oldest_readable")
#: Commit time of the night's version, in microseconds.
COMMITTED = "committed_us"
HOUR = 3_600_000_000


def _run_name(version: int) -> str:
    return f"{version:012d}"


class AccountTable:
    """The lasting account table of one deployment, and the log of its upkeep."""

    def __init__(self, run: Run, schema: T.StructType, retain_hours: float = H.DEFAULT_RETAIN_HOURS):
        if retain_hours < 0:
            raise ValueError("the retention period cannot be negative")
        self.retained = int(retain_hours * HOUR)
        self.table = RunTable(run.spark, run.table("accounts"), run.path("accounts"), schema, "Account changes within retention.")
        self.log = RunTable(run.spark, run.table("account_upkeep_log"), run.path("log"),
                            T.StructType([T.StructField(c, T.LongType()) for c in (*COUNTS, COMMITTED)]), "What each night's upkeep did.")

    def history(self) -> DataFrame:
        """The stored rows."""
        return self.table.rows().drop(RUN)

    def as_of(self, version: int) -> DataFrame:
        """The accounts as they stood at ``version``; before the cutoff this is a ``HistoryError``."""
        last = self.log.rows().orderBy(F.desc("version")).first()
        if last is None:
            raise H.HistoryError("the account table is empty")
        H.check_readable(version, last["oldest_readable"], last["version"])
        return H.snapshot(self.history(), KEYS, version, [*KEYS, *VALUES])

    def upkeep(self, changes: DataFrame, version: int) -> None:
        """Add ``changes``, the rows of ``version``, and discard what has expired since.

        A night that the log has is left alone; one that failed on the way can be repeated.
        """
        # One row per night.
        nights = sorted(self.log.rows().select(*COUNTS, COMMITTED).collect())
        last = nights[-1] if nights else None
        if last and version <= last["version"]:
            return
        run = _run_name(version)
        self.table.write(run, changes)
        self.table.compact([run])
        now, before = ~F.col(H.DELETED), F.coalesce(~F.col(f"_prev.{H.DELETED}"), F.lit(False))
        added, opened, closed, committed = H.recent_with_previous(self.history(), KEYS, (), version - 1).agg(
            F.count(F.lit(1)), F.count_if(now & ~before), F.count_if(before & ~now), F.unix_micros(F.max(H.COMMIT_TS))).first()

        cutoff = committed - self.retained
        times = {n["version"]: n[COMMITTED] for n in nights} | {version: committed}
        self._fold([v for v, at in times.items() if at <= cutoff])
        kept = self.table.rows().count()
        line = (version, added, (last["rows_kept"] if last else 0) + added - kept, kept,
                (last["live_accounts"] if last else 0) + opened - closed, min(v for v, at in times.items() if at >= cutoff), committed)
        self.log.write_counts(run, line)

    def _fold(self, past: list[int]) -> None:
        """Keep each account's newest row of the versions ``past`` the cutoff, in one partition."""
        runs = [r for r in self.table.runs() if past and r <= _run_name(max(past))]
        if len(runs) > 1:
            rest = [c for c in self.table.columns if c not in (*KEYS, H.VERSION)]
            newest = F.max(F.struct(H.VERSION, *rest)).alias("_row")
            self.table.fold(runs, self.table.rows(until=runs[-1]).groupBy(*KEYS).agg(newest).select(*KEYS, "_row.*"))

    def catch_up(self, history: DataFrame) -> None:
        """One night for every version of ``history`` that the table has not had yet."""
        done = self.log.runs()
        after = int(done[-1]) if done else -1
        new = history.filter(F.col(H.VERSION) > after).select(F.col(H.VERSION).cast("long")).distinct()
        for version in sorted(r[0] for r in new.collect()):
            self.upkeep(history.filter(F.col(H.VERSION) == version), version)


def account_table_upkeep(spark: SparkSession, root: str, retain_hours: float = H.DEFAULT_RETAIN_HOURS,
                         schema: str | None = None) -> DataFrame:
    """What each night's upkeep of the account table added, discarded and kept."""
    history = account_history(spark, root).select(*HISTORY_COLUMNS)
    accounts = AccountTable(Run(spark, "account-upkeep", schema), history.schema, retain_hours)
    accounts.catch_up(history)
    return accounts.log.rows().select(*COUNTS)


# Reference SQL over the input tables (views named as the tables).
ACCOUNT_TABLE_UPKEEP_SQL = """
WITH v AS (SELECT version, ts - INTERVAL 168 HOUR AS cutoff, LAG(ts) OVER (ORDER BY version) - INTERVAL 168 HOUR AS last_cutoff, ts
           FROM (SELECT _version AS version, MAX(_commit_ts) AS ts FROM account_history GROUP BY 1)),
r AS (SELECT *, LEAD(_version) OVER w AS next_version, LEAD(_commit_ts) OVER w AS next_ts FROM account_history
      WINDOW w AS (PARTITION BY account_id ORDER BY _version))
SELECT version, COUNT(*) FILTER (WHERE _version = version) AS rows_added,
       COUNT(*) FILTER (WHERE next_ts <= cutoff AND (last_cutoff IS NULL OR next_ts > last_cutoff)) AS rows_discarded,
       COUNT(*) FILTER (WHERE next_ts IS NULL OR next_ts > cutoff) AS rows_kept,
       COUNT(*) FILTER (WHERE NOT _deleted AND (next_version IS NULL OR next_version > version)) AS live_accounts,
       (SELECT MIN(o.version) FROM v o WHERE o.ts >= v.cutoff) AS oldest_readable
FROM v JOIN r ON _version <= version GROUP BY version, cutoff
"""
