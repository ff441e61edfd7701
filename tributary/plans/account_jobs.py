"""Keeping a summary of the account table current, and recovering the table from a bad write."""

from __future__ import annotations

import getpass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import history as H
from tributary.plans.common import Run
from tributary.plans.history_jobs import HISTORY_COLUMNS, KEYS, VALUES, account_history
from tributary.sources import tables
from tributary.sources.run_tables import RunTable

SUMMARY_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("status", T.StringType()),
    T.StructField("commit_ts", T.TimestampType()), T.StructField("accounts", T.LongType()),
    T.StructField("with_balance", T.LongType()), T.StructField("total_balance", T.DoubleType()),
])
SUMS = ("accounts", "with_balance", "total_balance")


def status_steps(history: DataFrame, after: int) -> DataFrame:
    """What each version after ``after`` adds to every status and takes from it.

    A changed account leaves the status it had and joins the one it has now; a deleted one
    only leaves.
    """
    changed = H.recent_with_previous(history, KEYS, VALUES, after)

    def step(sign: int, status: str, balance: str):
        amount = F.coalesce(F.col(balance), F.lit(0.0))
        return F.struct(
            F.col(status).alias("status"), F.lit(sign).cast("long").alias("accounts"),
            F.when(F.col(balance).isNull(), 0).otherwise(sign).cast("long").alias("with_balance"),
            (sign * amount).alias("total_balance"),
        )

    joins = F.when(~F.col(H.DELETED), F.array(step(1, "status", "balance"))).otherwise(F.array())
    leaves = F.when(~F.col(f"_prev.{H.DELETED}"), F.array(step(-1, "_prev.status", "_prev.balance"))).otherwise(F.array())
    return changed.select(F.col(H.VERSION).alias("version"), F.explode(F.concat(joins, leaves)).alias("_step")).groupBy(
        "version", "_step.status").agg(*[F.sum(f"_step.{c}").alias(c) for c in SUMS])


def advance_summary(summary: RunTable, history: DataFrame) -> None:
    """Bring the summary of accounts and balances per status up to the latest version.

    Only changes since the last summarised version are read, and they are added to its
    totals.  Each call writes one run of the table, with a full summary for every new version.
    """
    done = summary.runs()
    after = int(done[-1]) if done else -1
    commits = history.filter(F.col(H.VERSION) > after).groupBy(F.col(H.VERSION).alias("version")).agg(
        F.max(H.COMMIT_TS).alias("commit_ts"))
    latest = commits.agg(F.max("version")).first()[0]
    if latest is None:
        return
    last = summary.rows().filter(F.col("version") == after).select("version", "status", *SUMS)
    steps = last.unionByName(status_steps(history, after))
    # From here on there is one row per version and status.
    so_far = Window.partitionBy("status").orderBy("version")
    until = F.coalesce(F.lead("version").over(so_far), F.lit(latest + 1))
    totals = steps.select("version", until.alias("until"), "status", *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    each = totals.filter("accounts > 0").withColumn("version", F.explode(F.sequence("version", F.col("until") - 1)))
    found = each.filter(F.col("version") > after).join(commits, "version")
    summary.write(f"{latest:012d}", found.coalesce(1))


def account_status_balances(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Accounts and balances per status at every version, from a summary that changes keep current.

    The summary first takes in the history up to its middle version and then the rest, as a
    job that runs again and again would.
    """
    run = Run(spark, "status-balances", schema)
    summary = RunTable(spark, run.table("account_status_balances"), run.path("summary"), SUMMARY_SCHEMA,
                       "Accounts and balances per status at every version of the account table.")
    history = account_history(spark, root)
    middle = history.agg(F.expr("(min(_version) + max(_version)) div 2")).first()[0]
    advance_summary(summary, history.filter(F.col(H.VERSION) <= middle))
    advance_summary(summary, history)
    total = F.when(F.col("with_balance") > 0, F.col("total_balance"))
    return summary.rows().select("version", "status", "commit_ts", "accounts", total.alias("total_balance"))


def latest_write(history: DataFrame, operation: str = "WRITE") -> int | None:
    """The latest version that ``operation`` committed, or None."""
    return history.filter(F.col(H.OPERATION) == operation).agg(F.max(H.VERSION)).first()[0]


def undo_commit(history: DataFrame, bad: int, values: tuple[str, ...] = VALUES) -> DataFrame:
    """Commits that undo version ``bad`` and apply the later ones again.

    The first new version puts every account that changed since back as it was before
    ``bad``; the others repeat the later commits in order.  ``source_version`` tells which
    version each row comes from.  Nothing is changed in ``history`` itself.
    """
    latest = H.version_range(history)[1]
    before = H.latest_rows(history.select(*KEYS, *values, H.VERSION, H.DELETED), KEYS, bad - 1)
    touched = history.filter(F.col(H.VERSION) >= bad).select(*KEYS).distinct()
    # An account that was not there before is taken out again.
    restored = touched.join(before, list(KEYS), "left").select(
        *KEYS, *values, F.coalesce(H.DELETED, F.lit(True)).alias(H.DELETED), F.lit(latest + 1).alias("_new"),
        F.lit("RESTORE").alias(H.OPERATION), F.col(H.VERSION).alias("source_version"),
    )
    again = history.filter(F.col(H.VERSION) > bad).select(
        *KEYS, *values, H.DELETED, (F.col(H.VERSION) - bad + latest + 1).alias("_new"), H.OPERATION,
        F.col(H.VERSION).alias("source_version"),
    )
    # Commit times rise with the versions.
    when = F.current_timestamp() + F.make_dt_interval(secs=(F.col("_new") - latest) / 1_000_000)
    return restored.unionByName(again).withColumns({
        H.VERSION: F.col("_new").cast("long"), H.COMMIT_TS: when, H.USER: F.lit(getpass.getuser()),
        "change_kind": F.when(F.col(H.DELETED), "DELETE").otherwise("UPDATE"),
    }).drop("_new")


def recover_table(spark: SparkSession, name: str, path: str, bad: int | None = None) -> None:
    """Undo a bad commit of the account change table ``name`` below ``path``, in place.

    ``bad`` is by default the latest WRITE; without one nothing happens.  The table is
    partitioned by version, so the recovery only adds folders: all earlier versions, the bad
    one included, stay readable.
    """
    history = spark.table(name)
    bad = latest_write(history) if bad is None else bad
    if bad is not None:
        tables.append(undo_commit(history, int(bad)).select(*HISTORY_COLUMNS, "source_version"), path, partition_by=(H.VERSION,))
        tables.refresh_partitions(spark, name)


def bad_write_recovery(spark: SparkSession, root: str, bad: int | None = None) -> DataFrame:
    """The accounts after the recovery from a bad write, and the version each row comes from."""
    run = Run(spark, "recovery")
    own = account_history(spark, root).withColumn("source_version", F.col(H.VERSION))
    run.publish(own, "account_history", "Account change table.", partition_by=(H.VERSION,))
    name = run.table("account_history")
    recover_table(spark, name, run.path("account_history"), bad)
    return H.snapshot(spark.table(name), KEYS, None, ["account_id", "balance", "status", "source_version"])


# Reference SQL over the input tables (views named as the tables).
ACCOUNT_STATUS_BALANCES_SQL = """
WITH v AS (SELECT _version AS version, MAX(_commit_ts) AS commit_ts FROM account_history GROUP BY 1),
r AS (SELECT *, LEAD(_version) OVER (PARTITION BY account_id ORDER BY _version) AS next FROM account_history)
SELECT v.version, status, v.commit_ts, COUNT(*) AS accounts, SUM(balance) AS total_balance
FROM v JOIN r ON r._version <= v.version AND (next IS NULL OR next > v.version)
WHERE NOT _deleted GROUP BY ALL
"""

BAD_WRITE_RECOVERY_SQL = """
SELECT account_id, balance, status, _version AS source_version FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id ORDER BY _version DESC) AS place FROM account_history
  WHERE _version IS DISTINCT FROM (SELECT MAX(_version) FROM account_history WHERE _operation = 'WRITE'))
WHERE place = 1 AND NOT _deleted
"""
