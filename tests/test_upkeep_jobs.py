"""Summaries, recovery, erasure and commit logs against reference SQL and small cases."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, data_dir, duck
from tributary.plans import account_jobs, activity_jobs, erasure, history_jobs, keyed_jobs
from tributary.plans.common import Run, read
from tributary.sources import tables

ROOT = data_dir("sf0.01")


@pytest.mark.parametrize("job, sql", [
    (account_jobs.account_status_balances, account_jobs.ACCOUNT_STATUS_BALANCES_SQL),
    (account_jobs.bad_write_recovery, account_jobs.BAD_WRITE_RECOVERY_SQL),
    (erasure.erase_deleted_customers, erasure.ERASE_DELETED_CUSTOMERS_SQL),
    (activity_jobs.stream_lag_by_hour, activity_jobs.STREAM_LAG_BY_HOUR_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_reference_sql(spark, job, sql):
    assert_same(job(spark, ROOT), duck(ROOT), sql)


def test_commit_log_equals_reference_sql(spark):
    log = keyed_jobs.upsert_commit_log(spark, data_dir("sf0.001")).persist()
    assert_same(log.drop("committed_at"), duck(data_dir("sf0.001")), keyed_jobs.UPSERT_COMMIT_LOG_SQL)
    times = [r["committed_at"] for r in log.orderBy("version").collect()]
    assert all(a < b for a, b in zip(times[:-1], times[1:]))


def account_table(spark, root):
    """A made-up change table: version 2 is a bad write that changes, adds and repeats values."""
    rows = [(1, 5.0, "open", 0), (2, 7.0, None, 0), (3, None, "open", 0), (1, 99.0, "review", 2), (3, None, "open", 2),
            (4, 1.0, "open", 2), (2, 8.0, "frozen", 3), (5, 2.0, "open", 3), (3, None, None, 4), (5, 3.0, "open", 5)]
    made = [(i, b, s, "x", v, dt.datetime(2025, 3, 1 + v), v == 4, "WRITE" if v == 2 else "MERGE", "u") for i, b, s, v in rows]
    schema = read(spark, ROOT, "account_history").select(*history_jobs.HISTORY_COLUMNS).schema
    spark.createDataFrame(made, schema).write.parquet(tables.table_path(root, "account_history"))


@pytest.mark.parametrize("bad, want", [
    (None, {(1, 5.0, "open", 0), (2, 8.0, "frozen", 3), (5, 3.0, "open", 5)}),
    (0, {(1, 99.0, "review", 2), (2, 8.0, "frozen", 3), (4, 1.0, "open", 2), (5, 3.0, "open", 5)}),
])
def test_recovery_undoes_one_commit_only(spark, tmp_path, bad, want):
    account_table(spark, str(tmp_path))
    assert {tuple(r) for r in account_jobs.bad_write_recovery(spark, str(tmp_path), bad).collect()} == want


def test_recovery_keeps_the_history(spark, tmp_path):
    account_table(spark, str(tmp_path))
    run = Run(spark, "recovery-test")
    own = read(spark, str(tmp_path), "account_history").withColumn("source_version", F.col("_version"))
    before = {tuple(r) for r in own.collect()}
    run.publish(own, "accounts", partition_by=("_version",))
    account_jobs.recover_table(spark, run.table("accounts"), run.path("accounts"))
    after = spark.table(run.table("accounts")).select(*own.columns)
    assert {tuple(r) for r in after.filter("_version <= 5").collect()} == before
    assert {r[0] for r in after.filter("_version > 5").select("_version").distinct().collect()} == {6, 7, 8, 9}


def test_erased_customers_are_gone_from_every_version(spark):
    run = Run(spark, "erasure-test")
    held = erasure.copies(spark, data_dir("sf0.001"), run)
    gone = {r[0] for r in erasure.deleted_customers(held["customer_cdc"].rows().drop("run")).collect()}
    old = [t.location("loaded") for t in held.values()]
    first = erasure.erase_everywhere(held, run).collect()
    assert gone and any(r["rows_erased"] for r in first)
    for table, report, folder in zip(held.values(), first, old):
        assert table.rows().filter(F.col("customer_id").isin(*gone)).isEmpty()
        assert table.rows().count() == report["rows_after"]
        assert not report["rows_erased"] or table.location("loaded") != folder
        assert len(list(Path(table.path).glob("*/_SUCCESS"))) == 1
    assert all(r["rows_erased"] == 0 for r in erasure.erase_everywhere(held, run).collect())
