"""Nightly upkeep of the account table: its log, what it keeps, and repeated or failed nights."""

import datetime as dt

import pytest

from tests.support import assert_same, data_dir, duck, rows_of_spark
from tributary.operators import history as H
from tributary.plans import account_upkeep, history_jobs
from tributary.plans.common import Run

ROOT = data_dir("sf0.01")


def test_log_and_table_after_each_night(spark):
    # The first eleven nights, as each takes some seconds; the last of them discard rows.
    history, con = history_jobs.account_history(spark, ROOT).filter("_version <= 10"), duck(ROOT)
    con.execute("ALTER VIEW account_history RENAME TO all_versions")
    con.execute("CREATE VIEW account_history AS SELECT * FROM all_versions WHERE _version <= 10")
    accounts = account_upkeep.AccountTable(Run(spark, "upkeep-test"), history.schema)
    accounts.catch_up(history)
    log = accounts.log.rows().select(*account_upkeep.COUNTS)
    assert_same(log, con, account_upkeep.ACCOUNT_TABLE_UPKEEP_SQL)
    assert_same(accounts.history(), con, history_jobs.RETENTION_APPLY_SQL)
    oldest = log.agg({"oldest_readable": "max"}).first()[0]
    assert oldest > 0
    assert rows_of_spark(accounts.as_of(oldest)) == rows_of_spark(history_jobs.as_of_version(spark, ROOT, oldest))
    with pytest.raises(H.HistoryError):
        accounts.as_of(oldest - 1)


def test_repeated_and_failed_nights(spark, monkeypatch):
    # Made-up changes of three accounts; account 2 is deleted on the second night.
    nights = [[(1, 5.0), (2, 6.0)], [(2, None), (3, 1.0)], [(1, 7.0)], [(3, 2.0)]]
    rows = [(i, balance, "open", "x", v, dt.datetime(2025, 3, 1 + 4 * v), balance is None, "MERGE", "u")
            for v, night in enumerate(nights) for i, balance in night]
    history = spark.createDataFrame(rows, history_jobs.account_history(spark, ROOT).schema)
    accounts = account_upkeep.AccountTable(Run(spark, "upkeep-repeated"), history.schema)
    accounts.catch_up(history.filter("_version < 3"))

    def fail(*_):
        raise OSError("the log cannot be written")

    with monkeypatch.context() as broken:
        broken.setattr(accounts.log, "write_counts", fail)
        with pytest.raises(OSError):
            accounts.catch_up(history)
    for _ in range(2):
        accounts.catch_up(history)
        accounts.upkeep(history.filter("_version = 1"), 1)
        assert [tuple(r) for r in accounts.log.rows().select(*account_upkeep.COUNTS).orderBy("version").collect()] == [
            (0, 2, 0, 2, 2, 0), (1, 2, 0, 4, 2, 0), (2, 1, 0, 5, 2, 1), (3, 1, 1, 5, 2, 2)]
        assert sorted((r["account_id"], r["_version"]) for r in accounts.history().collect()) == [
            (1, 0), (1, 2), (2, 1), (3, 1), (3, 3)]
