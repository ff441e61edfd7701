"""Change-table jobs against reference SQL, and the as-of rules on a small table."""

import datetime as dt

import pytest

from tributary.operators import history as H
from tributary.plans import history_jobs as J
from tests.support import assert_same, data_dir, duck

ROOT = data_dir("sf0.01")


@pytest.fixture(scope="module")
def con():
    return duck(ROOT)


@pytest.mark.parametrize(
    "job, sql",
    [
        (J.as_of_version, J.AS_OF_VERSION_SQL),
        (J.as_of_timestamp, J.AS_OF_TIMESTAMP_SQL),
        (J.table_history, J.TABLE_HISTORY_SQL),
        (J.version_row_counts, J.VERSION_ROW_COUNTS_SQL),
        (J.retention_preview, J.RETENTION_PREVIEW_SQL),
        (J.retention_apply, J.RETENTION_APPLY_SQL),
        (J.change_feed, J.CHANGE_FEED_SQL),
        (J.restore_version, J.RESTORE_VERSION_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, con, job, sql):
    assert_same(job(spark, ROOT), con, sql)


def small_history(spark):
    t = [dt.datetime(2025, 3, d) for d in (1, 2, 3, 4)]
    rows = [
        (1, 1.0, "open", 0, t[0], False),  # a=1
        (2, 1.0, "open", 0, t[0], False),  # b=1
        (1, 2.0, "open", 1, t[1], False),  # a=2
        (2, None, None, 2, t[2], True),    # delete b
        (2, 3.0, "open", 3, t[3], False),  # b=3
    ]
    df = spark.createDataFrame(
        rows, "account_id long, balance double, status string, _version long, _commit_ts timestamp, _deleted boolean"
    )
    from pyspark.sql import functions as F
    return df.withColumn("_operation", F.lit("WRITE")).withColumn("_user", F.lit("u"))


def snap(df, v):
    return {r["account_id"]: r["balance"] for r in H.snapshot(df, ["account_id"], v, ["account_id", "balance"]).collect()}


def test_snapshots_and_retention(spark):
    h = small_history(spark)
    assert snap(h, 0) == {1: 1.0, 2: 1.0}
    assert snap(h, 1) == {1: 2.0, 2: 1.0}
    assert snap(h, 2) == {1: 2.0}
    assert snap(h, 3) == {1: 2.0, 2: 3.0}
    cutoff = dt.datetime(2025, 3, 3)
    marked = H.with_expiry(h, ["account_id"], cutoff)
    expired = sorted((r["account_id"], r["_version"]) for r in marked.filter("_expires").collect())
    assert expired == [(1, 0), (2, 0)]
    kept = marked.filter("NOT _expires").drop("_expires")
    assert snap(kept, 2) == snap(h, 2) and snap(kept, 3) == snap(h, 3)
    assert H.min_readable_version(h, cutoff) == 2
    with pytest.raises(H.HistoryError):
        H.check_readable(1, 2, 3)


def test_as_of_rejects_out_of_range(spark):
    with pytest.raises(H.HistoryError):
        J.as_of_version(spark, ROOT, v=10_000)
    with pytest.raises(H.HistoryError):
        J.as_of_timestamp(spark, ROOT, ts=dt.datetime(2000, 1, 1))


def test_restore_then_snapshot_equals_old_version(spark):
    h = small_history(spark)
    rows = H.restore_rows(h, ["account_id"], ["balance", "status"], 0)
    from pyspark.sql import functions as F
    new = H.stamp_version(rows, 4, F.lit(dt.datetime(2025, 3, 5)), "RESTORE", "u").withColumn(
        "_commit_ts", F.col("_commit_ts").cast("timestamp"))
    after = h.unionByName(new.select(*h.columns))
    assert snap(after, 4) == snap(h, 0)


def test_delete_audit_adds_one_delete_commit(spark):
    out = J.delete_audit(spark, ROOT, user="auditor")
    con = duck(ROOT)
    top = con.sql("SELECT MAX(_version) FROM account_history").fetchall()[0][0]
    old = dict(con.sql("SELECT _version, COUNT(*) FILTER (WHERE _deleted) FROM account_history "
                       "WHERE _operation = 'DELETE' GROUP BY 1").fetchall())
    closed = con.sql("""SELECT COUNT(*) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY account_id
                        ORDER BY _version DESC) rn FROM account_history) WHERE rn = 1 AND NOT _deleted
                        AND status = 'closed'""").fetchall()[0][0]
    got = {r["version"]: (r["rows_deleted"], r["user_name"]) for r in out.collect()}
    assert got[top + 1] == (closed, "auditor")
    assert {v: n for v, (n, _) in got.items() if v != top + 1} == old


def test_retained_table_rejects_reads_before_cutoff(spark):
    from tributary.plans.common import Run

    run = Run(spark, "retention-test")
    name, kept = J.expire_history(run, small_history(spark), retain_hours=24)
    assert sorted((r["account_id"], r["_version"]) for r in kept.collect()) == [(1, 1), (2, 2), (2, 3)]
    got = {r["account_id"]: r["balance"] for r in J.read_retained(spark, name, 3).collect()}
    assert got == {1: 2.0, 2: 3.0}
    with pytest.raises(H.HistoryError):
        J.read_retained(spark, name, 1)
