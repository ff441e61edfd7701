"""The order job over lasting tables: logs, stopped runs, compaction and backfill."""

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same, data_dir, duck
from tributary.plans import order_runs
from tributary.plans.common import Run, read
from tributary.sources.tables import ORDER_SCHEMA

ROOT = data_dir("sf0.01")


def test_weekly_log_equals_reference_sql(spark):
    assert_same(order_runs.weekly_order_runs(spark, ROOT), duck(ROOT), order_runs.WEEKLY_ORDER_RUNS_SQL)


def test_backfill_equals_reference_sql(spark):
    assert_same(order_runs.order_backfill(spark, ROOT), duck(ROOT), order_runs.ORDER_BACKFILL_SQL)


def order(i, day, region="EMEA", status="COMPLETED", amount=10.0):
    when = dt.datetime(2025, 3, day)
    return (i, when, 1, amount, region, status, "f", when)


def test_stopped_runs_wait_and_are_made_up_for(spark):
    job = order_runs.OrderRuns(Run(spark, "stopped"))
    feed = [order(1, 3), order(2, 4, "emea "), order(None, 10), order(3, 11), order(4, 17, None), order(5, 18, amount=None)]
    job.catch_up(spark.createDataFrame(feed, ORDER_SCHEMA))
    log = {r["run"]: r for r in job.log.rows().collect()}
    assert [log[w]["aborted"] for w in sorted(log)] == [False, True, True]
    assert [log[w]["silver_rows"] for w in sorted(log)] == [2, 0, 0]
    assert [log[w]["gold_revenue"] for w in sorted(log)] == [20.0] * 3
    # Once the order has its id, the next run takes all that waited.
    job.bronze.write("2025-03-10", spark.createDataFrame([order(9, 10), order(3, 11)], ORDER_SCHEMA))
    job.advance(spark.createDataFrame([order(6, 24)], ORDER_SCHEMA), "2025-03-24")
    assert sorted(r["order_id"] for r in job.silver.rows().collect()) == [1, 2, 3, 4, 6, 9]
    job.backfill(order_runs.corrected_region())
    job.advance(spark.createDataFrame([order(7, 31)], ORDER_SCHEMA), "2025-03-31")
    silver = {r["order_id"]: r for r in job.silver.rows().collect()}
    assert sorted(silver) == [1, 2, 3, 4, 6, 7, 9] and silver[2]["region"] == "EMEA" and silver[4]["region"] is None
    assert job.gold_totals() == (2, 70.0)


def test_compaction_keeps_rows_and_readers_places(spark):
    job = order_runs.OrderRuns(Run(spark, "compaction"))
    rows = read(spark, ROOT, "order_feed").repartition(6)
    job.bronze.write("a", rows)
    before = job.bronze.location("a")
    job.bronze.compact(["a"])
    assert job.bronze.location("a") != before and job.bronze.runs() == ["a"]
    assert job.bronze.rows().select(F.input_file_name()).distinct().count() == 1
    assert job.bronze.rows().count() == rows.count() and job.bronze.rows(after="a").isEmpty()
