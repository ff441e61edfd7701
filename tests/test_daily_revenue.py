"""Revenue per order day over lasting tables: restatements, late orders and repeated runs."""

import datetime as dt

from tests.support import assert_same, data_dir, duck
from tributary.plans import activity_jobs
from tributary.sources.tables import ORDER_SCHEMA

ROOT = data_dir("sf0.01")


def test_late_window_corrections_equal_reference_sql(spark):
    assert_same(activity_jobs.late_window_corrections(spark, ROOT), duck(ROOT), activity_jobs.LATE_WINDOW_CORRECTIONS_SQL)


def order(i, placed, landed, amount=10.0, status="COMPLETED"):
    day = dt.datetime(2025, 3, 1)
    return (i, day.replace(day=placed), 1, amount, "EMEA", status, "f", day.replace(day=landed))


def days(job):
    return {r["run"]: (r["orders"], r["revenue"]) for r in job.daily.rows().collect()}
