"""The customer change job run by run: its log, and tables equal to a build from all messages."""

import datetime as dt

from tests.support import assert_same, data_dir, duck
from tributary.plans import cdc_jobs, customer_runs
from tributary.plans.common import Run, read

ROOT = data_dir("sf0.01")


def test_log_and_tables_equal_reference_sql(spark):
    # The first days of messages, as each run takes some seconds.
    job, con = customer_runs.CustomerRuns(Run(spark, "customer-runs-test")), duck(ROOT)
    feed = read(spark, ROOT, "cdc_json_feed")
    until = feed.agg({"received_at": "min"}).first()[0].date() + dt.timedelta(days=5)
    con.execute("ALTER VIEW cdc_json_feed RENAME TO all_messages")
    con.execute(f"CREATE VIEW cdc_json_feed AS SELECT * FROM all_messages WHERE received_at < TIMESTAMPTZ '{until} 00:00:00+00'")
    job.catch_up(feed.filter(f"received_at < '{until}'"))
    assert_same(job.log.rows().withColumn("run_date", job.log.rows()["run"].cast("date")).drop("run"), con,
                customer_runs.DAILY_CUSTOMER_RUNS_SQL)
    assert_same(job.customers(), con, cdc_jobs.JSON_SCD1_SQL)
    assert_same(job.history(), con, cdc_jobs.JSON_SCD2_SQL)


def test_repeated_runs_and_late_changes(spark):
    # Made-up messages: customer 1 is deleted, then an older change and a repeated one arrive.
    def message(offset, day, text):
        return {"topic_partition": 0, "record_offset": offset, "received_at": dt.datetime(2025, 3, day), "payload": text}

    said = [(1, '{"customer_id": 1, "name": "A", "city": "Oslo", "op": "i", "ts_ms": 10}'), (1, "none"),
            (2, '{"customer_id": 1, "op": "d", "ts_ms": 30}'),
            (3, '{"customer_id": 1, "name": "A", "city": "Rome", "op": "u", "ts_ms": 20}'),
            (3, '{"customer_id": 1, "op": "d", "ts_ms": 30}')]
    schema = customer_runs.JSON_MESSAGE_SCHEMA
    rows = [tuple(message(i, day, text)[c] for c in schema.names) for i, (day, text) in enumerate(said)]
    feed = spark.createDataFrame(rows, schema)
    job = customer_runs.CustomerRuns(Run(spark, "customer-runs-repeated"))
    job.catch_up(feed)
    job.advance(feed.filter("received_at >= '2025-03-03'"), "2025-03-03")
    assert [tuple(r)[:7] for r in job.log.rows().orderBy("run").collect()] == [
        (2, 1, 0, 1, 0, 1, 1), (1, 0, 0, 0, 1, 0, 1), (2, 0, 1, 0, 0, 0, 2)]
    assert job.customers().isEmpty()
    assert sorted((r["city"], r["__START_AT"], r["__END_AT"]) for r in job.history().collect()) == [("Oslo", 10, 20), ("Rome", 20, 30)]
