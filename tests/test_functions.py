"""Column helpers, JSON decoding and table DDL helpers on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions import columns as C
from tributary.functions.json_changes import split_messages
from tributary.session import fresh_dir, run_schema
from tributary.sources import tables


def test_tier_edges(spark):
    values = [500.0, 500.01, 2000.0, 2000.01, 5000.0, 5000.01, None]
    df = spark.createDataFrame([(v,) for v in values], "t double")
    got = [r[0] for r in df.select(C.tier("t")).collect()]
    assert got == ["STANDARD", "SILVER", "SILVER", "GOLD", "GOLD", "PLATINUM", "STANDARD"]


def test_utc_date_ignores_session_zone(spark):
    df = spark.range(1).select(C.utc_timestamp(dt.datetime(2025, 3, 1, 23, 30)).alias("ts"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(C.utc_date("ts")).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_json_messages(spark):
    # Made-up change messages: valid, spaced with extras, escaped Unicode, truncated, empty, bad op.
    payloads = [
        '{"customer_id":1,"name":"A","city":"X","op":"i","ts_ms":1000}',
        '{ "ts_ms": 2000, "op": "u", "customer_id": 1, "source": {"db": "crm"} }',
        '{"customer_id":2,"name":"Qu\\u00efn","op":"d","ts_ms":3000}',
        '{"customer_id": 3, "name": "Tr',
        "",
        '{"customer_id":4,"op":"x","ts_ms":1}',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "record_offset long, payload string")
    decoded, quarantine = split_messages(df)
    got = {r["record_offset"]: (r["customer_id"], r["name"], r["city"], r["operation"], r["sequence_num"])
           for r in decoded.collect()}
    assert got == {0: (1, "A", "X", "INSERT", 1000), 1: (1, None, None, "UPDATE", 2000),
                   2: (2, "Quïn", None, "DELETE", 3000)}
    assert sorted(r["record_offset"] for r in quarantine.collect()) == [3, 4, 5]
    times = {r["record_offset"]: r["event_time"] for r in decoded.collect()}
    assert times[0] == dt.datetime(1970, 1, 1, 0, 0, 1)


def test_table_lifecycle_and_properties(spark):
    schema = run_schema(spark)
    assert schema in tables.list_schemas(spark)
    name = f"{schema}.sales"
    path = fresh_dir(spark, "ddl") + "/sales"
    tables.create_if_absent(spark, name, tables.SALE_SCHEMA, path)
    tables.create_if_absent(spark, name, tables.SALE_SCHEMA, path)
    assert spark.table(name).count() == 0
    tables.set_properties(spark, name, {"quality": "bronze"})
    assert tables.properties(spark, name)["quality"] == "bronze"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    assert not spark.catalog.tableExists(name)


def test_quarantine_reasons(spark):
    from tributary.functions.json_changes import quarantine_reason

    # Made-up messages, one per reason, and one that decodes.
    payloads = ['', '{"customer_id": 3, "na', '{"op":"i","ts_ms":1}', '{"customer_id":1,"op":"x","ts_ms":1}',
                '{"customer_id":1,"op":"d"}', '{"customer_id":1,"op":"u","ts_ms":5}']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    got = [r[0] for r in df.select(quarantine_reason("payload")).collect()]
    assert got == ["empty", "not a JSON object", "missing customer_id", "operation not i, u or d",
                   "missing ts_ms", None]


def test_only_single_json_objects_decode(spark):
    from tributary.functions.json_changes import tag_messages

    # Made-up messages: a whole one, then text after it, an array, two objects, a wrong type, and none.
    good = '{"customer_id": 5, "name": "N", "city": "Oslo", "op": "u", "ts_ms": 1}'
    rows = [(good,), (good + "xyz",), (f"[{good}]",), (f"{good},{good}",), (good.replace("5", '"five"'),), ("",), (None,),
            (good + "] trailing words",), (good + "],[",)]
    tagged = tag_messages(spark.createDataFrame(rows, "payload string"))
    assert [r["decoded"] for r in tagged.collect()] == [True] + [False] * 8
