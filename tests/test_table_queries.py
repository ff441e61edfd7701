"""Transaction, keyed-merge, window and row-count jobs against reference SQL."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tributary.operators.merge import DuplicateSourceKeys, upsert
from tributary.plans import  keyed_jobs
from tests.support import data_dir, duck

ROOT = data_dir("sf0.01")


@pytest.fixture(scope="module")
def con():
    return duck(ROOT)


def test_merge_upsert_values_and_times(spark, con):
    out = keyed_jobs.merge_upsert(spark, ROOT)
    runs = out.agg(F.max("updated_at")).collect()[0][0]
    rows = {r["id"]: r for r in out.collect()}
    want = con.sql(keyed_jobs.MERGE_UPSERT_SQL).fetchall()
    assert len(rows) == len(want)
    for id_, value, updated_at, ingested_at, touched in want:
        r = rows[id_]
        assert r["value"] == value
        if touched:
            assert r["updated_at"] == runs
            if ingested_at is None:
                assert r["ingested_at"] == runs
        else:
            assert r["updated_at"] == updated_at.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_upsert_small_case(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    target = spark.createDataFrame([], "id long, value long, ingested_at timestamp, updated_at timestamp")
    batch0 = spark.range(12).select((F.col("id") % 10).alias("id"), F.col("id").alias("value"))
    batch1 = spark.range(12, 15).select((F.col("id") % 10).alias("id"), F.col("id").alias("value"))

    def merge(t, s, now):
        return keyed_jobs.merge_keyed(t, s, F.lit(now).cast("timestamp"))

    after0 = merge(target, batch0, t0)
    after1 = merge(after0, batch1, t1).collect()
    got = {r["id"]: (r["value"], r["ingested_at"], r["updated_at"]) for r in after1}
    assert {k: v[0] for k, v in got.items()} == {0: 10, 1: 11, 2: 12, 3: 13, 4: 14, 5: 5, 6: 6, 7: 7, 8: 8, 9: 9}
    assert all(v[1] == t0 for v in got.values())
    assert sorted(k for k, v in got.items() if v[2] == t1) == [2, 3, 4]


def test_upsert_without_order_rejects_repeated_keys(spark):
    target = spark.createDataFrame([(1, 1)], "id long, value long")
    source = spark.createDataFrame([(2, 1), (2, 2), (None, 3)], "id long, value long")
    with pytest.raises(DuplicateSourceKeys):
        upsert(target, source, ["id"], {"value": F.col("s.value")}, {"id": F.col("s.id"), "value": F.col("s.value")})


def test_upsert_keeps_update_to_null(spark):
    target = spark.createDataFrame([(1, 5)], "id long, value long")
    source = spark.createDataFrame([(1, None)], "id long, value long")
    out = upsert(target, source, ["id"], {"value": F.col("s.value")}, {"id": F.col("s.id"), "value": F.col("s.value")})
    assert [tuple(r) for r in out.collect()] == [(1, None)]


def test_partitions_keep_empty_and_odd_values_apart(spark, capsys):
    from tributary.session import fresh_dir
    from tributary.sources import tables

    # Made up: texts that folder names could confuse.
    values = ["", "", None, None, None, "1", "01", tables.EMPTY_NAME, tables.EMPTY_NAME + "_", "a=b/c", " "]
    path = fresh_dir(spark, "partitioned-test") + "/odd"
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, region string")
    tables.write_partitioned(rows, path, "region", ["id"])
    back = tables.read_partitioned(spark, path, "region")
    assert [r["region"] for r in back.orderBy("id").collect()] == values
    back.filter(F.col("region") == "").explain()
    assert "PartitionFilters: [" in capsys.readouterr().out and back.filter(F.col("region") == "").count() == 2
