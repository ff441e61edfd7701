"""Stream jobs on small files written here: late rows, restarts, replays."""

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tributary.operators.history import HistoryError
from tributary.session import fresh_dir
from tributary.sources.tables import ACTIVITY_SCHEMA
from tributary.streaming import append, json_ingest, windows
from tributary.streaming.runner import Snapshots
from tributary.streaming.sources import landed_files
from tributary.streaming.versions import VersionedAppends

MIDNIGHT = dt.datetime(2025, 3, 1)


def at(seconds):
    return MIDNIGHT + dt.timedelta(seconds=seconds)


def land(spark, landing, files):
    """Write each list of (event_s, arrived_s, amount) rows as one file, oldest first."""
    base = 1_700_000_000
    for i, rows in enumerate(files):
        data = [(i * 100 + j, 1, float(a), at(e), at(r)) for j, (e, r, a) in enumerate(rows)]
        folder = f"{landing}/f{i:03d}"
        spark.createDataFrame(data, ACTIVITY_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (base + i, base + i))


LATE_CASE = [
    [(5, 6, 1), (35, 36, 2), (120, 121, 4)],
    [(10, 130, 8)],
    [(12, 140, 16), (59, 141, 32), (61, 142, 64)],
    [(150, 200, 128)],
]
EXPECTED = {(at(0), at(30)): 1.0, (at(30), at(60)): 2.0, (at(60), at(90)): 64.0}


def test_late_rows_judged_at_arrival_for_any_batching(spark):
    for files, per_batch in ((LATE_CASE, 1), ([sum(LATE_CASE, [])], 1), (LATE_CASE, 3)):
        root = fresh_dir(spark, "window-test")
        land(spark, f"{root}/landing", files)
        events = landed_files(spark, f"{root}/landing", ACTIVITY_SCHEMA, max_files_per_batch=per_batch)
        out = windows.run_windowed_totals(spark, events, f"{root}/out", f"{root}/chk")
        got = {(r["window"]["start"], r["window"]["end"]): r["total_amount"] for r in out.collect()}
        assert got == EXPECTED
        counts = windows.count_late_rows(spark, events, f"{root}/counts", f"{root}/chk2").first()
        assert (counts["rows_read"], counts["rows_late"], counts["rows_counted"]) == (8, 3, 5)


def test_append_only_table_reads_at_versions_and_times(spark):
    root = fresh_dir(spark, "versions-test")
    land(spark, f"{root}/landing", LATE_CASE)
    table = VersionedAppends(spark, f"{root}/out", ACTIVITY_SCHEMA, "arrived_at")
    table.append(landed_files(spark, f"{root}/landing", ACTIVITY_SCHEMA, max_files_per_batch=1), f"{root}/chk")
    assert [table.at_version(v).count() for v in range(4)] == [3, 4, 7, 8]
    rows = table.at_time(at(141)).collect()
    assert (len(rows), {r["version"] for r in rows}) == (4, {1})
    for read in (lambda: table.at_time(at(120)), lambda: table.at_version(4), lambda: table.at_version(-1)):
        with pytest.raises(HistoryError):
            read()


def test_append_stream_restart_neither_loses_nor_repeats(spark):
    root = fresh_dir(spark, "restart-test")
    land(spark, f"{root}/landing", LATE_CASE[:2])
    append.ingest_landed(spark, f"{root}/landing", ACTIVITY_SCHEMA, f"{root}/out", f"{root}/chk")
    base = 1_700_000_100
    data = [(900 + j, 2, float(a), at(e), at(r)) for j, (e, r, a) in enumerate(LATE_CASE[2])]
    spark.createDataFrame(data, ACTIVITY_SCHEMA).coalesce(1).write.parquet(f"{root}/landing/late")
    for name in os.listdir(f"{root}/landing/late"):
        os.utime(os.path.join(f"{root}/landing/late", name), (base, base))
    out = append.ingest_landed(spark, f"{root}/landing", ACTIVITY_SCHEMA, f"{root}/out", f"{root}/chk")
    again = append.ingest_landed(spark, f"{root}/landing", ACTIVITY_SCHEMA, f"{root}/out", f"{root}/chk")
    assert out.count() == again.count() == 7
    assert again.select("event_id").distinct().count() == 7


def test_snapshot_replay_changes_nothing(spark):
    root = fresh_dir(spark, "snap-test")
    snaps = Snapshots(spark, f"{root}/s", lambda: spark.createDataFrame([(0,)], "n long"))
    assert snaps.apply(0, lambda prev: prev.select((F.col("n") + 1).alias("n")))
    assert not snaps.apply(0, lambda prev: prev.select((F.col("n") + 100).alias("n")))
    assert snaps.apply(1, lambda prev: prev.select((F.col("n") + 1).alias("n")))
    assert snaps.latest().first()["n"] == 2


def test_cdc_streams_equal_batch_for_out_of_order_batches(spark):
    from tributary.operators import cdc
    from tributary.sources.tables import CUSTOMER_CHANGE_SCHEMA
    from tributary.streaming import cdc_streams
    from tests.test_cdc_ops import SCD1, SCD2, events

    rows = events()
    order = [7, 10, 4, 0, 11, 5, 2, 9, 1, 8, 3, 6]
    files = [[rows[i] for i in order[:5]], [rows[i] for i in order[5:6]], [rows[i] for i in order[6:]]]
    root = fresh_dir(spark, "cdc-stream-test")
    base = 1_700_000_000
    for i, part in enumerate(files):
        folder = f"{root}/landing/f{i}"
        spark.createDataFrame(part + part[:1], CUSTOMER_CHANGE_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (base + i, base + i))
    stream = landed_files(spark, f"{root}/landing", CUSTOMER_CHANGE_SCHEMA, max_files_per_batch=1)
    v2 = cdc_streams.scd2_stream(spark, stream, cdc.CUSTOMER_CHANGES, f"{root}/events", f"{root}/versions",
                                 f"{root}/chk2")
    assert {(r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"]) for r in v2.collect()} == SCD2
    # A batch writes versions of the customers in its own events only.
    written = spark.read.parquet(f"{root}/versions/batch_id=1")
    assert {r["customer_id"] for r in written.collect()} <= {r[0] for r in files[1]}
    stream = landed_files(spark, f"{root}/landing", CUSTOMER_CHANGE_SCHEMA, max_files_per_batch=1)
    v1 = cdc_streams.scd1_stream(spark, stream, cdc.CUSTOMER_CHANGES, f"{root}/changes", f"{root}/chk1")
    assert {r["customer_id"]: r["city"] for r in v1.collect()} == SCD1
    stream = landed_files(spark, f"{root}/landing", CUSTOMER_CHANGE_SCHEMA, max_files_per_batch=1)
    v1s = cdc_streams.scd1_snapshot_stream(spark, stream, cdc.CUSTOMER_CHANGES, f"{root}/state", f"{root}/chk3")
    assert {r["customer_id"]: r["city"] for r in v1s.collect()} == SCD1
    folded = cdc_streams.fold_scd1(spark, f"{root}/changes", cdc.CUSTOMER_CHANGES, f"{root}/folded")
    # Customers 13 and 14 end deleted.
    assert folded.filter("_deleted").count() == 2


def test_upsert_stream_replay_after_crash_changes_nothing(spark):
    from tributary.sources.tables import KEYED_UPDATE_SCHEMA
    from tributary.streaming import upserts
    from tributary.streaming.runner import BatchFolders

    root = fresh_dir(spark, "upsert-replay-test")
    base = 1_700_000_000
    batches = [[(1, 10, at(1)), (2, 20, at(2))], [(1, 11, at(3)), (None, 99, at(4))], [(3, 30, at(5))]]
    for i, rows in enumerate(batches):
        folder = f"{root}/landing/f{i}"
        spark.createDataFrame(rows, KEYED_UPDATE_SCHEMA).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (base + i, base + i))
    target = spark.createDataFrame([(2, 5, at(0), at(0)), (9, 9, at(0), at(0))],
                                   "id long, value long, ingested_at timestamp, updated_at timestamp")
    calls = {"n": 0}

    def merge(prev, batch):
        out = prev.alias("t").join(batch.filter("id IS NOT NULL").groupBy("id").agg(F.max("value").alias("v")),
                                   "id", "full_outer")
        return out.select("id", F.coalesce("v", "value").alias("value"),
                          F.coalesce("ingested_at", F.lit(at(100))).alias("ingested_at"),
                          F.when(F.col("v").isNotNull(), F.lit(at(100))).otherwise(F.col("updated_at")).alias("updated_at"))

    def crash_on_second_batch(prev, batch):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("made-up failure for the test")
        return merge(prev, batch)

    def run(fn):
        stream = landed_files(spark, f"{root}/landing", KEYED_UPDATE_SCHEMA, max_files_per_batch=1)
        return upserts.upsert_stream(spark, stream, lambda: target, fn, ["id"], f"{root}/snaps",
                                     f"{root}/skipped", f"{root}/chk")

    with pytest.raises(StreamingQueryException):
        run(crash_on_second_batch)
    # A half-written snapshot of the failed batch (no _SUCCESS marker) must be replaced.
    partial = f"{root}/snaps/snapshot={1:012d}"
    spark.createDataFrame([(7, 7, at(0), at(0))], target.schema).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    out = run(merge)
    got = {r["id"]: r["value"] for r in out.collect()}
    assert got == {1: 11, 2: 20, 3: 30, 9: 9}
    assert {r["id"]: r["ingested_at"] for r in out.collect()}[2] == at(0)
    skipped = BatchFolders(spark, f"{root}/skipped").read().agg(F.sum("skipped")).first()[0]
    assert skipped == 1
    replay = run(merge)
    assert {r["id"]: r["value"] for r in replay.collect()} == got


def test_json_lines_keep_objects_and_mark_the_rest(spark, tmp_path):
    # Made-up lines: objects, one with a wrong type, and lines that only start or end like one.
    good = ['{"customer_id": 1, "op": "i", "ts_ms": 5}', '{"customer_id": "x", "name": "N"}', "{}"]
    bad = ['[{"customer_id": 1}]', '{"customer_id": 1}xyz', '{"customer_id": 1}] more', '{"customer_id": 1', "5", "null"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.json").write_text("\n".join([*good, "", *bad]) + "\n")
    rows = json_ingest.ingest_json_lines(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "chk")).collect()
    assert sorted(r["corrupt_record"] for r in rows if r["corrupt_record"]) == sorted(bad)
    assert {(r["customer_id"], r["name"], r["op"], r["ts_ms"]) for r in rows if not r["corrupt_record"]} == {
        (1, None, "i", 5), (None, "N", None, None), (None, None, None, None)}


def test_copies_are_dropped_within_and_across_batches_and_runs(spark, tmp_path):
    from tributary.sources.tables import ORDER_SCHEMA
    from tributary.streaming.dedupe import dedupe_stream

    def order(i, hour, amount=1.0, customer=7):
        return (i, MIDNIGHT, customer, amount, None, "COMPLETED", f"h{hour}", at(3600 * hour))

    # Made-up orders: copies in one file, in the next batch and in the next run, and rows without id.
    files = [[order(1, 0), order(1, 0), order(None, 0), order(None, 0)], [order(2, 5), order(1, 5), order(2, 3)],
             [order(2, 8), order(3, 40, customer=None)], [order(3, 41), order(4, 90)]]
    out = None
    for run in (files[:2], files[2:]):
        for rows in run:
            n = files.index(rows)
            spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"f{n}"))
            for f in (tmp_path / "in" / f"f{n}").glob("*.parquet"):
                os.utime(f, (1_700_000_000 + n, 1_700_000_000 + n))
        stream = landed_files(spark, str(tmp_path / "in"), ORDER_SCHEMA, max_files_per_batch=1)
        out = dedupe_stream(spark, stream, "order_id", "landed_at", 12, str(tmp_path / "out"), str(tmp_path / "chk"))
    got = sorted(((r["order_id"], r["source_file"], r["customer_id"]) for r in out.collect()), key=repr)
    assert got == sorted([(1, "h0", 7), (None, "h0", 7), (None, "h0", 7), (2, "h3", 7), (3, "h40", None), (4, "h90", 7)], key=repr)


def test_dropping_copies_writes_few_files_and_forgets_old_keys(spark, tmp_path):
    from tributary.sources.tables import ORDER_SCHEMA
    from tributary.streaming.dedupe import dedupe_stream

    # Made-up orders, a day apart.
    for n in range(3):
        rows = [(n, MIDNIGHT, 7, 1.0, None, "COMPLETED", f"f{n}", at(86400 * n + s)) for s in (0, 60)]
        spark.createDataFrame(rows, ORDER_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "in" / f"f{n}"))
        for f in (tmp_path / "in" / f"f{n}").glob("*.parquet"):
            os.utime(f, (1_700_000_000 + n, 1_700_000_000 + n))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        stream = landed_files(spark, str(tmp_path / "in"), ORDER_SCHEMA, max_files_per_batch=1)
        out = dedupe_stream(spark, stream, "order_id", "landed_at", 6, str(tmp_path / "out"), str(tmp_path / "chk"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(r["order_id"] for r in out.collect()) == [0, 1, 2]
    written = [f for part in ("out", "chk") for f in (tmp_path / part).rglob("*") if f.is_file()]
    assert len(written) < 100
    seen = sorted((tmp_path / "out" / "_seen").iterdir())[-1]
    assert {r["order_id"] for r in spark.read.parquet(str(seen)).collect()} == {1, 2}
