"""Type 1 and type 2 change capture on a few customers, each with its own kind of history.

The answer must not depend on arrival order or batching.
"""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import cdc

SCHEMA = "customer_id int, name string, city string, operation string, sequence_num long, event_time timestamp"

START = dt.datetime(2025, 3, 1)
# Made-up changes: (customer, city, operation, sequence); each happens that many minutes after START.
CHANGES = [
    (11, "Oslo", "INSERT", 1), (11, "Turin", "UPDATE", 4),
    # Inserted again after a delete.
    (12, "Quito", "INSERT", 2), (12, None, "DELETE", 5), (12, "Perth", "INSERT", 9),
    # Deleted without ever having existed.
    (13, None, "DELETE", 3),
    (14, "Lagos", "INSERT", 6), (14, None, "DELETE", 8),
    # Updated after a delete.
    (15, "Hanoi", "INSERT", 7), (15, "Kyoto", "UPDATE", 10), (15, None, "DELETE", 12), (15, "Minsk", "UPDATE", 13),
]
SCD2 = {
    (11, "Oslo", 1, 4), (11, "Turin", 4, None),
    (12, "Quito", 2, 5), (12, "Perth", 9, None),
    (14, "Lagos", 6, 8),
    (15, "Hanoi", 7, 10), (15, "Kyoto", 10, 12), (15, "Minsk", 13, None),
}
SCD1 = {11: "Turin", 12: "Perth", 15: "Minsk"}


def events():
    return [(who, f"N{who}", city, op, at, START + dt.timedelta(minutes=at)) for who, city, op, at in CHANGES]


def check(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    v2 = {(r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"])
          for r in cdc.scd2(df, cdc.CUSTOMER_CHANGES, num_segments=3).collect()}
    v1 = {r["customer_id"]: r["city"] for r in cdc.scd1(df, cdc.CUSTOMER_CHANGES).collect()}
    assert v2 == SCD2
    assert v1 == SCD1


def test_fixture_in_order_and_shuffled_with_copies(spark):
    rows = events()
    check(spark, rows)
    rnd = random.Random(7)
    shuffled = rows + rows[:4]  # redelivered exact copies
    rnd.shuffle(shuffled)
    check(spark, shuffled)


def test_streaming_state_matches_batch_for_any_batching(spark):
    rows = events()
    rnd = random.Random(11)
    rnd.shuffle(rows)
    state = None
    for chunk in (rows[:5], rows[5:6], rows[6:]):
        batch = spark.createDataFrame(chunk, SCHEMA)
        if state is None:
            state = cdc.latest_state(cdc.distinct_events(batch), cdc.CUSTOMER_CHANGES)
        else:
            state = cdc.merge_state(state, cdc.distinct_events(batch), cdc.CUSTOMER_CHANGES)
        state = state.cache()
    live = {r["customer_id"]: r["city"] for r in cdc.live_rows(state, cdc.CUSTOMER_CHANGES).collect()}
    assert live == SCD1


def test_open_versions_equal_type1(spark):
    df = spark.createDataFrame(events(), SCHEMA)
    current = cdc.scd2_current(cdc.scd2(df, cdc.CUSTOMER_CHANGES))
    assert {r["customer_id"]: r["city"] for r in current.collect()} == SCD1


def test_point_in_time_and_change_count(spark):
    df = spark.createDataFrame(events(), SCHEMA)
    versions = cdc.scd2(df, cdc.CUSTOMER_CHANGES)
    at7 = {r["customer_id"]: r["city"] for r in cdc.scd2_at(versions, 7).collect()}
    assert at7 == {11: "Turin", 14: "Lagos", 15: "Hanoi"}
    counts = cdc.scd2_changes(versions, ["customer_id"], "city", "event_time",
                              F.lit(dt.datetime(2025, 3, 1)), F.lit(dt.datetime(2025, 3, 2)))
    got = {r["customer_id"]: r["city_changes"] for r in counts.collect()}
    assert got == {11: 1, 12: 1, 14: 0, 15: 2}


@settings(max_examples=5, deadline=None)
@given(st.permutations(list(range(len(CHANGES)))), st.integers(min_value=1, max_value=6))
def test_hypothesis_orders_and_segments(spark, order, segments):
    rows = events()
    shuffled = [rows[i] for i in order]
    df = spark.createDataFrame(shuffled, SCHEMA)
    v2 = {(r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"])
          for r in cdc.scd2(df, cdc.CUSTOMER_CHANGES, num_segments=segments).collect()}
    assert v2 == SCD2


def test_as_of_state_for_facts(spark):
    changes = spark.createDataFrame(events(), SCHEMA)
    t0 = dt.datetime(2025, 3, 1)
    facts = spark.createDataFrame(
        [(1, 11, t0 + dt.timedelta(minutes=4, seconds=30)), (2, 12, t0 + dt.timedelta(minutes=7)),
         (3, 12, t0 + dt.timedelta(minutes=3)), (4, None, t0), (5, 11, t0 - dt.timedelta(days=1))],
        "order_id long, customer_id int, order_time timestamp",
    )
    out = cdc.state_as_of(facts, "order_time", changes, cdc.CUSTOMER_CHANGES, "event_time", ["city"],
                          num_segments=3)
    got = {r["order_id"]: r["city"] for r in out.collect()}
    assert got == {1: "Turin", 2: None, 3: "Quito", 4: None, 5: None}


def test_events_without_key_or_sequence_are_left_out_and_counted(spark):
    rows = events() + [(None, "X", "Nowhere", "INSERT", 99, dt.datetime(2025, 3, 2)),
                       (3, "Y", "Elsewhere", "UPDATE", None, dt.datetime(2025, 3, 2))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {r["customer_id"]: r["city"] for r in cdc.scd1(df, cdc.CUSTOMER_CHANGES).collect()} == SCD1
    v2 = {(r["customer_id"], r["city"], r["__START_AT"], r["__END_AT"])
          for r in cdc.scd2(df, cdc.CUSTOMER_CHANGES).collect()}
    assert v2 == SCD2
    checks = {r["check"]: r["rows"] for r in cdc.integrity_checks(df, cdc.CUSTOMER_CHANGES).collect()}
    assert checks["null_key"] == 1 and checks["null_sequence"] == 1
    assert checks["delete_of_absent_key"] == 1


def test_state_at_time(spark):
    df = spark.createDataFrame(events(), SCHEMA)
    at = F.lit(dt.datetime(2025, 3, 1, 0, 7))
    got = {r["customer_id"]: (r["city"], r["__START_AT"])
           for r in cdc.state_at_time(df, cdc.CUSTOMER_CHANGES, "event_time", at).collect()}
    assert got == {11: ("Turin", 4), 14: ("Lagos", 6), 15: ("Hanoi", 7)}
