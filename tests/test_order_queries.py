"""Order jobs against reference SQL over the sf0.01 tables."""

import datetime as dt

import pytest

from tributary.operators import quality, revenue
from tributary.plans import orders
from tests.support import assert_same, data_dir, duck

ROOT = data_dir("sf0.01")


@pytest.fixture(scope="module")
def con():
    return duck(ROOT)


@pytest.mark.parametrize(
    "job, sql",
    [
        (orders.expect_warn, orders.EXPECT_WARN_SQL),
        (orders.expect_drop, orders.EXPECT_DROP_SQL),
        (orders.expect_fail, orders.EXPECT_FAIL_SQL),
        (orders.expectation_metrics, orders.EXPECTATION_METRICS_SQL),
        (orders.quality_trend, orders.QUALITY_TREND_SQL),
        (orders.revenue_tier, orders.REVENUE_TIER_SQL),
        (orders.gold_tier_summary, orders.GOLD_TIER_SUMMARY_SQL),
        (orders.deduplicate_orders, orders.DEDUPLICATE_ORDERS_SQL),
        (orders.micro_batch_row_counts, orders.MICRO_BATCH_ROW_COUNTS_SQL),
        (orders.late_order_landings, orders.LATE_ORDER_LANDINGS_SQL),
        (orders.tier_upgrades, orders.TIER_UPGRADES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, con, job, sql):
    assert_same(job(spark, ROOT), con, sql)


def test_gold_matches_and_is_tagged(spark, con):
    gold = orders.gold_customer_revenue(spark, ROOT)
    cols = [c for c in gold.columns if c != "gold_computed_at"]
    assert_same(gold, con, orders.GOLD_SUMMARY_SQL, cols)
    assert gold.select("gold_computed_at").distinct().count() == 1


def test_fail_rule_aborts_before_counting_drops(spark):
    # Made-up orders: one completed row lacks an id and would also be dropped.
    rows = [(1, 10.0, "APAC", "COMPLETED"), (None, -1.0, "APAC", "COMPLETED"), (None, 5.0, "EMEA", "CANCELLED")]
    df = spark.createDataFrame(rows, "order_id long, amount double, region string, status string")
    with pytest.raises(quality.ExpectationFailed):
        orders.silver_rows(df)


def test_dirty_orders_counts(spark):
    # Made-up orders covering each rule outcome, including NULL predicates.
    rows = [(1, 10.0, "APAC"), (2, 0.0, "EMEA"), (3, None, "AMER"), (4, 20.0, "MARS"), (5, -5.0, None)]
    df = spark.createDataFrame(rows, "order_id long, amount double, region string")
    m = {r["rule"]: r["failed"] for r in quality.metrics(df, quality.ORDER_RULES).collect()}
    assert m == {"order_id must not be null": 0, "amount must be positive": 3, "region is known": 2}
    kept, counts = quality.enforce(df, quality.ORDER_RULES)
    assert sorted(r["order_id"] for r in kept.collect()) == [1, 4]


def test_gold_counts_only_orders_with_an_id(spark):
    import datetime as dt

    from tributary.session import fresh_dir
    from tributary.sources.tables import ORDER_SCHEMA

    t = dt.datetime(2025, 3, 1)
    # Made-up orders: one completed row lacks its id.
    rows = [(1, t, 7, 10.0, "APAC", "COMPLETED", "f1", t), (None, t, 7, 5.0, "APAC", "COMPLETED", "f1", t)]
    root = fresh_dir(spark, "gold-no-id")
    spark.createDataFrame(rows, ORDER_SCHEMA).write.parquet(f"{root}/order_feed.parquet")
    assert [r["total_orders"] for r in orders.gold_customer_revenue(spark, root).collect()] in ([1], [1, 0])


def test_rule_counts_match_brute_force(spark):
    import random

    from hypothesis import given, settings
    from hypothesis import strategies as st

    regions = st.sampled_from(["APAC", "EMEA", "AMER", "LATAM", "apac", " EMEA ", "", "MARS", None])
    row = st.tuples(st.one_of(st.none(), st.integers(1, 50)),
                    st.one_of(st.none(), st.sampled_from([-5.0, 0.0, 0.01, 10.0, 1e9])), regions)

    @settings(max_examples=10, deadline=None)
    @given(st.lists(row, max_size=30))
    def check(rows):
        df = spark.createDataFrame(rows, "order_id long, amount double, region string")
        got = {r["rule"]: (r["passed"], r["failed"]) for r in quality.metrics(df, quality.ORDER_RULES).collect()}
        tests = {
            "order_id must not be null": lambda r: r[0] is not None,
            "amount must be positive": lambda r: r[1] is not None and r[1] > 0,
            "region is known": lambda r: r[2] in ("APAC", "EMEA", "AMER", "LATAM"),
        }
        for name, ok in tests.items():
            passed = sum(1 for r in rows if ok(r))
            assert got.get(name, (0, 0)) == ((passed, len(rows) - passed) if rows else (0, 0))

    random.seed(3)
    check()


def test_observed_counts_follow_the_rows(spark, con):
    flagged, warn = orders.flagged_orders(spark, ROOT)
    n_violated = flagged.filter("violated").count()
    assert warn.get["failed"] == n_violated
    kept, dropped = orders.kept_orders(spark, ROOT)
    kept.count()
    want = con.sql("SELECT COUNT(*) FROM order_feed WHERE status = 'COMPLETED' AND NOT COALESCE(amount > 0, FALSE)"
                   ).fetchall()[0][0]
    assert dropped.get["dropped"] == want


def test_a_stopped_run_leaves_its_report(spark, tmp_path):
    # Made-up orders: one without an id.
    from tributary.sources import tables

    rows = [(1, None, 1, 5.0, "EMEA", "COMPLETED", "f", None), (None, None, 1, 5.0, "EMEA", "COMPLETED", "f", None)]
    spark.createDataFrame(rows, tables.ORDER_SCHEMA).write.parquet(tables.table_path(str(tmp_path), "order_feed"))
    with pytest.raises(quality.ExpectationFailed):
        orders.expect_fail(spark, str(tmp_path), "order_reports")
    assert [tuple(r) for r in spark.table("order_reports.order_id_check").collect()] == [("order_id must not be null", 1, True)]


def test_gold_is_replaced_in_a_lasting_schema(spark):
    for _ in range(2):
        orders.gold_customer_revenue(spark, data_dir("sf0.001"), "lasting_gold")
    assert [t.name for t in spark.catalog.listTables("lasting_gold")] == ["gold_customer_revenue"]


def test_upgrades_of_a_customer_that_spans_many_tasks(spark):
    # Made-up orders: no id counts as one customer, and two orders share an instant.
    start = dt.datetime(2025, 1, 1)
    rows = [(None, start + dt.timedelta(minutes=i // 2), 5.0) for i in range(1100)] + [(1, start, 500.0), (2, start, 5000.01)]
    got = revenue.tier_upgrades(spark.createDataFrame(rows, "customer_id int, order_time timestamp, amount double"), num_segments=7)
    assert sorted((r["customer_id"] or 0, r["customer_tier"], r["revenue"], r["orders"]) for r in got.collect()) == [
        (0, "GOLD", 2010.0, 402), (0, "PLATINUM", 5010.0, 1002), (0, "SILVER", 510.0, 102),
        (2, "GOLD", 5000.01, 1), (2, "PLATINUM", 5000.01, 1), (2, "SILVER", 5000.01, 1)]
