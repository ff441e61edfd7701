"""Change-capture jobs against reference SQL over the sf0.01 tables."""

import pytest

from tributary.plans import cdc_jobs as J
from tests.support import assert_same, data_dir, duck

ROOT = data_dir("sf0.01")


@pytest.fixture(scope="module")
def con():
    return duck(ROOT)


@pytest.mark.parametrize(
    "job, sql",
    [
        (J.cdc_customers_scd1, J.CUSTOMERS_SCD1_SQL),
        (J.cdc_customers_scd2, J.SCD2_TABLE_SQL),
        (J.scd2_current, J.SCD2_CURRENT_SQL),
        (J.scd2_point_in_time, J.SCD2_POINT_IN_TIME_SQL),
        (J.scd2_change_count, J.SCD2_CHANGE_COUNT_SQL),
        (J.cdc_json_decode, J.CDC_JSON_DECODE_SQL),
        (J.cdc_json_to_scd1, J.JSON_SCD1_SQL),
        (J.cdc_json_to_scd2, J.JSON_SCD2_SQL),
        (J.orders_with_city_at_order_time, J.ORDERS_WITH_CITY_SQL),
        (J.revenue_by_current_city, J.REVENUE_BY_CURRENT_CITY_SQL),
        (J.cdc_integrity_report, J.CDC_INTEGRITY_REPORT_SQL),
        (J.customers_as_of_time, J.CUSTOMERS_AS_OF_TIME_SQL),
        (J.quarantine_reasons, J.QUARANTINE_REASONS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_matches_reference_sql(spark, con, job, sql):
    assert_same(job(spark, ROOT), con, sql)
