"""Batch change-capture jobs over the customer change feeds.

``customer_cdc`` holds typed change events (key customer_id, ordered by
sequence_num, DELETE operations delete); ``cdc_json_feed`` holds the same
kind of change as raw JSON messages ordered by ``ts_ms``.  The jobs build type
1 and type 2 customer tables, read them at a point, count attribute changes,
and attach customer state to orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.columns import is_completed, utc_timestamp
from tributary.functions.json_changes import quarantine_reason, tag_messages
from tributary.operators import cdc
from tributary.plans.common import Run, read
from tributary.sources import tables

CHANGE_COLUMNS = ("customer_id", "name", "city", "operation", "sequence_num", "event_time")
SCD1_COLUMNS = ("customer_id", "name", "city", "event_time")
SCD2_COLUMNS = (*SCD1_COLUMNS, cdc.START, cdc.END)

# Default period for counting city changes (UTC, end exclusive).
CHANGE_PERIOD = (dt.datetime(2025, 3, 8), dt.datetime(2025, 3, 22))


def customer_changes(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, "customer_cdc").select(*CHANGE_COLUMNS)


def scd1_table(changes: DataFrame) -> DataFrame:
    return cdc.scd1(changes, cdc.CUSTOMER_CHANGES).select(*SCD1_COLUMNS)


def scd2_table(changes: DataFrame) -> DataFrame:
    return cdc.scd2(changes, cdc.CUSTOMER_CHANGES).select(*SCD2_COLUMNS)


def cdc_customers_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 customer table from the change events, written and read back."""
    run = Run(spark, "customers-scd1")
    return run.publish(scd1_table(customer_changes(spark, root)), "customers_scd1",
                       "Latest live row per customer (type 1).")


def cdc_customers_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 customer table with validity ranges in sequence units."""
    run = Run(spark, "customers-scd2")
    return run.publish(scd2_table(customer_changes(spark, root)), "customers_scd2",
                       "Every customer version with [__START_AT, __END_AT) in sequence units (type 2).")


def scd2_current(spark: SparkSession, root: str) -> DataFrame:
    """Open rows of the type 2 table; equal to the type 1 table plus __START_AT."""
    return cdc.scd2_current(scd2_table(customer_changes(spark, root)))


def middle_sequence(changes: DataFrame) -> int:
    """The midpoint of the smallest and greatest sequence (one aggregate row)."""
    row = changes.agg(F.min("sequence_num").alias("lo"), F.max("sequence_num").alias("hi")).first()
    return (int(row["lo"]) + int(row["hi"])) // 2


def scd2_point_in_time(spark: SparkSession, root: str, at_seq: int | None = None) -> DataFrame:
    """Each customer's version valid at ``at_seq`` (default: the middle of the
    sequence range)."""
    changes = customer_changes(spark, root)
    at = middle_sequence(changes) if at_seq is None else at_seq
    return cdc.scd2_at(scd2_table(changes), at).select(
        "customer_id", "name", "city", cdc.START, cdc.END
    )


# Default time for reading customers as of a moment (UTC).
AS_OF_TIME = dt.datetime(2025, 3, 16, 12, 0, 0)


def customers_as_of_time(spark: SparkSession, root: str, at: dt.datetime | None = None) -> DataFrame:
    """Each customer as they stood at a UTC time: the change with the highest
    sequence among those made at or before it, unless it was a delete."""
    state = cdc.state_at_time(customer_changes(spark, root), cdc.CUSTOMER_CHANGES, "event_time",
                              utc_timestamp(at or AS_OF_TIME))
    return state.select("customer_id", "name", "city", "event_time", cdc.START)


def scd2_change_count(spark: SparkSession, root: str, from_ts: dt.datetime | None = None,
                      to_ts: dt.datetime | None = None) -> DataFrame:
    """Per customer, city changes among its versions whose event_time is in
    [from_ts, to_ts)."""
    lo, hi = from_ts or CHANGE_PERIOD[0], to_ts or CHANGE_PERIOD[1]
    versions = scd2_table(customer_changes(spark, root))
    return cdc.scd2_changes(
        versions, ["customer_id"], "city", "event_time",
        utc_timestamp(lo),
        utc_timestamp(hi),
    ).select("customer_id", F.col("city_changes").cast("long"))


def decode_feed(run: Run, messages: DataFrame) -> DataFrame:
    """Decode JSON messages in one parsing pass; quarantine the rest.

    One job writes every message with its outcome (partitioned by it), so the
    payloads are parsed once.  Undecodable messages stay in the
    ``outcome=quarantine`` folder with their offsets and raw payloads; the decoded
    events are read back from the other folder.
    """
    path = run.path("messages")
    tagged = tag_messages(messages)
    outcome = F.when(F.col("decoded"), "decoded").otherwise("quarantine")
    tagged.withColumn("outcome", outcome).drop("decoded").write.partitionBy("outcome").parquet(path)
    back = run.spark.read.parquet(path)
    tables.register(run.spark, run.table("change_messages"), path,
                    "Change messages by outcome; outcome=quarantine holds the undecodable ones.")
    return back.filter(F.col("outcome") == "decoded").drop("outcome", "payload")


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Undecodable JSON change messages counted by reason, with the offset
    range each reason spans, to see what the quarantine holds and why."""
    feed = read(spark, root, "cdc_json_feed")
    reasons = feed.select("record_offset", quarantine_reason("payload").alias("reason")).filter(
        F.col("reason").isNotNull())
    return reasons.groupBy("reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )


def json_changes(run: Run, root: str) -> DataFrame:
    decoded = decode_feed(run, read(run.spark, root, "cdc_json_feed"))
    return decoded.select(*CHANGE_COLUMNS)


def cdc_json_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed change events from the JSON feed, one per decodable message."""
    run = Run(spark, "json-decode")
    decoded = decode_feed(run, read(spark, root, "cdc_json_feed"))
    return decoded.select("record_offset", *CHANGE_COLUMNS)


def cdc_json_to_scd1(spark: SparkSession, root: str) -> DataFrame:
    """Type 1 customer table from the JSON feed (ordered by ts_ms)."""
    run = Run(spark, "json-scd1")
    return run.publish(scd1_table(json_changes(run, root)), "json_customers_scd1",
                       "Latest live row per customer from JSON changes (type 1).")


def cdc_json_to_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 customer table from the JSON feed, ranges in ts_ms units."""
    run = Run(spark, "json-scd2")
    return run.publish(scd2_table(json_changes(run, root)), "json_customers_scd2",
                       "Every customer version from JSON changes, ranges in ts_ms (type 2).")


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    orders = read(spark, root, "order_feed")
    return orders.filter(is_completed("status") & (F.col("amount") > 0))


def orders_with_city_at_order_time(spark: SparkSession, root: str) -> DataFrame:
    """Each completed order with the city its customer had when it was placed."""
    orders = silver_orders(spark, root).select("order_id", "customer_id", "order_time", "amount")
    return cdc.state_as_of(
        orders, "order_time", customer_changes(spark, root), cdc.CUSTOMER_CHANGES,
        "event_time", ["city"],
    ).select("order_id", "customer_id", "order_time", "amount", "city")


def revenue_by_current_city(spark: SparkSession, root: str) -> DataFrame:
    """Completed-order revenue by each customer's current city.

    Orders are summed per customer before the join, so the join sees one row
    per customer on both sides and a customer with a huge share of orders
    costs no more than any other.
    """
    per_customer = silver_orders(spark, root).groupBy("customer_id").agg(
        F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    current = scd1_table(customer_changes(spark, root)).select("customer_id", "city")
    joined = per_customer.join(current, on="customer_id", how="left")
    return joined.groupBy("city").agg(
        F.sum("revenue").alias("total_revenue"), F.sum("orders").cast("long").alias("total_orders")
    )


# Reference SQL over the input tables (views named as the tables).
_DISTINCT_CHANGES = "SELECT DISTINCT customer_id, name, city, operation, sequence_num, event_time FROM customer_cdc"

CUSTOMERS_SCD1_SQL = f"""
SELECT customer_id, name, city, event_time FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sequence_num DESC) AS rn
  FROM ({_DISTINCT_CHANGES}) e) WHERE rn = 1 AND operation IS DISTINCT FROM 'DELETE'
"""

CUSTOMERS_SCD2_SQL = f"""
SELECT customer_id, name, city, event_time, sequence_num AS __START_AT,
       LEAD(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS __END_AT,
       operation
FROM ({_DISTINCT_CHANGES}) e
"""

SCD2_TABLE_SQL = f"""
SELECT customer_id, name, city, event_time, __START_AT, __END_AT
FROM ({CUSTOMERS_SCD2_SQL}) v WHERE operation IS DISTINCT FROM 'DELETE'
"""

SCD2_CURRENT_SQL = f"""
SELECT customer_id, name, city, event_time, __START_AT FROM ({SCD2_TABLE_SQL}) v WHERE __END_AT IS NULL
"""

SCD2_POINT_IN_TIME_SQL = f"""
WITH pt AS (SELECT (MIN(sequence_num) + MAX(sequence_num)) // 2 AS s FROM customer_cdc)
SELECT customer_id, name, city, __START_AT, __END_AT FROM ({SCD2_TABLE_SQL}) v, pt
WHERE __START_AT <= pt.s AND (__END_AT IS NULL OR pt.s < __END_AT)
"""

SCD2_CHANGE_COUNT_SQL = f"""
WITH v AS (
  SELECT *, LAG(city) OVER (PARTITION BY customer_id ORDER BY __START_AT) AS prev_city,
         ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY __START_AT) AS n
  FROM ({SCD2_TABLE_SQL}) t)
SELECT customer_id, COUNT(*) FILTER (WHERE n > 1 AND city IS DISTINCT FROM prev_city) AS city_changes
FROM v WHERE event_time >= TIMESTAMPTZ '2025-03-08 00:00:00+00' AND event_time < TIMESTAMPTZ '2025-03-22 00:00:00+00'
GROUP BY customer_id
"""

CDC_JSON_DECODE_SQL = """
WITH m AS (
  SELECT record_offset, payload FROM cdc_json_feed
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
f AS (
  SELECT record_offset,
         CASE WHEN json_type(payload, '$.customer_id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(payload, '$.customer_id') AS INTEGER) END AS customer_id,
         json_extract_string(payload, '$.name') AS name,
         json_extract_string(payload, '$.city') AS city,
         json_extract_string(payload, '$.op') AS op,
         CASE WHEN json_type(payload, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(payload, '$.ts_ms') AS BIGINT) END AS ts_ms
  FROM m)
SELECT record_offset, customer_id, name, city,
       CASE op WHEN 'i' THEN 'INSERT' WHEN 'u' THEN 'UPDATE' ELSE 'DELETE' END AS operation,
       ts_ms AS sequence_num, make_timestamp(ts_ms * 1000) AS event_time
FROM f WHERE customer_id IS NOT NULL AND op IN ('i', 'u', 'd') AND ts_ms IS NOT NULL
"""

_DISTINCT_JSON_CHANGES = f"""
SELECT DISTINCT customer_id, name, city, operation, sequence_num, event_time FROM ({CDC_JSON_DECODE_SQL}) d
"""

JSON_SCD1_SQL = f"""
SELECT customer_id, name, city, event_time FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sequence_num DESC) AS rn
  FROM ({_DISTINCT_JSON_CHANGES}) e) WHERE rn = 1 AND operation <> 'DELETE'
"""

JSON_SCD2_SQL = f"""
SELECT customer_id, name, city, event_time, __START_AT, __END_AT FROM (
  SELECT customer_id, name, city, event_time, operation, sequence_num AS __START_AT,
         LEAD(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num) AS __END_AT
  FROM ({_DISTINCT_JSON_CHANGES}) e) WHERE operation <> 'DELETE'
"""

ORDERS_WITH_CITY_SQL = """
WITH ev AS (SELECT DISTINCT customer_id, city, operation, sequence_num, event_time FROM customer_cdc),
o AS (SELECT order_id, customer_id, order_time, amount FROM order_feed
      WHERE status = 'COMPLETED' AND amount > 0),
pick AS (
  SELECT o.*, e.city, e.operation, e.sequence_num,
         ROW_NUMBER() OVER (PARTITION BY o.rid ORDER BY e.sequence_num DESC NULLS LAST) AS rn
  FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM o) o
  LEFT JOIN ev e ON e.customer_id = o.customer_id AND e.event_time <= o.order_time)
SELECT order_id, customer_id, order_time, amount,
       CASE WHEN operation = 'DELETE' THEN NULL ELSE city END AS city
FROM pick WHERE rn = 1
"""

REVENUE_BY_CURRENT_CITY_SQL = f"""
SELECT s.city, SUM(o.amount) AS total_revenue, COUNT(*) AS total_orders
FROM (SELECT * FROM order_feed WHERE status = 'COMPLETED' AND amount > 0) o
LEFT JOIN ({CUSTOMERS_SCD1_SQL}) s ON s.customer_id = o.customer_id
GROUP BY s.city
"""


def cdc_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of customer change events that cannot be ordered, repeat, conflict,
    delete an absent key or change nothing."""
    return cdc.integrity_checks(customer_changes(spark, root), cdc.CUSTOMER_CHANGES)


CDC_INTEGRITY_REPORT_SQL = f"""
WITH d AS ({_DISTINCT_CHANGES}),
o AS (SELECT * FROM d WHERE customer_id IS NOT NULL AND sequence_num IS NOT NULL),
p AS (SELECT *, LAG(operation = 'DELETE') OVER w AS p_del, LAG(name) OVER w AS p_name,
             LAG(city) OVER w AS p_city, ROW_NUMBER() OVER w AS n
      FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY sequence_num))
SELECT 'null_key' AS "check", COUNT(*) FILTER (WHERE customer_id IS NULL) AS rows FROM customer_cdc
UNION ALL SELECT 'null_sequence', COUNT(*) FILTER (WHERE sequence_num IS NULL) FROM customer_cdc
UNION ALL SELECT 'redelivered_copies', (SELECT COUNT(*) FROM customer_cdc) - (SELECT COUNT(*) FROM d)
UNION ALL SELECT 'sequence_conflicts', COUNT(*) FROM (
  SELECT customer_id, sequence_num FROM o GROUP BY 1, 2 HAVING COUNT(*) > 1)
UNION ALL SELECT 'delete_of_absent_key', COUNT(*) FILTER (WHERE operation = 'DELETE' AND (n = 1 OR p_del)) FROM p
UNION ALL SELECT 'unchanged_updates', COUNT(*) FILTER (
  WHERE operation <> 'DELETE' AND n > 1 AND NOT p_del
    AND name IS NOT DISTINCT FROM p_name AND city IS NOT DISTINCT FROM p_city) FROM p
"""

CUSTOMERS_AS_OF_TIME_SQL = f"""
SELECT customer_id, name, city, event_time, sequence_num AS __START_AT FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY sequence_num DESC) AS rn
  FROM ({_DISTINCT_CHANGES}) e WHERE event_time <= TIMESTAMPTZ '2025-03-16 12:00:00+00')
WHERE rn = 1 AND operation IS DISTINCT FROM 'DELETE'
"""

QUARANTINE_REASONS_SQL = """
WITH m AS (
  SELECT record_offset, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE FALSE END AS is_object
  FROM cdc_json_feed),
f AS (
  SELECT record_offset, payload, is_object,
         CASE WHEN is_object THEN CASE WHEN json_type(payload, '$.customer_id') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(payload, '$.customer_id') AS INTEGER) END END AS customer_id,
         CASE WHEN is_object THEN json_extract_string(payload, '$.op') END AS op,
         CASE WHEN is_object THEN CASE WHEN json_type(payload, '$.ts_ms') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract(payload, '$.ts_ms') AS BIGINT) END END AS ts_ms
  FROM m),
r AS (
  SELECT record_offset,
         CASE WHEN payload IS NULL OR trim(payload) = '' THEN 'empty'
              WHEN NOT is_object THEN 'not a JSON object'
              WHEN customer_id IS NULL THEN 'missing customer_id'
              WHEN op IS NULL OR op NOT IN ('i', 'u', 'd') THEN 'operation not i, u or d'
              WHEN ts_ms IS NULL THEN 'missing ts_ms' END AS reason
  FROM f)
SELECT reason, COUNT(*) AS messages, MIN(record_offset) AS first_offset, MAX(record_offset) AS last_offset
FROM r WHERE reason IS NOT NULL GROUP BY reason
"""
