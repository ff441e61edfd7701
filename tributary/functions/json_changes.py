"""Decoding JSON change messages into a typed change stream.

A message is one JSON object with ``customer_id`` (int), ``name``, ``city``,
``op`` (i, u or d) and ``ts_ms`` (source time in epoch milliseconds, the
ordering value).  ``from_json`` parses in the JVM: field order, spacing, extra
fields and escaped or raw Unicode all decode alike, and a missing field is
NULL.  A message decodes when it is an object with a non-null integer
``customer_id``, an ``op`` exactly i, u or d, and a non-null ``ts_ms``;
anything else goes to quarantine with its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a change message, as declared for parsing.
CHANGE_JSON_DDL = "customer_id INT, name STRING, city STRING, op STRING, ts_ms BIGINT"

# Operation codes of a change message and the operation each stands for.
OPERATIONS = {"i": "INSERT", "u": "UPDATE", "d": "DELETE"}


def parsed(payload: str | Column = "payload") -> Column:
    """The payload parsed against the declared fields, NULL when it is not one JSON object.

    The parser ignores what follows a complete value.  So the payload is parsed as the first
    element of an array that ends in a mark of its own, the payload's hash: only if that mark
    is the second element was the whole payload one value.  A field of another type than
    declared is NULL.
    """
    col = F.col(payload) if isinstance(payload, str) else payload
    mark = F.xxhash64(col)
    marked = F.concat(F.lit("["), col, F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]"))
    found = F.from_json(marked, f"array<struct<{CHANGE_JSON_DDL}, _mark: bigint>>")
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))["_mark"] == mark), F.get(found, F.lit(0)))


def operation(op: Column) -> Column:
    expr = None
    for code, name in OPERATIONS.items():
        expr = F.when(op == code, name) if expr is None else expr.when(op == code, name)
    return expr


def is_decodable(msg: Column) -> Column:
    return F.coalesce(
        msg.isNotNull()
        & msg["customer_id"].isNotNull()
        & msg["op"].isin(*OPERATIONS)
        & msg["ts_ms"].isNotNull(),
        F.lit(False),
    )


def tag_messages(messages: DataFrame, payload: str = "payload") -> DataFrame:
    """Every message with its decoded fields and ``decoded`` (boolean).

    Decoded fields: customer_id, name, city, operation, sequence_num (= ts_ms)
    and event_time (ts_ms as a UTC timestamp); NULL on undecodable messages.
    The payload is kept only on undecodable messages, for quarantine.
    """
    keep = [c for c in messages.columns if c != payload]
    msg = messages.withColumn("_msg", parsed(payload)).withColumn("decoded", is_decodable(F.col("_msg")))
    ok = F.col("decoded")
    return msg.select(
        *keep,
        F.when(~ok, F.col(payload)).alias(payload),
        "decoded",
        F.when(ok, F.col("_msg.customer_id")).alias("customer_id"),
        F.when(ok, F.col("_msg.name")).alias("name"),
        F.when(ok, F.col("_msg.city")).alias("city"),
        F.when(ok, operation(F.col("_msg.op"))).alias("operation"),
        F.when(ok, F.col("_msg.ts_ms")).alias("sequence_num"),
        F.when(ok, F.timestamp_millis(F.col("_msg.ts_ms"))).alias("event_time"),
    )


def split_messages(messages: DataFrame, payload: str = "payload") -> tuple[DataFrame, DataFrame]:
    """Decoded change events and quarantined messages (input columns)."""
    tagged = tag_messages(messages, payload)
    decoded = tagged.filter("decoded").drop("decoded", payload)
    quarantine = tagged.filter(~F.col("decoded")).select(*messages.columns)
    return decoded, quarantine


def quarantine_reason(payload: str | Column = "payload") -> Column:
    """Why a message does not decode, NULL when it does: empty, not a JSON
    object, missing customer_id, operation not i/u/d, or missing ts_ms (the
    first that applies).  Malformed text is told apart from an object with
    missing fields by the parser's corrupt-record column."""
    col = F.col(payload) if isinstance(payload, str) else payload
    msg = F.from_json(col, CHANGE_JSON_DDL + ", _corrupt STRING",
                      {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"})
    return (
        F.when(col.isNull() | (F.trim(col) == ""), F.lit("empty"))
        .when(parsed(col).isNull() | msg.isNull() | msg["_corrupt"].isNotNull(), F.lit("not a JSON object"))
        .when(msg["customer_id"].isNull(), F.lit("missing customer_id"))
        .when(~F.coalesce(msg["op"].isin(*OPERATIONS), F.lit(False)), F.lit("operation not i, u or d"))
        .when(msg["ts_ms"].isNull(), F.lit("missing ts_ms"))
    )
