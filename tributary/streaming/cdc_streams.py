"""Change capture kept current across micro-batches and restarts.

Type 1: the state is the latest event per key *including tombstones*, so an
older event that arrives after a newer delete cannot bring the key back.
``scd1_stream`` keeps that state in Spark's own state store: a streaming
``max`` of a struct led by the sequence, grouped by key, in update mode.  Each
micro-batch writes only the keys it changed (one folder per batch id), so the
work per batch follows the batch, not the table.  The type 1 table is the
live rows of the newest entry per key over those folders, and ``fold_scd1``
compacts the folders into one base snapshot.  ``scd1_snapshot_stream`` is
the simpler variant that rewrites a full snapshot per batch.

Type 2: a late older event can split a range, and a delete leaves no version
row, so the versions alone cannot absorb late events.  The events are kept
(one folder per batch); each batch writes only the versions that its events open
or end, and readers merge them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json_changes import tag_messages
from tributary.operators import cdc
from tributary.streaming.runner import BatchFolders, Snapshots, committed, drain


def state_schema(events_schema: T.StructType, spec: cdc.ChangeSpec) -> T.StructType:
    """Columns of the type 1 state: keys, sequence, ``_deleted``, payload."""
    by_name = {f.name: f for f in events_schema.fields}
    payload = [c for c in events_schema.fieldNames()
               if c not in (*spec.keys, spec.sequence_by, *spec.exclude)]
    return T.StructType(
        [by_name[k] for k in spec.keys]
        + [by_name[spec.sequence_by], T.StructField("_deleted", T.BooleanType())]
        + [by_name[c] for c in payload]
    )


def scd1_stream(
    spark: SparkSession,
    events: DataFrame,
    spec: cdc.ChangeSpec,
    changes_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keep a type 1 table current through the state store; returns its live rows.

    ``events`` is a streaming DataFrame of change events.  Exact copies need no
    removal: a ``max`` is unchanged by them.
    """
    payload = spec.payload_of(events)
    packed = F.struct(
        F.col(spec.sequence_by).alias(spec.sequence_by),
        spec.is_delete().alias("_deleted"),
        *[F.col(c).alias(c) for c in payload],
    )
    latest = cdc.orderable(events, spec).groupBy(*spec.keys).agg(F.max(packed).alias("_latest"))
    out = BatchFolders(spark, changes_root)

    def each(changed: DataFrame, batch_id: int) -> None:
        out.write(batch_id, changed.select(*spec.keys, "_latest.*"))

    drain(latest.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint))
    return read_scd1(spark, changes_root, spec)


def read_scd1(spark: SparkSession, changes_root: str, spec: cdc.ChangeSpec) -> DataFrame:
    """The type 1 table from the per-batch changed keys (newest entry per key)."""
    rows = BatchFolders(spark, changes_root).read().drop("batch_id")
    payload = [c for c in rows.columns if c not in (*spec.keys, spec.sequence_by, "_deleted")]
    return cdc.live_rows(cdc.latest_state_of_rows(rows, spec, payload), spec)


def fold_scd1(spark: SparkSession, changes_root: str, spec: cdc.ChangeSpec, target: str) -> DataFrame:
    """Compact the per-batch changes into one latest-state table at ``target``
    (tombstones kept), for readers that should not merge many folders."""
    rows = BatchFolders(spark, changes_root).read().drop("batch_id")
    payload = [c for c in rows.columns if c not in (*spec.keys, spec.sequence_by, "_deleted")]
    cdc.latest_state_of_rows(rows, spec, payload).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def scd1_snapshot_stream(
    spark: SparkSession,
    events: DataFrame,
    spec: cdc.ChangeSpec,
    state_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keep a type 1 table current as one full snapshot per micro-batch:
    snapshot ``n`` folds batch ``n`` into snapshot ``n - 1`` (tombstones kept).
    Simple and easy to read, but each batch rewrites the whole state."""
    schema = state_schema(events.schema, spec)
    snaps = Snapshots(spark, state_root, lambda: spark.createDataFrame([], schema))

    def each(batch: DataFrame, batch_id: int) -> None:
        snaps.apply(batch_id, lambda prev: cdc.merge_state(prev, cdc.distinct_events(batch), spec))

    drain(events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return cdc.live_rows(snaps.latest(), spec)


def scd2_stream(
    spark: SparkSession,
    events: DataFrame,
    spec: cdc.ChangeSpec,
    events_root: str,
    versions_root: str,
    checkpoint: str,
) -> DataFrame:
    """Keep a type 2 table current; returns its versions after the run.

    Each batch writes only the versions that its events open or end; ``read_scd2`` merges
    the batches.
    """
    kept, versions = BatchFolders(spark, events_root), BatchFolders(spark, versions_root)
    kept_schema = T.StructType([*events.schema.fields, T.StructField("batch_id", T.LongType())])

    def each(batch: DataFrame, batch_id: int) -> None:
        if committed(spark, versions.path(batch_id)):
            return
        kept.write(batch_id, cdc.orderable(cdc.distinct_events(batch), spec))
        history = kept.read(kept_schema).filter(F.col("batch_id") <= batch_id)
        fresh = history.filter(F.col("batch_id") == batch_id)
        versions.write(batch_id, cdc.changed_versions(history.drop("batch_id"), fresh, spec))

    drain(events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint))
    return read_scd2(spark, versions_root, cdc.versions_schema(events.schema, spec))


def read_scd2(spark: SparkSession, versions_root: str, schema: T.StructType) -> DataFrame:
    """The type 2 table from the versions that each batch changed."""
    return cdc.merged_versions(BatchFolders(spark, versions_root).read(schema).select(*schema.names))


def json_scd1_stream(
    spark: SparkSession,
    messages: DataFrame,
    spec: cdc.ChangeSpec,
    changes_root: str,
    quarantine_root: str,
    checkpoint: str,
) -> DataFrame:
    """Decode JSON change messages as they stream in and keep a type 1 table.

    Decoding is a column expression inside the streaming plan.  Undecodable
    messages go to a quarantine table by a second query over the same source
    with its own checkpoint; decoded events feed ``scd1_stream``.
    """
    tagged = tag_messages(messages)
    bad = tagged.filter(~F.col("decoded")).select(*messages.columns)
    out = BatchFolders(spark, quarantine_root)
    drain(bad.writeStream.foreachBatch(lambda df, bid: out.write(bid, df))
          .option("checkpointLocation", f"{checkpoint}/quarantine"))
    events = tagged.filter(F.col("decoded")).select(
        "customer_id", "name", "city", "operation", "sequence_num", "event_time"
    )
    return scd1_stream(spark, events, spec, changes_root, f"{checkpoint}/changes")
