"""Change data capture into type 1 and type 2 slowly changing dimensions.

A change stream has key columns, payload columns, an ordering column
(``sequence_by``: higher is newer, whatever the arrival order) and a delete
predicate.  Inserts and updates are both upserts.  Exact duplicate events
count once.

* Type 1 keeps the latest live row per key.  It is a grouped ``max`` of a
  struct led by the sequence, an aggregate Spark combines map-side, so a key
  with a third of all events is reduced inside every task before the shuffle.
  Deletes take part in the ``max`` and are removed only afterwards, so an
  older event can never undo a newer delete.
* Type 2 keeps every non-delete event as a version valid from its sequence
  up to the key's next event of any kind (``[__START_AT, __END_AT)``).  The
  "next event" comes from ``ordering.with_neighbor``, which splits hot keys
  across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.ordering import with_neighbor, with_running_max

START = "__START_AT"
END = "__END_AT"


@dataclass(frozen=True)
class ChangeSpec:
    """How to read a change stream."""

    keys: tuple[str, ...]
    sequence_by: str
    delete_when: str
    exclude: tuple[str, ...] = ()
    payload: tuple[str, ...] = field(default=())

    def is_delete(self) -> Column:
        return F.coalesce(F.expr(self.delete_when), F.lit(False))

    def payload_of(self, df: DataFrame | T.StructType) -> list[str]:
        if self.payload:
            return list(self.payload)
        skip = set(self.keys) | {self.sequence_by} | set(self.exclude)
        return [c for c in (df.names if isinstance(df, T.StructType) else df.columns) if c not in skip]


# Customer change events: key customer_id, ordered by sequence_num.
CUSTOMER_CHANGES = ChangeSpec(
    keys=("customer_id",),
    sequence_by="sequence_num",
    delete_when="operation = 'DELETE'",
    exclude=("operation",),
)


def distinct_events(changes: DataFrame) -> DataFrame:
    """Collapse exact duplicate events (redeliveries)."""
    return changes.dropDuplicates()


def orderable(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Events that have a key and a sequence; the others cannot be placed in a
    key's history (``integrity_checks`` counts them)."""
    cond = F.col(spec.sequence_by).isNotNull()
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return changes.filter(cond)


def latest_state(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """One row per key: its highest-sequence event, deletes included.

    Columns: keys, the sequence, ``_deleted`` and the payload.  This is the
    state a type 1 table needs to stay correct when older events arrive
    later: tombstones keep their sequence.
    """
    payload = spec.payload_of(changes)
    packed = F.struct(
        F.col(spec.sequence_by).alias(spec.sequence_by),
        spec.is_delete().alias("_deleted"),
        *[F.col(c).alias(c) for c in payload],
    )
    return (
        changes.groupBy(*spec.keys)
        .agg(F.max(packed).alias("_latest"))
        .select(*spec.keys, "_latest.*")
    )


def merge_state(state: DataFrame, changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Fold new events into a latest-state table (tombstones kept)."""
    payload = [c for c in state.columns if c not in (*spec.keys, spec.sequence_by, "_deleted")]
    events = changes.select(
        *spec.keys,
        F.col(spec.sequence_by),
        spec.is_delete().alias("_deleted"),
        *[F.col(c) for c in payload],
    )
    both = state.select(*spec.keys, spec.sequence_by, "_deleted", *payload).unionByName(orderable(events, spec))
    return latest_state_of_rows(both, spec, payload)


def latest_state_of_rows(rows: DataFrame, spec: ChangeSpec, payload: Sequence[str]) -> DataFrame:
    """``latest_state`` for rows that already carry a ``_deleted`` flag."""
    packed = F.struct(
        F.col(spec.sequence_by).alias(spec.sequence_by),
        F.col("_deleted").alias("_deleted"),
        *[F.col(c).alias(c) for c in payload],
    )
    return rows.groupBy(*spec.keys).agg(F.max(packed).alias("_latest")).select(*spec.keys, "_latest.*")


def live_rows(state: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 1 rows from a latest-state table: tombstones and bookkeeping removed."""
    return state.filter(~F.col("_deleted")).drop("_deleted", spec.sequence_by)


def scd1(changes: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Type 1 table: the latest live row per key, excluded columns dropped."""
    return live_rows(latest_state(distinct_events(orderable(changes, spec)), spec), spec)


def scd2(changes: DataFrame, spec: ChangeSpec, num_segments: int | None = None) -> DataFrame:
    """Type 2 table: one version per non-delete event with its validity range.

    ``__START_AT`` is the event's sequence; ``__END_AT`` the sequence of the
    key's next event of any kind, NULL for the open version.  A delete closes
    the open version and adds no row, so a re-insert leaves a gap.
    """
    events = distinct_events(orderable(changes, spec))
    payload = spec.payload_of(events)
    flagged = events.select(
        *spec.keys, spec.sequence_by, spec.is_delete().alias("_deleted"), *payload
    )
    chained = with_neighbor(
        flagged, spec.keys, spec.sequence_by, [spec.sequence_by], "_next", "next", num_segments
    )
    return chained.filter(~F.col("_deleted")).select(
        *spec.keys,
        *payload,
        F.col(spec.sequence_by).alias(START),
        F.col(f"_next.{spec.sequence_by}").alias(END),
    )


def versions_schema(events: T.StructType, spec: ChangeSpec) -> T.StructType:
    """Columns of the type 2 table that ``scd2`` makes from such events."""
    sequence = events[spec.sequence_by].dataType
    return T.StructType([*[events[c] for c in (*spec.keys, *spec.payload_of(events))],
                         T.StructField(START, sequence), T.StructField(END, sequence)])


def changed_versions(history: DataFrame, fresh: DataFrame, spec: ChangeSpec) -> DataFrame:
    """The type 2 versions that the ``fresh`` events, which ``history`` holds too, open or end.

    Per key these lie between the event just before its oldest fresh event and the one just
    after its newest.  ``merged_versions`` joins the results of many calls.
    """
    keys, seq = list(spec.keys), F.col(spec.sequence_by)
    touched = fresh.groupBy(*keys).agg(F.min(seq).alias("_oldest"), F.max(seq).alias("_newest"))
    spans = history.select(*keys, seq).join(touched, keys).groupBy(*keys).agg(
        F.coalesce(F.max(F.when(seq < F.col("_oldest"), seq)), F.min("_oldest")).alias("_from"),
        F.coalesce(F.min(F.when(seq > F.col("_newest"), seq)), F.max("_newest")).alias("_to"),
    ).persist()
    # Two numbers for all keys: as literals they reach the Parquet scan, which skips files
    # of older events that lie outside them.
    low, high = spans.agg(F.min("_from"), F.max("_to")).first()
    around = history.filter(seq.between(F.lit(low), F.lit(high))).join(spans, keys)
    # The result reads a checkpoint of these events, so the spans are done with after this.
    versions = scd2(around.filter(seq.between(F.col("_from"), F.col("_to"))).drop("_from", "_to"), spec)
    spans.unpersist()
    return versions


def merged_versions(parts: DataFrame) -> DataFrame:
    """The type 2 table from the versions that ``changed_versions`` gave over time.

    Later events can only bring a version's end forward, so the smallest known end holds;
    a version that no event has ended yet has none.
    """
    return parts.groupBy(*[c for c in parts.columns if c != END]).agg(F.min(END).alias(END))


def scd2_current(versions: DataFrame) -> DataFrame:
    """Open versions of a type 2 table: the current row of each live key."""
    return versions.filter(F.col(END).isNull()).drop(END)


def scd2_at(versions: DataFrame, at: int | Column) -> DataFrame:
    """The version valid at a sequence value: start <= at < end (or open)."""
    at = F.lit(at) if not isinstance(at, Column) else at
    return versions.filter((F.col(START) <= at) & (F.col(END).isNull() | (at < F.col(END))))


def state_at_time(changes: DataFrame, spec: ChangeSpec, time_col: str, at: Column) -> DataFrame:
    """Each key's row as it stood at time ``at``: its highest-sequence event
    among those with ``time_col`` at or before ``at``, unless that event is a
    delete.  One grouped ``max`` over the filtered events (combined map-side);
    ``__START_AT`` is that event's sequence."""
    events = distinct_events(orderable(changes, spec)).filter(F.col(time_col) <= at)
    state = latest_state(events, spec)
    return state.filter(~F.col("_deleted")).withColumnRenamed(spec.sequence_by, START).drop("_deleted")


def scd2_changes(
    versions: DataFrame,
    keys: Sequence[str],
    attribute: str,
    time_col: str,
    start: Column,
    end: Column,
    num_segments: int | None = None,
) -> DataFrame:
    """Per key: how many of its versions with ``time_col`` in [start, end) changed
    ``attribute`` compared with the key's previous version (NULL-safe, the first
    version is never a change).  Keys without versions in the period are absent.
    """
    prev = with_neighbor(versions, keys, START, [attribute], "_prev", "prev", num_segments)
    changed = F.col("_prev").isNotNull() & ~F.col(attribute).eqNullSafe(F.col(f"_prev.{attribute}"))
    in_period = (F.col(time_col) >= start) & (F.col(time_col) < end)
    return (
        prev.filter(in_period)
        .groupBy(*keys)
        .agg(F.count_if(changed).alias(f"{attribute}_changes"))
    )


def state_as_of(
    facts: DataFrame,
    fact_time: str,
    changes: DataFrame,
    spec: ChangeSpec,
    change_time: str,
    values: Sequence[str],
    num_segments: int | None = None,
) -> DataFrame:
    """Attach to each fact row the key's state at the fact's time.

    The state is the change event with the highest sequence among the key's
    events whose ``change_time`` is at or before ``fact_time``; ``values``
    come back NULL when that event is a delete or there is none.  Facts and
    events are merged into one ordered stream per key, events first at equal
    times, and a running ``max`` carries the latest state forward, so a hot
    key is split across tasks like any other.
    """
    key = list(spec.keys)
    events = distinct_events(changes).filter(
        F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key))
    )
    state_type = F.struct(
        F.col(spec.sequence_by).alias("_seq"),
        spec.is_delete().alias("_deleted"),
        *[F.col(v).alias(v) for v in values],
    )
    fact_cols = [c for c in facts.columns]
    ev = events.select(
        *[F.col(k) for k in key],
        F.col(change_time).alias("_t"),
        F.lit(0).alias("_kind"),
        state_type.alias("_state"),
        F.lit(None).cast("struct<" + ",".join(f"`{c}`:{t}" for c, t in facts.dtypes) + ">").alias("_fact"),
    )
    fa = facts.select(
        *[F.col(k) for k in key],
        F.col(fact_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast(ev.schema["_state"].dataType).alias("_state"),
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"),
    )
    stream = ev.unionByName(fa)
    scanned = with_running_max(stream, key, ["_t", "_kind"], F.col("_state"), "_asof", num_segments)
    live = ~F.coalesce(F.col("_asof._deleted"), F.lit(True))
    return scanned.filter(F.col("_kind") == 1).select(
        "_fact.*",
        *[F.when(live, F.col(f"_asof.{v}")).alias(v) for v in values],
    )


def integrity_checks(changes: DataFrame, spec: ChangeSpec, num_segments: int | None = None) -> DataFrame:
    """Counts of change events the builds above treat specially or assume away.

    One row per check: ``null_key`` and ``null_sequence`` (events that cannot
    be ordered), ``redelivered_copies`` (exact repeats, collapsed),
    ``sequence_conflicts`` (a key and sequence shared by different events),
    ``delete_of_absent_key`` (a delete whose key had no live row before it)
    and ``unchanged_updates`` (an upsert equal to the key's live row before
    it, which still opens a type 2 version).
    """
    key_null = F.lit(False)
    for k in spec.keys:
        key_null = key_null | F.col(k).isNull()
    raw = changes.agg(
        F.count_if(key_null).alias("null_key"),
        F.count_if(F.col(spec.sequence_by).isNull()).alias("null_sequence"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct = distinct_events(changes)
    ordered = distinct.filter(~key_null & F.col(spec.sequence_by).isNotNull())
    conflicts = (
        ordered.groupBy(*spec.keys, spec.sequence_by).count().filter("count > 1")
        .agg(F.count(F.lit(1)).alias("sequence_conflicts"))
    )
    payload = spec.payload_of(ordered)
    compare = [c for c in payload if c not in ("event_time",)]
    flagged = ordered.select(*spec.keys, spec.sequence_by, spec.is_delete().alias("_deleted"), *compare)
    prev = with_neighbor(flagged, spec.keys, spec.sequence_by, ["_deleted", *compare], "_prev", "prev",
                         num_segments)
    prev_live = F.coalesce(~F.col("_prev._deleted"), F.lit(False))
    same = F.lit(True)
    for c in compare:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    seq_checks = prev.agg(
        F.count_if(F.col("_deleted") & ~prev_live).alias("delete_of_absent_key"),
        F.count_if(~F.col("_deleted") & prev_live & same).alias("unchanged_updates"),
    )
    def stacked(df: DataFrame, named: dict[str, Column]) -> DataFrame:
        return df.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("check"), c.cast("long").alias("rows")) for n, c in named.items()
        ])).alias("_c")).select("_c.*")

    parts = [
        stacked(raw, {"null_key": F.col("null_key"), "null_sequence": F.col("null_sequence"),
                      "redelivered_copies": F.col("_rows")}),
        stacked(distinct.agg(F.count(F.lit(1)).alias("n")), {"redelivered_copies": -F.col("n")}),
        stacked(conflicts, {"sequence_conflicts": F.col("sequence_conflicts")}),
        stacked(seq_checks, {"delete_of_absent_key": F.col("delete_of_absent_key"),
                             "unchanged_updates": F.col("unchanged_updates")}),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("check").agg(F.sum("rows").cast("long").alias("rows"))
