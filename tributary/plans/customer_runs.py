"""The customer change job over lasting tables: raw messages, type 1 and type 2, and a log.

Every table has one partition per run.  A run reads only the messages received since the last
one and writes only the customers that they touch; readers merge the runs.  A run looks at
earlier runs alone, so repeating one that failed replaces what it left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.columns import utc_date, utc_timestamp
from tributary.functions.json_changes import tag_messages
from tributary.operators import cdc
from tributary.plans.cdc_jobs import CDC_JSON_DECODE_SQL
from tributary.plans.common import Run, read
from tributary.sources.run_tables import RUN, RunTable
from tributary.sources.tables import CUSTOMER_CHANGE_SCHEMA, JSON_MESSAGE_SCHEMA

SPEC = cdc.CUSTOMER_CHANGES
ORDER = [*SPEC.keys, SPEC.sequence_by]
STATE = ["customer_id", "sequence_num", "_deleted", "name", "city", "event_time"]
LOG = ("messages", "quarantined", "redelivered", "customers_added", "customers_removed", "customers", "versions")


class CustomerRuns:
    """The lasting tables of one deployment of the customer change job."""

    def __init__(self, run: Run):
        def table(name: str, schema: T.StructType, comment: str) -> RunTable:
            return RunTable(run.spark, run.table(name), run.path(name), schema, comment)

        kinds = {f.name: f for f in CUSTOMER_CHANGE_SCHEMA} | {"_deleted": T.StructField("_deleted", T.BooleanType())}
        self.raw = table("raw_customer_messages", JSON_MESSAGE_SCHEMA, "Change messages as received.")
        self.quarantine = table("quarantined_messages", JSON_MESSAGE_SCHEMA, "Messages that cannot be decoded.")
        self.events = table("customer_events", CUSTOMER_CHANGE_SCHEMA, "Decoded changes, each one once.")
        self.states = table("customer_states", T.StructType([kinds[c] for c in STATE]), "Latest change of the customers of each run.")
        self.versions = table("customer_versions", cdc.versions_schema(CUSTOMER_CHANGE_SCHEMA, SPEC), "Versions that each run changed.")
        self.log = table("customer_run_log", T.StructType([T.StructField(c, T.LongType()) for c in LOG]), "What each run did.")

    def customers(self) -> DataFrame:
        """The type 1 table."""
        return cdc.live_rows(cdc.latest_state_of_rows(self.states.rows(), SPEC, STATE[3:]), SPEC)

    def history(self) -> DataFrame:
        """The type 2 table."""
        return cdc.merged_versions(self.versions.rows().drop(RUN))

    def advance(self, received: DataFrame, run: str) -> None:
        """Apply the messages that came in since the last run."""
        self.raw.write(run, received)
        tagged = tag_messages(self.raw.rows().filter(F.col(RUN) == run))
        self.quarantine.write(run, tagged.filter("NOT decoded"))
        known = self.events.rows().filter(F.col(RUN) < run)
        self.events.write(run, tagged.filter("decoded").dropDuplicates(ORDER).join(known.select(*ORDER), ORDER, "left_anti"))

        history = self.events.rows().filter(F.col(RUN) <= run)
        fresh = history.filter(F.col(RUN) == run)
        self.versions.write(run, cdc.changed_versions(history.drop(RUN), fresh, SPEC))
        touched = self.states.rows().filter(F.col(RUN) < run).join(fresh.select(*SPEC.keys).distinct(), list(SPEC.keys), "left_semi")
        before = cdc.latest_state_of_rows(touched, SPEC, STATE[3:])
        self.states.write(run, cdc.merge_state(before, fresh, SPEC))

        was, now = (~F.coalesce(F.col(c), F.lit(True)) for c in ("_was", "_deleted"))
        after = self.states.rows().filter(F.col(RUN) == run)
        moved = after.join(before.select(*SPEC.keys, F.col("_deleted").alias("_was")), list(SPEC.keys), "left")
        added, removed = moved.agg(F.count_if(now & ~was), F.count_if(was & ~now)).first()
        messages, quarantined = tagged.agg(F.count(F.lit(1)), F.count_if(~F.col("decoded"))).first()
        applied, opened = fresh.agg(F.count(F.lit(1)), F.count_if(~SPEC.is_delete())).first()
        last = self.log.rows().filter(F.col(RUN) < run).orderBy(F.desc(RUN)).select("customers", "versions").first() or (0, 0)
        line = (messages, quarantined, messages - quarantined - applied, added, removed, last[0] + added - removed, last[1] + opened)
        self.log.write_counts(run, line)

    def catch_up(self, feed: DataFrame) -> None:
        """Run every UTC date of receipt that the log does not have yet."""
        done = self.log.runs()
        # One date per day of the feed.
        for date in sorted(r[0] for r in feed.select(utc_date("received_at")).distinct().collect()):
            if not done or date.isoformat() > done[-1]:
                start = dt.datetime.combine(date, dt.time())
                self.advance(feed.filter((F.col("received_at") >= utc_timestamp(start))
                                         & (F.col("received_at") < utc_timestamp(start + dt.timedelta(days=1)))), date.isoformat())


def daily_customer_runs(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """The log of the customer change job after a run for each day of messages."""
    job = CustomerRuns(Run(spark, "customer-runs", schema))
    job.catch_up(read(spark, root, "cdc_json_feed"))
    return job.log.rows().select(F.col(RUN).cast("date").alias("run_date"), *LOG)


DAILY_CUSTOMER_RUNS_SQL = f"""
WITH f AS (SELECT record_offset, topic_partition, CAST(timezone('UTC', received_at) AS DATE) AS run_date FROM cdc_json_feed),
d AS (SELECT run_date, customer_id, sequence_num, operation FROM ({CDC_JSON_DECODE_SQL}) JOIN f USING (record_offset)),
e AS (SELECT MIN(run_date) AS first_run, customer_id, sequence_num, ANY_VALUE(operation) AS operation FROM d GROUP BY customer_id, sequence_num),
r AS (SELECT run_date, COUNT(*) AS messages FROM f GROUP BY run_date),
s AS (SELECT run_date, customer_id, arg_max(operation, sequence_num) <> 'DELETE' AS live,
             COUNT(*) FILTER (WHERE operation <> 'DELETE') AS versions
      FROM r JOIN e ON first_run <= run_date GROUP BY run_date, customer_id),
c AS (SELECT *, COALESCE(LAG(live) OVER (PARTITION BY customer_id ORDER BY run_date), FALSE) AS was FROM s),
t AS (SELECT run_date, COUNT(*) FILTER (WHERE live AND NOT was) AS customers_added, COUNT(*) FILTER (WHERE was AND NOT live) AS customers_removed,
             COUNT(*) FILTER (WHERE live) AS customers, CAST(SUM(versions) AS BIGINT) AS versions FROM c GROUP BY run_date)
SELECT run_date, messages, messages - (SELECT COUNT(*) FROM d WHERE d.run_date = r.run_date) AS quarantined,
       (SELECT COUNT(*) FROM d WHERE d.run_date = r.run_date) - (SELECT COUNT(*) FROM e WHERE e.first_run = r.run_date) AS redelivered,
       COALESCE(customers_added, 0) AS customers_added, COALESCE(customers_removed, 0) AS customers_removed,
       COALESCE(customers, 0) AS customers, COALESCE(versions, 0) AS versions
FROM r LEFT JOIN t USING (run_date)
"""
