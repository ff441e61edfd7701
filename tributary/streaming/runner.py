"""Running streams to completion and writing per-batch results idempotently.

``drain`` starts a query with ``availableNow``: it processes everything that
has landed, then stops, so a scheduled run behaves like a batch job with a
checkpoint.  ``foreachBatch`` is at-least-once: after a failure Spark replays
the last batch with the same id.  ``BatchFolders`` and ``Snapshots`` key every
write by that id and mark completion, so a replay either finds its work done
or overwrites its own partial output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def drain(writer: DataStreamWriter, timeout_s: int | None = None) -> StreamingQuery:
    """Start with ``availableNow``, wait for the backlog to finish, re-raise failures.

    A backlog may take any time; ``timeout_s`` sets a limit where one is wanted.
    """
    query = writer.trigger(availableNow=True).start()
    finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_s}s")
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` in its terms."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder and its files; only for folders that the caller has written itself."""
    fs, p = file_system(spark, path)
    fs.delete(p, True)


def committed(spark: SparkSession, path: str) -> bool:
    """A folder written by a finished Spark job (it holds ``_SUCCESS``)."""
    return exists(spark, f"{path}/_SUCCESS")


class BatchFolders:
    """An append-only table made of one folder per micro-batch.

    Batch ``n`` writes ``<root>/batch_id=<n>`` in overwrite mode, so a replay
    replaces its own partial output and never doubles rows.  Reading gives every
    finished batch, with ``batch_id`` as a partition column.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def read(self, schema=None) -> DataFrame:
        reader = self.spark.read
        fs, done = file_system(self.spark, f"{self.root}/batch_id=*/_SUCCESS")
        finished = [str(f.getPath().getParent()) for f in fs.globStatus(done) or []]
        if schema is not None:
            if not finished:
                return self.spark.createDataFrame([], schema)
            reader = reader.schema(schema)
        return reader.option("basePath", self.root).parquet(*(finished or [self.root]))


class Snapshots:
    """A table kept as one complete snapshot per micro-batch.

    Batch ``n`` reads snapshot ``n - 1`` (or the initial table) and writes
    snapshot ``n``; it never reads "the latest" folder, which after a crash
    could be its own partial output.  A batch whose snapshot is already
    committed is skipped, so a replay changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, initial: Callable[[], DataFrame]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = initial

    def path(self, batch_id: int) -> str:
        return f"{self.root}/snapshot={batch_id:012d}"

    def read(self, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return self.initial()
        return self.spark.read.parquet(self.path(batch_id))

    def previous(self, batch_id: int) -> DataFrame:
        """Snapshot ``batch_id - 1`` (the initial table before batch 0).

        Spark runs micro-batches one after another and every batch writes its
        snapshot, so a missing one means the folder and the checkpoint have
        diverged; continuing would drop that batch's changes, so it raises.
        """
        n = batch_id - 1
        if n >= 0 and not committed(self.spark, self.path(n)):
            raise RuntimeError(f"snapshot {n} under {self.root} is missing; the checkpoint does not match it")
        return self.read(n)

    def apply(self, batch_id: int, step: Callable[[DataFrame], DataFrame]) -> bool:
        """Write snapshot ``batch_id`` = ``step(previous)``; False if already done."""
        if committed(self.spark, self.path(batch_id)):
            return False
        step(self.previous(batch_id)).write.mode("overwrite").parquet(self.path(batch_id))
        return True

    def latest(self) -> DataFrame:
        """The newest committed snapshot (for readers outside the stream)."""
        fs, p = file_system(self.spark, self.root)
        best = -1
        if fs.exists(p):
            for status in fs.listStatus(p):
                name = status.getPath().getName()
                if name.startswith("snapshot="):
                    n = int(name.split("=", 1)[1])
                    if n > best and committed(self.spark, self.path(n)):
                        best = n
        return self.read(best)
