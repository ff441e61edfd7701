"""Session settings and the shared work folder that jobs write into.

Jobs write their tables, checkpoints and snapshots below the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system every
executor can reach, so a lost executor never takes written state with it.
Only when that setting is absent and Spark runs in local mode (tests, a
laptop) does the library pick a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Settings every job relies on; cluster-sized knobs are left alone.

    Adaptive execution re-plans joins and coalesces small shuffle partitions
    at run time and splits skewed join partitions.  Times in the data are UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    In local mode with neither set, a new folder is made and registered as the
    checkpoint folder, so later calls in the session agree on it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            # Named in the session conf after start-up: register it so that
            # Dataset checkpoints land there too.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: jobs need a shared folder for "
            "checkpoints and written tables"
        )
    root = tempfile.mkdtemp(prefix="tributary-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of a job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=False)
    return path


def run_schema(spark: SparkSession, prefix: str = "tributary") -> str:
    """A new catalog schema (database) for the tables of one run."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION '{work_root(spark)}/{name}.db'")
    return name
