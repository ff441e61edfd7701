"""Written tables in the cluster's shared folder, to cut lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tributary.session import work_root


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared work folder and read it back.

    Later steps read the files, so nothing is computed twice and a lost executor
    costs only its own tasks.
    """
    path = f"{work_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
