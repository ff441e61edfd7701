"""Connected components of a link table by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.storage import saved


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to its smallest neighbour or itself."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return (
        both.join(least, "node").filter("other > node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.filter("high <> low").union(least.toDF("high", "low"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` but the roots; root is the smallest node.

    ``links`` has two comparable columns; nulls and self-links are ignored.  Neither
    step adds links, and their number of rounds grows with the logarithm of the size.
    """
    a, b = links.columns
    now = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    now = saved(now.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    state = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = mark
        now = saved(_small_star(_large_star(now).distinct()).distinct(), "links")
