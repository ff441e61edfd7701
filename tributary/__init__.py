"""tributary: incremental table pipelines on stock Apache Spark and Parquet.

Layered order pipelines with data-quality rules, keyed upserts, change data
capture into type 1 and type 2 slowly changing dimensions, watermarked
streaming aggregates, as-of reads over a change table, and file-layout jobs
(compaction, Z-ordering, skipping reports).  Every job is an ordinary
DataFrame or Structured Streaming plan; nothing runs row by row in Python.
"""

__version__ = "0.1.0"
