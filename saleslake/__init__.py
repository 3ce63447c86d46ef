"""Batch and streaming analytics for a ticket-resale sales lake, built on Spark.

Source tables are copied into a raw layer (Avro), refined into Snappy Parquet,
joined into partitioned and bucketed gold tables, and reported on.  Every job
is a composition of DataFrame operations; see the README for the job list.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
