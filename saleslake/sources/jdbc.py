"""Relational sources read over JDBC.

Spark's JDBC reader splits a table on a numeric column into ``num_ranges``
ranges between ``lower`` and ``upper``; the first range also takes values
below ``lower`` and nulls and the last takes values above ``upper``, so every
row is read exactly once whatever the bounds.  The bounds only shape the
ranges: choose them near the column's real minimum and maximum so the
ranges carry similar row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_ranges: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole table in ``num_ranges`` parallel key-range queries."""
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=num_ranges,
        properties=properties or {},
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a whole table in one query (for small tables)."""
    return spark.read.jdbc(url, table, properties=properties or {})


def list_tables(spark: SparkSession, url: str, schema: str, properties: dict | None = None) -> list[str]:
    """Names of the base tables of ``schema``, from the standard information schema."""
    query = (
        "SELECT table_name FROM information_schema.tables "
        f"WHERE table_schema = '{schema}' AND table_type = 'BASE TABLE'"
    )
    rows = spark.read.format("jdbc").options(url=url, query=query, **(properties or {})).load().collect()
    return sorted(r[0] for r in rows)
