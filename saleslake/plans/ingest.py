"""Discovery-based ingest: copy every source table matching a name pattern."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.plans.lake import widen_narrow_integers
from saleslake.sources import tables
from saleslake.sources.lake import BRONZE, RAW_LAYOUT, Lake, new_lake


def like_pattern(pattern: str) -> re.Pattern:
    """A name pattern where ``%`` matches any run of characters; case-sensitive."""
    return re.compile("^" + ".*".join(re.escape(p) for p in pattern.split("%")) + "$")


def ingest_matching(
    lake: Lake,
    source_names: Iterable[str],
    read: Callable[[str], DataFrame],
    pattern: str = "%",
    prefix: str = "raw_",
    earlier: Iterable[str] | None = None,
) -> DataFrame:
    """Copy every source table matching ``pattern`` to ``prefix + name``; flag vanished ones.

    ``earlier`` names tables ingested by previous runs (default: the lake's
    tables starting with ``prefix``).  Those with the prefix whose source
    table is gone are marked deprecated in their table properties and keep
    their data.  Returns one row per copied or deprecated table with its
    stored row count and column count.
    """
    regex = like_pattern(pattern)
    source_names = set(source_names)
    present = sorted(n for n in source_names if regex.match(n))
    for name in present:
        lake.write(widen_narrow_integers(read(name)), prefix + name, lake.location(BRONZE, prefix + name), RAW_LAYOUT)
        lake.spark.sql(f"ALTER TABLE {lake.qualified(prefix + name)} SET TBLPROPERTIES ('deprecated' = 'false')")
    if earlier is None:
        earlier = [t for t in lake.tables() if t.startswith(prefix)]
    alive = {prefix + n for n in source_names}
    gone = sorted(t for t in earlier if t.startswith(prefix) and t not in alive and lake.exists(t))
    for table in gone:
        lake.spark.sql(f"ALTER TABLE {lake.qualified(table)} SET TBLPROPERTIES ('deprecated' = 'true')")
    rows = []
    for table, deprecated in [(prefix + n, False) for n in present] + [(t, True) for t in gone]:
        stored = lake.read(table)
        rows.append(
            stored.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"),
                "row_count",
                F.lit(len(stored.columns)).cast("int").alias("column_count"),
                F.lit(deprecated).alias("deprecated"),
            )
        )
    if not rows:
        return lake.spark.createDataFrame([], "table_name string, row_count bigint, column_count int, deprecated boolean")
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def ingest_matching_tables(spark: SparkSession, source_dir: str, pattern: str = "%", prefix: str = "src_") -> DataFrame:
    """Ingest every marketplace source table of ``source_dir`` matching ``pattern``."""
    lake = new_lake(spark)
    names = tables.folder_tables(spark, source_dir, tables.SOURCE_TABLES)
    return ingest_matching(lake, names, lambda n: tables.read_source(spark, source_dir, n), pattern, prefix)


INGEST_MATCHING_TABLES_SQL = " UNION ALL ".join(
    f"SELECT 'src_{name}' AS table_name, count(*) AS row_count, "
    f"CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = '{name}') AS INTEGER) AS column_count, "
    f"false AS deprecated FROM {name}"
    for name in tables.SOURCE_TABLES
)
