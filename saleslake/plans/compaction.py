"""A refined sales table that change logs are folded into, bucket by bucket.

``refined_sales`` lies in hash buckets of ``salesid``, so folding in changes
rewrites only the buckets that hold changed sales.  Spark knows the buckets too
and joins changes to them where they lie: only the changes are shuffled, not the
sales.  One task takes a bucket, so large tables want more of them.  A second
table of the same buckets keeps, for every sale ever changed, the greatest
change_id applied, deletes included; an older change that comes later is told by
it and left out.

Changes wait in a table of their own until a compaction folds them in.  The sales
are switched first, then the record of applied changes, then the waiting changes
are cleared.  A compaction that stops in between is simply run again: what it
finds applied or still waiting leads to the same table.  One job at a time may
compact or add changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import changes
from saleslake.operators.sales import one_per_key
from saleslake.plans.upkeep import by_capture_month
from saleslake.sources.lake import REFINED_LAYOUT, SILVER, Lake, Layout, new_lake
from saleslake.sources.tables import SourceTables

SALES_TABLE = "refined_sales"
APPLIED_TABLE = "sales_change_state"
PENDING_TABLE = "pending_sales_changes"
BUCKETS = 64


def _layout(buckets: int) -> Layout:
    """A folder for each bucket, so that each can be replaced, and Spark's own bucketing of the same rows."""
    return Layout(
        fmt="parquet", options={"compression": "snappy"}, partition_by=("bucket",), bucket_by=("salesid",), buckets=buckets
    )


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    """``df`` with the number of the bucket that Spark puts each salesid in."""
    return df.withColumn("bucket", F.pmod(F.hash("salesid"), F.lit(buckets)).cast("int"))


def _store(lake: Lake, rows: DataFrame, table: str, buckets: int) -> None:
    rows = _with_bucket(rows.repartition(buckets, "salesid"), buckets)
    lake.write(rows, table, lake.location(SILVER, f"{table}_by_bucket"), _layout(buckets))


def start_sales(lake: Lake, sales: DataFrame, buckets: int = BUCKETS) -> None:
    """Store ``sales``, one row per salesid and with an empty channel, ready for changes."""
    once = one_per_key(sales, "salesid").select(*changes.SALE_COLUMNS, F.lit(None).cast("string").alias("channel"))
    _store(lake, once.select("salesid").limit(0).withColumn("change_id", F.lit(0).cast("long")), APPLIED_TABLE, buckets)
    _store(lake, once, SALES_TABLE, buckets)


def stored_sales(lake: Lake) -> DataFrame:
    """The refined sales as they are now, one row per sale."""
    return lake.read(SALES_TABLE).drop("bucket")


def fold_in(lake: Lake, log: DataFrame, buckets: int = BUCKETS) -> None:
    """Apply the changes in ``log`` that are newer than what was applied to their sale before.

    ``buckets`` must be the number that the tables were started with.
    """
    applied = lake.read(APPLIED_TABLE).select("salesid", F.col("change_id").alias("applied"))
    latest = changes.latest_changes(log)
    newer = latest.join(applied, "salesid", "left").where("applied is null or change_id > applied").drop("applied")
    with lake.staged(newer) as newer:
        touched = [tuple(r) for r in _with_bucket(newer, buckets).select("bucket").distinct().collect()]
        if not touched:
            return
        held = F.col("bucket").isin([b for (b,) in touched])
        newer = newer.repartition(buckets, "salesid")  # as the stored sales lie
        merged = changes.apply_changes(lake.read(SALES_TABLE).where(held).drop("bucket"), newer)
        marks = lake.read(APPLIED_TABLE).where(held).select("salesid", "change_id").unionByName(newer.select("salesid", "change_id"))
        marks = marks.repartition(buckets, "salesid").groupBy("salesid").agg(F.max("change_id").alias("change_id"))
        for rows, table in ((merged, SALES_TABLE), (marks, APPLIED_TABLE)):
            lake.replace_partitions(_with_bucket(rows, buckets), table, _layout(buckets), touched)


def add_changes(lake: Lake, log: DataFrame) -> None:
    """Let change-log rows wait for the next compaction."""
    if lake.exists(PENDING_TABLE):
        lake.append(log, PENDING_TABLE)
    else:
        lake.write(log, PENDING_TABLE, lake.location(SILVER, PENDING_TABLE), REFINED_LAYOUT)


def compact(lake: Lake, buckets: int = BUCKETS) -> DataFrame:
    """Fold all waiting changes into the refined sales and clear them; returns the sales.

    Without waiting changes nothing is written.
    """
    if lake.exists(PENDING_TABLE) and not lake.read(PENDING_TABLE).isEmpty():
        pending = lake.read(PENDING_TABLE)
        fold_in(lake, pending, buckets)
        lake.write(pending.limit(0), PENDING_TABLE, lake.location(SILVER, PENDING_TABLE), REFINED_LAYOUT)
    return stored_sales(lake)


def sales_changes_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refined sales after the change log arrived month by month, with a compaction after each."""
    source = SourceTables(spark, source_dir)
    lake = new_lake(spark)
    start_sales(lake, source.sales)
    for piece in by_capture_month(source.sales_changes):
        add_changes(lake, piece)
        compact(lake)
    return stored_sales(lake)
