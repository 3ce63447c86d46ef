"""Change-log jobs: merge into refined sales, refresh gold, evolve schemas, reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.operators import changes
from saleslake.operators.enrich import by_date_projection, enrich_sales
from saleslake.operators.layout import rebalance_for_write
from saleslake.operators.sales import one_per_key
from saleslake.plans.lake import (
    GOLD_BY_DATE,
    GOLD_BY_DATE_LAYOUT,
    write_gold_by_date,
)
from saleslake.sources.lake import REFINED_LAYOUT, SILVER, Lake, Layout, new_lake
from saleslake.sources.tables import SourceTables


def merge_into_refined_sales(lake: Lake, sales: DataFrame, log: DataFrame) -> DataFrame:
    """Apply ``log`` to ``sales`` and store the result as refined_sales, atomically.

    The new table is written to a new version and swapped in only when
    complete, so a failed run leaves the old table.  Applying the same log to
    the merged table again gives the same rows.
    """
    merged = changes.merge_change_log(sales, log)
    return lake.write(merged, "refined_sales", lake.location(SILVER, "sales"), REFINED_LAYOUT)


def sales_changes_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales after applying the whole change log, stored as refined sales."""
    src = SourceTables(spark, source_dir)
    return merge_into_refined_sales(new_lake(spark), src.sales, src.sales_changes)


def touched_date_partitions(sales: DataFrame, latest: DataFrame, calendar: DataFrame) -> list[tuple]:
    """(year, month) partitions of the date gold table that a set of changes affects.

    A change affects the partition of the sale's old row and of its new
    image; a sale whose day has no calendar row lives in the (null, null)
    partition.  The result has at most one entry per partition.
    """
    old_days = changes.changed_sales(sales, latest).select("dateid")
    new_days = latest.where(F.col("op").isin("I", "U")).select("dateid")
    days = calendar.select("dateid", "year", "month")
    parts = old_days.unionByName(new_days).distinct().join(days, "dateid", "left").select("year", "month").distinct()
    return [tuple(r) for r in parts.collect()]


def refresh_gold_by_date(lake: Lake, src: SourceTables, sales: DataFrame, log: DataFrame) -> DataFrame:
    """Rewrite only the date gold partitions that the change log touches.

    ``sales`` are the sales that the gold table was built from, one row per
    salesid, before ``log``; then only partitions that hold an old row or a
    new image of a changed sale can differ.  The sales of those partitions are
    selected by their day before the enrichment joins run, so the work grows
    with the changes, not with the table.
    """
    latest = changes.latest_changes(log)
    touched = touched_date_partitions(sales, latest, src.calendar)
    if not touched:
        return lake.read(GOLD_BY_DATE)
    spark = lake.spark
    wanted = spark.createDataFrame(touched, "year int, month string")
    days = src.calendar.select("dateid", "year", "month")
    touched_days = days.join(
        wanted, days["year"].eqNullSafe(wanted["year"]) & days["month"].eqNullSafe(wanted["month"]), "left_semi"
    ).select("dateid")
    # Only the stored sales of touched partitions are merged; every new image
    # lies in a touched partition by construction.
    base = sales.join(touched_days.distinct(), "dateid", "left_semi")
    if (None, None) in touched:
        base = base.unionByName(sales.join(days.select("dateid").distinct(), "dateid", "left_anti"))
    selected = changes.apply_changes(base, latest)
    enriched = enrich_sales(selected, src.listing, src.users, src.events, src.category, src.calendar)
    rows = by_date_projection(enriched).join(
        wanted.select(F.col("year").alias("_y"), F.col("month").alias("_m")),
        F.col("year").eqNullSafe(F.col("_y")) & F.col("month").eqNullSafe(F.col("_m")),
        "left_semi",
    )
    rows = rebalance_for_write(rows, GOLD_BY_DATE_LAYOUT.partition_by)
    return lake.replace_partitions(rows, GOLD_BY_DATE, GOLD_BY_DATE_LAYOUT, touched)


def apply_change_log(lake: Lake, src: SourceTables, log: DataFrame) -> DataFrame:
    """Bring the date gold table and refined_sales up to date with one more change log.

    Starts from the stored refined_sales, so logs can be applied one after
    the other.  The gold table comes first: it needs the sales as they were.
    If the job stops in between, run it again with the same log.
    """
    sales = lake.read("refined_sales")
    gold = refresh_gold_by_date(lake, src, sales, log)
    merge_into_refined_sales(lake, sales, log)
    return gold


def gold_refresh_after_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date gold table, then refresh the partitions the change log touches."""
    src = SourceTables(spark, source_dir)
    lake = new_lake(spark)
    lake.write(one_per_key(src.sales, "salesid"), "refined_sales", lake.location(SILVER, "sales"), REFINED_LAYOUT)
    write_gold_by_date(lake, enrich_deduplicated(src))
    return apply_change_log(lake, src, src.sales_changes)


def sales_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of every sale, stored as refined_sales_history."""
    src = SourceTables(spark, source_dir)
    lake = new_lake(spark)
    history = changes.version_history(src.sales, src.sales_changes)
    return lake.write(history, "refined_sales_history", lake.location(SILVER, "sales_history"), REFINED_LAYOUT)


def enrich_deduplicated(src: SourceTables) -> DataFrame:
    """Enriched sales over one row per salesid."""
    sales = one_per_key(src.sales, "salesid")
    return enrich_sales(sales, src.listing, src.users, src.events, src.category, src.calendar)


def schema_evolving_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append inserted sales from the change log, with their new channel column, to stored sales."""
    src = SourceTables(spark, source_dir)
    lake = new_lake(spark)
    lake.write(src.sales, "refined_sales", lake.location(SILVER, "sales"), REFINED_LAYOUT)
    batch = src.sales_changes.where(F.col("op") == "I").select(*changes.SALE_COLUMNS, "channel")
    return lake.append(batch, "refined_sales")


CALENDAR_BY_MONTH = Layout(fmt="parquet", options={"compression": "snappy"}, partition_by=("year", "month"))


def full_refresh_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the 2021 calendar rows, then reload all rows; the second load replaces the first."""
    calendar = SourceTables(spark, source_dir).calendar
    lake = new_lake(spark)
    location = lake.location(SILVER, "date_by_month")
    lake.write(calendar.where(F.col("year") == 2021), "refined_date_by_month", location, CALENDAR_BY_MONTH)
    stored = lake.write(calendar, "refined_date_by_month", location, CALENDAR_BY_MONTH)
    return stored.select(*calendar.columns)


# -- the same results stated in DuckDB SQL ------------------------------------

SALES_CHANGES_MERGE_SQL = """
WITH latest AS (
    SELECT * FROM (SELECT DISTINCT * FROM sales_changes WHERE op IN ('I', 'U', 'D')) AS c
    QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY change_id DESC) = 1
)
SELECT b.*, CAST(NULL AS VARCHAR) AS channel
FROM (SELECT DISTINCT * FROM ticket_sales) AS b
WHERE b.salesid NOT IN (SELECT salesid FROM latest)
UNION ALL
SELECT salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid, commission, saletime, channel
FROM latest WHERE op IN ('I', 'U')
"""

GOLD_REFRESH_AFTER_CHANGES_SQL = """
SELECT caldate, pricepaid, qtysold, sale_amount, commission, commission_prcnt, eventname,
       seller, buyer, catgroup, catname, month AS bucket_month, year, month
FROM enriched_merged_sales
"""

SCHEMA_EVOLVING_APPEND_SQL = """
SELECT *, CAST(NULL AS VARCHAR) AS channel FROM ticket_sales
UNION ALL
SELECT salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid, commission, saletime, channel
FROM sales_changes WHERE op = 'I'
"""

FULL_REFRESH_RERUN_SQL = "SELECT * FROM calendar"

SALES_HISTORY_SQL = """
WITH changes AS (
    SELECT DISTINCT * FROM sales_changes WHERE op IN ('I', 'U', 'D')
), made AS (
    SELECT change_id, captured_at, salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid,
           commission, saletime, channel
    FROM changes WHERE op <> 'D'
    UNION ALL
    SELECT DISTINCT NULL, CAST(NULL AS TIMESTAMP), salesid, listid, sellerid, buyerid, eventid, dateid, qtysold,
           pricepaid, commission, saletime, NULL
    FROM ticket_sales
), ended AS (
    SELECT m.*, (SELECT min(c.change_id) FROM changes AS c
                 WHERE c.salesid = m.salesid AND c.change_id > coalesce(m.change_id, -1)) AS to_change_id
    FROM made AS m
)
SELECT e.salesid, CAST(row_number() OVER (PARTITION BY e.salesid ORDER BY e.change_id NULLS FIRST) AS INTEGER) AS version,
       e.change_id AS from_change_id, e.to_change_id, e.captured_at AS valid_from, c.captured_at AS valid_to,
       e.listid, e.sellerid, e.buyerid, e.eventid, e.dateid, e.qtysold, e.pricepaid, e.commission, e.saletime, e.channel
FROM ended AS e LEFT JOIN changes AS c ON c.change_id = e.to_change_id
"""
