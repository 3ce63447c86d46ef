"""Data-quality jobs: reference checks, repeated keys, quarantines, schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions import MONTH_ABBREVIATIONS
from saleslake.operators import quality
from saleslake.plans.lake import add_month_number
from saleslake.sources.lake import REFINED_LAYOUT, SILVER, Lake, new_lake
from saleslake.sources.tables import SourceTables

# Each reference between source tables: (child table, child column, parent table, parent column).
REFERENCES = (
    ("ticket_sales", "listid", "listing", "listid"),
    ("ticket_sales", "sellerid", "users", "userid"),
    ("ticket_sales", "buyerid", "users", "userid"),
    ("ticket_sales", "eventid", "performances", "eventid"),
    ("ticket_sales", "dateid", "calendar", "dateid"),
    ("listing", "sellerid", "users", "userid"),
    ("listing", "eventid", "performances", "eventid"),
    ("listing", "dateid", "calendar", "dateid"),
    ("performances", "venueid", "venue", "venueid"),
    ("performances", "catid", "category", "catid"),
    ("performances", "dateid", "calendar", "dateid"),
    ("sales_changes", "salesid", "ticket_sales", "salesid"),
)

# The key each source table is meant to have.
TABLE_KEYS = (
    ("calendar", "dateid"),
    ("category", "catid"),
    ("venue", "venueid"),
    ("users", "userid"),
    ("performances", "eventid"),
    ("listing", "listid"),
    ("ticket_sales", "salesid"),
    ("sales_changes", "change_id"),
)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unresolved rows and keys, and null keys, for every reference between tables."""
    src = SourceTables(spark, source_dir)
    names = {t for r in REFERENCES for t in (r[0], r[2])}
    return quality.reference_orphans({n: src(n) for n in names}, REFERENCES)


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by several rows in each table, exact repeats told from conflicts."""
    src = SourceTables(spark, source_dir)
    return _union_all([quality.duplicate_keys(src(table), key, table) for table, key in TABLE_KEYS])


def quarantine_calendar(lake: Lake, calendar: DataFrame) -> DataFrame:
    """Write valid calendar rows to refined_date and invalid ones to quarantine_date."""
    classified = quality.classify_calendar(calendar)
    valid = classified.where(F.col("reason").isNull()).select(*calendar.columns)
    lake.write(add_month_number(valid), "refined_date", lake.location(SILVER, "date"), REFINED_LAYOUT)
    invalid = classified.where(F.col("reason").isNotNull())
    return lake.write(invalid, "quarantine_date", lake.location("quarantine", "date"), REFINED_LAYOUT)


def calendar_month_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar rows whose month text the month mapping cannot read, set aside with a reason."""
    return quarantine_calendar(new_lake(spark), SourceTables(spark, source_dir).calendar)


def quarantine_sales(lake: Lake, src: SourceTables) -> DataFrame:
    """Write loadable sales to refined_sales and failing ones, with reasons, to quarantine_sales.

    The classification (five key lookups) is computed once for both writes.
    """
    classified = quality.classify_sales(src.sales, src.listing, src.users, src.events, src.calendar)
    with lake.staged(classified) as classified:
        passing = classified.where(F.size("reasons") == 0).drop("reasons")
        lake.write(passing, "refined_sales", lake.location(SILVER, "sales"), REFINED_LAYOUT)
        failing = classified.where(F.size("reasons") > 0)
        return lake.write(failing, "quarantine_sales", lake.location("quarantine", "sales"), REFINED_LAYOUT)


def sales_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales rows that fail validation, with the failed checks in order."""
    return quarantine_sales(new_lake(spark), SourceTables(spark, source_dir))


def quarantine_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Write valid change-log rows to refined_sales_changes, for the merge, and return the rest.

    Rows that cannot be applied go to quarantine_sales_changes with their reasons.
    """
    lake.write(valid_changes(changes), "refined_sales_changes", lake.location(SILVER, "sales_changes"), REFINED_LAYOUT)
    failing = (
        quality.classify_changes(changes)
        .where(F.size("reasons") > 0)
        .select("change_id", "salesid", "op", "reasons")
    )
    return lake.write(failing, "quarantine_sales_changes", lake.location("quarantine", "sales_changes"), REFINED_LAYOUT)


def valid_changes(changes: DataFrame) -> DataFrame:
    """Change-log rows that pass every check."""
    return quality.classify_changes(changes).where(F.size("reasons") == 0).drop("reasons")


def change_log_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change-log rows that cannot be applied, with the failed checks in order."""
    return quarantine_changes(new_lake(spark), SourceTables(spark, source_dir).sales_changes)


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the arriving change log compared with the stored sales table."""
    src = SourceTables(spark, source_dir)
    return quality.schema_drift(src.sales, src.sales_changes)


# -- the same results stated in DuckDB SQL ------------------------------------

ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{ccol}' AS child_column, '{parent}' AS parent_table,
       CAST(count(*) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN
            (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT c.{ccol}) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN
            (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS orphan_keys,
       CAST(count(*) FILTER (WHERE c.{ccol} IS NULL) AS BIGINT) AS null_rows
FROM {child} AS c"""
    for child, ccol, parent, pcol in REFERENCES
)

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, CAST(sum(n) AS BIGINT) AS copies,
       count(*) AS versions
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) AS v
GROUP BY {key} HAVING sum(n) > 1"""
    for table, key in TABLE_KEYS
)

_MONTH_LIST = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)

CALENDAR_MONTH_QUARANTINE_SQL = f"""
SELECT *, CASE WHEN month IS NULL THEN 'null_month' ELSE 'bad_month' END AS reason,
       upper(strftime(caldate, '%b')) AS expected_month
FROM calendar WHERE month IS NULL OR month NOT IN ({_MONTH_LIST})
"""

SALES_VALIDATION_QUARANTINE_SQL = """
WITH f AS (
    SELECT s.*, list_filter([
        CASE WHEN s.qtysold IS NULL THEN 'null_qty' END,
        CASE WHEN s.qtysold <= 0 THEN 'nonpositive_qty' END,
        CASE WHEN s.pricepaid IS NULL THEN 'null_price' END,
        CASE WHEN s.pricepaid <= 0 THEN 'nonpositive_price' END,
        CASE WHEN s.commission IS NULL THEN 'null_commission' END,
        CASE WHEN s.commission < 0 THEN 'negative_commission' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM calendar AS d WHERE d.dateid = s.dateid) THEN 'unknown_date' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM listing AS l WHERE l.listid = s.listid) THEN 'unknown_listing' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM users AS u WHERE u.userid = s.sellerid) THEN 'unknown_seller' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM users AS u WHERE u.userid = s.buyerid) THEN 'unknown_buyer' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM performances AS e WHERE e.eventid = s.eventid) THEN 'unknown_event' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM ticket_sales AS s
)
SELECT * FROM f WHERE len(reasons) > 0
"""

CHANGE_LOG_VALIDATION_SQL = """
WITH f AS (
    SELECT change_id, salesid, op, list_filter([
        CASE WHEN op IS NULL OR op NOT IN ('I', 'U', 'D') THEN 'bad_op' END,
        CASE WHEN op IN ('I', 'U') AND (listid IS NULL OR sellerid IS NULL OR buyerid IS NULL
                                        OR eventid IS NULL OR saletime IS NULL) THEN 'missing_image' END,
        CASE WHEN op IN ('I', 'U') AND (qtysold IS NULL OR qtysold < 1) THEN 'bad_quantity' END,
        CASE WHEN op IN ('I', 'U') AND (pricepaid IS NULL OR pricepaid < 0 OR commission < 0) THEN 'bad_money' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM sales_changes
)
SELECT * FROM f WHERE len(reasons) > 0
"""

_SPARK_TYPE = """CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
    WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'DATE' THEN 'date'
    ELSE lower(replace(data_type, ' ', '')) END"""

SCHEMA_DRIFT_REPORT_SQL = f"""
WITH s AS (SELECT column_name, {_SPARK_TYPE} AS t FROM information_schema.columns WHERE table_name = 'ticket_sales'),
a AS (SELECT column_name, {_SPARK_TYPE} AS t FROM information_schema.columns WHERE table_name = 'sales_changes')
SELECT coalesce(s.column_name, a.column_name) AS column_name, s.t AS stored_type, a.t AS arriving_type,
       CASE WHEN s.t IS NULL THEN 'added' WHEN a.t IS NULL THEN 'removed' WHEN s.t = a.t THEN 'same' ELSE 'retyped' END
           AS status
FROM s FULL JOIN a ON s.column_name = a.column_name
"""
