"""Lake jobs: sources to raw (bronze), raw to refined (silver), refined to gold.

Each job is a plain function.  The ``(spark, source_dir)`` functions at the
bottom run one job in a new lake over the source tables of ``source_dir`` and
return the stored table read back by name.  :func:`run_lake` runs the whole
lake in order and records each committed table write, so a run that stopped
part-way resumes from the first incomplete table.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.functions import month_to_int
from saleslake.operators.enrich import by_category_projection, by_date_projection, enrich_sales
from saleslake.operators.layout import rebalance_for_write
from saleslake.operators.reports import monthly_report
from saleslake.sources import storage, tables
from saleslake.sources.lake import (
    BRONZE,
    GOLD,
    PARQUET,
    RAW_LAYOUT,
    REFINED_LAYOUT,
    SILVER,
    Lake,
    Layout,
    new_lake,
)

# Lake table name -> source table name.  The lake keeps the warehouse's
# names (date, event, sales); the sources use their own.
LAKE_SOURCES = {
    "users": tables.USERS,
    "venue": tables.VENUE,
    "category": tables.CATEGORY,
    "date": tables.CALENDAR,
    "event": tables.EVENTS,
    "listing": tables.LISTING,
    "sales": tables.SALES,
    "sales_changes": tables.SALES_CHANGES,
}

# The seven tables the lake run carries from source to refined.
LAKE_TABLES = ("users", "venue", "category", "date", "event", "listing", "sales")

GOLD_BY_CATEGORY = "agg_sales_by_category"
GOLD_BY_DATE = "agg_sales_by_date"

GOLD_BY_CATEGORY_LAYOUT = Layout(
    fmt=PARQUET,
    options={"compression": "snappy"},
    partition_by=("catgroup", "catname"),
    bucket_by=("bucket_catname",),
    buckets=1,
)
GOLD_BY_DATE_LAYOUT = Layout(
    fmt=PARQUET,
    options={"compression": "snappy"},
    partition_by=("year", "month"),
    bucket_by=("bucket_month",),
    buckets=1,
)


def raw_name(table: str) -> str:
    return f"raw_{table}"


def refined_name(table: str) -> str:
    return f"refined_{table}"


# -- bronze -------------------------------------------------------------------

_NARROW_INTEGERS = (T.ByteType, T.ShortType)


def widen_narrow_integers(df: DataFrame) -> DataFrame:
    """Cast tinyint and smallint columns to int (Avro has no narrower integer)."""
    if not any(isinstance(f.dataType, _NARROW_INTEGERS) for f in df.schema.fields):
        return df
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, _NARROW_INTEGERS) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def load_raw(lake: Lake, source: DataFrame, table: str) -> DataFrame:
    """Copy a whole source table unchanged into ``raw_<table>`` (Avro), replacing it."""
    return lake.write(widen_narrow_integers(source), raw_name(table), lake.location(BRONZE, table), RAW_LAYOUT)


# -- silver -------------------------------------------------------------------


def add_month_number(date: DataFrame) -> DataFrame:
    """The calendar's one refinement: append ``month_int`` (1..12 or null)."""
    return date.withColumn("month_int", month_to_int("month").cast("int"))


def drop_total_price(listing: DataFrame) -> DataFrame:
    """The listing's one refinement: drop ``totalprice`` (missing is no error)."""
    return listing.drop("totalprice")


# Per-table refinement; tables without an entry are copied unchanged.
REFINEMENTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "date": add_month_number,
    "listing": drop_total_price,
}


def refine(
    lake: Lake, table: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Rewrite ``raw_<table>`` as ``refined_<table>``, Snappy Parquet, after ``transform``."""
    transform = transform or REFINEMENTS.get(table, lambda df: df)
    raw = lake.read(raw_name(table))
    return lake.write(raw.transform(transform), refined_name(table), lake.location(SILVER, table), REFINED_LAYOUT)


# -- gold ---------------------------------------------------------------------


def enrich_refined(lake: Lake) -> DataFrame:
    """Enriched sales over the refined tables of a lake."""
    return enrich_sales(
        lake.read(refined_name("sales")),
        lake.read(refined_name("listing")),
        lake.read(refined_name("users")),
        lake.read(refined_name("event")),
        lake.read(refined_name("category")),
        lake.read(refined_name("date")),
    )


def enrich_sources(source: tables.SourceTables) -> DataFrame:
    """Enriched sales straight from the source tables."""
    return enrich_sales(
        source.sales, source.listing, source.users, source.events, source.category, source.calendar
    )


@contextmanager
def staged_for_gold(lake: Lake, enriched: DataFrame) -> Iterator[DataFrame]:
    """``enriched`` computed once and laid out for both gold tables.

    Rows of one category and month lie together, so each table is written from
    them with ``spread=False`` into few files, without another shuffle.
    """
    both = (*GOLD_BY_CATEGORY_LAYOUT.partition_by, *GOLD_BY_DATE_LAYOUT.partition_by)
    with lake.staged(rebalance_for_write(enriched, both)) as rows:
        yield rows


def write_gold_by_category(lake: Lake, enriched: DataFrame, mode: str = "overwrite", spread: bool = True) -> DataFrame:
    """Store enriched sales partitioned by catgroup, catname; one bucket on bucket_catname."""
    rows = by_category_projection(enriched)
    if spread:
        rows = rebalance_for_write(rows, GOLD_BY_CATEGORY_LAYOUT.partition_by)
    return lake.write(rows, GOLD_BY_CATEGORY, lake.location(GOLD, GOLD_BY_CATEGORY), GOLD_BY_CATEGORY_LAYOUT, mode)


def write_gold_by_date(lake: Lake, enriched: DataFrame, mode: str = "overwrite", spread: bool = True) -> DataFrame:
    """Store enriched sales partitioned by year, month; one bucket on bucket_month."""
    rows = by_date_projection(enriched)
    if spread:
        rows = rebalance_for_write(rows, GOLD_BY_DATE_LAYOUT.partition_by)
    return lake.write(rows, GOLD_BY_DATE, lake.location(GOLD, GOLD_BY_DATE), GOLD_BY_DATE_LAYOUT, mode)


def report_from_gold(lake: Lake) -> DataFrame:
    """The monthly report, read from the stored category gold table."""
    return monthly_report(lake.read(GOLD_BY_CATEGORY))


# -- whole-lake run -----------------------------------------------------------

class LakeStopped(RuntimeError):
    """Raised when a run is asked to stop after a given step."""


def _run_log(lake: Lake, run: str) -> str:
    return f"{lake.root}/_runs/{run}"


def completed_steps(lake: Lake, run: str) -> dict[str, dict]:
    """Steps of ``run`` already committed: step -> its latest record."""
    records = map(json.loads, storage.read_texts(lake.spark, _run_log(lake, run), ".json").values())
    return {record["step"]: record for record in sorted(records, key=lambda r: r["committed_at"])}


def recorded_runs(lake: Lake) -> list[str]:
    return storage.child_folders(lake.spark, f"{lake.root}/_runs")


def recorded_folders(lake: Lake) -> list[str]:
    """Folders of table versions, or of partitions in older ones, that run records refer to."""
    records = [r for run in recorded_runs(lake) for r in completed_steps(lake, run).values()]
    return [r["location"] for r in records] + [folder for r in records for _, folder in r.get("borrowed", [])]


def record_current_versions(lake: Lake) -> None:
    """Make every run record refer to the versions that its tables have now, after a job has replaced them."""
    for run in recorded_runs(lake):
        for step, record in completed_steps(lake, run).items():
            table = record["table_name"]
            if lake.exists(table) and lake.table_location(table) != record["location"]:
                _record_step(lake, run, step, table, f"{step}.{uuid.uuid4().hex}")


def _record_step(lake: Lake, run: str, step: str, table: str, name: str | None = None) -> None:
    """Durably record that ``step`` committed ``table`` (one small file per step)."""
    location = lake.table_location(table)
    borrowed = [(v, folder) for v, folder in lake.partition_folders(table).items() if not folder.startswith(f"{location}/")]
    record = {
        "run": run,
        "step": step,
        "table_name": table,
        "location": location,
        "borrowed": borrowed,
        "schema": lake.read(table).schema.jsonValue(),
        "committed_at": _dt.datetime.now(_dt.timezone.utc).isoformat(),
    }
    storage.write_text_atomically(lake.spark, f"{_run_log(lake, run)}/{name or step}.json", json.dumps(record))


def lake_steps(lake: Lake, source: tables.SourceTables) -> list[tuple[str, str, Layout, Callable[[], DataFrame]]]:
    """The lake run as ordered (step, table, layout, action) entries."""
    steps = []
    for t in LAKE_TABLES:
        steps.append((f"bronze_{t}", raw_name(t), RAW_LAYOUT, lambda t=t: load_raw(lake, source(LAKE_SOURCES[t]), t)))
    for t in LAKE_TABLES:
        steps.append((f"silver_{t}", refined_name(t), REFINED_LAYOUT, lambda t=t: refine(lake, t)))
    shared = ExitStack()
    rows: list[DataFrame] = []

    def enriched() -> DataFrame:
        # Both gold tables hold the same enriched rows; compute them once.
        if not rows:
            rows.append(shared.enter_context(staged_for_gold(lake, enrich_refined(lake))))
        return rows[0]

    def gold_by_date() -> DataFrame:
        with shared:
            return write_gold_by_date(lake, rows[0] if rows else enrich_refined(lake), spread=not rows)

    steps.append(("gold_sales_by_category", GOLD_BY_CATEGORY, GOLD_BY_CATEGORY_LAYOUT, lambda: write_gold_by_category(lake, enriched(), spread=False)))
    steps.append(("gold_sales_by_date", GOLD_BY_DATE, GOLD_BY_DATE_LAYOUT, gold_by_date))
    return steps


def run_lake(
    lake: Lake,
    source: tables.SourceTables,
    run: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run every lake step in order, then return the monthly report.

    Each committed table write is recorded under ``<root>/_runs/<run>``.
    Without a name the run is a new one and replaces every table.  Calling
    again with the same ``run`` skips recorded steps (re-registering
    their tables if this session does not know them) and redoes the rest; a
    write that was interrupted never became visible, so it is simply redone.
    ``stop_after`` ends the run after the named step with :class:`LakeStopped`.
    """
    run = run or f"run-{uuid.uuid4().hex}"
    steps = lake_steps(lake, source)
    if stop_after is not None and stop_after not in {s[0] for s in steps}:
        raise ValueError(f"unknown lake step {stop_after!r}")
    done = completed_steps(lake, run)
    for step, table, layout, action in steps:
        if step in done:
            if not lake.exists(table):
                schema = T.StructType.fromJson(done[step]["schema"])
                borrowed = {tuple(values): folder for values, folder in done[step].get("borrowed", [])}
                lake.register(table, done[step]["location"], layout, schema, borrowed)
        else:
            action()
            _record_step(lake, run, step, table)
        if step in LAYER_ENDS:
            write_layer_audit(lake, run, LAYER_ENDS[step])
        if step == stop_after:
            raise LakeStopped(f"stopped after {step}")
    return report_from_gold(lake)


# The last step of each layer, and the table-name pattern of that layer.
LAYER_ENDS = {"bronze_sales": "raw_*", "silver_sales": "refined_*", "gold_sales_by_date": "agg_*"}


def audit_location(lake: Lake, run: str, pattern: str) -> str:
    return f"{_run_log(lake, run)}/audit/{pattern.rstrip('*').rstrip('_') or 'all'}"


def write_layer_audit(lake: Lake, run: str, pattern: str) -> None:
    """Store the row count of every table of a finished layer with the run's records."""
    layer_audit(lake, pattern).coalesce(1).write.mode("overwrite").parquet(audit_location(lake, run, pattern))


def full_refresh(lake: Lake, source: tables.SourceTables) -> DataFrame:
    """Rerun every step of the lake, replacing each table."""
    for _step, _table, _layout, action in lake_steps(lake, source):
        action()
    return report_from_gold(lake)


# -- audits and reads of stored tables ----------------------------------------


def _like(pattern: str) -> str:
    """A ``*`` wildcard pattern as a case-sensitive regular expression."""
    return "^" + ".*".join(re.escape(p) for p in pattern.split("*")) + "$"


def layer_audit(lake: Lake, pattern: str = "*") -> DataFrame:
    """Each registered table matching ``pattern`` with its layer and row count.

    Counting is one aggregate job per table; the union is small (one row per
    table) and Spark runs the per-table counts as independent scans.
    """
    regex = re.compile(_like(pattern))
    names = [t for t in lake.tables() if regex.match(t)]
    schema = "table_name string, layer string, row_count bigint"
    if not names:
        return lake.spark.createDataFrame([], schema)
    counts = [
        lake.read(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"),
            F.lit(t.split("_", 1)[0] if "_" in t else t).alias("layer"),
            "row_count",
        )
        for t in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def category_slice(lake: Lake, catgroup: str | None, catname: str | None) -> DataFrame:
    """Rows of the category gold table in one (catgroup, catname) partition.

    The predicates are on partition columns only, so Spark lists and reads
    just that partition's folder.  A null parameter selects the null partition.
    """
    gold = lake.read(GOLD_BY_CATEGORY)
    return gold.where(F.col("catgroup").eqNullSafe(F.lit(catgroup)) & F.col("catname").eqNullSafe(F.lit(catname)))


def month_slice(lake: Lake, year: int | None, month: str | None) -> DataFrame:
    """Rows of the date gold table in one (year, month) partition."""
    gold = lake.read(GOLD_BY_DATE)
    year_lit = F.lit(year).cast("int")
    return gold.where(F.col("year").eqNullSafe(year_lit) & F.col("month").eqNullSafe(F.lit(month)))


def create_table_if_not_exists(lake: Lake, table: str, location: str, query: DataFrame) -> DataFrame:
    """Store ``query`` as Snappy Parquet at ``location`` unless ``table`` exists.

    A registered table is left as it is.  An unregistered table whose
    location already holds files is refused and the files stay.
    """
    return lake.write(query, table, location, REFINED_LAYOUT, mode="ignore")


# Text form of each report column for the CSV export.
def _export_text(report: DataFrame) -> DataFrame:
    return report.select(
        F.col("sales_year").cast("string").alias("sales_year"),
        F.col("sales_month").cast("string").alias("sales_month"),
        F.col("sum_sales").cast("string").alias("sum_sales"),
        F.col("sum_commission").cast("string").alias("sum_commission"),
        F.col("order_volume").cast("string").alias("order_volume"),
    )


def export_report(report: DataFrame, location: str) -> None:
    """Write the report as headed CSV, in report order, replacing an earlier export.

    The report has one row per month, so it is written as a single ordered
    file; a null is an empty field.
    """
    (
        _export_text(report)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(location)
    )


def read_export(spark: SparkSession, location: str) -> DataFrame:
    """Read an exported report back as text columns, in file order."""
    return spark.read.option("header", True).schema(
        "sales_year string, sales_month string, sum_sales string, sum_commission string, order_volume string"
    ).csv(location)


# -- one job in a new lake, over a source folder -------------------------------


def _bronze_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        lake = new_lake(spark)
        return load_raw(lake, tables.read_source(spark, source_dir, LAKE_SOURCES[table]), table)

    job.__name__ = f"bronze_{table}"
    job.__doc__ = f"Copy source {LAKE_SOURCES[table]} unchanged into raw_{table} (Avro) of a new lake."
    return job


def _silver_job(table: str) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        lake = new_lake(spark)
        load_raw(lake, tables.read_source(spark, source_dir, LAKE_SOURCES[table]), table)
        return refine(lake, table)

    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Load raw_{table}, then refine it into refined_{table} (Snappy Parquet)."
    return job


bronze_users = _bronze_job("users")
bronze_venue = _bronze_job("venue")
bronze_category = _bronze_job("category")
bronze_date = _bronze_job("date")
bronze_event = _bronze_job("event")
bronze_listing = _bronze_job("listing")
bronze_sales = _bronze_job("sales")
bronze_sales_changes = _bronze_job("sales_changes")

silver_users = _silver_job("users")
silver_venue = _silver_job("venue")
silver_category = _silver_job("category")
silver_date = _silver_job("date")
silver_event = _silver_job("event")
silver_listing = _silver_job("listing")
silver_sales = _silver_job("sales")


def gold_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the category gold table (if it does not exist) and read it back."""
    lake = new_lake(spark)
    return write_gold_by_category(lake, enrich_sources(tables.SourceTables(spark, source_dir)), mode="ignore")


def gold_sales_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the date gold table (if it does not exist) and read it back."""
    lake = new_lake(spark)
    return write_gold_by_date(lake, enrich_sources(tables.SourceTables(spark, source_dir)), mode="ignore")


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly report over the stored category gold table."""
    lake = new_lake(spark)
    write_gold_by_category(lake, enrich_sources(tables.SourceTables(spark, source_dir)), mode="ignore")
    return report_from_gold(lake)


def enriched_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale enriched with date, amounts, event, names and category."""
    return enrich_sources(tables.SourceTables(spark, source_dir))


def lake_end_to_end(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole lake in a new lake and return the monthly report."""
    lake = new_lake(spark)
    return run_lake(lake, tables.SourceTables(spark, source_dir))


def lake_resume_after_failure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the lake, stop it after the refined event table, then resume it."""
    lake = new_lake(spark)
    source = tables.SourceTables(spark, source_dir)
    try:
        run_lake(lake, source, run="resumed", stop_after="silver_event")
    except LakeStopped:
        pass
    return run_lake(lake, source, run="resumed")


def layer_audit_after_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the lake, then list every table of the lake with its row count."""
    lake = new_lake(spark)
    run_lake(lake, tables.SourceTables(spark, source_dir))
    return layer_audit(lake, "*")


def gold_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build both gold tables, then compare them on their shared columns."""
    from saleslake.operators.reports import consistency_check

    lake = new_lake(spark)
    with staged_for_gold(lake, enrich_sources(tables.SourceTables(spark, source_dir))) as enriched:
        by_category = write_gold_by_category(lake, enriched, spread=False)
        by_date = write_gold_by_date(lake, enriched, spread=False)
    shared = (
        "caldate", "pricepaid", "qtysold", "sale_amount", "commission", "commission_prcnt",
        "eventname", "seller", "buyer", "catgroup", "catname",
    )
    return consistency_check(by_category, by_date, shared)


def gold_partition_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and sales amount per partition of the stored category gold table."""
    from saleslake.operators.reports import partition_sizes

    lake = new_lake(spark)
    return partition_sizes(write_gold_by_category(lake, enrich_sources(tables.SourceTables(spark, source_dir))))


def gold_category_slice(spark: SparkSession, source_dir: str, catgroup: str | None = "Concerts", catname: str | None = "Rock") -> DataFrame:
    """One category's rows of the stored category gold table (partition-pruned read)."""
    lake = new_lake(spark)
    write_gold_by_category(lake, enrich_sources(tables.SourceTables(spark, source_dir)))
    return category_slice(lake, catgroup, catname)


def gold_month_slice(spark: SparkSession, source_dir: str, year: int | None = 2022, month: str | None = "MAR") -> DataFrame:
    """One month's rows of the stored date gold table (partition-pruned read)."""
    lake = new_lake(spark)
    write_gold_by_date(lake, enrich_sources(tables.SourceTables(spark, source_dir)))
    return month_slice(lake, year, month)


def ctas_if_not_exists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create a monthly-report table at a location twice; the second call leaves it."""
    lake = new_lake(spark)
    write_gold_by_category(lake, enrich_sources(tables.SourceTables(spark, source_dir)))
    location = lake.location(GOLD, "monthly_sales")
    create_table_if_not_exists(lake, "monthly_sales", location, report_from_gold(lake))
    return create_table_if_not_exists(lake, "monthly_sales", location, report_from_gold(lake))


def result_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the monthly report as headed CSV and read the files back."""
    lake = new_lake(spark)
    write_gold_by_category(lake, enrich_sources(tables.SourceTables(spark, source_dir)))
    location = f"{lake.root}/results/monthly_sales"
    export_report(report_from_gold(lake), location)
    return read_export(spark, location)


# -- the same results stated in DuckDB SQL over the source tables --------------
#
# ``enriched_sales`` stands for the enriched sales, whose own rows are tested by hand.

GOLD_SALES_BY_CATEGORY_SQL = f"""
SELECT caldate, pricepaid, qtysold, sale_amount, commission, commission_prcnt, eventname,
       seller, buyer, catname AS bucket_catname, catgroup, catname
FROM enriched_sales
"""

GOLD_SALES_BY_DATE_SQL = f"""
SELECT caldate, pricepaid, qtysold, sale_amount, commission, commission_prcnt, eventname,
       seller, buyer, catgroup, catname, month AS bucket_month, year, month
FROM enriched_sales
"""

MONTHLY_SALES_SQL = f"""
SELECT CAST(year(caldate) AS INTEGER) AS sales_year,
       CAST(month(caldate) AS INTEGER) AS sales_month,
       CAST(round(sum(sale_amount), 2) AS DECIMAL(28,2)) AS sum_sales,
       CAST(round(sum(commission), 2) AS DECIMAL(18,2)) AS sum_commission,
       count(*) AS order_volume
FROM enriched_sales
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""

GOLD_PARTITION_SIZES_SQL = f"""
SELECT catgroup, catname, count(*) AS row_count, CAST(sum(sale_amount) AS DECIMAL(28,2)) AS sale_amount
FROM enriched_sales
GROUP BY catgroup, catname
"""

GOLD_CATEGORY_SLICE_SQL = f"""
SELECT * FROM ({GOLD_SALES_BY_CATEGORY_SQL}) AS g
WHERE catgroup IS NOT DISTINCT FROM 'Concerts' AND catname IS NOT DISTINCT FROM 'Rock'
"""

GOLD_MONTH_SLICE_SQL = f"""
SELECT * FROM ({GOLD_SALES_BY_DATE_SQL}) AS g
WHERE year IS NOT DISTINCT FROM 2022 AND month IS NOT DISTINCT FROM 'MAR'
"""

GOLD_CONSISTENCY_CHECK_SQL = f"""
SELECT count(*) AS rows_by_category, count(*) AS rows_by_date, CAST(0 AS BIGINT) AS differing_rows
FROM enriched_sales
"""

RESULT_EXPORT_SQL = f"""
SELECT CAST(sales_year AS VARCHAR) AS sales_year, CAST(sales_month AS VARCHAR) AS sales_month,
       CAST(sum_sales AS VARCHAR) AS sum_sales, CAST(sum_commission AS VARCHAR) AS sum_commission,
       CAST(order_volume AS VARCHAR) AS order_volume
FROM ({MONTHLY_SALES_SQL}) AS report
"""


def _copy_sql(source: str) -> str:
    return f"SELECT * FROM {source}"


BRONZE_USERS_SQL = _copy_sql("users")
BRONZE_VENUE_SQL = _copy_sql("venue")
BRONZE_CATEGORY_SQL = _copy_sql("category")
BRONZE_DATE_SQL = _copy_sql("calendar")
BRONZE_EVENT_SQL = _copy_sql("performances")
BRONZE_LISTING_SQL = _copy_sql("listing")
BRONZE_SALES_SQL = _copy_sql("ticket_sales")
BRONZE_SALES_CHANGES_SQL = _copy_sql("sales_changes")

SILVER_USERS_SQL = BRONZE_USERS_SQL
SILVER_VENUE_SQL = BRONZE_VENUE_SQL
SILVER_CATEGORY_SQL = BRONZE_CATEGORY_SQL
SILVER_EVENT_SQL = BRONZE_EVENT_SQL
SILVER_SALES_SQL = BRONZE_SALES_SQL
SILVER_LISTING_SQL = "SELECT * EXCLUDE (totalprice) FROM listing"
SILVER_DATE_SQL = """
SELECT *, CAST(CASE month
    WHEN 'JAN' THEN 1 WHEN 'FEB' THEN 2 WHEN 'MAR' THEN 3 WHEN 'APR' THEN 4
    WHEN 'MAY' THEN 5 WHEN 'JUN' THEN 6 WHEN 'JUL' THEN 7 WHEN 'AUG' THEN 8
    WHEN 'SEP' THEN 9 WHEN 'OCT' THEN 10 WHEN 'NOV' THEN 11 WHEN 'DEC' THEN 12 END AS INTEGER) AS month_int
FROM calendar
"""

LAYER_AUDIT_SQL = (
    " UNION ALL ".join(
        f"SELECT '{prefix}_{t}' AS table_name, '{prefix}' AS layer, count(*) AS row_count FROM {LAKE_SOURCES[t]}"
        for prefix in ("raw", "refined")
        for t in LAKE_TABLES
    )
    + f" UNION ALL SELECT '{GOLD_BY_CATEGORY}', 'agg', count(*) FROM enriched_sales"
    + f" UNION ALL SELECT '{GOLD_BY_DATE}', 'agg', count(*) FROM enriched_sales"
)
