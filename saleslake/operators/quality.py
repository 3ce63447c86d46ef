"""Data-quality checks: unresolved references, repeated keys, row validation.

The sources enforce no keys, so the lake checks them.  Every check is an
aggregate or a join against a de-duplicated key set; child keys are counted
per value before any join, so a hot key (one event holds a tenth of sales)
travels as one pre-aggregated row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.functions import MONTH_ABBREVIATIONS, month_abbreviation
from saleslake.operators.layout import settle


def reference_orphans(tables: dict[str, DataFrame], references: tuple[tuple[str, str, str, str], ...]) -> DataFrame:
    """orphan_rows, orphan_keys and null_rows for many references at once.

    ``references`` are (child table, child column, parent table, parent
    column).  Every table is scanned once however many references it takes
    part in: its reference columns are unpivoted into (reference number, key)
    rows and counted per key with map-side partial aggregation; parent keys are
    tagged with the references they serve and de-duplicated.  One join and one
    aggregate then resolve all references together.  Names are added last, so
    that a task holds two numbers per key.
    """
    numbered = list(enumerate(references))

    def tagged(columns: list[tuple[int, str]], table: DataFrame) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(r).alias("reference"), F.col(c).cast("bigint").alias("key")) for r, c in columns])
        return table.select(F.explode(entries).alias("r")).select("r.*")

    children = [
        tagged([(r, column) for r, (child, column, _p, _pc) in numbered if child == name], tables[name])
        for name in dict.fromkeys(r[0] for r in references)
    ]
    parents = [
        tagged([(r, column) for r, (_c, _cc, parent, column) in numbered if parent == name], tables[name])
        for name in dict.fromkeys(r[2] for r in references)
    ]

    def union(frames: list[DataFrame]) -> DataFrame:
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    keys = ["reference", "key"]
    per_key = union(children).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = union(parents).where(F.col("key").isNotNull()).distinct().withColumn("_found", F.lit(True))
    resolved = per_key.join(found, keys, "left")
    orphan = F.col("key").isNotNull() & F.col("_found").isNull()
    counts = resolved.groupBy("reference").agg(
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    )
    # An empty child table has no counts, but its references are reported too.
    listed = counts.sparkSession.createDataFrame(
        [(r, *names[:3]) for r, names in numbered], "reference int, child_table string, child_column string, parent_table string"
    )
    return listed.join(counts, "reference", "left").select(
        "child_table",
        "child_column",
        "parent_table",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("orphan_rows", "orphan_keys", "null_rows")],
    )


def duplicate_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values held by two or more rows, with how many distinct whole rows share them.

    Keys are counted first (a narrow aggregate, combined map-side); only the
    rows of repeated keys, usually a small share, are then grouped by whole
    row to count their versions.  The key match is null-safe.
    """
    repeated = (
        df.groupBy(F.col(key).alias("_key"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .where(F.col("copies") > 1)
    )
    rows = df.join(repeated, df[key].eqNullSafe(repeated["_key"]), "left_semi")
    versions = (
        rows.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col(key).alias("_vkey"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    )
    return repeated.join(versions, repeated["_key"].eqNullSafe(versions["_vkey"])).select(
        F.lit(table_name).alias("table_name"), F.col("_key").cast("bigint").alias("key_value"), "copies", "versions"
    )


def failed_checks(checks: Iterable[tuple[str, Column]]) -> Column:
    """Names of the checks whose condition is true, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def classify_calendar(calendar: DataFrame) -> DataFrame:
    """Calendar rows with ``reason`` (null when the month text is valid) and ``expected_month``."""
    valid = F.col("month").isin(*MONTH_ABBREVIATIONS)
    reason = F.when(F.col("month").isNull(), F.lit("null_month")).when(~valid, F.lit("bad_month"))
    return calendar.withColumn("reason", reason).withColumn("expected_month", month_abbreviation("caldate"))


def _unknown_keys(fact: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``fact`` missing from ``parent``, tagged with ``flag``.

    Built from the fact's distinct keys (a partial aggregate), so the fact
    itself is not shuffled.  The result is usually small; it is settled so that
    it is broadcast if its real size allows, and hot keys are split if not.
    """
    keys = fact.select(key).where(F.col(key).isNotNull()).distinct()
    known = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
    return settle(keys.join(known, key, "left_anti").withColumn(flag, F.lit(True)))


def classify_sales(
    sales: DataFrame, listing: DataFrame, users: DataFrame, events: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Sales with ``reasons``: the failed checks, in check order (empty if loadable)."""
    flagged = (
        sales.join(_unknown_keys(sales, "listid", listing, "listid", "_no_listing"), "listid", "left")
        .join(_unknown_keys(sales, "sellerid", users, "userid", "_no_seller"), "sellerid", "left")
        .join(_unknown_keys(sales, "buyerid", users, "userid", "_no_buyer"), "buyerid", "left")
        .join(_unknown_keys(sales, "eventid", events, "eventid", "_no_event"), "eventid", "left")
        .join(_unknown_keys(sales, "dateid", calendar, "dateid", "_no_date"), "dateid", "left")
    )
    c = F.col

    def unknown(key: str, flag: str):
        return c(key).isNull() | c(flag).isNotNull()

    checks = [
        ("null_qty", c("qtysold").isNull()),
        ("nonpositive_qty", c("qtysold") <= 0),
        ("null_price", c("pricepaid").isNull()),
        ("nonpositive_price", c("pricepaid") <= 0),
        ("null_commission", c("commission").isNull()),
        ("negative_commission", c("commission") < 0),
        ("unknown_date", unknown("dateid", "_no_date")),
        ("unknown_listing", unknown("listid", "_no_listing")),
        ("unknown_seller", unknown("sellerid", "_no_seller")),
        ("unknown_buyer", unknown("buyerid", "_no_buyer")),
        ("unknown_event", unknown("eventid", "_no_event")),
    ]
    return flagged.select(*sales.columns, failed_checks((n, F.coalesce(cond, F.lit(False))) for n, cond in checks).alias("reasons"))


def classify_changes(changes: DataFrame) -> DataFrame:
    """Change-log rows with ``reasons``: the checks that stop them being applied."""
    c = F.col
    image = c("op").isin("I", "U")
    missing = c("listid").isNull() | c("sellerid").isNull() | c("buyerid").isNull() | c("eventid").isNull() | c("saletime").isNull()
    checks = [
        ("bad_op", ~c("op").isin("I", "U", "D") | c("op").isNull()),
        ("missing_image", image & missing),
        ("bad_quantity", image & (c("qtysold").isNull() | (c("qtysold") < 1))),
        ("bad_money", image & (c("pricepaid").isNull() | (c("pricepaid") < 0) | (c("commission") < 0))),
    ]
    return changes.withColumn("reasons", failed_checks((n, F.coalesce(cond, F.lit(False))) for n, cond in checks))


def schema_drift(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Columns added, removed, retyped or unchanged between two schemas.

    Works on the two schemas only (a few dozen names), never on rows.
    """
    spark = stored.sparkSession
    old = {f.name: f.dataType.simpleString() for f in stored.schema.fields}
    new = {f.name: f.dataType.simpleString() for f in arriving.schema.fields}
    rows = []
    for name in list(old) + [n for n in new if n not in old]:
        a, b = old.get(name), new.get(name)
        status = "added" if a is None else "removed" if b is None else "same" if a == b else "retyped"
        rows.append((name, a, b, status))
    return spark.createDataFrame(rows, "column_name string, stored_type string, arriving_type string, status string")
