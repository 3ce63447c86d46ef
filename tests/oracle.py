"""Compare a Spark DataFrame with DuckDB SQL over the same source folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from pyspark.sql import SparkSession

from saleslake.operators.enrich import enrich_sales
from saleslake.plans import changes, lake
from saleslake.sources.tables import SourceTables
from tests.conftest import SOURCE_TABLES


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, float_digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, float_digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def rows_of(df, float_digits=9):
    return [tuple(_norm(v, float_digits) for v in r) for r in df.collect()]


def sql_rows(folder, sql, float_digits=9):
    con = duck(folder)
    # The enrichment is tested on hand-made rows; what is derived from it, on its result.
    if "enriched_sales" in sql:
        con.register("enriched_sales", lake.enriched_sales(SparkSession.getActiveSession(), folder).toArrow())
    if "enriched_merged_sales" in sql:
        spark = SparkSession.getActiveSession()
        source = SourceTables(spark, folder)
        merged = changes.sales_changes_merge(spark, folder)
        con.register("enriched_merged_sales", enrich_sales(
            merged, source.listing, source.users, source.events, source.category, source.calendar
        ).toArrow())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(v, float_digits) for v in r) for r in res.fetchall()]


def assert_matches_sql(df, folder, sql, ordered=False, float_digits=9):
    cols, expected = sql_rows(folder, sql, float_digits)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of(df, float_digits)
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    assert len(got) == len(expected), (len(got), len(expected))
    tolerance = 10.0 ** -float_digits
    for i, (g, e) in enumerate(zip(got, expected)):
        assert _same(g, e, tolerance), (i, g, e)


def _same(g, e, tolerance):
    if isinstance(g, tuple) and isinstance(e, tuple):
        return len(g) == len(e) and all(_same(x, y, tolerance) for x, y in zip(g, e))
    if isinstance(g, float) and isinstance(e, float):
        return math.isclose(g, e, rel_tol=tolerance, abs_tol=tolerance)
    return g == e


def sorted_rows(df, float_digits=9):
    """Rows of ``df`` as a sorted list (nulls sort first), for multiset comparison."""
    return sorted(rows_of(df, float_digits), key=_key)
