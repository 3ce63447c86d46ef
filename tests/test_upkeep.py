import datetime as dt

import pytest

from saleslake.operators.enrich import by_category_projection, by_date_projection, enrich_sales
from saleslake.plans import changes, lake, retention
from saleslake.sources.lake import GOLD, REPLACED, Layout, new_lake, open_lake
from saleslake.sources.tables import SourceTables
from tests.oracle import sorted_rows


def enriched(source, sales, users=None):
    return enrich_sales(sales, source.listing, users or source.users, source.events, source.category, source.calendar)


@pytest.fixture(scope="module")
def merged(spark, sf0001):
    """Enriched sales after the whole change log, built without any upkeep."""
    return enriched(SourceTables(spark, sf0001), changes.sales_changes_merge(spark, sf0001))


def assert_up_to_date(lk, merged, spark, sf0001):
    assert sorted_rows(lk.read(lake.GOLD_BY_DATE)) == sorted_rows(by_date_projection(merged))
    assert sorted_rows(lk.read(lake.GOLD_BY_CATEGORY)) == sorted_rows(by_category_projection(merged))
    sales = lk.read("refined_sales")
    assert sorted_rows(sales) == sorted_rows(changes.sales_changes_merge(spark, sf0001).select(sales.columns))


def test_retention_keeps_lent_partitions_and_foreign_versions(spark):
    # Made-up rows in a partitioned table of which one partition is replaced.
    lk = new_lake(spark)
    layout = Layout(partition_by=("p",))
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "x int, p int")
    place = lk.location(GOLD, "t")
    lk.write(rows, "t", place, layout, written=dt.datetime(2020, 1, 1))
    lk.write(rows, "t", place, layout, written=dt.datetime(2020, 2, 1))
    lk.replace_partitions(rows.where("p = 1"), "t", layout, [(1,)])
    assert [v.removed for v in retention.remove_old_versions(open_lake(spark, lk.root, lk.database), dt.datetime(2030, 1, 1))] == [False] * 3
    versions = retention.remove_old_versions(lk, dt.datetime(2030, 1, 1))
    assert [(v.referenced, v.removed) for v in versions] == [(False, True), (True, False), (True, False)]
    assert sorted_rows(lk.read("t")) == sorted_rows(rows)
    assert not any(v.removed for v in retention.remove_old_versions(lk, dt.datetime(2030, 1, 1)))


@pytest.mark.parametrize("layout", [Layout(), Layout(partition_by=("p",))])
def test_opening_the_lake_during_a_switch_breaks_nothing(spark, monkeypatch, layout):
    # Made-up rows; another job opens the lake before every catalog call of a write.
    lk = new_lake(spark)
    rows = spark.createDataFrame([(1, 1), (2, 2)], "x int, p int")
    lk.write(rows.limit(1), "t", lk.location(GOLD, "t"), layout)
    sql, opened = spark.sql, []

    def opens_first(statement, *args, **kwargs):
        if statement.startswith(("ALTER", "DROP", "REFRESH")):
            opened.append(statement)
            monkeypatch.setattr(type(spark), "sql", lambda self, *a, **k: sql(*a, **k))
            open_lake(spark, lk.root, lk.database)
            monkeypatch.setattr(type(spark), "sql", lambda self, *a, **k: opens_first(*a, **k))
        return sql(statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", lambda self, *a, **k: opens_first(*a, **k))
    lk.write(rows, "t", lk.location(GOLD, "t"), layout)
    monkeypatch.undo()
    assert len(opened) >= 3
    assert sorted_rows(lk.read("t")) == sorted_rows(rows)
    assert lk.tables() == ["t"] and not [t for t in spark.catalog.listTables(lk.database) if t.name.startswith(REPLACED)]
