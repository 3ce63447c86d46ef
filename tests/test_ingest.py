from saleslake.plans import ingest
from saleslake.sources import tables
from saleslake.sources.lake import new_lake
from tests.oracle import assert_matches_sql


def test_ingest_matching_matches_sql(spark, sf0001):
    assert_matches_sql(ingest.ingest_matching_tables(spark, sf0001), sf0001, ingest.INGEST_MATCHING_TABLES_SQL)


def test_pattern_is_case_sensitive_and_literal_outside_percent():
    rx = ingest.like_pattern("ticket%")
    assert rx.match("ticket_sales") and not rx.match("Ticket_sales") and not rx.match("sales_ticket")
    assert ingest.like_pattern("a.b%").match("a.bc") and not ingest.like_pattern("a.b%").match("axbc")


def test_vanished_table_is_flagged_and_kept(spark, sf0001):
    lake = new_lake(spark)
    def read(n):
        return tables.read_source(spark, sf0001, n)

    ingest.ingest_matching(lake, ["calendar", "category", "venue"], read, "%", "src_")
    out = {r.table_name: r for r in ingest.ingest_matching(lake, ["calendar", "category"], read, "%", "src_").collect()}
    assert set(out) == {"src_calendar", "src_category", "src_venue"}
    assert out["src_venue"].deprecated and not out["src_calendar"].deprecated
    assert out["src_venue"].row_count == read("venue").count()
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {lake.qualified('src_venue')}").collect()}
    assert props["deprecated"] == "true"


def test_non_matching_tables_are_not_copied(spark, sf0001):
    lake = new_lake(spark)
    def read(n):
        return tables.read_source(spark, sf0001, n)

    out = ingest.ingest_matching(lake, ["calendar", "category", "venue"], read, "ca%", "src_")
    assert sorted(r.table_name for r in out.collect()) == ["src_calendar", "src_category"]
    assert not lake.exists("src_venue")


def test_narrower_pattern_flags_no_live_table(spark, sf0001):
    lake = new_lake(spark)
    names = ["calendar", "category", "venue"]

    def read(n):
        return tables.read_source(spark, sf0001, n)

    ingest.ingest_matching(lake, names, read, "%", "src_")
    out = ingest.ingest_matching(lake, names, read, "ca%", "src_").collect()
    assert sorted((r.table_name, r.deprecated) for r in out) == [("src_calendar", False), ("src_category", False)]
