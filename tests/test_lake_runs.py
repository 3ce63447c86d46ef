import pytest

from saleslake.plans import lake
from saleslake.sources.lake import REPLACED, Lake, new_lake, open_lake
from saleslake.sources.tables import SourceTables
from tests.oracle import assert_matches_sql, rows_of, sorted_rows


def test_end_to_end_report_equals_direct_report(spark, sf0001):
    assert_matches_sql(lake.lake_end_to_end(spark, sf0001), sf0001, lake.MONTHLY_SALES_SQL, ordered=True)


def test_audit_after_lake(spark, sf0001):
    assert_matches_sql(lake.layer_audit_after_lake(spark, sf0001), sf0001, lake.LAYER_AUDIT_SQL)


def test_rerun_replaces_every_table(spark, sf0001):
    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    lake.run_lake(lk, src, run="first")
    before = rows_of(lake.layer_audit(lk))
    lake.full_refresh(lk, src)
    assert sorted_rows(lake.layer_audit(lk)) == sorted(before)


def test_resume_after_stop_finishes_without_duplicates(spark, sf0001):
    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    with pytest.raises(lake.LakeStopped):
        lake.run_lake(lk, src, run="r", stop_after="silver_category")
    assert "refined_category" in lk.tables() and "refined_date" not in lk.tables()
    # Forget every table, as a new application would: the run record brings them back.
    for t in lk.tables():
        spark.sql(f"DROP TABLE {lk.qualified(t)}")
    report = lake.run_lake(lk, src, run="r")
    assert_matches_sql(report, sf0001, lake.MONTHLY_SALES_SQL, ordered=True)
    assert_matches_sql(lake.layer_audit(lk), sf0001, lake.LAYER_AUDIT_SQL)


def test_resume_after_a_gold_table_in_a_new_catalog(spark, sf0001):
    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    with pytest.raises(lake.LakeStopped):
        lake.run_lake(lk, src, run="r", stop_after="gold_sales_by_category")
    for t in lk.tables():
        spark.sql(f"DROP TABLE {lk.qualified(t)}")
    assert_matches_sql(lake.run_lake(lk, src, run="r"), sf0001, lake.MONTHLY_SALES_SQL, ordered=True)


def test_table_lost_between_two_catalog_steps_comes_back(spark):
    # Made-up rows; the old table is left under its second name, as by a job that died in the switch.
    lk = new_lake(spark)
    lk.write(spark.createDataFrame([(1,)], "x int"), "t", lk.location("silver", "t"))
    spark.sql(f"ALTER TABLE {lk.qualified('t')} RENAME TO {lk.qualified(REPLACED + 't')}")
    again = open_lake(spark, lk.root, lk.database)
    assert again.tables() == ["t"] and again.read("t").count() == 1


def test_registered_resume_job(spark, sf0001):
    assert_matches_sql(lake.lake_resume_after_failure(spark, sf0001), sf0001, lake.MONTHLY_SALES_SQL, ordered=True)


def test_interrupted_write_leaves_previous_table(spark, sf0001):
    # Made-up rows; the second write fails part-way on purpose.
    lk = new_lake(spark)
    good = spark.createDataFrame([(1,), (2,)], "x int")
    lk.write(good, "t", lk.location("silver", "t"))
    failing = spark.range(10).selectExpr("CAST(assert_true(id < 5) AS INT) AS x")
    with pytest.raises(Exception):
        lk.write(failing, "t", lk.location("silver", "t"))
    assert sorted(lk.read("t").collect()) == [(1,), (2,)]


def test_gold_partitions_and_buckets(spark, sf0001):
    lk = new_lake(spark)
    enriched = lake.enrich_sources(SourceTables(spark, sf0001))
    lake.write_gold_by_category(lk, enriched)
    desc = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {lk.qualified(lake.GOLD_BY_CATEGORY)}").collect()}
    assert desc["Num Buckets"] == "1"
    assert "bucket_catname" in desc["Bucket Columns"]
    parts = spark.sql(f"SHOW PARTITIONS {lk.qualified(lake.GOLD_BY_CATEGORY)}").collect()
    assert any("__HIVE_DEFAULT_PARTITION__" in p[0] for p in parts)
    plan = lake.category_slice(lk, "Concerts", "Rock")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    slices = lake.category_slice(lk, "Concerts", "Rock").count()
    assert slices == enriched.where("catgroup = 'Concerts' AND catname = 'Rock'").count()
    nulls = lake.category_slice(lk, None, "Esports").count()
    assert nulls == enriched.where("catgroup IS NULL AND catname = 'Esports'").count()


def test_slices_match_sql(spark, sf0001):
    assert_matches_sql(lake.gold_category_slice(spark, sf0001), sf0001, lake.GOLD_CATEGORY_SLICE_SQL)
    assert_matches_sql(lake.gold_month_slice(spark, sf0001), sf0001, lake.GOLD_MONTH_SLICE_SQL)


def test_partition_sizes_and_consistency(spark, sf0001):
    assert_matches_sql(lake.gold_partition_sizes(spark, sf0001), sf0001, lake.GOLD_PARTITION_SIZES_SQL)
    assert_matches_sql(lake.gold_consistency_check(spark, sf0001), sf0001, lake.GOLD_CONSISTENCY_CHECK_SQL)


def test_ctas_twice_equals_once(spark, sf0001):
    assert_matches_sql(lake.ctas_if_not_exists(spark, sf0001), sf0001, lake.MONTHLY_SALES_SQL)


def test_export_is_headed_csv_in_report_order(spark, sf0001):
    assert_matches_sql(lake.result_export(spark, sf0001), sf0001, lake.RESULT_EXPORT_SQL, ordered=True)


def test_order_volume_sums_to_gold_rows(spark, sf001):
    lk = new_lake(spark)
    gold = lake.write_gold_by_category(lk, lake.enrich_sources(SourceTables(spark, sf001)))
    report = lake.report_from_gold(lk)
    assert report.agg({"order_volume": "sum"}).first()[0] == gold.count()


def test_error_mode_refuses_existing_table(spark):
    lk = new_lake(spark)
    df = spark.createDataFrame([(1,)], "x int")
    lk.write(df, "t", lk.location("silver", "t"), mode="error")
    with pytest.raises(RuntimeError):
        lk.write(df, "t", lk.location("silver", "t"), mode="error")
    assert lk.read("t").count() == 1


def test_run_stores_an_audit_per_layer(spark, sf0001):
    lk = new_lake(spark)
    lake.run_lake(lk, SourceTables(spark, sf0001), run="audited")
    stored = {}
    for pattern in lake.LAYER_ENDS.values():
        for r in spark.read.parquet(lake.audit_location(lk, "audited", pattern)).collect():
            stored[r.table_name] = r.row_count
    assert stored == {r.table_name: r.row_count for r in lake.layer_audit(lk).collect()}


def test_unknown_stop_step_is_refused(spark, sf0001):
    lk = new_lake(spark)
    with pytest.raises(ValueError):
        lake.run_lake(lk, SourceTables(spark, sf0001), stop_after="silver_nothing")
    assert lk.tables() == []


def test_unnamed_rerun_reads_the_sources_again_and_audit_ignores_views(spark, sf0001, sf001):
    lk = new_lake(spark)
    first = {tuple(r) for r in lake.run_lake(lk, SourceTables(spark, sf0001)).collect()}
    spark.range(1).createOrReplaceTempView("not_in_the_lake")
    second = {tuple(r) for r in lake.run_lake(lk, SourceTables(spark, sf001)).collect()}
    assert sum(r[-1] for r in second) > sum(r[-1] for r in first)
    assert "not_in_the_lake" not in {r["table_name"] for r in lake.layer_audit(lk).collect()}


def test_both_gold_tables_are_written_from_rows_laid_out_once(spark, sf0001, monkeypatch):
    plans = {}
    write = Lake.write

    def noted(self, df, table, *args, **kwargs):
        plans[table] = df._jdf.queryExecution().optimizedPlan().toString()
        return write(self, df, table, *args, **kwargs)

    monkeypatch.setattr(Lake, "write", noted)
    lake.run_lake(new_lake(spark), SourceTables(spark, sf0001))
    for table in (lake.GOLD_BY_CATEGORY, lake.GOLD_BY_DATE):
        assert "Rebalance" not in plans[table] and "Join" not in plans[table]
