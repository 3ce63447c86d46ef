from saleslake.plans import lake
from tests.oracle import assert_matches_sql, sorted_rows


def test_enriched_sales_loses_no_sale(spark, odd):
    assert lake.enriched_sales(spark, odd).count() >= spark.read.parquet(f"{odd}/ticket_sales.parquet").count()


def test_monthly_sales_order_and_values(spark, sf001):
    assert_matches_sql(lake.monthly_sales(spark, sf001), sf001, lake.MONTHLY_SALES_SQL, ordered=True)


def test_gold_tables_match_sql(spark, sf0001):
    assert_matches_sql(lake.gold_sales_by_category(spark, sf0001), sf0001, lake.GOLD_SALES_BY_CATEGORY_SQL)
    assert_matches_sql(lake.gold_sales_by_date(spark, sf0001), sf0001, lake.GOLD_SALES_BY_DATE_SQL)


def test_enriched_sales_without_broadcast_joins(spark, odd):
    # The join strategy used when dimensions are too large to broadcast.
    expected = sorted_rows(lake.enriched_sales(spark, odd))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = lake.enriched_sales(spark, odd)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan
        assert sorted_rows(df) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_enriched_sales_with_forced_skew_splitting(spark, odd):
    # Sort-merge joins with every partition treated as skewed and split, as hot keys are on a cluster.
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    expected = sorted_rows(lake.enriched_sales(spark, odd))
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        df = lake.enriched_sales(spark, odd)
        assert sorted_rows(df) == expected
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_sales_are_not_shuffled_by_listing(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lake.enriched_sales(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(sellerid" in plan and "hashpartitioning(listid" not in plan


def test_sales_are_not_shuffled_by_event_while_events_are_few(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lake.enriched_sales(spark, odd)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(sellerid" in plan and "hashpartitioning(eventid" not in plan
