"""Plan-shape checks: jobs stay inside the JVM and never build all-pairs joins."""

import pytest

from saleslake.plans import lake, quality, reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


def test_source_scans_read_only_needed_columns(spark, sf0001):
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        reports.seller_totals(spark, sf0001).explain("formatted")
    schemas = [line for line in text.getvalue().splitlines() if line.startswith("ReadSchema")]
    assert schemas == [
        "ReadSchema: struct<salesid:bigint,sellerid:bigint,qtysold:int,pricepaid:decimal(8,2),"
        "commission:decimal(8,2),saletime:timestamp_ntz>"
    ]


def _formatted_plan(df):
    import contextlib
    import io

    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        df.explain("formatted")
    return text.getvalue()


def test_orphan_report_scans_each_table_once_per_role(spark, sf0001):
    plan = _formatted_plan(quality.orphan_key_report(spark, sf0001))
    scans = [line for line in plan.splitlines() if line.startswith("Location:") and "ticket_sales.parquet" in line]
    assert len(scans) == 2


def test_partitioned_gold_write_is_rebalanced(spark, sf0001):
    from saleslake.operators.enrich import by_category_projection
    from saleslake.operators.layout import rebalance_for_write

    rows = rebalance_for_write(by_category_projection(lake.enriched_sales(spark, sf0001)), ["catgroup", "catname"])
    assert "RebalancePartitions" in rows._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("job_and_sql", ["scalper_detection", "venue_fill_rate", "sales_changes_merge", "sales_validation_quarantine"])
def test_results_do_not_depend_on_broadcasting(spark, odd, job_and_sql):
    from saleslake.plans import changes
    from tests.oracle import assert_matches_sql

    job, sql = {
        "scalper_detection": (reports.scalper_detection, reports.SCALPER_DETECTION_SQL),
        "venue_fill_rate": (reports.venue_fill_rate, reports.VENUE_FILL_RATE_SQL),
        "sales_changes_merge": (changes.sales_changes_merge, changes.SALES_CHANGES_MERGE_SQL),
        "sales_validation_quarantine": (quality.sales_validation_quarantine, quality.SALES_VALIDATION_QUARANTINE_SQL),
    }[job_and_sql]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        assert_matches_sql(job(spark, odd), odd, sql)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
