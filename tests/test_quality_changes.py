import pytest
from saleslake.plans import changes, quality
from saleslake.sources.lake import new_lake
from saleslake.sources.tables import SourceTables
from tests.oracle import assert_matches_sql, sorted_rows

CASES = [
    (quality.orphan_key_report, quality.ORPHAN_KEY_REPORT_SQL),
    (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    (quality.calendar_month_quarantine, quality.CALENDAR_MONTH_QUARANTINE_SQL),
    (quality.sales_validation_quarantine, quality.SALES_VALIDATION_QUARANTINE_SQL),
    (quality.change_log_validation, quality.CHANGE_LOG_VALIDATION_SQL),
    (quality.schema_drift_report, quality.SCHEMA_DRIFT_REPORT_SQL),
    (changes.sales_changes_merge, changes.SALES_CHANGES_MERGE_SQL),
    (changes.schema_evolving_append, changes.SCHEMA_EVOLVING_APPEND_SQL),
    (changes.full_refresh_rerun, changes.FULL_REFRESH_RERUN_SQL),
    (changes.gold_refresh_after_changes, changes.GOLD_REFRESH_AFTER_CHANGES_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_quarantine_plus_loadable_equals_input(spark, odd):
    src = SourceTables(spark, odd)
    lake = new_lake(spark)
    bad = quality.quarantine_sales(lake, src).count()
    good = lake.read("refined_sales").count()
    assert bad + good == src.sales.count()


def test_change_log_in_two_pieces_gives_the_same_gold_table(spark, sf0001):
    from saleslake.plans.lake import write_gold_by_date
    from saleslake.sources.lake import REFINED_LAYOUT

    src = SourceTables(spark, sf0001)
    whole = sorted_rows(changes.gold_refresh_after_changes(spark, sf0001))
    lake = new_lake(spark)
    lake.write(src.sales.dropDuplicates(["salesid"]), "refined_sales", lake.location("silver", "sales"), REFINED_LAYOUT)
    write_gold_by_date(lake, changes.enrich_deduplicated(src))
    middle = src.sales_changes.selectExpr("percentile_approx(change_id, 0.5)").first()[0]
    changes.apply_change_log(lake, src, src.sales_changes.where(f"change_id <= {middle}"))
    pieces = changes.apply_change_log(lake, src, src.sales_changes.where(f"change_id > {middle}"))
    assert sorted_rows(pieces) == whole
    assert sorted_rows(lake.read("refined_sales")) == sorted_rows(changes.sales_changes_merge(spark, sf0001))


def test_orphan_report_lists_references_of_empty_tables(spark):
    from saleslake.operators.quality import reference_orphans

    # Made-up tables; nothing refers to anything yet.
    frames = {"child": spark.createDataFrame([], "a long, b long"), "parent": spark.createDataFrame([(1,)], "id long")}
    report = reference_orphans(frames, (("child", "a", "parent", "id"), ("child", "b", "parent", "id")))
    assert sorted(tuple(r) for r in report.collect()) == [("child", "a", "parent", 0, 0, 0), ("child", "b", "parent", 0, 0, 0)]


def test_references_are_resolved_without_moving_their_names(spark, sf0001):
    from saleslake.plans.quality import orphan_key_report

    plan = orphan_key_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    moved = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert moved and not any("child_table" in line for line in moved)
