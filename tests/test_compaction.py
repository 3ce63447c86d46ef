import pytest
from pyspark.sql import functions as F

from saleslake.plans import changes, compaction
from saleslake.sources.lake import new_lake
from saleslake.sources.tables import SourceTables
from tests.oracle import assert_matches_sql


def test_monthly_compactions_equal_one_merge(spark, odd):
    assert_matches_sql(compaction.sales_changes_compaction(spark, odd), odd, changes.SALES_CHANGES_MERGE_SQL)


def test_newest_first_with_a_stop_and_nothing_waiting(spark, sf0001, monkeypatch):
    source = SourceTables(spark, sf0001)
    lake = new_lake(spark)
    compaction.start_sales(lake, source.sales, buckets=8)
    log = source.sales_changes
    middle = log.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    compaction.add_changes(lake, log.where(F.col("change_id") > middle))
    replace, calls = type(lake).replace_partitions, []

    def stops_after_the_sales(self, *args):
        if calls:
            raise RuntimeError("stopped")
        calls.append(args)
        return replace(self, *args)

    monkeypatch.setattr(type(lake), "replace_partitions", stops_after_the_sales)
    with pytest.raises(RuntimeError):
        compaction.compact(lake, buckets=8)
    monkeypatch.undo()
    compaction.compact(lake, buckets=8)
    # Older changes, among them some to sales that are deleted by now, override nothing.
    compaction.add_changes(lake, log.where(F.col("change_id") <= middle))
    assert_matches_sql(compaction.compact(lake, buckets=8), sf0001, changes.SALES_CHANGES_MERGE_SQL)
    before = lake.partition_folders(compaction.SALES_TABLE), lake.table_location(compaction.PENDING_TABLE)
    compaction.compact(lake, buckets=8)
    compaction.add_changes(lake, log)
    compaction.fold_in(lake, log, buckets=8)
    assert (lake.partition_folders(compaction.SALES_TABLE), lake.table_location(compaction.PENDING_TABLE)) == before


def test_stored_sales_are_matched_by_sale_without_a_shuffle(spark, sf0001, capsys):
    lake = new_lake(spark)
    compaction.start_sales(lake, SourceTables(spark, sf0001).sales, buckets=8)
    compaction.fold_in(lake, SourceTables(spark, sf0001).sales_changes, buckets=8)
    compaction.stored_sales(lake).groupBy("salesid").count().explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Exchange" not in plan
