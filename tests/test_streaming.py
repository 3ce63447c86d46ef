import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from saleslake.plans import changes as change_plans
from saleslake.sources.lake import new_lake
from saleslake.sources.tables import SourceTables
from saleslake.streaming import jobs
from tests.oracle import assert_matches_sql, sorted_rows


def _split(df, folder, name, column, pieces):
    """Write ``df`` as ``pieces`` files named ``<name>_<i>.parquet`` in ``folder``, split on ``column``."""
    bounds = df.approxQuantile(column, [i / pieces for i in range(1, pieces)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(pieces):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(column) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(column) <= edges[i + 1])
        path = f"{folder}/{name}_{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(next(Path(path).glob("part-*.parquet")))
    return paths


def test_ingest_survives_restarts_without_repeats(spark, odd, tmp_path):
    src = SourceTables(spark, odd)
    staged = tmp_path / "staged"
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    paths = _split(src.sales, str(staged), "ticket_sales", "salesid", 3)
    lake = new_lake(spark)
    for i, p in enumerate(paths):
        (arriving / f"ticket_sales_{i}.parquet").symlink_to(p)
        jobs.ingest_sales_stream(lake, str(arriving))
        jobs.ingest_sales_stream(lake, str(arriving))
    assert sorted_rows(lake.read("raw_sales")) == sorted_rows(src.sales)


def test_registered_ingest_matches_source(spark, odd):
    assert_matches_sql(jobs.sales_stream_ingest(spark, odd), odd, jobs.SALES_STREAM_INGEST_SQL)


def test_hourly_sales_matches_sql(spark, odd):
    assert_matches_sql(jobs.streaming_hourly_sales(spark, odd), odd, jobs.STREAMING_HOURLY_SALES_SQL)


def test_streams_read_tables_of_several_files(spark, odd, tmp_path):
    src = SourceTables(spark, odd)
    src.sales.repartition(3).write.parquet(str(tmp_path / "ticket_sales.parquet"))
    src.sales_changes.repartition(2).write.parquet(str(tmp_path / "sales_changes.parquet"))
    assert_matches_sql(jobs.streaming_hourly_sales(spark, str(tmp_path)), odd, jobs.STREAMING_HOURLY_SALES_SQL)
    assert_matches_sql(jobs.sales_stream_ingest(spark, str(tmp_path)), odd, jobs.SALES_STREAM_INGEST_SQL)
    assert_matches_sql(jobs.stream_change_dedup(spark, str(tmp_path)), odd, jobs.STREAM_CHANGE_DEDUP_SQL)


def test_change_dedup_matches_sql(spark, odd):
    assert_matches_sql(jobs.stream_change_dedup(spark, odd), odd, jobs.STREAM_CHANGE_DEDUP_SQL)


def test_stream_merge_equals_batch_merge_in_any_file_order(spark, odd, tmp_path):
    src = SourceTables(spark, odd)
    staged = tmp_path / "staged"
    arriving = tmp_path / "arriving"
    arriving.mkdir()
    paths = _split(src.sales_changes, str(staged), "sales_changes", "change_id", 4)
    lake = new_lake(spark)
    # Newest log files first, with a restart after each file.
    for i, p in reversed(list(enumerate(paths))):
        (arriving / f"sales_changes_{i}.parquet").symlink_to(p)
        jobs.merge_change_stream(lake, src.sales, str(arriving), files_per_batch=1)
    assert_matches_sql(jobs.compact_merged_sales(lake), odd, change_plans.SALES_CHANGES_MERGE_SQL)


def test_registered_stream_merge(spark, odd):
    assert_matches_sql(jobs.sales_changes_stream_merge(spark, odd), odd, change_plans.SALES_CHANGES_MERGE_SQL)


def test_watermark_drops_late_changes(spark, tmp_path):
    # Made-up change-log rows for the test: two on-time changes, one redelivered, one late.
    t0 = dt.datetime(2023, 10, 1, 12, 0)
    row = dict(op="U", salesid=1, listid=1, sellerid=1, buyerid=1, eventid=1, dateid=1, qtysold=1,
               pricepaid=None, commission=None, saletime=t0, captured_at=t0, channel=None)
    first = [dict(row, change_id=1, changed_at=t0), dict(row, change_id=2, changed_at=t0 + dt.timedelta(minutes=20))]
    second = [
        dict(row, change_id=2, changed_at=t0 + dt.timedelta(minutes=20)),
        dict(row, change_id=3, changed_at=t0 + dt.timedelta(hours=3)),
    ]
    third = [dict(row, change_id=4, changed_at=t0 + dt.timedelta(minutes=5))]
    folder = tmp_path / "changes"
    lake = new_lake(spark)
    for i, rows in enumerate([first, second, third]):
        staged = tmp_path / f"staged_{i}"
        spark.createDataFrame(rows, jobs.CHANGES_SCHEMA).coalesce(1).write.parquet(str(staged))
        folder.mkdir(exist_ok=True)
        (folder / f"sales_changes_{i}.parquet").symlink_to(next(staged.glob("part-*.parquet")))
        out = jobs.windowed_change_counts(lake, str(folder))
    got = {(r.window_start, r.changes) for r in out.collect()}
    assert (t0, 1) in got
    assert (t0 + dt.timedelta(minutes=15), 1) in got
    assert sum(c for _, c in got) == 2


def test_small_batch_rewrites_only_its_bucket(spark, sf0001, tmp_path):
    src = SourceTables(spark, sf0001)
    folder = tmp_path / "changes"
    folder.mkdir()
    staged = tmp_path / "staged"
    src.sales_changes.coalesce(1).write.parquet(str(staged / "all"))
    (folder / "sales_changes_0.parquet").symlink_to(next((staged / "all").glob("part-*.parquet")))
    lake = new_lake(spark)
    jobs.merge_change_stream(lake, src.sales, str(folder), buckets=16)
    before = lake.partitions(jobs.STATE_TABLE)
    assert len(before) == 16
    locations_before = {k: lake._partition_location(jobs.STATE_TABLE, f"`bucket`={k[0]}") for k in before}
    # One made-up change for an existing sale, with a change_id beyond the log's.
    top = src.sales_changes.agg(F.max("change_id")).first()[0]
    one = src.sales_changes.where("op = 'U'").limit(1).withColumn("change_id", F.lit(top + 1))
    one.coalesce(1).write.parquet(str(staged / "one"))
    (folder / "sales_changes_1.parquet").symlink_to(next((staged / "one").glob("part-*.parquet")))
    jobs.merge_change_stream(lake, src.sales, str(folder), buckets=16)
    after = lake.partitions(jobs.STATE_TABLE)
    locations_after = {k: lake._partition_location(jobs.STATE_TABLE, f"`bucket`={k[0]}") for k in after}
    changed = [k for k in before if locations_before[k] != locations_after[k]]
    assert len(changed) == 1
