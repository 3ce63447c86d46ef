import pytest
from pyspark.sql import functions as F

from saleslake.plans import lake as lakes
from saleslake.sources import storage
from saleslake.sources.lake import new_lake
from saleslake.sources.tables import SourceTables
from saleslake.streaming import appends, jobs
from tests.oracle import sorted_rows


@pytest.fixture
def sales(spark, odd):
    return SourceTables(spark, odd).sales


def _files(table):
    return set(table.inputFiles())


@pytest.mark.parametrize("stopped_in", ["write_text_atomically", "move_folder", None])
def test_batch_stopped_at_any_step_is_held_once(spark, sales, monkeypatch, stopped_in):
    lake = new_lake(spark)
    early, late = sales.where("salesid % 2 = 0"), sales.where("salesid % 2 = 1")
    loaded = _files(lakes.load_raw(lake, early, "sales"))
    if stopped_in:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(storage, stopped_in, lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
            appends.add_batch(lake, late, "raw_sales", 0)
        assert sorted_rows(lake.read("raw_sales")) == sorted_rows(early)
    for _ in range(2):
        appends.add_batch(lake, late, "raw_sales", 0)
        assert sorted_rows(lake.read("raw_sales")) == sorted_rows(sales)
    assert loaded < _files(lake.read("raw_sales"))
    assert appends.held_batches(lake, "raw_sales") == [0]


def test_batch_jobs_and_widened_columns_keep_streamed_rows(spark, sales):
    lake = new_lake(spark)
    lakes.load_raw(lake, sales, "sales")
    appends.add_batch(lake, sales, "raw_sales", 0)
    lake.append(sales.withColumn("channel", F.lit("web")), "raw_sales")
    appends.add_batch(lake, sales, "raw_sales", 1)
    stored = lake.read("raw_sales")
    assert stored.where("channel is null").count() == 3 * sales.count()
    assert sorted_rows(stored.where("channel = 'web'").drop("channel")) == sorted_rows(sales)


def test_table_written_by_a_file_sink_is_taken_over(spark, sales, tmp_path):
    lake = new_lake(spark)
    sales.write.parquet(str(tmp_path / "first"))
    sales.write.parquet(str(tmp_path / "second"))
    sink = str(tmp_path / "sink")
    stream = jobs.read_file_stream(spark, str(tmp_path / "first"), jobs.SALES_SCHEMA, "*.parquet").writeStream
    stream.format(lakes.RAW_LAYOUT.fmt).option("path", sink).option(
        "checkpointLocation", str(tmp_path / "progress")
    ).trigger(availableNow=True).start().awaitTermination()
    spark.sql(f"CREATE TABLE {lake.qualified('raw_sales')} ({jobs.SALES_SCHEMA}) USING {lakes.RAW_LAYOUT.fmt} LOCATION '{sink}'")
    stored = jobs.ingest_sales_stream(lake, str(tmp_path / "second"), "*.parquet")
    assert sorted_rows(stored) == sorted_rows(sales.unionAll(sales))
