"""Structured Streaming jobs over sales and change-log files arriving in a folder.

Every job reads files with a declared schema (no inference), keeps its
progress in a checkpoint under the lake root, and commits each micro-batch
exactly once: file sinks through their commit log, whole tables through the
lake's atomic version swap inside ``foreachBatch`` (a re-run batch rewrites
the same result), additions to shared tables through a record of batches.  Jobs run with the ``availableNow`` trigger: they process
what has arrived, stop, and pick up from the checkpoint on the next start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.dates import utc_instant, utc_wall_clock
from saleslake.plans import compaction
from saleslake.sources import storage
from saleslake.sources.lake import BRONZE, RAW_LAYOUT, REFINED_LAYOUT, SILVER, Lake, Layout, new_lake
from saleslake.streaming import appends

# Declared schemas of the files that arrive.
SALES_SCHEMA = (
    "salesid bigint, listid bigint, sellerid bigint, buyerid bigint, eventid bigint, dateid bigint, "
    "qtysold int, pricepaid decimal(8,2), commission decimal(8,2), saletime timestamp_ntz"
)
CHANGES_SCHEMA = (
    "change_id bigint, op string, salesid bigint, listid bigint, sellerid bigint, buyerid bigint, "
    "eventid bigint, dateid bigint, qtysold int, pricepaid decimal(8,2), commission decimal(8,2), "
    "saletime timestamp_ntz, changed_at timestamp_ntz, captured_at timestamp_ntz, channel string"
)

SALES_FILES = "ticket_sales*.parquet"
CHANGE_FILES = "sales_changes*.parquet"


def read_file_stream(
    spark: SparkSession, folder: str, schema: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Parquet files arriving in ``folder``, as a stream: those named like ``pattern`` and all in sub-folders so named."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def checkpoint_location(lake: Lake, name: str) -> str:
    return f"{lake.root}/_checkpoints/{name}"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


# -- raw ingest ---------------------------------------------------------------


def ingest_sales_stream(lake: Lake, folder: str, pattern: str = SALES_FILES, files_per_batch: int | None = None) -> DataFrame:
    """Add arriving sales files to raw_sales (Avro) exactly once; return the table.

    Rows that batch jobs loaded or will append stay in the table, which is made
    if it does not exist.  A stopped or failed batch is finished on the next
    start and never shows up twice (see ``appends``).
    """
    if not lake.exists("raw_sales"):
        lake.write(lake.spark.createDataFrame([], SALES_SCHEMA), "raw_sales", lake.location(BRONZE, "sales"), RAW_LAYOUT)
    elif storage.location_exists(lake.spark, f"{lake.table_location('raw_sales')}/_spark_metadata"):
        # A file sink wrote this table; its log would hide all files that others add.
        lake.write(lake.read("raw_sales"), "raw_sales", lake.location(BRONZE, "sales"), RAW_LAYOUT)
    stream = read_file_stream(lake.spark, folder, SALES_SCHEMA, pattern, files_per_batch)
    _run(
        stream.writeStream.foreachBatch(lambda batch, number: appends.add_batch(lake, batch, "raw_sales", number))
        .option("checkpointLocation", checkpoint_location(lake, "raw_sales"))
        .trigger(availableNow=True)
        .start()
    )
    return lake.read("raw_sales")


# -- change-log dedup ----------------------------------------------------------


def dedup_change_stream(lake: Lake, folder: str, pattern: str = CHANGE_FILES, files_per_batch: int | None = None) -> DataFrame:
    """Pass each change_id on once (redelivered copies dropped) into a refined table.

    The set of seen change_ids is streaming state, checkpointed with the
    query; no watermark is used, so a copy is recognised however late.
    """
    path = lake.location(SILVER, "sales_changes_once")
    stream = read_file_stream(lake.spark, folder, CHANGES_SCHEMA, pattern, files_per_batch)
    _run(
        stream.dropDuplicates(["change_id"])
        .writeStream.format("parquet")
        .option("compression", "snappy")
        .option("path", path)
        .option("checkpointLocation", checkpoint_location(lake, "sales_changes_once"))
        .trigger(availableNow=True)
        .start()
    )
    table = "refined_sales_changes_once"
    if not lake.exists(table):
        lake.spark.sql(f"CREATE TABLE {lake.qualified(table)} ({CHANGES_SCHEMA}) USING parquet LOCATION '{path}'")
    lake.spark.sql(f"REFRESH TABLE {lake.qualified(table)}")
    return lake.read(table)


# -- hourly sales --------------------------------------------------------------


def hourly_sales_stream(lake: Lake, folder: str, pattern: str = SALES_FILES, files_per_batch: int | None = None) -> DataFrame:
    """Distinct sales and revenue per hour of sale time, kept current in a table.

    Repeated sales are dropped with streaming state keyed by salesid; the
    hourly aggregate has no watermark, so late rows still count.  Each
    micro-batch replaces the result table atomically with the complete
    aggregate (one row per hour).
    """
    stream = read_file_stream(lake.spark, folder, SALES_SCHEMA, pattern, files_per_batch)
    hourly = (
        stream.dropDuplicates(["salesid"])
        .groupBy(F.window("saletime", "1 hour"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "sales",
            "revenue",
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        lake.write(batch, "hourly_sales", lake.location("gold", "hourly_sales"), REFINED_LAYOUT)

    _run(
        hourly.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_location(lake, "hourly_sales"))
        .trigger(availableNow=True)
        .start()
    )
    return lake.read("hourly_sales")


# -- change-log merge ----------------------------------------------------------

STATE_TABLE = compaction.APPLIED_TABLE


def merge_change_stream(
    lake: Lake,
    base: DataFrame,
    folder: str,
    pattern: str = CHANGE_FILES,
    files_per_batch: int | None = None,
    buckets: int = compaction.BUCKETS,
) -> DataFrame:
    """Merge arriving change-log files into refined_sales, which is current after every batch.

    The table starts as ``base``.  It lies in ``buckets`` hash buckets of
    salesid; a batch rewrites only the buckets that its changes fall in.  The
    change_id last applied to each sale is kept, so a redelivered change, an
    older one that arrives later or a batch that runs again changes nothing.
    """
    if not lake.exists(STATE_TABLE) or not lake.exists(compaction.SALES_TABLE):
        compaction.start_sales(lake, base, buckets)
    stream = read_file_stream(lake.spark, folder, CHANGES_SCHEMA, pattern, files_per_batch)
    _run(
        stream.writeStream.foreachBatch(lambda batch, _: compaction.fold_in(lake, batch, buckets))
        .option("checkpointLocation", checkpoint_location(lake, "sales_change_merge"))
        .trigger(availableNow=True)
        .start()
    )
    return compaction.stored_sales(lake)


def compact_merged_sales(lake: Lake) -> DataFrame:
    """Fold in changes that wait outside the stream as well; returns the refined sales."""
    return compaction.compact(lake)


# -- windowed change counts ----------------------------------------------------

WINDOW_COUNTS_LAYOUT = Layout(fmt="parquet", options={"compression": "snappy"})


def windowed_change_counts(
    lake: Lake,
    folder: str,
    pattern: str = CHANGE_FILES,
    window: str = "15 minutes",
    delay: str = "1 hour",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Changes per ``window`` of change time, with a ``delay`` watermark.

    A window is emitted once the watermark (latest change time seen minus
    ``delay``) passes its end, and changes older than the watermark are
    dropped.  Redelivered copies inside the watermark are counted once.
    """
    path = lake.location("gold", "change_windows")
    stream = read_file_stream(lake.spark, folder, CHANGES_SCHEMA, pattern, files_per_batch)
    counts = (
        stream.withColumn("change_time", utc_instant("changed_at"))
        .withWatermark("change_time", delay)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("change_time", window))
        .agg(F.count(F.lit(1)).alias("changes"))
        .select(
            utc_wall_clock("window.start").alias("window_start"),
            utc_wall_clock("window.end").alias("window_end"),
            "changes",
        )
    )
    _run(
        counts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint_location(lake, "change_windows"))
        .trigger(availableNow=True)
        .start()
    )
    table = "change_windows"
    if not lake.exists(table):
        lake.spark.sql(
            f"CREATE TABLE {lake.qualified(table)} (window_start timestamp_ntz, window_end timestamp_ntz, changes bigint) "
            f"USING parquet LOCATION '{path}'"
        )
    lake.spark.sql(f"REFRESH TABLE {lake.qualified(table)}")
    return lake.read(table)


# -- one job in a new lake, over a source folder -------------------------------


def sales_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales files of ``source_dir`` into raw_sales; a restart adds nothing twice."""
    lake = new_lake(spark)
    ingest_sales_stream(lake, source_dir)
    return ingest_sales_stream(lake, source_dir)


def stream_change_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the change-log files, passing each change_id on once."""
    return dedup_change_stream(new_lake(spark), source_dir)


def streaming_hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly distinct sales and revenue computed over the sales stream."""
    return hourly_sales_stream(new_lake(spark), source_dir)


def sales_changes_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the streamed change log into the stored refined_sales, batch by batch."""
    from saleslake.sources.tables import SourceTables

    lake = new_lake(spark)
    return merge_change_stream(lake, SourceTables(spark, source_dir).sales, source_dir)


def windowed_changes_with_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    """15-minute change counts with a one-hour watermark over the change stream."""
    return windowed_change_counts(new_lake(spark), source_dir)


# -- the same results stated in DuckDB SQL ------------------------------------

STREAMING_HOURLY_SALES_SQL = """
SELECT date_trunc('hour', saletime) AS window_start, date_trunc('hour', saletime) + INTERVAL 1 HOUR AS window_end,
       count(*) AS sales, CAST(sum(pricepaid) AS DECIMAL(18,2)) AS revenue
FROM (SELECT DISTINCT * FROM ticket_sales) AS s
GROUP BY 1, 2
"""

STREAM_CHANGE_DEDUP_SQL = "SELECT DISTINCT * FROM sales_changes"

SALES_STREAM_INGEST_SQL = "SELECT * FROM ticket_sales"
