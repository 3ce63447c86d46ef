import pytest

from saleslake.plans import lake
from saleslake.sources.lake import LocationNotEmpty, new_lake
from saleslake.sources.tables import SourceTables
from tests.oracle import assert_matches_sql

LAYER_CASES = [
    (lake.bronze_users, lake.BRONZE_USERS_SQL),
    (lake.bronze_venue, lake.BRONZE_VENUE_SQL),
    (lake.bronze_category, lake.BRONZE_CATEGORY_SQL),
    (lake.bronze_date, lake.BRONZE_DATE_SQL),
    (lake.bronze_event, lake.BRONZE_EVENT_SQL),
    (lake.bronze_listing, lake.BRONZE_LISTING_SQL),
    (lake.bronze_sales, lake.BRONZE_SALES_SQL),
    (lake.bronze_sales_changes, lake.BRONZE_SALES_CHANGES_SQL),
    (lake.silver_users, lake.SILVER_USERS_SQL),
    (lake.silver_venue, lake.SILVER_VENUE_SQL),
    (lake.silver_category, lake.SILVER_CATEGORY_SQL),
    (lake.silver_date, lake.SILVER_DATE_SQL),
    (lake.silver_event, lake.SILVER_EVENT_SQL),
    (lake.silver_listing, lake.SILVER_LISTING_SQL),
    (lake.silver_sales, lake.SILVER_SALES_SQL),
]


@pytest.mark.parametrize("job, sql", LAYER_CASES, ids=[c[0].__name__ for c in LAYER_CASES])
def test_layer_copy_matches_source(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_raw_is_avro_and_refined_is_snappy_parquet(spark, sf0001):
    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    lake.load_raw(lk, src.calendar, "date")
    lake.refine(lk, "date")
    raw = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {lk.qualified('raw_date')}").collect()}
    ref = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE EXTENDED {lk.qualified('refined_date')}").collect()}
    assert raw["Provider"].endswith("AvroFileFormat")
    assert ref["Provider"] == "parquet"
    assert raw["Location"].startswith("file:" + lk.location("bronze", "date")) or lk.location("bronze", "date") in raw["Location"]
    files = spark.read.format("binaryFile").load(ref["Location"]).select("path").collect()
    assert files and all(".snappy.parquet" in f.path for f in files)


def test_reload_replaces_rows(spark, sf0001):
    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    first = lake.load_raw(lk, src.sales, "sales").count()
    second = lake.load_raw(lk, src.sales, "sales").count()
    assert first == second == src.sales.count()


def test_smallint_is_widened_before_avro(spark):
    lk = new_lake(spark)
    df = spark.createDataFrame([(1, 2)], "a smallint, b tinyint")
    out = lake.load_raw(lk, df, "narrow")
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int"]
    assert out.collect()[0] == (1, 2)


def test_create_if_not_exists_leaves_table_and_refuses_foreign_files(spark, sf0001):
    lk = new_lake(spark)
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,)], "x int")
    loc = lk.location("gold", "t")
    assert lake.create_table_if_not_exists(lk, "t", loc, first).collect() == [(1,)]
    assert lake.create_table_if_not_exists(lk, "t", loc, second).collect() == [(1,)]
    spark.sql(f"DROP TABLE {lk.qualified('t')}")
    with pytest.raises(LocationNotEmpty):
        lake.create_table_if_not_exists(lk, "t", loc, second)
    assert spark.read.parquet(loc + "/*").collect() == [(1,)]


@pytest.mark.parametrize("raw", [True, False], ids=["avro", "parquet"])
def test_append_widens_schema_and_keeps_old_rows(spark, sf0001, raw):
    from pyspark.sql import functions as F

    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    if raw:
        lake.load_raw(lk, src.sales, "sales")
        table = "raw_sales"
    else:
        lk.write(src.sales, "refined_sales", lk.location("silver", "sales"))
        table = "refined_sales"
    batch = src.sales_changes.where(F.col("op") == "I").select(*src.sales.columns, "channel")
    out = lk.append(batch, table)
    assert out.columns == [*src.sales.columns, "channel"]
    assert out.count() == src.sales.count() + batch.count()
    assert out.where(F.col("channel").isNotNull()).count() == batch.where(F.col("channel").isNotNull()).count()
    old = out.where(F.col("channel").isNull()).drop("channel").join(src.sales.select("salesid"), "salesid", "left_semi")
    assert old.count() >= src.sales.count()


def test_refine_runs_a_user_transform(spark, sf0001):
    from pyspark.sql import functions as F

    lk = new_lake(spark)
    src = SourceTables(spark, sf0001)
    lake.load_raw(lk, src.venue, "venue")

    def tag_seated(df):
        return df.withColumn("has_seats", F.col("venueseats") > 0)

    out = lake.refine(lk, "venue", tag_seated)
    assert out.columns == [*src.venue.columns, "has_seats"]
    assert out.where("has_seats").count() == src.venue.where("venueseats > 0").count()
