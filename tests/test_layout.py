from pyspark.sql import functions as F

from saleslake.operators.layout import rebalance_for_write
from saleslake.sources.lake import Layout, new_lake


def test_hot_partition_is_written_by_several_tasks(spark):
    # Made-up rows: one partition value holds nine tenths of them.
    rows = spark.range(200_000).select(
        F.when(F.col("id") % 10 == 0, F.lit("rare")).otherwise(F.lit("hot")).alias("part"),
        F.col("id"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"),
    )
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        lake = new_lake(spark)
        layout = Layout(partition_by=("part",))
        out = lake.write(rebalance_for_write(rows, ["part"]), "t", lake.location("silver", "t"), layout)
        files = spark.read.format("binaryFile").load(lake.table_location("t") + "/part=hot").select("path").collect()
        assert len(files) > 1
        assert out.count() == 200_000
        assert out.where("part = 'hot'").count() == 180_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
