from pyspark.sql import functions as F

from saleslake.operators import backtest
from saleslake.sources.tables import SourceTables


def forecasts(src, sales, listing):
    return backtest.demand_forecasts(backtest.event_days(sales, listing, src.events, src.calendar), sales)


def test_forecasts_are_nearer_to_the_sales_than_zero(spark, sf001):
    src = SourceTables(spark, sf001)
    miss = F.col("forecast_tickets") - F.col("actual_tickets")
    found = forecasts(src, src.sales, src.listing).agg(F.sum(miss * miss), F.sum(F.col("actual_tickets") ** 2)).first()
    assert found[0] < found[1]


def test_nothing_made_after_an_origin_changes_its_forecasts(spark, sf0001):
    src = SourceTables(spark, sf0001)
    whole = forecasts(src, src.sales, src.listing)
    origins = [r[0] for r in whole.select("origin").distinct().orderBy("origin").collect()]
    origin = origins[len(origins) // 2]
    at = F.lit(origin).cast("timestamp_ntz")
    # Later sales are doubled and moved to one event, and later listings lost; the last sale keeps the origins alike.
    changed = src.sales.withColumn("qtysold", F.when(F.col("saletime") >= at, F.col("qtysold") * 2).otherwise(F.col("qtysold"))).withColumn(
        "eventid", F.when(F.col("saletime") >= at, 1).otherwise(F.col("eventid"))
    )
    part = forecasts(src, changed, src.listing.where(F.col("listtime") < at))

    def made(df):
        return {(r.eventid, r.day): round(r.forecast_tickets, 9) for r in df.where(F.col("origin") == F.lit(origin)).collect()}

    assert made(whole) and made(whole) == made(part)
