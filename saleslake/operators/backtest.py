"""Backtest of a daily ticket demand forecast from successive starting days.

Every forecast uses only what was known on its starting day (its origin).  All
origins are served by one pass over a table of event days: how fast tickets sell
so many weeks before an event is summed per month, and an origin adds up the
months before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.enrich import event_category_lookup
from saleslake.operators.sales import one_per_key

#: Event days, and tickets, by which the average counts against what few days or sales suggest.
AVERAGE_DAYS, AVERAGE_TICKETS = 100.0, 5.0


def event_days(sales: DataFrame, listing: DataFrame, events: DataFrame, calendar: DataFrame) -> DataFrame:
    """(eventid, first_listed, start_day, day, tickets): every day from an event's first listing to its start.

    ``tickets`` is the number sold on that day.  Events without a listing or
    without a start day in the calendar have no rows.
    """
    starts = (
        events.join(calendar.select("dateid", "caldate"), "dateid")
        .groupBy("eventid").agg(F.min(F.col("caldate").cast("date")).alias("start_day"))
    )
    listed = listing.groupBy("eventid").agg(F.min("listtime").alias("first_listed"))
    sold = (
        one_per_key(sales, "salesid").groupBy("eventid", F.to_date("saletime").alias("day"))
        .agg(F.sum("qtysold").cast("long").alias("tickets"))
    )
    return (
        starts.join(listed, "eventid").where(F.to_date("first_listed") <= F.col("start_day"))
        .withColumn("day", F.explode(F.sequence(F.to_date("first_listed"), F.col("start_day"))))
        .join(sold, ["eventid", "day"], "left")
        .select("eventid", "first_listed", "start_day", "day", F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"))
    )


def _weeks_ahead(day: str):
    return F.floor(F.datediff("start_day", day) / 7)


def _rates(days: DataFrame, first_origin, last_origin) -> tuple[DataFrame, DataFrame]:
    """Tickets per event day before each origin: by weeks before the start, and over all."""
    month = F.trunc("day", "month")
    monthly = days.groupBy(month.alias("month"), _weeks_ahead("day").alias("weeks")).agg(
        F.sum("tickets").alias("tickets"), F.count(F.lit(1)).alias("n")
    )
    since = F.greatest(F.add_months("month", 1), first_origin)
    known = monthly.where(since <= last_origin).select(
        "weeks", "tickets", "n", F.explode(F.sequence(since, last_origin, F.expr("interval 1 month"))).alias("origin")
    )
    overall = known.groupBy("origin").agg((F.sum("tickets") / F.sum("n")).alias("overall"))
    by_week = (
        known.groupBy("origin", "weeks").agg(F.sum("tickets").alias("tickets"), F.sum("n").alias("n")).join(overall, "origin")
        .select("origin", "weeks", ((F.col("tickets") + AVERAGE_DAYS * F.col("overall")) / (F.col("n") + AVERAGE_DAYS)).alias("rate"))
    )
    return by_week, overall


def demand_forecasts(days: DataFrame, sales: DataFrame) -> DataFrame:
    """(eventid, origin, day, forecast_tickets, actual_tickets) from the first of every month of sales but the earliest.

    ``days`` are those of ``event_days``.  An event has forecasts from an origin
    to its start if it had been listed before.  A forecast is the rate at which
    tickets sold so many weeks before a start, times how much faster than the
    average this event has sold; before any day is known it is 0.
    """
    bounds = sales.agg(
        F.add_months(F.trunc(F.min("saletime"), "month"), 1).alias("first"), F.trunc(F.max("saletime"), "month").alias("last")
    ).first()
    first_origin, last_origin = F.lit(bounds["first"]).cast("date"), F.lit(bounds["last"]).cast("date")
    by_week, overall = _rates(days, first_origin, last_origin)
    # At most one row per event and day, so an event's window stays small.
    earlier = Window.partitionBy("eventid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    begun = (
        days.withColumn("sold", F.coalesce(F.sum("tickets").over(earlier), F.lit(0)))
        .withColumn("seen", F.count(F.lit(1)).over(earlier))
        .where((F.trunc("day", "month") == F.col("day")) & F.col("day").between(first_origin, last_origin))
        .where(F.col("first_listed") < F.col("day").cast("timestamp_ntz"))
        .withColumnRenamed("day", "origin")
        .join(F.broadcast(overall), "origin", "left")
    )
    pace = (F.col("sold") + AVERAGE_TICKETS) / (F.col("seen") * F.col("overall") + AVERAGE_TICKETS)
    return (
        begun.select("eventid", "origin", "start_day", "overall", pace.alias("pace"), F.explode(F.sequence("origin", "start_day")).alias("day"))
        .withColumn("weeks", _weeks_ahead("day"))
        .join(by_week, ["origin", "weeks"], "left")
        .join(days.select("eventid", "day", "tickets"), ["eventid", "day"])
        .select(
            "eventid", "origin", "day",
            F.coalesce(F.coalesce("rate", "overall") * F.col("pace"), F.lit(0.0)).alias("forecast_tickets"),
            F.col("tickets").alias("actual_tickets"),
        )
    )


def forecast_errors(forecasts: DataFrame, events: DataFrame, category: DataFrame) -> DataFrame:
    """Number, sums and root mean squared error of the forecasts per category group and days ahead.

    A forecast counts in every distinct group of its event, the null group included.
    """
    groups = event_category_lookup(events, category).select("eventid", "catgroup").distinct()
    miss = F.col("forecast_tickets") - F.col("actual_tickets")
    return (
        forecasts.join(groups, "eventid").groupBy("catgroup", F.datediff("day", "origin").alias("horizon_day"))
        .agg(
            F.count(F.lit(1)).alias("forecasts"), F.sum("actual_tickets").alias("actual_tickets"),
            F.sum("forecast_tickets").alias("forecast_tickets"), F.sqrt(F.avg(miss * miss)).alias("rmse"),
        )
    )
