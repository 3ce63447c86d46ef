"""Sell-out probabilities from a model retrained every month, and how good they turn out.

The model adds up log-odds: how often listings sold out in all, and how much more
or less often those did that offered as many tickets, at such a price, so long
before the event.  Its parameters are counts, so all months are trained in one
pass: outcomes are counted in the month in which they were known, and a month's
model adds up the counts so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.sales import one_per_key

LEVELS = ("tickets_level", "price_level", "lead_level")

#: Listings by which the overall share counts against what few listings of one level suggest.
SHARE_WEIGHT = 20.0


def _levels() -> list[Column]:
    """What is known when a listing is made, in levels whose number does not grow with the listings."""
    four_weeks = F.floor(F.datediff("starttime", "listtime") / 28)
    levels = (
        F.round(8 * F.log1p(F.col("numtickets").cast("double"))),
        F.round(2 * F.log1p(F.col("priceperticket").cast("double"))),
        F.when(four_weeks.isNotNull(), F.least(F.greatest(four_weeks, F.lit(-1)), F.lit(12))),
    )
    return [level.cast("int").alias(name) for name, level in zip(LEVELS, levels)]


def listing_outcomes(listing: DataFrame, sales: DataFrame, events: DataFrame) -> DataFrame:
    """One row per listing with a ticket count: its month, levels, outcome, and when that was known.

    An outcome counts as known from the month after both the listing and the
    start of its event (never, if the start is unknown).  ``sold_out_then`` looks
    only at sales before that month, ``sold_out`` at all.
    """
    starts = events.groupBy("eventid").agg(F.min("starttime").alias("starttime"))
    over = F.when(F.col("starttime").isNotNull(), F.greatest("starttime", "listtime"))
    listed = (
        one_per_key(listing, "listid").where(F.col("numtickets").isNotNull()).join(starts, "eventid", "left")
        .select(
            "listid", "numtickets", F.trunc("listtime", "month").alias("listing_month"),
            F.add_months(F.trunc(over, "month"), 1).alias("known_month"), *_levels(),
        )
    )
    # Summed per month first, so a listing brings few rows to the join however often it sold.
    sold = one_per_key(sales, "salesid").groupBy("listid", F.trunc("saletime", "month").alias("sale_month")).agg(F.sum("qtysold").alias("tickets"))
    early = F.when(F.col("sale_month") < F.col("known_month"), F.col("tickets"))
    return (
        listed.join(sold, "listid", "left").groupBy(*listed.columns)
        .agg(F.coalesce(F.sum("tickets"), F.lit(0)).alias("sold"), F.coalesce(F.sum(early), F.lit(0)).alias("sold_early"))
        .select(
            *[c for c in listed.columns if c != "numtickets"],
            (F.col("sold") >= F.col("numtickets")).alias("sold_out"), (F.col("sold_early") >= F.col("numtickets")).alias("sold_out_then"),
        )
    )


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _known_shares(outcomes: DataFrame, level: Column, first_month: Column, last_month: Column) -> DataFrame:
    """(listing_month, level, n, sold): outcomes known when each month began."""
    monthly = outcomes.groupBy("known_month", level.alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("sold_out_then").cast("long")).alias("sold")
    )
    months = F.sequence(F.greatest("known_month", first_month), last_month, F.expr("interval 1 month"))
    return (
        monthly.where(F.col("known_month") <= last_month).select("level", "n", "sold", F.explode(months).alias("listing_month"))
        .groupBy("listing_month", "level").agg(F.sum("n").alias("n"), F.sum("sold").alias("sold"))
    )


def sellout_probabilities(outcomes: DataFrame) -> DataFrame:
    """(listid, listing_month, probability, sold_out) for the rows of ``listing_outcomes``.

    Listings of the earliest month have no probability.  Where no outcome is known
    yet it is one half; an unknown level changes nothing.
    """
    bounds = outcomes.agg(F.min("listing_month").alias("first"), F.max("listing_month").alias("last")).first()
    first_month, last_month = F.lit(bounds["first"]).cast("date"), F.lit(bounds["last"]).cast("date")
    overall = _known_shares(outcomes, F.lit(0), first_month, last_month).select(
        "listing_month", ((F.col("sold") + 1) / (F.col("n") + 2)).alias("share")
    )
    scored = outcomes.join(F.broadcast(overall), "listing_month", "left")
    odds = F.coalesce(_log_odds(F.col("share")), F.lit(0.0))
    for name in LEVELS:
        share = (F.col("sold") + SHARE_WEIGHT * F.col("share")) / (F.col("n") + SHARE_WEIGHT)
        weights = _known_shares(outcomes, F.col(name), first_month, last_month).join(F.broadcast(overall), "listing_month").select(
            "listing_month", F.col("level").alias(name), (_log_odds(share) - _log_odds(F.col("share"))).alias(f"{name}_weight")
        )
        # At most one row per month and level.
        scored = scored.join(F.broadcast(weights), ["listing_month", name], "left")
        odds = odds + F.coalesce(f"{name}_weight", F.lit(0.0))
    probability = F.when(F.col("listing_month") > first_month, 1 / (1 + F.exp(-odds)))
    return scored.select("listid", "listing_month", probability.alias("probability"), "sold_out")


def _ranking_quality(scores: DataFrame) -> DataFrame:
    """(listing_month, auc): the chance that a sold-out listing scores above an unsold one, ties counting half.

    Listings are counted per score, and scores ranked within thousandths of the
    scale, so no task has to order a whole month.
    """
    part = F.floor(F.col("probability") * 1000)
    counts = scores.groupBy("listing_month", "probability", part.alias("part")).agg(
        F.count_if("sold_out").alias("sold"), F.count_if(~F.col("sold_out")).alias("unsold")
    )
    lower_parts = Window.partitionBy("listing_month").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    lower_scores = Window.partitionBy("listing_month", "part").orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("listing_month", "part").agg(F.sum("unsold").alias("unsold")).select(
        "listing_month", "part", F.coalesce(F.sum("unsold").over(lower_parts), F.lit(0)).alias("below_part")
    )
    below = F.col("below_part") + F.coalesce(F.sum("unsold").over(lower_scores), F.lit(0))
    return (
        counts.join(parts, ["listing_month", "part"]).withColumn("won", F.col("sold").cast("double") * (below + F.col("unsold") / 2))
        .groupBy("listing_month")
        .agg(F.try_divide(F.sum("won"), F.sum("sold").cast("double") * F.sum("unsold")).alias("auc"))
    )


def monthly_quality(predictions: DataFrame) -> DataFrame:
    """Per month of ``sellout_probabilities``: its listings, and how well they were ranked and calibrated.

    calibration_error is the gap between mean probability and sold-out share
    within each tenth of the scale, averaged by listings.
    """
    tenth = F.least(F.floor(F.col("probability") * 10), F.lit(9))
    tenths = predictions.groupBy("listing_month", tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("sold_out").alias("sold"), F.sum("probability").alias("expected")
    )
    months = tenths.groupBy("listing_month").agg(
        F.sum("n").alias("listings"), F.sum("sold").alias("sold_out_listings"),
        (F.sum("expected") / F.sum("n")).alias("mean_probability"),
        (F.sum(F.abs(F.col("expected") - F.col("sold"))) / F.sum("n")).alias("calibration_error"),
    )
    auc = _ranking_quality(predictions.where(F.col("probability").isNotNull()))
    return months.join(auc, "listing_month", "left").select(
        "listing_month", "listings", "sold_out_listings", "mean_probability", "auc", "calibration_error"
    )
