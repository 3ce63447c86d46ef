"""Reports over sales, listings and users.

The source repeats some rows; rows sharing a key are copies of one record.
:func:`one_per_key` collapses them with an aggregate, which Spark computes
partially on each map task before the shuffle, so even a key repeated in a
third of all rows costs one row per task on the wire.  Every report then
groups with built-in aggregates (partial aggregation again), and joins only
pre-aggregated, key-unique tables to each other where it can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.functions import expected_commission
from saleslake.functions.dates import micros_between
from saleslake.operators.layout import settle


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct ``key`` (rows sharing it are promised identical)."""
    return df.dropDuplicates([key])


def _year(c: str) -> Column:
    return F.year(c).cast("int")


def _month(c: str) -> Column:
    return F.month(c).cast("int")


def seller_totals(sales: DataFrame) -> DataFrame:
    return (
        one_per_key(sales, "salesid")
        .groupBy("sellerid")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtysold").cast("bigint").alias("tickets"),
            F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"),
            F.sum("commission").cast("decimal(18,2)").alias("commission"),
            F.min("saletime").alias("first_sale"),
            F.max("saletime").alias("last_sale"),
        )
    )


def buyer_totals(sales: DataFrame) -> DataFrame:
    return (
        one_per_key(sales, "salesid")
        .groupBy("buyerid")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.sum("qtysold").cast("bigint").alias("tickets"),
            F.sum("pricepaid").cast("decimal(18,2)").alias("spend"),
            F.countDistinct("eventid").alias("events"),
            F.countDistinct("sellerid").alias("sellers"),
            F.min("saletime").alias("first_purchase"),
            F.max("saletime").alias("last_purchase"),
        )
    )


def event_sales_totals(sales: DataFrame) -> DataFrame:
    """Per event totals.  The distinct-buyer count is rewritten by Spark into
    a pre-aggregation on (eventid, buyerid), so a hot event is reduced map-side."""
    return (
        one_per_key(sales, "salesid")
        .groupBy("eventid")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtysold").cast("bigint").alias("tickets"),
            F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"),
            F.sum("commission").cast("decimal(18,2)").alias("commission"),
            F.countDistinct("buyerid").alias("buyers"),
        )
    )


def seller_monthly_payouts(sales: DataFrame) -> DataFrame:
    both = F.col("pricepaid").isNotNull() & F.col("commission").isNotNull()
    return (
        one_per_key(sales, "salesid")
        .groupBy("sellerid", _year("saletime").alias("pay_year"), _month("saletime").alias("pay_month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("pricepaid").cast("decimal(18,2)").alias("gross"),
            F.sum("commission").cast("decimal(18,2)").alias("commission"),
            F.sum(F.when(both, F.col("pricepaid") - F.col("commission"))).cast("decimal(18,2)").alias("net"),
        )
    )


def top_events_by_month(sales: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` events by revenue in each month of sale time.

    Revenue is aggregated per (month, event) first; the rank filter lets
    Spark apply a partial per-month limit before the window's shuffle.
    """
    revenue = (
        one_per_key(sales, "salesid")
        .groupBy(_year("saletime").alias("sale_year"), _month("saletime").alias("sale_month"), "eventid")
        .agg(F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"))
    )
    order = Window.partitionBy("sale_year", "sale_month").orderBy(F.desc_nulls_last("revenue"), F.asc("eventid"))
    ranked = revenue.withColumn("event_rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("event_rank") <= top).select("sale_year", "sale_month", "event_rank", "eventid", "revenue")


def venue_fill_rate(sales: DataFrame, events: DataFrame, venue: DataFrame) -> DataFrame:
    sold = one_per_key(sales, "salesid").groupBy("eventid").agg(F.sum("qtysold").cast("bigint").alias("sold"))
    seats = (
        venue.where(F.col("venueseats") > 0)
        .groupBy("venueid")
        .agg(F.max("venueseats").cast("int").alias("seats"))
    )
    pairs = events.select("eventid", "venueid").distinct()
    joined = pairs.join(sold, "eventid", "left").join(seats, "venueid", "left")
    tickets = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select(
        "eventid",
        "venueid",
        tickets.alias("tickets_sold"),
        "seats",
        (tickets.cast("double") / F.col("seats").cast("double")).alias("fill_rate"),
    )


def listing_sell_through(listing: DataFrame, sales: DataFrame) -> DataFrame:
    sold = one_per_key(sales, "salesid").groupBy("listid").agg(F.sum("qtysold").cast("bigint").alias("sold"))
    listings = one_per_key(listing.select("listid", "numtickets"), "listid")
    joined = listings.join(sold, "listid", "left")
    tickets = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    return joined.select(
        "listid",
        "numtickets",
        tickets.alias("tickets_sold"),
        (F.col("numtickets").cast("bigint") - tickets).alias("remaining"),
        F.when(F.col("numtickets").isNotNull(), tickets >= F.col("numtickets")).alias("sold_out"),
    )


def days_to_sale(sales: DataFrame, listing: DataFrame) -> DataFrame:
    """Hours from listing to sale per event.

    The mean is taken from an exact decimal sum of microseconds, so it does
    not depend on the order in which partitions are added up.
    """
    listed = one_per_key(listing.select("listid", "listtime"), "listid")
    paired = one_per_key(sales, "salesid").select("listid", "eventid", "saletime").join(listed, "listid", "inner")
    micros = micros_between("listtime", "saletime")
    hours = micros.cast("double") / F.lit(3_600_000_000.0)
    grouped = paired.groupBy("eventid").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum(micros.cast("decimal(20,0)")).alias("total_micros"),
        F.min(hours).alias("min_hours"),
        F.max(hours).alias("max_hours"),
    )
    mean = F.col("total_micros").cast("double") / F.col("sales").cast("double") / F.lit(3_600_000_000.0)
    return grouped.select("eventid", "sales", mean.alias("avg_hours"), "min_hours", "max_hours")


def weekday_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    days = one_per_key(calendar.select("dateid", "day", "holiday"), "dateid")
    return (
        one_per_key(sales, "salesid")
        .select("dateid", "pricepaid")
        .join(days, "dateid", "left")
        .groupBy("day", "holiday")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"))
    )


def user_states(users: DataFrame) -> DataFrame:
    """Each userid's state when all its non-null values agree, else null."""
    return users.groupBy("userid").agg(
        F.when(F.min("state") == F.max("state"), F.min("state")).alias("state")
    )


def state_flows(sales: DataFrame, users: DataFrame) -> DataFrame:
    states = settle(user_states(users))
    sellers = states.select(F.col("userid").alias("sellerid"), F.col("state").alias("seller_state"))
    buyers = states.select(F.col("userid").alias("buyerid"), F.col("state").alias("buyer_state"))
    return (
        one_per_key(sales, "salesid")
        .select("sellerid", "buyerid", "pricepaid")
        .join(sellers, "sellerid", "left")
        .join(buyers, "buyerid", "left")
        .groupBy("seller_state", "buyer_state")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("pricepaid").cast("decimal(18,2)").alias("revenue"))
    )


def commission_rate_outliers(sales: DataFrame, rate: str = "0.15") -> DataFrame:
    expected = expected_commission("pricepaid", rate)
    considered = one_per_key(sales, "salesid").where((F.col("pricepaid") > 0) & F.col("commission").isNotNull())
    return (
        considered.withColumn("expected_commission", expected)
        .where(F.abs(F.col("commission") - F.col("expected_commission")) > F.lit(0.01).cast("decimal(3,2)"))
        .select(
            "salesid",
            "sellerid",
            "pricepaid",
            "commission",
            "expected_commission",
            (F.col("commission").cast("double") / F.col("pricepaid").cast("double")).alias("rate"),
        )
    )


def buyer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers per first-purchase month and months since then.

    Sales are reduced to distinct (buyer, month) pairs first; the cohort is
    the minimum month over a buyer's pairs (at most one per month).
    """
    months = (
        one_per_key(sales, "salesid")
        .select("buyerid", F.trunc("saletime", "month").alias("month"))
        .distinct()
    )
    cohort = F.min("month").over(Window.partitionBy("buyerid"))
    with_cohort = months.withColumn("cohort_month", cohort)
    after = F.months_between("month", "cohort_month").cast("int")
    return (
        with_cohort.groupBy("cohort_month", after.alias("months_after"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )


def scalper_detection(sales: DataFrame, listing: DataFrame) -> DataFrame:
    """Users who bought tickets to an event and later listed tickets for it."""
    bought = (
        one_per_key(sales, "salesid")
        .groupBy(F.col("buyerid").alias("userid"), "eventid")
        .agg(F.min("saletime").alias("first_purchase"), F.sum("qtysold").cast("bigint").alias("tickets_bought"))
    )
    listed = one_per_key(listing.select("listid", "sellerid", "eventid", "listtime", "numtickets"), "listid")
    relisted = (
        listed.withColumnRenamed("sellerid", "userid")
        .join(bought.select("userid", "eventid", "first_purchase"), ["userid", "eventid"], "inner")
        .where(F.col("listtime") > F.col("first_purchase"))
        .groupBy("userid", "eventid")
        .agg(F.count(F.lit(1)).alias("relistings"), F.sum("numtickets").cast("bigint").alias("tickets_relisted"))
    )
    return bought.join(relisted, ["userid", "eventid"], "inner").select(
        "userid", "eventid", "first_purchase", "tickets_bought", "relistings", "tickets_relisted"
    )


def late_changes(changes: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    micros = micros_between("changed_at", "captured_at")
    return (
        one_per_key(changes, "change_id")
        .where(micros > F.lit(threshold_seconds * 1_000_000))
        .select(
            "change_id",
            "salesid",
            "op",
            "changed_at",
            "captured_at",
            F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
        )
    )


def seller_commission_reconciliation(sales: DataFrame, rate: str = "0.15") -> DataFrame:
    """Per seller and month of sale: commission charged against the standard fee.

    expected: ``rate`` of each sale's price rounded to cents, summed; sales
    without a price or commission are left out of both sums.  off_sales
    counts sales charged more than a cent away from their expected fee.
    """
    priced = one_per_key(sales, "salesid").where(F.col("pricepaid").isNotNull() & F.col("commission").isNotNull())
    expected = expected_commission("pricepaid", rate)
    off = F.abs(F.col("commission") - expected) > F.lit(0.01).cast("decimal(3,2)")
    return (
        priced.groupBy("sellerid", _year("saletime").alias("pay_year"), _month("saletime").alias("pay_month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("commission").cast("decimal(18,2)").alias("commission"),
            F.sum(expected).cast("decimal(18,2)").alias("expected_commission"),
            F.count(F.when(off, F.lit(1))).alias("off_sales"),
        )
        .withColumn("difference", (F.col("commission") - F.col("expected_commission")).cast("decimal(18,2)"))
        .select("sellerid", "pay_year", "pay_month", "sales", "commission", "expected_commission", "difference", "off_sales")
    )


def price_realization(sales: DataFrame, listing: DataFrame, events: DataFrame, category: DataFrame) -> DataFrame:
    """Paid against listed value of tickets, per category group and month of sale.

    Each sale is paired with its listing (sales without one, or without a
    quantity, price or listed price, are left out) and counts in every
    distinct category group of its event (the null group when it has none).
    listed: quantity times listed price per ticket.  realization: paid over
    listed, from the two exact sums.
    """
    from saleslake.operators.enrich import event_category_lookup

    groups = event_category_lookup(events, category).select("eventid", "catgroup").distinct()
    listed = one_per_key(listing.select("listid", "priceperticket"), "listid")
    paired = (
        one_per_key(sales, "salesid")
        .join(listed, "listid", "inner")
        .where(F.col("qtysold").isNotNull() & F.col("pricepaid").isNotNull() & F.col("priceperticket").isNotNull())
        .join(groups, "eventid", "left")
    )
    totals = paired.groupBy("catgroup", _year("saletime").alias("sale_year"), _month("saletime").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("pricepaid").cast("decimal(18,2)").alias("paid"),
        F.sum(F.col("priceperticket") * F.col("qtysold")).cast("decimal(28,2)").alias("listed"),
    )
    ratio = F.when(F.col("listed") != 0, F.col("paid").cast("double") / F.col("listed").cast("double"))
    return totals.withColumn("realization", ratio)


def lower_fifths(values: DataFrame, column: str) -> list:
    """Values ``v1..v4`` of ``column``: a row is above a k-th fifth of all rows if its value is greater than ``vk``.

    Exact at any size: equal values are counted first, the counts are dealt by
    range, and only the ranges' totals meet in one task.
    """
    counts = values.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    ranged = settle(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()))
    total = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("size")).withColumn("base", F.sum("size").over(total) - F.col("size"))
    running = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    reached = ranged.withColumn("running", running).join(F.broadcast(parts), "part").withColumn("upto", F.col("base") + F.col("running"))
    size = parts.agg(F.sum("size")).first()[0] or 0
    fifths = [F.min(F.when(F.col("upto") * 5 >= F.lit(k * size), F.col("v"))) for k in range(1, 5)]
    return list(reached.agg(*fifths).first())


def buyer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Each buyer's last purchase, purchases and spend, scored 1 to 5 against all buyers.

    A score is 1 plus the number of whole fifths of all buyers with a strictly
    lower value, so equal buyers score alike.
    """
    buyers = settle(
        one_per_key(sales, "salesid").groupBy("buyerid").agg(
            F.max("saletime").alias("last_purchase"),
            F.count(F.lit(1)).alias("purchases"),
            F.coalesce(F.sum("pricepaid"), F.lit(0)).cast("decimal(18,2)").alias("spend"),
        )
    )

    def score(column: str) -> Column:
        above = [F.coalesce((F.col(column) > F.lit(v)).cast("int"), F.lit(0)) for v in lower_fifths(buyers, column)]
        return sum(above, F.lit(1)).cast("int")

    return buyers.select(
        "*",
        score("last_purchase").alias("recency_score"),
        score("purchases").alias("frequency_score"),
        score("spend").alias("monetary_score"),
    )
