"""Approximate aggregates and sampling over sales.

Sketches are Spark's built-in mergeable aggregates (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
so each task builds a small sketch and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.enrich import event_category_lookup
from saleslake.operators.sales import one_per_key


def distinct_buyers_by_month(sales: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per (year, month) of sale time (HyperLogLog++)."""
    return sales.groupBy(
        F.year("saletime").cast("int").alias("sale_year"), F.month("saletime").cast("int").alias("sale_month")
    ).agg(F.approx_count_distinct("buyerid", rsd=relative_error).cast("double").alias("buyers_estimate"))


def ticket_prices_by_group(sales: DataFrame, events: DataFrame, category: DataFrame) -> DataFrame:
    """(catgroup, price) for every sale with a price, once per distinct group of its event.

    The price is the double nearest to the quotient, as whole cents are divided.
    A sale whose event has no category group falls in the null group.
    """
    groups = event_category_lookup(events, category).select("eventid", "catgroup").distinct()
    priced = one_per_key(sales, "salesid").where(
        F.col("pricepaid").isNotNull() & F.col("qtysold").isNotNull() & (F.col("qtysold") > 0)
    )
    cents = (F.col("pricepaid") * 100).cast("long").cast("double")
    return priced.join(groups, "eventid", "left").select(
        "catgroup", (cents / (F.col("qtysold").cast("double") * 100)).alias("price")
    )


def price_quantiles_by_group(
    sales: DataFrame, events: DataFrame, category: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Exact price count and approximate median and 90th percentile per category group.

    ``percentile_approx`` returns values from the data whose rank is within
    ``n / accuracy`` of the target rank.
    """
    prices = ticket_prices_by_group(sales, events, category)
    return prices.groupBy("catgroup").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    ).select(
        "catgroup",
        "n",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
    )


def event_shares(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Events holding at least ``min_share`` of all sales, with their share.

    Counts per event are exact (partial aggregation keeps the hot event to
    one row per task); the total is a scalar subquery over the same sales.
    """
    once = one_per_key(sales, "salesid")
    total = once.select(F.count(F.lit(1))).scalar()
    per_event = once.groupBy("eventid").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n").cast("double") / total.cast("double")
    return per_event.select("eventid", share.alias("share_estimate")).where(F.col("share_estimate") >= min_share)


def _uniform(seed: int, key: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) per key."""
    bits = F.xxhash64(F.lit(seed), key).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def stratified_sample(
    sales: DataFrame, fraction: str = "0.01", seed: int = 42, margin: float = 6.0, buckets: int = 1024
) -> DataFrame:
    """Exactly round-half-up(fraction * n) distinct sales from each month of sale time.

    Each sale gets a repeatable uniform number u from (seed, salesid); a
    stratum's sample is the k sales with the smallest u, so every k-subset
    is equally likely.  The k smallest are selected without ranking a whole
    stratum:

    1. Candidates are the sales below a per-stratum threshold set ``margin``
       standard deviations above the expected k-th smallest u.  A stratum
       with fewer than k candidates (rare) takes all its sales instead, so
       the count is always exact.
    2. Candidates are counted per (stratum, sub-range of u); a running sum
       over those counts (at most ``buckets`` rows per stratum) shows which
       sub-ranges lie wholly inside the sample and which one holds the k-th
       value.  Only that one sub-range is ranked.
    """
    once = one_per_key(sales, "salesid")
    strata = ["_y", "_m"]
    keyed = once.select(
        "*",
        F.year("saletime").cast("int").alias("_y"),
        F.month("saletime").cast("int").alias("_m"),
        _uniform(seed, F.col("salesid")).alias("_u"),
    )
    k = F.round(F.col("_n") * F.lit(fraction).cast("decimal(12,10)"), 0).cast("bigint")
    threshold = (F.col("_k") + F.lit(margin) * F.sqrt(F.col("_k")) + F.lit(10.0)) / F.col("_n")
    sizes = (
        keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_k", k)
        .withColumn("_t", F.least(F.lit(1.0), threshold))
    )
    candidates = keyed.join(sizes, strata).where(F.col("_u") < F.col("_t"))
    short = (
        candidates.groupBy(*strata, "_k").agg(F.count(F.lit(1)).alias("_c"))
        .where(F.col("_c") < F.col("_k"))
        .select(*strata)
    )
    refill = (
        keyed.join(short, strata, "left_semi").join(sizes, strata).withColumn("_t", F.lit(1.0))
    )
    pool = candidates.join(short, strata, "left_anti").unionByName(refill)
    pool = pool.withColumn("_b", F.least(F.floor(F.col("_u") / F.col("_t") * buckets), F.lit(buckets - 1)))
    per_bucket = pool.groupBy(*strata, "_b", "_k").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(*strata).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    cumulative = per_bucket.withColumn("_before", F.coalesce(F.sum("_nb").over(before), F.lit(0)))
    whole = cumulative.where(F.col("_before") + F.col("_nb") <= F.col("_k")).select(*strata, "_b")
    edge = cumulative.where((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_nb") > F.col("_k"))).select(
        *strata, "_b", (F.col("_k") - F.col("_before")).alias("_take")
    )
    inside = pool.join(whole, [*strata, "_b"], "left_semi")
    order = Window.partitionBy(*strata, "_b").orderBy("_u", "salesid")
    boundary = (
        pool.join(edge, [*strata, "_b"])
        .withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= F.col("_take"))
    )
    return inside.select(*once.columns).unionByName(boundary.select(*once.columns))
