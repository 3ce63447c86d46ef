"""Sales enrichment: the star join behind both gold tables.

Every sale is joined, with left outer equi-joins, to its listing, its seller
and buyer (the users table in two roles), its event, its calendar day and its
event's category.  Keys are not trusted to be unique or to resolve: a repeated
dimension key repeats the sale, a missing one gives nulls, and no sale is lost.

Scale notes.  The fact table is never collapsed or sampled.  Joins are left
to Catalyst and adaptive execution: dimensions whose measured size is under
the broadcast threshold are broadcast, larger ones are sort-merge joined and
adaptive skew handling splits hot keys (one event holds a tenth of all
sales).  No column of a listing is used, so only repeated listings take part
in the join and the sales are not shuffled for it.  The event name and the
event's category are folded into one event-keyed dimension first, which saves
one shuffle of the fact table; it is settled before the join, without which
the hot event could not be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleslake.functions import commission_percent, full_name, sale_amount, to_calendar_date
from saleslake.operators.layout import broadcast_if_small

ENRICHED_COLUMNS = (
    "caldate",
    "pricepaid",
    "qtysold",
    "sale_amount",
    "commission",
    "commission_prcnt",
    "eventname",
    "seller",
    "buyer",
    "catgroup",
    "catname",
    "year",
    "month",
)

BY_CATEGORY_COLUMNS = (
    "caldate",
    "pricepaid",
    "qtysold",
    "sale_amount",
    "commission",
    "commission_prcnt",
    "eventname",
    "seller",
    "buyer",
    "bucket_catname",
    "catgroup",
    "catname",
)

BY_DATE_COLUMNS = (
    "caldate",
    "pricepaid",
    "qtysold",
    "sale_amount",
    "commission",
    "commission_prcnt",
    "eventname",
    "seller",
    "buyer",
    "catgroup",
    "catname",
    "bucket_month",
    "year",
    "month",
)


def event_category_lookup(events: DataFrame, category: DataFrame) -> DataFrame:
    """Distinct (eventid, catgroup, catname) of each event's category.

    An event without a matching category keeps a row with null group and
    name.  Text is compared as stored; nulls compare equal in the distinct.
    """
    return (
        events.select("eventid", "catid")
        .join(category.select("catid", "catgroup", "catname"), "catid", "left")
        .select("eventid", "catgroup", "catname")
        .distinct()
    )


def event_dimension(events: DataFrame, category: DataFrame) -> DataFrame:
    """One event-keyed table carrying eventname and the category lookup.

    For an event with ``e`` event rows and ``c`` lookup rows it holds
    ``e * c`` rows, exactly what two successive left joins of a sale to the
    event table and to the lookup would produce.
    """
    lookup = event_category_lookup(events, category)
    return events.select("eventid", "eventname").join(lookup, "eventid", "inner")


def _repeated(dimension: DataFrame, key: str) -> DataFrame:
    """The keys that more than one row of ``dimension`` has, as often as they occur.

    Left-joined to these keys a table has the rows that it would have joined to
    all of them.  As a rule they are few enough to be broadcast.
    """
    counts = dimension.groupBy(key).agg(F.count(F.lit(1)).cast("int").alias("copies")).where("copies > 1")
    return counts.select(key, F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select(key)


def enrich_sales(
    sales: DataFrame,
    listing: DataFrame,
    users: DataFrame,
    events: DataFrame,
    category: DataFrame,
    calendar: DataFrame,
    ratio_scale: int | None = None,
) -> DataFrame:
    """Every sale with its date, amounts, event, seller, buyer and category.

    ``ratio_scale`` selects how commission_prcnt rounds (see
    :func:`saleslake.functions.commission_percent`).
    """
    sellers = users.select(F.col("userid").alias("sellerid"), full_name("firstname", "lastname").alias("seller"))
    buyers = users.select(F.col("userid").alias("buyerid"), full_name("firstname", "lastname").alias("buyer"))
    days = calendar.select("dateid", to_calendar_date("caldate").alias("caldate"), "year", "month")
    joined = (
        sales.select("listid", "sellerid", "buyerid", "eventid", "dateid", "pricepaid", "qtysold", "commission")
        .join(broadcast_if_small(_repeated(listing, "listid")), "listid", "left")
        .join(sellers, "sellerid", "left")
        .join(buyers, "buyerid", "left")
        .join(broadcast_if_small(event_dimension(events, category)), "eventid", "left")
        .join(days, "dateid", "left")
    )
    amount = sale_amount("pricepaid", "qtysold")
    return joined.select(
        "caldate",
        "pricepaid",
        "qtysold",
        amount.alias("sale_amount"),
        F.col("commission").cast("decimal(8,2)").alias("commission"),
        commission_percent("commission", amount, ratio_scale).alias("commission_prcnt"),
        "eventname",
        "seller",
        "buyer",
        "catgroup",
        "catname",
        "year",
        "month",
    )


def by_category_projection(enriched: DataFrame) -> DataFrame:
    """Rows of the category gold table: enriched sales plus a bucket copy of catname."""
    return enriched.withColumn("bucket_catname", F.col("catname")).select(*BY_CATEGORY_COLUMNS)


def by_date_projection(enriched: DataFrame) -> DataFrame:
    """Rows of the date gold table: enriched sales plus a bucket copy of month."""
    return enriched.withColumn("bucket_month", F.col("month")).select(*BY_DATE_COLUMNS)
