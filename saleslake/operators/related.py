"""Events whose buyers overlap most.

Every two events of one buyer are a pair, and a pair's number is how many buyers
both events share.  Most pairs share one or two, so no bound on the similarity
rules out many of them: they are all counted.  What matters is to move them only
once.  Each event of a buyer takes the buyer's whole list of events along, the
lists are dealt out by event, and there they are opened, counted and ranked.

The work grows with the squares of the numbers of events that buyers went to.
The number of partitions follows it, so that memory per task does not grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleslake.operators.layout import settle

#: Pairs of events that one task counts on average.
PAIRS_PER_TASK = 2_000_000


def related_events(sales: DataFrame, most: int = 10) -> DataFrame:
    """For each event the ``most`` others with the greatest share of common buyers.

    The similarity is the number of buyers of both by the number of buyers of
    either.  Repeated sales add nothing; an event that shares no buyer has no row.
    """
    bought = settle(sales.select("eventid", "buyerid").distinct())
    sizes = settle(bought.groupBy("eventid").agg(F.count(F.lit(1)).alias("size")))
    lists = settle(
        bought.join(sizes, "eventid")
        .groupBy("buyerid").agg(F.sort_array(F.collect_list(F.struct("eventid", "size"))).alias("events"))
        .where(F.size("events") > 1)
        .select("events")
    )
    pairs = lists.agg(F.sum(F.size("events").cast("double") * F.size("events"))).first()[0] or 0
    by_event = (
        lists.select(F.explode("events").alias("own"), F.col("events.eventid").alias("related_eventid"), F.col("events.size").alias("related_size"))
        .select("own.eventid", "own.size", "related_eventid", "related_size")
        .repartition(int(pairs / PAIRS_PER_TASK) + 1, "eventid")
    )
    shared = (
        by_event.select("eventid", "size", F.inline(F.arrays_zip("related_eventid", "related_size")))
        .where("eventid <> related_eventid")
        .groupBy("eventid", "size", "related_eventid", "related_size").agg(F.count(F.lit(1)).alias("shared_buyers"))
        .withColumn("similarity", F.col("shared_buyers") / (F.col("size") + F.col("related_size") - F.col("shared_buyers")))
    )
    order = Window.partitionBy("eventid").orderBy(F.col("similarity").desc(), "related_eventid")
    ranked = shared.withColumn("event_rank", F.row_number().over(order)).where(F.col("event_rank") <= most)
    return ranked.select("eventid", "event_rank", "related_eventid", "shared_buyers", "similarity")
