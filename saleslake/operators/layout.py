"""Laying rows out for partitioned writes and for joins on hot keys.

A partitioned write wants few, well-filled files per partition, but routing
a whole partition to one task does not scale when one partition holds a
large share of the rows.  :func:`rebalance_for_write` asks adaptive query
execution to rebalance the rows by the partition columns: small partitions
are coalesced into shared tasks, and a partition larger than the advisory
size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``) is split across
several tasks.  The split is decided from the shuffle's map outputs, so a
retried task receives exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a narrow join side that every executor can hold.
SMALL_SIDE = 1_000_000


def rebalance_for_write(df: DataFrame, partition_cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Rebalance ``df`` by its write partition columns (adaptive execution splits hot ones)."""
    return df.hint("rebalance", *partition_cols)


def settle(dimension: DataFrame) -> DataFrame:
    """Compute a derived join side once and keep it in the session's checkpoint folder.

    Adaptive execution splits the hot keys of a sort-merge join only when both
    sides come straight from a shuffle, which an aggregate or another join on
    the same key does not.  A settled side does, and its true size decides
    whether it is broadcast.  Without a checkpoint folder the side stays as it is.
    """
    if dimension.sparkSession.sparkContext.getCheckpointDir() is None:
        return dimension
    return dimension.checkpoint()


def broadcast_if_small(dimension: DataFrame, most: int = SMALL_SIDE) -> DataFrame:
    """Settle a narrow join side whose size only its rows tell, and broadcast it if it has at most ``most``.

    Left to itself Spark learns that size only after it has shuffled the other side.
    """
    settled = settle(dimension)
    return F.broadcast(settled) if settled.limit(most + 1).count() <= most else settled
