"""Graph analytics over the trade network (users linked by sales).

Components are rounds of DataFrame joins and aggregates, ranks are rounds of
products of link blocks; nothing is collected per node.  Results of the rounds
are checkpointed (reliably, to the session's checkpoint folder) so lineage
stays short and a lost executor costs few rounds.  Hub users (a reseller in a few percent of
all sales) only ever appear as aggregation keys, which Spark combines
map-side, or as join keys.  An aggregate is checkpointed before it is joined:
adaptive execution splits a skewed join only when both sides come straight
from a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleslake.operators.sales import one_per_key

#: Users whose ranks leave a task as one row.
ROWS_AT_ONCE = 10_000
LINKS_OF_ONE_PART = 1_000_000
LINKS_PER_BLOCK = 10_000_000


def require_checkpoint_dir(df: DataFrame) -> None:
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running iterative graph jobs")


def trade_edges(sales: DataFrame) -> DataFrame:
    """Undirected seller-buyer pairs (a < b); repeats and self-trades dropped."""
    a = F.least("sellerid", "buyerid")
    b = F.greatest("sellerid", "buyerid")
    return sales.where(F.col("sellerid") != F.col("buyerid")).select(a.alias("a"), b.alias("b")).distinct()


def trade_nodes(sales: DataFrame) -> DataFrame:
    return (
        sales.select(F.col("sellerid").alias("node"))
        .unionByName(sales.select(F.col("buyerid").alias("node")))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _normalise(pairs: DataFrame) -> DataFrame:
    return (
        pairs.where(F.col("x") != F.col("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's neighbourhood."""
    d = _both_ways(edges)
    smallest = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    return _normalise(d.where(F.col("v") > F.col("u")).join(smallest, "u").select(F.col("v").alias("x"), F.col("m").alias("y")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    smallest = d.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    linked = d.join(smallest, "u")
    return _normalise(
        linked.select(F.col("v").alias("x"), F.col("m").alias("y")).unionByName(
            smallest.select(F.col("u").alias("x"), F.col("m").alias("y"))
        )
    )


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal for equal edge sets, whatever their order."""
    hashes = F.xxhash64("a", "b"), F.xxhash64("b", "a", F.lit(1))
    return tuple(edges.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(20,0)")) for h in hashes]).first())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component): the smallest node id in each node's connected component.

    Alternates large-star and small-star rounds until the edge set stops
    changing; it then forms one star per component around its smallest node
    (O(log n) rounds in the number of nodes).
    """
    require_checkpoint_dir(edges)
    current = edges.checkpoint()
    state = _fingerprint(current)
    for _ in range(max_rounds if state[0] else 1):
        current = _small_star(_large_star(current)).checkpoint()
        before, state = state, _fingerprint(current)
        if state == before:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    labels = _both_ways(current).groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return nodes.join(labels, nodes["node"] == labels["u"], "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def trade_network_components(sales: DataFrame) -> DataFrame:
    """Each trading user with its component id and component size."""
    comps = connected_components(trade_nodes(sales), trade_edges(sales))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("userid"), F.col("component").alias("component_id"), "component_size"
    )


def _arrays_by_key(df: DataFrame, keys: int) -> RDD:
    """(key, one array per other column) for the first column of ``df``, which holds 0 to ``keys`` - 1.

    Every key has a partition of its own.  Columns are bigint or double.
    """
    names = df.columns[1:]
    types = ["<f8" if isinstance(df.schema[c].dataType, T.DoubleType) else "<i8" for c in names]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, *values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            order = np.argsort(key, kind="stable")
            found, starts = np.unique(key[order], return_index=True)
            pieces = [[part.tobytes() for part in np.split(v[order].astype(t), starts[1:])] for v, t in zip(values, types)]
            yield pa.record_batch([pa.array(found, pa.int64()), *[pa.array(p[: len(found)], pa.binary()) for p in pieces]], ["key", *names])

    def joined(rows: Iterable[tuple]) -> tuple[np.ndarray, ...]:
        return tuple(np.frombuffer(b"".join(column), t) for column, t in zip(zip(*rows), types))

    schema = ", ".join(["key bigint", *[f"`{c}` binary" for c in names]])
    pieces = df.mapInArrow(split, schema).rdd.map(lambda row: (row[0], tuple(row[1:])))
    return pieces.groupByKey(keys).mapValues(joined)


def _parts_for(links: int) -> int:
    """One part for few links; else six, or more where a block would outgrow a task."""
    return 1 if links <= LINKS_OF_ONE_PART else max(6, math.ceil(math.sqrt(links / LINKS_PER_BLOCK)))


def influence_rank(
    sales: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_rounds: int = 300,
    check_every: int = 4,
    parts: int | None = None,
) -> DataFrame:
    """PageRank over buyer-to-seller links weighted by the number of sales.

    rank(v) = (1-d)/N + d * (sum over links u->v of rank(u) * w / W(u) + D/N),
    with D the rank held by users who never bought.  Power iteration from
    the uniform vector stops when the L1 change of a round falls below
    ``tolerance``; the change is measured every ``check_every`` rounds.

    Users are dealt into ``parts`` (by default as many as the links need) and
    the links into a block for every pair of parts.  The blocks stay where they are; a round sends each part's ranks
    to the blocks that start from it and adds up what the blocks pass on, so
    it moves a few numbers per user, however many links there are.
    """
    require_checkpoint_dir(sales)
    once = one_per_key(sales, "salesid").select("buyerid", "sellerid")
    links = once.groupBy(F.col("buyerid").alias("src"), F.col("sellerid").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    ).checkpoint()
    parts = parts or _parts_for(links.count())
    in_part = Window.partitionBy("part").orderBy("node")
    nodes = (
        links.select(F.col("src").alias("node"), "w")
        .unionByName(links.select(F.col("dst").alias("node"), F.lit(0.0).alias("w")))
        .groupBy("node")
        .agg(F.sum("w").alias("out_w"))
        .withColumn("part", F.pmod(F.xxhash64("node"), F.lit(parts)))
        .withColumn("place", F.row_number().over(in_part).cast("bigint") - 1)
        .checkpoint()
    )
    n = nodes.count()
    ends = [nodes.select(F.col("node").alias(end), F.col("part").alias(f"{end}_part"), F.col("place").alias(f"{end}_place")) for end in ("src", "dst")]
    block = F.col("src_part") * parts + F.col("dst_part")
    placed = links.join(ends[0], "src").join(ends[1], "dst").select(block.alias("block"), "src_place", "dst_place", "w")
    blocks = _arrays_by_key(placed, parts * parts).persist(StorageLevel.DISK_ONLY)

    def in_order(users: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        place, node, out_w = users
        order = np.argsort(place)
        return node[order], out_w[order]

    users = _arrays_by_key(nodes.select("part", "place", "node", "out_w"), parts).mapValues(in_order).persist(StorageLevel.DISK_ONLY)

    def passed_on(block: tuple) -> tuple[int, np.ndarray]:
        key, ((src, dst, w), share) = block
        return key % parts, np.bincount(dst, share[src] * w)

    def added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
        total = longer.copy()
        total[: len(shorter)] += shorter
        return total

    def per_sale(out_w: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.divide(rank, out_w, out=np.zeros(len(rank)), where=out_w > 0)

    def measured(out_w: np.ndarray, rank: np.ndarray, change: float) -> tuple:
        return rank, per_sale(out_w, rank), float(rank[out_w == 0].sum()), change

    def next_ranks(state: RDD, dangling: float) -> RDD:
        shares = state.flatMap(lambda part: [(part[0] * parts + i, part[1][1]) for i in range(parts)]).partitionBy(parts * parts)
        incoming = blocks.join(shares, parts * parts).map(passed_on).reduceByKey(added, parts)

        def updated(values: tuple) -> tuple:
            ((_, out_w), (before, *_)), received = values
            rank = np.full(len(before), (1.0 - damping) / n + damping * dangling / n)
            if received is not None:
                rank[: len(received)] += damping * received
            return measured(out_w, rank, float(np.abs(rank - before).sum()))

        return users.join(state, parts).leftOuterJoin(incoming, parts).mapValues(updated)

    state = users.mapValues(lambda u: measured(u[1], np.full(len(u[1]), 1.0 / n), 0.0)).persist(StorageLevel.DISK_ONLY)
    dangling = state.map(lambda part: part[1][2]).sum()
    for round_number in range(1, max_rounds + 1):
        before, state = state, next_ranks(state, dangling).persist(StorageLevel.DISK_ONLY)
        if round_number % check_every == 0:
            state.checkpoint()
        held = state.map(lambda part: part[1][2:]).collect()
        before.unpersist()
        dangling, change = (sum(column) for column in zip(*held)) if held else (0.0, 0.0)
        if (round_number % check_every == 0 or round_number == max_rounds) and change < tolerance:
            break
    else:
        raise RuntimeError(f"influence rank did not converge in {max_rounds} rounds")

    def in_rows(part: tuple) -> Iterator[tuple[list[int], list[float]]]:
        (node, _), (rank, *_) = part[1]
        for k in range(0, len(node), ROWS_AT_ONCE):
            yield node[k : k + ROWS_AT_ONCE].tolist(), rank[k : k + ROWS_AT_ONCE].tolist()

    ranks = users.join(state, parts).flatMap(in_rows)
    chunks = sales.sparkSession.createDataFrame(ranks, "userid array<bigint>, rank array<double>").checkpoint()
    for kept in (blocks, users, state):
        kept.unpersist()
    return chunks.select(F.explode(F.arrays_zip("userid", "rank")).alias("r")).select("r.userid", "r.rank")
