import math

import numpy as np
from pyspark.sql import functions as F

from saleslake.operators import approx, graph
from saleslake.sources.tables import SourceTables


def test_stratified_sample_is_the_k_smallest_keys(spark):
    # Made-up sales: three months of very different sizes, one with a single sale.
    import datetime as dt

    rows = []
    sid = 0
    for month, n in ((1, 4321), (2, 150), (3, 1)):
        for i in range(n):
            sid += 1
            rows.append((sid, dt.datetime(2022, month, 1 + i % 28, 12, 0)))
    sales = spark.createDataFrame(rows, "salesid bigint, saletime timestamp_ntz")
    got = {r.salesid for r in approx.stratified_sample(sales, "0.01", seed=3, buckets=16).collect()}
    keyed = sales.select("salesid", F.month("saletime").alias("m"), approx._uniform(3, F.col("salesid")).alias("u")).collect()
    want = set()
    for month, n in ((1, 4321), (2, 150), (3, 1)):
        members = sorted((r.u, r.salesid) for r in keyed if r.m == month)
        want |= {s for _, s in members[: int(n * 0.01 + 0.5)]}
    assert got == want


def test_components_on_a_made_up_graph(spark):
    # Made-up trades: a chain 5-4-3, a pair 10-20, a self-trade 7, a repeat.
    rows = [(1, 5, 4), (2, 4, 3), (3, 10, 20), (4, 7, 7), (5, 5, 4)]
    sales = spark.createDataFrame(rows, "salesid bigint, sellerid bigint, buyerid bigint")
    got = {r.userid: (r.component_id, r.component_size) for r in graph.trade_network_components(sales).collect()}
    assert got == {3: (3, 3), 4: (3, 3), 5: (3, 3), 10: (10, 2), 20: (10, 2), 7: (7, 1)}


def test_influence_rank_in_blocks(spark):
    # Made-up trades: many buy from one hub, some of them twice; the hub buys from users who never bought.
    pairs = [(u, 1) for u in range(2, 30)] + [(2, 1), (1, 60), (1, 61), (1, 61), (3, 60)]
    sales = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "salesid bigint, buyerid bigint, sellerid bigint")
    nodes = sorted({u for pair in pairs for u in pair})
    weights = np.zeros((len(nodes), len(nodes)))
    for buyer, seller in pairs:
        weights[nodes.index(seller), nodes.index(buyer)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.2 * weights / weights.sum(axis=0), np.full(len(nodes), 0.8 / len(nodes)))
    got = {r.userid: r.rank for r in graph.influence_rank(sales, damping=0.2, parts=2).collect()}
    assert sorted(got) == nodes
    assert np.allclose([got[u] for u in nodes], exact, rtol=0, atol=1e-9)


def test_ticket_price_is_the_nearest_double(spark, odd):
    # One made-up sale: 10.00 for 3 tickets.
    sales = spark.createDataFrame([(1, 1, 3)], "salesid long, eventid long, qtysold int").selectExpr("*", "cast(10 as decimal(8,2)) as pricepaid")
    src = SourceTables(spark, odd)
    prices = approx.ticket_prices_by_group(sales, src.events.limit(0), src.category)
    assert [r.price for r in prices.collect()] == [10 / 3]
