import datetime as dt
from collections import defaultdict

import pytest

from saleslake.operators import sellout
from saleslake.sources.tables import SourceTables


def _brute_force(scores):
    """(listings, sold out, mean probability, auc over all pairs, calibration error) of one month."""
    sold = [p for p, s in scores if s]
    unsold = [p for p, s in scores if not s]
    pairs = [(a > b) + (a == b) / 2 for a in sold for b in unsold]
    tenths = defaultdict(list)
    for p, s in scores:
        tenths[min(int(p * 10), 9)].append(p - s)
    return (
        len(scores), len(sold), sum(p for p, _ in scores) / len(scores), sum(pairs) / len(pairs) if pairs else None,
        sum(abs(sum(gaps)) for gaps in tenths.values()) / len(scores),
    )


def test_quality_equals_a_count_over_all_pairs(spark):
    month, other = dt.date(2022, 3, 1), dt.date(2022, 4, 1)
    scores = [(i * 7 % 40 / 40, i * i % 3 == 0) for i in range(120)] + [(1.0, False), (1.0, True), (0.70001, True), (0.70002, False)]
    rows = [(i, month, p, s) for i, (p, s) in enumerate(scores)] + [(900, other, 0.4, True), (901, dt.date(2022, 2, 1), None, True)]
    quality = {r[0]: tuple(r)[1:] for r in sellout.monthly_quality(
        spark.createDataFrame(rows, "listid long, listing_month date, probability double, sold_out boolean")).collect()}
    assert quality[month] == pytest.approx(_brute_force(scores))
    assert quality[other] == pytest.approx((1, 1, 0.4, None, 0.6))
    assert quality[dt.date(2022, 2, 1)] == (1, 1, None, None, None)


def test_later_sales_change_no_probability(spark, sf0001):
    src = SourceTables(spark, sf0001)

    def probabilities(sales, listing):
        scored = sellout.sellout_probabilities(sellout.listing_outcomes(listing, sales, src.events))
        return {r.listid: r.probability for r in scored.where("listing_month <= '2022-06-01'").collect()}

    known = probabilities(src.sales.where("saletime < '2022-06-01'"), src.listing.where("listtime < '2022-07-01'"))
    assert known and probabilities(src.sales, src.listing) == pytest.approx(known)
