import random

from saleslake.operators import related
from tests.oracle import sorted_rows


def test_bounds_lose_no_event(spark):
    # Made-up purchases: groups of events with common buyers, and buyers who buy everywhere.
    random.seed(2)
    rows = {(event, group * 100 + random.randrange(30)) for group in range(12) for event in range(group * 14, group * 14 + 14) for _ in range(12)}
    rows |= {(event, 5000 + k) for event in range(168) for k in range(6) if random.random() < 0.7}
    buyers = {}
    for event, buyer in rows:
        buyers.setdefault(event, set()).add(buyer)
    expected = []
    for e, own in buyers.items():
        others = sorted((-len(own & b) / len(own | b), f, len(own & b)) for f, b in buyers.items() if f != e and own & b)
        expected += [(e, k + 1, f, shared, -s) for k, (s, f, shared) in enumerate(others[:10])]
    df = spark.createDataFrame([*rows, *list(rows)[:50]], "eventid long, buyerid long")
    assert sorted_rows(related.related_events(df)) == sorted(expected)
