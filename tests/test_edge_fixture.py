"""A hand-built fixture covering orphan keys, repeated keys, nulls and a rounding tie."""

import datetime as dt
from decimal import Decimal as D

import pytest

from saleslake.operators.enrich import enrich_sales, event_category_lookup


@pytest.fixture(scope="module")
def fixture(spark):
    # Made-up rows for the test.
    category = spark.createDataFrame(
        [(1, "Shows", "Musicals", "a"), (2, "Concerts", "Pop", "b"), (2, "Concerts", "Pop", "c")],
        "catid bigint, catgroup string, catname string, catdesc string",
    )
    events = spark.createDataFrame(
        [(10, 1, "Alpha"), (11, 2, "Beta"), (12, 99, "Gamma")], "eventid bigint, catid bigint, eventname string"
    )
    users = spark.createDataFrame(
        [(1, "Ann", "Lee"), (2, "Bo", "Kim"), (3, "Cy", None)], "userid bigint, firstname string, lastname string"
    )
    calendar = spark.createDataFrame(
        [
            (100, dt.datetime(2008, 1, 5), "JAN", 2008),
            (101, dt.datetime(2008, 2, 10), "FEB", 2008),
            (102, dt.datetime(2008, 3, 1), "Mar", 2008),
        ],
        "dateid bigint, caldate timestamp_ntz, month string, year int",
    )
    listing = spark.createDataFrame(
        [(500, D("100.00")), (501, D("50.00")), (501, D("50.00"))], "listid bigint, totalprice decimal(8,2)"
    )
    sales = spark.createDataFrame(
        [
            (500, 1, 2, 10, 100, 4, D("728.00"), D("109.20")),
            (500, 2, 3, 11, 101, 1, D("76.00"), D("11.40")),
            (501, 1, 2, 12, 101, 2, D("350.00"), D("52.50")),
            (999, 9, 1, 99, 999, 8, D("100.00"), D("1.00")),
            (500, 1, 2, 10, 102, None, D("10.00"), D("1.50")),
        ],
        "listid bigint, sellerid bigint, buyerid bigint, eventid bigint, dateid bigint, qtysold int, "
        "pricepaid decimal(8,2), commission decimal(8,2)",
    )
    return sales, listing, users, events, category, calendar


def _rows(df):
    return sorted(
        (tuple(r) for r in df.select("sale_amount", "commission_prcnt", "eventname", "seller", "buyer", "catgroup", "month").collect()),
        key=repr,
    )


def test_enriched_rows(fixture):
    out = enrich_sales(*fixture)
    assert out.count() == 6
    expected = [
        (D("2912.00"), D("3.75"), "Alpha", "Ann Lee", "Bo Kim", "Shows", "JAN"),
        (D("76.00"), D("15.00"), "Beta", "Bo Kim", None, "Concerts", "FEB"),
        (D("700.00"), D("7.50"), "Gamma", "Ann Lee", "Bo Kim", None, "FEB"),
        (D("700.00"), D("7.50"), "Gamma", "Ann Lee", "Bo Kim", None, "FEB"),
        (D("800.00"), D("0.13"), None, None, "Ann Lee", None, None),
        (None, None, "Alpha", "Ann Lee", "Bo Kim", "Shows", "Mar"),
    ]
    assert _rows(out) == sorted(expected, key=repr)


def test_ratio_scale_two(fixture):
    out = enrich_sales(*fixture, ratio_scale=2)
    got = sorted(r.commission_prcnt for r in out.collect() if r.commission_prcnt is not None)
    assert got == sorted([D("4.00"), D("15.00"), D("8.00"), D("8.00"), D("0.00")])


def test_month_numbers(spark, fixture):
    from saleslake.plans.lake import add_month_number

    calendar = fixture[5]
    got = {r.dateid: r.month_int for r in add_month_number(calendar).collect()}
    assert got == {100: 1, 101: 2, 102: None}


def test_event_category_lookup_once_per_combination(fixture):
    _, _, _, events, category, _ = fixture
    rows = {tuple(r) for r in event_category_lookup(events, category).collect()}
    assert rows == {(10, "Shows", "Musicals"), (11, "Concerts", "Pop"), (12, None, None)}
