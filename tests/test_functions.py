import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from saleslake.functions import commission_percent, expected_commission, full_name, month_to_int, sale_amount
from saleslake.functions.dates import micros_between, month_abbreviation, utc_instant, utc_wall_clock


def test_month_to_int_is_exact(spark):
    # Made-up month texts for the test, including padded and re-cased ones.
    months = ["JAN", "DEC", "Jan", " DEC", "SEP ", "may", None, ""]
    df = spark.createDataFrame([(m,) for m in months], "month string")
    got = [r[0] for r in df.select(month_to_int("month")).collect()]
    assert got == [1, 12, None, None, None, None, None, None]


def test_month_abbreviation(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 9, 30, 23, 59),)], "t timestamp_ntz")
    assert df.select(month_abbreviation("t")).first()[0] == "SEP"


def test_full_name_is_null_when_a_part_is_null(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("Ann", "Lee"), ("Cy", None), (None, "Kim"), (" Bo", "Kim ")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ann Lee", None, None, " Bo Kim "]


def test_money_rounds_half_away_from_zero(spark):
    # Made-up prices, quantities and commissions for the test.
    rows = [(D("0.05"), 1, D("0.01")), (D("333.33"), 3, D("0.00")), (D("10.00"), None, D("1.00")), (D("0.00"), 0, D("0.00"))]
    df = spark.createDataFrame(rows, "p decimal(8,2), q int, c decimal(8,2)")
    amount = sale_amount("p", "q")
    out = df.select(amount.alias("a"), commission_percent("c", amount).alias("pct"), expected_commission("p").alias("fee")).collect()
    assert [tuple(r) for r in out] == [
        (D("0.05"), D("20.00"), D("0.01")),
        (D("999.99"), D("0.00"), D("50.00")),
        (None, None, D("1.50")),
        (D("0.00"), None, D("0.00")),
    ]


def test_fee_rounds_ties_up(spark):
    df = spark.createDataFrame([(D("0.10"),), (D("0.30"),), (D("-0.10"),)], "p decimal(8,2)")
    assert [r[0] for r in df.select(expected_commission("p")).collect()] == [D("0.02"), D("0.05"), D("-0.02")]


def test_utc_instant_round_trip(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        t = dt.datetime(2023, 3, 12, 2, 30)
        df = spark.createDataFrame([(t,)], "t timestamp_ntz")
        back = df.select(utc_wall_clock(utc_instant("t"))).first()[0]
        micros = df.select(F.unix_micros(utc_instant("t"))).first()[0]
        assert back == t
        assert micros == int((t - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        earlier = dt.datetime(2023, 3, 12, 1, 30, 0, 250000)
        gap = spark.createDataFrame([(earlier, t)], "a timestamp_ntz, b timestamp_ntz").select(micros_between("a", "b")).first()[0]
        assert gap == 3_599_750_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
