"""Strict readers of delivery values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwatch.functions import decimal_amount, exact_timestamp, file_date, listing_date


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_timestamp_is_read_exactly(spark):
    assert one(spark, exact_timestamp, "2024-05-01 10:00:00") == dt.datetime(2024, 5, 1, 10, 0, 0)
    for bad in ["01.05.2024 10:00:00", "2024-05-01", "2024-02-30 10:00:00", "2024-05-01 24:00:00",
                " 2024-05-01 10:00:00", "2024-05-01 10:00:60", "0000-05-01 10:00:00"]:
        assert one(spark, exact_timestamp, bad) is None, bad
    assert one(spark, exact_timestamp, None) is None


def test_amount_accepts_either_separator(spark):
    assert one(spark, decimal_amount, "10,50") == Decimal("10.50")
    assert one(spark, decimal_amount, "10.50") == Decimal("10.50")
    assert one(spark, decimal_amount, "1250") == Decimal("1250.00")
    assert one(spark, decimal_amount, "0,005") == Decimal("0.01")
    assert one(spark, decimal_amount, "2.345") == Decimal("2.35")
    for bad in ["n/a", "1,2,3", "-5", "1e3", "", " 5"]:
        assert one(spark, decimal_amount, bad) is None, bad


def test_file_dates(spark):
    assert one(spark, file_date, "01052024") == dt.date(2024, 5, 1)
    assert one(spark, file_date, "29022024") == dt.date(2024, 2, 29)
    for bad in ["30022021", "31042024", "01010000", "1052024", "0105202a"]:
        assert one(spark, file_date, bad) is None, bad


def test_listing_dates(spark):
    assert one(spark, listing_date, "2024-05-03") == dt.date(2024, 5, 3)
    assert one(spark, listing_date, "2024-05-03 00:00:00") == dt.date(2024, 5, 3)
    assert one(spark, listing_date, "2024-05-03 10:00:00") is None
    assert one(spark, listing_date, "03.05.2024") is None
