"""Column functions on small rows built here, including nulls and non-ASCII text."""

import datetime as dt
from decimal import Decimal
from pyspark.sql import types as T

from specflow.functions.datetimes import api_date, api_instant


def test_api_instant_applies_offsets(spark):
    df = spark.createDataFrame(
        [("2015-12-01T10:20:30.000+0000",), ("2015-12-01T10:20:30.000+0200",), ("2016-06-07T18:16:56.976+0530",),
         ("2016-12-25T07:03:57.725-0800",), ("not a date",), (None,)],
        "s string",
    )
    got = [r[0] for r in df.select(api_instant("s")).collect()]
    assert got == [
        dt.datetime(2015, 12, 1, 10, 20, 30), dt.datetime(2015, 12, 1, 8, 20, 30), dt.datetime(2016, 6, 7, 12, 46, 56, 976000),
        dt.datetime(2016, 12, 25, 15, 3, 57, 725000), None, None,
    ]


def test_api_instant_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([("2015-12-01T10:20:30.000+0200",)], "s string").select(api_instant("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row[0] == dt.datetime(2015, 12, 1, 8, 20, 30)


def test_api_date(spark):
    rows = spark.createDataFrame([("2016-02-29",), ("2016-02-30",), ("",), (None,)], "s string").select(api_date("s")).collect()
    assert [r[0] for r in rows] == [dt.date(2016, 2, 29), None, None, None]
