"""Column functions that must not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emporium.functions import great_circle_km, month_name, parse_timestamp_strict, seconds_between


@pytest.fixture
def sao_paulo(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_seconds_between_ignores_daylight_saving(sao_paulo):
    # 2017-10-15 00:00 did not exist on Sao Paulo clocks (clocks moved forward one hour)
    df = sao_paulo.createDataFrame(
        [("2017-10-14 23:30:00", "2017-10-15 01:30:00"), ("2018-02-17 23:30:00", "2018-02-18 00:30:00"), (None, "2018-01-01 00:00:00")],
        "a string, b string",
    ).select(parse_timestamp_strict("a"), parse_timestamp_strict("b"))
    got = [r[0] for r in df.select(seconds_between("a", "b")).collect()]
    assert got == [7200, 3600, None]


def test_parse_keeps_wall_clock_and_month_names(sao_paulo):
    df = sao_paulo.createDataFrame([("2017-10-15 00:30:00",)], "t string").select(parse_timestamp_strict("t"))
    row = df.select("t", month_name(F.to_date("t"))).first()
    assert row[0] == dt.datetime(2017, 10, 15, 0, 30) and row[1] == "October"


def test_great_circle_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (-23.55, -46.63, -23.55, -46.63)], "a double, b double, c double, d double")
    km = [r[0] for r in df.select(great_circle_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert abs(km[0] - 111.19) < 0.01 and km[1] == 0.0


def test_wall_clock_instant_round_trip(sao_paulo):
    from emporium.functions import instant_wall_clock, wall_clock_instant

    df = sao_paulo.createDataFrame([("2017-10-15 00:30:00",), ("1969-12-31 23:59:59",)], "t string").select(
        parse_timestamp_strict("t")
    )
    back = [r[0] for r in df.select(instant_wall_clock(wall_clock_instant("t"))).collect()]
    assert back == [dt.datetime(2017, 10, 15, 0, 30), dt.datetime(1969, 12, 31, 23, 59, 59)]
