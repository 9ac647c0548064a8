"""Time parsing and local fields, independent of the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowmarts.functions.temporal import (
    day_of_week, floor_hour, hour_of_day, hours_in_local_day, local_date, parse_bound, parse_instant,
)

UTC = dt.timezone.utc
CASES = [
    ("2024-01-07T08:00:00+01:00", dt.datetime(2024, 1, 7, 7, 0)),
    ("2024-01-07T08:00+01:00", dt.datetime(2024, 1, 7, 7, 0)),
    ("2024-01-07T07:00:00Z", dt.datetime(2024, 1, 7, 7, 0)),
    ("2024-01-07T07:00:00+00:00", dt.datetime(2024, 1, 7, 7, 0)),
    ("2024-01-07T08:00:00", dt.datetime(2024, 1, 7, 7, 0)),
    ("2024-01-07T08:00", dt.datetime(2024, 1, 7, 7, 0)),
    ("2024-10-27T02:00", dt.datetime(2024, 10, 27, 0, 0)),   # ambiguous: earlier instant
    ("2024-03-31T02:00", dt.datetime(2024, 3, 31, 1, 0)),    # skipped: one hour later
    ("2024-03-31T03:00", dt.datetime(2024, 3, 31, 1, 0)),
    ("2024-03-31T02:30", dt.datetime(2024, 3, 31, 1, 30)),
    ("2024-02-30T08:00:00+01:00", None),                     # no such date
    ("NaN", None), ("", None), ("  ", None), ("null", None), ("31/12/2024 25:00", None),
    ("2024-06-01T8h", None), (None, None), ("2024-02-16", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string").select(
        "t", F.date_format(F.convert_timezone(None, F.lit("UTC"), parse_instant("t", "Europe/Paris")),
                           "yyyy-MM-dd HH:mm:ss").alias("utc"))
    out = {r.t: r.utc for r in df.collect()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return out


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_instant(parsed, text, expected):
    want = expected.strftime("%Y-%m-%d %H:%M:%S") if expected else None
    assert parsed[text] == want


def test_strict_parse_raises(spark):
    df = spark.createDataFrame([("garbage",)], "t string").select(parse_instant("t", "Europe/Paris", strict=True))
    with pytest.raises(Exception):
        df.collect()


def test_local_fields(spark):
    df = spark.createDataFrame([("2024-01-07T23:30:00Z",)], "t string").select(parse_instant("t", "UTC").alias("ts"))
    r = df.select(hour_of_day("ts", "Europe/Paris").alias("h"), day_of_week("ts", "Europe/Paris").alias("d"),
                  local_date("ts", "Europe/Paris").alias("day"), floor_hour("ts").alias("f")).first()
    assert (r.h, r.d, r.day) == (0, 2, dt.date(2024, 1, 8))


def test_date_only_bound_is_local_midnight(spark):
    r = spark.createDataFrame([("2024-02-16",)], "t string").select(
        F.date_format(F.convert_timezone(None, F.lit("UTC"), parse_bound("t", "Europe/Paris")), "yyyy-MM-dd HH:mm")
        .alias("b")).first()
    assert r.b == "2024-02-15 23:00"


def test_hours_in_clock_change_days(spark):
    days = [dt.date(2024, 3, 31), dt.date(2024, 10, 27), dt.date(2024, 6, 1)]
    got = [r.h for r in spark.createDataFrame([(d,) for d in days], "d date").select(
        hours_in_local_day("d", "Europe/Paris").alias("h")).collect()]
    assert got == [23, 25, 24]
