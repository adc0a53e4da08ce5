"""The mixed-format readers on made-up cell texts."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from meterloom.functions import dates as D
from meterloom.functions.dates import SPREADSHEET_DAY_ZERO, parse_date, parse_timestamp, serial_timestamp

TIMESTAMPS = [
    ("2024-01-05 13:30:00", datetime(2024, 1, 5, 13, 30)),
    ("2024-01-05T13:30:00", datetime(2024, 1, 5, 13, 30)),
    ("  2024/1/5 7:05  ", datetime(2024, 1, 5, 7, 5)),
    ("5/1/2024 0:30", datetime(2024, 1, 5, 0, 30)),
    ("05-01-2024 00:30:15", datetime(2024, 1, 5, 0, 30, 15)),
    ("5.1.2024", datetime(2024, 1, 5)),
    ("5/1/24 23:00", datetime(2024, 1, 5, 23, 0)),
    ("31/12/99", datetime(1999, 12, 31)),
    ("5 Jan 2024 10:00", datetime(2024, 1, 5, 10, 0)),
    ("5 January 2024", datetime(2024, 1, 5)),
    ("5-Jan-24 1:00 PM", datetime(2024, 1, 5, 13, 0)),
    ("Jan 5, 2024 12:15 AM", datetime(2024, 1, 5, 0, 15)),
    ("12/31/2024 11:59:59 PM", datetime(2024, 12, 31, 23, 59, 59)),
    ("12/31/2024 12:05 am", datetime(2024, 12, 31, 0, 5)),
    ("5.1.2024 12:05 PM", datetime(2024, 1, 5, 12, 5)),
    ("5/1/2024 13:05 PM", None),
    ("1/31/68 0:15", datetime(2068, 1, 31, 0, 15)),
    ("1-31-69", None),
    ("31-1-69", datetime(1969, 1, 31)),
    ("45292", datetime(2024, 1, 2)),
    ("45292.020833333", datetime(2024, 1, 2, 0, 30)),
    ("31/02/2024", None),
    ("2024-01-05 13:30:00+01:00", None),
    ("Total", None),
    ("999999", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", TIMESTAMPS)
def test_parse_timestamp(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp(F.col("t")).alias("ts")).first().ts == want


DATES = [
    ("20240105", date(2024, 1, 5)),
    ("20240105.0", date(2024, 1, 5)),
    ("1/2/2024", date(2024, 2, 1)),
    ("2024-1-2", date(2024, 1, 2)),
    ("1-2-24", date(2024, 2, 1)),
    ("1/2/2024 0:30", date(2024, 1, 2)),
    ("45292", date(2024, 1, 2)),
    ("45292.75", date(2024, 1, 2)),
    ("5 Jan 2024", date(2024, 1, 5)),
    ("20241305", None),
    ("Total", None),
    (None, None),
]


@pytest.mark.parametrize("text,want", DATES)
def test_parse_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date(F.col("t")).alias("d")).first().d == want


def test_spreadsheet_day_zero(spark):
    df = spark.createDataFrame([("45292",)], "t string")
    got = df.select(serial_timestamp(F.col("t"), SPREADSHEET_DAY_ZERO).alias("ts")).first().ts
    assert got == datetime(2024, 1, 1)


def test_texts_cast_directly_equal_the_token_patterns(spark):
    """Made-up texts: every order, separator and clock, real dates and impossible ones."""
    dates = [
        sep.join(parts)
        for sep in "-/. "
        for day, month, year in [("5", "12", "2024"), ("29", "02", "2023"), ("12", "31", "2024"), ("30", "Feb", "2024"), ("29", "FEB", "2024"), ("1", "xyz", "2024"), ("0", "1", "0000")]
        for parts in ((day, month, year), (year, month, day))
    ]
    texts = [(d + clock,) for d in dates for clock in ("", " 0:05", " 23:59:59", " 24:00", " 12:60", "T01:30:00")]
    t = D.clean_text(F.col("t"))
    read = spark.createDataFrame(texts, "t string").select("t", D.parse_timestamp(F.col("t")).alias("ts"), D._pattern_family(t)["ts"].alias("by_tokens"))
    assert read.where("not (ts <=> by_tokens)").collect() == []
    assert read.where("ts is not null").count() == 36
