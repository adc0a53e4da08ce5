"""Reading text to exact decimals, on made-up cells."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterloom.functions.readings import is_missing, round_reading, to_reading

CELLS = [
    ("1.5", Decimal("1.5"), False),
    (" 2.25 ", Decimal("2.25"), False),
    ("1e-3", Decimal("0.001"), False),
    ("-0", Decimal("0"), False),
    ("NA", None, True),
    ("", None, True),
    ("#N/A", None, True),
    (None, None, True),
    ("na", None, False),
    ("ERR", None, False),
    ("1,234.5", None, False),
    ("inf", None, False),
    ("1" * 19, None, False),
]


@pytest.mark.parametrize("text,value,missing", CELLS)
def test_coerce(spark, text, value, missing):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(to_reading(F.col("t")).alias("v"), is_missing(F.col("t")).alias("m")).first()
    assert (row.v, row.m) == (value, missing)


def test_round_half_even(spark):
    df = spark.createDataFrame([("0.00005",), ("0.00015",), ("-2.71825",)], "t string")
    got = [r.v for r in df.select(round_reading(to_reading(F.col("t"))).alias("v")).collect()]
    assert got == [Decimal("0.0000"), Decimal("0.0002"), Decimal("-2.7182")]
