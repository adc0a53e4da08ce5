"""Column expressions for raw reading text: missing cells, exact decimals, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.functions.text import strip

# Cell texts that mean "no reading": the empty string plus the default
# missing-value tokens of the common CSV readers, matched exactly as written.
MISSING_TOKENS = (
    "",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Exact type of a parsed reading: 18 integer digits, 10 decimal places.
READING_TYPE = "decimal(28,10)"
# Type of a summed reading.
SUM_TYPE = "decimal(38,10)"
# Type of a rounded, published reading.
ROUNDED_TYPE = "decimal(28,4)"


def is_missing(c: Column) -> Column:
    """True when the raw cell is NULL, empty or a missing-value token."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def to_reading(c: Column) -> Column:
    """Raw reading text as an exact decimal; NULL when missing, junk or too large.

    Plain and exponent forms are accepted with surrounding white space;
    thousands separators, 'inf', 'NaN' and suffixed numbers are junk.
    """
    return F.when(~is_missing(c), strip(c).try_cast(READING_TYPE))


def round_reading(c: Column, scale: int = 4) -> Column:
    """Round half to even on the exact decimal and publish as ``decimal(28,4)``."""
    return F.bround(c, scale).try_cast(f"decimal(28,{scale})")


def summed_reading(value: Column, missing: Column, blank_as_zero: bool = True) -> Column:
    """Aggregate for one timestamp (or slot): the exact sum of its numeric values.

    A group whose cells are all missing sums to 0 when ``blank_as_zero``
    (otherwise NULL, so that it is filled later); a group holding only junk
    is NULL.
    """
    all_missing = F.count_if(~missing) == 0
    total = F.sum(value).cast(SUM_TYPE)
    if blank_as_zero:
        return F.when(all_missing, F.lit(0).cast(SUM_TYPE)).otherwise(total)
    return F.when(all_missing, F.lit(None).cast(SUM_TYPE)).otherwise(total)
