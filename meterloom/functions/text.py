"""Text helpers for file names, meter identifiers and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Appended to the base name of every repaired output.
OUTPUT_SUFFIX = " - edited.csv"


def strip(c: Column) -> Column:
    """Text without surrounding white space."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def output_name(path: Column) -> Column:
    """Base name cut before its first '.', plus ' - edited.csv'."""
    return F.concat(F.substring_index(base_name(path), ".", 1), F.lit(OUTPUT_SUFFIX))


def meter_key(meter_id: Column) -> Column:
    """Meter identifier with surrounding white space removed and letters upper-cased."""
    return F.upper(strip(meter_id))


def csv_field(c: Column) -> Column:
    """One CSV field: NULL as empty, quoted when it holds a comma, quote, line break or edge space."""
    t = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
    needs = t.rlike(r'[",\r\n]|^\s|\s$')
    return F.when(t.isNull(), F.lit("")).when(needs, quoted).otherwise(t)


def csv_line(fields: Column) -> Column:
    """Join an array of fields into one CSV line."""
    return F.array_join(F.transform(fields, csv_field), ",", "")
