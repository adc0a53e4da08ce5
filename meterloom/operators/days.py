"""Operators on wide rows: one line per day, one cell per interval.

Lines carry ``row_id``, the series ``keys`` (``file_id`` by default) and
``cells array<string>``.  Work on cells stays inside native array functions
(``transform``, ``filter``, ``aggregate``), so no Python runs per row.

Grouping is by series and day.  The widest group any operator builds is one
series' calendar, one row per day of its date span, which is bounded by the
span and not by the number of lines; sums over repeated days are computed per
(series, day, slot) with map-side partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.dates import compact_date, parse_date
from meterloom.functions.readings import (
    ROUNDED_TYPE,
    SUM_TYPE,
    is_missing,
    round_reading,
    summed_reading,
    to_reading,
)
from meterloom.operators.series import durable

# Tag of repaired rows of files that have no record-type column.
DEFAULT_TAG = "300"
# Minutes in a day; a line's width divides it into intervals.
MINUTES_PER_DAY = 1440
# Widths at or above this give intervals shorter than half a minute: no geometry.
MAX_WIDTH = 2 * MINUTES_PER_DAY


def after_first(cells: Column) -> Column:
    """The cells after the first (the date cell)."""
    return F.filter(cells, lambda x, i: i > 0)


def filled_positions(cells: Column) -> Column:
    """0-based positions of the non-NULL entries of an array."""
    return F.filter(F.transform(cells, lambda x, i: F.when(x.isNotNull(), i)), lambda p: p.isNotNull())


def live_positions(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: the sorted cell positions that are non-NULL in at least one line.

    Each line contributes only its filled positions, and the partial
    ``collect_set`` keeps at most one entry per position and series in every
    task, so the shuffle carries no more than (series x width) values.
    """
    pos = lines.select(*keys, F.explode(filled_positions(F.col("cells"))).alias("pos"))
    return pos.groupBy(*keys).agg(F.array_sort(F.collect_set("pos")).alias("live"))


def drop_empty_columns(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, in every line, only the cell positions that are live in its series.

    Positions beyond a line's own length are left out, not padded.
    """
    live = live_positions(lines, keys)
    kept = F.transform(
        F.filter(F.col("live"), lambda i: i < F.size("cells")), lambda i: F.get(F.col("cells"), i)
    )
    return (
        lines.join(live, keys, "left")
        .withColumn("cells", F.coalesce(kept, F.array().cast("array<string>")))
        .drop("live")
    )


def has_content(cells: Column) -> Column:
    """True when at least one cell is not NULL."""
    return F.coalesce(F.exists(cells, lambda x: x.isNotNull()), F.lit(False))


def drop_empty_rows(lines: DataFrame) -> DataFrame:
    return lines.where(has_content(F.col("cells")))


def record_match(cells: Column, record_type: Column) -> Column:
    """True for lines that pass the record filter: no record type, or a first
    cell equal to it exactly."""
    return record_type.isNull() | F.coalesce(F.get(cells, 0) == record_type, F.lit(False))


def with_day(lines: DataFrame) -> DataFrame:
    """Add ``raw_date`` (the first cell) and ``day`` (its date, or NULL)."""
    first = F.get(F.col("cells"), 0)
    return lines.withColumn("raw_date", first).withColumn("day", parse_date(first))


def row_width(cells: Column) -> Column:
    """Non-NULL cells after the date cell; junk and flags count."""
    return F.size(F.filter(after_first(cells), lambda x: x.isNotNull()))


def modal_width(widths: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: the most common line width, ties to the largest."""
    votes = widths.groupBy(*keys, "width").agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy(*keys).agg(
        F.max_by("width", F.struct("n", "width")).alias("width")
    )


def slot_geometry(modal: DataFrame, keys: list[str], slots: int | None = None) -> DataFrame:
    """Add ``step_minutes`` (1440 / width, half to even) and ``slots`` (1440 /
    step, rounded down) for widths 1 to 2879; other widths give no row.

    With ``slots`` given, every series takes that number of slots instead.
    """
    w = F.col("width")
    step = F.bround(F.lit(MINUTES_PER_DAY).cast("decimal(10,0)") / w, 0).cast("int")
    n = F.floor(F.lit(MINUTES_PER_DAY) / F.col("step_minutes")).cast("int")
    geo = modal.where((w >= 1) & (w < MAX_WIDTH)).withColumn("step_minutes", step)
    return geo.withColumn("slots", F.lit(slots).cast("int") if slots is not None else n)


def trim_cells(cells: Column, slots: Column) -> Column:
    """The cells after the date, at most ``slots`` of them, by position."""
    return F.slice(after_first(cells), 1, slots)


def sum_duplicate_days(trimmed: DataFrame, keys: list[str]) -> DataFrame:
    """One row per series and day, slots added across the day's lines.

    Input: ``keys, day, slots_text array<string>``.  An entry is 0 when the
    cell is missing in every line that has the position, the exact sum of its
    numbers otherwise, NULL when none is a number.  Each task adds up its own
    lines first, so what is shuffled is bounded by the slots of distinct days.
    """
    exploded = trimmed.select(*keys, "day", F.posexplode("slots_text").alias("pos", "raw"))
    per_slot = exploded.groupBy(*keys, "day", "pos").agg(
        summed_reading(to_reading(F.col("raw")), is_missing(F.col("raw"))).alias("v")
    )
    return slots_to_days(per_slot, keys)


def slots_to_days(per_slot: DataFrame, keys: list[str]) -> DataFrame:
    """Gather ``keys, day, pos, v`` into one row per series and day, cells in order."""
    return per_slot.groupBy(*keys, "day").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "v"))), lambda s: s["v"]).alias("cells")
    )


def day_bounds(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def day_calendar(bounds: DataFrame, keys: list[str]) -> DataFrame:
    """Every date from ``first_day`` to ``last_day`` inclusive, per series."""
    return bounds.select(*keys, F.explode(F.sequence("first_day", "last_day")).alias("day"))


def align_to_calendar(calendar: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Each calendar day with its summed cells (NULL when absent) and ``present``.

    Calendar and sums are unioned and grouped per (series, day) after one
    hash partitioning by series, which the day-ordered windows that follow
    reuse without another shuffle.
    """
    cal = calendar.select(*keys, "day", F.lit(None).cast(f"array<{SUM_TYPE}>").alias("cells"), F.lit(False).alias("present"))
    got = sums.select(*keys, "day", F.col("cells").cast(f"array<{SUM_TYPE}>"), F.lit(True).alias("present"))
    both = cal.unionByName(got).repartition(*keys)
    return both.groupBy(*keys, "day").agg(
        F.first("cells", ignorenulls=True).alias("cells"), F.max("present").alias("present")
    )


def is_empty_day(cells: Column) -> Column:
    """True when the day holds no number: NULL cells, no entries, or all NULL."""
    return cells.isNull() | F.forall(cells, lambda x: x.isNull())


def round_cells(cells: Column) -> Column:
    return F.transform(cells, lambda x: round_reading(x)).cast(f"array<{ROUNDED_TYPE}>")


def fill_missing_days(aligned: DataFrame, keys: list[str], cells: str = "cells") -> DataFrame:
    """Give each empty day the cells of the latest earlier non-empty day.

    A run of empty days at the start of a calendar stays as it is.
    """
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    empty = is_empty_day(F.col(cells))
    carried = F.last(F.when(~empty, F.col(cells)), ignorenulls=True).over(w)
    return aligned.withColumn(cells, F.when(empty, F.coalesce(carried, F.col(cells))).otherwise(F.col(cells)))


def fill_within_day(cells: Column) -> Column:
    """Each NULL entry takes the nearest non-NULL entry to its left; leading NULLs stay."""
    start = F.array().cast(f"array<{ROUNDED_TYPE}>")
    return F.aggregate(
        cells, start, lambda acc, x: F.array_append(acc, F.coalesce(x, F.try_element_at(acc, F.lit(-1))))
    )


def tag(record_type: Column) -> Column:
    """The record type as text, or the default tag 300."""
    return F.coalesce(record_type.cast("string"), F.lit(DEFAULT_TAG))


@dataclass
class DayRepair:
    """The stages of a wide-row repair, kept so that reports can reuse them."""

    keys: list[str]
    annotated: DataFrame
    geometry: DataFrame
    trimmed: DataFrame
    sums: DataFrame
    aligned: DataFrame
    filled: DataFrame


def annotate_lines(lines: DataFrame, record_types: DataFrame, keys: list[str]) -> DataFrame:
    """Each line with the flags of every preparation step.

    Adds ``content`` (not all NULL), ``selected`` (passes the record filter),
    ``day``, ``raw_date`` and ``width``, and replaces ``cells`` by the live,
    record-filtered cells.  Nothing is removed yet, so the quality report and
    the repair read the same table.
    """
    compact = drop_empty_columns(lines, keys)
    rt = record_types.select("file_id", "record_type")
    joined = compact.join(rt, "file_id", "left")
    content = has_content(F.col("cells"))
    selected = content & record_match(F.col("cells"), F.col("record_type"))
    cells = F.when(F.col("record_type").isNotNull(), after_first(F.col("cells"))).otherwise(F.col("cells"))
    df = joined.select(
        "*", content.alias("content"), selected.alias("selected")
    ).withColumn("cells", F.when(F.col("selected"), cells).otherwise(F.col("cells")))
    first = F.when(F.col("selected"), F.get(F.col("cells"), 0))
    return df.select(
        "*",
        first.alias("raw_date"),
        parse_date(first).alias("day"),
        F.when(F.col("selected"), row_width(F.col("cells"))).alias("width"),
    )


def prepare_lines(
    annotated: DataFrame, keys: list[str], slots: int | None = None, others: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Dated lines of the modal width, cut to their series' slots.

    Returns ``(geometry, trimmed)``: per series ``width, step_minutes, slots``,
    and per kept line ``row_id, keys, others, day, slots, slots_text``.
    """
    dated = annotated.where(F.col("selected") & F.col("day").isNotNull())
    modal = modal_width(dated.select(*keys, "width"), keys)
    geometry = slot_geometry(modal, keys, slots)
    kept = dated.join(geometry.withColumnRenamed("width", "_modal"), keys).where(
        F.col("width") == F.col("_modal")
    )
    trimmed = kept.select(
        "row_id", *keys, *others, "day", "slots", trim_cells(F.col("cells"), F.col("slots")).alias("slots_text")
    )
    return geometry, trimmed


def repair_prepared(trimmed: DataFrame, geometry: DataFrame, keys: list[str], annotated=None) -> DayRepair:
    """Sum, calendar, round and fill prepared lines, one series per ``keys``."""
    return repair_day_sums(sum_duplicate_days(trimmed, keys), keys, geometry, trimmed, annotated)


def repair_day_sums(sums: DataFrame, keys: list[str], geometry=None, trimmed=None, annotated=None) -> DayRepair:
    """As :func:`repair_prepared`, from days that are already one row per series and date."""
    # The sums feed the bounds, the alignment and the reports; checkpointing
    # them runs the preparation (empty columns, modal width, cut) only once.
    sums = durable(sums)
    calendar = day_calendar(day_bounds(sums, keys), keys)
    aligned = align_to_calendar(calendar, sums, keys)
    rounded = aligned.withColumn("rounded", round_cells(F.col("cells")))
    days = fill_missing_days(rounded.withColumn("filled", F.col("rounded")), keys, "filled")
    # Absent days before the first reading have an entry per slot like all others.
    slots = F.max(F.size("filled")).over(Window.partitionBy(*keys))
    blank = F.array_repeat(F.lit(None).cast(ROUNDED_TYPE), slots)
    filled = days.withColumn("filled", fill_within_day(F.coalesce("filled", blank)))
    return DayRepair(keys, annotated, geometry, trimmed, sums, aligned, filled)


def repair_days(
    lines: DataFrame, record_types: DataFrame, keys: list[str] | None = None, slots: int | None = None
) -> DayRepair:
    """Repair raw wide lines into one complete row per series and calendar day."""
    keys = keys or ["file_id"]
    annotated = annotate_lines(lines, record_types, keys)
    geometry, trimmed = prepare_lines(annotated, keys, slots)
    return repair_prepared(trimmed, geometry, keys, annotated)


def missing_day_counts(rep: DayRepair) -> DataFrame:
    """Per series: calendar days without a line, and slots never holding a number."""
    k = rep.keys
    missing = rep.aligned.groupBy(*k).agg(F.count_if(~F.col("present")).alias("n_missing_days"))
    pos = rep.sums.select(*k, F.explode(filled_positions(F.col("cells"))).alias("pos"))
    read = pos.distinct().join(rep.geometry.select(*k, "slots"), k).where(
        F.col("pos") < F.col("slots")
    ).groupBy(*k).agg(F.count(F.lit(1)).alias("n_read"))
    return (
        missing.join(rep.geometry.select(*k, "slots"), k)
        .join(read, k, "left")
        .select(
            *k,
            F.col("n_missing_days").cast("long"),
            (F.col("slots") - F.coalesce(F.col("n_read"), F.lit(0))).cast("long").alias("n_empty_slots"),
        )
    )


def day_output(rep: DayRepair, record_types: DataFrame) -> DataFrame:
    """``file_id, filter, day 'yyyyMMdd', cells``: the tagged repaired rows."""
    rt = record_types.select("file_id", "record_type")
    return rep.filled.join(rt, "file_id", "left").select(
        "file_id",
        tag(F.col("record_type")).alias("filter"),
        compact_date(F.col("day")).alias("day"),
        F.col("filled").cast(f"array<{ROUNDED_TYPE}>").alias("cells"),
    )
