"""Repair of wide-layout exports (a line per day, a cell per interval).

Every function takes ``(spark, tables_dir)``: the folder that holds the
``day_rows`` and ``export_files`` tables.  The full repair runs per file:
drop empty columns and rows, select the reading records, read the dates, keep
lines of the modal width, cut them to the slots of the day, sum repeated
days, lay the days on a calendar, round, fill empty days from the day before
and empty slots from the slot to their left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.dates import compact_date, parse_date
from meterloom.functions.readings import ROUNDED_TYPE
from meterloom.functions.text import meter_key
from meterloom.operators import days as D
from meterloom.plans.tables import read_table, write_table

# Cell positions picked by the registered column-selection query: the date
# first, then a swap, a repeat and a position past the end of most lines.
DEFAULT_POSITIONS = (1, 0, 2, 2, 400)


# Lines with at least one filled cell, in plain SQL.
NON_EMPTY_LINES_SQL = """
SELECT row_id, file_id FROM day_rows
WHERE len(list_filter(cells, lambda x: x IS NOT NULL)) > 0
"""

# The registered column selection in plain SQL (lists count from 1 there).
PICKED_CELLS_SQL = """
SELECT row_id, [cells[2], cells[1], cells[3], cells[3], cells[401]] AS cells FROM day_rows
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "day_rows").select("row_id", "file_id", "meter_id", "line_no", "cells")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files")


def _wide_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _files(spark, tables_dir).where(F.col("layout") == "wide").select("file_id", "meter_id", "record_type")


def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.annotate_lines(_lines(spark, tables_dir), _files(spark, tables_dir), ["file_id"])


def _repair(spark: SparkSession, tables_dir: str, slots: int | None = None) -> D.DayRepair:
    return D.repair_days(_lines(spark, tables_dir), _files(spark, tables_dir), ["file_id"], slots)


def repair_day_rows_frames(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Repair raw wide lines of the given files into tagged day rows."""
    lines = lines.select("row_id", "file_id", "meter_id", "line_no", "cells")
    return D.day_output(D.repair_days(lines, files, ["file_id"]), files)


def repair_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete, tagged row per wide file and calendar day."""
    return D.day_output(_repair(spark, tables_dir), _files(spark, tables_dir))


def repair_day_rows_fixed_slots(spark: SparkSession, tables_dir: str, slots: int = 48) -> DataFrame:
    """As :func:`repair_day_rows`, with every file cut to ``slots`` cells per day."""
    return D.day_output(_repair(spark, tables_dir, slots), _files(spark, tables_dir))


def repair_day_rows_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per meter, slots per day and calendar day, pooling the meter's wide files.

    Each file is prepared alone (columns, records, dates, modal width, cut);
    the prepared lines of all files of a meter with the same slots per day are
    then summed, calendared and filled together.
    """
    lines = _lines(spark, tables_dir)
    annotated = D.annotate_lines(lines, _files(spark, tables_dir), ["file_id"])
    _, trimmed = D.prepare_lines(annotated, ["file_id"], others=("meter_id",))
    pooled = trimmed.withColumn("meter_id", meter_key(F.col("meter_id")))
    keys = ["meter_id", "slots"]
    geometry = pooled.select(*keys).distinct()
    rep = D.repair_prepared(pooled, geometry, keys)
    return rep.filled.select(
        "meter_id", "slots", compact_date(F.col("day")).alias("day"),
        F.col("filled").cast(f"array<{ROUNDED_TYPE}>").alias("cells"),
    )


def day_repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repaired wide file: day range, interval minutes, slots, missing days and slots, rows."""
    rep = _repair(spark, tables_dir)
    per = rep.filled.groupBy("file_id").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days")
    )
    return (
        per.join(rep.geometry.select("file_id", "step_minutes", "slots"), "file_id")
        .join(D.missing_day_counts(rep), "file_id")
        .select("file_id", "first_day", "last_day", "step_minutes", "slots", "n_missing_days", "n_empty_slots", "n_days")
    )


def day_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per wide file: lines, empty lines, foreign records, undated lines, odd widths, repeated days."""
    annotated = _annotated(spark, tables_dir)
    geometry, trimmed = D.prepare_lines(annotated, ["file_id"])
    per = annotated.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(~F.col("content")).alias("n_empty_lines"),
        F.count_if(F.col("content") & ~F.col("selected")).alias("n_other_records"),
        F.count_if(F.col("selected") & F.col("day").isNull()).alias("n_undated"),
        F.count_if(F.col("selected") & F.col("day").isNotNull()).alias("_dated"),
    )
    kept = trimmed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_kept"), F.count_distinct("day").alias("_days")
    )
    return per.join(kept, "file_id", "left").select(
        "file_id",
        "n_lines",
        "n_empty_lines",
        "n_other_records",
        "n_undated",
        (F.col("_dated") - F.coalesce(F.col("_kept"), F.lit(0))).alias("n_off_width"),
        (F.coalesce(F.col("_kept"), F.lit(0)) - F.coalesce(F.col("_days"), F.lit(0))).alias("n_repeated_days"),
    )


def drop_empty_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every wide line with the positions that are empty throughout its file removed."""
    return D.drop_empty_columns(_lines(spark, tables_dir), ["file_id"]).select("row_id", "cells")


def drop_empty_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide lines with at least one non-NULL cell."""
    return D.drop_empty_rows(_lines(spark, tables_dir)).select("row_id", "file_id")


def _selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _annotated(spark, tables_dir).where(F.col("selected"))


def filter_record_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading lines of wide files, record-type cell removed."""
    return _selected(spark, tables_dir).select("row_id", "file_id", "cells")


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date of every selected wide line, read from its mixed-format first cell."""
    return _selected(spark, tables_dir).select("row_id", "day")


def compact_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-digit, year-first date text of every dated wide line."""
    dated = _selected(spark, tables_dir).where(F.col("day").isNotNull())
    return dated.select("row_id", compact_date(F.col("day")).alias("day_text"))


def row_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled cells after the date of every dated wide line."""
    dated = _selected(spark, tables_dir).where(F.col("day").isNotNull())
    return dated.select("row_id", "file_id", F.col("width").cast("int"))


def modal_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most common line width per wide file, ties to the largest."""
    dated = _selected(spark, tables_dir).where(F.col("day").isNotNull())
    return D.modal_width(dated.select("file_id", "width"), ["file_id"]).select("file_id", F.col("width").cast("int"))


def slot_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval minutes and slots per day of each wide file."""
    geometry, _ = D.prepare_lines(_annotated(spark, tables_dir), ["file_id"])
    return geometry.select("file_id", F.col("width").cast("int"), "step_minutes", "slots")


def keep_modal_width(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated wide lines whose width equals their file's modal width."""
    dated = _selected(spark, tables_dir).where(F.col("day").isNotNull())
    modal = D.modal_width(dated.select("file_id", "width"), ["file_id"]).withColumnRenamed("width", "_modal")
    return dated.join(modal, "file_id").where(F.col("width") == F.col("_modal")).select("row_id", "file_id")


def trim_trailing_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept wide lines cut to their file's slots per day, cells still text."""
    _, trimmed = D.prepare_lines(_annotated(spark, tables_dir), ["file_id"])
    return trimmed.select("row_id", "file_id", "slots_text")


def sum_duplicate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per wide file and day, repeated days added slot by slot."""
    return _repair(spark, tables_dir).sums.select("file_id", "day", "cells")


def day_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.day_bounds(_repair(spark, tables_dir).sums, ["file_id"])


def day_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.day_calendar(D.day_bounds(_repair(spark, tables_dir).sums, ["file_id"]), ["file_id"])


def align_to_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _repair(spark, tables_dir).aligned.select("file_id", "day", "cells", "present")


def count_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.missing_day_counts(_repair(spark, tables_dir))


def flag_empty_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    rounded = _repair(spark, tables_dir).filled
    return rounded.select("file_id", "day", D.is_empty_day(F.col("rounded")).alias("is_empty"))


def fill_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with empty days copied from the latest earlier non-empty day."""
    rep = _repair(spark, tables_dir)
    rounded = rep.aligned.withColumn("cells", D.round_cells(F.col("cells")))
    return D.fill_missing_days(rounded, ["file_id"]).select("file_id", "day", "cells")


def fill_within_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days with empty slots filled from the slot to their left; days without any reading so far stay as they are."""
    days = fill_missing_days(spark, tables_dir)
    return days.select("file_id", "day", D.fill_within_day(F.col("cells")).cast(f"array<{ROUNDED_TYPE}>").alias("cells"))


def tag_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repair_day_rows(spark, tables_dir)


def unparsed_day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected wide lines without a readable date, written to their own table and read back."""
    bad = _selected(spark, tables_dir).where(F.col("day").isNull())
    return write_table(spark, bad.select("row_id", "file_id", "line_no", "raw_date"), "unparsed_day_rows")


def pick_cells(cells, positions) -> "F.Column":
    """One element per listed 0-based position: the cell there, NULL past the end."""
    return F.array(*[F.get(cells, F.lit(p)) for p in positions]).cast("array<string>")


def pick_cells_by_position(
    spark: SparkSession, tables_dir: str, positions: tuple[int, ...] = DEFAULT_POSITIONS
) -> DataFrame:
    """Every wide line's cells picked, reordered or repeated by position."""
    return _lines(spark, tables_dir).select("row_id", pick_cells(F.col("cells"), positions).alias("cells"))


def day_headers(files: DataFrame, lines: DataFrame, geometry: DataFrame) -> DataFrame:
    """``file_id, header`` of each repaired output: 'filter', the date's name, and a name per slot.

    ``files`` holds ``file_id, header, record_type``. Names are those of the
    columns kept; slots beyond them are numbered.
    """
    names = F.transform(F.col("live"), lambda i: F.get(F.col("header"), i))
    names = F.when(F.col("record_type").isNotNull(), D.after_first(names)).otherwise(names)
    slot = F.transform(F.sequence(F.lit(1), F.col("slots")), lambda i: F.coalesce(F.get(F.col("names"), i), i.cast("string")))
    return (
        files.join(D.live_positions(lines, ["file_id"]), "file_id")
        .join(geometry.select("file_id", "slots"), "file_id")
        .select("file_id", "slots", names.alias("names"))
        .select("file_id", F.concat(F.array(F.lit("filter"), F.get(F.col("names"), 0)), slot).alias("header"))
    )
