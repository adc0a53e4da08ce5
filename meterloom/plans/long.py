"""Repair of long-layout exports (a timestamp and a reading per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions import dates as D
from meterloom.functions.readings import is_missing, round_reading, summed_reading, to_reading
from meterloom.functions.text import meter_key
from meterloom.operators import series as S
from meterloom.plans.tables import files_with_columns, parse_long_lines, read_table, write_table


def long_lines(
    spark: SparkSession, tables_dir: str, rule: str = "exact", keep_all: bool = False
) -> DataFrame:
    """Parsed lines of the long files whose header has two names (``rule`` 'exact')
    or at least two (``rule`` 'at_least'); every long line when ``keep_all``."""
    lines = read_table(spark, tables_dir, "long_readings")
    if not keep_all:
        files = read_table(spark, tables_dir, "export_files")
        lines = lines.join(files_with_columns(files, "long", rule, 2), "file_id", "left_semi")
    return parse_long_lines(lines)


def repair_long_frames(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Repair raw long lines of the given files; only two-column files are repaired."""
    kept = lines.join(files_with_columns(files, "long", "exact", 2), "file_id", "left_semi")
    return repair_long_files(parse_long_lines(kept)).result()


def repair_long_files(
    lines: DataFrame, keys: list[str] | None = None, blank_as_zero: bool = True
) -> S.SeriesRepair:
    """Repair parsed long lines, one series per ``keys`` (default: per file)."""
    return S.repair_series(lines, keys or ["file_id"], blank_as_zero=blank_as_zero)


def repair_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each two-column long export as a regular, gap-free series at its dominant cadence."""
    return repair_long_files(long_lines(spark, tables_dir)).result()


def repair_long_narrowed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`repair_long`, but wider exports are narrowed to their first two columns."""
    return repair_long_files(long_lines(spark, tables_dir, rule="at_least")).result()


def repair_long_blank_as_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`repair_long`, with all-blank timestamps filled instead of read as zero."""
    return repair_long_files(long_lines(spark, tables_dir), blank_as_zero=False).result()


def repair_long_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One regular series per meter, pooling all its two-column long exports."""
    lines = long_lines(spark, tables_dir).withColumn("meter_id", meter_key(F.col("meter_id")))
    return repair_long_files(lines, ["meter_id"]).result()


def long_repair_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repaired long file: output range, cadence, grid size, missing and filled intervals."""
    return S.repair_report(repair_long_files(long_lines(spark, tables_dir)))


def off_grid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repaired long file: readings dropped for lying off the grid, and their total."""
    return S.off_grid_report(repair_long_files(long_lines(spark, tables_dir)))


def _all_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return long_lines(spark, tables_dir, keep_all=True)


def _readable_long(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Long lines with a readable time. They are stored first, so that each text is read
    once: the filter and the search for ranges would read it again."""
    lines = _all_long(spark, tables_dir).select("row_id", "file_id", "line_no", "ts", *columns)
    return S.durable(lines).where(F.col("ts").isNotNull())


def normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long line's timestamp text read as a timestamp (serials included)."""
    lines = read_table(spark, tables_dir, "long_readings").select("row_id", "datetime")
    return D.with_timestamp(lines, "datetime", "ts").select("row_id", "ts")


def dayfirst_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long line's timestamp text read by the patterns only, numbers not serials."""
    lines = read_table(spark, tables_dir, "long_readings").select("row_id", "datetime")
    return D.with_timestamp(lines, "datetime", "ts", serials=False).select("row_id", "ts")


def serial_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long line's timestamp text read as a serial day number (day zero 1899-12-31)."""
    lines = read_table(spark, tables_dir, "long_readings")
    return lines.select("row_id", D.serial_timestamp(F.col("datetime")).alias("ts"))


def serial_timestamps_spreadsheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serial day numbers read with the spreadsheet's own day zero, 1899-12-30."""
    lines = read_table(spark, tables_dir, "long_readings")
    return lines.select(
        "row_id", D.serial_timestamp(F.col("datetime"), D.SPREADSHEET_DAY_ZERO).alias("ts")
    )


def coerce_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long line's reading as an exact decimal, with missing cells flagged."""
    lines = read_table(spark, tables_dir, "long_readings")
    return lines.select(
        "row_id", to_reading(F.col("value")).alias("value"), is_missing(F.col("value")).alias("missing")
    )


def round_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every long line's reading rounded half to even to four places."""
    lines = read_table(spark, tables_dir, "long_readings")
    return lines.select("row_id", round_reading(to_reading(F.col("value"))).alias("value"))


def sum_duplicate_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reading per long file and timestamp, repeated timestamps added."""
    sums = S.sum_duplicate_timestamps(_all_long(spark, tables_dir), ["file_id"])
    return sums.select("file_id", "ts", "value", "n_lines")


def _gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.reading_gaps(S.sum_duplicate_timestamps(_all_long(spark, tables_dir), ["file_id"]), ["file_id"])


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from each distinct timestamp's predecessor, per long file."""
    return _gaps(spark, tables_dir).select("file_id", "ts", "gap_seconds")


def modal_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each long file's cadence: its most frequent gap, ties to the smallest."""
    return S.modal_step_bounds(_gaps(spark, tables_dir), ["file_id"]).select("file_id", "step_seconds")


def modal_step_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each long file's cadence and the first and last timestamps at that cadence."""
    return S.modal_step_bounds(_gaps(spark, tables_dir), ["file_id"])


def _all_repair(spark: SparkSession, tables_dir: str) -> S.SeriesRepair:
    return repair_long_files(_all_long(spark, tables_dir))


def time_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every expected interval timestamp of each long file."""
    return _all_repair(spark, tables_dir).grid.select("file_id", "ts")


def align_to_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each long file's summed readings attached to its grid, absent instants marked."""
    return _all_repair(spark, tables_dir).aligned.select("file_id", "ts", "value", "present")


def count_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid instants without any reading, per long file."""
    aligned = _all_repair(spark, tables_dir).aligned
    return aligned.groupBy("file_id").agg(F.count_if(~F.col("present")).alias("n_missing"))


def cadence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per long file: cadence, bounds and how much of the series sits at the cadence."""
    return S.cadence_profile(_all_repair(spark, tables_dir))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable long line with a missing reading replaced by the last earlier one."""
    lines = _readable_long(spark, tables_dir, "value")
    lines = S.in_ranges(lines, ["file_id"], ["ts", "line_no"])
    filled = S.forward_fill(lines, ["file_id"], ["ts", "line_no"], value="value", out="filled")
    return filled.select("row_id", "ts", F.col("filled").alias("value"))


def sort_by_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable long lines numbered in time order within their file."""
    lines = _readable_long(spark, tables_dir)
    lines = S.in_ranges(lines, ["file_id"], ["ts", "line_no"])
    ranked = S.number_in_order(lines, ["file_id"], ["ts", "line_no"])
    return ranked.select("row_id", "file_id", "ts", "position")


def unparsed_long_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long lines whose timestamp cannot be read, kept for inspection."""
    lines = read_table(spark, tables_dir, "long_readings")
    parsed = D.with_timestamp(lines, "datetime", "ts")
    bad = parsed.where(F.col("ts").isNull()).select("row_id", "file_id", "line_no", "datetime", "value")
    return write_table(spark, bad, "unparsed_long_rows")


def duplicate_timestamp_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps shared by several lines of a file: line count, distinct raw values, sum."""
    raw = D.with_timestamp(read_table(spark, tables_dir, "long_readings"), "datetime", "ts")
    lines = raw.select(
        "file_id",
        "ts",
        F.col("value").alias("raw"),
        to_reading(F.col("value")).alias("value"),
        is_missing(F.col("value")).alias("missing"),
    )
    per = lines.groupBy("file_id", "ts").agg(
        F.count("ts").alias("n_lines"),  # 0 where unreadable; a filter on ``ts`` would read each text again
        (F.count_distinct("raw") + F.max(F.col("raw").isNull().cast("int"))).alias("n_distinct_raw"),
        summed_reading(F.col("value"), F.col("missing")).alias("value"),
    )
    return per.where(F.col("n_lines") >= 2).select(
        "file_id", "ts", "n_lines", F.col("n_distinct_raw").cast("long"), "value"
    )


def date_format_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per long file and timestamp format family, the number of lines that use it."""
    lines = read_table(spark, tables_dir, "long_readings").select("file_id", "datetime")
    lines = D.with_timestamp(lines, "datetime", "ts", family="family")
    return (
        lines.groupBy("file_id", "family")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def export_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per long file: lines, unreadable times, missing and junk readings, repeats."""
    lines = read_table(spark, tables_dir, "long_readings").select("file_id", "datetime", "value")
    missing = is_missing(F.col("value"))
    read = D.with_timestamp(lines, "datetime", "ts").select(
        "file_id", "ts", missing.alias("missing"), (~missing & to_reading(F.col("value")).isNull()).alias("junk")
    )
    # Counted per timestamp first, so that each text is read once for all counts.
    per_ts = read.groupBy("file_id", "ts").agg(
        F.count(F.lit(1)).alias("_n"), F.count("ts").alias("_n_ts"),
        F.count_if("missing").alias("_missing"), F.count_if("junk").alias("_junk"),
    )
    per_file = per_ts.groupBy("file_id").agg(
        F.sum("_n").alias("n_lines"),
        F.sum(F.col("_n") - F.col("_n_ts")).alias("n_unparsed_ts"),
        F.sum("_missing").alias("n_missing_values"),
        F.sum("_junk").alias("n_junk_values"),
        F.count_if(F.col("_n_ts") > 1).alias("n_duplicate_ts"),
    )
    pairs = lines.groupBy("file_id", "datetime", "value").agg(F.count(F.lit(1)).alias("_n")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("_pairs")
    )
    return per_file.join(pairs, "file_id", "left").select(
        "file_id",
        "n_lines",
        "n_unparsed_ts",
        "n_missing_values",
        "n_junk_values",
        (F.col("n_lines") - F.col("_pairs")).alias("n_repeated_lines"),
        "n_duplicate_ts",
    )


def split_date_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable long timestamps rendered as separate ISO date and time texts."""
    lines = read_table(spark, tables_dir, "long_readings").select("row_id", "datetime")
    parsed = D.with_timestamp(lines, "datetime", "ts")
    return parsed.where(F.col("ts").isNotNull()).select(
        "row_id", D.date_text(F.col("ts")).alias("date"), D.time_text(F.col("ts")).alias("time")
    )
