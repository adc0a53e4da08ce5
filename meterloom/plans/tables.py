"""Readers for the upload tables: one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.dates import with_timestamp
from meterloom.functions.readings import is_missing, to_reading
from meterloom.session import configure, new_work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame."""
    configure(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def files_with_columns(files: DataFrame, layout: str, rule: str = "exact", n: int = 2) -> DataFrame:
    """``file_id`` of the files of a layout whose header passes the column-count rule.

    ``rule`` is 'exact' (exactly ``n`` names) or 'at_least' (``n`` or more).
    """
    width = F.size("header")
    ok = width == n if rule == "exact" else width >= n
    return files.where((F.col("layout") == layout) & ok).select("file_id")


def parse_long_lines(lines: DataFrame, ts_text: str = "datetime") -> DataFrame:
    """Add ``ts``, ``value`` and ``missing`` to raw long-layout lines."""
    parsed = with_timestamp(lines, ts_text, "ts")
    return parsed.select(
        "*",
        to_reading(F.col("value")).alias("_value"),
        is_missing(F.col("value")).alias("missing"),
    ).drop("value").withColumnRenamed("_value", "value")


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    Used for quarantine tables that must outlive the job, and to cut the
    lineage of a result that later stages read more than once.
    """
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
