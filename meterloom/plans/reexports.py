"""One current series per meter from overlapping exports, the latest upload first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.functions.readings import ROUNDED_TYPE, round_reading
from meterloom.functions.text import meter_key
from meterloom.operators import series as S
from meterloom.plans.tables import parse_long_lines, read_table


def current_series(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``meter_id, ts, step_seconds, file_id, value``: each moment as its latest upload has it.

    An upload covers the time from its first grid instant to one step after its
    last. Where several do, the one received last decides which instants there
    are and what was read. Missing values come from the next earlier upload of the
    same step that has one, else from the meter's last value at that step.

    Uploads are compared per meter and day: each day holds the list of uploads
    that cover it, so long histories of a meter are spread over many tasks.
    """
    keys = ["meter_id"]
    rank = F.struct("received_at", "file_id").alias("rank")
    uploads = files.select("file_id", meter_key(F.col("meter_id")).alias("meter_id"), rank)
    sums = S.durable(S.sum_duplicate_timestamps(lines, ["file_id"]))
    bounds = S.durable(S.modal_step_bounds(S.reading_gaps(sums, ["file_id"]), ["file_id"]).join(uploads, "file_id"))
    # A missing step equals another, so it stands as 0 in joins.
    step = F.coalesce("step_seconds", F.lit(0)).alias("step")
    grid = S.time_grid(bounds, ["file_id"])
    n_steps = F.floor(S.seconds_between(F.col("first_ts"), F.col("last_ts")) / F.greatest(F.coalesce("step_seconds", F.lit(1)), F.lit(1)))
    last = F.timestamp_add("SECOND", n_steps * F.coalesce("step_seconds", F.lit(0)), F.col("first_ts"))
    # Up to, not including, one step after the last instant; a lone timestamp covers its second.
    end = F.timestamp_add("SECOND", F.greatest(F.coalesce("step_seconds", F.lit(1)), F.lit(1)), last)
    spans = bounds.select(*keys, "rank", "first_ts", end.alias("end"))
    final_bucket = S.time_bucket(F.timestamp_add("SECOND", F.lit(-1), F.col("end")))
    covers = spans.withColumn("bucket", F.explode(F.sequence(S.time_bucket(F.col("first_ts")), final_bucket))).groupBy(
        *keys, "bucket"
    ).agg(F.collect_list(F.struct("rank", "first_ts", "end")).alias("_covers"))
    placed = grid.join(bounds.select("file_id", *keys, "rank", step), "file_id").join(covers, [*keys, "bucket"])
    later = F.exists("_covers", lambda c: (c["rank"] > F.col("rank")) & (c["first_ts"] <= F.col("ts")) & (c["end"] > F.col("ts")))
    current = placed.where(~later).select(*keys, "bucket", "ts", "step", "file_id", "rank")
    known = sums.where("value is not null").join(bounds.select("file_id", *keys, F.col("rank").alias("_from"), step), "file_id")
    known = known.select(*keys, "bucket", "ts", "step", "_from", "value")
    usable = F.when(F.col("_from") <= F.col("rank"), F.col("_from"))
    valued = current.join(known, [*keys, "bucket", "ts", "step"], "left").groupBy(*keys, "bucket", "ts", "step", "file_id").agg(
        round_reading(F.max_by("value", usable)).alias("value")
    )
    filled = S.forward_fill(valued, [*keys, "step"], ["ts"])
    return filled.select(
        *keys, "ts", F.when(F.col("step") > 0, F.col("step")).alias("step_seconds"), "file_id", F.col("filled").cast(ROUNDED_TYPE).alias("value")
    )


def current_meter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each meter's current series: later uploads replace earlier ones, which fill their gaps."""
    lines = parse_long_lines(read_table(spark, tables_dir, "reexport_readings"))
    return current_series(lines, read_table(spark, tables_dir, "reexport_files"))
