"""Operators on long series: one reading per (series keys, timestamp).

A series is identified by ``keys`` (for example ``["file_id"]`` or
``["meter_id"]``).  A single series can be very large, so no operator here
sends a whole series through one task: ordered work (previous timestamp,
forward fill, numbering) runs per *time bucket* of a series, and a small
per-bucket summary carries state across bucket borders.  The summary has one
row per series and bucket, so its size follows the time span, not the
number of readings.

Columns used: ``ts`` (``timestamp_ntz``), ``value`` (exact decimal),
``missing`` (raw cell was empty), and ``bucket`` (a time-bucket number).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.functions.readings import ROUNDED_TYPE, SUM_TYPE, round_reading, summed_reading
from meterloom.session import new_work_dir

# Width of the time buckets that ordered work is split into.
BUCKET_SECONDS = 86400

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds(ts: Column) -> Column:
    """Seconds from 1970-01-01 of a ``timestamp_ntz``, with no time-zone shift."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH), ts)


def time_bucket(ts: Column, bucket_seconds: int = BUCKET_SECONDS) -> Column:
    """Number of the fixed-width time bucket that holds ``ts``."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def with_bucket(df: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    return df.withColumn("bucket", time_bucket(F.col("ts"), bucket_seconds))


def seconds_between(a: Column, b: Column) -> Column:
    return F.timestamp_diff("SECOND", a, b)


def durable(df: DataFrame) -> DataFrame:
    """``df`` stored as a Parquet table in the shared folder and read back.

    It is computed once, however many later steps read it, and survives the
    loss of an executor.
    """
    path = new_work_dir(df.sparkSession, "series")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sum_duplicate_timestamps(
    lines: DataFrame,
    keys: list[str],
    blank_as_zero: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """One row per series and distinct timestamp, readings added exactly.

    Lines without a timestamp are left out.  Identical repeated lines each
    count.  A timestamp whose cells are all missing sums to 0 (to NULL when
    ``blank_as_zero`` is false); one holding only junk sums to NULL.
    Output: ``keys, bucket, ts, value decimal(38,10), n_lines``.
    """
    # Each task sums its own lines first, so what is shuffled is bounded by the
    # distinct timestamps.  Unreadable lines are dropped by a condition on an
    # aggregate: a filter on ``ts`` itself would be pushed below the projection
    # and make every row parse its timestamp text again.
    sums = lines.groupBy(*keys, "ts").agg(
        summed_reading(F.col("value"), F.col("missing"), blank_as_zero).alias("value"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count("ts").alias("_n_ts"),
    )
    return sums.where(F.col("_n_ts") > 0).select(
        *keys, time_bucket(F.col("ts"), bucket_seconds).alias("bucket"), "ts", "value", "n_lines"
    )


def reading_gaps(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``gap_seconds``: time since the previous distinct timestamp of the series.

    The earliest timestamp takes the gap of the second earliest; a series
    with a single timestamp has a NULL gap.  Input needs ``keys, bucket, ts``.
    """
    at = [*keys, "bucket"]
    # Each bucket gets one timestamp of another: the last before it or, where the
    # series begins, the next after it. So all gaps are found in one pass.
    days = Window.partitionBy(*keys).orderBy("bucket")
    ends = sums.groupBy(*at).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    nearest = F.coalesce(F.lag("_last").over(days), F.lead("_first").over(days))
    others = ends.select(*at, nearest.alias("ts"), F.lit(True).alias("_other")).where("ts is not null")
    w = Window.partitionBy(*at).orderBy("ts")
    before, after = F.lag("ts").over(w), F.lead("ts").over(w)
    gap = F.coalesce(seconds_between(before, F.col("ts")), seconds_between(F.col("ts"), after))
    rows = sums.unionByName(others, allowMissingColumns=True).withColumn("gap_seconds", gap)
    return rows.where("_other is null").drop("_other")


def with_next(sums: DataFrame, keys: list[str], out: str) -> DataFrame:
    """Add ``out``: the next distinct timestamp of the series, NULL for the last."""
    later = Window.partitionBy(*keys).orderBy("bucket")
    firsts = sums.groupBy(*keys, "bucket").agg(F.min("ts").alias("_first"))
    carry = firsts.select(*keys, "bucket", F.lead("_first").over(later).alias("_carry"))
    own = sums.withColumn("_own", F.lead("ts").over(Window.partitionBy(*keys, "bucket").orderBy("ts")))
    return own.join(carry.hint("merge"), [*keys, "bucket"], "left").withColumn(out, F.coalesce("_own", "_carry")).drop("_own", "_carry")


def gap_votes(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """Per series and gap: how many timestamps have it, and the first and last of them."""
    return gaps.groupBy(*keys, "gap_seconds").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def modal_step_bounds(gaps: DataFrame, keys: list[str]) -> DataFrame:
    """Per series: the most frequent gap (ties to the smallest) and the first and
    last timestamps whose gap equals it.

    Computed from the small per-gap vote table, so the readings are never
    joined back to a per-series value.  A single-timestamp series has a NULL
    step and both bounds at its timestamp.
    """
    votes = gap_votes(gaps, keys)
    best = F.max_by(
        F.struct("gap_seconds", "first_ts", "last_ts"),
        F.struct(F.col("n"), -F.col("gap_seconds")),
    )
    return (
        votes.groupBy(*keys)
        .agg(best.alias("_b"))
        .select(
            *keys,
            F.col("_b.gap_seconds").alias("step_seconds"),
            F.col("_b.first_ts").alias("first_ts"),
            F.col("_b.last_ts").alias("last_ts"),
        )
    )


def time_grid(
    bounds: DataFrame, keys: list[str], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Every instant ``first_ts + n * step_seconds`` up to ``last_ts``, per series.

    The grid is generated bucket by bucket: first one small row per series
    and time bucket, spread over the cluster, then the instants of each
    bucket.  A long, fine grid therefore never materialises in one task.
    A NULL step gives the single instant ``first_ts``.
    Output: ``keys, bucket, ts``, partitioned by ``keys, bucket``.
    """
    return (
        grid_buckets(bounds, keys, bucket_seconds)
        .repartition(*keys, "bucket")
        .withColumn("_n", F.explode(F.sequence("_n0", "_n1")))
        .select(
            *keys,
            "bucket",
            F.timestamp_add("SECOND", F.col("_n") * F.col("_step"), F.col("first_ts")).alias("ts"),
        )
    )


def grid_buckets(bounds: DataFrame, keys: list[str], bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """The time buckets that hold grid instants, and which: ``keys, bucket, first_ts, _step, _n0, _n1``."""
    step = F.col("step_seconds")
    span = seconds_between(F.col("first_ts"), F.col("last_ts"))
    n_last = F.when(step.isNull() | (step <= 0), F.lit(0)).otherwise(F.floor(span / step))
    b = bounds.select(
        *keys,
        "first_ts",
        F.when(step > 0, step).otherwise(F.lit(1)).cast("long").alias("_step"),
        n_last.cast("long").alias("_n_last"),
    )
    b = b.withColumn("_first_s", epoch_seconds(F.col("first_ts")))
    b = b.withColumn("_last_s", F.col("_first_s") + F.col("_n_last") * F.col("_step"))
    b = b.withColumn(
        "bucket",
        F.explode(
            F.sequence(
                F.floor(F.col("_first_s") / bucket_seconds).cast("long"),
                F.floor(F.col("_last_s") / bucket_seconds).cast("long"),
            )
        ),
    )
    lo = F.greatest(F.col("_first_s"), F.col("bucket") * bucket_seconds)
    hi = F.least(F.col("_last_s"), (F.col("bucket") + 1) * bucket_seconds - 1)
    n0 = F.ceil((lo - F.col("_first_s")) / F.col("_step")).cast("long")
    n1 = F.floor((hi - F.col("_first_s")) / F.col("_step")).cast("long")
    return b.select(*keys, "bucket", "first_ts", "_step", n0.alias("_n0"), n1.alias("_n1")).where(
        F.col("_n0") <= F.col("_n1")
    )


def match_grid(grid: DataFrame, sums: DataFrame, keys: list[str]) -> DataFrame:
    """Every instant of the grid or the sums: ``keys, bucket, ts, value, present, on_grid``.

    ``present`` is true when a sum exists at the instant, even a NULL sum. Both
    sides are dealt out by bucket together, so later per-bucket windows need no
    further shuffle.
    """
    at = [*keys, "bucket", "ts"]
    value = F.lit(None).cast(sums.schema["value"].dataType).alias("value")
    instants = grid.select(*at, value, F.lit(False).alias("present"), F.lit(True).alias("on_grid"))
    read = sums.select(*at, "value", F.lit(True).alias("present"), F.lit(False).alias("on_grid"))
    return instants.union(read).repartition(*keys, "bucket").groupBy(*at).agg(
        F.max("value").alias("value"), F.max("present").alias("present"), F.max("on_grid").alias("on_grid")
    )


def align_to_grid(
    bounds: DataFrame, sums: DataFrame, keys: list[str], bucket_seconds: int = BUCKET_SECONDS
) -> DataFrame:
    """Attach the summed reading at exactly each grid instant; off-grid sums are lost.

    Only the readings are sorted, with one row ahead of each bucket that holds its
    part of the grid. Each row then yields the instants from its own up to the next
    row's, so that instants are made where they stand and need not be matched.
    Output: ``keys, bucket, ts, value, present, rounded`` and ``_local``, the last
    ``rounded`` that isn't NULL up to the instant within its bucket.
    """
    at = [*keys, "bucket"]
    part = F.struct("first_ts", "_step", "_n0", "_n1")
    parts = grid_buckets(bounds, keys, bucket_seconds).select(*at, part.alias("_part"))
    rows = parts.unionByName(sums.select(*at, "ts", "value"), allowMissingColumns=True)
    in_order = Window.partitionBy(*at).orderBy("ts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The row without a timestamp comes first.
    rows = rows.withColumn("_part", F.first("_part").over(so_far)).where("_part is not null").select(*at, "ts", "value", "_part.*")
    rows = rows.withColumn("_after", seconds_between(F.col("first_ts"), F.col("ts")))
    rows = rows.select(
        "*",
        F.expr("if(ts is null, _n0, greatest(_n0, least(_n1 + 1, (_after + _step - 1) div _step)))").alias("_own"),
        F.expr("ts is not null and _after % _step = 0 and _after div _step between _n0 and _n1").alias("_on_grid"),
    )
    rows = rows.withColumn("rounded", F.when(F.col("_on_grid"), round_reading(F.col("value"))))
    rows = rows.withColumns({
        "_next": F.coalesce(F.lead("_own").over(in_order), F.col("_n1") + 1),
        "_local": F.last("rounded", ignorenulls=True).over(so_far),
    })
    own = F.col("_on_grid") & (F.col("_n") == F.col("_own"))
    return (
        rows.where("_own < _next")
        .withColumn("_n", F.explode(F.sequence(F.col("_own"), F.col("_next") - 1)))
        .select(
            *at,
            F.timestamp_add("SECOND", F.col("_n") * F.col("_step"), F.col("first_ts")).alias("ts"),
            F.when(own, F.col("value")).alias("value"),
            own.alias("present"),
            F.when(own, F.col("rounded")).alias("rounded"),
            "_local",
        )
    )


def forward_fill(
    df: DataFrame, keys: list[str], order: list[str], value: str = "value", out: str = "filled"
) -> DataFrame:
    """Add ``out``: ``value``, or the last non-NULL value earlier in the series.

    Rows are ordered by ``order`` inside each series; values before the first
    non-NULL one stay NULL.  Runs per ``keys, bucket`` window, with each
    bucket's last value carried into later buckets through a small summary.
    """
    w = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = durable(df.withColumn("_local", F.last(value, ignorenulls=True).over(w)))
    return _from_earlier_buckets(local, keys, order, value, out)


def _from_earlier_buckets(local: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Turn ``_local`` into ``out``: where it is NULL, the last non-NULL ``value`` of earlier buckets."""
    last_in_bucket = local.groupBy(*keys, "bucket").agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_lb")
    )
    wb = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        *keys, "bucket", F.last("_lb", ignorenulls=True).over(wb).alias(out)
    )
    # Only rows without an earlier value in their own bucket look into other buckets.
    found = local.where(F.col("_local").isNotNull()).withColumn(out, F.col("_local"))
    open_rows = local.where(F.col("_local").isNull()).join(carry.hint("merge"), [*keys, "bucket"], "left")
    return found.unionByName(open_rows).drop("_local")


def previous_value(df: DataFrame, keys: list[str], order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` of the series before each row, not its own."""
    w = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = durable(df.withColumn("_local", F.last(value, ignorenulls=True).over(w)))
    return _from_earlier_buckets(local, keys, order, value, out)


def number_in_order(
    df: DataFrame, keys: list[str], order: list[str], out: str = "position", counted: Column | None = None
) -> DataFrame:
    """Add ``out``: the 1-based rank of each row in its series by ``order``.

    With ``counted``, only rows for which it is true are counted: each row gets
    the number of those up to and including itself.
    """
    one = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    w = Window.partitionBy(*keys, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_rn", F.sum(one).over(w))
    counts = df.groupBy(*keys, "bucket").agg(F.sum(one).alias("_n"))
    wb = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, "bucket", F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets.hint("merge"), [*keys, "bucket"], "left")
        .withColumn(out, (F.col("_rn") + F.col("_offset")).cast("long"))
        .drop("_rn", "_offset")
    )


def in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Set ``bucket`` to a range of rows in the order of the keys and ``order``.

    Spark samples the rows to find ranges of about equal size, so a busy day, or
    even a single instant, of one series is spread over many tasks. The ranges
    are kept in the shared folder, because a second look at the same plan could
    cut them differently.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return durable(df.repartitionByRange(ranges, *keys, *order).withColumn("bucket", F.spark_partition_id().cast("long")))


@dataclass
class SeriesRepair:
    """The stages of one long-series repair, kept so reports can reuse them."""

    keys: list[str]
    sums: DataFrame
    gaps: DataFrame
    bounds: DataFrame
    grid: DataFrame
    aligned: DataFrame

    @cached_property
    def filled(self) -> DataFrame:
        """The aligned readings with the last valid one carried forward, made on first use."""
        return _from_earlier_buckets(durable(self.aligned), self.keys, ["ts"], "rounded", "filled")

    def result(self) -> DataFrame:
        """``keys, ts, value decimal(28,4)``: the regular, filled series."""
        return self.filled.select(*self.keys, "ts", F.col("filled").cast(ROUNDED_TYPE).alias("value"))


def repair_series(
    lines: DataFrame,
    keys: list[str],
    blank_as_zero: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> SeriesRepair:
    """Turn parsed lines (``keys, ts, value, missing``) into regular, gap-free series.

    Duplicates are summed; the cadence is the most frequent gap; the grid
    runs from the first to the last timestamp at that cadence; each grid
    instant takes its rounded sum, or the last earlier non-NULL value.
    Readings off the grid are dropped, not moved.
    """
    return repair_sums(sum_duplicate_timestamps(lines, keys, blank_as_zero, bucket_seconds), keys, bucket_seconds)


def repair_sums(sums: DataFrame, keys: list[str], bucket_seconds: int = BUCKET_SECONDS) -> SeriesRepair:
    """As :func:`repair_series`, from readings that are already one per timestamp."""
    # The sums feed the cadence, the grid and the alignment; storing them
    # parses and aggregates the lines once.
    sums = durable(sums)
    gaps = reading_gaps(sums, keys)
    bounds = modal_step_bounds(gaps, keys)
    grid = time_grid(bounds, keys, bucket_seconds)
    aligned = align_to_grid(bounds, sums, keys, bucket_seconds)
    return SeriesRepair(keys, sums, gaps, bounds, grid, aligned)


def repair_report(rep: SeriesRepair) -> DataFrame:
    """Per series: output range, cadence in minutes, grid size, missing and filled instants."""
    k = rep.keys
    per = rep.filled.groupBy(*k).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~F.col("present")).alias("n_missing"),
        F.count_if(F.col("rounded").isNull() & F.col("filled").isNotNull()).alias("n_filled"),
    )
    steps = rep.bounds.select(*k, (F.col("step_seconds") / F.lit(60.0)).alias("step_minutes"))
    return per.join(steps, k, "left").select(
        *k, "first_ts", "last_ts", "step_minutes", "n_rows", "n_missing", "n_filled"
    )


def off_grid_report(rep: SeriesRepair) -> DataFrame:
    """Per repaired series: summed timestamps that are not grid instants, and their total."""
    k = rep.keys
    off = match_grid(rep.grid, rep.sums, k).where("not on_grid")
    per = off.groupBy(*k).agg(
        F.count(F.lit(1)).alias("n_off_grid"),
        F.sum("value").cast(SUM_TYPE).alias("value_lost"),
    )
    return (
        rep.bounds.select(*k)
        .join(per, k, "left")
        .select(
            *k,
            F.coalesce(F.col("n_off_grid"), F.lit(0)).cast("long").alias("n_off_grid"),
            F.coalesce(F.col("value_lost"), F.lit(0).cast(SUM_TYPE)).alias("value_lost"),
        )
    )


def cadence_profile(rep: SeriesRepair) -> DataFrame:
    """Per series: cadence, bounds, distinct timestamps and the share at the cadence."""
    k = rep.keys
    votes = gap_votes(rep.gaps, k)
    totals = votes.groupBy(*k).agg(F.sum("n").cast("long").alias("n_timestamps"))
    on_step = (
        votes.join(rep.bounds.select(*k, "step_seconds"), k)
        .where(F.col("gap_seconds").eqNullSafe(F.col("step_seconds")))
        .select(*k, F.col("n").cast("long").alias("n_on_step"))
    )
    return (
        rep.bounds.join(totals, k)
        .join(on_step, k, "left")
        .select(
            *k,
            "step_seconds",
            "first_ts",
            "last_ts",
            "n_timestamps",
            F.coalesce("n_on_step", F.lit(0)).cast("long").alias("n_on_step"),
            (F.coalesce("n_on_step", F.lit(0)) / F.col("n_timestamps")).cast("double").alias(
                "share_on_step"
            ),
        )
    )
