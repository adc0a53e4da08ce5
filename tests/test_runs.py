"""Incremental runs, written wide outputs and reports per meter."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from meterloom.operators import series as S


def test_a_hot_meter_is_summed_before_the_shuffle(spark):
    lines = spark.range(200_000).select(
        F.lit(1).alias("file_id"), F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, cast(id % 10 as int) * 30)").alias("ts"),
        F.lit(1).cast("decimal(38,10)").alias("value"), F.lit(False).alias("missing"),
    )
    sums = S.sum_duplicate_timestamps(lines, ["file_id"])
    assert {(r.n_lines, int(r.value)) for r in sums.collect()} == {(20_000, 20_000)}
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("partial_sum") > plan.rindex("Exchange")  # the plan prints consumers first
