"""The long-layout repair against the plain-Python version, on made-up lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterloom.operators import series as S
from meterloom.plans import long
from meterloom.plans.long import repair_long_frames
from tests import brute

# Made-up export lines: (file_id, timestamp text, reading text).
LINES = [
    # file 1: 30-minute cadence, a repeated identical line, a conflicting
    # repeat, a gap of two intervals, junk, blanks and a late line.
    (1, "2024-01-01 00:00:00", "1.5"),
    (1, "2024-01-01 00:30:00", "2"),
    (1, "2024-01-01 00:30:00", "2"),
    (1, "2024-01-01 01:00:00", "ERR"),
    (1, "2024-01-01 02:30:00", "NA"),
    (1, "2024-01-01 03:00:00", "0.00005"),
    (1, "2024-01-01 03:00:00", "0.00010"),
    (1, "2024-01-01 03:10:00", "9"),
    (1, "2024-01-01 03:30:00", "1e-3"),
    (1, "2024-01-01 04:00:00", None),
    (1, "2024-01-01 04:00:00", "junk"),
    (1, "2024-01-01 04:30:00", " 3.25 "),
    (1, None, "7"),
    (1, "2024-01-01 01:30:00", "-4"),
    # file 2: a single timestamp.
    (2, "2024-03-05 10:00:00", "5"),
    # file 3: starts with junk, so the first grid values stay NULL.
    (3, "2024-02-01 00:00:00", "#VALUE!"),
    (3, "2024-02-01 01:00:00", "1,234.5"),
    (3, "2024-02-01 02:00:00", "8"),
    (3, "2024-02-01 04:00:00", "inf"),
    # file 4: mixed cadence where the 5-minute stretch loses the vote.
    (4, "2024-05-01 00:00:00", "1"),
    (4, "2024-05-01 00:05:00", "1"),
    (4, "2024-05-01 00:10:00", "1"),
    (4, "2024-05-01 01:00:00", "2"),
    (4, "2024-05-01 02:00:00", "3"),
    (4, "2024-05-01 03:00:00", "4"),
    (4, "2024-05-01 04:00:00", "5"),
    (4, "2024-05-01 06:00:00", "6"),
]


def _frames(spark, header=("Datetime", "kWh")):
    rows = [(i, fid, "M1", i + 2, ts, v, None) for i, (fid, ts, v) in enumerate(LINES)]
    lines = spark.createDataFrame(
        rows, "row_id bigint, file_id bigint, meter_id string, line_no int, datetime string, value string, extra string"
    )
    files = spark.createDataFrame(
        [(f, "long", list(header)) for f in (1, 2, 3, 4)], "file_id bigint, layout string, header array<string>"
    )
    return lines, files


def test_repair_long_matches_plain_python(spark):
    lines, files = _frames(spark)
    got = {(r.file_id, r.ts): r.value for r in repair_long_frames(lines, files).collect()}
    assert got == brute.repair_long(LINES)


def test_wrong_width_files_give_no_rows(spark):
    lines, files = _frames(spark, header=("Datetime", "kWh", "flag"))
    assert repair_long_frames(lines, files).count() == 0


def test_a_busy_day_is_dealt_into_ranges(spark, tmp_path):
    """Made-up lines of one file, most at the same instant; only every fifth has a reading."""
    rows = [(i, 1, i % 4000, f"2024-01-01 0{i // 4000}:00:00", None if i % 5 else str(i)) for i in range(12000)]
    spark.createDataFrame(rows, "row_id long, file_id long, line_no int, datetime string, value string").repartition(6).write.parquet(
        str(tmp_path / "long_readings.parquet")
    )
    got = {r.row_id: r.position for r in long.sort_by_time(spark, str(tmp_path)).collect()}
    assert got == {i: i + 1 for i in range(12000)}
    filled = {r.row_id: int(r.value) for r in long.forward_fill(spark, str(tmp_path)).collect()}
    assert filled == {i: i // 5 * 5 for i in range(12000)}
    lines = spark.createDataFrame([(r[0], 1, r[2]) for r in rows], "row_id long, file_id long, line_no int")
    sizes = S.in_ranges(lines, ["file_id"], ["line_no", "row_id"]).groupBy("bucket").count().collect()
    assert len(sizes) >= 4 and max(r["count"] for r in sizes) < 6000


def test_readings_are_dealt_out_once_and_never_joined(spark):
    """However small the tables look, no series goes to every task or through the driver."""
    rep = long.repair_long_files(long.parse_long_lines(_frames(spark)[0]))
    for df in (rep.gaps, rep.aligned):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Join" not in plan
    off = {r.file_id: (r.n_off_grid, r.value_lost) for r in S.off_grid_report(rep).collect()}
    assert off == {1: (1, 9), 2: (0, 0), 3: (1, 0), 4: (5, 20)}


@pytest.mark.parametrize("query", [long.sort_by_time, long.forward_fill])
def test_times_are_read_before_ranges_are_sought(spark, tmp_path, monkeypatch, query):
    """Lines are dealt into ranges in two passes, which must not read each time text again."""
    rows = [(1, 1, 2, "1/1/2024 0:30", "1"), (2, 1, 3, "no time", "2"), (3, 1, 4, "1/1/2024 0:00", "3")]
    spark.createDataFrame(rows, "row_id long, file_id long, line_no int, datetime string, value string").write.parquet(
        str(tmp_path / "long_readings.parquet")
    )
    plans, deal = [], S.in_ranges

    def dealt(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return deal(df, *args)

    monkeypatch.setattr(S, "in_ranges", dealt)
    assert {r.row_id for r in query(spark, str(tmp_path)).collect()} == {1, 3}
    assert len(plans) == 1 and "datetime" not in plans[0]


def test_instants_are_made_between_readings(spark):
    """Readings before, off and on a grid of 6 hours that crosses days without any; nothing is grouped to match them."""
    sums = spark.sql(
        """SELECT 1 AS file_id, ts, value FROM VALUES (TIMESTAMP_NTZ'2024-01-01 05:00:00', 1), (TIMESTAMP_NTZ'2024-01-01 06:00:00', 2),
        (TIMESTAMP_NTZ'2024-01-01 13:00:00', 3), (TIMESTAMP_NTZ'2024-01-03 12:00:00', NULL), (TIMESTAMP_NTZ'2024-01-03 18:00:00', 4),
        (TIMESTAMP_NTZ'2024-01-03 20:00:00', 5) AS t(ts, value)"""
    ).withColumn("value", F.col("value").cast("decimal(38,10)"))
    bounds = spark.sql(
        "SELECT 1 AS file_id, 21600L AS step_seconds, TIMESTAMP_NTZ'2024-01-01 06:00:00' AS first_ts, TIMESTAMP_NTZ'2024-01-03 18:00:00' AS last_ts"
    )
    aligned = S.align_to_grid(bounds, S.with_bucket(sums), ["file_id"])
    assert "Aggregate" not in aligned._jdf.queryExecution().optimizedPlan().toString()
    got = [(r.ts.day, r.ts.hour, r.value, r.present) for r in aligned.orderBy("ts").collect()]
    read = {(1, 6): (2, True), (3, 12): (None, True), (3, 18): (4, True)}
    instants = [(1, 6), (1, 12), (1, 18), (2, 0), (2, 6), (2, 12), (2, 18), (3, 0), (3, 6), (3, 12), (3, 18)]
    assert got == [(*at, *read.get(at, (None, False))) for at in instants]


def test_gaps_are_found_in_one_pass(spark):
    """Made-up timestamps that cross midnight and skip days, and a lone one."""
    texts = {1: ["01 23:00", "02 01:00", "02 02:00", "05 02:00"], 2: ["01 10:00"], 3: ["01 10:00", "03 10:00"]}
    rows = [(f, f"2024-01-{t}:00") for f, times in texts.items() for t in times]
    sums = S.with_bucket(spark.createDataFrame(rows, "file_id int, t string").select("file_id", F.col("t").cast("timestamp_ntz").alias("ts")))
    gaps = S.reading_gaps(sums, ["file_id"])
    got = [(r.file_id, r.gap_seconds) for r in gaps.orderBy("file_id", "ts").collect()]
    assert got == [(1, 7200), (1, 7200), (1, 3600), (1, 259200), (2, None), (3, 172800), (3, 172800)]
    assert gaps._jdf.queryExecution().optimizedPlan().toString().count("lag(ts#") == 1


@pytest.mark.parametrize("job", [long.export_quality_summary, long.duplicate_timestamp_audit])
def test_reports_read_each_timestamp_once(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("struct(shape, ") == 1
