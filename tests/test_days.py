"""The wide-layout repair against the plain-Python version, on made-up lines."""

from __future__ import annotations

from meterloom.plans.days import repair_day_rows_frames
from tests import brute

N = None
# Made-up wide lines, four slots a day (6-hour intervals).  File 1 has a
# record-type column, foreign records, an always-empty spare column, a
# footer, a repeated day, an all-junk day, missing days, a short line and
# blank cells.  File 2 has no record type and is out of date order.
FILE_1 = [
    ["100", "meter details", N, N, N, N, N],
    ["300", "2024-01-01", "1", "2", "3", "4", N],
    ["300", "2024-01-02", "1", N, "3", "4", N],
    ["300", "2024-01-02", "1", "1", "NA", "1", N],
    ["300", "2024-01-03", "1", "2", "3", N, N],
    ["300", "2024-01-05", "ERR", "x", "-", "#VALUE!", N],
    ["300", "2024-01-07", "0.00005", "2", "3", "4", N],
    ["400", "", N, N, N, N, N],
    [N, N, N, N, N, N, N],
    ["300", "Total", "9", "9", "9", "9", N],
    ["900", N, N, N, N, N, N],
]
FILE_2 = [
    ["2024-03-03", "5", "6", "7", "8"],
    ["2024-03-01", N, "2", N, "4"],
    ["2024-03-02", "1", "2", "3", "4"],
    ["2024-02-28", "1", "2", "3", "4"],
]
# File 3: the modal width is 0 (no readings), so no rows.
FILE_3 = [["2024-01-01", N, N], ["2024-01-02", N, N]]
RECORD_TYPES = {1: "300", 2: None, 3: None}


def _frames(spark):
    lines, rows = [], []
    for fid, file_lines in ((1, FILE_1), (2, FILE_2), (3, FILE_3)):
        for cells in file_lines:
            lines.append((fid, cells))
            rows.append((len(rows), fid, f"M{fid}", len(rows) + 2, cells))
    df = spark.createDataFrame(rows, "row_id bigint, file_id bigint, meter_id string, line_no int, cells array<string>")
    files = spark.createDataFrame(
        [(f, "wide", rt) for f, rt in RECORD_TYPES.items()], "file_id bigint, layout string, record_type string"
    )
    return lines, df, files


def test_repair_day_rows_matches_plain_python(spark):
    lines, df, files = _frames(spark)
    got = {(r.file_id, r.day): (r.filter, r.cells) for r in repair_day_rows_frames(df, files).collect()}
    want = brute.repair_days(lines, RECORD_TYPES)
    assert got == want
    assert (1, "20240104") in got and got[(1, "20240104")] == got[(1, "20240103")]
    assert not any(k[0] == 3 for k in got)
