"""Tables made from many uploads of a meter: unified readings, revisions, running totals, current series, time zones."""

from __future__ import annotations

import tempfile
from collections import defaultdict
from datetime import timedelta

import pytest

from meterloom.operators import series as S
from meterloom.plans import  reexports
from meterloom.plans.tables import parse_long_lines, read_table
from tests.brute import rounded


def test_the_latest_upload_owns_each_moment(spark, tables_dir):
    files = {r.file_id: (r.meter_id.strip().upper(), (r.received_at, r.file_id)) for r in read_table(spark, tables_dir, "reexport_files").collect()}
    lines = parse_long_lines(read_table(spark, tables_dir, "reexport_readings"))
    sums, uploads = defaultdict(dict), defaultdict(list)
    by_file = S.sum_duplicate_timestamps(lines, ["file_id"])
    for r in by_file.collect():
        sums[r.file_id][r.ts] = r.value
    for r in S.modal_step_bounds(S.reading_gaps(by_file, ["file_id"]), ["file_id"]).collect():
        meter, rank = files[r.file_id]
        length = timedelta(seconds=r.step_seconds or 1)
        grid = [r.first_ts + k * length for k in range((r.last_ts - r.first_ts) // length + 1)]
        uploads[meter].append((rank, r.file_id, r.step_seconds, grid, grid[-1] + length))
    want = set()
    for meter, own in uploads.items():
        own.sort(reverse=True)
        rows = []
        for k, (_, f, step, grid, _) in enumerate(own):
            for t in grid:
                if not any(later[3][0] <= t < later[4] for later in own[:k]):
                    known = [sums[o[1]].get(t) for o in own[k:] if o[2] == step]
                    rows.append((t, step, f, rounded(next((v for v in known if v is not None), None))))
        last = {}
        for t, step, f, value in sorted(rows, key=lambda r: r[0]):
            last[step] = value if value is not None else last.get(step)
            want.add((meter, t, step, f, last[step]))
    got = [tuple(r) for r in reexports.current_meter_readings(spark, tables_dir).collect()]
    assert len(got) == len(want) and set(got) == want
