"""Plain-Python versions of the repairs, written for clarity, not speed.

The tests run the Spark jobs and these side by side on small made-up lines
and compare the results row for row.  Timestamps here are ISO text only; the
mixed-format readers are tested on their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

MISSING = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
Q4 = Decimal("0.0001")


def missing(raw):
    return raw is None or raw in MISSING


def number(raw):
    if missing(raw):
        return None
    t = raw.strip()
    if not t or any(c not in "0123456789+-.eE" for c in t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return d if d.is_finite() and abs(d) < Decimal(10) ** 18 else None


def rounded(d):
    return None if d is None else d.quantize(Q4, rounding=ROUND_HALF_EVEN)


def summed(raws):
    if all(missing(r) for r in raws):
        return Decimal(0)
    nums = [n for n in (number(r) for r in raws) if n is not None]
    return sum(nums, Decimal(0)) if nums else None


def repair_long(lines):
    """``lines``: (file_id, iso_ts or None, raw value).  Returns {(file_id, ts): value}."""
    per_file = defaultdict(lambda: defaultdict(list))
    for fid, ts, raw in lines:
        if ts is not None:
            per_file[fid][datetime.fromisoformat(ts)].append(raw)
    out = {}
    for fid, by_ts in per_file.items():
        sums = {t: summed(r) for t, r in by_ts.items()}
        times = sorted(sums)
        gaps = [None] + [(b - a).total_seconds() for a, b in zip(times, times[1:])]
        if len(times) > 1:
            gaps[0] = gaps[1]
        if len(times) == 1:
            step, first, last = None, times[0], times[0]
        else:
            votes = Counter(gaps)
            best = max(votes.values())
            step = min(g for g, n in votes.items() if n == best)
            at = [t for t, g in zip(times, gaps) if g == step]
            first, last = at[0], at[-1]
        grid = [first]
        if step:
            t = first + timedelta(seconds=step)
            while t <= last:
                grid.append(t)
                t += timedelta(seconds=step)
        prev = None
        for t in grid:
            v = rounded(sums.get(t))
            if v is None:
                v = prev
            prev = v
            out[(fid, t)] = v
    return out


def repair_days(lines, record_types):
    """``lines``: (file_id, cells) with ISO dates in the date cell.
    Returns {(file_id, 'yyyyMMdd'): (filter, cells)}."""
    by_file = defaultdict(list)
    for fid, cells in lines:
        by_file[fid].append(list(cells))
    out = {}
    for fid, rows in by_file.items():
        live = sorted({i for r in rows for i, c in enumerate(r) if c is not None})
        rows = [[r[i] for i in live if i < len(r)] for r in rows]
        rows = [r for r in rows if any(c is not None for c in r)]
        rt = record_types.get(fid)
        if rt is not None:
            rows = [r[1:] for r in rows if r and r[0] == rt]
        dated = []
        for r in rows:
            try:
                d = date.fromisoformat(r[0].strip()) if r and r[0] else None
            except ValueError:
                d = None
            if d is not None:
                dated.append((d, r[1:]))
        if not dated:
            continue
        widths = Counter(sum(c is not None for c in rest) for _, rest in dated)
        best = max(widths.values())
        width = max(w for w, n in widths.items() if n == best)
        if not 1 <= width < 2880:
            continue
        step = int((Decimal(1440) / Decimal(width)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN))
        slots = 1440 // step
        per_day = defaultdict(list)
        for d, rest in dated:
            if sum(c is not None for c in rest) == width:
                per_day[d].append(rest[:slots])
        if not per_day:
            continue
        sums = {}
        for d, day_rows in per_day.items():
            n = max(len(r) for r in day_rows)
            sums[d] = [rounded(summed([r[p] for r in day_rows if p < len(r)])) for p in range(n)]
        first, last = min(sums), max(sums)
        prev_full = None
        d = first
        while d <= last:
            cells = sums.get(d)
            empty = cells is None or all(c is None for c in cells)
            if empty and prev_full is not None:
                cells = list(prev_full)
            elif not empty:
                prev_full = cells
            if cells is not None:
                filled, left = [], None
                for c in cells:
                    left = c if c is not None else left
                    filled.append(left)
                cells = filled
            out[(fid, d.strftime("%Y%m%d"))] = (rt if rt is not None else "300", cells)
            d += timedelta(days=1)
    return out
