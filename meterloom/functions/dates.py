"""Column expressions that read mixed-format timestamp and date text.

Every expression here is built from native Spark functions, so parsing stays
inside whole-stage code generation and never calls Python per row.  Results
are ``timestamp_ntz`` / ``date`` values computed from the text alone: the
session time zone is never consulted.

The text is read in three cheap passes instead of one regular expression per
pattern: surrounding white space is stripped (and an ISO 'T' between digits
read as a space); the text is split into its alphanumeric *tokens*; and its
*shape* is the same text with every digit turned into '9' and every letter
into 'a' ('1/2/2024 0:30' has shape '9/9/9999 9:99').  A short regular
expression over the shape then names the pattern, the tokens give the
fields, and a single ``try_make_timestamp_ntz`` rejects impossible dates.

Timestamp patterns, in order of preference::

    year_first   yyyy-M-d, yyyy/M/d
    day_first    d/M/yyyy, d-M-yyyy, d.M.yyyy, d/M/yy, d-M-yy
    month_name   d MMM yyyy, d MMMM yyyy, d-MMM-yyyy, d-MMM-yy, MMM d, yyyy
    month_first  M/d/yyyy, M-d-yyyy, M/d/yy

each optionally followed by `` H:mm``, `` H:mm:ss``, `` h:mm a`` or
`` h:mm:ss a``.  Day-first and month-first share their shapes, so month-first
only reads text whose day-first reading is not a real date.  Two-digit years
69-99 are 19xx and 00-68 are 20xx.

Spreadsheet serial numbers count days from a day zero; by default
1899-12-31, which places modern dates one day after the date a spreadsheet
shows.  Pass ``SPREADSHEET_DAY_ZERO`` (1899-12-30) for the spreadsheet's own
reading.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.functions.text import strip

# Day zero of serial day numbers, as the repair has always read them.
DEFAULT_DAY_ZERO = "1899-12-31"
# Day zero that spreadsheets themselves use.
SPREADSHEET_DAY_ZERO = "1899-12-30"
# Serial numbers outside this range are not dates.
SERIAL_MIN = -81000
SERIAL_MAX = 132000

# Timestamp pattern families, in the order they are tried.
FAMILIES = ("year_first", "day_first", "month_name", "month_first")

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun",
    "jul", "aug", "sep", "oct", "nov", "dec",
)

_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_LETTERS = string.ascii_letters
_SHAPE_FROM = string.digits + _LETTERS
_SHAPE_TO = "9" * 10 + "a" * len(_LETTERS)

# Shape of an optional time of day after the date part.
_TIME_SHAPE = r"(?: 9{1,2}:99(?::99)?(?: aa)?)?"
# Date-part shapes of each pattern family (the shape of the whole text must
# be one of these followed by the optional time of day).
_YEAR_FIRST = r"9999([-/])9{1,2}\19{1,2}"
_NUMERIC_4 = r"9{1,2}([-/.])9{1,2}\19999"
_NUMERIC_2 = r"9{1,2}([-/])9{1,2}\199"
_NAME_SPACE = r"9{1,2} a{3,} 9999"
_NAME_DASH = r"9{1,2}-aaa-(?:9999|99)"
_NAME_FIRST = r"aaa 9{1,2}, 9999"

# Whole texts of the commonest patterns, which are put into ISO order and cast.
_ISO_CLOCK = r"( [0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?\z"
_PLAIN_YEAR_FIRST = r"^[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}" + _ISO_CLOCK
_PLAIN_NUMERIC = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4})" + _ISO_CLOCK
_PLAIN_SHORT = r"^([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{2})" + _ISO_CLOCK
_PLAIN_NAMED = r"^([0-9]{1,2})([ -])([A-Za-z]{3})\2([0-9]{4})" + _ISO_CLOCK
_MONTHS_IN_ORDER = " ".join(MONTH_ABBREVIATIONS)

# Date-only shapes that the wide-file date reader tries before everything else.
_COMPACT_RE = r"^[0-9]{8}(\.0)?$"


def clean_text(c: Column) -> Column:
    """Strip surrounding white space and read an ISO 'T' between digits as a space."""
    trimmed = strip(c)
    return F.when(trimmed.contains("T"), F.regexp_replace(trimmed, r"([0-9])T([0-9])", "$1 $2")).otherwise(trimmed)


def _shape(t: Column) -> Column:
    return F.translate(t, _SHAPE_FROM, _SHAPE_TO)


def _is(shape: Column, date_shape: str, with_time: bool = True) -> Column:
    return shape.rlike("^" + date_shape + (_TIME_SHAPE if with_time else "") + "$")


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _year(token: Column) -> Column:
    """A four-digit year as it is; a two-digit year pivoted at 69."""
    y = _int(token)
    return F.when(F.length(token) == 4, y).when(y >= 69, y + 1900).otherwise(y + 2000)


def _month_number(name: Column, full_names: bool) -> Column:
    low = F.lower(name)
    pos = F.array_position(F.array(*[F.lit(n) for n in MONTH_ABBREVIATIONS]), low)
    if full_names:
        full = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), low)
        pos = F.when(F.length(name) == 3, pos).otherwise(full)
    return F.when(pos > 0, pos.cast("int"))


def _clock(shape: Column, tokens: Column) -> tuple[Column, Column, Column]:
    """Hour, minute and second of the optional time part (midnight when absent);
    NULL hour when the time is not a valid clock reading."""
    has_time = shape.contains(":")
    has_seconds = shape.rlike(":99:99")
    has_ampm = shape.endswith(" aa")
    hh, mi = _int(tokens[3]), _int(tokens[4])
    ss = F.when(has_seconds, _int(tokens[5])).otherwise(F.lit(0))
    ap = F.upper(F.element_at(tokens, -1))
    hour = (
        F.when(~has_time, F.lit(0))
        .when(~has_ampm & (hh <= 23), hh)
        .when(has_ampm & (ap == "AM") & hh.between(1, 12), hh % 12)
        .when(has_ampm & (ap == "PM") & hh.between(1, 12), hh % 12 + 12)
    )
    ok = ~has_time | ((mi <= 59) & (ss <= 59))
    minute = F.when(has_time, mi).otherwise(F.lit(0))
    second = F.when(has_time, ss).otherwise(F.lit(0))
    return F.when(ok, hour), minute, second


def _make(year: Column, month: Column, day: Column, clock) -> Column:
    hour, minute, second = clock
    return F.try_make_timestamp_ntz(
        year, month, day, hour, minute, second.cast("decimal(8,6)")
    )


def _bind(parts: dict[str, Column], body) -> Column:
    """``body`` applied to a struct of ``parts``, each part computed once per row.

    The struct passes through a one-element array into a lambda, so the
    optimizer cannot copy the costly parts (regular expressions, splits)
    into every place the body uses them.
    """
    packed = F.array(F.struct(*[c.alias(name) for name, c in parts.items()]))
    return F.transform(packed, body)[0]


def _family_body(month_first_first: bool = False, with_family: bool = True):
    """The pattern reader over ``p['shape']`` and ``p['tokens']``: a struct
    (ts, family) of the timestamp read and the family that read it (both
    NULL when none did), or the timestamp alone."""

    def body(p) -> Column:
        shape, tokens = p["shape"], p["tokens"]
        clock = _clock(shape, tokens)
        t0, t1, t2 = tokens[0], tokens[1], tokens[2]
        year_first = _is(shape, _YEAR_FIRST)
        numeric = _is(shape, _NUMERIC_4) | _is(shape, _NUMERIC_2)
        # Month-first shares day-first's shapes except the '.' separator and
        # two-digit years after '-'.
        month_first_ok = (
            numeric & ~shape.rlike(r"^9{1,2}\.") & ~shape.rlike(r"^9{1,2}-9{1,2}-99(?: |$)")
        )
        name_space = _is(shape, _NAME_SPACE)
        name_dash = _is(shape, _NAME_DASH)
        name_first = _is(shape, _NAME_FIRST)
        ymd = F.when(year_first, _make(_int(t0), _int(t1), _int(t2), clock))
        dmy = F.when(numeric, _make(_year(t2), _int(t1), _int(t0), clock))
        mdy = F.when(month_first_ok, _make(_year(t2), _int(t0), _int(t1), clock))
        named = (
            F.when(name_space, _make(_year(t2), _month_number(t1, True), _int(t0), clock))
            .when(name_dash, _make(_year(t2), _month_number(t1, False), _int(t0), clock))
            .when(name_first, _make(_year(t2), _month_number(t0, False), _int(t1), clock))
        )
        order = [("year_first", ymd), ("day_first", dmy), ("month_name", named), ("month_first", mdy)]
        if month_first_first:
            order = [order[0], order[3], order[1], order[2]]
        if not with_family:
            return F.coalesce(*[c for _, c in order])
        family = F.lit(None).cast("string")
        for name, c in reversed(order):
            family = F.when(c.isNotNull(), F.lit(name)).otherwise(family)
        return F.struct(F.coalesce(*[c for _, c in order]).alias("ts"), family.alias("family"))

    return body


def _pattern_family(t: Column, month_first_first: bool = False, with_family: bool = True) -> Column:
    """Struct (ts, family), or the timestamp alone, read from cleaned text ``t`` by the patterns."""
    body = _family_body(month_first_first, with_family)
    return _bind({"shape": _shape(t), "tokens": F.split(t, "[^0-9A-Za-z]+")}, body)


def serial_number(c: Column) -> Column:
    """The cell as an exact decimal when it is a plain decimal number in the serial range."""
    t = strip(c)
    n = F.when(t.rlike(_DECIMAL_RE), t.try_cast("decimal(30,12)"))
    return F.when(n.between(SERIAL_MIN, SERIAL_MAX), n)


def is_number(c: Column) -> Column:
    """True when the text, surrounding white space ignored, is a plain decimal number."""
    return F.coalesce(strip(c).rlike(_DECIMAL_RE), F.lit(False))


def serial_timestamp(c: Column, day_zero: str = DEFAULT_DAY_ZERO) -> Column:
    """Spreadsheet serial day number to timestamp, rounded to the second (half away from zero).

    45292 is 2024-01-02 00:00:00 with the default day zero and 2024-01-01 with
    ``SPREADSHEET_DAY_ZERO``; the fraction gives the time of day.
    """
    seconds = F.round(serial_number(c) * F.lit(86400), 0).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit(day_zero).cast("timestamp_ntz"))


def parse_timestamp(c: Column, serials: bool = True, day_zero: str = DEFAULT_DAY_ZERO) -> Column:
    """Mixed-format timestamp text as ``timestamp_ntz``, day-first preferred.

    With ``serials`` a plain number is a spreadsheet serial (and only that;
    out-of-range numbers give NULL).  Without, plain numbers give NULL.
    """
    return _read_clean(clean_text(c), c, serials, day_zero)


def _read_clean(t: Column, c: Column, serials: bool, day_zero: str) -> Column:
    """:func:`parse_timestamp` of the text ``c``, whose cleaned form is ``t``."""
    read_as_number = serial_timestamp(c, day_zero) if serials else F.lit(None).cast("timestamp_ntz")
    return (
        F.when(t.rlike(_PLAIN_YEAR_FIRST), F.replace(t, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))
        .when(t.rlike(_PLAIN_NUMERIC), _plain_numeric(t))
        .when(t.rlike(_PLAIN_SHORT), _plain_short(t))
        .when(t.rlike(_PLAIN_NAMED), _plain_named(t))
        .when(is_number(c), read_as_number)
        .when(_is_half_day(t), _half_day(t))
        .otherwise(_pattern_family(t, with_family=False))
    )


# The commonest texts need no tokens: put into ISO order, they cast to a
# timestamp, or to NULL when they are no real date.
def _plain_numeric(t: Column) -> Column:
    day_first = F.regexp_replace(t, _PLAIN_NUMERIC, "$4-$3-$1$5").try_cast("timestamp_ntz")
    month_first = F.regexp_replace(t, _PLAIN_NUMERIC, "$4-$1-$3$5").try_cast("timestamp_ntz")
    return F.coalesce(day_first, F.when(~t.contains("."), month_first))


def _plain_short(t: Column) -> Column:
    """As :func:`_plain_numeric`, of a two-digit year."""

    def in_century(century: str, order: str) -> Column:
        return F.regexp_replace(t, _PLAIN_SHORT, century + order).try_cast("timestamp_ntz")

    recent = ~t.rlike(r"^[0-9]+[-/][0-9]+[-/](?:69|[7-9])")
    day_first = F.when(recent, in_century("20", "$4-$3-$1$5")).otherwise(in_century("19", "$4-$3-$1$5"))
    month_first = F.when(recent, in_century("20", "$4-$1-$3$5")).otherwise(in_century("19", "$4-$1-$3$5"))
    return F.coalesce(day_first, F.when(t.contains("/"), month_first))


def _plain_named(t: Column) -> Column:
    by_name = F.regexp_replace(t, _PLAIN_NAMED, "$4-$3-$1$5")
    month = F.floor((F.instr(F.lit(_MONTHS_IN_ORDER), F.lower(F.substring(by_name, 6, 3))) + 3) / 4)
    return F.concat(F.substring(by_name, 1, 5), month.cast("string"), F.substring(by_name, 9, 99)).try_cast("timestamp_ntz")


def _is_half_day(t: Column) -> Column:
    """True for a numeric date with a four-digit year and a clock of twelve hours."""
    return t.rlike(r"^[0-9]{1,2}([-/.])[0-9]{1,2}\1[0-9]{4} (?:0?[1-9]|1[0-2]):[0-9]{2}(?::[0-9]{2})? [AaPp][Mm]\z")


def _half_day(t: Column) -> Column:
    clock = _plain_numeric(F.substring(t, F.lit(1), F.length(t) - 3))
    noon = t.rlike(r" 12:")
    late = t.rlike(r"[Pp][Mm]\z")
    hours = F.when(late & ~noon, 12).when(~late & noon, -12).otherwise(0)
    return F.timestamp_add("HOUR", hours, clock)


def timestamp_family(c: Column, serials: bool = True) -> Column:
    """The rule :func:`parse_timestamp` reads the text by: 'serial', a pattern
    family name, or 'unparsed'."""
    family = _pattern_family(clean_text(c))["family"]
    serial = F.when(serial_number(c).isNotNull() & F.lit(serials), F.lit("serial"))
    return F.coalesce(F.when(is_number(c), serial).otherwise(family), F.lit("unparsed"))


def with_timestamp(
    df: DataFrame,
    src: str,
    out: str = "ts",
    serials: bool = True,
    family: str | None = None,
    day_zero: str = DEFAULT_DAY_ZERO,
) -> DataFrame:
    """Add ``out`` (and, when named, ``family``) read from the text column ``src``."""
    # A column of its own, so that the text is cleaned once and not for each pattern.
    df = df.withColumn("_clean", clean_text(F.col(src)))
    df = df.withColumn(out, _read_clean(F.col("_clean"), F.col(src), serials, day_zero)).drop("_clean")
    if family is not None:
        df = df.withColumn(family, timestamp_family(F.col(src), serials))
    return df


def parse_date(c: Column, day_zero: str = DEFAULT_DAY_ZERO) -> Column:
    """Mixed-format date text (a wide line's date cell) as ``date``.

    First match wins: compact yyyyMMdd (optionally with a trailing '.0'),
    d/M/yyyy, yyyy-M-d, d-M-yyyy, d/M/yy, d-M-yy (date alone); then a serial
    day number (whole days); then the timestamp patterns with month-first
    tried before day-first, any time of day dropped.
    """
    t = clean_text(c)

    def body(p: Column) -> Column:
        t, shape, tokens = p["t"], p["shape"], p["tokens"]
        midnight = (F.lit(0), F.lit(0), F.lit(0))
        compact = F.when(
            t.rlike(_COMPACT_RE),
            _make(
                _int(F.substring(t, 1, 4)), _int(F.substring(t, 5, 2)), _int(F.substring(t, 7, 2)),
                midnight,
            ),
        )
        t0, t1, t2 = tokens[0], tokens[1], tokens[2]
        day_first = _is(shape, r"9{1,2}([-/])9{1,2}\1(?:9999|99)", with_time=False)
        year_first = _is(shape, r"9999-9{1,2}-9{1,2}", with_time=False)
        return F.coalesce(
            compact,
            F.when(year_first, _make(_int(t0), _int(t1), _int(t2), midnight)),
            F.when(day_first, _make(_year(t2), _int(t1), _int(t0), midnight)),
        ).cast("date")

    first_stage = _bind({"t": t, "shape": _shape(t), "tokens": F.split(t, "[^0-9A-Za-z]+")}, body)
    serial_day = F.date_add(F.lit(day_zero).cast("date"), F.floor(serial_number(c)).cast("int"))
    fallback = _pattern_family(t, month_first_first=True, with_family=False).cast("date")
    return F.coalesce(first_stage, serial_day, fallback)


def date_text(ts: Column) -> Column:
    """'yyyy-MM-dd' of a ``timestamp_ntz``, without any time-zone shift."""
    return F.substring(ts.cast("string"), 1, 10)


def time_text(ts: Column) -> Column:
    """'HH:mm:ss' of a ``timestamp_ntz``, midnight included, without any time-zone shift."""
    return F.substring(ts.cast("string"), 12, 8)


def compact_date(day: Column) -> Column:
    """A date as eight digits, year first ('20240105')."""
    return F.regexp_replace(day.cast("string"), "-", "")
