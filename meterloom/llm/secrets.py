"""Secrets in texts: credential patterns and high-entropy strings.

All of it runs as Spark SQL expressions. Patterns find assignments, access keys
and long hexadecimal strings. Other long strings are scanned with a sliding
window: the Shannon entropy of its characters is kept up to date from counts as
one character enters and one leaves, and a string is reported once a window
passes the threshold of its character class, unless an allow-list names it. The
list holds for the random part of a string, not for words that stand before it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Long strings, with "=" only as padding at their end. Names and paths made of words are as varied as keys, so one
#: without digits needs a capital inside a word or five consonants in a row.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{20})(?=[A-Za-z+/_-]*(?:[0-9]|[a-z][A-Z](?![a-z]{2})|(?i:[b-df-hj-np-tv-xz]{5})))"
    r"[A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
)
#: A part of a name or path: words, perhaps numbered.
NAME = r"^(?:[a-z]*(?:[A-Z][a-z]+)*|[A-Z]+)[0-9]*$"

WINDOW = 20
PIECE = 48  #: characters of a string scanned at a time
#: Bits per character that a window of random characters of each class reaches.
HEX_BITS, MIXED_BITS = 3.0, 3.75
#: Strings that look random but are public: UUIDs, alphabets and digits in order, and marked placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)abcdefgh",
    r"0123456789|1234567890",
    r"(?i)example|sample|placeholder|changeme|xxxx",
)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets of a text as array<struct<start, rank, end>>, in order.

    Positions count code points, ``end`` is exclusive, ``rank`` indexes KINDS.
    Null text has none.
    """
    text = F.coalesce(text, F.lit(""))
    base = F.concat(
        _spans(text, ASSIGN, 0, lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 8),
        _spans(text, ACCESS, 1, lambda match: F.lit(True)),
        _spans(text, HEX, 2, lambda match: F.lit(True)),
    )
    return F.array_sort(F.concat(base, _spans(text, CANDIDATE, 3, lambda match: _random(match, allowed))))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return the documents with a column secret_spans, in place of any column of that name."""
    return docs.withColumn("secret_spans", secret_spans(F.col("text")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, overlapping ones as one, replaced by [secret]."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        kept = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("[secret]"))
        return F.struct(
            F.when(fresh, kept).otherwise(state["done"]).alias("done"), F.greatest(state["at"], span["end"]).alias("at")
        )

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    )


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each pattern, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["rank"] < 3)
    ranks = F.transform(spans, lambda s: s["rank"])
    counts = [
        (F.size(spans) - F.size(F.array_remove(ranks, k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS[:3])
    ]
    return find_secrets(docs).select(
        "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(spans).alias("spans")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document with its secrets replaced by [secret] and n_chars to match."""
    held = docs.select("*", secret_spans(F.col("text")).alias("_secret_spans"))
    clean = redact(F.col("text"), F.col("_secret_spans"))
    changed = F.size("_secret_spans") > 0
    out = held.withColumn("text", clean)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return out.select(*docs.columns)


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def _spans(text: Column, pattern: str, rank: int, accept) -> Column:
    """Leftmost non-overlapping matches that ``accept`` takes, placed by the text between them."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(accept(pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    pairs = F.filter(
        F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match")), lambda p: p["match"].isNotNull()
    )
    return F.when(text.rlike(pattern), F.aggregate(pairs, state, step, lambda s: s["spans"])).otherwise(none)


def _random(string: Column, allowed: tuple[str, ...]) -> Column:
    def known(value: Column) -> Column:
        return reduce(or_, (value.rlike(pattern) for pattern in allowed), F.lit(False))

    def judged(value: Column) -> Column:
        bits = F.when(value.rlike("^[0-9a-fA-F-]+$"), HEX_BITS).otherwise(MIXED_BITS)
        return ~known(value) & value.rlike("[A-Za-z]") & (highest_entropy(value) >= bits)

    # Where a word of the name or path is on the list, only the other parts are judged.
    parts = F.split(string, "[/_-]")
    named = known(string) & F.exists(parts, lambda part: part.rlike(NAME) & known(part))
    value = F.when(named, F.array_join(F.filter(parts, lambda part: ~part.rlike(NAME)), "-")).otherwise(string)
    return F.exists(F.array(value), judged)


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of the string.

    The string is cut into pieces that overlap by a window less one character, so
    every window lies in one of them and the work grows with the length.
    """
    pieces = F.regexp_extract_all(string, F.lit(f"(?s)(?=(.{{1,{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.array_max(F.transform(pieces, lambda piece: _piece_entropy(piece, window)))


def _piece_entropy(string: Column, window: int) -> Column:
    """The largest entropy of any window of a short string.

    The sum of c log2 c over the counts c of the window's characters changes
    only by the character that enters and the one that leaves.
    """

    def weight(count: Column) -> Column:
        return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(0.0)

    def gain(char: Column, others: Column) -> Column:
        count = F.length(others) - F.length(F.replace(others, char, F.lit("")))
        return weight(count + 1) - weight(count)

    def step(state: Column, i: Column) -> Column:
        others = F.substring(string, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        leaves = F.when(i > window, gain(F.substring(string, i - window, F.lit(1)), others)).otherwise(0.0)
        total = state["total"] + gain(F.substring(string, i, F.lit(1)), others) - leaves
        return F.struct(total.alias("total"), F.when(i >= window, F.least(state["least"], total)).otherwise(state["least"]).alias("least"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    bits = F.log2(F.lit(float(window)))
    return F.aggregate(F.sequence(F.lit(1), F.length(string)), start, step, lambda s: bits - s["least"] / window)
