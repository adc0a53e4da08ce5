"""Spelling variants of words, grouped under their most frequent forms.

Words that differ by one letter have multisets of letters that differ in at most
two places: one where a letter is added, two where one is replaced. The alphabet
is dealt into parts, and each signature of a word holds its letters from all
parts but as many as there can be differences. One edit also leaves the first or
the last half of a word as it is, so each signature comes with either of these.
Near words then share a signature, whatever their difference is. An equi-join on
signatures finds the pairs, and each is verified by its edit distance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.session import shared_dir

#: In lower-cased UTF-8: runs of a to z and all other alphabets, the runs of a to z and U+00C0 to U+00FF in them, and what ends both.
BROAD_RUN, RUN, GAP = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+"), re.compile(rb"[^a-z\x80-\xff]")
ALPHABET = [*map(chr, range(ord("a"), ord("z") + 1)), *map(chr, range(0xC0, 0x100))]
LEAST_LENGTH, LEAST_COUNT = 5, 3
SLIP = 97  #: one in so many kinds of words of a document loses a letter
ADDED, REPLACED = (1, 2), (2, 4)  #: places that can differ, and parts that the alphabet is dealt into
PIECE = 1 << 20  #: bytes of a text split at a time
HELD_WORDS = 200_000  #: that a task counts before it passes them on


def count_words(docs: DataFrame) -> DataFrame:
    """word and n (occurrences) of every word with at least 5 letters and 3 occurrences.

    Words are runs of Latin letters with A to Z lower-cased. So that variants can
    be found in clean text too, one in 97 of a document's words, chosen by a hash
    of both, lacks a letter throughout the document. Null texts have no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                _add_words(held, doc_id, text.as_py() or "")
                if len(held) > HELD_WORDS:
                    yield _counted(held)
                    held.clear()
        yield _counted(held)

    counts = docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """The pairs of words one inserted, deleted or replaced letter apart, each in both directions.

    Input: word and n, each word once. Output: word, other and other_n.
    """
    size = F.length("word")
    letters = words.select("word", "n", F.array_join(F.sort_array(F.split("word", "")), "").alias("letters"))
    cut = letters.select("word", "n", *[_letters_of("letters", p, count) for _, count in (ADDED, REPLACED) for p in range(count)])
    # A replaced letter keeps the length. An added one is looked for from the shorter word.
    same = _signatures(size, *REPLACED)
    short = cut.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.explode(F.concat(same, _signatures(size, *ADDED))).alias("signature"))
    long = cut.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.explode(F.concat(same, _signatures(size - 1, *ADDED))).alias("signature"))
    once = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    near = short.join(long, (short.signature == long.signature) & once & (F.levenshtein("a", "b", 1) == 1))
    pairs = near.select("a", "a_n", "b", "b_n").distinct()
    back = pairs.select("b", "b_n", "a", "a_n")
    return pairs.union(back).select(F.col("a").alias("word"), F.col("b").alias("other"), F.col("b_n").alias("other_n"))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Each word of the documents with its more frequent spelling.

    Output: word, n; n_near, its near words; form, the near word of largest n if
    that is at least twice the word's own (ties: the first in code-point order),
    and form_n; root, where the forms lead to in the end, the word itself if it
    has none. Texts that are null, empty or hold no long word add nothing;
    repeated rows count each time; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    # The words are few bytes but much work, so they aren't merged into few partitions.
    spread = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = count_words(docs).repartition(spread, "word").checkpoint()
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= 2 * F.col("n"), F.struct(F.col("best.other").alias("form"), (-F.col("best.col1")).alias("form_n"))).alias("to"),
    ).select("word", "n", "n_near", "to.*").checkpoint()
    # n doubles with each step, which bounds their number; each pass doubles how far a word looks.
    most = words.agg(F.max("n")).first()[0] or LEAST_COUNT
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log2(most / LEAST_COUNT)))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling forms of the words of the documents table."""
    return spelling_forms(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def _add_words(held: Counter, doc_id: int, text: str) -> None:
    """Add the words of a text to the counts, as UTF-8."""
    data = text.encode("utf-8", "replace").lower()  # of bytes, only A to Z change
    start, seed = 0, crc32(f"{doc_id}:".encode())
    while start < len(data):
        gap = GAP.search(data, start + PIECE)
        end = gap.start() if gap else len(data)
        for run, n in Counter(BROAD_RUN.findall(data, start, end)).items():
            for word in (run,) if run.isascii() else RUN.findall(run):
                mark = crc32(word, seed)
                if mark % SLIP == 0:
                    letters = word.decode()
                    place = mark % len(letters)
                    word = (letters[:place] + letters[place + 1 :]).encode()
                if len(word) - word.count(b"\xc3") >= LEAST_LENGTH:
                    held[word] += n
        start = end


def _counted(held: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})


def _letters_of(letters: str, part: int, count: int) -> Column:
    """The letters that belong to one of ``count`` parts of the alphabet."""
    others = "".join(c for i, c in enumerate(ALPHABET) if i % count != part)
    return F.translate(letters, others, "").alias(f"part_{part}_of_{count}")


def _signatures(size: Column, places: int, count: int) -> Column:
    """A number for each choice of all parts but ``places`` and a half of the word; ``size`` is the shorter word's length."""
    half = (size / 2).cast("int")
    halves = F.substring("word", F.lit(1), half), F.substring(F.col("word"), -half, half)
    chosen = enumerate(combinations(range(count), count - places))
    return F.array(*[
        F.xxhash64(size, F.lit(10 * k + places), F.lit(end), text, *[f"part_{p}_of_{count}" for p in kept])
        for k, kept in chosen for end, text in enumerate(halves)
    ])
