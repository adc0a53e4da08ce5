"""Licence notices in texts, by the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words without punctuation. Every
stretch of a text that is as long as a template is compared with it: the
coefficient is the number of bigrams they share, repeats counted, over the length.
A template is tried only on texts that hold enough words, and enough of its
bigrams, to reach the threshold at all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.license_texts import TEMPLATES
from meterloom.llm.textarrays import BASE, Words, mix, split_words, text_chunks

THRESHOLD = 0.8
#: Keeps ASCII letters and digits and all bytes of other scripts.
PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
FOUND = "doc_id long, licenses array<struct<license: string, score: double, start: long, end: long>>"


class Template(NamedTuple):
    license: str
    bigrams: np.ndarray  #: distinct ones, in order
    times: np.ndarray  #: how often each occurs
    size: int


def bigrams(words: Words) -> np.ndarray:
    """A hash of each word and the next one, also across texts."""
    return mix(words.hashes[:-1] * np.uint64(BASE) + words.hashes[1:])


def make_templates(texts: Sequence[tuple[str, str]] = TEMPLATES) -> list[Template]:
    """Templates with two words or more, as bigram counts."""
    out = []
    for name, text in texts:
        found, times = np.unique(bigrams(split_words([text.encode().translate(PLAIN)])), return_counts=True)
        if len(found):
            out.append(Template(name, found, times, int(times.sum())))
    return out


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Return doc_id and the licence notices of every whole text, in order.

    Each notice has its licence, coefficient, and place in code points, the end
    exclusive. Of notices that overlap the one with the higher coefficient stays,
    then the longer, then the earlier. Null and empty texts have none. Repeated
    rows are searched alike; other columns are ignored.
    """
    known = make_templates(templates)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for _, texts in text_chunks(batch["text"]):
                found += _search(texts, known, threshold)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "licenses": found})

    return docs.select("doc_id", "text").mapInPandas(search, FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every text of the documents table, with their number and places."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    names = F.array_distinct(F.transform("licenses", lambda x: x["license"]))
    return found.select("doc_id", F.size("licenses").alias("n_notices"), names.alias("names"), "licenses")


def _search(texts: list[bytes], templates: list[Template], threshold: float) -> list[list[dict]]:
    words = split_words([t.translate(PLAIN) for t in texts])
    found: list[list[tuple]] = [[] for _ in texts]
    pairs = bigrams(words)
    vocabulary = np.unique(np.concatenate([t.bigrams for t in templates]))
    place = np.minimum(np.searchsorted(vocabulary, pairs), len(vocabulary) - 1)
    hits = np.flatnonzero(vocabulary[place] == pairs)
    owner = np.searchsorted(words.pointer, hits, side="right") - 1
    inside = hits + 1 < words.pointer[owner + 1]
    hits, owner = hits[inside], owner[inside]
    kinds = place[hits]
    lengths = np.maximum(np.diff(words.pointer) - 1, 0)
    for number, template in enumerate(templates):
        # 2 c / (length + size) cannot reach the threshold with fewer shared bigrams c.
        least = threshold * template.size / (2 - threshold)
        own = np.searchsorted(vocabulary, template.bigrams)
        times = np.zeros(len(vocabulary), dtype=np.int64)
        times[own] = template.times
        mine = np.flatnonzero(times[kinds] > 0)
        shared = np.bincount(owner[mine], minlength=len(texts))
        for i in np.flatnonzero((shared >= least) & (lengths >= least)).tolist():
            at = mine[np.searchsorted(owner[mine], i) : np.searchsorted(owner[mine], i + 1)]
            start, score = _windows(hits[at] - words.pointer[i], kinds[at], times, template.size, int(lengths[i]))
            for s in np.flatnonzero(score >= threshold).tolist():
                found[i].append((-score[s], -template.size, start[s], number))
    offsets = np.cumsum([1, *(len(t) + 1 for t in texts)])  # where each text starts in the joined bytes
    return [
        _places(text, found[i], templates, words.starts[a:b] - offsets[i], words.ends[a:b] - offsets[i])
        for i, (text, a, b) in enumerate(zip(texts, words.pointer[:-1], words.pointer[1:], strict=True))
    ]


def _windows(at: np.ndarray, kinds: np.ndarray, times: np.ndarray, size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window starts at which the number of shared bigrams changes, and the Dice coefficient from there on.

    An occurrence counts in a window that holds it unless the window already
    holds as many earlier ones of its kind as the template has.
    """
    width = min(size, length)
    order = np.argsort(kinds, kind="stable")
    full = np.full(len(at), -1)
    allowed = times[kinds[order]]
    earlier = np.arange(len(at)) - allowed
    same = (earlier >= 0) & (kinds[order][np.maximum(earlier, 0)] == kinds[order])
    full[order[same]] = at[order[earlier[same]]]
    first, last = np.maximum(full, at - width) + 1, np.minimum(at, length - width)
    use = first <= last
    change = np.concatenate([np.maximum(first[use], 0), last[use] + 1])
    starts, where = np.unique(change, return_inverse=True)
    gain = np.bincount(where, np.repeat([1, -1], use.sum()), len(starts))
    return starts, 2 * np.cumsum(gain) / (size + width)


def _places(text: bytes, found: list[tuple], templates: list[Template], starts: np.ndarray, ends: np.ndarray) -> list[dict]:
    """Choose among overlapping notices and place the others by code points."""
    if not found:
        return []
    taken, covered = [], np.zeros(len(starts), dtype=bool)
    for score, size, first, number in sorted(found):
        words = slice(first, min(first - size + 1, len(covered)))
        if not covered[words].any():
            covered[words] = True
            taken.append((words.start, words.stop, -score, number))
    points = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
    return [
        {"license": templates[n].license, "score": float(score), "start": int(points[starts[a]] - 1), "end": int(points[ends[b - 1] - 1])}
        for a, b, score, n in sorted(taken)
    ]
