"""Near-duplicate documents by Jaccard similarity of their word n-grams.

Documents whose sets of five-word runs have a similarity of at least 0.8 are
linked. Equal sets are collapsed first. MinHash bands bring together candidates;
candidate pairs are compared a few MinHash values at a time, and a pair is
dropped once the posterior probability that it reaches the threshold is below a
tolerance. The pairs that survive are verified on their whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.components import coarse_groups, search_groups
from meterloom.llm.textarrays import mix, shingles, split_words, text_chunks
from meterloom.session import shared_dir

THRESHOLD = 0.8
BANDS, BAND_ROWS = 28, 4  #: a pair at the threshold misses every band once in two million
STEP = 16  #: MinHash values compared before each posterior test
TOLERANCE = 1e-6

SKETCH = "doc_id long, set_key binary, weight long, bands array<long>, minhash binary"
MEMBER = "id long, copies long, weight long, minhash binary, grams binary"


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return doc_id, class_id, n_links, copy_of and kept for every document.

    ``class_id`` is the smallest doc_id that a document reaches through links,
    ``n_links`` the number of other rows it is directly linked with, ``copy_of``
    the smallest doc_id with an equal set of word runs. ``kept`` marks the
    document that stands for its class. Texts of one to four words count as a
    single run. Null and empty texts link with nothing and are kept. Rows that
    repeat a doc_id are linked like any others; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sketched = docs.select("doc_id", "text").mapInPandas(_sketch, SKETCH).checkpoint()
    sets = sketched.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    ).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    firsts = sketched.join(sets, "set_key").where("doc_id = first")
    buckets = firsts.select("id", F.posexplode("bands").alias("band", "value")).select(
        "id", F.xxhash64("band", "value").alias("bucket")
    )
    groups = coarse_groups(buckets)
    # Only documents that share a bucket with another are read again for their whole sets.
    members = firsts.join(groups, "id", "left_semi").select("doc_id", "id", "copies", "weight", "minhash", "set_key")
    found = search_groups(
        docs.select("doc_id", "text").join(members, "doc_id").mapInPandas(_whole_sets, MEMBER),
        members.select("id", "weight"),
        groups,
        lambda rows: _verifier(rows, threshold),
    )
    linked = sets.join(found, "id")
    classes = linked.groupBy("component").agg(F.min("first").alias("class_id"))
    named = sets.join(linked.join(classes, "component").select("id", "class_id", "n_links"), "id", "left")
    out = sketched.select("doc_id", "set_key").join(named, "set_key", "left")
    class_id = F.coalesce("class_id", "first", "doc_id")
    return out.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce(F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("first", "doc_id").alias("copy_of"),
        (F.col("doc_id") == class_id).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class, number of links and keep mark of every document of the table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, with all its columns.

    Of rows that repeat both doc_id and text one stays.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    factors = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, texts in text_chunks(batch["text"]):
            grams, pointer = shingles(split_words(texts))
            full = np.flatnonzero(np.diff(pointer))
            minhash = np.zeros((len(full), len(factors)), dtype=np.uint32)
            for k, factor in enumerate(factors) if len(full) else ():
                minhash[:, k] = np.minimum.reduceat(grams * factor, pointer[full]) >> np.uint64(32)
            bands = np.zeros((len(full), BANDS), dtype=np.uint64)
            for k in range(BAND_ROWS):
                bands = mix(bands + minhash[:, k::BAND_ROWS])
            sets = [np.unique(grams[pointer[i] : pointer[i + 1]]) for i in full.tolist()]
            found = pd.DataFrame({
                "set_key": [_key(s) for s in sets], "weight": [len(s) for s in sets],
                "bands": list(bands.view(np.int64)), "minhash": [m.tobytes() for m in minhash],
            }, index=full)
            out = found.reindex(range(len(texts))).astype(object).where(lambda x: x["set_key"].notna(), None)
            yield out.assign(doc_id=ids[first : first + len(texts)], weight=out["weight"].fillna(0).astype("int64"))[
                ["doc_id", "set_key", "weight", "bands", "minhash"]
            ]


def _whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add each document's set of word runs, leaving out rows that only share the doc_id."""
    for batch in batches:
        for first, texts in text_chunks(batch["text"]):
            rows = batch.iloc[first : first + len(texts)]
            grams, pointer = shingles(split_words(texts))
            sets = [np.unique(grams[a:b]) for a, b in zip(pointer[:-1], pointer[1:], strict=True)]
            same = [_key(s) == bytes(key) for s, key in zip(sets, rows["set_key"], strict=True)]
            yield rows.assign(grams=[s.tobytes() for s in sets])[same][["id", "copies", "weight", "minhash", "grams"]]


def _key(grams: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(grams.tobytes())


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """(values compared, fewest matches that keep a pair), for each step.

    With a uniform prior the similarity after m matches of n has a Beta(m + 1,
    n - m + 1) posterior; its share above the threshold equals the chance of at
    most m successes in n + 1 draws at the threshold.
    """
    out = []
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def _verifier(rows: pd.DataFrame, threshold: float):
    minhash = np.frombuffer(b"".join(rows["minhash"]), dtype=np.uint32).reshape(len(rows), -1)
    sizes = rows["weight"].to_numpy()
    ends = np.cumsum(sizes)
    known, local = np.unique(np.frombuffer(b"".join(rows["grams"]), dtype=np.uint64), return_inverse=True)
    sets = np.split(local.astype(np.int32), ends[:-1])
    marked = np.zeros(len(known), dtype=bool)
    steps = least_matches(threshold)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[low >= threshold * high - 1e-9]
        matches = np.zeros(len(others), dtype=np.int64)
        for n, least in steps:
            if not len(others):
                return others
            matches += (minhash[others, n - STEP : n] == minhash[i, n - STEP : n]).sum(axis=1)
            others, matches = others[matches >= least], matches[matches >= least]
        if not len(others):
            return others
        marked[sets[i]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[others])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([sets[j] for j in others.tolist()])], starts, dtype=np.int64)
        marked[sets[i]] = False
        return others[common >= threshold * (sizes[others] + sizes[i] - common) - 1e-9]

    return linked
