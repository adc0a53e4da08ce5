"""Near-duplicate embeddings by cross-polytope hashing and exact cosines.

Each table of the index hashes a vector with several random rotations, built
from sign flips and fast Hadamard transforms: the hash is the nearest signed
axis after each rotation. A vector enters its own bucket and the buckets it
missed most narrowly. Only vectors that share a bucket are compared, by their
cosine in double precision. A pair that shares several buckets is linked in the
first of them, so links can be counted without listing pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.components import search_groups, shared_buckets
from meterloom.llm.textarrays import mix
from meterloom.session import shared_dir

THRESHOLD = 0.98
TABLES = 16
PROBES = 4  #: buckets a vector enters in each table


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding has a direction: no null, NaN or infinite component, not all zero."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return vectors.where(usable & F.exists("embedding", lambda x: x != 0))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for every vector.

    Two vectors are linked when their labels are equal and not null and their
    cosine is at least the threshold. ``component_id`` is the smallest vec_id
    reachable by links, the vector's own included; ``kept`` marks that vector.
    Vectors that are null, zero or hold null or non-finite components, and those
    without a label, link with nothing. Vectors of different lengths don't link.
    """
    shared_dir(vectors.sparkSession)
    usable = finite_vectors(vectors.where("label is not null")).select("vec_id", "label", "embedding")
    unique = usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    ).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    rotations = hashes_per_table(unique.count())
    hashed = F.pandas_udf(lambda labels, embeddings: _buckets(labels, embeddings, rotations), "array<long>")
    distinct = unique.withColumn("buckets", hashed("label", "embedding")).checkpoint()
    buckets = distinct.select("id", F.explode("buckets").alias("bucket"))
    found = search_groups(
        distinct.select("id", "copies", "label", "embedding", "buckets"),
        distinct.select("id", F.size("embedding").cast("long").alias("weight")),
        buckets.join(shared_buckets(buckets), "bucket").select("id", F.col("bucket").alias("component")).checkpoint(),
        lambda rows: _verifier(rows, threshold),
    )
    linked = distinct.select("id", "first").join(found, "id")
    components = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = distinct.join(linked.join(components, "component").select("id", "n_links", "component_id"), "id", "left")
    members = usable.join(named.drop("id"), ["label", "embedding"]).select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "first").alias("component_id"),
    ).dropDuplicates(["vec_id"])
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and keep mark of every vector of the embeddings table."""
    return near_duplicate_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def hashes_per_table(rows: int) -> int:
    """Rotations joined into a bucket key, so that unrelated vectors rarely meet at any table size."""
    return 1 + max(2, math.ceil(math.log2(max(rows, 2) * PROBES) / 7))


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the length is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width) / math.sqrt(width)


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """Pseudo-random rotation: three rounds of sign flips and a Hadamard transform."""
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(3, x.shape[1]))
    for flips in signs:
        x = hadamard(x * flips)
    return x


def polytope_keys(x: np.ndarray, table: int, rotations: int) -> np.ndarray:
    """Bucket keys of each unit row in one table: its own, then the nearest misses."""
    rows = np.arange(len(x))
    axes, gaps, spare = [], [], []
    for k in range(rotations):
        turned = rotate(x, table * 1000 + k)
        size = np.abs(turned)
        order = np.argpartition(-size, 1, axis=1)[:, :2]
        swap = size[rows, order[:, 0]] < size[rows, order[:, 1]]
        order[swap] = order[swap][:, ::-1]
        signed = order * 2 + (np.take_along_axis(turned, order, axis=1) < 0)
        axes.append(signed[:, 0])
        spare.append(signed[:, 1])
        gaps.append(size[rows, order[:, 0]] - size[rows, order[:, 1]])
    own, other = np.array(axes, dtype=np.uint64), np.array(spare, dtype=np.uint64)
    narrow = np.argsort(np.array(gaps), axis=0)
    keys = []
    for probe in range(PROBES):
        # The probes change the narrowest choice, the next one, then both.
        change = np.zeros(own.shape, dtype=bool)
        if probe & 1:
            change[narrow[0], rows] = True
        if probe & 2:
            change[narrow[1], rows] = True
        key = np.full(len(x), table + 1, dtype=np.uint64)
        for axis in np.where(change, other, own):
            key = mix(key * np.uint64(1 << 20) + axis)
        keys.append(key)
    return np.array(keys).T


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length 1, in double precision."""
    x = np.array(vectors.tolist(), dtype=np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _buckets(labels: pd.Series, embeddings: pd.Series, rotations: int) -> pd.Series:
    """The buckets of each vector, table by table. Other labels and lengths have other buckets."""
    out = [pd.Series(dtype=object)]
    for length, rows in embeddings.groupby(embeddings.map(len)):
        x = unit_rows(rows)
        x = np.pad(x, ((0, 0), (0, max(2, 1 << (length - 1).bit_length()) - length)))
        own = mix(labels[rows.index].to_numpy().astype(np.uint64) * np.uint64(1 << 24) + np.uint64(length))
        keys = [mix(polytope_keys(x, table, rotations) ^ own[:, None]) for table in range(TABLES)]
        out.append(pd.Series(list(np.concatenate(keys, axis=1).view(np.int64)), index=rows.index))
    return pd.concat(out).reindex(embeddings.index)


def _verifier(rows: pd.DataFrame, threshold: float):
    lengths, labels = rows["embedding"].map(len).to_numpy(), rows["label"].to_numpy()
    units = np.zeros((len(rows), lengths.max()))
    for length in np.unique(lengths):
        units[lengths == length, :length] = unit_rows(rows["embedding"][lengths == length])
    bucket = rows["component"].to_numpy()
    buckets = np.stack(rows["buckets"]).reshape(len(rows), TABLES, PROBES)
    table = (buckets == bucket[:, None, None]).any(axis=2).argmax(axis=1)

    def linked(i: int, others: np.ndarray) -> np.ndarray:
        others = others[(labels[others] == labels[i]) & (lengths[others] == lengths[i])]
        others = others[units[others] @ units[i] >= threshold]
        # Pairs that share an earlier bucket are linked there.
        earlier = [*buckets[i, : table[i]], buckets[i, table[i]][buckets[i, table[i]] < bucket[i]]]
        for t, own in enumerate(earlier):
            if not len(others):
                break
            others = others[~(buckets[others, t][:, :, None] == own).any(axis=(1, 2))]
        return others

    return linked
