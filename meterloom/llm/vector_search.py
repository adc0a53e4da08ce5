"""Nearest vectors by inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then filed under the
leaf it descends to. A query walks the tree best bin first: a priority queue
holds the branches not taken, and the nearest is opened next, until as many
leaves are visited as a calibration on the sample asks for. Leaves are compared
with their visitors inside tasks, in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.llm.sampling import bounded_sample
from meterloom.llm.vector_dedup import finite_vectors
from meterloom.session import shared_dir

NEAREST = 20
QUERY_STEP = 20
SAMPLE_ROWS = 20_000  #: bound on the vectors that the tree is fitted on
BRANCHES = 8
LEAF_SAMPLES = 600  #: a cluster of fewer sampled vectors is a leaf
RECALL = 0.98  #: asked for on the sample; at least 0.9 is needed on all rows
TRIALS = 300  #: sampled vectors used as calibration queries
BLOCK_ROWS = 4_000  #: vectors of a leaf that one task compares


class Tree(NamedTuple):
    """Clusters: ``children[i]`` lists those within cluster i; a leaf has none and a number."""

    centers: np.ndarray
    children: list[list[int]]
    leaf: list[int]
    longest: float  #: norm that vectors are lifted to
    visits: int


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """Return query_id, rank, vec_id and score of the nearest vectors found for each query.

    ``score`` is the inner product in double precision; ties go to the smaller
    vec_id, and a query never finds its own vec_id. Vectors that are null, zero
    or hold null or non-finite components take no part. Shorter vectors count as
    filled up with zeros. Of rows that repeat a vec_id one counts.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    usable = _usable(vectors).checkpoint()
    asked = _usable(queries)
    longest, width = usable.agg(
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)), F.max(F.size("embedding"))
    ).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not width:
        return spark.createDataFrame([], empty)
    sample = bounded_sample(usable, "vec_id", SAMPLE_ROWS)
    tree = fit_tree(matrix(sample["embedding"], width), float(np.sqrt(longest)), nearest, recall)

    def file_away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=leaves_of(tree, matrix(batch["embedding"], width)))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [visited(tree, q, tree.visits) for q in matrix(batch["embedding"], width)]
            yield batch.loc[np.repeat(batch.index, [len(s) for s in seen])].assign(leaf=np.concatenate([[], *seen]).astype(int))

    schema = "vec_id long, embedding array<double>, leaf int"
    filed = usable.mapInPandas(file_away, schema).checkpoint()
    # One row per leaf; the bounded sample limits their number.
    blocks = filed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("vec_id"), "blocks").cast("int")
    kept = filed.join(blocks, "leaf").withColumn("block", own_block).drop("blocks")
    visitors = asked.mapInPandas(visit, schema).join(blocks, "leaf").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).drop("blocks")

    def compare(rows: pd.DataFrame, visiting: pd.DataFrame) -> pd.DataFrame:
        return nearest_rows(rows, visiting, width, nearest)

    found = kept.groupBy("leaf", "block").cogroup(visitors.groupBy("leaf", "block")).applyInPandas(
        compare, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return search(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def _usable(vectors: DataFrame) -> DataFrame:
    return finite_vectors(vectors).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).dropDuplicates(["vec_id"])


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of double precision, filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        out[i, : len(vector)] = vector[:width]
    return out


def lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Add the component that gives every row the same norm, so that the largest inner product is the nearest point."""
    missing = np.maximum(longest**2 - (x * x).sum(axis=1), 0)
    return np.column_stack([x, np.sqrt(missing)]) / longest


def fit_tree(x: np.ndarray, longest: float, nearest: int = NEAREST, recall: float = RECALL) -> Tree:
    """Split the sample by k-means, level by level, and calibrate the number of leaves to visit."""
    points, rng = lift(x, longest), np.random.default_rng(0)
    centers, children, leaf, members = [points.mean(axis=0)], [[]], [-1], [np.arange(len(points))]
    at = leaves = 0
    while at < len(centers):
        rows = members[at]
        parts = kmeans(points[rows], BRANCHES, rng) if len(rows) > LEAF_SAMPLES else np.zeros(len(rows), dtype=int)
        if len(np.unique(parts)) < 2:
            leaf[at], leaves = leaves, leaves + 1
        else:
            for part in np.unique(parts):
                children[at].append(len(centers))
                centers.append(points[rows[parts == part]].mean(axis=0))
                children.append([])
                leaf.append(-1)
                members.append(rows[parts == part])
        at += 1
    tree = Tree(np.array(centers), children, leaf, longest, leaves)
    home = leaves_of(tree, x)
    trials = rng.permutation(len(x))[:TRIALS]
    places = []
    for i in trials.tolist():
        turn = np.empty(leaves, dtype=int)
        turn[visited(tree, x[i], leaves)] = np.arange(leaves)
        near = np.argsort(-(x @ x[i]), kind="stable")
        places.append(turn[home[near[near != i][:nearest]]])
    turns = np.sort(np.concatenate(places))
    needed = turns[int(np.ceil(recall * len(turns))) - 1] + 1 if len(turns) else leaves
    return tree._replace(visits=int(needed))


def kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """The cluster of each point after some rounds of Lloyd's algorithm."""
    centers = points[rng.permutation(len(points))[:k]]
    for _ in range(rounds):
        part = _closest(points, centers)
        centers = np.array([points[part == j].mean(axis=0) if (part == j).any() else centers[j] for j in range(len(centers))])
    return _closest(points, centers)


def _closest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers * centers).sum(axis=1) - 2 * points @ centers.T).argmin(axis=1)


def leaves_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf that each row descends to."""
    points, out = lift(x, tree.longest), np.zeros(len(x), dtype=int)
    pending = [(0, np.arange(len(x)))]
    while pending:
        node, rows = pending.pop()
        if not tree.children[node]:
            out[rows] = tree.leaf[node]
            continue
        inside = np.array(tree.children[node])
        part = _closest(points[rows], tree.centers[inside])
        pending += [(child, rows[part == j]) for j, child in enumerate(inside.tolist()) if (part == j).any()]
    return out


def visited(tree: Tree, query: np.ndarray, count: int) -> list[int]:
    """The first ``count`` leaves of a walk that always opens the nearest cluster known."""
    point = np.append(query, 0.0) / np.linalg.norm(query)
    far = ((tree.centers - point) ** 2).sum(axis=1).tolist()
    queue, out = [(far[0], 0)], []
    while queue and len(out) < count:
        node = heapq.heappop(queue)[1]
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (far[child], child))
        else:
            out.append(tree.leaf[node])
    return out


def nearest_rows(rows: pd.DataFrame, visiting: pd.DataFrame, width: int, nearest: int) -> pd.DataFrame:
    """The best rows of a block for each visiting query, by exact inner products."""
    x, asked = matrix(rows["embedding"], width), matrix(visiting["embedding"], width)
    ids, found = rows["vec_id"].to_numpy(), []
    for query_id, query in zip(visiting["vec_id"], asked, strict=True) if len(rows) else ():
        # Summed row by row, equal vectors get equal scores.
        score = np.einsum("ij,j->i", x, query)
        score[ids == query_id] = -np.inf
        keep = np.arange(len(x))
        if len(x) > nearest:
            keep = np.flatnonzero(score >= np.partition(score, -nearest)[-nearest])
        keep = keep[np.lexsort([ids[keep], -score[keep]])][:nearest]
        keep = keep[ids[keep] != query_id]
        found.append((np.full(len(keep), query_id), ids[keep], score[keep]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))
