"""Whitening of embeddings with covariances found from variances alone.

Components become whole numbers, so all sums are exact. For every dimension, and
for the sum of every pair of dimensions, tasks add up the squared distances from
the centre. Half of what the variance of a pair's sum exceeds the two single
variances by is their covariance. The eigenvectors of the assembled matrix then
turn the vectors into uncorrelated components of variance one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.session import shared_dir

SCALE, OFFSET = 64, 1_000_000  #: a component c becomes floor(SCALE * c) + OFFSET
COMPONENTS = 16
FLAT = 1e-12  #: variance, as a share of all, up to which a component is only rounding
BLOCK_ROWS = 4096


class Whitener(NamedTuple):
    """What vectors of one length are whitened with."""

    count: int  #: distinct vectors
    centre: np.ndarray  #: whole numbers next to the means
    rest: np.ndarray  #: sum of the distances from them, so that a mean is centre + rest / count
    axes: np.ndarray  #: an eigenvector over the root of its eigenvalue in each column
    explained: list[float]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the whole numbers x of each vector without null or non-finite components."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    return vectors.where(finite).select("vec_id", x.alias("x"))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Return each usable vector's leading whitened components.

    Output: vec_id, n (distinct vectors behind the statistics), deviation
    (exact sum of squares of n * x - S over the dimensions, S being their sums),
    whitened and explained (arrays, by falling eigenvalue) and identity_error
    (largest entry of the whitened covariance minus the identity).

    Null vectors and those with null or non-finite components are left out.
    Repeated vectors count once in the statistics and are whitened alike.
    Vectors of different lengths are whitened apart. Directions without variance
    have no component, so few or equal vectors get fewer, down to none.
    The driver holds one number for each pair of dimensions.
    """
    shared_dir(vectors.sparkSession)
    rows = whole_vectors(vectors)
    distinct = rows.select("x").distinct().checkpoint()
    models = fit(distinct, components)
    errors = identity_errors(distinct, models)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["x"].map(len)):
                if length:
                    m = models[length]
                    z = _centred(part["x"], m)
                    far = _exact(_exact(z, m.count**2) * m.count - m.rest, length)
                    yield pd.DataFrame({
                        "vec_id": part["vec_id"], "n": m.count,
                        "deviation": [Decimal(int(d)) for d in (far * far).sum(axis=1)],
                        "whitened": list(_whitened(z, m)), "explained": [m.explained] * len(part), "identity_error": errors[length],
                    })

    return rows.mapInPandas(
        project,
        "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double",
    )


def fit(distinct: DataFrame, components: int) -> dict[int, Whitener]:
    """The whitener of each vector length, from exact sums over the distinct vectors."""
    sums = _add_up(distinct, _sums)
    counts = {length: own.pop((-1, -1)) for length, own in sums.items()}
    centres = {length: np.array([own[i, i] // counts[length] for i in range(length)]) for length, own in sums.items()}
    squares = _add_up(distinct, lambda x: _squares(x, centres[x.shape[1]]))
    models = {}
    for length, centre in centres.items():
        n = counts[length]
        rest = [sums[length][i, i] - n * int(centre[i]) for i in range(length)]
        # n * n times the variance of each dimension and of each pair's sum.
        single = [n * squares[length][i, i] - rest[i] ** 2 for i in range(length)]
        covariance = np.empty((length, length))
        for i in range(length):
            covariance[i, i] = single[i] / n**2
            for j in range(i):
                both = n * squares[length][j, i] - (rest[i] + rest[j]) ** 2
                covariance[i, j] = covariance[j, i] = (both - single[i] - single[j]) / (2 * n**2)
        values, axes = np.linalg.eigh(covariance)
        values, axes = values[::-1], axes[:, ::-1]
        total = float(np.trace(covariance))
        kept = int((values[:components] > FLAT * total).sum())
        models[length] = Whitener(n, centre, np.array(rest), axes[:, :kept] / np.sqrt(values[:kept]), (values[:kept] / total).tolist() if kept else [])
    return models


def identity_errors(distinct: DataFrame, models: dict[int, Whitener]) -> dict[int, float]:
    """How far the covariance of the whitened distinct vectors is from the identity, by vector length."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {length: np.zeros((m.axes.shape[1],) * 2) for length, m in models.items()}
        for batch in batches:
            for length, x in batch["x"].groupby(batch["x"].map(len)):
                if length:
                    w = _whitened(_centred(x, models[length]), models[length])
                    sums[length] += w.T @ w
        for length, own in sums.items():
            i, j = np.indices(own.shape)
            yield pd.DataFrame({"length": length, "i": i.ravel(), "j": j.ravel(), "total": own.ravel()})

    found = distinct.mapInPandas(products, "length int, i int, j int, total double").groupBy("length", "i", "j").agg(F.sum("total").alias("total"))
    errors = dict.fromkeys(models, 0.0)
    for r in found.collect():
        errors[r.length] = max(errors[r.length], abs(r.total / models[r.length].count - (r.i == r.j)))
    return errors


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each usable vector of the embeddings table and whitened component.

    ``deviation`` is null where it doesn't fit a long.
    """
    found = whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    parts = F.arrays_zip("whitened", "explained")
    return found.select("vec_id", "n", "deviation", "identity_error", F.posexplode(parts).alias("place", "part")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened", "part.explained", "identity_error",
    )


def _add_up(distinct: DataFrame, measure) -> dict[int, dict[tuple[int, int], int]]:
    """Exact sums of what ``measure`` yields as (i, j, values) for blocks of vectors, by length and place."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = defaultdict(int)
        for batch in batches:
            for length, x in batch["x"].groupby(batch["x"].map(len)):
                for start in range(0, len(x) if length else 0, BLOCK_ROWS):
                    for i, j, values in measure(np.array(x.iloc[start : start + BLOCK_ROWS].tolist(), dtype=np.int64)):
                        for k, value in enumerate(values.tolist()):
                            totals[length, i, j + k] += value
        keys = np.array(list(totals), dtype=np.int64).reshape(-1, 3)
        yield pd.DataFrame({"length": keys[:, 0], "i": keys[:, 1], "j": keys[:, 2], "total": [Decimal(v) for v in totals.values()]})

    sums = distinct.mapInPandas(partial, "length int, i int, j int, total decimal(38,0)")
    out = defaultdict(dict)
    for r in sums.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect():
        out[r.length][r.i, r.j] = int(r.total)
    return out


def _sums(x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The number of vectors at place (-1, -1) and the sum of dimension i at (i, i)."""
    yield -1, -1, np.array([len(x)])
    for i, total in enumerate(_exact(x, len(x)).sum(axis=0).tolist()):
        yield i, i, np.array([total], dtype=object)


def _squares(x: np.ndarray, centre: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Squares of each centred dimension at (i, i) and of each pair's sum at (i, j), i < j."""
    z = _exact(x - centre, 4 * len(x))
    for i in range(z.shape[1]):
        both = z[:, i:] + z[:, i : i + 1]
        both[:, 0] = z[:, i]
        yield i, i, (both * both).sum(axis=0)


def _centred(x: pd.Series, model: Whitener) -> np.ndarray:
    return np.array(x.tolist(), dtype=np.int64) - model.centre


def _whitened(z: np.ndarray, model: Whitener) -> np.ndarray:
    return (z - model.rest / model.count) @ model.axes


def _exact(values: np.ndarray, times: int) -> np.ndarray:
    """The values as Python's whole numbers where ``times`` their squares might not fit 64 bits."""
    return values if int(np.abs(values).max(initial=0)) ** 2 * times < 1 << 62 else values.astype(object)
