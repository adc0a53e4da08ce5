"""Quality of texts by a naive Bayes support vector machine.

A text is described by which runs of one to three bytes it holds. Each of these
indicators is scaled by the log ratio of its frequency in good and in poor
documents, and a linear model with hinge loss is fitted to the scaled
indicators by dual coordinate descent. A logistic curve, fitted to documents
left out of that, turns the distance from the border into a score.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.logistic import fit_logistic, probability
from meterloom.llm.sampling import labelled_sample
from meterloom.llm.textarrays import mix

RUNS = (1, 2, 3)  #: bytes
TABLE_BITS = 18  #: of the table that runs are hashed into
LEARN_ROWS = 12_000  #: bound on the labelled documents used for training
PIECE = 1 << 20  #: bytes of a text looked at together
COST = 1.0  #: of a document on the wrong side of the border
PASSES = 20  #: over the training documents


class Model(NamedTuple):
    """``ratios`` scales the indicators, ``weights`` belongs to the scaled ones; ``curve`` gives the score."""

    ratios: np.ndarray
    weights: np.ndarray
    curve: np.ndarray


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from training: those whose hashed doc_id leaves 1 when divided by 3."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def indicators(text: str | None) -> np.ndarray:
    """The table places of all runs of a whole text, each once; null is empty."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    held = np.zeros(1 << TABLE_BITS, dtype=bool)
    for start in range(0, len(data), PIECE):
        piece = data[start : start + PIECE + max(RUNS) - 1].astype(np.uint64)
        for size in RUNS:
            count = max(0, len(piece) - size + 1)
            code = np.full(count, size, dtype=np.uint64)
            for k in range(size):
                code = (code << np.uint64(8)) | piece[k : k + count]
            held[mix(code) >> np.uint64(64 - TABLE_BITS)] = True
    return np.flatnonzero(held).astype(np.uint32)


def learn(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> Model:
    """Train on at most ``rows`` labelled documents outside the held-out part.

    Their texts are turned into indicators in Spark's tasks, so what reaches the
    driver is bounded by the size of the table for every text.
    """
    sample, share = labelled_sample(docs, labels.where(~held_out()), "quality", rows)
    places = F.pandas_udf(lambda texts: texts.map(lambda t: indicators(t).tobytes()), "binary")
    taken = sample.select("doc_id", "label", places("text").alias("places")).toArrow().sort_by("doc_id")
    return fit([np.frombuffer(p.as_buffer(), dtype=np.uint32) for p in taken["places"]], taken["label"].to_numpy() == 1, share)


def fit(texts: Sequence[np.ndarray], good: np.ndarray, share: float) -> Model:
    """Fit the border on two thirds of the texts and the curve on the others.

    ``share`` is the share of good documents where the texts come from; it is
    every text's score when a label has fewer than six texts.
    """
    size = 1 << TABLE_BITS
    if min(good.sum(), (~good).sum()) < 6:
        odds = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
        return Model(np.zeros(size), np.zeros(size), np.array([odds, 0.0]))
    tuning = np.zeros(len(good), dtype=bool)
    tuning[np.argsort(good, kind="stable")[::3]] = True
    train = np.flatnonzero(~tuning)
    counts = np.ones((2, size))
    for i in train:
        counts[int(good[i]), texts[i]] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    weights = descend([texts[i] for i in train], np.where(good[train], 1.0, -1.0), ratios)
    distances = np.array([distance(texts[i], ratios, weights) for i in np.flatnonzero(tuning)])
    curve = fit_logistic(np.column_stack([np.ones(len(distances)), distances]), good[tuning], share)
    return Model(ratios, weights, curve)


def descend(texts: Sequence[np.ndarray], signs: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Minimise the hinge loss of the scaled indicators, one document's multiplier at a time."""
    weights, multipliers = np.zeros(len(ratios)), np.zeros(len(texts))
    rng = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in rng.permutation(len(texts)):
            scaled = _scaled(texts[i], ratios)
            slope = signs[i] * (weights[texts[i]] @ scaled) - 1
            square = scaled @ scaled
            moved = min(max(multipliers[i] - slope / square, 0.0), COST) if square else 0.0
            weights[texts[i]] += (moved - multipliers[i]) * signs[i] * scaled
            multipliers[i] = moved
    return weights


def distance(text: np.ndarray, ratios: np.ndarray, weights: np.ndarray) -> float:
    """How far a text lies from the border, positive on the side of good ones."""
    return float(weights[text] @ _scaled(text, ratios))


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id and score (0 to 1, higher: likelier good) of every whole text.

    Null and empty texts lie on the border and get the score of that. Repeated
    rows are scored alike; other columns are ignored.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        far = np.array([distance(indicators(t), model.ratios, model.weights) for t in texts], dtype=np.float64)
        return pd.Series(probability(model.curve[0] + model.curve[1] * far))

    return docs.select("doc_id", score("text").alias("score"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and predicted label of every document, with the held-out rows marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _scaled(text: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """A text's indicators scaled by their ratios, to length 1."""
    values = ratios[text]
    return values / max(np.sqrt(values @ values), 1e-12)
