"""Language of texts by a convolutional network over their bytes.

Filters of several widths slide over windows of fixed length, each filter keeps
its highest response, and a softmax over these gives the language of the window.
The network is trained in numpy on labelled texts. A text's language is the one
with the highest mean probability over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.sampling import bounded_sample
from meterloom.llm.textarrays import text_chunks

WINDOW = 128  #: bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  #: per width
LEARN_ROWS = 4_000  #: bound on the labelled documents used for training
WINDOWS_PER_TEXT = 8  #: training windows, spread over the text
EPOCHS, BATCH, RATE = 3, 128, 0.01
BATCH_WINDOWS = 1024
UNKNOWN = "und"


class Network(NamedTuple):
    """``filters[w]`` has shape (width, 256, FILTERS); ``dense`` maps responses to languages."""

    languages: list[str]
    filters: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray


def held_out(doc_id: str = "doc_id", parts: int = 5) -> F.Column:
    """Rows kept from training: those whose hashed doc_id falls in part 0."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def windows(text: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, the last filled up with zeros."""
    data = np.frombuffer(text, dtype=np.uint8)
    out = np.zeros((max(1, -(-len(data) // WINDOW)), WINDOW), dtype=np.uint8)
    out.ravel()[: len(data)] = data
    return out


def learn(docs: DataFrame, rows: int = LEARN_ROWS) -> Network:
    """Train on at most ``rows`` labelled documents outside the held-out part.

    The rows taken are those with the smallest hash of their doc_id, so reruns agree.
    """
    usable = docs.where(~held_out() & F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    taken = bounded_sample(usable.select("doc_id", "text", "lang"), "doc_id", rows)
    return fit(taken["text"].tolist(), taken["lang"].tolist())


def fit(texts: Sequence[str], labels: Sequence[str]) -> Network:
    """Train a network by Adam on windows spread over each text."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(0)
    count = len(WIDTHS) * FILTERS
    weights = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    weights += [rng.normal(0, 0.1, (count, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)]
    if len(languages) < 2:
        return Network(languages, weights[:-2], *weights[-2:])
    held, marks = [], []
    for text, label in zip(texts, labels, strict=True):
        rows = windows(text.encode("utf-8", "replace"))
        held.append(rows[:: -(-len(rows) // WINDOWS_PER_TEXT)])
        marks += [languages.index(label)] * len(held[-1])
    x, y = np.concatenate(held), np.array(marks)
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for k in range(0, len(x), BATCH):
            step += 1
            rows = order[k : k + BATCH]
            for w, g, m, v in zip(weights, _gradients(weights, x[rows], y[rows]), first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Network(languages, weights[:-2], *weights[-2:])


def _gradients(weights: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    pooled, places = [], []
    for table in weights[:-2]:
        spots = WINDOW - len(table) + 1
        response = sum(part[x[:, k : k + spots]] for k, part in enumerate(table))
        places.append(response.argmax(axis=1))
        pooled.append(np.take_along_axis(response, places[-1][:, None], axis=1)[:, 0])
    features = np.concatenate(pooled, axis=1)
    error = _softmax(features @ weights[-2] + weights[-1])
    error[np.arange(len(y)), y] -= 1
    error /= len(y)
    back = error @ weights[-2].T
    out = []
    columns = np.arange(FILTERS)
    for i, (table, place) in enumerate(zip(weights[:-2], places, strict=True)):
        pull = back[:, i * FILTERS : (i + 1) * FILTERS].ravel()
        out.append(np.stack([
            np.bincount((np.take_along_axis(x, place + k, axis=1).astype(np.int64) * FILTERS + columns).ravel(), pull, 256 * FILTERS)
            for k in range(len(table))
        ]).reshape(table.shape).astype(np.float32))
    return [*out, features.T @ error, error.sum(axis=0)]


def predictor(network: Network):
    """Return a function from rows of windows to language probabilities.

    The responses to two neighbouring bytes are looked up at once.
    """
    two, three, four = network.filters
    left, right = np.repeat(np.arange(256), 256), np.tile(np.arange(256), 256)
    low = np.float32(-1e30)
    here = np.concatenate([t[0][left] + t[1][right] for t in (two, three, four)], axis=1)
    ahead = np.concatenate([three[2][left], four[2][left] + four[3][right]], axis=1)

    def probabilities(x: np.ndarray) -> np.ndarray:
        out = []
        for k in range(0, len(x), BATCH_WINDOWS):
            rows = x[k : k + BATCH_WINDOWS].astype(np.int64)
            pairs = np.zeros((len(rows), WINDOW + 1), dtype=np.int64)
            pairs[:, : WINDOW - 1] = rows[:, :-1] * 256 + rows[:, 1:]
            pairs[:, WINDOW - 1] = rows[:, -1] * 256
            features = np.empty((len(rows), 3 * FILTERS), dtype=np.float32)
            for i in range(0, len(rows), 16):
                some = pairs[i : i + 16]
                response = here[some[:, : WINDOW - 1]]
                response[:, :-1, FILTERS:] += ahead[some[:, 2:WINDOW]]
                response[:, -1, FILTERS:] = low
                response[:, -2, 2 * FILTERS :] = low
                features[i : i + 16] = response.max(axis=1)
            out.append(_softmax(features @ network.dense + network.bias))
        return np.concatenate(out)

    return probabilities


def predict_languages(docs: DataFrame, network: Network) -> DataFrame:
    """Return doc_id, lang_pred and score (0 to 1) of every whole text.

    Null texts and texts without a letter are ``und`` with score 0, and so is
    every text when no labelled text was there to learn from. Repeated rows are
    predicted alike; other columns are ignored.
    """

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        probabilities = predictor(network)
        for batch in batches:
            names, scores = np.full(len(batch), UNKNOWN, dtype=object), np.zeros(len(batch))
            for first, texts in text_chunks(batch["text"]):
                rows = [windows(t) for t in texts]
                starts = np.cumsum([0, *map(len, rows)])
                filled = np.concatenate([np.minimum(WINDOW, np.maximum(1, len(t) - WINDOW * np.arange(len(r)))) for t, r in zip(texts, rows, strict=True)])
                mass = np.add.reduceat(probabilities(np.concatenate(rows)) * filled[:, None], starts[:-1])
                mass /= mass.sum(axis=1, keepdims=True)
                names[first : first + len(texts)] = np.array(network.languages, dtype=object)[mass.argmax(axis=1)]
                scores[first : first + len(texts)] = mass.max(axis=1)
            silent = ~batch["lettered"].to_numpy(dtype=bool)
            names[silent], scores[silent] = UNKNOWN, 0.0
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names, "score": scores})

    schema = "doc_id long, lang_pred string, score double"
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    if not network.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text", lettered).mapInPandas(predict, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out rows marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return predict_languages(docs, learn(docs)).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)
