"""Toxicity of texts by compression distance.

Two zstandard dictionaries are trained on labelled documents: one on ordinary
text, one on the passages that toxic documents have and ordinary ones lack. Each
window of a text is compressed twice, with the ordinary dictionary alone and with
the toxic one set before it. The bytes that the second saves show how much of the
window reads like toxic text; a calibrated logistic threshold over these savings
gives the score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.llm.logistic import fit_logistic, probability
from meterloom.llm.sampling import labelled_sample
from meterloom.llm.textarrays import mix

WINDOW = 64  #: bytes compressed at a time
LEVEL = 12
GRAM = 5  #: bytes of the runs that tell toxic passages from ordinary ones
GRAM_BITS = 22  #: of the table that counts them
LEARN_ROWS = 12_000  #: bound on the labelled documents used for training
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 4_096


class Model(NamedTuple):
    """Dictionaries and the logistic threshold; without dictionaries every score is ``rate``."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray
    rate: float


def held_out(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """Rows kept from training: those whose hashed doc_id falls in part 0."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def learn(docs: DataFrame, labels: DataFrame, rows: int = LEARN_ROWS) -> Model:
    """Train on at most ``rows`` labelled documents outside the held-out part.

    Toxic and ordinary documents are drawn apart, by the smallest hashes of their
    doc_id, so rare toxic ones are found and reruns agree. Null texts and null
    labels are left out.
    """
    sample, share = labelled_sample(docs, labels.where(~held_out()), "toxic", rows)
    taken = sample.toArrow().sort_by("doc_id")
    texts = [t.lower().encode("utf-8", "replace") for t in taken["text"].to_pylist()]
    return fit(texts, taken["label"].to_numpy() == 1, share)


def fit(texts: Sequence[bytes], toxic: np.ndarray, rate: float) -> Model:
    """Train dictionaries on two thirds of the texts and calibrate on the others.

    ``rate`` is the share of toxic documents where the texts come from.
    """
    if toxic.sum() < 6 or (~toxic).sum() < 6:
        return Model(b"", b"", np.zeros(6), rate)
    order = np.argsort(~toxic, kind="stable")
    tuning = np.zeros(len(toxic), dtype=bool)
    tuning[order[::3]] = True
    train = [t for t, skip in zip(texts, tuning, strict=True) if not skip]
    marks = toxic[~tuning]
    passages = toxic_passages(train, marks)
    plain = [t for t, mark in zip(train, marks, strict=True) if not mark]
    every = 128 * (1 + sum(map(len, plain)) // (128 * 20_000))
    samples = [t[k : k + 128] for t in plain for k in range(0, len(t), every)]
    model = Model(
        _dictionary(samples, ORDINARY_BYTES),
        _dictionary([b"".join(passages[k : k + 8]) for k in range(0, len(passages), 8)], TOXIC_BYTES),
        np.zeros(6),
        rate,
    )
    measure = measurer(model)
    features = np.array([measure(t) for t, use in zip(texts, tuning, strict=True) if use])
    return model._replace(weights=fit_logistic(features, toxic[tuning], rate))


def toxic_passages(texts: Sequence[bytes], toxic: np.ndarray) -> list[bytes]:
    """Stretches of toxic texts made of byte runs far more common there than in ordinary ones."""
    counts = np.zeros((2, 1 << GRAM_BITS), dtype=np.int32)
    for text, mark in zip(texts, toxic, strict=True):
        counts[int(mark), np.unique(_grams(text))] += 1
    inside, outside = counts[1], counts[0] * (toxic.sum() / max(1, (~toxic).sum()))
    marked = (inside >= 3) & (inside > 20 * outside)
    marked[marked] = inside[marked] * np.log((inside[marked] + 0.5) / (outside[marked] + 0.5)) >= 12
    out = []
    for text, mark in zip(texts, toxic, strict=True):
        if mark and len(text) >= GRAM:
            hit = np.concatenate([[0], marked[_grams(text)], [0]]).astype(np.int8)
            edges = np.flatnonzero(np.diff(hit))
            out += [text[a : b + GRAM - 1] for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)]
    return [out[i] for i in np.random.default_rng(0).permutation(len(out))]


def measurer(model: Model) -> Callable[[bytes], list[float]]:
    """Return a function that measures a text's savings: mean, mean over one byte, share of two or more, most, size."""
    plain, toxic = _compressor(model.ordinary), _compressor(model.toxic + model.ordinary)

    def measure(text: bytes) -> list[float]:
        windows = [text[k : k + WINDOW] for k in range(0, len(text), WINDOW)] or [b""]
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows], dtype=np.float64)
        over = np.maximum(saved - 1, 0)
        return [1.0, saved.mean(), over.mean(), (saved >= 2).mean(), saved.max() / 10, np.log1p(len(windows)) / 10]

    return measure


def toxicity(text: Column, model: Model) -> Column:
    """Score (0 to 1, higher: likelier toxic) of a whole text.

    Only the texts go to the Python workers, which hold one lower-cased text at a time.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        measure = measurer(model) if model.ordinary else None
        for texts in batches:
            if measure:
                features = [measure(t.lower().encode("utf-8", "replace") if isinstance(t, str) else b"") for t in texts]
                yield pd.Series(probability(np.array(features).reshape(-1, 6) @ model.weights))
            else:
                yield pd.Series(np.full(len(texts), model.rate))

    return score(text)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Return doc_id and score of every whole text.

    Null and empty texts get the score of a text without any toxic passage.
    Repeated rows are scored alike; other columns are ignored.
    """
    return docs.select("doc_id", toxicity(F.col("text"), model).alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and predicted label of every document, with the held-out rows marked."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below one half, with all their columns."""
    model = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))

    return docs.where(toxicity(F.col("text"), model) < 0.5)


def _grams(text: bytes) -> np.ndarray:
    """A number below 2 ** GRAM_BITS for each run of bytes."""
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint64)
    count = max(0, len(data) - GRAM + 1)
    code = np.zeros(count, dtype=np.uint64)
    for k in range(GRAM):
        code = (code << np.uint64(8)) | data[k : k + count]
    return (mix(code) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; too few samples serve as they are."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def _compressor(content: bytes) -> Callable[[bytes], bytes]:
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False).compress
