"""Bounded samples of rows for training on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, count: int) -> pd.DataFrame:
    """At most ``count`` rows, one for each of the keys with the smallest hashes, in the order of their keys.

    Keys are chosen first, so the other columns of rows outside the sample never
    leave their tasks. Reruns agree; of rows that repeat a key the least stays.
    """
    keys = rows.select(key).distinct().orderBy(F.xxhash64(key), key).limit(count)
    others = [c for c in rows.columns if c != key]
    least = rows.join(keys, key, "left_semi").groupBy(key).agg(F.min(F.struct(*others)).alias("row"))
    return least.select(key, "row.*").toPandas().sort_values(key, ignore_index=True)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, count: int) -> tuple[DataFrame, float]:
    """At most ``count`` documents whose label is 0 or 1, and the share of label 1 among all such documents.

    Each label gives half of them, or more where the other has fewer. The rows
    are chosen from the keys alone, those with the smallest hashes, so no text
    outside the sample leaves its task and reruns agree. Returns doc_id, label
    and text; null texts are left out, and of rows that repeat a key the least
    stays.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    rare = min(count // 2, *(sizes.get(k, 0) for k in (0, 1)))
    keys = [
        known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(min(sizes.get(k, 0), count - rare))
        for k in (0, 1)
    ]
    # The keys are bounded by ``count``, so they fit every executor.
    taken = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(keys[0].union(keys[1])), "doc_id")
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    return taken.groupBy("doc_id", "label").agg(F.min("text").alias("text")), share
