"""Prepares a text corpus for training, stage by stage.

Toxic documents go, one document of each group of near duplicates stays, secrets
are blanked, sources are mixed to their weights, and the mix is packed into
sequences. Each stage's result is written to the shared folder and read again,
so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterloom.llm.mixing import take_mix
from meterloom.llm.ngram_join import drop_near_duplicates
from meterloom.llm.packing import pack_stage
from meterloom.llm.secrets import redact_secrets
from meterloom.llm.toxicity import drop_toxic
from meterloom.session import new_work_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", take_mix),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
