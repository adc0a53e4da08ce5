"""Best-fit packing of tokenised documents into sequences of fixed length.

Every task packs its own pieces, largest first, each into the fullest sequence
that still takes it. Nearly full sequences are done. The others are merged up a
tree: the leftovers of several tasks meet in one task of the next round and are
packed again, each sequence as one item, until a round no longer saves any.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterloom.session import shared_dir

LENGTH = 1024
END_ID = 2
SPARE = 4  #: free tokens that a finished sequence may have
TASK_ITEMS = 200_000  #: pieces packed at a time in the first round
MERGE_ITEMS = 1_000  #: underfull sequences that meet in a task of the later rounds
ROUNDS = 8

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECE}, bin long, offset long, used long"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Return one row per piece of a document with its place in a sequence.

    A document is the ids of its text and ``end_id``; null and empty texts are
    the end alone. Only documents over ``length`` tokens are cut, the shorter
    piece first. ``sequence_id`` numbers the sequences, whose pieces lie side by
    side from offset 0. Repeated rows are packed as often as they occur; other
    columns are ignored. ``tokenizer`` names a byte-level vocabulary file.
    """
    shared_dir(docs.sparkSession)
    encoder = open(tokenizer, encoding="utf-8").read()

    def packer(level: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        return lambda batches: _pack_all(batches, length, level)

    pieces = docs.select("doc_id", "text").mapInPandas(lambda batches: _cut(batches, encoder, length, end_id), PIECE)
    placed = pieces.mapInPandas(packer(0), PLACED).checkpoint()
    done, before = [], None
    for level in range(1, ROUNDS + 1):
        left = placed.where(F.col("used") < length - SPARE)
        count = left.where("offset = 0").count()
        if count < 2 or (before and count > before * 0.98):
            break
        done.append(placed.where(F.col("used") >= length - SPARE))
        tasks = -(-count // MERGE_ITEMS)
        placed = left.repartition(tasks, F.xxhash64("bin", F.lit(level))).mapInPandas(packer(level), PLACED).checkpoint()
        before = count
    for part in done:
        placed = placed.union(part)
    return placed.select(*(c.split()[0] for c in PIECE.split(", ")), F.col("bin").alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table packed into sequences of 1024 tokens of the 50k byte-level vocabulary."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_tokenizer())


def pack_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The given documents packed like :func:`packed_documents`."""
    return pack_documents(docs, default_tokenizer())


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def text_encoder(vocabulary: str) -> Callable[[str], np.ndarray]:
    """Return a function from a text to its ids, for a byte-level vocabulary in JSON.

    Latin text takes a faster encoder built from the same vocabulary. Other
    scripts, whose character classes may differ between the two, and texts that
    hold a special token take the vocabulary's own encoder. Tasks of one worker
    process share what is built here.
    """
    data = json.loads(vocabulary)
    special = [t["content"] for t in data.get("added_tokens", [])]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(hidden)}
    ranks = {bytes(byte_of[c] for c in word): i for word, i in data["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    slow = re.compile("|".join(["[^\x00-ſ]", *map(re.escape, special)]))

    @lru_cache(maxsize=1)
    def own() -> Tokenizer:
        return Tokenizer.from_str(vocabulary)

    def encode(text: str) -> np.ndarray:
        if slow.search(text):
            return np.array(own().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.frombuffer(fast.encode_to_numpy(text), dtype="<u4")

    return encode


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Place the sizes, largest first, into the fullest bin with room; return bins and offsets.

    ``room`` is a bit set of the free sizes that occur, so finding the smallest
    sufficient one takes no search.
    """
    bins, offsets = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    free: list[list[int]] = [[] for _ in range(length + 1)]
    room, opened = 0, 0
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fits = room >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            chosen = free[gap].pop()
            if not free[gap]:
                room ^= 1 << gap
        else:
            gap, chosen, opened = length, opened, opened + 1
        bins[i], offsets[i] = chosen, length - gap
        if gap > size:
            free[gap - size].append(chosen)
            room |= 1 << (gap - size)
    return bins, offsets


def _cut(batches: Iterator[pd.DataFrame], vocabulary: str, length: int, end_id: int) -> Iterator[pd.DataFrame]:
    encode = text_encoder(vocabulary)
    end = np.array([end_id], dtype="<u4")
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            ids = np.concatenate([encode(text), end]) if isinstance(text, str) else end
            starts = [0, *range(len(ids) % length or length, len(ids), length)]
            for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes())))
        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])


def _pack_all(batches: Iterator[pd.DataFrame], length: int, level: int) -> Iterator[pd.DataFrame]:
    """Pack the rows of a task; rows that share a ``bin`` already stay together."""
    base, held, size = (level << 59) + (TaskContext.get().partitionId() << 36), [], 0

    def packed() -> tuple[pd.DataFrame, int]:
        rows = pd.concat(held, ignore_index=True)
        if "bin" in rows:
            item = np.unique(rows["bin"].to_numpy(), return_inverse=True)[1]
            sizes = np.zeros(item.max() + 1, dtype=np.int64)
            sizes[item] = rows["used"]
            before = rows["offset"].to_numpy()
        else:
            item, sizes, before = np.arange(len(rows)), rows["length"].to_numpy(), 0
        bins, offsets = best_fit(sizes, length)
        used = np.bincount(bins, weights=sizes).astype(np.int64)
        return rows.assign(bin=base + bins[item], offset=offsets[item] + before, used=used[bins][item]), len(used)

    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= TASK_ITEMS and "bin" not in batch:
            rows, opened = packed()
            yield rows
            base, held, size = base + opened, [], 0
    if size:
        yield packed()[0]
