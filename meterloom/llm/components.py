"""Connected components and grouped link search, both fully distributed.

Items are compared within groups: either the buckets that they share, or coarse
groups of all buckets that overlap. A group is compared inside tasks, block
against block, and each task returns one row per item with its number of links,
so the pairs of a large group are counted but never become rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterloom.session import shared_dir

BLOCK_ROWS = 1000
BLOCK_WEIGHT = 4_000_000
SPREAD = 64  #: parts that the neighbours of one node are dealt into


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the edges (a, b: long) to the smallest node it reaches.

    Returns (id, component) with one row per node that has an edge to another.
    Each pass points neighbours at the smallest one seen (large star, then small
    star) and is checkpointed; passes stop when the pointers no longer change.
    """
    shared_dir(edges.sparkSession)
    pointers = edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    mark = None
    while True:
        large = (
            _with_least(pointers.union(pointers.select("b", "a"))).where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            _with_least(large).where("b != m")
            .select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
        )
        pointers = small.union(lowest).distinct().checkpoint()
        now = pointers.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    roots = pointers.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pointers.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def _with_least(edges: DataFrame) -> DataFrame:
    """Add m, the smallest b of each a. A hub's edges are joined in parts, so no task gets all of them."""
    dealt = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(SPREAD)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("m"))
    least = parts.groupBy("a").agg(F.min("m").alias("m"), F.collect_list("part").alias("parts"))
    return dealt.join(least.select("a", "m", F.explode("parts").alias("part")), ["a", "part"]).drop("part")


def shared_buckets(members: DataFrame) -> DataFrame:
    """bucket and first (smallest id) of the buckets that hold several of the items in (id, bucket).

    They are written out, so that a join with them can split a bucket of many items.
    """
    ends = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return ends.where("first != last").drop("last").checkpoint()


def coarse_groups(members: DataFrame) -> DataFrame:
    """Group items that share buckets: (id, bucket) to (id, component).

    Items alone in all of their buckets are left out.
    """
    edges = members.join(shared_buckets(members), "bucket").select(F.col("id").alias("a"), F.col("first").alias("b"))
    return connected_components(edges)


def search_groups(
    items: DataFrame, sizes: DataFrame, groups: DataFrame, make_linked: Callable[[pd.DataFrame], Callable[[int, np.ndarray], np.ndarray]]
) -> DataFrame:
    """Compare all items of each group and return their links.

    ``groups`` holds id and component, the number of a group. An item may be in
    several groups; ``make_linked`` must then link a pair in one of them only.
    ``items`` holds id, copies (rows the item stands for) and what ``make_linked``
    reads, ``sizes`` id and weight (the item's size in memory units). That function gets a block of
    items and returns ``linked(i, others)``: which of the rows ``others`` link
    with row i. Returns (id, n_links, component) for items that have a link; rows that
    repeat an id are one item.
    """
    sized = items.join(groups, "id")
    totals = groups.join(sizes, "id").groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("weight") / BLOCK_WEIGHT)).cast("int").alias("blocks"),
        F.count("*").alias("members"),
        F.sum("weight").alias("total"),
    ).checkpoint()
    bins = totals.where("blocks = 1").agg(
        F.ceil(F.greatest(F.sum("members") / BLOCK_ROWS, F.sum("total") / BLOCK_WEIGHT)).cast("long")
    ).first()[0] or 1
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        sized.join(totals.select("component", "blocks"), "component")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("alone", F.col("blocks") == 1)
        .withColumn("bin", F.when(F.col("alone"), F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")))
        .drop("other", "blocks")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _compare(rows, make_linked)

    found = dealt.groupBy("alone", "bin", "low", "high").applyInPandas(compare, "id long, n_links long, root long").checkpoint()
    counted = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    return counted.join(linked, "id")


def _compare(rows: pd.DataFrame, make_linked: Callable) -> pd.DataFrame:
    rows = rows.drop_duplicates(["component", "id"]).sort_values(["component", "id"], ignore_index=True)
    linked = make_linked(rows)
    ids, copies, block = rows["id"].to_numpy(), rows["copies"].to_numpy(), rows["block"].to_numpy()
    crossing = rows["low"].iat[0] != rows["high"].iat[0]
    links = np.zeros(len(rows), dtype=np.int64)
    parent = list(range(len(rows)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for start, stop in _runs(rows["component"].to_numpy()):
        for i in range(start, stop - 1):
            others = np.arange(i + 1, stop)
            if crossing:
                others = others[block[others] != block[i]]
            hits = linked(i, others) if len(others) else others
            if len(hits):
                links[i] += copies[hits].sum()
                links[hits] += copies[i]
                for j in hits.tolist():
                    x, y = root(i), root(j)
                    parent[max(x, y)] = min(x, y)
    kept = np.flatnonzero(links)
    return pd.DataFrame({"id": ids[kept], "n_links": links[kept], "root": ids[[root(i) for i in kept.tolist()]]})


def _runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)], strict=True)
