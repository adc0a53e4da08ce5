"""Mixing sources to target weights by entropy balancing.

Each source has a share of the words of the mix. Document rates stay as near to
one as the targets allow: the solution tilts them exponentially by document
size, up to the most copies allowed. Its one multiplier per source is found by
Newton steps on the convex dual, each an aggregation over the number of
documents per source and size. Rates then become whole copies. All of it runs as
Spark SQL expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterloom.session import shared_dir

WEIGHTS = (5, 2, 1)
SHARE = 1.5  #: words of the mix per word of the input
MOST = 2  #: copies of a document at most
STEPS = 50
CLOSE = 1e-6
PHASES = 16
RANK_ROWS = 1_000  #: documents of equal source and size that are ranked together


def word_count(text: Column) -> Column:
    """Number of runs without white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST
) -> DataFrame:
    """Add to each source (source, source_size) its target of words.

    Weights repeat over the sources in code point order, null last. No target
    exceeds ``most`` times the source's size; what that cuts off is shared among
    the others by weight until none is above. The input has a row per source,
    so ordering it in one task stays small.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").isNull(), "source")
    by_level = Window.partitionBy(F.lit(0)).orderBy(F.col("ceiling") / F.col("weight"), F.col("source").isNull(), "source")
    everyone = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int") + 1
    ranked = sources.select(
        "source", "source_size",
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("weight"),
        (F.col("source_size") * float(most)).alias("ceiling"),
    )
    # Sources fill up in the order of their ceiling per weight. The level, in
    # words per weight, is right where the next source still stays below its own.
    filled = F.coalesce(F.sum("ceiling").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    tried = ranked.withColumn("level", (F.sum("source_size").over(everyone) * share - filled) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))
    return tried.withColumn("level", F.max(fits).over(everyone)).select(
        "source", "source_size",
        F.least("ceiling", F.coalesce(F.col("level") * F.col("weight"), "ceiling")).alias("target"),
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: int = MOST
) -> DataFrame:
    """Return doc_id, size, source_size, target, copies, taken and row_hash for every row.

    ``size`` counts words, ``target`` is what the row's source is to give and
    ``taken`` the words that its copies give; ``row_hash`` identifies the text. A
    null source is a source of its own. Null and empty texts have size 0 and are
    taken once. Repeated rows are mixed like any others, and reruns choose the
    same copies; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("row_hash")
    ).checkpoint()
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n")).checkpoint()
    sources = counts.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(sources, weights, share, most).checkpoint()
    plan = whole_copies(balance(counts, targets, most)).checkpoint()

    group = Window.partitionBy("source", "size", "part")
    extra = (F.count("*").over(group) * F.col("extra") / F.col("n") + F.when(F.col("n") > RANK_ROWS, _uniform("part")).otherwise(0.5))
    rank = F.row_number().over(group.orderBy("row_hash", "doc_id"))
    copies = F.col("whole") + (rank <= F.floor(extra)).cast("long")
    return (
        _with_source(sized, plan, "size")
        .withColumn("part", F.pmod("row_hash", F.ceil(F.col("n") / RANK_ROWS)))
        .withColumn("copies", copies)
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "row_hash")
    )


def balance(counts: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """Add source_size, target and rate to the counts (source, size, n).

    The rate of a document is exp(tilt * size / mean size), at most ``most``.
    Newton steps that leave the known bounds of a tilt are replaced by halving.
    """
    mean = counts.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"))
    state = _with_source(targets, mean).select(
        "*", F.lit(0.0).alias("tilt"), (-30.0 * F.col("mean")).alias("low"), (math.log(most) * F.col("mean") + 1).alias("high")
    ).checkpoint()
    pull = F.col("tilt") * F.col("size") / F.col("mean")
    rate = F.when(F.col("size") == 0, 1.0).when(F.col("target") >= most * F.col("source_size"), float(most)).otherwise(
        F.exp(F.least(pull, F.lit(math.log(most))))
    )
    for _ in range(STEPS):
        words = F.col("n") * F.col("size") * rate
        slope = F.when(pull < math.log(most), words * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = _with_source(counts, state).groupBy("source").agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
        gap = F.col("words") - F.col("target")
        newton = F.col("tilt") - F.try_divide(gap, "slope")
        middle = (F.col("low") + F.col("high")) / 2
        state = (
            _with_source(state, sums)
            .withColumn("low", F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("tilt")).otherwise(F.col("high")))
            .withColumn("close", F.abs(gap) <= F.col("target") * CLOSE)
            .withColumn("next", F.when(F.col("close"), F.col("tilt")).when((newton > F.col("low")) & (newton < F.col("high")), newton).otherwise(middle))
            .select(*(c for c in state.columns if c not in ("tilt", "close")), F.col("next").alias("tilt"), "close")
            .checkpoint()
        )
        if not state.where("not close").take(1):
            break
    return _with_source(counts, state).select("source", "size", "n", "source_size", "target", rate.alias("rate"))


def whole_copies(rates: DataFrame) -> DataFrame:
    """Replace each rate by ``whole`` copies of all n documents and one more of ``extra`` of them.

    Fractions add up from the largest size down, and a copy is due whenever the
    sum passes a whole number, so the words taken miss the target by less than
    the largest document. Several starting points of the sum are tried per
    source, and the nearest to the target is kept. A window holds a source's
    distinct sizes, never its documents.
    """
    running = Window.partitionBy("source", "phase").orderBy(F.desc("size"))
    part = F.col("n") * (F.col("rate") - F.floor("rate"))
    tried = rates.withColumn("phase", F.explode(F.array(*(F.lit((k + 0.5) / PHASES) for k in range(PHASES)))))
    summed = tried.withColumn("part", part).withColumn("sum", F.sum("part").over(running) + F.col("phase"))
    before = F.coalesce(F.lag("sum").over(running), F.col("phase"))
    dealt = summed.withColumn("extra", F.floor("sum") - F.floor(before)).withColumn("whole", F.floor("rate"))
    words = F.sum((F.col("whole") * F.col("n") + F.col("extra")) * F.col("size"))
    best = dealt.groupBy("source", "phase", "target").agg(words.alias("words")).groupBy("source").agg(
        F.min_by("phase", F.struct(F.abs(F.col("words") - F.col("target")), "phase")).alias("best")
    )
    return _with_source(dealt, best).where("phase = best").select("source", "size", "n", "source_size", "target", "whole", "extra")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document of the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken", "copies")


def take_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it is taken.

    Rows that repeat both doc_id and text are taken equally often.
    """
    copies = mix_sources(docs).where("copies > 0").groupBy("row_hash").agg(F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_hash"))
    repeated = rows.join(copies, "row_hash").select("doc", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("doc.*")


def _with_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Join on source, where null equals null, and further keys."""
    renamed = right.withColumnsRenamed({k: f"{k}_right" for k in ("source", *keys)})
    same = F.col("source").eqNullSafe(F.col("source_right"))
    for key in keys:
        same = same & (F.col(key) == F.col(f"{key}_right"))
    return left.join(renamed, same).drop(*(f"{k}_right" for k in ("source", *keys)))


def _uniform(*columns: str) -> Column:
    return F.pmod(F.xxhash64("source", "size", *columns), F.lit(1 << 20)) / float(1 << 20)
