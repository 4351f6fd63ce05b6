"""Mix sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root, stage_table

#: What stands between words: the space and the five ASCII controls from tab to carriage return.
SPACE = " \t\n\x0b\f\r"
#: A word with the space that follows it.
WORD = r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"

#: Each of the nested histograms splits a bucket by so many bits of the hash.
BUCKET_BITS = 12
LEVELS = 3


def _bucket(level: int) -> Column:
    """The leading bits of a document's hash, down to a histogram's level."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - BUCKET_BITS * level)


def _targets(sources: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """Share a budget among sources by weight, none above ``most`` times its size.

    What a full source can't take is shared anew by weight. That ends at one
    level: each source gets its weight times the level, or its most. With sources
    in the order in which they fill up, the level follows from running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everywhere = Window.partitionBy()
    return (
        sources.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everywhere) * float(budget) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(after))
        .withColumn("level", F.min(F.when(F.expr("level <= fills_at"), F.struct("fills_at", "level"))).over(everywhere)["level"])
        .select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("level"), "most")).alias("target"))
    )


def mix_plan(sized: DataFrame, weights: Sequence[float], budget: float, most: float) -> DataFrame:
    """For each source, its target and the hash threshold below which documents are taken once more.

    ``sized`` has ``doc_id``, ``source`` and ``size``. A source's documents are all
    taken ``whole`` times; the rest of its target is filled from the smallest
    hashes up. A histogram of sizes by leading hash bits finds the bucket in which
    the rest runs out, and only that bucket is split by further bits.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = (
        _targets(sources, weights, budget, most)
        .withColumn("whole", F.when(F.expr("source_size > 0"), F.expr("cast(round(target) as bigint) div source_size")).otherwise(0))
        .withColumn("rest", F.expr("cast(round(target) as bigint) - whole * source_size"))
        .checkpoint()
    )
    edge = plan.select("source", "rest", F.lit(0).cast("long").alias("edge"))
    for level in range(1, LEVELS + 1):
        running = Window.partitionBy("source").orderBy("bucket")
        edge = (
            sized.withColumn("bucket", _bucket(level))
            .withColumn("above", _bucket(level - 1) if level > 1 else F.lit(0).cast("long"))
            .alias("d")
            .join(edge.alias("e"), F.expr("d.source <=> e.source and d.above = e.edge"))
            .groupBy("d.source", "bucket")
            .agg(F.sum("size").alias("edge_size"), F.first("rest").alias("rest"))
            .withColumn("until", F.sum("edge_size").over(running))
            .where("until > rest and until - edge_size <= rest")
            .select("source", F.expr("rest - until + edge_size").alias("rest"), F.col("bucket").alias("edge"), "edge_size")
            .checkpoint()
        )
    return (
        plan.drop("rest").alias("p")
        .join(edge.alias("e"), F.expr("p.source <=> e.source"), "left")
        .select("p.*", "rest", "edge", "edge_size")
    )


def _taken() -> Column:
    return F.col("whole") * F.col("size") + F.coalesce(
        F.when(_bucket(LEVELS) < F.col("edge"), F.col("size"))
        .when(_bucket(LEVELS) == F.col("edge"), F.floor(F.expr("size * rest / edge_size"))),
        F.lit(0),
    )


def _words() -> Column:
    """The number of words, as the length of the text with a letter for each: ``regexp_count`` keeps a copy of every word."""
    letters = F.regexp_replace(F.ltrim("text", F.lit(SPACE)), WORD, "w")
    return F.coalesce(F.length(letters), F.lit(0)).cast("long")


def _sizes_and_plan(
    documents: DataFrame, weights: Sequence[float], budget: float, most: float
) -> tuple[DataFrame, DataFrame]:
    """Both are staged: sizes are counted once, and Spark knows how small the plan is."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    sized = stage_table(spark, documents.select("doc_id", "source", _words().alias("size")), "mix_sizes")
    return sized, stage_table(spark, mix_plan(sized, weights, budget, most), "mix_plan")


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0
) -> DataFrame:
    """How many words of every document a mix with target weights takes.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for a null text),
    ``source_size``, ``target`` (of its source) and ``taken`` (words, counting
    repeats), one row per document. Sources in code point order, null last, take
    ``weights`` in turn and share ``budget`` times all words, none more than
    ``most`` times its own. Every source meets its target to the word: all its
    documents are taken equally often but for those below a hash threshold, taken
    once more, and the document at the threshold, taken in part. The hash is of
    the id alone, so reruns agree and rows that repeat an id are taken alike.
    """
    sized, plan = _sizes_and_plan(documents, weights, budget, most)
    return (
        sized.alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .select("doc_id", "d.source", "size", "source_size", "target", _taken().cast("long").alias("taken"))
    )


def repeat_to_mix(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, most: float = 2.0
) -> DataFrame:
    """The mix itself: each document's row as often as ``mix_sources`` takes it, with its columns.

    The one document of each source that the mix takes in part is rounded to a
    whole number of rows. Documents without words follow their source's others,
    once at most.
    """
    _, plan = _sizes_and_plan(documents, weights, budget, most)
    copies = F.expr("if(size = 0, least(1, whole), cast(round(taken / size) as int))")
    return (
        documents.select(F.struct("*").alias("row"), "doc_id", "source", _words().alias("size")).alias("d")
        .join(plan.alias("p"), F.expr("d.source <=> p.source"))
        .withColumn("taken", _taken())
        .select(F.explode(F.array_repeat("row", copies.cast("int"))).alias("row"))
        .select("row.*")
    )
