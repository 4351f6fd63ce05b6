"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_smaller(pairs: DataFrame) -> DataFrame:
    return (
        pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def star_forest(links: DataFrame) -> DataFrame:
    """Link every node (``a``) straight to the smallest node of its component (``b``).

    ``links`` has two bigint columns ``a`` and ``b``. Each pass hangs the larger
    neighbours of a node, then the smaller ones, on its smallest neighbour, which
    takes about log(nodes) passes. Nodes are never gathered: a node with any
    number of links is a partial minimum and a join. Smallest nodes themselves
    have no row.
    """
    edges = _towards_smaller(links).checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = _towards_smaller(
            both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = _towards_smaller(
            edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest)
        ).checkpoint()
    return edges
