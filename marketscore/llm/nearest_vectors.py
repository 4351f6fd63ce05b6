"""Approximate nearest neighbours by inner product with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root, stage_table

#: Vectors, and queries, that one task multiplies at a time.
BLOCK_ROWS = 4096


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(axis=1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)


def k_means(vectors: np.ndarray, count: int, turns: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method, from a fixed random start."""
    centroids = vectors[np.random.default_rng(0).choice(len(vectors), count, replace=False)].copy()
    for _ in range(turns):
        nearest = squared_distances(vectors, centroids).argmin(axis=1)
        size = np.bincount(nearest, minlength=count)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, vectors)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    return centroids


@dataclass
class MultiIndex:
    """Centroids of both halves of the vectors; a cell is a pair of centroids.

    Vectors get one more component, so that all have the length ``longest`` and the
    nearest is the one with the largest inner product. A query's is 0.
    """

    first: np.ndarray
    second: np.ndarray
    longest: float

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, longest: float) -> "MultiIndex":
        half = sample.shape[1] // 2
        index = cls(np.empty(0), np.empty(0), longest)
        whole = index._extended(sample)
        index.first, index.second = k_means(whole[:, :half], centroids), k_means(whole[:, half:], centroids)
        return index

    def _extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0.0, self.longest**2 - (vectors**2).sum(axis=1)))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def _distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return squared_distances(vectors[:, :half], self.first), squared_distances(vectors[:, half:], self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self._distances(self._extended(vectors))
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)

    def query_distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._distances(np.concatenate([queries, np.zeros((len(queries), 1))], axis=1))


def probe(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells by growing summed distance until they hold ``wanted`` vectors.

    A heap holds the next candidate pairs; a pair enters once both its nearer neighbours have left.
    """
    by_first, by_second = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second, width = first.tolist(), second.tolist(), len(second)
    heap, taken, cells, held = [(first[by_first[0]] + second[by_second[0]], 0, 0)], [0] * len(first), [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        taken[i] = j + 1
        cell = by_first[i] * width + by_second[j]
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        if i + 1 < len(first) and taken[i + 1] == j:
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[j]], i + 1, j))
        if j + 1 < width and (i == 0 or taken[i - 1] > j + 1):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
    return cells


def _block_plan(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every cell: small cells share one, large ones are split."""
    start, count = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64)
    block, filled = 0, 0
    for cell, size in enumerate(sizes):
        if filled and filled + size > BLOCK_ROWS:
            block, filled = block + 1, 0
        start[cell], count[cell] = block, max(1, -(-size // BLOCK_ROWS))
        filled += size
        if count[cell] > 1:
            block, filled = block + count[cell], 0
    return start, count


def nearest_vectors(
    vectors: DataFrame,
    is_query: str,
    neighbours: int = 20,
    share: float = 0.7,
    centroids: int = 32,
    sample_rows: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """For the rows that ``is_query`` selects, the rows with the largest inner products.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, nearest first and ties by
    smaller id, without the query itself. Vectors that are null, zero, of another length than
    most, or hold a null or non-finite component take no part.

    Centroids are fitted on ``sample_rows`` vectors at most; every vector is indexed. A query
    visits cells by distance until they hold ``share`` of all vectors, and scores all
    that are in them exactly. The share sets recall: directions spread evenly, with few
    real neighbours, need about 0.7 for nine in ten; clustered vectors need far less.
    Equal vectors are indexed once, with as many of their ids as an answer can hold.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    most = neighbours + 1
    given = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    length = given.agg(F.mode(F.size("vector"), True)).first()[0]
    given = given.where(F.size("vector") == F.lit(length))
    in_order = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stage_table(
        spark,
        given.withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= most)
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")),
        "distinct_vectors",
    )
    longest = distinct.agg(F.max(F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))"))).first()[0]
    result = "query_id long, rank int, vec_id long, score double"
    if longest is None:
        return spark.createDataFrame([], result)
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(sample_rows).toPandas()["vector"]
    index = MultiIndex.fit(np.stack(sample), max(1, min(centroids, len(sample) // 8)), longest)

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(cell=index.cells(np.stack(batch["vector"])))

    indexed = stage_table(
        spark, distinct.mapInPandas(locate, "vector array<double>, ids array<long>, cell int"), "indexed_vectors"
    )
    sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in indexed.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    start, count = _block_plan(sizes)
    rounding = 1e-12 * longest**2

    queries = given.where(is_query)
    asked = queries.groupBy("vector").agg(F.min("vec_id").alias("asked"))
    query_parts = max(1, -(-asked.count() // BLOCK_ROWS))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            rows = []
            for query, first, second in zip(batch.itertuples(), *index.query_distances(np.stack(batch["vector"]))):
                cells = np.array(probe(first, second, sizes, max(share * sizes.sum(), most)))
                blocks = {b for c in cells for b in range(start[c], start[c] + count[c])}
                visited = np.packbits(np.isin(np.arange(len(sizes)), cells)).tobytes()
                rows += [(b, query.asked % query_parts, query.asked, query.vector, visited) for b in sorted(blocks)]
            yield pd.DataFrame(rows, columns=["block", "part", "asked", "vector", "visited"])

    def score(entries: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(entries) and len(asking):
            table, cells, ids = np.stack(entries["vector"]), entries["cell"].to_numpy(), entries["ids"].to_numpy()
            for at in range(0, len(asking), 512):
                part = asking.iloc[at : at + 512]
                wanted = np.stack(part["vector"])
                visited = np.unpackbits(np.stack([np.frombuffer(x, np.uint8) for x in part["visited"]]), axis=1)
                products = np.where(visited[:, cells] == 1, wanted @ table.T, -np.inf)
                # All that tie with the last place stay, so that ids decide between them.
                last = np.partition(products, -min(most, len(table)), axis=1)[:, -min(most, len(table))]
                rows, places = np.nonzero((products >= last[:, None] - rounding) & (products > -np.inf))
                best = np.split(places, np.searchsorted(rows, np.arange(1, len(part))))
                for query, vector, near in zip(part["asked"], wanted, best):
                    exact = (table[near] * vector).sum(axis=1)
                    members = sorted((-s, i) for s, e in zip(exact, near) for i in ids[e])[:most]
                    found += [(query, i, -s) for s, i in members]
        return pd.DataFrame(found, columns=["asked", "vec_id", "score"])

    asking = asked.mapInPandas(plan, "block long, part long, asked long, vector array<double>, visited binary")
    starts, counts = (F.expr(f"array({', '.join(map(str, xs))})") for xs in (start, count))
    entries = indexed.withColumn(
        "block", F.get(starts, F.col("cell")) + F.pmod(F.xxhash64("vector"), F.get(counts, F.col("cell")))
    ).withColumn("part", F.explode(F.expr(f"sequence(0L, {query_parts - 1}L)")))
    near = entries.groupBy("block", "part").cogroup(asking.groupBy("block", "part")).applyInPandas(
        score, "asked long, vec_id long, score double"
    )
    nearest_first = [F.desc("score"), F.asc("vec_id")]
    near = (
        near.withColumn("n", F.row_number().over(Window.partitionBy("asked").orderBy(*nearest_first)))
        .where(F.col("n") <= most)
        .groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    )
    return (
        queries.select("vector", F.col("vec_id").alias("query_id"))
        .join(asked, "vector").join(near, "asked")
        .select("query_id", F.posexplode(F.expr(f"slice(filter(near, x -> x.vec_id <> query_id), 1, {neighbours})")))
        .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", "col.score")
    )
