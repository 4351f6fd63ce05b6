"""Near-duplicate classes by dart-throwing weighted MinHash."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscore.llm.components import star_forest
from marketscore.llm.hashing import chunks, mix, shingle_hashes, word_hashes
from marketscore.session import checkpoint_root, stage_table, without_ids

SHINGLE_WORDS = 5
ROWS = 4
BANDS = 18
#: Rounds in which every band compares some of its texts with all others, before rare shingles pair the rest.
HUB_ROUNDS = 2
#: Counters that estimate how common a shingle is; they go to every task.
COUNTERS = 1 << 20

_GOLDEN = 0x9E3779B97F4A7C15


def weighted_elements(encoded: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """One element for each unit of weight of each text's shingles, and the text of each.

    The n-th occurrence of a shingle is the n-th unit slice of its weight, with
    an id of its own, so the weighted Jaccard similarity of two texts is the
    plain one of their slices. Ids are sorted within a text.
    """
    shingles, owner = shingle_hashes(*word_hashes(encoded), size)
    key = np.sort((owner.astype(np.uint64) << np.uint64(44)) | (shingles >> np.uint64(20)))
    place = np.arange(len(key))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    occurrence = place - np.maximum.accumulate(np.where(new, place, 0))
    element = key & np.uint64((1 << 44) - 1)
    return mix(element + occurrence.astype(np.uint64) * np.uint64(_GOLDEN)), (key >> np.uint64(44)).astype(np.int64)


def dart_signatures(elements: np.ndarray, owner: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """The earliest dart of each coordinate for each text, as a (texts, coordinates) array.

    Darts hit an element's unit region as a Poisson process in time, drawn from
    the element's hash, so texts that share an element share its darts. Only
    darts before a text's horizon are drawn; the horizon is set so that about
    ``k ln k + 2k`` darts land whatever the length of the text, and doubles for
    the few texts with a coordinate left empty. Texts without elements keep
    the largest value everywhere.
    """
    empty = np.uint64(2**64 - 1)
    out = np.full(texts * coordinates, empty, np.uint64)
    weight = np.bincount(owner, minlength=texts)
    horizon = (coordinates * math.log(coordinates) + 2 * coordinates) / np.maximum(weight, 1)
    todo = np.arange(len(elements))
    while len(todo):
        element, text = elements[todo], owner[todo]
        until, time = horizon[text], np.zeros(len(todo))
        dart = 0
        while len(element):
            dart += 1
            draw = mix(element + np.uint64(dart * _GOLDEN & (2**64 - 1)))
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
            hit = time < until
            element, text, until, time, draw = element[hit], text[hit], until[hit], time[hit], draw[hit]
            value = mix(draw ^ np.uint64(_GOLDEN))
            at = text * coordinates + (value >> np.uint64(32)).astype(np.int64) % coordinates
            early = time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
            np.minimum.at(out, at, early | (value & np.uint64(0xFFFFFFFF)))
        lacking = (out.reshape(texts, coordinates) == empty).any(axis=1) & (weight > 0)
        horizon *= 2
        todo = np.flatnonzero(lacking[owner]) if lacking.any() else todo[:0]
    return out.reshape(texts, coordinates)


def band_keys(signatures: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` coordinates; keys of different bands differ."""
    texts, coordinates = signatures.shape
    parts = mix(signatures).reshape(texts, coordinates // rows, rows)
    keys = np.broadcast_to(np.arange(parts.shape[1], dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        keys = mix(keys * np.uint64(_GOLDEN) + parts[:, :, i])
    return keys.view(np.int64)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, encoded in chunks(batch["text"].tolist()):
            words, bounds = word_hashes(encoded)
            place = np.arange(len(words), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64)
            sums = np.zeros((2, len(words) + 1), np.uint64)
            for i, row in enumerate(sums):
                np.cumsum(mix(words + mix(place + np.uint64(i * _GOLDEN & (2**64 - 1)))), out=row[1:])
            content = mix(sums[:, bounds[1:]] - sums[:, bounds[:-1]]).view(np.int64)
            elements, owner = weighted_elements(encoded)
            keys = band_keys(dart_signatures(elements, owner, len(encoded), ROWS * BANDS))
            low = (elements >> np.uint64(32)).astype("<u4")
            ends = np.cumsum(np.bincount(owner, minlength=len(encoded)))
            starts = np.concatenate([[0], ends[:-1]])
            yield pd.DataFrame({
                "id": batch["id"].to_numpy()[first : first + len(encoded)],
                "content1": content[0],
                "content2": content[1],
                "bands": [k if e > s else k[:0] for k, s, e in zip(keys, starts, ends)],
                "elements": [np.sort(low[s:e]).tobytes() for s, e in zip(starts, ends)],
            })


def _similar(threshold: float):
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for x, y in zip(batch["elements_a"], batch["elements_b"]):
                x, y = np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")
                if min(len(x), len(y)) < threshold * max(len(x), len(y)):
                    near.append(False)
                    continue
                shared = len(np.intersect1d(x, y, assume_unique=True))
                near.append(shared >= threshold * (len(x) + len(y) - shared))
            yield batch.loc[near, ["a", "b"]]

    return keep


def _element_counts(texts: DataFrame) -> np.ndarray:
    """How many texts hold the elements that fall on each of ``COUNTERS`` counters."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for elements in batch["elements"]:
                np.add.at(counts, np.frombuffer(elements, "<u4") % COUNTERS, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})

    found = texts.select("elements").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    # As Arrow columns: a Python object for each of up to a million rows would take 300 MB here.
    table, counts = found.toArrow(), np.zeros(COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


def rare_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different classes that may be similar, by their rarest elements.

    ``texts`` has ``id``, ``class`` and ``elements``. Two sets of a similarity of 0.8 share one of the rarest
    fifth of their elements, whatever is common to many texts, so variants of a template with enough
    words of their own never meet. The place of the first shared element bounds how many can follow, which
    rules out most other pairs. No pair that reaches the threshold is lost.
    """
    counts = texts.sparkSession.sparkContext.broadcast(_element_counts(texts))
    both = threshold / (1 + threshold)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for elements in batch["elements"]:
                found = np.frombuffer(elements, "<u4")
                order = np.lexsort((found, counts.value[found % COUNTERS]))
                parts.append(found[order[: int((1 - threshold) * len(found) + 1e-6) + 1]].astype(np.int64))
            lengths = np.array([len(part) for part in parts], int)
            sizes = batch["elements"].map(len).to_numpy(int) // 4
            yield pd.DataFrame({
                "element": np.concatenate([np.empty(0, np.int64), *parts]),
                "id": np.repeat(batch["id"].to_numpy(), lengths), "class": np.repeat(batch["class"].to_numpy(), lengths),
                "size": np.repeat(sizes, lengths),
                "place": np.concatenate([np.empty(0, int), *map(np.arange, lengths)]),
            })

    rare = texts.mapInPandas(rarest, "element long, id long, class long, size int, place int")
    rare = stage_table(texts.sparkSession, rare, "near_duplicate_rare_elements")
    smaller = rare.where(f"place <= size * {1 - 2 * both} + 1e-6").alias("x")
    return (
        smaller.join(rare.alias("y"), "element")
        .where("x.class <> y.class AND (x.size < y.size OR x.size = y.size AND x.id < y.id)")
        .where(f"x.size + 1e-6 >= y.size * {threshold}")
        .where(f"least(x.size - x.place, y.size - y.place) + 1e-6 >= (x.size + y.size) * {both}")
        .select(F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"))
        .distinct()
    )


def near_duplicate_classes(
    documents: DataFrame,
    threshold: float = 0.8,
    hubs: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Class of near-duplicate documents of every document.

    Returns ``doc_id``, ``class_id`` (the smallest id of the class) and ``kept``
    (true for that document). Two texts are near duplicates when the weighted
    Jaccard similarity of their five-word shingles, weighted by how often each
    occurs, is at least ``threshold``; classes are closed under such links.
    Texts with the same words are one text from the start, also texts without
    words. A null text counts as empty. Rows that repeat an id are one document.
    Rows without an id have no row here.

    Texts that share a band of four signature coordinates are candidates (0.01 %
    of pairs at the threshold share none). Every band first compares ``hubs`` of its texts
    with all others, and then a text of each of its largest classes, which joins large groups
    of copies at a cost linear in their size.
    Texts of bands that still hold several classes are then paired by their rarest shingles
    (see ``rare_pairs``), which finds every link that is left. Every link is checked on the
    full shingle sets.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    sketched = stage_table(
        spark,
        documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
        .where("id is not null")
        .mapInPandas(_sketch, "id long, content1 long, content2 long, bands array<long>, elements binary"),
        "near_duplicate_sketches",
    )
    texts = sketched.groupBy("content1", "content2").agg(F.min("id").alias("text_id"))
    banded = (
        sketched.join(texts.select(F.col("text_id").alias("id")), "id", "left_semi")
        .select("id", F.explode("bands").alias("band"))
        .distinct()
    )
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    members = banded.join(shared, "band").checkpoint()
    elements = (
        sketched.select("id", "elements").join(members.select("id").distinct(), "id", "left_semi")
        .dropDuplicates(["id"])
    )
    elements = stage_table(spark, elements.withColumn("size", F.length("elements")), "near_duplicate_elements")
    members = members.join(elements.select("id", "size"), "id")

    def open_bands(forest: DataFrame) -> DataFrame:
        """Texts of the bands that hold two classes or more."""
        labelled = members.join(forest.select(F.col("a").alias("id"), "b"), "id", "left").select(
            "band", "id", "size", F.coalesce("b", "id").alias("class")
        )
        mixed = labelled.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
        return labelled.join(mixed.select("band"), "band", "left_semi")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose full shingle sets are similar enough."""
        return (
            pairs.join(elements.select(F.col("id").alias("a"), F.col("elements").alias("elements_a")), "a")
            .join(elements.select(F.col("id").alias("b"), F.col("elements").alias("elements_b")), "b")
            .select("a", "b", "elements_a", "elements_b")
            .mapInPandas(_similar(threshold), "a long, b long")
        )

    def near_hubs(labelled: DataFrame) -> DataFrame:
        """Texts of every band beside one text of each of its ``hubs`` largest other classes."""
        largest = Window.partitionBy("band").orderBy(F.desc("n"), F.xxhash64("hub"), "hub")
        chosen = (
            labelled.groupBy("band", F.col("class").alias("hub_class"))
            .agg(F.count("*").alias("n"), F.expr("max_by(struct(id, size), struct(xxhash64(id), id))").alias("text"))
            .select("band", "n", "hub_class", F.col("text.id").alias("hub"), F.col("text.size").alias("hub_size"))
            .withColumn("rank", F.row_number().over(largest))
            .where(F.col("rank") <= hubs)
        )
        return (
            labelled.join(chosen, "band")
            .where("class <> hub_class")
            .where(F.least("size", "hub_size") >= threshold * F.greatest("size", "hub_size"))
            .select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b"))
            .distinct()
        )

    # From Arrow: a Python list, even an empty one, would start a second set of Python workers on every executor.
    forest = tried = spark.createDataFrame(pa.table({name: pa.array([], pa.int64()) for name in "ab"}))
    for _ in range(HUB_ROUNDS):
        pairs = near_hubs(open_bands(forest).checkpoint()).join(tried, ["a", "b"], "left_anti").checkpoint()
        forest, tried = star_forest(forest.union(linked(pairs))), tried.union(pairs)
    left = open_bands(forest).select("id", "class").distinct().join(elements.select("id", "elements"), "id")
    left = stage_table(spark, left, "near_duplicate_open_texts")
    forest = star_forest(forest.union(linked(rare_pairs(left, threshold).join(tried, ["a", "b"], "left_anti"))))

    return (
        sketched.select("id", "content1", "content2").distinct()
        .join(texts, ["content1", "content2"])
        .join(forest.select(F.col("a").alias("text_id"), "b"), "text_id", "left")
        .select(F.col("id").alias("doc_id"), F.coalesce("b", "text_id").alias("class_id"))
        .withColumn("kept", F.col("doc_id") == F.col("class_id"))
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without all but one of each near-duplicate class, with their columns."""
    dropped = near_duplicate_classes(documents, threshold).where("not kept").select("doc_id")
    return without_ids(documents, dropped)
