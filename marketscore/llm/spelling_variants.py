"""Group misspelt words of a corpus under the spelling that they most likely stand for."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.llm.hashing import mix
from marketscore.session import checkpoint_root, stage_table

#: Letters of Latin alphabets; everything else separates words.
WORD = "[A-Za-zÀ-ÿ]+"
#: Gram sizes that the dictionary may hold.
GRAM_SIZES = (4, 5, 6, 8, 11, 16, 24, 40, 80, 200)
#: A gram that occurs more often than this in the vocabulary is pruned in favour of longer ones.
GRAM_WORDS = 16
#: Counters of the dictionary, which goes to every task. In a vocabulary far larger than this, more grams look frequent.
COUNTERS = 1 << 20
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

_BASE = 0x9E3779B97F4A7C15


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all texts, with A-Z in lower case."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = re.compile(WORD).findall, Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                # bytes.lower changes A-Z alone
                counts.update(find((text.as_py() or "").encode().lower().decode()))
            if len(counts) > COUNTED_WORDS:
                yield flush()
                counts.clear()
        yield flush()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ring_hashes(words: list[str], sizes: list[int]) -> np.ndarray:
    """Hashes of the grams of equally long words, by word, start and size.

    A word is read as a ring closed by ``$``, so a gram can start at any of its places and run over the end.
    """
    places = len(words[0]) + 1
    letters = np.frombuffer("".join(f"{w}${w}$" for w in words).encode("utf-32-le"), np.uint32)
    powers = np.cumprod(np.full(2 * places, _BASE, np.uint64))
    sums = np.cumsum(letters.reshape(len(words), -1) * powers, axis=1)
    sums = np.concatenate([np.zeros((len(words), 1), np.uint64), sums], axis=1)
    # Dividing by the power at the start makes a hash independent of the place.
    inverse = np.cumprod(np.full(places, pow(_BASE, -1, 1 << 64), np.uint64))
    grams = [(sums[:, size : size + places] - sums[:, :places]) * inverse + np.uint64(size) for size in sizes]
    return mix(np.stack(grams, axis=2))


def _by_length(words: Iterable[str]) -> Iterator[tuple[np.ndarray, list[str], list[int]]]:
    """The words grouped by length: their places in the input, themselves, and the gram sizes below their length."""
    groups = defaultdict(list)
    for i, word in enumerate(words):
        groups[len(word)].append((i, word))
    for length, members in groups.items():
        for first in range(0, len(members), max(1, 1_000_000 // length)):
            places, part = zip(*members[first : first + max(1, 1_000_000 // length)])
            yield np.array(places), list(part), [size for size in GRAM_SIZES if size < length]


def gram_dictionary(words: DataFrame) -> np.ndarray:
    """How many grams of the vocabulary fall on each of ``COUNTERS`` counters: no gram occurs more often than its counter says."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, part, sizes in _by_length(batch["word"]):
                if sizes:
                    np.add.at(counts, ring_hashes(part, sizes).ravel() % COUNTERS, 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})

    counted = words.select("word").mapInPandas(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[table["counter"]] = table["n"]
    return counts


def rarest_grams(words: list[str], sizes: list[int], counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams under which equally long words are listed, and the index of the word of each."""
    length, places = len(words[0]), len(words[0]) + 1
    grams = ring_hashes(words, [*sizes, length, places])
    frequent = counts[grams % COUNTERS] > most
    frequent[:, :, len(sizes) :] = False
    choice = np.argmin(frequent, axis=2)  # the first size that is rare enough, or the whole word's
    whole = choice == len(sizes)
    chosen = np.concatenate([np.take_along_axis(grams, choice[:, :, None], 2)[:, :, 0], grams[:, :, -1]], axis=1)
    used = np.concatenate([np.ones_like(whole), whole], axis=1)

    # Grams that an edit of each letter affects: those whose stretch of the ring covers it.
    size = np.where(whole, places, np.array([*sizes, places])[choice])
    start = np.broadcast_to(np.arange(places), size.shape)
    steps = np.zeros((len(words), 2 * places + 1), np.int64)
    row = np.broadcast_to(np.arange(len(words))[:, None], size.shape)
    np.add.at(steps, (row, start), 1)
    np.add.at(steps, (row, start + size), -1)
    covering = np.cumsum(steps, axis=1)
    affected = (covering[:, :places] + covering[:, places : 2 * places])[:, :length].max(axis=1)
    shared = np.maximum(1, places - affected)

    owner, place = np.nonzero(used)
    found = chosen[owner, place]
    order = np.lexsort((found, counts[found % COUNTERS], owner))
    owner, found = owner[order], found[order]
    again = np.concatenate([[False], (owner[1:] == owner[:-1]) & (found[1:] == found[:-1])])
    shared[owner[again]] = 1  # an edit can leave two equal grams alone, which count once
    owner, found = owner[~again], found[~again]
    total = np.bincount(owner, minlength=len(words))
    rank = np.arange(len(owner)) - (np.cumsum(total) - total)[owner]
    listed = rank <= (total - shared)[owner]
    return found[listed], owner[listed]


def variable_grams(words: DataFrame, most: int = GRAM_WORDS) -> DataFrame:
    """An index of ``gram`` and ``word`` (with ``n``) in which words one edit apart always share a gram.

    From each place of a word's ring goes one gram: the shortest of ``GRAM_SIZES`` that the dictionary
    shows at most ``most`` times. Where none is that rare, the grams that leave out at most one letter of
    the ring stand in; few words can share those, as they are all within an edit or two of each other.

    An edit leaves the gram that starts right after it alone, and usually several more. The fewest
    that any edit leaves alone is how many grams a near word shares at least, so the index
    lists a word under its rarest grams only, all but that many less one.
    """
    counts = words.sparkSession.sparkContext.broadcast(gram_dictionary(words))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for places, part, sizes in _by_length(batch["word"]):
                grams, owner = rarest_grams(part, sizes, counts.value, most)
                rows = batch.iloc[places[owner]]
                yield pd.DataFrame({"gram": grams.view(np.int64), "word": rows["word"], "n": rows["n"]})

    return words.select("word", "n").mapInPandas(index, "gram long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words that one inserted, deleted or replaced letter tells apart, in both directions.

    Reads ``word`` and ``n`` and returns ``word``, ``near`` and ``near_n``.
    """
    checkpoint_root(words.sparkSession)
    index = stage_table(words.sparkSession, variable_grams(words), "word_grams")
    pairs = (
        index.alias("a")
        .join(index.alias("b"), "gram")
        .where("a.word < b.word AND levenshtein(a.word, b.word, 1) = 1")
        .selectExpr("a.word AS word", "a.n AS n", "b.word AS near", "b.n AS near_n")
        .distinct()
    )
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that starts at each word of ``word`` and ``form``.

    Every pass doubles the length of the chains followed. A form is several times as frequent as
    its word, so chains are short and have no cycles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ends = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(ends, "root", "left")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        roots = roots.checkpoint()
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(documents: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The likely right spelling of every word that occurs in the ``text`` of the documents.

    Words are runs of letters with A-Z in lower case, of at least ``min_letters`` letters and
    ``min_count`` occurrences (``n``) in all texts. Near words differ by one inserted, deleted or
    replaced letter. A word's ``form`` is its most frequent near word (of equals the first in code-point
    order), if that is at least ``ratio`` times as frequent; ``form_n`` is its count. ``root`` is where
    following the forms ends: the word itself if it has none. ``n_near`` counts near words.

    Null and empty texts hold no words, repeated rows count each time, and other columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    frequent = count_words(documents).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = stage_table(spark, frequent, "frequent_words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    likely = F.col("n") * ratio <= -F.col("best.rank")
    forms = stage_table(spark, words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.rank")).alias("form_n"),
    ), "word_forms")
    roots = follow_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
