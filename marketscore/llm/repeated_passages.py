"""Passages that repeat across documents, by a sparse suffix array over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscore.llm.hashing import chunks, mix, word_hashes
from marketscore.session import checkpoint_root, stage_table

#: Shortest passage reported, in words.
PASSAGE_WORDS = 50
#: One suffix at least starts within any so many words, where a run of ``ANCHOR_WORDS`` has the smallest hash.
WINDOW, ANCHOR_WORDS = 24, 4
#: Words from a suffix's start that every passage around it still holds.
SHARED_WORDS = PASSAGE_WORDS - WINDOW + 1
#: Words kept on either side of a suffix's start. With these, what the suffixes of a passage match covers it whole.
LEFT_WORDS, RIGHT_WORDS = WINDOW, SHARED_WORDS + WINDOW

_CONTEXT = "doc_id long, place int, start long, right binary, left binary"
_COMPARED = f"{_CONTEXT}, first long, end long, other long"


def _run_values(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position (wrapping at the end of the batch)."""
    base = np.uint64(0x9E3779B97F4A7C15)
    out = np.zeros(len(words), np.uint64)
    for i in range(length):
        out = out * base + np.roll(words, -i)
    return mix(out)


def suffix_starts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Positions of the suffixes to keep: the minimisers of every window of words.

    The choice depends on the words in the window alone, so two copies of a passage keep the same.
    """
    if len(words) < WINDOW + ANCHOR_WORDS:
        return np.empty(0, np.int64)
    values = _run_values(words, ANCHOR_WORDS)
    windows = np.lib.stride_tricks.sliding_window_view(values, WINDOW)
    least = np.arange(len(windows)) + windows.argmin(axis=1)
    ends = np.repeat(bounds[1:], np.diff(bounds))[: len(windows)]
    least = least[np.arange(len(windows)) + WINDOW + ANCHOR_WORDS - 1 <= ends]
    return least[np.diff(least, prepend=-1) > 0]


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, encoded in chunks(batch["text"].tolist()):
            words, bounds = word_hashes(encoded)
            at = suffix_starts(words, bounds)
            text = np.searchsorted(bounds, at, side="right") - 1
            whole = at + SHARED_WORDS <= bounds[text + 1]
            at, text = at[whole], text[whole]
            start = _run_values(words, SHARED_WORDS)[at].view(np.int64) if len(at) else np.empty(0, np.int64)
            yield pd.DataFrame({"doc_id": ids[first + text], "place": (at - bounds[text]).astype(np.int32), "start": start})


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    span = np.arange(-LEFT_WORDS, RIGHT_WORDS)
    for batch in batches:
        for first, encoded in chunks(batch["text"].tolist()):
            words, bounds = word_hashes(encoded)
            rows = batch.iloc[first : first + len(encoded)]
            counts = rows["places"].map(len).to_numpy()
            places = np.concatenate([*rows["places"], []]).astype(np.int64)
            text = np.repeat(np.arange(len(rows)), counts)
            at = places + bounds[text]
            around = at[:, None] + span
            inside = (around >= bounds[text][:, None]) & (around < bounds[text + 1][:, None])
            # Beyond the text stand values of this row alone, which match nothing.
            own = mix(rows["doc_id"].to_numpy().astype(np.uint64)[text] * np.uint64(0x9E3779B97F4A7C15) + places.astype(np.uint64))
            values = np.where(inside, words[np.clip(around, 0, max(len(words) - 1, 0))], own[:, None])
            values = (values >> np.uint64(32)).astype(">u4")
            yield pd.DataFrame({
                "doc_id": rows["doc_id"].to_numpy()[text],
                "place": places.astype(np.int32),
                "start": _run_values(words, SHARED_WORDS)[at].view(np.int64),
                "right": [x.tobytes() for x in values[:, LEFT_WORDS:]],
                "left": [x.tobytes() for x in values[:, LEFT_WORDS - 1 :: -1]],
            })


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows."""
    differs = a != b
    return np.where(differs.any(axis=1), differs.argmax(axis=1), a.shape[1])


def matches(rows: pd.DataFrame) -> pd.DataFrame:
    """Passages that sorted suffixes share with the nearest ones of other documents."""
    run = np.cumsum(np.diff(rows["doc_id"].to_numpy(), prepend=rows["doc_id"].iloc[0]) != 0)
    first = np.searchsorted(run, np.arange(run[-1] + 2))
    pairs = []
    for steps in (1, 2):
        here = np.arange(len(run))
        later = here[run + steps <= run[-1]]
        pairs.append((later, first[run[later] + steps]))
        earlier = here[run >= steps]
        pairs.append((earlier, first[run[earlier] - steps + 1] - 1))
    a, b = (np.concatenate(x) for x in zip(*pairs))
    ids, place = rows["doc_id"].to_numpy(), rows["place"].to_numpy().astype(np.int64)
    near = (ids[a] != ids[b]) & (rows["start"].to_numpy()[a] == rows["start"].to_numpy()[b])
    a, b = a[near], b[near]
    right, left = (np.frombuffer(b"".join(rows[c]), ">u4").reshape(len(rows), -1) for c in ("right", "left"))
    after, before = _common(right[a], right[b]), _common(left[a], left[b])
    long = after + before >= PASSAGE_WORDS
    a, b, after, before = a[long], b[long], after[long], before[long]
    return pd.DataFrame({"doc_id": ids[a], "first": place[a] - before, "end": place[a] + after, "other": ids[b]})


def _ends(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows of the last three documents in order: what later rows may be compared with."""
    changes = np.flatnonzero(np.diff(rows["doc_id"].to_numpy())) + 1
    return rows.iloc[changes[-3] if len(changes) > 2 else 0 :]


def _compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches among a task's sorted suffixes, and its outermost suffixes, to be compared across tasks."""
    kept, outer = None, None
    columns = [*"doc_id place start right left first end other".split()]
    for batch in batches:
        if not len(batch):
            continue
        outer = batch.iloc[::-1] if outer is None else outer
        rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        yield matches(rows).reindex(columns=columns)
        kept = _ends(rows)
    if kept is not None:
        yield pd.concat([_ends(outer), kept]).assign(first=None, end=None, other=None)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that also stand in another document.

    Returns ``doc_id``, ``first_word`` (from 0), ``words`` and ``also_in`` (the smallest id found of a document
    that shares a part of it), one row per passage; overlapping ones are joined. Words
    are compared in lower case without punctuation. Texts under 50 words, and null or empty ones, have no
    passages. Rows without an id take no part; rows that repeat an id are one document.

    Only suffixes that start at a minimiser are kept, one in about twelve. Those whose first 27
    words occur in one document alone are dropped by a partial count. The rest get the words around
    them, are sorted by range, so that a passage in a third of all documents spreads over tasks,
    and each is compared with its nearest neighbours from other documents and extended both ways.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).where(
        "doc_id is not null"
    )
    suffixes = stage_table(spark, texts.mapInPandas(_suffixes, "doc_id long, place int, start long"), "suffixes")
    shared = (
        suffixes.groupBy("start").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
        .where("least < most").select("start")
    )
    places = suffixes.join(shared, "start", "left_semi").groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    contexts = texts.join(places, "doc_id").mapInPandas(_contexts, _CONTEXT)
    order = ["start", "right", "left", "doc_id", "place"]
    compared = stage_table(
        spark,
        contexts.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInPandas(_compare_sorted, _COMPARED),
        "passage_matches",
    )
    # A few rows for each task of the step before.
    across = (
        compared.where("other is null").select("doc_id", "place", "start", "right", "left").distinct()
        .repartition(1).sortWithinPartitions(*order).mapInPandas(_compare_sorted, _COMPARED)
    )
    columns = ["doc_id", "first", "end", "other"]
    found = compared.select(columns).union(across.select(columns)).where("other is not null")
    found = found.groupBy("doc_id", "first", "end").agg(F.min("other").alias("other"))
    in_order = Window.partitionBy("doc_id").orderBy("first", "end")
    return (
        found.withColumn("reach", F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("passage", F.sum(F.expr("if(first <= reach, 0, 1)")).over(in_order))
        .groupBy("doc_id", "passage")
        .agg(F.min("first").alias("first_word"), (F.max("end") - F.min("first")).alias("words"), F.min("other").alias("also_in"))
        .drop("passage")
    )
