"""Text quality from weak labels: heuristics vote, and a hashed linear scorer learns their consensus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.llm.hashing import chunks, run_hashes, word_hashes
from marketscore.session import checkpoint_root, stage_table

#: Heuristics: each votes 1 (good) or 0 (poor) on a text with the measures below, or null.
LABELLERS = {
    "symbols": "case when symbols > 0.12 then 0 when symbols < 0.06 then 1 end",
    "shouting": "case when capitals > 0.5 then 0 when capitals < 0.2 then 1 end",
    "sentences": "case when stops > 0.02 and stops < 0.6 then 1 when words > 30 and stops < 0.005 then 0 end",
    "separators": "case when marks > 0.2 then 0 when marks < 0.02 then 1 end",
    "repetition": "case when words >= 20 and distinct_words < 0.2 then 0 when distinct_words > 0.45 then 1 end",
    "word_length": "case when word_length > 12 or word_length < 2 then 0 when word_length between 3 and 9 then 1 end",
}
BUCKETS = 1 << 12
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[list(range(97, 123)) + list(range(128, 256))] = ord("a")
_SHAPE[65:91], _SHAPE[48:58], _SHAPE[[9, 10, 13]] = ord("A"), ord("0"), ord(" ")


def with_votes(documents: DataFrame) -> DataFrame:
    """Add a column of votes for each labeller."""
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    count = F.greatest(F.size("_words"), F.lit(1))
    letters = F.greatest(F.length("_text"), F.lit(1))
    measured = documents.withColumns({"_text": text, "_words": words}).withColumns({
        "words": F.size("_words"),
        "symbols": F.regexp_count("_text", F.lit(r"[^\p{L}\p{N}\s.,]")) / letters,
        "capitals": F.regexp_count("_text", F.lit(r"\p{Lu}")) / letters,
        "stops": F.regexp_count("_text", F.lit(r"[.!?](\s|$)")) / count,
        "marks": F.regexp_count("_text", F.lit(r"[|#*$%&]")) / count,
        "distinct_words": F.size(F.array_distinct("_words")) / count,
        "word_length": F.length("_text") / count - 1,
    })
    return measured.select(*documents.columns, *[F.expr(rule).alias(f"vote_{name}") for name, rule in LABELLERS.items()])


def consensus(votes: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """Probability that a text with each pattern of votes is good, by expectation-maximisation.

    ``votes`` holds 1, 0 or -1 (none), one row for each pattern. Labellers are taken as
    independent given the truth; how often each votes what on good and on poor texts is
    estimated from all texts, starting from the share of votes for good.
    """
    cast = votes >= 0
    good = (np.where(cast, votes, 0).sum(axis=1) + 0.5) / (cast.sum(axis=1) + 1)
    for _ in range(turns):
        log_odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1)) * np.ones(len(votes))
        for labeller in votes.T:
            for vote in (-1, 0, 1):
                same = labeller == vote
                on_good = (counts[same] @ good[same] + 1) / (counts @ good + 3)
                on_poor = (counts[same] @ (1 - good[same]) + 1) / (counts @ (1 - good) + 3)
                log_odds[same] += np.log(on_good / on_poor)
        good = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return good


def shape_features(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Shares of hashed word shapes, and of words that repeat the one before, for runs of texts."""
    for first, encoded in chunks(texts):
        raw = [(text or "").encode() for text in texts[first : first + len(encoded)]]
        data = _SHAPE[np.frombuffer(b"\n".join(raw) + b"\n", np.uint8)]
        ends = np.cumsum([0] + [len(x) + 1 for x in raw])
        kept = np.diff(data, prepend=0) != 0
        position = np.flatnonzero(kept)
        hashes, starts = run_hashes(data[kept], data[kept] != 32)
        text = np.searchsorted(ends, position[starts], side="right") - 1
        out = np.zeros((len(raw), BUCKETS), np.float32)
        np.add.at(out, (text, (hashes % np.uint64(BUCKETS - 1)).astype(np.int64)), 1)
        words, bounds = word_hashes(encoded)
        again = np.append(words[1:] == words[:-1], False) if len(words) else np.zeros(0, bool)
        out[:, -1] = np.bincount(np.repeat(np.arange(len(raw)), np.diff(bounds)), again, len(raw))
        yield first, out / np.maximum(1, out[:, :-1].sum(axis=1))[:, None]


def fit_scorer(features: np.ndarray, good: np.ndarray, turns: int = 300) -> np.ndarray:
    """Weights and offset of a logistic model of soft labels (accelerated gradient steps, small penalty)."""
    features = np.concatenate([features, np.ones((len(features), 1), np.float32)], axis=1)
    weights = np.zeros(features.shape[1], np.float32)
    ahead = weights
    for turn in range(turns):
        p = 1 / (1 + np.exp(-np.clip(features @ ahead, -30, 30)))
        stepped = ahead - 2.0 * (features.T @ (p - good).astype(np.float32) / len(good) + 1e-5 * ahead)
        ahead, weights = stepped + turn / (turn + 3) * (stepped - weights), stepped
    return weights


def score_quality(documents: DataFrame, sample_rows: int = 4000, threshold: float = 0.5) -> DataFrame:
    """Quality of every document: ``doc_id``, ``score`` (0 to 1, higher is better) and ``kept``.

    No labels are needed. Votes are counted by pattern over all documents, and the patterns
    (at most three to the power of the labellers) give each labeller's accuracy. The scorer is
    fitted on a sample of ``sample_rows`` documents, chosen by a hash of the id, then reads every whole
    text. A null or empty text has no shapes and gets the scorer's offset alone.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    names = [f"vote_{name}" for name in LABELLERS]
    voted = stage_table(spark, with_votes(documents.select("doc_id", "text")).drop("text").na.fill(-1, names), "quality_votes")
    patterns = voted.groupBy(*names).count().toPandas()
    good = consensus(patterns[names].to_numpy(), patterns["count"].to_numpy(float))
    patterns = spark.createDataFrame(
        patterns[names].astype(int).assign(good=good), ", ".join(f"{n} int" for n in names) + ", good double"
    )
    chosen = voted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).join(F.broadcast(patterns), names)
    examples = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "good")), "doc_id").toPandas()
    if examples.empty:
        return documents.select("doc_id", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    features = np.concatenate([x for _, x in shape_features(examples["text"].tolist())])
    weights = fit_scorer(features, examples["good"].to_numpy())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        values = [x @ weights[:-1] + weights[-1] for _, x in shape_features(texts.tolist())]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate([*values, []]), -30, 30))))

    return documents.select("doc_id", score("text").alias("score")).withColumn("kept", F.col("score") >= threshold)
