"""Toxicity of documents by a clause grammar whose insults are learned from labels."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.llm.clause_grammar import (
    DOUBTFUL,
    DOUBTFUL_INSULTS,
    INSULT,
    INSULTS,
    OTHER,
    SYMBOL_OF,
    THREAT,
    THREATS,
    clause_weights,
)
from marketscore.session import checkpoint_root, stage_table

#: Vowel signs and accents, which are parts of words.
_MARKS = "".join(c for c in map(chr, range(0x300, 0x20000)) if unicodedata.category(c)[0] == "M")
_CLAUSE_ENDS = frozenset(".,;:!?|\n。，、；：！？।؟،؛۔")
_TOKEN = re.compile(rf"[\w{_MARKS}]+(?:'\w+)?|[{''.join(sorted(_CLAUSE_ENDS))}]")
_PLAIN_TOKEN = re.compile(r"\w+(?:'\w+)?|[.,;:!?|\n]")
#: Where marks and scripts without spaces or with clause ends of their own are found; other text takes the plain pattern.
_BEYOND_PLAIN = re.compile("[\u0300-\u036f\u0483-\u1fff\u20d0-\u20ff\u2c00-\U0010ffff]")
#: Scripts that put no space between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff]")
#: Letters of a stem: words of scripts without letter case are often shorter.
_STEM_LETTERS, _CASELESS_STEM_LETTERS = range(4, 9), range(2, 9)

BUILT_IN = dict.fromkeys(INSULTS, INSULT) | dict.fromkeys(DOUBTFUL_INSULTS, DOUBTFUL) | dict.fromkeys(THREATS, THREAT)
#: Evidence (a log-odds) of a built-in insult or threat that the labels say nothing about.
BUILT_IN_EVIDENCE = 4.0
#: Slope and offset of the score's logistic curve before labels correct them.
DEFAULT_CURVE = (1.0, -3.0)


def _tokens(text: str) -> list[str]:
    """Words in lower case and clause ends. Where words are not spaced, one may start at every letter."""
    text = text.lower()
    if text.isascii() or not _BEYOND_PLAIN.search(text):
        return _PLAIN_TOKEN.findall(text)
    tokens = _TOKEN.findall(text)
    if not _UNSPACED.search(text):
        return tokens
    longest = _STEM_LETTERS[-1]
    return [
        part
        for token in tokens
        for part in ([token[i : i + longest] for i in range(len(token))] if _UNSPACED.search(token) else [token])
    ]


def _stem_counts(text: str) -> Counter:
    """How often each word start occurs."""
    counts: Counter = Counter()
    for word, n in Counter(_tokens(text)).items():
        if word[0].isalpha():
            for letters in _STEM_LETTERS if word[0].islower() else _CASELESS_STEM_LETTERS:
                if len(word) < letters:
                    break
                counts[word[:letters]] += n
    return counts


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen: dict[str, list[int]] = {}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            for stem, n in _stem_counts(text or "").items():
                row = seen.setdefault(stem, [0, 0, 0, 0])
                row[toxic] += 1
                row[2 + toxic] += n > 1
        frame = pd.DataFrame.from_dict(seen, orient="index", columns=["clean1", "toxic1", "clean2", "toxic2"])
        yield frame.rename_axis("stem").reset_index()


def _surprise(toxic: int, clean: int, toxic_all: int, clean_all: int) -> float:
    """Log-likelihood ratio of a stem being commoner in toxic documents; 0 if it is not."""
    if toxic * clean_all <= clean * toxic_all:
        return 0.0
    share, total = (toxic + clean) / (toxic_all + clean_all), 0.0
    for seen, documents in ((toxic, toxic_all), (clean, clean_all)):
        for observed, expected in ((seen, documents * share), (documents - seen, documents * (1 - share))):
            if observed:
                total += 2 * observed * math.log(observed / expected)
    return total


def learn_stems(
    examples: DataFrame, stems: int = 200, surprise: float = 15.0, false_stems: float = 0.05
) -> dict[str, tuple[float, float]]:
    """Word starts that mark toxic texts, each with its evidence when it occurs once and more often.

    ``examples`` has ``text`` and ``toxic`` (0 or 1). At most ``stems`` are kept, those with
    the largest log-likelihood ratio; none starts another, and each occurs in three toxic
    examples at least. The ratio must reach ``surprise``, and more the more stems are tested:
    chance alone passes ``false_stems`` of them on average at most.
    """
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    toxic_all, clean_all = totals.get(1, 0), totals.get(0, 0)
    if not toxic_all or not clean_all:
        return {}
    columns = ["clean1", "toxic1", "clean2", "toxic2"]
    tested = (
        examples.mapInPandas(_count_stems, "stem string, clean1 long, toxic1 long, clean2 long, toxic2 long")
        .groupBy("stem").agg(*[F.sum(c).alias(c) for c in columns])
        .where("toxic1 >= 3")
        .checkpoint()
    )
    # A ratio above x has a chance of exp(-x / 2) at most; each stem is tested for one and for more occurrences.
    surprise = max(surprise, 2 * math.log(2 * max(tested.count(), 1) / false_stems))
    counted = (
        tested
        .orderBy(F.desc(F.expr("greatest(toxic1 / (clean1 + 1), toxic2 / (clean2 + 1)) * ln(1 + toxic1)")), "stem")
        .limit(100 * stems)
        .collect()
    )
    ranked = []
    for row in counted:
        clean1, toxic1, clean2, toxic2 = (row[c] for c in columns)
        found = max(_surprise(toxic1, clean1, toxic_all, clean_all), _surprise(toxic2, clean2, toxic_all, clean_all))
        if found >= surprise:
            evidence = tuple(
                math.log((t + 0.5) / (toxic_all + 1)) - math.log((c + 0.5) / (clean_all + 1))
                for t, c in ((toxic1, clean1), (toxic2, clean2))
            )
            ranked.append((-found, -len(row["stem"]), row["stem"], evidence))
    chosen: dict[str, tuple[float, float]] = {}
    for _, _, stem, evidence in sorted(ranked):
        if not any(stem.startswith(x) or x.startswith(stem) for x in chosen):
            chosen[stem] = evidence
            if len(chosen) == stems:
                break
    return chosen


def _count_built_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [(w, 1 - x, x) for text, x in zip(batch["text"], batch["toxic"]) for w in BUILT_IN.keys() & _tokens(text or "")]
        yield pd.DataFrame(found, columns=["word", "clean", "toxic"])


def learn_built_in(examples: DataFrame) -> dict[str, float]:
    """Evidence of the built-in words that occur in the examples.

    Counts are added to a prior that gives ``BUILT_IN_EVIDENCE``, so a word that clean texts use loses it.
    """
    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return {}
    counted = (
        examples.mapInPandas(_count_built_in, "word string, clean long, toxic long")
        .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    prior = math.exp(BUILT_IN_EVIDENCE / 2) / 2
    return {
        r["word"]: math.log((r["toxic"] + prior) / (r["clean"] * totals[1] / totals[0] + 1 / (4 * prior)))
        for r in counted.collect()
    }


def evidence_reader(
    stems: dict[str, tuple[float, float]], built_in_evidence: dict[str, float] | None = None
) -> Callable[[str], float]:
    """A function from a text to the strongest evidence that any stem gives in it.

    A built-in word with a harmless sense counts as a plain insult once the labels raise its evidence.

    A stem's occurrences count by the weight that the grammar gives them in
    their clause; from one to two, evidence moves from its first value to its second.
    """
    learned = built_in_evidence or {}
    lexicon = {word: (max(learned.get(word, BUILT_IN_EVIDENCE), 0.0),) * 2 for word in BUILT_IN} | stems
    built_in = lexicon.keys() - stems.keys()
    symbol_of_stem = dict.fromkeys(stems, INSULT) | {
        word: INSULT if learned.get(word, 0.0) > BUILT_IN_EVIDENCE else BUILT_IN[word] for word in built_in
    }
    heads = {stem[:3] for stem in lexicon}
    short = {stem for stem in stems if len(stem) < 3}
    lengths = sorted({len(stem) for stem in stems})

    def stem_of(word: str) -> str | None:
        if word in built_in:
            return word
        return next((word[:n] for n in lengths if word[:n] in stems), None)

    def read(text: str) -> float:
        tokens = _tokens(text)
        known = {token for token in set(tokens) if token[:3] in heads or token[:2] in short}
        known = {token: stem for token in known if (stem := stem_of(token)) is not None}
        if not known:
            return 0.0
        hits = [i for i, token in enumerate(tokens) if token in known]
        weights: Counter = Counter()
        done = 0
        for i in hits:
            if i < done:
                continue
            start = i
            while start > done and tokens[start - 1] not in _CLAUSE_ENDS:
                start -= 1
            done = i
            while done < len(tokens) and tokens[done] not in _CLAUSE_ENDS:
                done += 1
            found = [known.get(token) for token in tokens[start:done]]
            symbols = [
                SYMBOL_OF.get(token, OTHER) if stem is None else symbol_of_stem[stem]
                for token, stem in zip(tokens[start:done], found)
            ]
            for stem, weight in zip(found, clause_weights(symbols)):
                if stem is not None:
                    weights[stem] += weight
        best = 0.0
        for stem, weight in weights.items():
            once, often = lexicon[stem]
            best = max(best, once * min(weight, 1.0) + (often - once) * min(max(weight - 1.0, 0.0), 1.0))
        return best

    return read


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from evidence to probability (Newton's method, weak prior)."""
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    prior = np.array(DEFAULT_CURVE)
    curve = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        gradient = x.T @ (weight * (toxic - p)) - (curve - prior)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        curve += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-6:
            break
    return float(curve[0]), float(curve[1])


def score_toxicity(
    documents: DataFrame, labels: DataFrame, examples_per_label: int = 6000, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` up) to documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for the documents to learn from. At
    most ``examples_per_label`` of either label are used, chosen by a hash of the id;
    they give the insults of every language in the corpus, which join a built-in English
    list, and the curve from evidence to score. Every whole text is then scored. Without labels,
    the built-in list and a default curve apply. A null text counts as empty; an
    empty text gets the score of one without any attack.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = known.dropDuplicates(["doc_id"])
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples_per_label)
        chosen = part if chosen is None else chosen.union(part)
    # At most twice examples_per_label rows of two numbers.
    examples = stage_table(spark, documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "toxicity_examples")
    read = evidence_reader(learn_stems(examples), learn_built_in(examples))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "evidence": [read(t or "") for t in batch["text"]]})

    judged = examples.select("text", "toxic").mapInPandas(weigh, "toxic int, evidence double").toPandas()
    used = judged["toxic"].value_counts()
    weight = judged["toxic"].map(lambda x: totals[x] / used[x]).to_numpy(float)
    slope, offset = fit_curve(judged["evidence"].to_numpy(float), judged["toxic"].to_numpy(float), weight)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        evidence = np.array([read(text or "") for text in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(slope * evidence + offset, -30, 30))))

    return documents.withColumn("score", score("text")).withColumn(
        "predicted", F.when(F.col("score") >= threshold, 1).otherwise(0)
    )


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, with their columns."""
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "doc_id", "text"), labels, threshold=threshold)
    return scored.where("predicted = 0").select("row.*")
