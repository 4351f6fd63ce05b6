"""Align the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root, stage_table

#: Stretches of text whose alignment a task remembers, and the longest such stretch.
CACHED_STRETCHES, CACHED_LENGTH = 600_000, 64
#: Id pairs whose counts are sent to every task (13 bytes each); all others are joined by shuffle.
COMMON_PAIRS = 1_000_000

#: How byte-level tokenizers of this kind cut texts before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space before a space: the tokenizers may split such runs differently from single spaces.
_SPACE_RUN = re.compile(r"\s |\s$")

_TOKENS = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, " \
          "pairs array<long>, repeats array<int>"


class Aligned(NamedTuple):
    """Two tokenisations of one stretch of text, cut into groups that cover the same bytes."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str  # "a1,a2|b1;a3|b2,b3"
    links: bytes  # 64-bit numbers, first id * 2**32 + second id


def align(ids_a: list[int], ids_b: list[int], sizes_a: list[int], sizes_b: list[int]) -> Aligned:
    """Cut two token lists at the byte offsets where tokens of both end.

    The sizes are the tokens' lengths in bytes; both lists must cover the same bytes.
    Inside a group, a token is linked with every token of the other list that it overlaps.
    """
    ends_a = {end: i for i, end in enumerate(accumulate(sizes_a), 1)}
    ends_b = {end: i for i, end in enumerate(accumulate(sizes_b), 1)}
    groups, links = [], []
    from_a = from_b = 0
    for end in sorted(ends_a.keys() & ends_b.keys()):
        to_a, to_b = ends_a[end], ends_b[end]
        groups.append(",".join(map(str, ids_a[from_a:to_a])) + "|" + ",".join(map(str, ids_b[from_b:to_b])))
        left_a, left_b = sizes_a[from_a], sizes_b[from_b]
        while True:
            links.append((ids_a[from_a] << 32) + ids_b[from_b])
            step = min(left_a, left_b)
            left_a, left_b = left_a - step, left_b - step
            if not left_a:
                from_a += 1
            if not left_b:
                from_b += 1
            if from_a == to_a and from_b == to_b:
                break
            left_a, left_b = left_a or sizes_a[from_a], left_b or sizes_b[from_b]
    return Aligned(len(ids_a), len(ids_b), len(groups), ";".join(groups), array("q", links).tobytes())


def _byte_level_bytes() -> dict[str, int]:
    """The letters that byte-level tokenizers write for bytes: printable Latin-1 as it is, others from U+0100 on."""
    others = [b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173]
    return {chr(b): b for b in range(256) if b not in others} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def stretch_aligner(byte_tokenizer: str, piece_tokenizer: bytes) -> Callable[[str], Aligned | None]:
    """A function that aligns a stretch of text, which must begin with a space.

    It returns None where the tokens do not spell the text. The arguments are the contents of the two tokenizers' files.
    The byte-level vocabulary's ids must follow the order of its merges, as is usual: it is then encoded by
    ranks, which takes a fraction of the time and gives the same ids.
    A Python worker keeps the function, and what it remembers, from task to task.
    """
    from sentencepiece import SentencePieceProcessor
    from tiktoken import Encoding

    second, letters = SentencePieceProcessor(model_proto=piece_tokenizer), _byte_level_bytes()
    described = json.loads(byte_tokenizer)
    special = {token["id"] for token in described["added_tokens"]}
    ranks = {
        bytes(letters[x] for x in token): i for token, i in described["model"]["vocab"].items() if i not in special
    }
    first = Encoding("byte-level", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bytes_a = {i: token for token, i in ranks.items()}
    bytes_b = [
        bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in ((i, second.id_to_piece(i)) for i in range(second.get_piece_size()))
    ]
    known: dict[str, Aligned | None] = {}

    def aligned(stretch: str) -> Aligned | None:
        found = known.get(stretch, known)
        if found is not known:
            return found
        ids_a = first.encode_ordinary(stretch)
        ids_b = second.encode(stretch[1:], num_threads=1)
        parts_a, parts_b = [bytes_a[i] for i in ids_a], [bytes_b[i] for i in ids_b]
        if b"".join(parts_a) == b"".join(parts_b) == stretch.encode():
            found = align(ids_a, ids_b, list(map(len, parts_a)), list(map(len, parts_b)))
        else:
            found = None
        if len(stretch) <= CACHED_LENGTH:
            if len(known) >= CACHED_STRETCHES:
                known.clear()
            known[stretch] = found
        return found

    return aligned


def stretches(text: str) -> list[str]:
    """Cut a text, with a space before it, into stretches that both tokenizers treat apart from each other.

    No token has a space after another character, so every word is a stretch. A text with
    runs of white space stays whole.
    """
    spaced = " " + text
    if _SPACE_RUN.search(spaced):
        return [spaced]
    return [" " + word for word in text.split(" ")]


def _align_texts(byte_tokenizer: str, piece_tokenizer: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = stretch_aligner(byte_tokenizer, piece_tokenizer)
        for batch in batches:
            rows, pairs, repeats = [], [], []
            for text in batch.column("text"):
                text = text.as_py()
                parts = [aligned(x) for x in stretches(text)] if text else [None]
                if None in parts:
                    rows.append((0, 0, 0, 0, ""))
                    pairs.append(np.empty(0, np.int64))
                    repeats.append(np.empty(0, np.int64))
                    continue
                n_a, n_b, n_groups, groups, links = zip(*parts)
                found, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
                digest = sha256(";".join(groups).encode()).hexdigest()
                rows.append((sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), digest))
                pairs.append(found)
                repeats.append(times)
            columns = list(zip(*rows)) or [()] * 5
            offsets = pa.array(np.cumsum([0] + [len(x) for x in pairs]), pa.int32())
            flat = [np.concatenate(x) if x else np.empty(0, np.int64) for x in (pairs, repeats)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in columns[:4]),
                 pa.array(columns[4], pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(flat[0], pa.int64())),
                 pa.ListArray.from_arrays(offsets, pa.array(flat[1], pa.int32()))],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "repeats"],
            )

    return run


def pair_counts(tokens: DataFrame) -> DataFrame:
    """How many texts hold each linked id pair (``n``), and whether no pair of its first id is in more (``best``)."""
    counts = tokens.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))
    return counts.withColumn("first", first).join(highest, "first").select(
        "pair", "n", (F.col("n") == F.col("highest")).alias("best")
    )


def _least_common(counts: DataFrame, limit: int) -> int:
    """The smallest power of two that at most ``limit`` pairs reach in their count."""
    power = F.floor(F.log2("n")).cast("int")
    left, least = limit, 63
    for power, pairs in sorted(map(tuple, counts.groupBy(power).count().collect()), reverse=True):
        left -= pairs
        if left < 0:
            break
        least = power
    return min(1 << least, (1 << 63) - 1)


def align_tokens(
    documents: DataFrame, byte_tokenizer: str, piece_tokenizer: bytes, common_pairs: int = COMMON_PAIRS
) -> DataFrame:
    """Compare the tokens of a byte-level and a piece tokenizer in every text.

    ``byte_tokenizer`` holds a ``tokenizers`` file of a byte-level vocabulary (A), ``piece_tokenizer`` a
    ``sentencepiece`` model with byte fallback (B). Reads ``doc_id`` and ``text`` and returns one row per
    row: ``doc_id``, the number of tokens ``n_a`` and ``n_b``, of groups that cover the same bytes
    (``n_groups``) and of links between overlapping tokens (``n_links``), ``n_best`` (links whose id pair
    is linked in as many texts as any pair of its A id), ``count_sum`` (texts that hold the pair, summed
    over links) and ``groups_sha256`` (of the groups as ``a1,a2|b1;a3|b2,b3``). A null or empty text, or
    one that B does not spell exactly, has zeros and an empty ``groups_sha256``. Repeated rows count as
    texts of their own; other columns are ignored.

    The counts of at most ``common_pairs`` pairs go to every task, which covers nearly all links. What
    is left is joined by shuffle, where no pair is frequent.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    tokens = stage_table(spark, rows.mapInArrow(_align_texts(byte_tokenizer, piece_tokenizer), _TOKENS), "aligned_tokens")
    counts = stage_table(spark, pair_counts(tokens), "token_pair_counts")

    least = _least_common(counts, common_pairs)
    common = counts.where(F.col("n") >= least).toPandas().sort_values("pair")
    table = spark.sparkContext.broadcast(tuple(common[name].to_numpy() for name in ("pair", "n", "best")))

    def look_up(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
        """Row of the batch, pair, repeats, count and best flag of every different pair; the count is 0 if not common."""
        pairs, n, best = table.value
        owner = np.repeat(np.arange(len(batch)), batch["pairs"].map(len).to_numpy(int))
        found = np.concatenate([np.empty(0, np.int64), *batch["pairs"]]).astype(np.int64)
        repeats = np.concatenate([np.empty(0, np.int64), *batch["repeats"]]).astype(np.int64)
        if not len(pairs):
            return owner, found, repeats, np.zeros(len(found), np.int64), np.zeros(len(found), bool)
        place = np.minimum(np.searchsorted(pairs, found), len(pairs) - 1)
        known = pairs[place] == found
        return owner, found, repeats, np.where(known, n[place], 0), known & best[place]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, _, repeats, n, best = look_up(batch)
            sums = np.zeros((2, len(batch)), np.int64)
            np.add.at(sums[0], owner, repeats * best)
            np.add.at(sums[1], owner, repeats * n)
            yield batch.drop(columns=["pairs", "repeats"]).assign(n_best=sums[0], count_sum=sums[1])

    def others(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owner, found, repeats, n, _ = look_up(batch)
            rare = n == 0
            yield pd.DataFrame({
                "row": batch["row"].to_numpy()[owner[rare]], "pair": found[rare], "repeats": repeats[rare],
            })

    summed = tokens.mapInPandas(
        add_up, "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                "n_best long, count_sum long",
    )
    rare = (
        tokens.select("row", "pairs", "repeats")
        .mapInPandas(others, "row long, pair long, repeats long")
        .join(counts.where(F.col("n") < least), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("repeats") * F.col("best").cast("long")).alias("rare_best"),
             F.sum(F.col("repeats") * F.col("n")).alias("rare_sum"))
    )
    return summed.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
