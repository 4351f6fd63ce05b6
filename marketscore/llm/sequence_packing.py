"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketscore.session import checkpoint_root, stage_table

#: Pieces that one task packs at a time.
GROUP_PIECES = 50_000
#: Words whose token ids a task remembers, and the longest such word.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 64

#: Marks that often end a word.
_MARKS = frozenset(".,;:!?")
#: Byte-level tokenizers write bytes that aren't printable in Latin-1 as the letters from U+0100 on, in order.
_BYTE_LETTERS = {
    byte: 256 + i for i, byte in enumerate(b for b in range(256) if b < 33 or 127 <= b <= 160 or b == 173)
}

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = _PIECES + ", sequence_id long, offset long, gap long"


class _WordIds(dict):
    """Token ids of words, as the bytes of little-endian 32-bit numbers, found when first asked for."""

    def __init__(self, tokenizer):
        self._whole, self._model = tokenizer, tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            # Already normal, and one unit for the model, which reads bytes as letters.
            ids = [token.id for token in self._model.tokenize(word.encode().decode("latin-1").translate(_BYTE_LETTERS))]
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif word[-1:] in _MARKS and word[-2:-1].isalpha():  # a mark after a letter is a unit of its own
            found = self[word[:-1]] + self[word[-1]]
        else:
            ids = self._whole.encode(word, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= CACHED_LENGTH:
            self[word] = found
        return found


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian 32-bit numbers.

    For tokenizers that drop white space and lower-case letters. No token of such a
    tokenizer spans a space or line break, so words are encoded one by one, and known
    ones are looked up; a Python worker keeps them from task to task.
    """
    from tokenizers import Tokenizer

    known = _WordIds(Tokenizer.from_str(tokenizer_json))

    def encode(text: str) -> bytes:
        if len(known) > CACHED_WORDS:
            known.clear()
        # Lower-casing here finds more words; a sigma depends on its place, special tokens on their case.
        if "\u03a3" not in text and "<|" not in text:
            text = text.lower()
        return b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))

    return encode


def document_pieces(documents: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Each document's tokens and an end token, cut only where they exceed ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_encoder(tokenizer_json), struct.pack("<I", end_id)
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start : start + 4 * capacity]
                    rows.append((i, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, length, crc = (np.array(x) for x in zip(*rows)) if rows else [np.array([], int)] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, _PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its place there: longest first, each to the fullest bin with room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit n of rooms: some bin has room n
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, made = capacity, made, made + 1
        bins[i], offsets[i] = target, capacity - room
        if room > length:
            by_room[room - length].append(target)
            rooms |= 1 << (room - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that the lengths need, from dual feasible functions.

    For a small size s, lengths over ``capacity - s`` count as a whole bin, lengths
    under s as nothing and others as their share. Lengths over half a bin need one
    each, and what they leave free lowers what the middle ones need. The best s wins.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    total = count * np.arange(capacity + 1)
    half = capacity // 2
    large = int(count[half + 1 :].sum())
    counts, totals = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(total))
    s = np.arange(half + 1)
    middle = totals[half + 1] - totals[s]
    free = (counts[capacity - s + 1] - counts[half + 1]) * capacity - (totals[capacity - s + 1] - totals[half + 1])
    return large + int(np.maximum(0, -((free - middle) // capacity)).max(initial=0))


def _pack(capacity: int, turn: int) -> Callable[[tuple, pa.Table], pa.Table]:
    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        lengths = rows.column("length").to_numpy().astype(np.int64)
        bins, offsets = best_fit_decreasing(lengths, capacity)
        used = int(bins.max()) + 1
        sequences = bins + (turn << 58) + (key[0].as_py() << 26)
        if "sequence_id" in rows.column_names:
            before = rows.column("sequence_id").to_numpy()
            if len(np.unique(before)) <= used:
                used, sequences, offsets = len(np.unique(before)), before, rows.column("offset").to_numpy()
        gap = np.full(len(lengths), used - fewest_bins(lengths, capacity))
        packed = rows.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        for name, values in (("sequence_id", sequences), ("offset", offsets), ("gap", gap)):
            packed = packed.append_column(name, pa.array(values, pa.int64()))
        return packed

    return pack


def pack_sequences(documents: DataFrame, tokenizer_json: str, capacity: int = 2048, rounds: int = 8) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` (place in the sequence), one row per piece. A document is its token ids
    and a closing 0, cut only if longer than a sequence. A null or empty text is the 0
    alone. Repeated rows are packed as often as they occur.

    Pieces are dealt to groups of about 50,000, and each group is packed by best fit
    decreasing. Where a group's lower bound proves its number of sequences, it is done.
    The others give up their sequences with free space, which are dealt to new groups
    and packed again; a new packing counts only if it needs fewer sequences. This ends when
    all groups are proven, one group is left or a round saves nothing.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    loose = stage_table(spark, document_pieces(documents, tokenizer_json, capacity), "document_pieces")
    done, before = [], None
    for turn in range(rounds):
        groups = max(1, math.ceil(loose.count() / GROUP_PIECES))
        packed = (
            loose.withColumn("group", F.monotonically_increasing_id() % groups)
            .groupBy("group")
            .applyInArrow(_pack(capacity, turn), _PACKED)
            .checkpoint()
        )
        sequences = packed.where("gap > 0").agg(F.countDistinct("sequence_id")).first()[0]
        if groups == 1 or not sequences or turn == rounds - 1:
            return _union(done + [packed])
        filled = F.sum("length").over(Window.partitionBy("sequence_id"))
        packed = packed.withColumn("open", (F.col("gap") > 0) & (filled < capacity)).checkpoint()
        done.append(packed.where("not open"))
        loose = packed.where("open").drop("gap", "open")
        opened = loose.agg(F.countDistinct("sequence_id")).first()[0]
        if before is not None and opened >= before:
            return _union(done + [packed.where("open")])
        before = opened
    return _union(done)


def _union(parts: list[DataFrame]) -> DataFrame:
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    out = parts[0].select(columns)
    for part in parts[1:]:
        out = out.union(part.select(columns))
    return out
