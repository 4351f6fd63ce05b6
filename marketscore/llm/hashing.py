"""Vectorised word hashing shared by the text operators.

A batch of texts becomes one flat array of word hashes, so Python does no work
per word. A word is a run of ASCII letters, digits, underscores and non-ASCII
characters, compared in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text hashed at once; a longer text makes a chunk of its own.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[128:] = True
_WORD_BYTE[list(b"0123456789_abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors)
    return _powers


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """Lower-cased UTF-8 texts in runs of about ``CHUNK_BYTES``, with the index of the first."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").lower().encode()
        if run and size + len(data) > CHUNK_BYTES:
            yield first, run
            first, size, run = i, 0, []
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


def run_hashes(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of bytes where ``inside`` holds, and where each starts."""
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def word_hashes(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    hashes, starts = run_hashes(data, _WORD_BYTE[data])
    return hashes, np.searchsorted(starts, np.cumsum([0] + [len(x) + 1 for x in encoded]))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and the index of the text of each.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + bounds[:-1][owner]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(len(owner), np.uint64)
    end = bounds[1:][owner]
    short = bool((counts < size).any())
    for i in range(size):
        part = padded[first + i]
        if short:
            part = np.where(first + i < end, part, np.uint64(0))
        out = out * np.uint64(_BASE) + part
    return mix(out), owner
