"""Hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_bytes = np.arange(256)
#: Bytes (A-Z lower-cased) of words parted by ASCII white space.
SPACED = (_bytes != 32) & ~((_bytes >= 9) & (_bytes <= 13))
#: Bytes of words made of digits, letters a-z and everything outside ASCII.
ALPHANUMERIC = (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal values stay equal, different ones different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Characters hashed in one go; the arrays of a step take about forty bytes for each.
_STEP = 1 << 20


def word_hashes(texts: list[str | None], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of all texts, and the number of words in each text."""
    hashes, counts, at, size = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _STEP or i == len(texts) - 1:
            own, n = _hash_words(texts[at:i + 1], word_bytes)
            hashes.append(own)
            counts.append(n)
            at, size = i + 1, 0
    return np.concatenate(hashes), np.concatenate(counts)


def _hash_words(texts: list[str | None], word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    raw = [(t or "").encode() for t in texts]
    data = _LOWER[np.frombuffer(b"\n".join([*raw, b""]), np.uint8)]
    inside = word_bytes[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    ends_of_texts = np.cumsum([len(x) + 1 for x in raw])
    counts = np.diff(np.searchsorted(starts, ends_of_texts), prepend=0)
    if not len(starts):
        return np.empty(0, np.uint64), counts
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(), _FACTOR), dtype=np.uint64)
    used = np.flatnonzero(inside)
    place = np.arange(len(used)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    sums = np.add.reduceat((data[used].astype(np.uint64) + np.uint64(1)) * powers[place], np.cumsum(lengths) - lengths)
    return mix(sums), counts


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, length):
        total *= _FACTOR
        total += words[k:k + n]
    return mix(total)
