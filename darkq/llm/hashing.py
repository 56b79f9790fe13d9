"""Vectorised hashing of words and word shingles, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# A word is a run of ASCII letters and digits or of any non-ASCII characters.
WORD_BYTES = np.zeros(256, np.int8)
WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the SplitMix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _piece_words(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(WORD_BYTES[raw], prepend=np.int8(0), append=np.int8(0)))
    if not len(edges):
        return np.empty(0, np.uint64)
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(12, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(up[: len(raw)] * (raw + np.uint64(1)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of an array of codes; equal spans get equal hashes wherever they lie."""
    up, down = _powers(1 << max(12, len(codes).bit_length()))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(up[: len(codes)] * (codes.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of the text, in order; equal words get equal hashes.

    Long texts are hashed in pieces cut at spaces, so memory stays near a
    few times the piece.
    """
    data = text.encode("utf-8", "surrogatepass")
    if len(data) <= _PIECE:
        return _piece_words(data)
    pieces, at = [], 0
    while at < len(data):
        cut = data.find(b" ", at + _PIECE)
        cut = len(data) if cut < 0 else cut
        pieces.append(_piece_words(data[at:cut]))
        at = cut
    return np.concatenate(pieces)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one shingle of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[i : i + count]
    return mix(total)
