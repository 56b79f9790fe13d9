"""Hashed character n-grams of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_PIECE = 1 << 20


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of about a million characters, cut before spaces where there are any near."""
    at = 0
    while at < len(text):
        cut = text.find(" ", at + _PIECE, at + 2 * _PIECE)
        cut = at + 2 * _PIECE if cut < 0 else cut
        yield text[at:cut]
        at = cut


def ngram_cells(text: str, sizes: range, bits: int) -> np.ndarray:
    """The cell, of 2**bits, of every run of characters whose length is in ``sizes``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    rolled, found = codes + np.uint32(1), []
    for size in range(2, sizes.stop):
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in sizes:
            found.append((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1 + 2 * size) >> np.uint32(32 - bits))
        if len(rolled) < 2:
            break
    return np.concatenate(found) if found else np.empty(0, np.uint32)
