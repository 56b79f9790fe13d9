"""Texts in small portions: reading them from batches, and tokenising them by cached chunks."""

from __future__ import annotations

import ctypes
import json
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

_CACHED = 150_000


def values(column: pa.Array) -> Iterator:
    """The values of an Arrow column, converted a few at a time: a batch of texts can be large."""
    for at in range(0, len(column), 256):
        yield from column.slice(at, 256).to_pylist()


def frees_memory(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Let a function over record batches give its memory back to the system when a task ends.

    Python workers live on and serve later stages.  The C library keeps what
    many small arrays took, hundreds of megabytes a worker, unless it is told
    to trim; where it has no such function, nothing happens.
    """

    @wraps(work)
    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return freeing


class ChunkEncoder(dict):
    """Token ids of whole texts as little-endian unsigned 32-bit values.

    The split pattern of byte-level BPE starts a new piece at every single
    space between two other characters that are not white space.  So a text
    can be cut there, and each chunk be encoded once and kept.  Texts with
    other white space around a space are encoded whole.  The cache is emptied
    when it holds ``limit`` chunks.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: float = _CACHED):
        super().__init__()
        self.encode_text, self.limit = encode, limit

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise ValueError("white space beside a space")
        if len(self) >= self.limit:
            self.clear()
        found = self.encode_text(" " + chunk)
        if len(chunk) < 64:
            self[chunk] = found
        return found

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not rest or not first or first[-1].isspace():
            return self.encode_text(text)
        try:
            return self.encode_text(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return self.encode_text(text)


def vocabulary_bytes(tokenizer_json: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens, with their ids, of a byte-level BPE tokenizer file.

    Such files write each byte as a printable character: printable Latin-1
    characters stand for themselves, the other bytes for characters from 256 on.
    """
    data = json.loads(tokenizer_json)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in data["added_tokens"]}
    vocabulary = {bytes(byte_of[c] for c in token): i for token, i in data["model"]["vocab"].items() if token not in special}
    return vocabulary, special
