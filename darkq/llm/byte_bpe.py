"""Byte-level BPE encoding and decoding, with a segment tree of pair ranks.

A piece of text starts as single bytes.  The tree holds, over the positions of
the piece, the leftmost least rank of a pair of neighbouring tokens.  Each merge
reads the root and updates the merged token and its left neighbour, so a piece
of n bytes takes time in proportion to n log n, however long it is.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm.chunks import ChunkEncoder
from darkq.session import ship_package
from darkq.sources.tables import read_table

# The published split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_TOGETHER = 128
_CACHED = 300_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to ranks, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: always merge the leftmost pair of least rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    shift, none = n.bit_length(), 1 << 62
    leaves = 1 << (n - 1).bit_length()
    end, before = list(range(1, n + 1)), list(range(-1, n))
    tree = [none] * (2 * leaves)
    for i in range(n - 1):
        rank = ranks.get(piece[i : i + 2])
        if rank is not None:
            tree[leaves + i] = rank << shift | i
    for node in range(leaves - 1, 0, -1):
        a, b = tree[2 * node], tree[2 * node + 1]
        tree[node] = a if a < b else b

    def update(i: int, value: int) -> None:
        node = leaves + i
        tree[node] = value
        while node > 1:
            other = tree[node ^ 1]
            node >>= 1
            value = value if value < other else other
            if tree[node] == value:
                return
            tree[node] = value

    def pair(i: int) -> int:
        rank = ranks.get(piece[i : end[end[i]]]) if end[i] < n else None
        return none if rank is None else rank << shift | i

    while tree[1] != none:
        i = tree[1] & ((1 << shift) - 1)
        gone = end[i]
        end[i] = end[gone]
        before[end[i]] = i
        update(gone, none)
        update(i, pair(i))
        if before[i] >= 0:
            update(before[i], pair(before[i]))
    found, at = [], 0
    while at < n:
        found.append(ranks[piece[at : end[at]]])
        at = end[at]
    return found


class PieceMerger:
    """Merges many short pieces at once: a segment tree for each, as rows of common arrays.

    Neighbouring tokens are looked up as pairs of ids, which come from every way
    to cut a token into two others.
    """

    _NONE = 1 << 62
    _LONGEST = 64

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.fromiter(pairs.keys(), np.int64, len(pairs))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], self._NONE)
        self.merged = np.append(np.fromiter(pairs.values(), np.int64, len(pairs))[order], 0)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)])

    def _leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Rank and position of the pairs in one number, so that the least is the leftmost of least rank."""
        key = left << 32 | right
        found = np.searchsorted(self.keys, key)
        return np.where(self.keys[found] == key, self.merged[found] * size + at, self._NONE)

    def _merge(self, pieces: list[bytes], size: int) -> list[bytes]:
        """Token ids of pieces of at most ``size`` bytes, a power of two."""
        n, columns = len(pieces), np.arange(size)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(piece.ljust(size, b"\0") for piece in pieces), np.uint8).reshape(n, size)
        live = columns < lengths[:, None]
        ids = self.byte_ids[raw]
        after, before = np.tile(columns + 1, (n, 1)), np.tile(columns - 1, (n, 1))
        leaves = np.full((n, size), self._NONE)
        leaves[:, :-1] = np.where(live[:, 1:], self._leaf(ids[:, :-1], ids[:, 1:], columns[:-1], size), self._NONE)
        tree = [leaves]
        while tree[-1].shape[1] > 1:
            tree.append(np.minimum(tree[-1][:, ::2], tree[-1][:, 1::2]))
        rows = np.arange(n)
        while True:
            root = tree[-1][rows, 0]
            rows, root = rows[root != self._NONE], root[root != self._NONE]
            if not len(rows):
                break
            at = root % size
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            ids[rows, at] = root // size
            live[rows, gone] = False
            after[rows, at] = following
            inner, first = following < lengths[rows], previous < 0
            before[rows[inner], following[inner]] = at[inner]
            leaves[rows, gone] = self._NONE
            right = self._leaf(ids[rows, at], ids[rows, np.minimum(following, size - 1)], at, size)
            leaves[rows, at] = np.where(inner, right, self._NONE)
            previous = np.where(first, at, previous)
            left = self._leaf(ids[rows, previous], ids[rows, at], previous, size)
            leaves[rows, previous] = np.where(first, leaves[rows, previous], left)
            for place in (gone, at, previous):
                for lower, upper in zip(tree, tree[1:]):
                    place = place >> 1
                    upper[rows, place] = np.minimum(lower[rows, 2 * place], lower[rows, 2 * place + 1])
        data, ends = ids[live].astype("<u4").tobytes(), np.cumsum(live.sum(axis=1)) * 4
        return [data[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def merge(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Token ids, as little-endian unsigned 32-bit values, of each piece."""
        found, short = {}, {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if data in self.ranks or len(data) > self._LONGEST:
                found[piece] = np.array(merge_piece(data, self.ranks), "<u4").tobytes()
            else:
                short.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for size, group in short.items():
            for at in range(0, len(group), 8192):
                names, some = zip(*group[at : at + 8192])
                found.update(zip(names, self._merge(some, size)))
        return found


class TextEncoder:
    """Encodes texts in groups, so that the new pieces of a group are merged together."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger, self.split, self.pieces = PieceMerger(ranks), regex.compile(SPLIT_PATTERN), {}
        self.chunks = ChunkEncoder(lambda text: b"".join(map(self._piece, self.split.findall(text))), math.inf)

    def _piece(self, piece: str) -> bytes:
        found = self.pieces.get(piece)
        return self.merger.merge([piece])[piece] if found is None else found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit values."""
        # Never within a group: the pieces of chunks known before it are not at hand.
        for cache in (self.chunks, self.pieces):
            if len(cache) > _CACHED:
                cache.clear()
        pieces, new = set(), set()
        for text in texts:
            first, *rest = text.split(" ")
            unknown = {chunk for chunk in rest if chunk not in self.chunks}
            if not first or first[-1].isspace() or any(not c or c[0].isspace() or c[-1].isspace() for c in unknown):
                pieces.update(self.split.findall(text))
            else:
                pieces.update(self.split.findall(first))
                new |= unknown
        cut = {chunk: self.split.findall(f" {chunk}") for chunk in new}
        pieces.update(chain.from_iterable(cut.values()))
        self.pieces.update(self.merger.merge(piece for piece in pieces if piece not in self.pieces))
        for chunk, parts in cut.items():
            self.chunks[chunk] = b"".join(map(self.pieces.__getitem__, parts))
        return [self.chunks.encode(text) for text in texts]


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> TextEncoder:
    return TextEncoder(read_ranks(data))


class TokenBytes:
    """The bytes of all tokens in one array, so that many ids are decoded at once."""

    _TOGETHER = 1 << 18

    def __init__(self, ranks: dict[bytes, int]):
        self.data = np.frombuffer(b"".join(ranks), np.uint8)
        sizes = np.fromiter(map(len, ranks), np.int64, len(ranks))
        ids = np.fromiter(ranks.values(), np.int64, len(ranks))
        # An id without a token has a size that cannot be: decoding it is an error.
        self.starts, self.sizes = np.zeros(ids.max() + 1, np.int64), np.full(ids.max() + 1, -1)
        self.starts[ids], self.sizes[ids] = np.cumsum(sizes) - sizes, sizes

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for, one after the other."""
        found = []
        for at in range(0, len(ids), self._TOGETHER):
            some = ids[at : at + self._TOGETHER]
            sizes = self.sizes[some]
            places = np.repeat(self.starts[some] - np.cumsum(sizes) + sizes, sizes)
            found.append(self.data[places + np.arange(len(places))].tobytes())
        return b"".join(found)


@lru_cache(maxsize=2)
def _tokens(data: bytes) -> TokenBytes:
    return TokenBytes(read_ranks(data))


def _load(spark: SparkSession, rank_file: str):
    ship_package(spark)
    with open(rank_file, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(texts: DataFrame, rank_file: str) -> DataFrame:
    """Replace the column text by ids, its token ids; null counts as empty and gives no ids.

    ``rank_file`` is read on the driver and sent to the tasks; a vocabulary
    has a fixed size.  Other columns are kept, but for one named ids, which is
    replaced.
    """
    ranks = _load(texts.sparkSession, rank_file)
    others = [c for c in texts.columns if c not in ("text", "ids")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            texts, found = batch.column(len(others)), []
            for at in range(0, len(texts), _TOGETHER):
                found += encoder.encode([text or "" for text in texts.slice(at, _TOGETHER).to_pylist()])
            offsets = np.cumsum([0, *(len(ids) // 4 for ids in found)])
            ids = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), pa.array(np.frombuffer(b"".join(found), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], ids.cast(pa.list_(pa.int32()))], [*others, "ids"])

    selected = texts.select(*others, "text")
    return selected.mapInArrow(encode, selected.drop("text").withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode_ids(rows: DataFrame, rank_file: str) -> DataFrame:
    """Add the column decoded, the bytes that the ids stand for; null ids give null.

    A column of that name is replaced.
    """
    ranks, rows = _load(rows.sparkSession, rank_file), rows.drop("decoded")
    names, at = [*rows.columns, "decoded"], rows.columns.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(ranks.value)
        for batch in batches:
            found = [tokens.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names)

    return rows.mapInArrow(decode, rows.withColumn("decoded", F.lit(None).cast("binary")).schema)


def document_tokens(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return decode_ids(encode_texts(texts, rank_file), rank_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
