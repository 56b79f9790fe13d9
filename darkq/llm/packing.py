"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of tokens.  Deficit round-robin serves the queues in
windows: in each window a queue is credited its share of the window's tokens, and
the fraction that it cannot use is carried to the next.  After r windows a queue
has been served exactly ``floor(r * window * share)`` tokens or is empty.  So the
place of every token follows from its place in its queue, and each task packs its
own documents: the deficits carry over windows and partitions without a shuffle
of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.llm.byte_bpe import SPLIT_PATTERN
from darkq.llm.chunks import ChunkEncoder, values, vocabulary_bytes
from darkq.operators.dims import broadcast_if_small
from darkq.session import shared_dir, ship_package
from darkq.sources.tables import read_table

RUN_PARTS = 1000


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    vocabulary, special = vocabulary_bytes(tokenizer_json)
    encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens=special)
    return ChunkEncoder(lambda text: np.array(encoding.encode(text, allowed_special="all"), "<u4").tobytes())


class Windows:
    """Places of queued tokens after deficit round-robin.

    ``queues`` maps each queue to its number of tokens, ``shares`` to its part
    of a window; all shares are above zero.
    """

    def __init__(self, queues: dict[str, int], shares: dict[str, Fraction], window: int):
        self.names = sorted(queues)
        self.queues, self.shares, self.window = queues, shares, window
        self.starts = lru_cache(maxsize=64)(self._starts)

    def served(self, queue: str, windows: int) -> int:
        """Tokens of the queue that the first windows hold."""
        share = self.shares[queue]
        return min(self.queues[queue], windows * self.window * share.numerator // share.denominator)

    def _starts(self, window: int) -> dict[str, tuple[int, int, int]]:
        """For each queue: its first token in the window, the one after its last, and the place of the first."""
        at, found = sum(self.served(queue, window) for queue in self.names), {}
        for queue in self.names:
            first, last = self.served(queue, window), self.served(queue, window + 1)
            found[queue] = first, last, at
            at += last - first
        return found

    def runs(self, queue: str, first: int, count: int) -> Iterator[tuple[int, int]]:
        """(place, length) of the runs that hold ``count`` tokens of the queue from ``first`` on."""
        share, end = self.shares[queue], first + count
        while first < end:
            window = -(-(first + 1) * share.denominator // (self.window * share.numerator)) - 1
            begin, stop, place = self.starts(window)[queue]
            length = min(end, stop) - first
            yield place + first - begin, length
            first += length


def mixture_shares(queues: dict[str, int], mixture: dict[str, float] | None) -> dict[str, Fraction]:
    """The share of a window for each queue: as stated, and the rest by the number of tokens."""
    stated = {queue: Fraction(share).limit_denominator(1_000_000) for queue, share in (mixture or {}).items() if queue in queues}
    if any(share <= 0 for share in stated.values()) or sum(stated.values()) > 1:
        raise ValueError("the shares of a mixture must be above zero and at most 1 in total")
    others = sum(count for queue, count in queues.items() if queue not in stated)
    left = 1 - sum(stated.values())
    if others and not left:
        raise ValueError("a mixture that leaves sources out must leave a share for them")
    return {queue: stated.get(queue) or left * Fraction(count, others) for queue, count in queues.items()}


def tokens_before(parts: DataFrame) -> DataFrame:
    """(queue, part, before): a queue's tokens in all earlier parts, for rows of queue, part and tokens.

    Parts are summed in runs of ``RUN_PARTS`` first, and a queue's runs one after
    the other, so a task orders few rows however many parts there are.
    """
    runs = parts.withColumn("run", F.floor(F.col("part") / RUN_PARTS))
    inside = Window.partitionBy("queue", "run").orderBy("part")
    across = Window.partitionBy("queue").orderBy("run")
    earlier_runs = runs.groupBy("queue", "run").agg(F.sum("tokens").alias("of_run"))
    earlier_runs = earlier_runs.select("queue", "run", (F.sum("of_run").over(across) - F.col("of_run")).alias("of_runs"))
    within = runs.withColumn("within", F.sum("tokens").over(inside) - F.col("tokens"))
    return within.join(earlier_runs, ["queue", "run"]).select("queue", "part", (F.col("within") + F.col("of_runs")).alias("before"))


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = 2048,
    end_token: int = 1,
    window_sequences: int = 64,
    mixture: dict[str, float] | None = None,
) -> DataFrame:
    """Pieces of documents with their place in training sequences of ``sequence_tokens``.

    ``documents`` needs doc_id, text and source; others are ignored.  Returns
    doc_id, start (the document's tokens before the piece), length, ids (the
    tokens, as little-endian unsigned 32-bit values), doc_tokens, sequence_id
    and offset.  ``end_token`` follows each document.  A null text is empty,
    and null is a source of its own.  Repeated rows are packed as often as they
    come.  Documents are cut only where a sequence or a queue's part of a window
    ends.  All sequences but the last are full.

    ``mixture`` states shares of tokens per source.  By default each source
    has its share of the corpus, so that all queues end together; with other
    shares, the queues that last longest fill the end.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    work = shared_dir(spark, "packing")

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, queued = _encoder(tokenizer.value), TaskContext.get().partitionId(), {}
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            _, sources, texts = batch.columns
            found, places, counts = [], [], []
            for source, text in zip(values(sources), values(texts)):
                ids = encoder.encode(text or "") + end
                places.append(queued.get(source, 0))
                counts.append(len(ids) // 4)
                queued[source] = places[-1] + counts[-1]
                numbers = np.frombuffer(ids, "<u4")
                found.append(numbers.astype("<u2").tobytes() if numbers.max() < 65536 else ids)
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part] * len(found), pa.int32()),
                    "doc_id": batch.column(0),
                    "queue": sources,
                    "place": places,
                    "doc_tokens": counts,
                    "ids": pa.array(found, pa.binary()),
                }
            )

    rows = documents.select("doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source"), "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    rows.mapInArrow(tokenise, f"part int, doc_id {id_type}, queue string, place long, doc_tokens long, ids binary").write.parquet(f"{work}/tokens")
    tokens = spark.read.parquet(f"{work}/tokens")
    parts = tokens.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens"))
    parts.write.parquet(f"{work}/parts")
    parts = spark.read.parquet(f"{work}/parts")
    queues = {row.queue: row.tokens for row in parts.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect()}
    stated = {f"={source}": share for source, share in mixture.items()} if mixture else None
    windows = Windows(queues, mixture_shares(queues, stated), window_sequences * sequence_tokens)
    layout = spark.sparkContext.broadcast((queues, windows.shares, windows.window))
    earlier = tokens_before(parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placed = Windows(*layout.value)
        for batch in batches:
            found: list[tuple] = []
            for doc_id, queue, first, count, ids in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.frombuffer(ids, "<u2" if len(ids) == 2 * count else "<u4").astype("<u4")
                start = 0
                for place, length in placed.runs(queue, first, count):
                    while length:
                        taken = min(length, sequence_tokens - place % sequence_tokens)
                        piece = values[start : start + taken].tobytes()
                        found.append((doc_id, start, taken, piece, count, place // sequence_tokens, place % sequence_tokens))
                        start, place, length = start + taken, place + taken, length - taken
            columns = zip(*found) if found else [()] * 7
            types = [batch.column(0).type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

    schema = f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    located = tokens.join(broadcast_if_small(earlier), ["queue", "part"])
    return located.select("doc_id", "queue", (F.col("place") + F.col("before")).alias("place"), "doc_tokens", "ids").mapInArrow(cut, schema)


def packed_corpus(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its tokens."""
    return packed_places(read_table(spark, base_dir, "documents"), tokenizer_file)


def packed_places(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pieces of packed documents with a checksum in place of the tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(documents, tokenizer_file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
