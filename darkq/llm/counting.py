"""Corpus-wide counts of hashed features, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm.chunks import frees_memory, values
from darkq.session import ship_package

_BLOCKS = 32


def cell_counts(spark: SparkSession, texts: DataFrame, cells_of: Callable[[str], np.ndarray], cells: int) -> tuple[np.ndarray, int]:
    """In how many texts each of ``cells`` hashed cells occurs, and the number of texts.

    ``texts`` has one column; null counts as empty.  ``cells_of`` gives the
    distinct cells of a text.  Every task counts into an array of fixed size,
    and the arrays are summed by blocks of cells, so neither the shuffle per
    task nor the result depends on the corpus.
    """
    ship_package(spark)

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(cells, np.int32), 0
        for batch in batches:
            for text in values(batch.column(0)):
                found[cells_of(text or "")] += 1
                documents += 1
        if documents:
            counts = [part.tobytes() for part in np.split(found, _BLOCKS)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(range(_BLOCKS), pa.int32()), "documents": [documents] * _BLOCKS, "counts": counts})

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, documents = np.zeros(cells // _BLOCKS, np.int64), 0
        for batch in batches:
            for n, counts in zip(batch.column("documents").to_pylist(), batch.column("counts").to_pylist()):
                found += np.frombuffer(counts, np.int32)
                documents += n
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "documents": [documents], "counts": [found.tobytes()]})

    schema = "block int, documents long, counts binary"
    rows = texts.mapInArrow(count, schema).groupBy("block").applyInArrow(total, schema).collect()
    found = np.zeros((_BLOCKS, cells // _BLOCKS), np.int64)
    for row in rows:
        found[row.block] = np.frombuffer(row.counts, np.int64)
    return found.ravel(), max((row.documents for row in rows), default=0)


def labelled_sample(rows: DataFrame, label: str, key: Column, size: int) -> DataFrame:
    """About ``size`` rows, as many of each label where there are enough, chosen by a hash of ``key``.

    The same rows come out on every run.  One count per label reaches the
    driver.
    """
    counts = {row[0]: row[1] for row in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.lit(0)
    for value, count in counts.items():
        share = F.when(F.col(label) == F.lit(value), int(1_000_000 * size / len(counts) / count) + 1).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < share)
