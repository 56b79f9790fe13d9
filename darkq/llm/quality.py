"""Scoring documents for quality by supervised subword embeddings.

Every word and every run of three or four characters has a learned vector in a
table of hashed cells, and so has the event that a word repeats the one before.  The vectors of a document are averaged, and a softmax
layer turns the average into the probability of each label.  Both layers
are trained together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm.chunks import frees_memory, values
from darkq.llm.counting import labelled_sample
from darkq.llm.hashing import word_hashes
from darkq.llm.ngrams import ngram_cells, pieces
from darkq.session import ship_package
from darkq.sources.tables import read_table

BITS = 16
_SIZES = range(3, 5)
_REPEAT = 0


def feature_cells(text: str) -> Iterator[np.ndarray]:
    """The cells of all words, of words that repeat the one before, and of character n-grams."""
    for piece in pieces(text):
        words = word_hashes(piece)
        yield (words >> np.uint64(64 - BITS)).astype(np.uint32)
        yield np.full(np.count_nonzero(words[1:] == words[:-1]), _REPEAT, np.uint32)
        yield ngram_cells(piece, _SIZES, BITS)


def feature_counts(text: str) -> np.ndarray:
    """How often each cell occurs in the text."""
    found = np.zeros(1 << BITS, np.int64)
    for cells in feature_cells(text):
        found += np.bincount(cells, minlength=1 << BITS)
    return found


class SubwordClassifier:
    """Averaged feature vectors and a softmax over two labels."""

    def __init__(self, dimensions: int = 16, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BITS, dimensions)).astype(np.float32)
        self.output = np.zeros((dimensions, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, rate: float = 1.0) -> None:
        """Train on (cells, their shares of the document, label)."""
        rng, steps, step = np.random.default_rng(11), max(1, epochs * len(rows)), 0
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                cells, share, label = rows[i]
                average = share @ self.vectors[cells]
                error = softmax(average @ self.output + self.bias)
                error[label] -= 1
                now = rate * (1 - step / steps)
                step += 1
                back = self.output @ error
                self.output -= now * np.outer(average, error)
                self.bias -= 0.1 * now * error
                # A feature moves in proportion to the root of its share, else common ones alone would learn.
                self.vectors[cells] -= now * np.sqrt(share)[:, None] * back

    def cell_scores(self) -> np.ndarray:
        """What each cell adds to the log odds of label 1: averaging and the output layer are linear."""
        return (self.vectors @ (self.output[:, 1] - self.output[:, 0])).astype(np.float32)


def softmax(x: np.ndarray) -> np.ndarray:
    """Probabilities from scores."""
    e = np.exp(x - x.max())
    return e / e.sum()


def train_quality(documents: DataFrame, labels: DataFrame, sample: int = 3000) -> tuple[np.ndarray, float]:
    """Learn ``labels`` (doc_id, quality) from the texts of ``documents``: scores by cell, and the bias.

    At most about ``sample`` labelled rows are used, half of each label where
    there are enough; the bias is then set for the labels' true shares.
    Rows with a null label or doc_id are left out.  Without labels every
    document scores one half.
    """
    ship_package(documents.sparkSession)
    known = labels.where("quality in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "quality").distinct()
    counts = {row.quality: row["count"] for row in known.groupBy("quality").count().collect()}
    chosen = F.broadcast(labelled_sample(known, "quality", F.col("id"), sample))
    texts = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id")).select("id", "quality", "text")

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [feature_counts(text or "") for text in values(batch.column(2))]
            cells = [np.flatnonzero(counts) for counts in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0),
                    "quality": batch.column(1),
                    "cells": pa.array([c.astype(np.int32) for c in cells], pa.list_(pa.int32())),
                    "counts": pa.array([n[c].astype(np.int32) for n, c in zip(found, cells)], pa.list_(pa.int32())),
                }
            )

    rows = texts.mapInArrow(count, "id long, quality int, cells array<int>, counts array<int>").toArrow().to_pandas()
    rows = rows[rows["cells"].map(len) > 0].sort_values("id")
    model = SubwordClassifier()
    model.fit([(c, (n / n.sum()).astype(np.float32), label) for c, n, label in zip(rows["cells"], rows["counts"], rows["quality"])])
    used = rows["quality"].value_counts()
    prior = 0.0
    if len(used) == 2:
        prior = np.log(counts[1] / counts[0]) - np.log(used[1] / used[0])
    return model.cell_scores(), float(model.bias[1] - model.bias[0] + prior)


def score_quality(documents: DataFrame, model: tuple[np.ndarray, float], column: str = "score") -> DataFrame:
    """``documents`` with the probability, in ``column``, that each whole text is of good quality.

    A null text is empty; an empty text gets what the bias alone gives.  A
    column of that name is replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)
    kept = documents.drop(column)
    names, at = [*kept.columns, column], kept.columns.index("text")

    @frees_memory
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, bias = sent.value
        for batch in batches:
            odds = []
            for text in values(batch.column(at)):
                total, features = 0.0, 0
                for found in feature_cells(text or ""):
                    total += float(cells[found].sum(dtype=np.float64))
                    features += len(found)
                odds.append(total / max(features, 1) + bias)
            scores = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names)

    return kept.mapInArrow(score, kept.withColumn(column, F.lit(0.0)).schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from learning."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_quality(documents, read_table(spark, base_dir, "labels").where(~held_out))
    return score_quality(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
