"""Identifying the language of documents by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character n-grams.  The weights are
learned by follow-the-regularised-leader with elastic-net penalties, which
leaves most of them at exactly zero, and a temperature fitted on rows set aside
makes the probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm.chunks import frees_memory, values
from darkq.llm.counting import cell_counts, labelled_sample
from darkq.llm.ngrams import ngram_cells, pieces
from darkq.session import ship_package
from darkq.sources.tables import read_table

BITS = 14
UNKNOWN = "und"
_SIZES = range(2, 4)
_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str) -> np.ndarray:
    """How often each cell of lower-case character n-grams occurs."""
    found = np.zeros(1 << BITS, np.int64)
    for piece in pieces(text):
        found += np.bincount(ngram_cells(f" {piece.lower()} ", _SIZES, BITS), minlength=1 << BITS)
    return found


def tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of unit length; all zero for a text without n-grams."""
    weights = counts * idf
    return weights / max(np.sqrt(weights @ weights), 1e-12)


class FollowTheLeader:
    """Multinomial logistic regression whose weights follow the regularised leader, cell by cell."""

    def __init__(self, classes: int, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.leader = np.zeros((1 << BITS, classes))
        self.squares = np.zeros((1 << BITS, classes))

    def weights(self, cells: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The current weights; those that the first penalty outweighs are zero."""
        leader = self.leader[cells]
        scale = (self.beta + np.sqrt(self.squares[cells])) / self.alpha + self.l2
        return np.where(np.abs(leader) > self.l1, (np.sign(leader) * self.l1 - leader) / scale, 0)

    def learn(self, cells: np.ndarray, values: np.ndarray, label: int) -> None:
        """One step on a row given by its cells, their values and its class."""
        weights = self.weights(cells)
        error = probabilities(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        squares = self.squares[cells]
        step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / self.alpha
        self.leader[cells] += gradient - step * weights
        self.squares[cells] = squares + gradient**2


def probabilities(scores: np.ndarray) -> np.ndarray:
    """Softmax over the last axis."""
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the labels are likeliest."""
    grid = np.geomspace(0.02, 20, 200)
    loss = [-np.log(probabilities(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def training_texts(known: DataFrame, sample: int) -> DataFrame:
    """About ``sample`` rows of (lang, text), each at most once however many copies there are."""
    keyed = known.select("lang", "text", F.xxhash64("text").alias("key"))
    chosen = labelled_sample(keyed.select("lang", "key").distinct(), "lang", F.col("key"), sample)
    return keyed.join(F.broadcast(chosen), ["lang", "key"], "left_semi").select("lang", "text").distinct()


def train_language(documents: DataFrame, sample: int = 4000, epochs: int = 3) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Learn the column lang from the column text: (languages, idf by cell, weights by cell and language).

    Rows without text, letters or lang teach nothing.  Document frequencies
    are counted over all other rows; the regression is fitted on about
    ``sample`` distinct ones of them, as many of each language where there are enough.  A
    fifth of those is set aside for the temperature.
    """
    spark = documents.sparkSession
    ship_package(spark)
    known = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    counts, total = cell_counts(spark, known.select("text"), lambda text: np.flatnonzero(ngram_counts(text)), 1 << BITS)
    idf = np.log((1 + total) / (1 + counts)) + 1
    chosen = training_texts(known, sample)

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_counts(text) for text in values(batch.column(1))]
            cells = [np.flatnonzero(c) for c in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": batch.column(0),
                    "cells": pa.array([c.astype(np.int32) for c in cells], pa.list_(pa.int32())),
                    "values": pa.array([tfidf(n, idf)[c].astype(np.float32) for n, c in zip(found, cells)], pa.list_(pa.float32())),
                }
            )

    rows = chosen.mapInArrow(count, "lang string, cells array<int>, values array<float>").toArrow().to_pandas()
    languages = sorted(rows["lang"].unique())
    model = FollowTheLeader(len(languages))
    if len(languages) < 2:
        return languages, idf.astype(np.float32), model.weights().astype(np.float32)
    rows = list(zip(rows["cells"], rows["values"].map(np.float64), rows["lang"].map(languages.index)))
    # Rows come in no fixed order; this one depends only on what they hold.
    rows.sort(key=lambda row: (row[1].sum(), len(row[0]), row[2]))
    order = np.random.default_rng(3).permutation(len(rows))
    aside, learned = order[: len(order) // 5], order[len(order) // 5 :]
    for _ in range(epochs):
        for i in learned:
            model.learn(*rows[i])
    weights = model.weights()
    if len(aside):
        scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in aside])
        weights = weights / fitted_temperature(scores, np.array([rows[i][2] for i in aside]))
    return languages, idf.astype(np.float32), weights.astype(np.float32)


def identify_language(documents: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """``documents`` with lang_pred, the likeliest language of each whole text, and lang_score, its probability.

    A text that is null or has no letter is ``und`` with a score of 0, and so
    is every text if no language was learned.  Columns of these two names are
    replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "lang_score")
    names, at = [*kept.columns, "lang_pred", "lang_score"], kept.columns.index("text")

    @frees_memory
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf, weights = sent.value
        for batch in batches:
            predicted, scores = [], []
            for text in values(batch.column(at)):
                if not languages or not text or not _LETTER.search(text):
                    predicted.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                found = probabilities(tfidf(ngram_counts(text), idf) @ weights)
                predicted.append(languages[int(found.argmax())])
                scores.append(min(1.0, float(found.max())))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(predicted, pa.string()), pa.array(scores, pa.float64())], names)

    return kept.mapInArrow(identify, kept.withColumns({"lang_pred": F.lit(None).cast("string"), "lang_score": F.lit(0.0)}).schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from learning."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train_language(documents.where(~held_out))
    return identify_language(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
