"""Scoring documents for toxicity, and finding the sentences that make them toxic.

Only whole documents are labelled.  A document is taken as a bag of sentences
(multiple-instance learning): each sentence has a probability of its own, and the
document is toxic unless every sentence is clean, so its probability is the
noisy-or of theirs.  The document's label trains the sentence scores through that
combination, and they then tell which sentences offend.

A sentence is scored by a learned weight for each of its words and for the
beginnings of each word, so that inflected and unseen words count too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from darkq.llm.chunks import values
from darkq.llm.counting import labelled_sample
from darkq.llm.hashing import span_hashes
from darkq.llm.ngrams import pieces
from darkq.session import ship_package
from darkq.sources.tables import read_table

BITS = 20
# Lengths of the word beginnings that have weights; a whole word has one as well.
BEGINNINGS = (3, 4, 5, 6, 7)
FEATURES = len(BEGINNINGS) + 1

# Characters that end a sentence.
SENTENCE_ENDS = ".!?\n…。！？"

_ASCII_WORD = np.zeros(128, bool)
_ASCII_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_ENDS = np.array([ord(c) for c in SENTENCE_ENDS], np.uint32)

OFFENDING = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])
)


class Model(NamedTuple):
    """Weights by cell, the log odds of a sentence without words, and what to add to those of a document."""

    weights: np.ndarray
    bias: float
    shift: float


def _lowered(text: str) -> str:
    """Lower case, with every character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower()[0] for c in text)


def word_cells(text: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of the text: the cells of its words, a row a word, the sentence of each word, and where sentences end.

    Sentences are numbered through the whole text, and ends are positions in it.
    """
    sentence = at = 0
    for piece in pieces(text):
        codes = np.frombuffer(_lowered(piece).encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = (codes >= 128) | _ASCII_WORD[np.minimum(codes, 127)]
        final = np.isin(codes, _ENDS)
        edges = np.flatnonzero(np.diff(inside & ~final, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        cells = np.empty((len(starts), FEATURES), np.uint32)
        for i, size in enumerate((*BEGINNINGS, 1 << 30)):
            # A beginning as long as the word or longer is the word itself.
            cells[:, i] = span_hashes(codes, starts, np.minimum(starts + size, ends)) >> np.uint64(64 - BITS)
        stops = np.flatnonzero(final)
        yield cells, sentence + np.searchsorted(stops, starts), at + stops + 1
        sentence, at = sentence + len(stops), at + len(codes)


def sentence_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all words of a text, a row a word, and how many words each sentence with words has."""
    found = [(cells, sentence) for cells, sentence, _ in word_cells(text)]
    if not found:
        return np.empty((0, FEATURES), np.uint32), np.empty(0, np.int32)
    sizes = np.bincount(np.concatenate([sentence for _, sentence in found]))
    return np.concatenate([cells for cells, _ in found]), sizes[sizes > 0].astype(np.int32)


def fit_sentences(
    bags: list[tuple[np.ndarray, np.ndarray, int]], epochs: int = 8, rate: float = 1.0, sparsity: float = 2.0, least_documents: int = 4
) -> tuple[np.ndarray, float]:
    """Learn weights and bias from (cells of words, words of each sentence, label of the document).

    Cells in fewer than ``least_documents`` documents keep weight 0, and so do
    those whose slopes never add up to ``sparsity``: what few documents show
    says nothing about others.
    """
    common = np.zeros(1 << BITS, np.int32)
    for cells, *_ in bags:
        common[np.unique(cells)] += 1
    described = []
    for cells, sizes, label in bags:
        rows, columns = np.nonzero(common[cells] >= least_documents)
        pairs = np.unique(np.repeat(np.arange(len(sizes)), sizes)[rows] << BITS | cells[rows, columns])
        found, which = np.unique(pairs & ((1 << BITS) - 1), return_inverse=True)
        described.append((found, which, pairs >> BITS, len(sizes), label))
    weights, slopes, squares = np.zeros((3, 1 << BITS))
    bias, rng = -4.0, np.random.default_rng(23)
    for _ in range(epochs):
        for i in rng.permutation(len(described)):
            cells, which, sentence, sentences, label = described[i]
            odds = np.bincount(sentence, weights[cells][which], sentences) + bias
            own = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
            clean = np.exp(np.log1p(-own).sum())
            # Slope of the document's loss by each sentence's log odds, through the noisy-or.
            slope = own if label == 0 else -own * clean / max(1 - clean, 1e-9)
            step = np.bincount(which, slope[sentence], len(cells))
            grown = squares[cells] + step * step
            slopes[cells] += step - (np.sqrt(grown) - np.sqrt(squares[cells])) / rate * weights[cells]
            squares[cells], total = grown, slopes[cells]
            weights[cells] = -np.sign(total) * np.maximum(np.abs(total) - sparsity, 0) * rate / (1 + np.sqrt(grown))
            bias -= 0.01 * float(np.clip(slope.sum(), -1, 1))
    return weights, bias


def document_odds(own: np.ndarray, shift: float) -> float:
    """Log odds that a document is toxic, from the log odds of its sentences."""
    clean = -np.logaddexp(0, own).sum()
    return float(np.log(-np.expm1(min(clean, -1e-300))) - clean + shift)


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> Model:
    """Learn ``labels`` (doc_id, toxic) from the texts of ``documents``.

    At most about ``sample`` labelled rows are used, half of each label where
    there are enough; the odds are then set for the labels' true shares.  Rows
    with a null label or doc_id, and texts without words, are left out.
    Without labels a document's score depends on its number of sentences alone.
    """
    ship_package(documents.sparkSession)
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "toxic").distinct()
    counts = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    chosen = F.broadcast(labelled_sample(known, "toxic", F.col("id"), sample))
    texts = documents.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("id")).select("id", "toxic", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sentence_features(text or "") for text in values(batch.column(2))]
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column(0),
                    "toxic": batch.column(1),
                    "cells": pa.array([cells.tobytes() for cells, _ in found], pa.binary()),
                    "sizes": pa.array([sizes.tobytes() for _, sizes in found], pa.binary()),
                }
            )

    rows = texts.mapInArrow(describe, "id long, toxic int, cells binary, sizes binary").toArrow().to_pandas().sort_values(["id", "toxic"])
    bags = [
        (np.frombuffer(cells, np.uint32).reshape(-1, FEATURES), np.frombuffer(sizes, np.int32), label)
        for cells, sizes, label in zip(rows["cells"], rows["sizes"], rows["toxic"])
        if len(cells)
    ]
    weights, bias = fit_sentences(bags)
    toxic = sum(label for *_, label in bags)
    shift = 0.0
    if 0 < toxic < len(bags):
        shift = np.log(counts[1] / counts[0]) - np.log(toxic / (len(bags) - toxic))
    return Model(weights.astype(np.float32), bias, float(shift))


def score_text(text: str, model: Model) -> tuple[float, list[dict]]:
    """The probability that a text is toxic, and its sentences that are likelier toxic than not.

    What occurs several times in a sentence counts once.
    """
    marks, with_words, borders = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
    for cells, sentence, stops in word_cells(text):
        rows, columns = np.nonzero(model.weights[cells])
        marks.append(np.unique(sentence[rows] << BITS | cells[rows, columns]))
        with_words.append(np.unique(sentence))
        borders.append(stops)
    marks, with_words = np.unique(np.concatenate(marks)), np.unique(np.concatenate(with_words))
    if not len(with_words):
        return float(1 / (1 + np.exp(-model.bias - model.shift))), []
    own = np.bincount(marks >> BITS, model.weights[marks & ((1 << BITS) - 1)], with_words[-1] + 1)[with_words] + model.bias
    borders, offending = np.append(np.concatenate(borders), len(text)), []
    for i in np.flatnonzero(own >= 0):
        start, end = borders[with_words[i]], borders[with_words[i] + 1]
        offending.append({"start": int(start), "end": int(end), "score": float(1 / (1 + np.exp(-own[i])))})
    return float(1 / (1 + np.exp(-np.clip(document_odds(own, model.shift), -500, 500)))), offending


def score_toxicity(documents: DataFrame, model: Model, column: str = "score", sentences: str = "offending") -> DataFrame:
    """``documents`` with the probability that each whole text is toxic, and the sentences that make it so.

    ``sentences`` holds the start, end (exclusive, in code points) and probability
    of each sentence likelier toxic than not, in order.  A null text is empty; a
    text without words gets what the bias alone gives.  Columns of these names
    are replaced.
    """
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(model)
    kept = documents.drop(column, sentences)
    names, at = [*kept.columns, column, sentences], kept.columns.index("text")
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, offending = [], []
            for text in values(batch.column(at)):
                found = score_text(text or "", sent.value)
                scores.append(found[0])
                offending.append(found[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64()), pa.array(offending, spans)], names)

    schema = kept.withColumn(column, F.lit(0.0)).withColumn(sentences, F.lit(None).cast(OFFENDING)).schema
    return kept.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and offending sentences of every document; a fifth of the ids is held out from learning."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(documents, read_table(spark, base_dir, "labels").where(~held_out))
    return score_toxicity(documents, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
