"""Preparing a corpus for training: from documents to packed sequences.

Each stage is a function of (spark, docs, base_dir) whose result is written and
read again as the next one's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.llm import language, near_duplicates, packing, privacy, quality
from darkq.session import shared_dir
from darkq.sources.tables import read_table

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that are likelier good than bad, by what the table labels marks."""
    model = quality.train_quality(docs, read_table(spark, base_dir, "labels"))
    scored = quality.score_quality(docs, model, "quality_score")
    return scored.where("quality_score >= 0.5").select(*docs.columns)


def identified_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose language is recognised, with a probability of at least one half."""
    found = language.identify_language(docs, language.train_language(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= 0.5)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document of least doc_id of each class of near duplicates; documents without an id stay."""
    return near_duplicates.one_of_each_class(docs)


def sanitised_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without personal data and the terms that disclose it."""
    found = privacy.find_personal_data(docs)
    return found.withColumns({"text": F.col("sanitised"), "n_chars": F.length("sanitised").cast("long")}).select(*docs.columns)


def packed_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where the tokens of each document lie in the training sequences."""
    return packing.packed_places(docs)


STAGES = [
    ("quality", good_documents),
    ("language", identified_documents),
    ("near duplicates", distinct_documents),
    ("personal data", sanitised_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table documents of ``base_dir``.

    Texts go to Python in small batches meanwhile: workers serve one stage after
    the other, and keep the memory that their largest batch took.
    """
    work, docs = shared_dir(spark, "pipeline"), read_table(spark, base_dir, "documents")
    earlier = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "1000")
    try:
        for number, (_, stage) in enumerate(STAGES):
            stage(spark, docs, base_dir).write.parquet(f"{work}/{number}")
            docs = spark.read.parquet(f"{work}/{number}")
    finally:
        spark.conf.set(BATCH_ROWS, earlier)
    return docs
