"""The frequency reports over a question table.

Each report is a scan, a partial (map-side) count, one shuffle on the
report key and a final count; hot keys are absorbed by the partial count.
Top-n reports finish with ``orderBy(...).limit(n)``, which Spark runs as a
per-partition top-n merged into n rows (TakeOrderedAndProject).

Ties are broken by key ascending, NULL last, so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from darkq.functions.names import qtype_label


def valid_text_key(column: Column) -> Column:
    """A report key that is neither NULL nor the empty string."""
    return column.isNotNull() & (column != F.lit(""))


def _check_n(n: int) -> int:
    if n < 0:
        raise ValueError(f"top-n must not be negative, got {n}")
    return int(n)


def with_rank(df: DataFrame, *order: Column, partition: list[str] | None = None) -> DataFrame:
    """Add a 1-based ``rank`` in the given order (row_number, no ties)."""
    window = Window.orderBy(*order)
    if partition:
        window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(window))


def top_keys(questions: DataFrame, key: str, n: int) -> DataFrame:
    """The n most frequent valid values of a text column: ``key, freq``."""
    n = _check_n(n)
    counted = (
        questions.where(valid_text_key(F.col(key)))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    return counted.orderBy(F.desc("freq"), F.asc(key)).limit(n)


def top_domains(questions: DataFrame, n: int = 10) -> DataFrame:
    """The n most queried names (full names, not registered domains)."""
    return top_keys(questions, "query_name", n)


def top_source_ips(questions: DataFrame, n: int = 10) -> DataFrame:
    """The n busiest source addresses."""
    return top_keys(questions, "src_ip", n)


def query_type_distribution(questions: DataFrame) -> DataFrame:
    """Rows per non-NULL type code with its label, most frequent first."""
    counted = (
        questions.where(F.col("query_type").isNotNull())
        .groupBy("query_type")
        .agg(F.count(F.lit(1)).alias("freq"))
        .withColumn("qtype", qtype_label(F.col("query_type")))
    )
    return counted.orderBy(F.desc("freq"), F.asc("query_type"))


def classification_stats(questions: DataFrame) -> DataFrame:
    """Rows per classification value, NULL its own group, most frequent first."""
    counted = questions.groupBy("classification").agg(F.count(F.lit(1)).alias("freq"))
    return counted.orderBy(F.desc("freq"), F.asc_nulls_last("classification"))


def share_of_total(report: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add ``pct``: 100 * freq over the report's total freq, unrounded.

    Meant for aggregated reports, whose size is the number of categories.
    """
    window = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return report.withColumn("pct", F.lit(100.0) * F.col("freq") / F.sum("freq").over(window))


def dominant_classification(questions: DataFrame) -> DataFrame:
    """Most frequent non-NULL classification per valid source.

    Counts every row of the source (empty names and repeats included).
    Ties go to the lowest value in string order; a source whose values are
    all NULL gets 'Unknown'.  Two pre-aggregated shuffles: per (source,
    label) and per source, so a source holding a third of all rows is still
    only a handful of partial counts per task.
    """
    per_label = (
        questions.where(valid_text_key(F.col("src_ip")))
        .groupBy("src_ip", "classification")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(
        F.when(
            F.col("classification").isNotNull(),
            F.struct((-F.col("n")).alias("neg"), F.col("classification").alias("label")),
        )
    )
    return per_label.groupBy("src_ip").agg(
        F.coalesce(best.getField("label"), F.lit("Unknown")).alias("classification"),
        F.sum("n").alias("rows"),
    )
