"""Event-feed building blocks: redelivery removal and derived columns.

A redelivered event repeats its whole row, so the distinct rows are the
exact event set.  Removing copies is one hash shuffle whose key includes
``event_id``, which spreads evenly whatever the skew of sources or names;
callers project the columns they need first so the shuffle carries only
those, and row filters are pushed below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import classify_name, normalize_qname


def distinct_events(events: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per event_id, keeping only ``columns`` (event_id is always kept).

    Copies of a redelivered event are identical rows, so ``distinct`` over
    the projected columns is the same as one row per event_id.  Because
    every column is then a grouping key, Catalyst pushes later filters on
    these columns below the shuffle and into the Parquet scan.
    """
    if columns:
        wanted = [F.col("event_id"), *[F.col(c) if isinstance(c, str) else c for c in columns]]
        events = events.select(*wanted)
    return events.distinct()


# Rows that one task takes where each row becomes several entries of a hash table.
ROWS_PER_TASK = 100_000


def task_count(spark: SparkSession, total: int) -> int:
    """The number of tasks that :func:`spread` deals ``total`` rows out to."""
    return max(spark.sparkContext.defaultParallelism, -(-total // ROWS_PER_TASK))


def spread(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Deal ``rows``, at most ``total`` of them, out by ``keys`` to tasks of a bounded number of rows.

    Several distinct counts, or subtotals, turn each row into as many entries
    of a task's hash table.  Spark sizes tasks by the compressed rows that they
    read, which says little about such a table; so their number is set here.
    """
    return rows.repartition(task_count(rows.sparkSession, total), *keys)


def with_name(events: DataFrame, column: str = "name") -> DataFrame:
    """Add the normalised question name of each event."""
    return events.withColumn(column, normalize_qname(F.col("qname")))


def with_classification(events: DataFrame, name: str = "name", column: str = "classification") -> DataFrame:
    """Add the keyword label of the normalised name."""
    return events.withColumn(column, classify_name(F.col(name)))


def chunk_start(micros: Column, unit_micros: int) -> Column:
    """Start of the ``unit_micros``-long chunk holding an integer microsecond time, in exact integers."""
    return micros - F.pmod(micros, F.lit(unit_micros))


def _floor_micros(ts: Column, unit_micros: int) -> Column:
    return chunk_start(F.unix_micros(ts), unit_micros)


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date((_floor_micros(ts, 86_400_000_000) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp."""
    return F.timestamp_micros(_floor_micros(ts, 3_600_000_000))


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute of a timestamp."""
    return F.timestamp_micros(_floor_micros(ts, 60_000_000))


def epoch_seconds(ts: Column) -> Column:
    """Timestamp as epoch seconds with microseconds, as a double."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def question_rows(events: DataFrame) -> DataFrame:
    """Turn feed events into rows of the question table, plus event_id.

    One row per distinct event_id.  src_ip and qtype are kept as given
    (NULL stays NULL); the name is normalised and labelled; responses stay.
    """
    slim = distinct_events(events, "src_ip", "qname", "qtype", "ts")
    named = with_name(slim, "query_name")
    return named.select(
        "event_id",
        "src_ip",
        "query_name",
        F.col("qtype").cast("int").alias("query_type"),
        epoch_seconds(F.col("ts")).alias("timestamp"),
        classify_name(F.col("query_name")).alias("classification"),
    )
