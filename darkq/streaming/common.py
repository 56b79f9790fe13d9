"""Event stream source and the tables that streaming jobs keep, one folder per micro-batch.

Sensors deliver events in arrival order; an event can be redelivered (an
identical row).  Each micro-batch writes its rows once, to
``<table>/batch=<id>``, and looks only at the folders of earlier batches, so
a batch repeated after a restart changes nothing.

Windows close once the newest event is 36 hours past their end, since an event
can come that late.  The result of a closed window is appended and never
touched again.  Windows still open are counted from the feed itself when the
result is read, from the first open window on.

The events seen so far lie in such a table too, and not in a state store: a
store holds all its keys in memory, one for every event and every source
in every window, while a table is sorted, joined and spilled like any other.
"""

from __future__ import annotations

import glob as _glob
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from darkq.operators.feed import distinct_events
from darkq.session import local_path, path_exists
from darkq.sources.sinks import write_once

LATENESS_MICROS = 36 * 3_600_000_000


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    local = local_path(path)
    if local and os.path.isfile(local):
        folder, name = os.path.split(path)
        return f"{folder}/{_glob.escape(name[:-1])}[{name[-1]}]"
    return path


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The event feed (Parquet files under ``path``) as a stream, in file arrival order."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def run_batches(
    stream: DataFrame, out_dir: str, each: Callable[[DataFrame, int], None], once: bool = True
) -> StreamingQuery:
    """Call ``each`` with every micro-batch and its number, resuming from the checkpoint in ``out_dir``."""
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{out_dir}/checkpoint")
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def stored(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """Rows that micro-batches wrote under ``table``; with ``before``, only those of earlier batches."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, batch bigint").parquet(table)
    return (rows if before is None else rows.where(F.col("batch") < before)).drop("batch")


def newest_version(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Rows of the latest micro-batch under ``table``, where each batch writes the whole table anew."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    versions = spark.read.schema(f"{schema}, batch bigint").parquet(table)
    newest = versions.select(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == newest).drop("batch")


def append_closed(
    events: DataFrame,
    out_dir: str,
    start: str,
    length_micros: int,
    count: Callable[[DataFrame], DataFrame],
    once: bool = True,
) -> StreamingQuery:
    """Append the windows that each micro-batch closes, as ``count`` finds them, to the table ``closed``.

    ``count`` turns distinct events into finished rows, whose column ``start``
    holds the beginning of their window, ``length_micros`` long.  A micro-batch adds its
    new events to the table ``events`` and the newest capture time to
    ``newest``; of the earlier events it reads only those as old as its own,
    to drop redelivered copies, and those in the windows that it closes.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in events.schema.fields)

    def close(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        fresh = batch.dropDuplicates(["event_id", "ts"])
        before = None
        if number:
            before = session.read.schema("micros bigint").parquet(f"{out_dir}/newest/batch={number - 1}").first()[0]
            times = batch.agg(F.min("ts"), F.max("ts")).first()
            seen = stored(session, f"{out_dir}/events", columns, before=number).where(F.col("ts").between(*times))
            seen = seen.select(F.col("event_id").alias("seen_id"), F.col("ts").alias("seen_ts"))
            fresh = fresh.join(seen, F.col("event_id").eqNullSafe(F.col("seen_id")) & (F.col("ts") == F.col("seen_ts")), "left_anti")
        write_once(fresh, f"{out_dir}/events/batch={number}")
        added = session.read.schema(columns).parquet(f"{out_dir}/events/batch={number}")
        newest = max((t for t in (before, added.agg(F.max(F.unix_micros("ts"))).first()[0]) if t is not None), default=None)

        # Windows that begin from ``first`` to ``last`` end with this batch.
        last = None if newest is None else newest - LATENESS_MICROS - length_micros
        first = None if before is None else before - LATENESS_MICROS - length_micros
        if last is not None and last != first:
            known = stored(session, f"{out_dir}/events", columns, before=number + 1)
            known = known.where(F.col("ts") < F.timestamp_micros(F.lit(last + length_micros)))
            begins = F.unix_micros(start)
            ended = begins <= last
            if first is not None:
                known = known.where(F.col("ts") > F.timestamp_micros(F.lit(first)))
                ended = ended & (begins > first)
            write_once(count(known).where(ended), f"{out_dir}/closed/batch={number}")
        write_once(session.createDataFrame([(newest,)], "micros bigint"), f"{out_dir}/newest/batch={number}")

    return run_batches(events, out_dir, close, once)


def closed_and_open(
    spark: SparkSession,
    out_dir: str,
    schema: str,
    start: str,
    step_micros: int,
    events_path: str,
    count: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Closed windows as appended, and later ones as ``count`` finds them in the feed's distinct events.

    ``start`` names the column with a window's start; windows begin every
    ``step_micros``.  The feed is read from the first window after the last
    closed one, a filter that reaches the Parquet scan.
    """
    closed = stored(spark, f"{out_dir}/closed", schema)
    last = closed.agg(F.max(F.unix_micros(start))).first()[0]
    events = spark.read.parquet(events_path)
    if last is None:
        return count(distinct_events(events))
    first_open = F.timestamp_micros(F.lit(last + step_micros))
    running = count(distinct_events(events.where(F.col("ts") >= first_open)))
    return closed.unionByName(running.where(F.col(start) >= first_open))
