"""Streaming jobs: feed ingest, per-minute counts, sliding top sources, alerts, running reports.

Each job takes the feed location and an output folder (a fresh folder
under the checkpoint directory by default), runs its stream to the end of
the available input (``availableNow``) and returns the current result
table.  Rerunning with the same output folder resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.functions.names import QTYPE_LABEL_SQL, classify_name, normalize_qname, qtype_label
from darkq.operators.feed import distinct_events, epoch_seconds
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import shared_dir
from darkq.sources.sinks import remove_written, write_once
from darkq.sources.tables import table_path
from darkq.streaming.common import (
    append_closed,
    closed_and_open,
    event_stream,
    newest_version,
    run_batches,
    stored,
)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir or shared_dir(spark, name)).rstrip("/")


QUESTIONS = (
    "event_id bigint, src_ip string, query_name string, query_type int, timestamp double, classification string"
)


def _append_questions(batch: DataFrame, number: int, table: str) -> None:
    """Append the question rows of the events in a micro-batch that no earlier one brought.

    A redelivered event repeats its capture time, so only stored rows within
    the time range of the batch are compared; Parquet statistics skip the rest.
    """
    events = distinct_events(batch, "src_ip", "qname", "qtype", "ts")
    times = batch.select(epoch_seconds(F.col("ts")).alias("t")).agg(F.min("t"), F.max("t")).first()
    earlier = stored(batch.sparkSession, table, QUESTIONS, before=number)
    seen = earlier.where(F.col("timestamp").between(*times)).select("event_id")
    name = normalize_qname(F.col("qname"))
    rows = events.join(seen, "event_id", "left_anti").select(
        "event_id",
        "src_ip",
        name.alias("query_name"),
        F.col("qtype").cast("int").alias("query_type"),
        epoch_seconds(F.col("ts")).alias("timestamp"),
        classify_name(name).alias("classification"),
    )
    write_once(rows, f"{table}/batch={number}")


def event_feed_ingest_from(
    spark: SparkSession, events_path: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the question table from the feed: one row per event, normalised and labelled.

    An event counts once, however late it or a copy of it arrives.
    """
    out_dir = _out(spark, out_dir, "event_feed_ingest")
    table = f"{out_dir}/table"
    run_batches(
        event_stream(spark, events_path, max_files_per_trigger),
        out_dir,
        lambda batch, number: _append_questions(batch, number, table),
    )
    return stored(spark, table, QUESTIONS)


def stream_minute_counts_from(
    spark: SparkSession, events_path: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per sensor and UTC minute of capture: events, queries and distinct sources.

    Events are counted per sensor, minute and source first, so distinct sources
    stay exact; a minute is appended to the result once no event can come for it.
    """
    out_dir = _out(spark, out_dir, "stream_minute_counts")

    def per_source(events: DataFrame) -> DataFrame:
        return events.groupBy("sensor_id", F.window("ts", "1 minute").alias("w"), "src_ip").agg(
            F.count(F.lit(1)).alias("events"), F.count(F.when(~F.col("is_response"), 1)).alias("queries")
        ).select("sensor_id", F.col("w.start").alias("minute"), "src_ip", "events", "queries")

    def per_minute(counts: DataFrame) -> DataFrame:
        return counts.groupBy("sensor_id", "minute").agg(
            F.sum("events").alias("events"), F.sum("queries").alias("queries"), F.count("src_ip").alias("sources")
        )

    events = event_stream(spark, events_path, max_files_per_trigger)
    append_closed(
        events.select("event_id", "ts", "sensor_id", "src_ip", "is_response"),
        out_dir,
        "minute",
        60_000_000,
        lambda known: per_minute(per_source(known)),
    )
    return closed_and_open(
        spark,
        out_dir,
        "sensor_id bigint, minute timestamp, events bigint, queries bigint, sources bigint",
        "minute",
        60_000_000,
        events_path,
        lambda running: per_minute(per_source(running)),
    )


def stream_sliding_top_sources_from(
    spark: SparkSession,
    events_path: str,
    out_dir: str | None = None,
    top: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The busiest sources of each one-hour window sliding by ten minutes."""
    out_dir = _out(spark, out_dir, "stream_sliding_top_sources")

    def per_source(events: DataFrame) -> DataFrame:
        sent = events.where(F.col("src_ip").isNotNull())
        return sent.groupBy(F.window("ts", "1 hour", "10 minutes").alias("w"), "src_ip").agg(
            F.count(F.lit(1)).alias("events")
        ).select(F.col("w.start").alias("window_start"), "src_ip", "events")

    def busiest(counts: DataFrame) -> DataFrame:
        order = Window.partitionBy("window_start").orderBy(F.desc("events"), F.asc("src_ip"))
        ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        return ranked.select("window_start", "rank", "src_ip", "events")

    events = event_stream(spark, events_path, max_files_per_trigger).select("event_id", "ts", "src_ip")
    append_closed(events, out_dir, "window_start", 3_600_000_000, lambda known: busiest(per_source(known)))
    return closed_and_open(
        spark,
        out_dir,
        "window_start timestamp, rank int, src_ip string, events bigint",
        "window_start",
        600_000_000,
        events_path,
        lambda running: busiest(per_source(running)),
    )


FIRST_EVENTS = "src_ip string, first struct<ts: timestamp, event_id: bigint, sensor_id: bigint>"


def stream_new_source_alerts_from(
    spark: SparkSession, events_path: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The earliest event of each source by capture time (ties by event id); new sources are alerted once.

    Two tables are kept.  ``alerts`` gets one row per source when the stream
    first shows it, and no other.  ``first_events`` has one row per alerted
    source, corrected when an earlier event comes later, however late.  A
    micro-batch reads only the newest version of the latter, whose size is the
    number of sources, and no earlier events.
    """
    out_dir = _out(spark, out_dir, "stream_new_source_alerts")
    alerts, versions, written = f"{out_dir}/alerts", f"{out_dir}/first_events", []

    def compare(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        shown = batch.where(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(
            F.min(F.struct("ts", "event_id", "sensor_id")).alias("first")
        )
        known = session.createDataFrame([], FIRST_EVENTS)
        if number:
            known = session.read.schema(FIRST_EVENTS).parquet(f"{versions}/batch={number - 1}")
        write_once(shown.join(known, "src_ip", "left_anti"), f"{alerts}/batch={number}")
        merged = known.unionByName(shown).groupBy("src_ip").agg(F.min("first").alias("first"))
        if write_once(merged, f"{versions}/batch={number}"):
            written.append(f"{versions}/batch={number}")
        if len(written) > 2:
            remove_written(session, written.pop(0))

    run_batches(event_stream(spark, events_path, max_files_per_trigger), out_dir, compare)
    return newest_version(spark, versions, FIRST_EVENTS).select(
        "src_ip",
        F.col("first.event_id").alias("first_event_id"),
        F.col("first.ts").alias("first_ts"),
        F.col("first.sensor_id").alias("first_sensor"),
    )


def stream_scanner_alerts_from(
    spark: SparkSession,
    events_path: str,
    out_dir: str | None = None,
    min_targets: int = 100,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sources that queried at least ``min_targets`` telescope addresses in one UTC hour.

    A source is alerted once for an hour, with its final counts, when the newest
    event is 36 hours past the hour; events that come later than that cannot
    change an alert.
    """
    out_dir = _out(spark, out_dir, "stream_scanner_alerts")

    def per_target(events: DataFrame) -> DataFrame:
        queries = events.where(~F.col("is_response") & F.col("src_ip").isNotNull())
        return queries.groupBy("src_ip", F.window("ts", "1 hour").alias("w"), "dst_ip", "sensor_id").agg(
            F.count(F.lit(1)).alias("events")
        ).select("src_ip", F.col("w.start").alias("hour"), "dst_ip", "sensor_id", "events")

    def scanners(cells: DataFrame) -> DataFrame:
        hourly = cells.groupBy("src_ip", "hour").agg(
            F.count_distinct("dst_ip").alias("targets"),
            F.sum("events").alias("events"),
            F.count_distinct("sensor_id").alias("sensors"),
        )
        return hourly.where(F.col("targets") >= min_targets)

    events = event_stream(spark, events_path, max_files_per_trigger)
    append_closed(
        events.select("event_id", "ts", "src_ip", "dst_ip", "sensor_id", "is_response"),
        out_dir,
        "hour",
        3_600_000_000,
        lambda known: scanners(per_target(known)),
    )
    return closed_and_open(
        spark,
        out_dir,
        "src_ip string, hour timestamp, targets bigint, events bigint, sensors bigint",
        "hour",
        3_600_000_000,
        events_path,
        lambda running: scanners(per_target(running)),
    )


TOTALS = "report string, key string, freq bigint"


def _report_counts(questions: DataFrame) -> DataFrame:
    """Count question rows by name, source, type and class, each key as text."""
    entries = F.array(
        F.struct(F.lit("top_domains").alias("report"), F.expr("nullif(query_name, '')").alias("key")),
        F.struct(F.lit("top_ips").alias("report"), F.expr("nullif(src_ip, '')").alias("key")),
        F.struct(F.lit("query_types").alias("report"), qtype_label(F.col("query_type")).alias("key")),
        F.struct(F.lit("classification_stats").alias("report"), F.col("classification").alias("key")),
    )
    listed = questions.select(F.inline(entries)).where(F.col("key").isNotNull())
    return listed.groupBy("report", "key").agg(F.count(F.lit(1)).alias("freq"))


def stream_question_counts_from(
    spark: SparkSession, events_path: str, out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running name, source, type and class reports of the feed, updated per micro-batch.

    Each batch appends its new events to a question table and adds their
    counts to the totals so far.  Only the newest totals are read; those before
    the last two are removed as the run goes on.
    """
    out_dir = _out(spark, out_dir, "stream_question_counts")
    table, totals, written = f"{out_dir}/table", f"{out_dir}/totals", []

    def add(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        _append_questions(batch, number, table)
        counts = _report_counts(session.read.schema(QUESTIONS).parquet(f"{table}/batch={number}"))
        if number:
            counts = counts.unionByName(session.read.schema(TOTALS).parquet(f"{totals}/batch={number - 1}"))
        merged = counts.groupBy("report", "key").agg(F.sum("freq").alias("freq"))
        if write_once(merged, f"{totals}/batch={number}"):
            written.append(f"{totals}/batch={number}")
        if len(written) > 2:
            remove_written(session, written.pop(0))

    run_batches(event_stream(spark, events_path, max_files_per_trigger), out_dir, add)
    return newest_version(spark, totals, TOTALS)


def feed_path(base_dir: str) -> str:
    """Location of the event feed inside a data folder."""
    return table_path(base_dir, "dns_events")


def event_feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Question table maintained from the feed of a data folder."""
    return event_feed_ingest_from(spark, feed_path(base_dir), out_dir)


def stream_minute_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-minute counts per sensor from the feed of a data folder."""
    return stream_minute_counts_from(spark, feed_path(base_dir), out_dir)


def stream_sliding_top_sources(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top five sources per sliding hour from the feed of a data folder."""
    return stream_sliding_top_sources_from(spark, feed_path(base_dir), out_dir)


def stream_new_source_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """First-sighting alerts from the feed of a data folder."""
    return stream_new_source_alerts_from(spark, feed_path(base_dir), out_dir)


def stream_scanner_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly scanner alerts from the feed of a data folder."""
    return stream_scanner_alerts_from(spark, feed_path(base_dir), out_dir)


def stream_question_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running frequency reports from the feed of a data folder."""
    return stream_question_counts_from(spark, feed_path(base_dir), out_dir)


# ---------------------------------------------------------------------------
# Final results of the streams stated in SQL (DuckDB dialect) over dns_events.
# ---------------------------------------------------------------------------

STREAM_MINUTE_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT sensor_id, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS minute, count(*) AS events,
       count(*) FILTER (WHERE NOT is_response) AS queries, count(DISTINCT src_ip) AS sources
FROM e GROUP BY 1, 2
"""

STREAM_SLIDING_TOP_SOURCES_SQL = f"""
WITH {EVENTS_CTE},
w AS (
  SELECT make_timestamp(((epoch_us(ts) // 600000000) - k) * 600000000) AS window_start, src_ip
  FROM e, (SELECT unnest(range(6)) AS k) AS ks WHERE src_ip IS NOT NULL),
n AS (SELECT window_start, src_ip, count(*) AS events FROM w GROUP BY 1, 2)
SELECT window_start, CAST(r AS INTEGER) AS rank, src_ip, events FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY events DESC, src_ip) AS r FROM n)
WHERE r <= 5
"""

STREAM_NEW_SOURCE_ALERTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, event_id AS first_event_id, ts AS first_ts, sensor_id AS first_sensor FROM e
WHERE src_ip IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY ts, event_id) = 1
"""

STREAM_SCANNER_ALERTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT src_ip, hour, count(DISTINCT dst_ip) AS targets, count(*) AS events, count(DISTINCT sensor_id) AS sensors
FROM e WHERE NOT is_response AND src_ip IS NOT NULL
GROUP BY src_ip, hour HAVING count(DISTINCT dst_ip) >= 100
"""

STREAM_QUESTION_COUNTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT 'top_domains' AS report, name AS key, count(*) AS freq FROM c WHERE name <> '' GROUP BY name
UNION ALL SELECT 'top_ips', src_ip, count(*) FROM c WHERE src_ip IS NOT NULL AND src_ip <> '' GROUP BY src_ip
UNION ALL SELECT 'query_types', {QTYPE_LABEL_SQL.format(code="qtype")}, count(*) FROM c
  WHERE qtype IS NOT NULL GROUP BY qtype
UNION ALL SELECT 'classification_stats', classification, count(*) FROM c GROUP BY classification
"""

EVENT_FEED_INGEST_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, src_ip, name AS query_name, qtype AS query_type, epoch_us(ts) / 1e6 AS timestamp, classification
FROM c
"""
