"""Capture ingest: capture files -> question table -> frequency reports.

One stage without shuffle reads each file in its own task, decodes the
frames in the JVM, keeps first questions, normalises and labels names and
writes Snappy Parquet.  The packet count (every record read, dropped ones
included) is observed during that same write, so the captures are read
once.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from darkq.operators.decode import decode_frames
from darkq.operators.questions import questions_from_decoded, spread
from darkq.plans.location import write_location_report
from darkq.plans.questions import frequency_reports, write_report_csvs
from darkq.schema import QUESTION_SCHEMA
from darkq.session import path_exists, shared_dir
from darkq.sources.capture import read_captures
from darkq.sources.sinks import write_once, write_question_table
from darkq.sources.tables import read_question_table


def _count_packets(decoded: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    observation = Observation(name)
    observed = decoded.observe(
        observation,
        F.count(F.lit(1)).alias("packets"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("dns_rows"),
    )
    return observed, observation


def ingest_captures(
    spark: SparkSession, capture_path: str | None, out_path: str, files: list[tuple[str, str]] | None = None
) -> tuple[DataFrame, dict]:
    """Write the question table of a capture file or a folder of them; returns (table, packet counts).

    ``files`` names (path, name) of captures instead.
    """
    observed, observation = _count_packets(decode_frames(spread(read_captures(spark, capture_path, files))), "capture_ingest")
    write_question_table(questions_from_decoded(observed), out_path)
    counts = observation.get
    stats = {"packets": int(counts.get("packets", 0)), "dns_rows": int(counts.get("dns_rows", 0))}
    return read_question_table(spark, out_path), stats


def capture_ingest(spark: SparkSession, capture_path: str, out_path: str | None = None) -> DataFrame:
    """The five-column question table of every capture under ``capture_path``."""
    out_path = out_path or shared_dir(spark, "capture_ingest")
    table, stats = ingest_captures(spark, capture_path, out_path)
    write_stats(spark, out_path + "_stats", stats)
    return table


def capture_reports(
    spark: SparkSession, capture_path: str, out_dir: str | None = None, top_n: int = 10, blocks: DataFrame | None = None
) -> DataFrame:
    """Captures to question table (Parquet) to the four reports (CSV), end to end.

    With ``blocks``, a table of location ranges, the busiest sources are located
    too and written as ``geoip_info.csv``.

    Returns the report table ``report, rank, key, freq``; the packet count
    is written beside it as ``packet_count.json``.
    """
    out_dir = (out_dir or shared_dir(spark, "capture_reports")).rstrip("/")
    table, stats = ingest_captures(spark, capture_path, f"{out_dir}/questions.parquet")
    stored = f"{out_dir}/reports.parquet"
    frequency_reports(table, top_n).write.mode("overwrite").parquet(stored)
    reports = spark.read.parquet(stored)
    write_report_csvs(reports, out_dir)
    if blocks is not None:
        write_location_report(table, blocks, out_dir)
    write_stats(spark, f"{out_dir}/packet_count.json", stats)
    return reports


def write_stats(spark: SparkSession, path: str, stats: dict) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    out.write(bytearray(json.dumps(stats).encode("utf-8")))
    out.close()


INCREMENTAL_SCHEMA = "file string, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in QUESTION_SCHEMA.fields
)


def incremental_capture_ingest(
    spark: SparkSession,
    manifest_path: str,
    capture_root: str,
    out_dir: str,
    max_files_per_trigger: int = 1,
    once: bool = True,
):
    """Ingest capture files as their manifest rows arrive; safe to stop and restart.

    The manifest folder is read as a Structured Streaming file source; its
    checkpoint records which manifest rows were handled.  Each micro-batch
    takes the first delivery of every newly listed file that no earlier
    batch ingested (the ledger), decodes those files and writes their rows
    to ``table/batch=<id>`` and the files, with their packet and question
    counts, to ``ledger/batch=<id>``.  Each folder appears once it is complete
    and is then left alone, so a batch replayed after a stop neither loses nor
    doubles rows.  The paths of a batch's captures go to the capture reader, as
    many as ``max_files_per_trigger`` manifest files list; counts stay in Spark.
    Returns the streaming query (finished when ``once``).
    """
    out_dir = out_dir.rstrip("/")
    table_dir, ledger_dir = f"{out_dir}/table", f"{out_dir}/ledger"
    manifest_schema = spark.read.parquet(manifest_path).schema
    stream = spark.readStream.schema(manifest_schema).option("maxFilesPerTrigger", max_files_per_trigger)
    manifest = stream.parquet(manifest_path)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        listed = batch.select("file", "received_at").groupBy("file").agg(F.min("received_at").alias("received_at"))
        done = _ledger(session, ledger_dir, exclude_batch=batch_id)
        fresh = listed.join(done, "file", "left_anti").select("file")
        root = capture_root.rstrip("/")
        files = [(f"{root}/{row.file}", row.file) for row in fresh.toLocalIterator()]
        # Frames are dropped once decoded; the rest is kept for the table and the counts, so captures are read once.
        decoded = decode_frames(spread(read_captures(session, files=files))).select(
            "file", "status", "src_ip", "raw_name", "query_type", "timestamp"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        write_once(questions_from_decoded(decoded, keep=("file",)), f"{table_dir}/batch={batch_id}")
        counts = decoded.groupBy("file").agg(
            F.count(F.lit(1)).alias("packets"), F.count(F.when(F.col("status") == "ok", 1)).alias("dns_rows")
        )
        ledger = fresh.join(counts, "file", "left").fillna(0, ["packets", "dns_rows"])
        write_once(ledger, f"{ledger_dir}/batch={batch_id}")
        decoded.unpersist()

    writer = manifest.writeStream.foreachBatch(ingest_batch).option(
        "checkpointLocation", f"{out_dir}/checkpoint"
    )
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        query.awaitTermination()
    return query


def _ledger(spark: SparkSession, ledger_dir: str, exclude_batch: int | None = None) -> DataFrame:
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], "file string")
    ledger = spark.read.parquet(ledger_dir)
    if exclude_batch is not None:
        ledger = ledger.where(F.col("batch") != exclude_batch)
    return ledger.select("file")


def incremental_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Files ingested so far with their batch, packets read and question rows."""
    ledger_dir = f"{out_dir.rstrip('/')}/ledger"
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], "file string, packets long, dns_rows long, batch int")
    return spark.read.parquet(ledger_dir)


def incremental_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The question table built so far by :func:`incremental_capture_ingest`, with ``file``.

    Only batches recorded in the ledger count, so a batch whose write was
    interrupted before its ledger entry is not visible.
    """
    out_dir = out_dir.rstrip("/")
    if not (path_exists(spark, f"{out_dir}/table") and path_exists(spark, f"{out_dir}/ledger")):
        return spark.createDataFrame([], INCREMENTAL_SCHEMA)
    table = spark.read.parquet(f"{out_dir}/table")
    ledger = spark.read.parquet(f"{out_dir}/ledger").select("batch").distinct()
    committed = table.join(ledger, "batch", "left_semi")
    return committed.select("file", *[f.name for f in QUESTION_SCHEMA.fields])
