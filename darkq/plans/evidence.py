"""Packets of labelled sources as capture files, for inspection in packet tools."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators.decode import decode_frames
from darkq.operators.dims import broadcast_if_small
from darkq.operators.questions import spread
from darkq.plans.labels import current_labels
from darkq.session import shared_dir
from darkq.sources.capture import list_capture_files, read_captures
from darkq.sources.capture_writer import write_captures
from darkq.sources.sinks import name_current
from darkq.sources.tables import read_table, table_folder

EVIDENCE_SCHEMA = "label string, link_type int, position bigint, timestamp double, orig_len int, frame binary"


def write_evidence(frames: DataFrame, labels: DataFrame, out_dir: str) -> str:
    """Write the frames whose source has a label to capture files, one per label and link type.

    Frames are in the order of their time, then of their place in the captures.
    The files of each run lie in a folder of their own under ``out_dir``, which
    takes the place of the earlier run's once all are complete.  Earlier folders
    stay until you remove them.  Returns the new folder.
    """
    spark, run = frames.sparkSession, f"run-{uuid.uuid4().hex}"
    wanted = broadcast_if_small(labels.select("src_ip", "label"))
    labelled = decode_frames(spread(frames)).select("src_ip", "file", "record_offset", "timestamp", "link_type", "orig_len", "frame").join(wanted, "src_ip")
    write_captures(labelled, f"{out_dir.rstrip('/')}/{run}", ["timestamp", "file", "record_offset"])
    name_current(spark, out_dir.rstrip("/"), run)
    return f"{out_dir.rstrip('/')}/{run}"


def read_evidence(spark: SparkSession, out_dir: str) -> DataFrame:
    """The packets of the latest run's files, with their label and place in the file."""
    folder = table_folder(spark, out_dir)
    if not list_capture_files(folder):
        return spark.createDataFrame([], EVIDENCE_SCHEMA)
    label = F.url_decode(F.regexp_extract("file", r"\Alabelled-(.*)-[0-9]+\.pcap\z", 1))
    # A file is read by one task, in order; the low 33 bits of the id count its rows.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return read_captures(spark, folder).select(label.alias("label"), "link_type", position.alias("position"), "timestamp", "orig_len", "frame")


def evidence_captures(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the packets of every source with a current analyst label to capture files, and read them back."""
    out_dir = out_dir or shared_dir(spark, "evidence_captures")
    write_evidence(read_table(spark, base_dir, "capture_frames"), current_labels(read_table(spark, base_dir, "source_labels")), out_dir)
    return read_evidence(spark, out_dir)
