"""Writing packets to capture files, one file per group, as a Spark data source.

A capture file has one header and its packets in order, so one file cannot be
written by many tasks at once.  Each task therefore writes the records of its share
of a group to a part file.  The commit step lists the parts of the tasks that
succeeded, and then each group's parts are joined behind a header, by one task a
group that only copies bytes.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from darkq.session import ship_package
from darkq.sources.capture import MAX_RECORD_BYTES, PCAP_MICRO, file_system

_PARTS, _LISTED = ".parts", "listed.json"
_COPY_BYTES = 1 << 23
_RECORD = struct.Struct("<IIII")


@dataclass
class WrittenParts(WriterCommitMessage):
    """Parts of one task: (group, link type, number of the task, path)."""

    parts: list[tuple[str, int, int, str]]


class PartWriter(DataSourceArrowWriter):
    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenParts:
        store, inner, _ = file_system(f"{self.folder}/{_PARTS}")
        store.create_dir(inner, recursive=True)
        task, parts, out, current = TaskContext.get().partitionId(), [], None, None
        for batch in iterator:
            columns = [batch.column(name) for name in ("label", "link_type", "timestamp", "orig_len", "frame")]
            for at in range(0, batch.num_rows, 1024):
                for label, link_type, timestamp, orig_len, frame in zip(*(column.slice(at, 1024).to_pylist() for column in columns)):
                    if (label, link_type) != current:
                        if out:
                            out.close()
                        current, path = (label, link_type), f"{inner}/{task}-{uuid.uuid4().hex}"
                        out = store.open_output_stream(path)
                        parts.append((label, link_type, task, path))
                    seconds, micros = divmod(round(timestamp * 1_000_000), 1_000_000)
                    out.write(_RECORD.pack(seconds, micros, len(frame), orig_len) + frame)
        if out:
            out.close()
        return WrittenParts(parts)

    def commit(self, messages: list[WrittenParts | None]) -> None:
        store, inner, _ = file_system(f"{self.folder}/{_PARTS}")
        store.create_dir(inner, recursive=True)
        with store.open_output_stream(f"{inner}/{_LISTED}") as out:
            out.write(json.dumps([part for message in messages if message for part in message.parts]).encode())

    def abort(self, messages: list[WrittenParts | None]) -> None:
        """Parts of a failed run are in no list, and its folder is never read."""


class CaptureParts(DataSource):
    """``format("capture_parts")``: packet records by group, in the order of the tasks."""

    @classmethod
    def name(cls) -> str:
        return "capture_parts"

    def writer(self, schema, overwrite: bool) -> PartWriter:
        return PartWriter(self.options["path"])


def capture_name(label: str, link_type: int) -> str:
    """The name of a group's capture file, from which the label can be read back."""
    return f"labelled-{quote(label, safe='')}-{link_type}.pcap"


def write_captures(packets: DataFrame, folder: str, order: list[str]) -> None:
    """Write one PCAP file per label and link type into a new folder, packets by ``order``.

    ``packets`` has the columns label, link_type, timestamp, orig_len and frame,
    and those of ``order``.  Times are kept to the microsecond; frames and
    their lengths on the wire as they are.
    """
    spark = packets.sparkSession
    ship_package(spark)
    spark.dataSource.register(CaptureParts)
    keys = ["label", "link_type", *order]
    ordered = packets.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select("label", "link_type", "timestamp", "orig_len", "frame").write.format("capture_parts").mode("append").save(folder)

    store, inner, _ = file_system(folder)
    with store.open_input_stream(f"{inner}/{_PARTS}/{_LISTED}") as listed:
        parts = sorted(map(tuple, json.loads(listed.read())), key=lambda part: part[2])
    groups: dict[tuple[str, int], list[str]] = {}
    for label, link_type, _, path in parts:
        groups.setdefault((label, link_type), []).append(path)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                unfinished = f"{inner}/{_PARTS}/{uuid.uuid4().hex}"
                with store.open_output_stream(unfinished) as out:
                    out.write(struct.pack("<IHHiIII", PCAP_MICRO, 2, 4, 0, 0, MAX_RECORD_BYTES, row["link_type"]))
                    for path in row["paths"]:
                        with store.open_input_stream(path) as part:
                            while data := part.read(_COPY_BYTES):
                                out.write(data)
                store.move(unfinished, f"{inner}/{capture_name(row['label'], row['link_type'])}")
            yield batch.select(["label"])

    if groups:
        rows = spark.createDataFrame([(*group, paths) for group, paths in groups.items()], "label string, link_type int, paths array<string>")
        rows.repartition(len(groups)).mapInArrow(join, "label string").count()
    # Made by this run, and of no use any more.
    store.delete_dir(f"{inner}/{_PARTS}")
