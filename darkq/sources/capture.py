"""Reading packet captures (PCAP, PCAPNG, gzipped PCAP) as a Spark data source.

``spark.read.format("capture").load(path)`` gives one row per packet
record: ``file, record_offset, timestamp, link_type, orig_len, frame``.

Captures have no sync markers and gzip streams cannot be split, so each
file is one input partition, read incrementally on an executor and handed
to the JVM as Arrow batches of bounded size.  The format is taken from the
magic bytes, not the file name: little- and big-endian PCAP with micro- or
nanosecond stamps, PCAPNG sections with per-interface link type, time
resolution and offset, and any of these gzip-compressed.  A truncated last
record ends the file quietly; a file with unknown magic bytes fails the job.

``record_offset`` is the byte position of the record (PCAP) or block
(PCAPNG) in the uncompressed stream, so (file, record_offset) identifies a
packet however the work is split.
"""

from __future__ import annotations

import os
import struct
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from darkq.schema import PACKET_SCHEMA
from darkq.session import local_path, ship_package

PCAP_MICRO = 0xA1B2C3D4
PCAP_NANO = 0xA1B23C4D
PCAPNG_SECTION = 0x0A0D0D0A
PCAPNG_BYTE_ORDER = 0x1A2B3C4D
GZIP_MAGIC = b"\x1f\x8b"

# PCAPNG block types and interface options read here.
BLOCK_INTERFACE = 1
BLOCK_PACKET_OBSOLETE = 2
BLOCK_SIMPLE_PACKET = 3
BLOCK_ENHANCED_PACKET = 6
OPTION_TSRESOL = 9
OPTION_TSOFFSET = 14

BATCH_ROWS = 4096
READ_CHUNK = 1 << 20
# No capture tool writes a longer record, so a greater length means a damaged file.
MAX_RECORD_BYTES = 1 << 27


class CaptureFormatError(ValueError):
    """The file is of no supported capture format, or is damaged."""


class _Unzipped:
    """Reads of a gzip file that end, without an error, where the file is cut off."""

    def __init__(self, handle):
        self._f = handle
        self._unpacker = zlib.decompressobj(wbits=31)

    def __enter__(self):
        return self

    def __exit__(self, *_):
        self._f.close()

    def read(self, count: int) -> bytes:
        """Some bytes, and none only at the end."""
        while True:
            packed = self._unpacker.unconsumed_tail or self._unpacker.unused_data or self._f.read(READ_CHUNK)
            if not packed:
                return b""
            if self._unpacker.eof:
                packed = packed.lstrip(b"\x00")
                if not packed:
                    continue
                self._unpacker = zlib.decompressobj(wbits=31)
            try:
                found = self._unpacker.decompress(packed, count)
            except zlib.error as error:
                raise CaptureFormatError(f"damaged gzip data: {error}") from error
            if found:
                return found


class _Stream:
    """Sequential reads over a file object that track the absolute offset."""

    def __init__(self, handle, chunk: int = READ_CHUNK):
        self._f = handle
        self._chunk = chunk
        self._buf = b""
        self._pos = 0
        self._base = 0

    @property
    def offset(self) -> int:
        return self._base + self._pos

    def rewind(self) -> None:
        """Go back to the start; only valid while the first chunk is still held."""
        if self._base != 0:
            raise RuntimeError("cannot rewind past the first chunk")
        self._pos = 0

    def take(self, count: int) -> bytes:
        """Up to ``count`` bytes; fewer only at the end of the stream."""
        while len(self._buf) - self._pos < count:
            more = self._f.read(max(self._chunk, count))
            if not more:
                break
            self._buf = self._buf[self._pos:] + more
            self._base += self._pos
            self._pos = 0
        out = self._buf[self._pos:self._pos + count]
        self._pos += len(out)
        return out


def _pcap_records(stream: _Stream, header: bytes):
    magic_le = struct.unpack("<I", header[:4])[0]
    magic_be = struct.unpack(">I", header[:4])[0]
    if magic_le in (PCAP_MICRO, PCAP_NANO):
        order, magic = "<", magic_le
    else:
        order, magic = ">", magic_be
    scale = 1_000_000 if magic == PCAP_MICRO else 1_000_000_000
    if len(header) < 24:
        return
    link_type = struct.unpack(order + "I", header[20:24])[0] & 0xFFFF
    record = struct.Struct(order + "IIII")
    while True:
        offset = stream.offset
        head = stream.take(16)
        if len(head) < 16:
            return
        sec, frac, caplen, origlen = record.unpack(head)
        if caplen > MAX_RECORD_BYTES:
            raise CaptureFormatError(f"record at {offset} has an impossible length of {caplen} bytes")
        data = stream.take(caplen)
        if len(data) < caplen:
            return
        yield offset, (sec * scale + frac) / scale, link_type, origlen, data


def _interface(body: bytes, order: str) -> tuple[int, int, int]:
    """(link_type, divisor, offset_seconds) of an interface description block body."""
    link_type = struct.unpack(order + "H", body[0:2])[0]
    divisor, offset_s = 1_000_000, 0
    pos = 8
    while pos + 4 <= len(body):
        code, length = struct.unpack(order + "HH", body[pos:pos + 4])
        value = body[pos + 4:pos + 4 + length]
        if code == 0:
            break
        if code == OPTION_TSRESOL and length >= 1:
            r = value[0]
            divisor = 2 ** (r & 0x7F) if r & 0x80 else 10 ** r
        elif code == OPTION_TSOFFSET and length >= 8:
            offset_s = struct.unpack(order + "q", value[:8])[0]
        pos += 4 + length + (-length % 4)
    return link_type, divisor, offset_s


def _pcapng_records(stream: _Stream):
    order = "<"
    interfaces: list[tuple[int, int, int]] = []
    while True:
        offset = stream.offset
        head = stream.take(8)
        if len(head) < 8:
            return
        btype_raw = head[:4]
        if struct.unpack("<I", btype_raw)[0] == PCAPNG_SECTION:
            bom = stream.take(4)
            if len(bom) < 4:
                return
            order = "<" if struct.unpack("<I", bom)[0] == PCAPNG_BYTE_ORDER else ">"
            total = struct.unpack(order + "I", head[4:8])[0]
            rest = stream.take(total - 12)
            if len(rest) < total - 12:
                return
            interfaces = []
            continue
        btype, total = struct.unpack(order + "II", head)
        if not 12 <= total <= MAX_RECORD_BYTES:
            raise CaptureFormatError(f"block at {offset} has an impossible length of {total} bytes")
        body = stream.take(total - 8)
        if len(body) < total - 8:
            return
        body = body[:-4]
        if btype == BLOCK_INTERFACE:
            interfaces.append(_interface(body, order))
        elif btype in (BLOCK_ENHANCED_PACKET, BLOCK_PACKET_OBSOLETE):
            if btype == BLOCK_ENHANCED_PACKET:
                iface, high, low, caplen, origlen = struct.unpack(order + "IIIII", body[:20])
            else:
                iface, _drops, high, low, caplen, origlen = struct.unpack(order + "HHIIII", body[:20])
            link_type, divisor, offset_s = interfaces[iface]
            units = (high << 32) | low
            ts = (units + offset_s * divisor) / divisor
            yield offset, ts, link_type, origlen, body[20:20 + caplen]
        elif btype == BLOCK_SIMPLE_PACKET:
            origlen = struct.unpack(order + "I", body[:4])[0]
            link_type = interfaces[0][0] if interfaces else 0
            data = body[4:4 + origlen]
            yield offset, 0.0, link_type, origlen, data


def capture_records(handle, name: str):
    """Yield (record_offset, timestamp, link_type, orig_len, frame) from an open capture."""
    stream = _Stream(handle)
    header = stream.take(24)
    if len(header) < 4:
        raise CaptureFormatError(f"{name}: too short to be a capture file")
    magic_le = struct.unpack("<I", header[:4])[0]
    magic_be = struct.unpack(">I", header[:4])[0]
    if magic_le in (PCAP_MICRO, PCAP_NANO) or magic_be in (PCAP_MICRO, PCAP_NANO):
        yield from _pcap_records(stream, header)
    elif magic_le == PCAPNG_SECTION:
        # Re-read the section header block from the start.
        stream.rewind()
        yield from _pcapng_records(stream)
    else:
        raise CaptureFormatError(f"{name}: unknown capture magic bytes {header[:4].hex()}")


def file_system(path: str):
    """(pyarrow file system, path inside it, prefix to rebuild a full path)."""
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        inner = local_path(path)
        return pafs.LocalFileSystem(), inner, ""
    if "://" in path:
        fs, inner = pafs.FileSystem.from_uri(path)
        return fs, inner, path[: len(path) - len(inner)] if path.endswith(inner) else ""
    return pafs.LocalFileSystem(), os.path.abspath(path), ""


def _open(path: str):
    """Open a capture through pyarrow's file systems, undoing gzip if present."""
    fs, inner, _ = file_system(path)
    with fs.open_input_stream(inner, compression=None) as probe:
        magic = probe.read(2)
    if magic == GZIP_MAGIC:
        return _Unzipped(fs.open_input_stream(inner, compression=None))
    return fs.open_input_stream(inner, compression=None)


def list_capture_files(path: str) -> list[tuple[str, str]]:
    """(full path, listed name) of every file under a folder, or of one file.

    Hidden files and names starting with '_' are skipped; the listed name
    is the path relative to the folder.
    """
    import pyarrow.fs as pafs

    fs, inner, prefix = file_system(path)
    info = fs.get_file_info(inner)
    if info.type == pafs.FileType.File:
        return [(path, inner.rsplit("/", 1)[-1])]
    if info.type != pafs.FileType.Directory:
        raise FileNotFoundError(path)
    root = inner.rstrip("/")
    found = []
    for entry in fs.get_file_info(pafs.FileSelector(root, recursive=True)):
        if entry.type != pafs.FileType.File:
            continue
        rel = entry.path[len(root) + 1:]
        if any(part.startswith((".", "_")) for part in rel.split("/")):
            continue
        found.append((prefix + entry.path, rel))
    return sorted(found, key=lambda item: item[1])


class CaptureFile(InputPartition):
    """One capture file: where to read it and the name to report."""

    def __init__(self, path: str, name: str):
        super().__init__((path, name))
        self.path = path
        self.name = name


class CaptureReader(DataSourceReader):
    def __init__(self, options):
        self.options = options

    def partitions(self):
        files = self.options.get("files")
        if files:
            names = self.options.get("names")
            paths = files.split("\n")
            labels = names.split("\n") if names else paths
            return [CaptureFile(p, n) for p, n in zip(paths, labels)]
        return [CaptureFile(p, n) for p, n in list_capture_files(self.options["path"])]

    def read(self, partition):
        import pyarrow as pa

        arrow_schema = pa.schema(
            [
                pa.field("file", pa.string()),
                pa.field("record_offset", pa.int64()),
                pa.field("timestamp", pa.float64()),
                pa.field("link_type", pa.int32()),
                pa.field("orig_len", pa.int32()),
                pa.field("frame", pa.binary()),
            ]
        )
        cols: list[list] = [[], [], [], [], []]

        def flush():
            batch = pa.RecordBatch.from_arrays(
                [pa.array([partition.name] * len(cols[0]), pa.string()),
                 pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.float64()),
                 pa.array(cols[2], pa.int32()), pa.array(cols[3], pa.int32()),
                 pa.array(cols[4], pa.binary())],
                schema=arrow_schema,
            )
            for c in cols:
                c.clear()
            return batch

        with _open(partition.path) as handle:
            for record in capture_records(handle, partition.name):
                for c, v in zip(cols, record):
                    c.append(v)
                if len(cols[0]) >= BATCH_ROWS:
                    yield flush()
        if cols[0]:
            yield flush()


class CaptureDataSource(DataSource):
    """``format("capture")``: packet records of PCAP, PCAPNG and gzipped captures."""

    @classmethod
    def name(cls):
        return "capture"

    def schema(self):
        return PACKET_SCHEMA

    def reader(self, schema):
        return CaptureReader(self.options)


def read_captures(spark: SparkSession, path: str | None = None, files: list[tuple[str, str]] | None = None) -> DataFrame:
    """Packet records of every capture under ``path``, or of the given (path, name) files."""
    ship_package(spark)
    spark.dataSource.register(CaptureDataSource)
    reader = spark.read.format("capture")
    if files is not None:
        if not files:
            return spark.createDataFrame([], PACKET_SCHEMA)
        reader = reader.option("files", "\n".join(p for p, _ in files)).option(
            "names", "\n".join(n for _, n in files)
        )
        return reader.load()
    return reader.load(path)
