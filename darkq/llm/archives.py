"""WARC archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, in one archive
or more per task.  The index holds a line per record, sorted by a key that
starts with the reversed host, in compressed blocks.  A directory with the first
key of each block is small enough to be searched in memory: it leads to the
blocks, these to the byte ranges of the records, and only those are read.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators.dims import broadcast_if_small
from darkq.session import checkpoint_root, shared_dir, ship_package
from darkq.sources.tables import read_table

ARCHIVE_BYTES = 1 << 30
_TASK_BYTES = 1 << 23
BLOCK_LINES = 1_000
DIRECTORY_BLOCKS = 1_000_000
_INDEX = "key string, page_id long, file string, offset long, length long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels from the last to the first, then path and query, all lower case.

    A URL that cannot be parsed is its own key.  Line breaks are escaped, since an
    index line holds a key.
    """
    url = (url or "").strip().replace("\r", "%0D").replace("\n", "%0A")
    try:
        parts = urlsplit(url if "//" in url else f"//{url}")
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    labels = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{labels}{f':{port}' if port else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}".lower()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=''.join(map(chr, range(33, 127))))}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Headers, HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, http, payload


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``, a new folder that all executors reach.

    Of pages with equal html of at least ``revisit_bytes`` bytes, the one with
    the largest page_id is a response and the others are revisits of it.  A
    null html is empty.  Repeated rows are records of their own.  Other columns
    are ignored.  Archives of tasks that were lost are not in the index.
    """
    spark = pages.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("html")))
    repeated = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    repeated = repeated.where("n > 1").select("digest", "first").checkpoint()
    joined = rows.join(broadcast_if_small(repeated), "digest", "left").select(
        "page_id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")).alias("refers_to")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/archives", recursive=True)
        task = TaskContext.get()
        name, archive, offset, number = "", None, 0, 0
        for batch in batches:
            lines = []
            for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if archive is None or offset >= ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name, offset, number = f"{task.partitionId():06}-{task.taskAttemptId()}-{number}.warc.gz", 0, number + 1
                    archive = store.open_output_stream(f"{root}/archives/{name}", compression=None)
                record = _record(page_id, url, html.encode("utf-8", "replace"), refers_to, date)
                archive.write(record)
                lines.append((url_key(url), page_id, name, offset, len(record)))
                offset += len(record)
            names = ["key", "page_id", "file", "offset", "length"]
            kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*lines) if lines else [()] * 5, kinds)], names)
        if archive is not None:
            archive.close()

    joined.mapInArrow(write, _INDEX).write.parquet(f"{folder}/lines")
    _write_index(spark, folder)


def _write_index(spark: SparkSession, folder: str) -> None:
    lines = spark.read.parquet(f"{folder}/lines")
    size = max(BLOCK_LINES, -(-lines.count() // DIRECTORY_BLOCKS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, held = TaskContext.get().partitionId(), 0, []

        def block(some: list[tuple]) -> pa.RecordBatch:
            text = "\n".join("\t".join("" if v is None else str(v) for v in line) for line in some)
            found = {"block": [(part << 32) + number], "first_key": [some[0][0]], "lines": [zlib.compress(text.encode("utf-8", "replace"))]}
            return pa.RecordBatch.from_pydict(found)

        for batch in batches:
            held += zip(*(column.to_pylist() for column in batch.columns))
            while len(held) >= size:
                yield block(held[:size])
                held, number = held[size:], number + 1
        if held:
            yield block(held)

    ordered = lines.repartitionByRange("key", "page_id", "file", "offset").sortWithinPartitions("key", "page_id", "file", "offset")
    ordered.mapInArrow(pack, "block long, first_key string, lines binary").write.parquet(f"{folder}/blocks")


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Index lines (key, page_id, file, offset, length) of all captures of the URLs in the column url."""
    spark = urls.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    blocks = spark.read.parquet(f"{folder}/blocks")
    # At most DIRECTORY_BLOCKS entries, whatever the number of captures.
    directory = blocks.select("first_key", "block").toArrow().to_pylist()
    directory.sort(key=lambda entry: (entry["first_key"].encode("utf-8"), entry["block"]))
    sent = spark.sparkContext.broadcast(([e["first_key"].encode("utf-8") for e in directory], [e["block"] for e in directory]))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_keys, numbers = sent.value
        for batch in batches:
            keys, found = [], []
            for url in batch.column(0).to_pylist():
                key = url_key(url)
                raw = key.encode("utf-8", "replace")
                for at in range(max(0, bisect_left(first_keys, raw) - 1), bisect_right(first_keys, raw)):
                    keys.append(key)
                    found.append(numbers[at])
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.string()), "block": pa.array(found, pa.int64())})

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lines in batch.column(0).to_pylist():
                rows = [line.rsplit("\t", 4) for line in zlib.decompress(lines).decode().split("\n")]
                key, page, file, offset, length = zip(*rows)
                numbers = [pa.array([int(v) if v else None for v in column], pa.int64()) for column in (page, offset, length)]
                yield pa.RecordBatch.from_arrays([pa.array(key), numbers[0], pa.array(file), *numbers[1:]], ["key", "page_id", "file", "offset", "length"])

    wanted = urls.select("url").distinct().mapInArrow(locate, "key string, block long").distinct().checkpoint()
    needed = blocks.join(broadcast_if_small(wanted.select("block").distinct()), "block", "left_semi").select("lines")
    return needed.mapInArrow(unpack, _INDEX).join(wanted.select("key").distinct(), "key", "left_semi")


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records at the byte ranges of index lines.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and payload, which is null for revisits and if ``payloads`` is false.  A
    payload that does not match its digest fails the read.
    """
    ship_package(captures.sparkSession)
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            found, held = [], 0
            for file, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
                if file != name:
                    name, archive = file, store.open_input_file(f"{root}/archives/{file}")
                headers, http, payload = parse_record(archive.read_at(length, offset))
                digest, response = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"] == "response"
                if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"payload at {offset} of {file} does not match its digest")
                size = len(payload) if response else int(http.rpartition(b"Content-Length: ")[2])
                kept = payload if payloads and response else None
                refers_to = _page(headers.get("WARC-Refers-To"))
                found.append((_page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], headers["WARC-Type"], refers_to, size, digest, kept))
                held += len(kept or b"")
                if held > 1 << 24:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema.replace(",", "").split(" ")[::2])
                    found, held = [], 0
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], schema.replace(",", "").split(" ")[::2])

    found = captures.select("file", "offset", "length").checkpoint()
    # Index lines are short: tasks are sized by the bytes that they lead to.
    tasks = 1 + (found.agg(F.sum("length")).first()[0] or 0) // _TASK_BYTES
    ranges = found.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(read, schema)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, look every URL up in the index and read the records back."""
    pages = read_table(spark, base_dir, "pages")
    folder = shared_dir(spark, "archives")
    write_archives(pages, folder)
    records = read_records(find_captures(pages, folder), folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
