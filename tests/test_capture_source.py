"""Reading capture files: formats, byte orders, resolutions, truncation and bad input."""

import os

import pytest
from pyspark.sql import functions as F

from darkq.plans.ingest import capture_ingest
from darkq.sources.capture import read_captures
from tests import capture_bytes as cb

FRAME = cb.ethernet(cb.ipv4(cb.udp(cb.dns())))
FRAME6 = cb.ethernet(cb.ipv6(cb.udp(cb.dns())), 0x86DD)
T0 = 1704067200  # 2024-01-01T00:00:00Z


def _write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)
    return path


def _rows(spark, folder):
    return sorted(
        (r.file, r.record_offset, r.timestamp, r.link_type, r.orig_len, bytes(r.frame))
        for r in read_captures(spark, folder).collect()
    )


def test_formats_give_the_same_rows(spark, workdir):
    us = [(T0 * 10**6 + 500000, FRAME), (T0 * 10**6 + 750001, FRAME6)]
    ns = [(T0 * 10**9 + 500000000, FRAME), (T0 * 10**9 + 750001000, FRAME6)]
    _write(workdir, "a/le.pcap", cb.pcap(us))
    _write(workdir, "a/be.pcap", cb.pcap(us, order=">"))
    _write(workdir, "b/ns.pcap", cb.pcap(ns, nano=True))
    _write(workdir, "b/le.pcap.gz", cb.gz(cb.pcap(us)))
    _write(workdir, "c/one.pcapng", cb.pcapng([(1, None)], [(0, u, f) for u, f in us]))
    _write(workdir, "c/named-oddly.bin", cb.pcap(us))
    rows = _rows(spark, workdir)
    assert len(rows) == 12
    by_file = {}
    for file, offset, ts, lt, orig, frame in rows:
        by_file.setdefault(file, []).append((ts, lt, orig, frame))
    expected = [(T0 + 0.5, 1, len(FRAME), FRAME), (T0 + 0.750001, 1, len(FRAME6), FRAME6)]
    for file, got in by_file.items():
        assert got == expected, file
    offsets = {f: sorted(o for ff, o, *_ in rows if ff == f) for f in by_file}
    assert offsets["a/le.pcap"] == [24, 24 + 16 + len(FRAME)]
    assert offsets["c/one.pcapng"] == [48, 48 + 32 + len(FRAME) + (-len(FRAME) % 4)]


def test_pcapng_interfaces_keep_their_own_link_type_and_resolution(spark, workdir):
    raw = cb.ipv4(cb.udp(cb.dns()))
    data = cb.pcapng([(1, None), (101, 9)], [(0, T0 * 10**6 + 1, FRAME), (1, T0 * 10**9 + 2, raw)])
    _write(workdir, "two.pcapng", data)
    rows = _rows(spark, workdir)
    assert [(r[2], r[3]) for r in rows] == [(T0 + 0.000001, 1), (T0 + 0.000000002, 101)]


def test_header_only_and_truncated(spark, workdir):
    _write(workdir, "empty.pcap", cb.pcap([]))
    full = cb.pcap([(T0 * 10**6, FRAME), (T0 * 10**6 + 1, FRAME)])
    _write(workdir, "cut.pcap", full[:-5])
    rows = _rows(spark, workdir)
    assert [r[0] for r in rows] == ["cut.pcap"]


def test_bad_magic_fails(spark, workdir):
    _write(workdir, "bad.pcap", b"not a capture file at all")
    with pytest.raises(Exception, match="magic"):
        read_captures(spark, workdir).count()


def test_ingest_counts_packets_and_writes_typed_table(spark, workdir):
    arp = cb.ethernet(b"\x00" * 28, 0x0806)
    _write(workdir, "in/x.pcap", cb.pcap([(T0 * 10**6 + 500000, FRAME), (T0 * 10**6, arp), (T0 * 10**6, FRAME)]))
    out = os.path.join(workdir, "out")
    table = capture_ingest(spark, os.path.join(workdir, "in"), out)
    assert [tuple(r) for r in table.orderBy("timestamp").collect()] == [
        ("192.0.2.1", "www.google.com", 1, float(T0), "benign"),
        ("192.0.2.1", "www.google.com", 1, T0 + 0.5, "benign"),
    ]
    with open(out + "_stats") as f:
        assert '"packets": 3' in f.read()
    empty_in = os.path.join(workdir, "none")
    _write(workdir, "none/h.pcap", cb.pcap([]))
    empty = capture_ingest(spark, empty_in, os.path.join(workdir, "out2"))
    assert empty.count() == 0 and empty.columns == ["src_ip", "query_name", "query_type", "timestamp", "classification"]
    assert dict(empty.dtypes)["query_type"] == "int"


def test_one_task_per_file(spark, workdir):
    for i in range(3):
        _write(workdir, f"f{i}.pcap", cb.pcap([(T0 * 10**6, FRAME)]))
    df = read_captures(spark, workdir)
    assert df.rdd.getNumPartitions() == 3
    assert df.groupBy(F.spark_partition_id()).count().count() == 3


def test_cut_gzip_keeps_the_records_before_the_cut(spark, workdir):
    records = [(T0 * 10**6 + i, FRAME + os.urandom(40)) for i in range(3000)]
    packed = cb.gz(cb.pcap(records))
    _write(workdir, "cut.pcap.gz", packed[: len(packed) // 2])
    _write(workdir, "two.pcap.gz", cb.gz(cb.pcap(records[:10])) + cb.gz(cb.pcap(records[10:20])[24:]))
    rows = _rows(spark, workdir)
    cut = [r[5] for r in rows if r[0] == "cut.pcap.gz"]
    assert 1000 < len(cut) < 2000 and cut == [frame for _, frame in records[: len(cut)]]
    assert len(rows) - len(cut) == 20


def test_impossible_record_length_is_an_error(spark, workdir):
    data = bytearray(cb.pcap([(T0 * 10**6, FRAME)] * 3))
    at = 24 + 16 + len(FRAME) + 8
    data[at : at + 4] = b"\xff\xff\xff\x7f"
    _write(workdir, "bad.pcap", bytes(data))
    with pytest.raises(Exception, match="impossible length"):
        read_captures(spark, workdir).collect()
