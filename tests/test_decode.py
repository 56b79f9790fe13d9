"""Frame decoding: hand-built frames, and every frame of the test tables against a plain decoder."""

import os

import pytest
from pyspark.sql import functions as F

from darkq.operators.decode import decode_frames
from tests import capture_bytes as cb
from tests.frame_oracle import decode as oracle_decode

Q = cb.dns()
OK = ("ok", "192.0.2.1", b"www.google.com.", 1)
OK6 = ("ok", None, b"www.google.com.", 1)



def _tagged(count):
    tags = b"".join(kind + b"\x00\x0a" for kind in (b"\x81\x00", b"\x88\xa8", b"\x91\x00") * count)
    plain = cb.ethernet(cb.ipv4(cb.udp(Q)))
    return plain[:12] + tags[: 4 * count] + plain[12:]


def _extended(count):
    """Extension headers in turn: hop-by-hop, authentication, routing, first fragment, destination options."""
    kinds = [(0, 8), (51, 8), (43, 16), (44, 8), (60, 8)] * count
    headers = b""
    for i in range(count):
        kind, size = kinds[i]
        following = kinds[i + 1][0] if i + 1 < count else 17
        headers += bytes([following, size // 8 - 1 if kind not in (44, 51) else 0]) + b"\x00" * (size - 2)
    return cb.ethernet(cb.ipv6(cb.udp(Q), 0, headers), 0x86DD)


FRAMES = [
    *[(f"{n} vlan tags", 1, _tagged(n), OK) for n in (3, 10)],
    *[(f"{n} ipv6 extension headers", 1, _extended(n), OK6) for n in (1, 5, 10)],
    ("plain", 1, cb.ethernet(cb.ipv4(cb.udp(Q))), OK),
    ("response, ports swapped", 1, cb.ethernet(cb.ipv4(cb.udp(cb.dns(response=True), 53, 40000))), OK),
    ("two questions, first kept", 1,
     cb.ethernet(cb.ipv4(cb.udp(cb.dns(body=cb.labels(b"www.google.com") + b"\x00\x01\x00\x01"
                                     + cb.labels(b"second.example") + b"\x00\x1c\x00\x01", questions=2)))), OK),
    ("ipv6", 1, cb.ethernet(cb.ipv6(cb.udp(Q)), 0x86DD), OK6),
    ("ipv6 with hop-by-hop and fragment headers", 1,
     cb.ethernet(cb.ipv6(cb.udp(Q), 0, bytes([44, 0, 0, 0, 0, 0, 0, 0]) + bytes([17, 0, 0, 0, 0, 0, 0, 9])), 0x86DD), OK6),
    ("vlan", 1, cb.ethernet(cb.ipv4(cb.udp(Q)), vlan=True), OK),
    ("ipv4 options", 1, cb.ethernet(cb.ipv4(cb.udp(Q), options=b"\x01\x01\x01\x00")), OK),
    ("raw ip", 101, cb.ipv4(cb.udp(Q)), OK),
    ("loopback", 0, cb.loopback(cb.ipv4(cb.udp(Q))), OK),
    ("linux cooked", 113, cb.cooked_v1(cb.ipv4(cb.udp(Q))), OK),
    ("linux cooked v2", 276, cb.cooked_v2(cb.ipv4(cb.udp(Q))), OK),
    ("tcp with length prefix", 1, cb.ethernet(cb.ipv4(cb.tcp(Q), proto=6)), OK),
    ("mdns", 1, cb.ethernet(cb.ipv4(cb.udp(Q, 5353, 5353))), OK),
    ("arp", 1, cb.ethernet(b"\x00\x01\x08\x00\x06\x04\x00\x01" + b"\x00" * 20, 0x0806), ("not_dns", None, None, None)),
    ("ntp", 1, cb.ethernet(cb.ipv4(cb.udp(b"\x1b" + b"\x00" * 47, 40000, 123))), ("not_dns", None, None, None)),
    ("tcp syn", 1, cb.ethernet(cb.ipv4(cb.tcp(b"", flags=0x02), proto=6)), ("not_dns", None, None, None)),
    ("non-first fragment", 1, cb.ethernet(cb.ipv4(cb.udp(Q), frag=0x0010)), ("not_dns", None, None, None)),
    ("no question", 1, cb.ethernet(cb.ipv4(cb.udp(cb.dns(questions=0)))), ("no_question", None, None, None)),
    ("cut-off question", 1, cb.ethernet(cb.ipv4(cb.udp(Q)))[:-3], ("malformed", None, None, None)),
    ("cut-off header", 1, cb.ethernet(cb.ipv4(cb.udp(Q)))[:14 + 20 + 8 + 6], ("malformed", None, None, None)),
    ("pointer loop", 1, cb.ethernet(cb.ipv4(cb.udp(cb.dns(body=b"\xc0\x0c\x00\x01\x00\x01")))),
     ("malformed", None, None, None)),
    ("pointer into the question", 1,
     cb.ethernet(cb.ipv4(cb.udp(cb.dns(body=b"\x03www\xc0\x16\x00\x01\x00\x01\x06google\x03com\x00")))), OK),
    ("root name", 1, cb.ethernet(cb.ipv4(cb.udp(cb.dns(name=b".", qtype=255)))), ("ok", "192.0.2.1", b".", 255)),
    ("unknown link type", 147, cb.ipv4(cb.udp(Q)), ("not_dns", None, None, None)),
]


def _decode(spark, frames):
    rows = [(i, lt, len(f), bytearray(f)) for i, (_, lt, f, _) in enumerate(frames)]
    df = spark.createDataFrame(rows, "i int, link_type int, orig_len int, frame binary")
    out = decode_frames(df).orderBy("i").collect()
    return [(r.status, r.src_ip, None if r.raw_name is None else bytes(r.raw_name), r.query_type) for r in out]


def test_hand_built_frames(spark):
    got = _decode(spark, FRAMES)
    for (label, _, _, expected), result in zip(FRAMES, got):
        assert result == expected, label


def test_oracle_agrees_on_hand_built_frames():
    for label, lt, frame, expected in FRAMES:
        assert oracle_decode(frame, lt, len(frame)) == expected, label


def test_fixture_capture_bytes(spark):
    frame = bytes.fromhex(
        "0200000000020200000000010800"
        "4500003c0001000040118e46c0000201c6336435"
        "9c40003500280000"
        "1234010000010000000000000357575706476f6f676c6503636f6d0000010001"
    )
    status, src, name, qtype = _decode(spark, [("f4", 1, frame, None)])[0]
    assert (status, src, name.lower(), qtype) == ("ok", "192.0.2.1", b"www.google.com.", 1)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_every_table_frame_matches_plain_decoder(spark, request, which):
    base = request.getfixturevalue(which)
    frames = spark.read.parquet(os.path.join(base, "capture_frames.parquet"))
    for r in decode_frames(frames).collect():
        expected = oracle_decode(bytes(r.frame), r.link_type, r.orig_len)
        got = (r.status, r.src_ip, None if r.raw_name is None else bytes(r.raw_name), r.query_type)
        assert got == expected, (r.file, r.record_offset)


def test_filter_on_status_plans_quickly(spark, sf001):
    frames = spark.read.parquet(os.path.join(sf001, "capture_frames.parquet"))
    ok = decode_frames(frames).where(F.col("status") == "malformed")
    plan = ok._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "PythonUDF" not in plan and "BatchEvalPython" not in plan
