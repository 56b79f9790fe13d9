"""Builders of packet and capture-file bytes for the tests (all made up for the tests)."""

from __future__ import annotations

import gzip
import struct


def labels(name: bytes) -> bytes:
    if name in (b"", b"."):
        return b"\x00"
    return b"".join(bytes([len(p)]) + p for p in name.rstrip(b".").split(b".")) + b"\x00"


def dns(name: bytes = b"www.google.com", qtype: int = 1, response: bool = False, questions: int = 1,
        body: bytes | None = None) -> bytes:
    flags = 0x8180 if response else 0x0100
    header = struct.pack(">HHHHHH", 0x1234, flags, questions, 0, 0, 0)
    if body is None:
        body = b"".join(labels(name) + struct.pack(">HH", qtype, 1) for _ in range(max(questions, 0)))
    return header + body


def udp(payload: bytes, sport: int = 40000, dport: int = 53) -> bytes:
    return struct.pack(">HHHH", sport, dport, 8 + len(payload), 0) + payload


def tcp(payload: bytes, sport: int = 40000, dport: int = 53, flags: int = 0x18, prefix: bool = True) -> bytes:
    data = (struct.pack(">H", len(payload)) + payload) if (prefix and payload) else payload
    return struct.pack(">HHIIBBHHH", sport, dport, 1, 0, 5 << 4, flags, 65535, 0, 0) + data


def ipv4(payload: bytes, proto: int = 17, src: str = "192.0.2.1", dst: str = "198.51.100.53",
         frag: int = 0, options: bytes = b"") -> bytes:
    ihl = 5 + len(options) // 4
    a = bytes(int(x) for x in src.split("."))
    b = bytes(int(x) for x in dst.split("."))
    head = struct.pack(">BBHHHBBH4s4s", 0x40 | ihl, 0, ihl * 4 + len(payload), 1, frag, 64, proto, 0, a, b)
    return head + options + payload


def ipv6(payload: bytes, next_header: int = 17, extensions: bytes = b"") -> bytes:
    src = bytes.fromhex("20010db8000000000000000000000001")
    dst = bytes.fromhex("20010db8000000000000000000000053")
    return struct.pack(">IHBB", 0x60000000, len(extensions) + len(payload), next_header, 64) + src + dst + extensions + payload


def ethernet(payload: bytes, ethertype: int = 0x0800, vlan: bool = False) -> bytes:
    head = bytes.fromhex("020000000002020000000001")
    if vlan:
        head += struct.pack(">HH", 0x8100, 7)
    return head + struct.pack(">H", ethertype) + payload


def cooked_v1(payload: bytes, protocol: int = 0x0800) -> bytes:
    return struct.pack(">HHH8sH", 0, 1, 6, b"\x02" * 8, protocol) + payload


def cooked_v2(payload: bytes, protocol: int = 0x0800) -> bytes:
    return struct.pack(">HHIHBB8s", protocol, 0, 1, 1, 0, 6, b"\x02" * 8) + payload


def loopback(payload: bytes, family: int = 2) -> bytes:
    return struct.pack("<I", family) + payload


def pcap(records, link_type: int = 1, order: str = "<", nano: bool = False) -> bytes:
    magic = 0xA1B23C4D if nano else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, link_type)
    scale = 10**9 if nano else 10**6
    for ts_units, frame in records:
        sec, frac = divmod(ts_units, scale)
        out += struct.pack(order + "IIII", sec, frac, len(frame), len(frame)) + frame
    return out


def pcapng(interfaces, records, order: str = "<") -> bytes:
    """interfaces: [(link_type, tsresol byte or None)]; records: [(iface, ts_units, frame)]."""
    out = struct.pack(order + "IIIHHqI", 0x0A0D0D0A, 28, 0x1A2B3C4D, 1, 0, -1, 28)
    for link_type, resol in interfaces:
        opts = b""
        if resol is not None:
            opts = struct.pack(order + "HH", 9, 1) + bytes([resol, 0, 0, 0]) + struct.pack(order + "HH", 0, 0)
        total = 20 + len(opts)
        out += struct.pack(order + "IIHHI", 1, total, link_type, 0, 65535) + opts + struct.pack(order + "I", total)
    for iface, units, frame in records:
        pad = -len(frame) % 4
        total = 32 + len(frame) + pad
        out += struct.pack(order + "IIIIIII", 6, total, iface, units >> 32, units & 0xFFFFFFFF, len(frame), len(frame))
        out += frame + b"\x00" * pad + struct.pack(order + "I", total)
    return out


def gz(data: bytes) -> bytes:
    return gzip.compress(data)
