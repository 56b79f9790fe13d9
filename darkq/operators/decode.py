"""Decoding captured frames down to the first DNS question.

The decoder is written with Spark SQL expressions over each frame read
as ISO-8859-1 text (one character per byte), so it runs in the JVM next to the scan with no Python worker.
Fixed-offset fields (link layer, IP, ports, DNS header) are plain
substring/ascii arithmetic; the question name, whose labels and compression
pointers are variable, is walked with ``aggregate`` over a sequence as
long as the DNS message.  A walk that has not ended after as many steps as
the message has bytes must revisit a position, i.e. the pointers loop, so
loops are detected exactly without any fixed cap.

Status of a frame:

* ``not_dns``: no IPv4 first fragment or IPv6 over Ethernet (any number of
  VLAN tags and extension headers), Linux cooked v1/v2, loopback or raw IP; or no UDP port 53/5353
  or TCP port 53 at either end; or a TCP segment without payload.
* ``no_question``: a DNS header with question count 0.
* ``malformed``: DNS by its ports, but the header or the first question
  is cut off, a label type is unknown or the name loops.
* ``ok``: ``src_ip`` (dotted IPv4, NULL over IPv6), ``raw_name`` (labels
  joined by '.', with a final '.'; the root is '.'), ``query_type``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Link types read by the decoder.
LINK_ETHERNET = 1
LINK_LINUX_SLL = 113
LINK_LINUX_SLL2 = 276
LINK_RAW = (101, 12, 14)
LINK_RAW_IPV4 = 228
LINK_RAW_IPV6 = 229
LINK_LOOPBACK = (0, 108)

# Ethernet types of 802.1Q / 802.1ad tags.
VLAN_TYPES = (0x8100, 0x88A8, 0x9100)
# All tags at the start of a text: each is a type of the above and two more bytes.
VLAN_TAGS = r"^(?s:(?:\\x81\\x00|\\x88\\xA8|\\x91\\x00)..)*+"
# IPv6 extension headers walked before the transport header.
IPV6_EXTENSIONS = (0, 43, 60)
IPV6_FRAGMENT = 44
IPV6_AUTHENTICATION = 51
DNS_UDP_PORTS = (53, 5353)
DNS_TCP_PORT = 53


def _u8(pos: str) -> str:
    """Byte at ``pos`` (0-based) of the frame, NULL past its end.

    ``_h`` is the frame read as ISO-8859-1, one character per byte, so the
    character's code point is the byte value.
    """
    return f"CASE WHEN ({pos}) >= 0 AND ({pos}) < _n THEN ascii(substring(_h, ({pos}) + 1, 1)) END"


def _u16(pos: str) -> str:
    """Big-endian 16-bit field at ``pos``, NULL unless both bytes are present."""
    return f"CASE WHEN ({pos}) >= 0 AND ({pos}) + 2 <= _n THEN ascii(substring(_h, ({pos}) + 1, 1)) * 256 + ascii(substring(_h, ({pos}) + 2, 1)) END"


def _has(pos: str, count: int = 1) -> str:
    """The frame holds ``count`` bytes at ``pos``."""
    return f"(({pos}) + {count} <= _n)"


def _in(expr: str, values) -> str:
    return f"({expr} IN ({', '.join(str(v) for v in values)}))"


def _link_columns() -> list[tuple[str, str]]:
    """Length of the VLAN tags (_tags), offset of the network header (_l3) and the IP version it should carry (_ver)."""
    tags = (
        f"CASE WHEN link_type = {LINK_ETHERNET} AND {_in(_u16('12'), VLAN_TYPES)} "
        f"THEN length(regexp_extract(substring(_h, 13), '{VLAN_TAGS}', 0)) ELSE 0 END"
    )
    family = f"CASE WHEN {_u8('0')} <> 0 THEN {_u8('0')} ELSE {_u8('3')} END"
    off = (
        f"CASE link_type "
        f"WHEN {LINK_ETHERNET} THEN 14 + _tags "
        f"WHEN {LINK_LINUX_SLL} THEN 16 "
        f"WHEN {LINK_LINUX_SLL2} THEN 20 "
        f"WHEN {LINK_RAW_IPV4} THEN 0 WHEN {LINK_RAW_IPV6} THEN 0 "
        f"ELSE CASE WHEN {_in('link_type', LINK_RAW)} THEN 0 "
        f"WHEN {_in('link_type', LINK_LOOPBACK)} THEN 4 END END"
    )

    def proto_to_ver(p):
        return f"CASE {p} WHEN 2048 THEN 4 WHEN 34525 THEN 6 END"

    ver = (
        f"CASE link_type "
        f"WHEN {LINK_ETHERNET} THEN {proto_to_ver(_u16('12 + _tags'))} "
        f"WHEN {LINK_LINUX_SLL} THEN {proto_to_ver(_u16('14'))} "
        f"WHEN {LINK_LINUX_SLL2} THEN {proto_to_ver(_u16('0'))} "
        f"WHEN {LINK_RAW_IPV4} THEN 4 WHEN {LINK_RAW_IPV6} THEN 6 "
        f"ELSE CASE WHEN {_in('link_type', LINK_RAW)} THEN shiftright({_u8('0')}, 4) "
        f"WHEN {_in('link_type', LINK_LOOPBACK)} THEN "
        f"CASE WHEN {family} = 2 THEN 4 WHEN {family} IN (24, 28, 30) THEN 6 END END END"
    )
    return [("_tags", tags), ("_l3", off), ("_ver", ver)]


def _ipv6_walk() -> str:
    """Walk the IPv6 extension headers; returns struct(nh, pos, first): next header, its offset, first fragment.

    Every header has eight bytes at least, so the walk ends within the frame
    however many there are.
    """

    def state(nh: str, pos: str, first: str) -> str:
        return f"named_struct('nh', CAST({nh} AS INT), 'pos', CAST({pos} AS INT), 'first', CAST({first} AS BOOLEAN))"

    length = f"COALESCE({_u8('acc.pos + 1')}, 0)"
    whole = f"(acc.first AND COALESCE(shiftright({_u16('acc.pos + 2')}, 3), 1) = 0)"
    step = (
        f"CASE WHEN {_in('acc.nh', IPV6_EXTENSIONS)} THEN {state(_u8('acc.pos'), f'acc.pos + ({length} + 1) * 8', 'acc.first')} "
        f"WHEN acc.nh = {IPV6_AUTHENTICATION} THEN {state(_u8('acc.pos'), f'acc.pos + ({length} + 2) * 4', 'acc.first')} "
        f"WHEN acc.nh = {IPV6_FRAGMENT} THEN {state(_u8('acc.pos'), 'acc.pos + 8', whole)} ELSE acc END"
    )
    start = state(_u8("_l3 + 6"), "_l3 + 40", "true")
    return f"CASE WHEN _v6 THEN aggregate(sequence(0, shiftright(_n - _l3, 3)), {start}, (acc, i) -> {step}) END"


def _network_columns() -> list[tuple[str, str]]:
    ihl = f"((COALESCE({_u8('_l3')}, 0) % 16) * 4)"
    steps = [
        ("_ihl", ihl),
        (
            "_v4",
            f"COALESCE(_ver = 4 AND {_has('_l3', 20)} AND shiftright({_u8('_l3')}, 4) = 4 "
            f"AND _ihl >= 20 AND {_has('_l3', '_ihl')}, false)",
        ),
        ("_v6", f"COALESCE(_ver = 6 AND {_has('_l3', 40)} AND shiftright({_u8('_l3')}, 4) = 6, false)"),
        ("_tl", _u16("_l3 + 2")),
        ("_x", _ipv6_walk()),
    ]
    src4 = "concat_ws('.', " + ", ".join(_u8(f"_l3 + {12 + i}") for i in range(4)) + ")"
    steps += [
        (
            "_ipok",
            f"COALESCE(CASE WHEN _v4 THEN ({_u16('_l3 + 6')} % 8192) = 0 WHEN _v6 THEN _x.first ELSE false END, false)",
        ),
        ("_proto", f"CASE WHEN _v4 THEN {_u8('_l3 + 9')} WHEN _v6 THEN _x.nh END"),
        ("_l4", f"CASE WHEN _v4 THEN _l3 + _ihl WHEN _v6 THEN _x.pos END"),
        (
            "_ipend",
            f"CASE WHEN _v4 THEN CASE WHEN _tl >= _ihl THEN least(_n, _l3 + _tl) ELSE _n END "
            f"WHEN _v6 THEN least(_n, _l3 + 40 + {_u16('_l3 + 4')}) END",
        ),
        ("_src", f"CASE WHEN _v4 THEN {src4} END"),
    ]
    return steps


def _transport_columns() -> list[tuple[str, str]]:
    ports = f"({_has('_l4', 4)} AND _l4 + 4 <= _ipend)"
    return [
        ("_sp", _u16("_l4")),
        ("_dp", _u16("_l4 + 2")),
        ("_ports", f"COALESCE(_ipok AND {ports}, false)"),
        ("_udp", f"(_ports AND _proto = 17 AND ({_in('_sp', DNS_UDP_PORTS)} OR {_in('_dp', DNS_UDP_PORTS)}))"),
        ("_tcp", f"(_ports AND _proto = 6 AND (_sp = {DNS_TCP_PORT} OR _dp = {DNS_TCP_PORT}))"),
        ("_ulen", _u16("_l4 + 4")),
        ("_tp", f"(_l4 + shiftright(COALESCE({_u8('_l4 + 12')}, 0), 4) * 4)"),
        (
            "_kind",
            f"CASE WHEN _udp THEN 'udp' WHEN _tcp THEN "
            f"CASE WHEN NOT {_has('_l4 + 12')} THEN 'cut' "
            f"WHEN _tp >= _ipend AND _n >= orig_len THEN 'none' ELSE 'tcp' END ELSE 'none' END",
        ),
        ("_d", "CASE WHEN _udp THEN _l4 + 8 ELSE _tp + 2 END"),
        (
            "_e",
            f"CASE WHEN _udp THEN CASE WHEN {_has('_l4 + 4', 2)} AND _ulen >= 8 "
            f"THEN least(_ipend, _l4 + _ulen) ELSE _ipend END "
            f"WHEN {_has('_tp', 2)} AND _tp + 2 <= _ipend THEN least(_ipend, _tp + 2 + {_u16('_tp')}) ELSE 0 END",
        ),
    ]


def _name_walk() -> str:
    """Walk the first question name; returns struct(pos, out, st, qend).

    st: 0 running, 1 ended at a zero label, 2 broken.  qend is the offset
    just after the name as written in the question (after the first
    pointer, or after the terminating zero byte).
    """
    def state(pos: str, out: str, st: str, qend: str) -> str:
        return (
            f"named_struct('pos', CAST({pos} AS INT), 'out', CAST({out} AS STRING), "
            f"'st', CAST({st} AS INT), 'qend', CAST({qend} AS INT))"
        )

    length = _u8("acc.pos")
    keep_q = "IF(acc.qend < 0, acc.pos + {k}, acc.qend)"
    step = (
        f"CASE WHEN acc.st <> 0 THEN acc "
        f"WHEN acc.pos >= _e OR acc.pos >= _n THEN {state('acc.pos', 'acc.out', '2', 'acc.qend')} "
        f"WHEN {length} = 0 THEN {state('acc.pos', 'acc.out', '1', keep_q.format(k=1))} "
        f"WHEN {length} >= 192 THEN CASE WHEN acc.pos + 2 > _e THEN {state('acc.pos', 'acc.out', '2', 'acc.qend')} "
        f"ELSE {state(f'_d + ({length} - 192) * 256 + ' + _u8('acc.pos + 1'), 'acc.out', '0', keep_q.format(k=2))} END "
        f"WHEN {length} >= 64 THEN {state('acc.pos', 'acc.out', '2', 'acc.qend')} "
        f"WHEN acc.pos + 1 + {length} > _e THEN {state('acc.pos', 'acc.out', '2', 'acc.qend')} "
        f"ELSE {state(f'acc.pos + 1 + {length}', f'concat(acc.out, substring(_h, acc.pos + 2, {length}), ' + chr(39) + '.' + chr(39) + ')', '0', 'acc.qend')} END"
    )
    init = state("_d + 12", "''", "0", "-1")
    return f"aggregate(sequence(0, _e - _d), {init}, (acc, i) -> {step})"


def _stage_barrier(df: DataFrame, work: list[str] | None = None) -> DataFrame:
    """Re-emit the working columns through a one-row generator.

    Each decode stage refers to the previous stage's columns several
    times.  Without a barrier, a later filter on ``status`` is pushed down
    through every projection and each reference is replaced by its full
    definition, which grows exponentially with the number of stages.
    A filter cannot move below a generator whose output it reads, so the
    rewrite stops here and each stage is computed once.  ``work`` lists
    the working columns still needed; the others are dropped.
    """
    if work is None:
        work = [c for c in df.columns if c.startswith("_")]
    keep = [c for c in df.columns if not c.startswith("_")]
    packed = F.array(F.struct(*[F.col(c) for c in work]))
    return df.select(*keep, F.inline(packed))


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add ``status, src_ip, raw_name, query_type`` to a frame table.

    Needs columns ``frame`` (binary), ``link_type`` and ``orig_len``; all
    other columns pass through.
    """
    staged = frames.withColumn("_h", F.decode("frame", "ISO-8859-1")).withColumn("_n", F.length("frame"))
    for stage in (_link_columns(), _network_columns(), _transport_columns()):
        for name, expr in stage:
            staged = staged.withColumn(name, F.expr(expr))
        staged = _stage_barrier(staged)
    staged = staged.select(
        *[c for c in staged.columns if not c.startswith("_")], "_h", "_n", "_src", "_d", "_e", "_kind"
    )
    header_ok = F.expr("_e - _d >= 12 AND _d + 12 <= _n")
    qdcount = F.expr(_u16("_d + 4"))
    is_dns = F.col("_kind").isin("udp", "tcp", "cut")
    pre = (
        F.when(~is_dns, F.lit("not_dns"))
        .when((F.col("_kind") == "cut") | ~header_ok, F.lit("malformed"))
        .when(qdcount == 0, F.lit("no_question"))
        .otherwise(F.lit("walk"))
    )
    staged = _stage_barrier(staged.withColumn("_pre", pre), ["_h", "_n", "_src", "_d", "_e", "_pre"])
    staged = staged.withColumn("_w", F.when(F.col("_pre") == "walk", F.expr(_name_walk())))
    walked_ok = (F.col("_w.st") == 1) & ((F.col("_w.qend") + 4) <= F.col("_e"))
    status = F.when(F.col("_pre") != "walk", F.col("_pre")).when(walked_ok, F.lit("ok")).otherwise(
        F.lit("malformed")
    )
    staged = _stage_barrier(
        staged.withColumn("_status", status).withColumn("_qt", F.expr(_u16("_w.qend"))),
        ["_status", "_src", "_w", "_qt"],
    ).withColumnRenamed("_status", "status")
    ok = F.col("status") == "ok"
    out = F.when(F.col("_w.out") == "", F.lit(".")).otherwise(F.col("_w.out"))
    result = staged.withColumn("src_ip", F.when(ok, F.col("_src"))).withColumn(
        "raw_name", F.when(ok, F.encode(out, "ISO-8859-1"))
    ).withColumn("query_type", F.when(ok, F.col("_qt")))
    return result.drop(*[c for c in result.columns if c.startswith("_")])
