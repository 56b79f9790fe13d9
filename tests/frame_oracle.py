"""A plain-Python frame decoder used only as a test oracle for the Spark decoder."""

from __future__ import annotations

import struct

VLAN = (0x8100, 0x88A8, 0x9100)


def _u16(b: bytes, p: int) -> int | None:
    return struct.unpack_from(">H", b, p)[0] if p + 2 <= len(b) else None


def decode(frame: bytes, link_type: int, orig_len: int):
    """Return (status, src_ip, raw_name, qtype) for one frame."""
    n = len(frame)
    ver = None
    if link_type == 1:
        p = 12
        et = _u16(frame, p)
        off = 14
        while et in VLAN:
            et = _u16(frame, off + 2)
            off += 4
        if et is None:
            return ("not_dns", None, None, None)
        ver = {0x0800: 4, 0x86DD: 6}.get(et)
        l3 = off
    elif link_type == 113:
        ver = {0x0800: 4, 0x86DD: 6}.get(_u16(frame, 14))
        l3 = 16
    elif link_type == 276:
        ver = {0x0800: 4, 0x86DD: 6}.get(_u16(frame, 0))
        l3 = 20
    elif link_type in (101, 12, 14):
        ver = frame[0] >> 4 if n else None
        l3 = 0
    elif link_type in (0, 108):
        if n < 4:
            return ("not_dns", None, None, None)
        fam = frame[0] if frame[0] else frame[3]
        ver = 4 if fam == 2 else (6 if fam in (24, 28, 30) else None)
        l3 = 4
    else:
        return ("not_dns", None, None, None)
    src = None
    if ver == 4:
        if l3 + 20 > n or frame[l3] >> 4 != 4:
            return ("not_dns", None, None, None)
        ihl = (frame[l3] & 15) * 4
        if ihl < 20 or l3 + ihl > n:
            return ("not_dns", None, None, None)
        if _u16(frame, l3 + 6) & 0x1FFF:
            return ("not_dns", None, None, None)
        proto = frame[l3 + 9]
        tl = _u16(frame, l3 + 2)
        ip_end = min(n, l3 + tl) if tl >= ihl else n
        l4 = l3 + ihl
        src = ".".join(str(x) for x in frame[l3 + 12 : l3 + 16])
    elif ver == 6:
        if l3 + 40 > n or frame[l3] >> 4 != 6:
            return ("not_dns", None, None, None)
        proto = frame[l3 + 6]
        l4 = l3 + 40
        ip_end = min(n, l3 + 40 + _u16(frame, l3 + 4))
        while proto in (0, 43, 44, 51, 60):
            if proto != 44:
                if l4 + 2 > n:
                    return ("not_dns", None, None, None)
                unit, more = (4, 2) if proto == 51 else (8, 1)
                proto, l4 = frame[l4], l4 + (frame[l4 + 1] + more) * unit
            else:
                if l4 + 4 > n:
                    return ("not_dns", None, None, None)
                if _u16(frame, l4 + 2) >> 3:
                    return ("not_dns", None, None, None)
                proto, l4 = frame[l4], l4 + 8
    else:
        return ("not_dns", None, None, None)
    if l4 + 4 > n or l4 + 4 > ip_end:
        return ("not_dns", None, None, None)
    sp, dp = _u16(frame, l4), _u16(frame, l4 + 2)
    if proto == 17 and (sp in (53, 5353) or dp in (53, 5353)):
        d = l4 + 8
        ulen = _u16(frame, l4 + 4)
        e = min(ip_end, l4 + ulen) if ulen is not None and ulen >= 8 else ip_end
    elif proto == 6 and 53 in (sp, dp):
        if l4 + 13 > n:
            return ("malformed", None, None, None)
        tp = l4 + (frame[l4 + 12] >> 4) * 4
        if tp >= ip_end and n >= orig_len:
            return ("not_dns", None, None, None)
        d = tp + 2
        e = min(ip_end, tp + 2 + _u16(frame, tp)) if tp + 2 <= n and tp + 2 <= ip_end else 0
    else:
        return ("not_dns", None, None, None)
    if e - d < 12 or d + 12 > n:
        return ("malformed", None, None, None)
    if _u16(frame, d + 4) == 0:
        return ("no_question", None, None, None)
    pos, labels, qend, seen = d + 12, [], None, set()
    while True:
        if pos >= e or pos >= n or pos in seen:
            return ("malformed", None, None, None)
        seen.add(pos)
        length = frame[pos]
        if length == 0:
            qend = pos + 1 if qend is None else qend
            break
        if length >= 192:
            if pos + 2 > e:
                return ("malformed", None, None, None)
            qend = pos + 2 if qend is None else qend
            pos = d + ((length - 192) << 8 | frame[pos + 1])
            continue
        if length >= 64 or pos + 1 + length > e:
            return ("malformed", None, None, None)
        labels.append(frame[pos + 1 : pos + 1 + length])
        pos += 1 + length
    if qend + 4 > e:
        return ("malformed", None, None, None)
    name = b"".join(label + b"." for label in labels) or b"."
    return ("ok", src if ver == 4 else None, name, _u16(frame, qend))
