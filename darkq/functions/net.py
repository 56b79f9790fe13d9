"""Address helpers: strict dotted-IPv4 parsing and CIDR bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One decimal octet 0..255 without leading zeros ("0" itself is allowed).
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def is_ipv4_text(text: Column) -> Column:
    """True for a dotted-quad IPv4 address with no spaces or leading zeros."""
    return F.coalesce(text.rlike(_IPV4), F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """Integer value of a dotted IPv4 address; NULL for anything else."""
    parts = F.split(text, r"\.")
    value = F.lit(0).cast("bigint")
    for i in range(4):
        value = value * 256 + F.get(parts, i).cast("bigint")
    return F.when(is_ipv4_text(text), value)


def long_to_ipv4(value: Column) -> Column:
    """Dotted text of an integer IPv4 address."""
    v = value.cast("bigint")
    return F.concat_ws(
        ".",
        *[F.shiftright(v, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)],
    )


def cidr_bounds(network: Column) -> tuple[Column, Column]:
    """Inclusive integer bounds of an IPv4 CIDR text such as '10.0.0.0/8'.

    Returns (first, last); both NULL when the text is not a valid IPv4 CIDR
    whose address part is the network address.
    """
    addr = F.substring_index(network, "/", 1)
    plen_text = F.substring_index(network, "/", -1)
    plen = F.when(
        network.contains("/") & plen_text.rlike(r"\A(3[0-2]|[12]?[0-9])\z"),
        plen_text.cast("int"),
    )
    base = ipv4_to_long(addr)
    size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.lit(32) - plen)
    aligned = base.isNotNull() & plen.isNotNull() & (F.pmod(base, size) == 0)
    first = F.when(aligned, base)
    last = F.when(aligned, base + size - 1)
    return first, last


# Strict dotted IPv4 text to its integer, as a DuckDB expression over {col}.
_OCTET_SQL = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
IPV4_TO_LONG_SQL = (
    "CASE WHEN regexp_full_match({col}, '" + r"\.".join([_OCTET_SQL] * 4) + "') THEN "
    + " + ".join(
        f"CAST(split_part({{col}}, '.', {i + 1}) AS BIGINT) * {256 ** (3 - i)}" for i in range(4)
    )
    + " END"
)
