"""Keyed pseudonyms of network addresses that keep common prefixes."""

from __future__ import annotations

import hashlib
import socket
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


class AddressPseudonyms:
    """One mapping of addresses to addresses of the same family, made from a secret.

    Two addresses that agree in exactly their first k bits get pseudonyms that
    agree in exactly their first k bits: a bit is flipped or not by a keyed hash of
    the bits before it.  One hash of the bytes before decides on all the bits of the
    next byte, since it has a bit for every way that byte can begin.
    """

    def __init__(self, secret: str):
        self.key = hashlib.sha256(secret.encode("utf-8")).digest()
        self._flips = lru_cache(maxsize=1 << 16)(self._flips)

    def __reduce__(self):
        return _from_key, (self.key,)

    def _flips(self, family: bytes, before: bytes) -> bytes:
        return hashlib.blake2b(before, key=self.key, person=family, digest_size=32).digest()

    def packed(self, address: bytes) -> bytes:
        """The pseudonym of an address of 4 or 16 bytes."""
        family, found = b"ipv4" if len(address) == 4 else b"ipv6", bytearray()
        for at, value in enumerate(address):
            flips, beginning, new = self._flips(family, address[:at]), 1, 0
            for place in range(7, -1, -1):
                bit = value >> place & 1
                new = new << 1 | bit ^ (flips[beginning >> 3] >> (beginning & 7) & 1)
                beginning = beginning << 1 | bit
            found.append(new)
        return bytes(found)

    def text(self, address: str | None) -> str | None:
        """The pseudonym of a dotted IPv4 address or of an IPv6 address however written; None for anything else."""
        if not isinstance(address, str):
            return None
        family = socket.AF_INET6 if ":" in address else socket.AF_INET
        try:
            return socket.inet_ntop(family, self.packed(socket.inet_pton(family, address)))
        except (OSError, ValueError):
            return None


def _from_key(key: bytes) -> AddressPseudonyms:
    found = AddressPseudonyms("")
    found.key = key
    return found


def pseudonym(address: Column, mapping: AddressPseudonyms) -> Column:
    """The pseudonym of each address of a text column.

    The secret travels with the function, not as a value in the query, so that plans
    and logs do not show it.  Addresses repeat a lot, so each batch maps its distinct ones.
    """

    @F.pandas_udf("string")
    def mapped(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map({text: mapping.text(text) for text in batch.unique()}).astype(object)

    return mapped(address)
