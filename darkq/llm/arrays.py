"""Array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK = 128


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def running_starts(lengths: Column) -> Column:
    """For each length (long) in an array, the sum of those before it.

    Sums run over chunks, so that a very long array takes time near its length.
    """
    chunks = F.sequence(F.lit(0), F.greatest(F.ceil(F.size(lengths) / F.lit(_CHUNK)) - 1, F.lit(0)).cast("int"))
    totals = F.transform(chunks, lambda c: _total(F.slice(lengths, c * _CHUNK + 1, F.lit(_CHUNK))))

    def starts(c: Column) -> Column:
        chunk = F.slice(lengths, c * _CHUNK + 1, F.lit(_CHUNK))
        before = _total(F.slice(totals, F.lit(1), c))
        return F.transform(chunk, lambda _, i: before + _total(F.slice(chunk, F.lit(1), i)))

    return F.flatten(F.transform(chunks, starts))
