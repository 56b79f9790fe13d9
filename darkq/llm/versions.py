"""Fingerprints of documents that tell what changed between two versions.

A text is a set of paragraphs, each with the number of times it occurs.  Its
fingerprint is an invertible Bloom lookup table: every paragraph's digest is
added to three cells, which hold a count, the XOR of the digests and the XOR of
their check values.  Cells of two fingerprints subtract, so paragraphs that
both texts have cancel out.  A cell that is left with one digest reveals it, and
taking it out of its other cells reveals more.  Where this peeling stops
early, the digests are dealt into eight tables in place of the one, until all
have been recovered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkq.session import shared_dir

# Each digest has one cell in each of three groups of 16.
_GROUP_BITS, _GROUPS = 4, 3
_PEELS = 14
_PARTS_BITS = 3
_TASK_DIGESTS = 250_000


def _cell(digest: Column, group: int) -> Column:
    return F.shiftrightunsigned(digest, group * _GROUP_BITS).bitwiseAND(F.lit((1 << _GROUP_BITS) - 1)) + group * (1 << _GROUP_BITS)


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(0xFFFFFFFF))


def paragraph_digests(text: Column) -> Column:
    """A digest of each line of a text; a null text is empty, and an empty text is one empty line."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda paragraph: F.xxhash64(paragraph))


def _elements(digests: DataFrame, versions: int) -> DataFrame:
    """(key, version, digest) of each distinct paragraph and its number of occurrences."""
    each = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), F.col(f"digests{v}").alias("digests")) for v in range(versions)]))
    lines = digests.select("key", each.alias("v")).select("key", "v.version", F.explode("v.digests").alias("line"))
    counted = lines.groupBy("key", "version", "line").count()
    return counted.select("key", "version", F.xxhash64("line", "count").alias("digest"))


def _peeled(cells: Column) -> Column:
    """Digests recovered from cells (cell, n, digest, check): how many were added, removed, and the cells left."""

    def without(cell: Column, found: Column) -> Column:
        here = F.filter(found, lambda x: (_cell(x["digest"], 0) == cell["cell"]) | (_cell(x["digest"], 1) == cell["cell"]) | (_cell(x["digest"], 2) == cell["cell"]))
        return F.aggregate(
            here,
            cell,
            lambda c, x: F.struct(
                c["cell"].alias("cell"),
                (c["n"] - x["n"]).alias("n"),
                c["digest"].bitwiseXOR(x["digest"]).alias("digest"),
                c["check"].bitwiseXOR(_check(x["digest"])).alias("check"),
            ),
        )

    def peel(state: Column, _: Column) -> Column:
        # The digests are found once and handed on as an array of one, for the steps below to share.
        pure = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["check"] == _check(c["digest"])))
        found = F.array_distinct(F.transform(pure, lambda c: F.struct(c["n"].alias("n"), c["digest"].alias("digest"))))
        step = F.transform(
            F.array(found),
            lambda some: F.struct(
                F.filter(F.transform(state["cells"], lambda c: without(c, some)), lambda c: (c["n"] != 0) | (c["digest"] != 0)).alias("cells"),
                (state["added"] + F.size(F.filter(some, lambda x: x["n"] == 1))).alias("added"),
                (state["removed"] + F.size(F.filter(some, lambda x: x["n"] == -1))).alias("removed"),
            ),
        )
        return F.when(F.size(state["cells"]) == 0, state).otherwise(F.get(step, F.lit(0)))

    start = F.struct(F.filter(cells, lambda c: (c["n"] != 0) | (c["digest"] != 0)).alias("cells"), F.lit(0).alias("added"), F.lit(0).alias("removed"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_PEELS)), start, peel)


def _dealt(digests: DataFrame, versions: int) -> DataFrame:
    """The rows by key, in as many tasks as their digests ask for: each becomes several rows there."""
    total = digests.agg(F.sum(sum(F.size(f"digests{v}") for v in range(versions)))).first()[0] or 0
    return digests.repartition(1 + total // _TASK_DIGESTS, "key")


def _tables(digests: DataFrame, versions: int) -> DataFrame:
    """One row per key with its non-empty cells, in order; each cell holds n, digest and check of every version."""
    spread = _elements(digests, versions).select(
        "key", "version", "digest", _check(F.col("digest")).alias("check"), F.explode(F.array(*[_cell(F.col("digest"), g) for g in range(_GROUPS)])).alias("cell")
    )
    sums = []
    for v in range(versions):
        own = F.col("version") == v
        sums += [
            F.count_if(own).alias(f"n{v}"),
            F.bit_xor(F.when(own, F.col("digest")).otherwise(0)).alias(f"digest{v}"),
            F.bit_xor(F.when(own, F.col("check")).otherwise(0)).alias(f"check{v}"),
        ]
    cells = spread.groupBy("key", "cell").agg(*sums)
    names = [c for c in cells.columns if c != "key"]
    return cells.groupBy("key").agg(F.sort_array(F.collect_list(F.struct(*names))).alias("cells"))


def _difference(v: int) -> Column:
    return F.transform(
        "cells",
        lambda c: F.struct(
            c["cell"].alias("cell"),
            (c[f"n{v}"] - c["n0"]).alias("n"),
            c[f"digest{v}"].bitwiseXOR(c["digest0"]).alias("digest"),
            c[f"check{v}"].bitwiseXOR(c["check0"]).alias("check"),
        ),
    )


def _retried(digests: DataFrame, versions: int, failed: DataFrame, level: int) -> DataFrame:
    """Peel again what failed: (key, version, part), dealt into eight times as many tables."""
    keys = failed.select("key").distinct()
    elements = _elements(digests.join(keys, "key", "left_semi"), versions)
    part = F.shiftrightunsigned("digest", _GROUPS * _GROUP_BITS)
    pairs = F.when(F.col("version") == 0, F.array(*[F.struct(F.lit(v).alias("other"), F.lit(-1).alias("sign")) for v in range(1, versions)]))
    pairs = pairs.otherwise(F.array(F.struct(F.col("version").alias("other"), F.lit(1).alias("sign"))))
    dealt = elements.withColumn("pair", F.explode(pairs)).select(
        "key",
        F.col("pair.other").alias("version"),
        part.bitwiseAND(F.lit((1 << _PARTS_BITS * (level - 1)) - 1)).alias("part"),
        part.bitwiseAND(F.lit((1 << _PARTS_BITS * level) - 1)).alias("next"),
        "pair.sign",
        "digest",
    )
    spread = dealt.join(failed, ["key", "version", "part"], "left_semi").withColumn(
        "cell", F.explode(F.array(*[_cell(F.col("digest"), g) for g in range(_GROUPS)]))
    )
    cells = spread.groupBy("key", "version", "next", "cell").agg(
        F.sum("sign").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor(_check(F.col("digest"))).alias("check")
    )
    tables = cells.groupBy("key", "version", "next").agg(F.collect_list(F.struct("cell", "n", "digest", "check")).alias("cells"))
    return tables.select("key", "version", F.col("next").alias("part"), _peeled(F.col("cells")).alias("peeled"))


def compare_versions(rows: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint the column ``text`` and each of ``others``, and compare the first with each other.

    Adds fingerprint, and for each other column c: fingerprint_c, and
    near_c, the share of paragraphs that both texts have among those that
    either has, from 0 to 1.  The text columns are dropped, and so are earlier
    columns of the new names.  Null texts are empty.  Equal texts have
    equal fingerprints.  Repeated rows stay.
    """
    work, spark, columns = shared_dir(rows.sparkSession, "versions"), rows.sparkSession, [text, *others]
    versions = len(columns)
    added = {"fingerprint", *(f"{kind}_{c}" for c in others for kind in ("fingerprint", "near"))}
    kept = [c for c in rows.columns if c not in columns and c not in added]
    rows.select(
        F.monotonically_increasing_id().alias("key"),
        F.struct(*[F.col(c) for c in kept]).alias("row"),
        *[paragraph_digests(F.col(c)).alias(f"digests{v}") for v, c in enumerate(columns)],
    ).write.parquet(f"{work}/digests")
    stored = spark.read.parquet(f"{work}/digests")
    digests = _dealt(stored.drop("row"), versions)

    tables = _tables(digests, versions)
    peeled = F.explode(F.array(*[F.struct(F.lit(v).alias("version"), _peeled(_difference(v)).alias("peeled")) for v in range(1, versions)]))
    tables.select("key", peeled.alias("p")).select("key", "p.version", F.lit(0).cast("long").alias("part"), "p.peeled.added", "p.peeled.removed", (F.size("p.peeled.cells") == 0).alias("whole")).write.parquet(
        f"{work}/changes0"
    )
    level, changes = 0, spark.read.parquet(f"{work}/changes0")
    solved = changes.where("whole")
    while not (failed := changes.where("not whole").select("key", "version", "part")).isEmpty():
        level += 1
        if _PARTS_BITS * level + _GROUPS * _GROUP_BITS > 63:
            raise RuntimeError("digests of paragraphs collide")
        _retried(digests, versions, failed, level).select(
            "key", "version", "part", "peeled.added", "peeled.removed", (F.size("peeled.cells") == 0).alias("whole")
        ).write.parquet(f"{work}/changes{level}")
        changes = spark.read.parquet(f"{work}/changes{level}")
        solved = solved.union(changes.where("whole"))
    sums = [F.sum(F.when(F.col("version") == v, F.col(c)).otherwise(0)).alias(f"{c}{v}") for v in range(1, versions) for c in ("added", "removed")]
    found = solved.groupBy("key").agg(*sums)

    def written(v: int) -> Column:
        own = F.filter("cells", lambda c: c[f"n{v}"] != 0)
        return F.array_join(F.transform(own, lambda c: F.concat_ws(".", F.hex(c["cell"]), F.hex(c[f"n{v}"]), F.hex(c[f"digest{v}"]), F.hex(c[f"check{v}"]))), " ")

    own_size = F.aggregate("cells", F.lit(0).cast("long"), lambda total, c: total + c["n0"]) / _GROUPS
    results = [written(0).alias("fingerprint")]
    for v, name in enumerate(others, 1):
        near = (own_size - F.col(f"removed{v}")) / (own_size + F.col(f"added{v}"))
        results += [written(v).alias(f"fingerprint_{name}"), near.alias(f"near_{name}")]
    prints = _tables(digests, versions).join(found, "key").select("key", *results)
    return stored.select("key", "row").join(prints, "key").select(*[F.col("row")[c].alias(c) for c in kept], *prints.columns[1:])
