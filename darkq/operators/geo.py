"""Locating IPv4 sources in a table of address ranges.

A bare ``ip BETWEEN start AND end`` join is a nested loop.  Instead each
range is listed once per /16 bucket it touches, and sources join on their
bucket (an equi-join) with the range test as a residual condition.  The
range table is reference data of fixed size; it is broadcast after a row
count check, and joined by shuffle beyond that.  Nested ranges are
resolved to the narrowest one per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkq.functions.net import cidr_bounds, ipv4_to_long
from darkq.operators.dims import broadcast_if_small

BUCKET_BITS = 16
MAX_IPV4 = (1 << 32) - 1

LOCATION_COLUMNS = ("network", "country_code", "country", "lat", "lon")


def valid_bounds(start: Column, end: Column) -> Column:
    return start.isNotNull() & end.isNotNull() & (start >= 0) & (end <= MAX_IPV4) & (start <= end)


def bucketed_ranges(blocks: DataFrame) -> DataFrame:
    """One row per (range, /16 bucket it touches), for ranges with valid bounds."""
    start, end = F.col("ip_start"), F.col("ip_end")
    present = [c for c in LOCATION_COLUMNS if c in blocks.columns]
    return blocks.where(valid_bounds(start, end)).select(
        F.explode(F.sequence(F.shiftright(start, BUCKET_BITS), F.shiftright(end, BUCKET_BITS))).alias("bucket"),
        "ip_start",
        "ip_end",
        *present,
    )


def locate(sources: DataFrame, blocks: DataFrame, address: str = "src_ip") -> DataFrame:
    """Add the narrowest containing range's columns and ``matched`` to each source row.

    ``sources`` should hold each address once (callers aggregate first).
    Addresses that are not dotted IPv4 text, and those in no range, get
    ``matched = false`` and NULL location columns.
    """
    ranges = broadcast_if_small(bucketed_ranges(blocks))
    keyed = sources.withColumn("_ip", ipv4_to_long(F.col(address))).withColumn(
        "_bucket", F.shiftright(F.col("_ip"), BUCKET_BITS)
    )
    cond = (
        (keyed["_bucket"] == ranges["bucket"])
        & (keyed["_ip"] >= ranges["ip_start"])
        & (keyed["_ip"] <= ranges["ip_end"])
    )
    hit = F.struct(
        (F.col("ip_end") - F.col("ip_start")).alias("width"),
        F.col("ip_start"),
        *[F.col(c) for c in LOCATION_COLUMNS],
    )
    # One pass: each source meets the ranges of its bucket (left join to the
    # broadcast table) and keeps the narrowest containing one.
    located = (
        keyed.join(ranges, cond, "left")
        .groupBy(*sources.columns)
        .agg(F.min(F.when(F.col("ip_start").isNotNull(), hit)).alias("hit"))
    )
    return located.select(
        *[c for c in sources.columns],
        F.col("hit").isNotNull().alias("matched"),
        *[F.col("hit").getField(c).alias(c) for c in LOCATION_COLUMNS],
    )


def map_colour(classification: Column) -> Column:
    """Point colour of a class: green benign, red suspicious, gray otherwise (case ignored)."""
    low = F.lower(classification)
    return F.when(low == "benign", "green").when(low == "suspicious", "red").otherwise("gray")


def map_points(report: DataFrame) -> DataFrame:
    """Located rows as map points: x = longitude, y = latitude (WGS84 degrees)."""
    return report.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "src_ip",
        F.col("lon").alias("x"),
        F.col("lat").alias("y"),
        "classification",
        map_colour(F.col("classification")).alias("colour"),
    )


def block_problems(blocks: DataFrame) -> DataFrame:
    """Problems of a location-range table: ``network, problem, other``.

    Two ranges whose bounds are both exact CIDR blocks either nest or are
    disjoint, so a partial overlap needs at least one range whose bounds
    are not a CIDR block.  Only such ranges are joined against the rest,
    bucket by bucket.
    """
    start, end = F.col("ip_start"), F.col("ip_end")
    first, last = cidr_bounds(F.col("network"))
    width = end - start + 1
    is_cidr = valid_bounds(start, end) & (width.bitwiseAND(width - 1) == 0) & (F.pmod(start, width) == 0)
    flagged = blocks.withColumn("_first", first).withColumn("_last", last).withColumn("_cidr", is_cidr)

    simple = flagged.select(
        "network",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(~valid_bounds(start, end), F.lit("bad_bounds")),
                    F.when(
                        ~(F.coalesce((F.col("_first") == start) & (F.col("_last") == end), F.lit(False))),
                        F.lit("network_mismatch"),
                    ),
                    F.when(F.col("country").isNull() & F.col("country_code").isNull(), F.lit("no_country")),
                    F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_location")),
                )
            )
        ).alias("problem"),
    ).withColumn("other", F.lit(None).cast("string"))

    ranges = flagged.where(valid_bounds(start, end)).select(
        F.explode(F.sequence(F.shiftright(start, BUCKET_BITS), F.shiftright(end, BUCKET_BITS))).alias("bucket"),
        "network",
        "ip_start",
        "ip_end",
        F.col("_cidr").alias("cidr"),
    )
    odd = ranges.where(~F.col("cidr")).select(
        "bucket", F.col("network").alias("n1"), F.col("ip_start").alias("s1"), F.col("ip_end").alias("e1")
    )
    every = ranges.select(
        "bucket", F.col("network").alias("n2"), F.col("ip_start").alias("s2"), F.col("ip_end").alias("e2")
    )
    overlap = (F.col("s1") <= F.col("e2")) & (F.col("s2") <= F.col("e1"))
    contains = ((F.col("s1") <= F.col("s2")) & (F.col("e2") <= F.col("e1"))) | (
        (F.col("s2") <= F.col("s1")) & (F.col("e1") <= F.col("e2"))
    )
    pairs = (
        odd.join(every, "bucket")
        .where((F.col("n1") != F.col("n2")) & overlap & ~contains)
        .select("n1", "n2")
        .distinct()
    )
    both_ways = pairs.unionByName(pairs.select(F.col("n2").alias("n1"), F.col("n1").alias("n2")))
    partial = both_ways.groupBy(F.col("n1").alias("network")).agg(F.min("n2").alias("other")).select(
        "network", F.lit("partial_overlap").alias("problem"), "other"
    )
    return simple.unionByName(partial)
