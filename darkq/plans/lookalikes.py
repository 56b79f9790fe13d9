"""Names that are a typing error or two away from a popular name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import normalize_qname
from darkq.operators.dims import broadcast_if_small
from darkq.operators.feed import distinct_events
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import checkpoint_root
from darkq.sources.tables import read_table

# Errors that a look-alike has at most; the keys below are built for it.
MAX_ERRORS = 2


def _starts(text: Column, lengths: Column) -> Column:
    """The text's first characters, for each of the lengths, whole and without each of their characters in turn."""
    def without_one(length: Column) -> Column:
        places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, length - i)))

    whole = F.transform(lengths, lambda length: F.substr(text, F.lit(1), length))
    return F.concat(whole, F.flatten(F.transform(lengths, without_one)))


def _half(text: Column) -> Column:
    return F.floor(F.length(text) / 2).cast("int")


def target_keys(text: Column) -> Column:
    """Keys of a text that others may be near to: its first half with up to one character gone, and its second half.

    Two errors leave at most one in the first half, or none in the second.  So
    a text at a distance of two or less has one of these among its :func:`name_keys`.
    """
    return F.array_distinct(F.concat(_starts(text, F.array(_half(text))), F.array(F.substr(text, _half(text) + 1))))


def name_keys(text: Column) -> Column:
    """Keys under which a text meets all texts near to it.

    Their halves are up to one character longer or shorter than its own, and an
    error in the first half moves its end by one more.
    """
    size, half = F.length(text), _half(text)
    lengths = F.filter(F.sequence(half - 1, half + 2), lambda n: (n >= 0) & (n <= size))
    ends = F.transform(F.sequence(half - 1, half + 2), lambda n: F.right(text, n))
    return F.array_distinct(F.concat(_starts(text, lengths), ends))


def nearest_popular(names: DataFrame, popular: DataFrame) -> DataFrame:
    """(name, target, target_rank, distance) of names at a distance of 1 or 2 from a popular name.

    ``names`` has each name once, ``popular`` the columns name and rank.  The nearest
    popular name counts, of equally near ones that of least rank.
    """
    targets = popular.where("name is not null").groupBy(F.col("name").alias("target")).agg(F.min("rank").alias("target_rank"))
    lengths = targets.agg(F.min(F.length("target")).alias("least"), F.max(F.length("target")).alias("most")).first()
    if lengths.least is None:
        return names.limit(0).select("name", F.lit("").alias("target"), F.lit(0).cast("long").alias("target_rank"), F.lit(0).alias("distance"))
    # No other length can be near, so very long names are never taken apart.
    near = names.where(F.length("name").between(lengths.least - MAX_ERRORS, lengths.most + MAX_ERRORS))
    index = broadcast_if_small(targets.select("target", "target_rank", F.explode(target_keys(F.col("target"))).alias("key")))
    pairs = near.select("name", F.explode(name_keys(F.col("name"))).alias("key")).join(index, "key")
    pairs = pairs.where(F.abs(F.length("name") - F.length("target")) <= MAX_ERRORS)
    measured = pairs.withColumn("distance", F.levenshtein("name", "target", MAX_ERRORS)).where(F.col("distance") > 0)
    best = measured.groupBy("name").agg(F.min(F.struct("distance", "target_rank", "target")).alias("best"))
    return best.select("name", "best.target", "best.target_rank", "best.distance")


def lookalike_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Queried names one or two errors away from a popular name, with their events and sources.

    Popular names and names below them are left out.  Each name is compared
    with those popular names only that share a half with it, but for one error.
    """
    checkpoint_root(spark)
    events = distinct_events(read_table(spark, base_dir, "dns_events"), "src_ip", "qname").select("src_ip", normalize_qname(F.col("qname")).alias("name"))
    per_source = events.where("name != ''").groupBy("name", "src_ip").agg(F.count("*").alias("n"))
    counted = per_source.groupBy("name").agg(F.sum("n").alias("events"), F.count("src_ip").alias("sources")).checkpoint()
    popular = read_table(spark, base_dir, "popular_names")
    labels = F.size(F.split("name", r"\.", -1))
    ends = F.transform(F.sequence(F.lit(1), labels), lambda n: F.call_function("substring_index", F.col("name"), F.lit("."), -n))
    listed = broadcast_if_small(popular.select(F.col("name").alias("end")).distinct())
    proper = counted.select("name", F.explode(ends).alias("end")).join(listed, "end", "left_semi").select("name").distinct()
    found = nearest_popular(counted.select("name").join(proper, "name", "left_anti"), popular)
    return found.join(counted, "name").select("name", "target", "target_rank", "distance", "events", "sources")


# The same result stated in SQL (DuckDB dialect), comparing every pair.
LOOKALIKE_NAMES_SQL = f"""
WITH {EVENTS_CTE},
n AS (SELECT name, count(*) AS events, count(DISTINCT src_ip) AS sources FROM e WHERE name <> '' GROUP BY name),
p AS (SELECT name AS target, min(rank) AS target_rank FROM popular_names GROUP BY name),
near AS (
  SELECT n.name, target, target_rank, levenshtein(n.name, target) AS distance FROM n JOIN p ON abs(length(n.name) - length(target)) <= 2
  WHERE levenshtein(n.name, target) <= 2)
SELECT name, target, target_rank, CAST(distance AS INTEGER) AS distance, events, sources
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY distance, target_rank) AS r FROM near) JOIN n USING (name)
WHERE r = 1 AND NOT EXISTS (SELECT 1 FROM p WHERE n.name = p.target OR ends_with(n.name, '.' || p.target))
"""
