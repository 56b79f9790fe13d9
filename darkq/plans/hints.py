"""What a source's questions hint at: signs of harmless and of suspicious traffic, without a verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import normalize_qname
from darkq.operators.dims import broadcast_if_small
from darkq.operators.feed import distinct_events, utc_hour
from darkq.plans.sql_common import EVENTS_CTE
from darkq.sources.tables import read_table

# Question types of ordinary lookups: addresses (A, AAAA) and mail servers (MX).
LOOKUP_TYPES = (1, 28, 15)
TXT, NXDOMAIN = 16, 3


def label_entropy(label: Column) -> Column:
    """Shannon entropy of a text's characters in bits; 0 for an empty text."""
    characters = F.split(label, "")
    total = F.length(label).cast("double")

    def share_of(entropy: Column, character: Column) -> Column:
        count = (F.length(label) - F.length(F.replace(label, character, F.lit("")))).cast("double")
        return entropy - count / total * F.log2(count / total)

    return F.when(total > 0, F.aggregate(F.array_distinct(characters), F.lit(0.0), share_of)).otherwise(F.lit(0.0))


def _name_hints(names: DataFrame, popular: DataFrame) -> DataFrame:
    """``names`` (column name, each once) with popular, unusual_tld and entropy."""
    popular = popular.select(F.col("name").alias("listed")).where("listed is not null").distinct()
    ends = F.transform(F.sequence(F.lit(1), F.size(F.split("name", r"\.", -1))), lambda n: F.call_function("substring_index", F.col("name"), F.lit("."), -n))
    # A name has few ends, so the list is met by equal texts and not by comparing every pair.
    matched = names.select("name", F.explode(ends).alias("listed")).join(broadcast_if_small(popular), "listed", "left_semi").select("name").distinct()
    last = F.substring_index("name", ".", -1)
    known = popular.select(F.substring_index("listed", ".", -1).alias("last")).distinct().withColumn("known", F.lit(True))
    greatest = F.array_max(F.transform(F.split("name", r"\.", -1), label_entropy))
    return (
        names.join(matched.withColumn("popular", F.lit(True)), "name", "left")
        .withColumn("last", last)
        .join(broadcast_if_small(known), "last", "left")
        .select("name", F.col("popular").isNotNull().alias("popular"), (F.col("known").isNull() & (F.col("name") != "")).alias("unusual"), greatest.alias("entropy"))
    )


def source_hint_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per source: is it a known resolver, and how its questions look.

    Counts lookups of popular names, names under top-level domains that no popular
    name uses and NXDOMAIN answers, and gives the most TXT questions in an
    hour and the greatest entropy of any label, high for random-looking ones.
    Events are counted per source, hour and name before anything else, and each name is
    looked at once.
    """
    events = distinct_events(read_table(spark, base_dir, "dns_events").where("src_ip is not null"), "src_ip", "ts", "qname", "qtype", "is_response", "rcode")
    asked = events.select("src_ip", utc_hour(F.col("ts")).alias("hour"), normalize_qname(F.col("qname")).alias("name"), "qtype", "is_response", "rcode")

    def count(condition: Column, name: str) -> Column:
        return F.count(F.when(condition, 1)).alias(name)

    counted = asked.groupBy("src_ip", "hour", "name").agg(
        F.count("*").alias("n"),
        count(F.col("qtype").isin(*LOOKUP_TYPES), "lookups"),
        count(F.col("qtype") == TXT, "txt"),
        count(F.col("is_response") & (F.col("rcode") == NXDOMAIN), "nxdomains"),
    )
    hints = _name_hints(counted.select("name").distinct(), read_table(spark, base_dir, "popular_names"))
    hourly = counted.join(hints, "name").groupBy("src_ip", "hour").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(F.col("popular"), F.col("lookups")).otherwise(0)).alias("popular_lookups"),
        F.max("entropy").alias("max_entropy"),
        F.sum(F.when(F.col("unusual"), F.col("n")).otherwise(0)).alias("unusual_tld"),
        F.sum("nxdomains").alias("nxdomains"),
        F.sum("txt").alias("txt_burst"),
    )
    sums = ["events", "popular_lookups", "unusual_tld", "nxdomains"]
    found = hourly.groupBy("src_ip").agg(*[F.sum(c).alias(c) for c in sums], F.max("max_entropy").alias("max_entropy"), F.max("txt_burst").alias("txt_burst"))
    resolvers = read_table(spark, base_dir, "resolver_list").select(F.col("ip").alias("src_ip"), F.lit(True).alias("listed")).distinct()
    return found.join(broadcast_if_small(resolvers), "src_ip", "left").select(
        "src_ip", "events", F.col("listed").isNotNull().alias("is_resolver"), "popular_lookups", "max_entropy", "unusual_tld", "nxdomains", "txt_burst"
    )


# The same result stated in SQL (DuckDB dialect) over the input tables.
SOURCE_HINT_REPORT_SQL = f"""
WITH {EVENTS_CTE},
labels AS (SELECT DISTINCT unnest(string_split(name, '.')) AS label FROM e),
chars AS (SELECT label, unnest(string_split(label, '')) AS ch FROM labels WHERE label <> ''),
freq AS (SELECT label, ch, count(*) AS n FROM chars GROUP BY ALL),
ent AS (SELECT label, -sum(n / t * log2(n / t)) AS bits FROM (SELECT *, sum(n) OVER (PARTITION BY label) AS t FROM freq) GROUP BY label),
names AS (SELECT DISTINCT name FROM e),
name_ent AS (
  SELECT name, max(coalesce(bits, 0)) AS bits FROM (SELECT name, unnest(string_split(name, '.')) AS label FROM names) LEFT JOIN ent USING (label)
  GROUP BY name),
pop AS (SELECT DISTINCT n.name FROM names n JOIN popular_names p ON n.name = p.name OR ends_with(n.name, '.' || p.name)),
tld AS (SELECT DISTINCT string_split(name, '.')[-1] AS t FROM popular_names),
x AS (SELECT e.*, p.name IS NOT NULL AS popular, b.bits,
             e.name <> '' AND string_split(e.name, '.')[-1] NOT IN (SELECT t FROM tld) AS unusual
      FROM e LEFT JOIN pop p ON e.name = p.name JOIN name_ent b ON e.name = b.name WHERE src_ip IS NOT NULL),
txt AS (SELECT src_ip, max(n) AS burst FROM (SELECT src_ip, hour, count(*) AS n FROM x WHERE qtype = 16 GROUP BY ALL) GROUP BY src_ip)
SELECT src_ip, count(*) AS events, src_ip IN (SELECT ip FROM resolver_list) AS is_resolver,
       count(*) FILTER (WHERE popular AND qtype IN (1, 28, 15)) AS popular_lookups, max(bits) AS max_entropy,
       count(*) FILTER (WHERE unusual) AS unusual_tld, count(*) FILTER (WHERE is_response AND rcode = 3) AS nxdomains,
       coalesce(max(burst), 0) AS txt_burst
FROM x LEFT JOIN txt USING (src_ip) GROUP BY src_ip
"""
