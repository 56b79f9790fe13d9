"""Source location jobs: enrichment, the location report, map points, range checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.functions.net import IPV4_TO_LONG_SQL
from darkq.operators import geo, reports
from darkq.plans.sql_common import EVENTS_CTE
from darkq.operators.feed import distinct_events
from darkq.plans.questions import question_table_scan
from darkq.session import checkpoint_root, shared_dir
from darkq.sources.sinks import write_csv_report
from darkq.sources.tables import read_table

# The location report always covers this many of the busiest sources.
LOCATION_TOP_N = 10


def _blocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "geo_blocks")


def source_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct event count per non-NULL source of the feed."""
    events = distinct_events(read_table(spark, base_dir, "dns_events"), "src_ip")
    return events.where(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(F.count(F.lit(1)).alias("events"))


def geoip_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct feed source with its event count and narrowest containing range."""
    located = geo.locate(source_events(spark, base_dir), _blocks(spark, base_dir))
    return located.select("src_ip", "events", "matched", *geo.LOCATION_COLUMNS)


def country_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and sources per country code of the matched range, plus one row for unmatched sources."""
    located = geo.locate(source_events(spark, base_dir), _blocks(spark, base_dir))
    keyed = located.select(
        F.col("matched").alias("located"),
        F.when(F.col("matched"), F.col("country_code")).alias("country_code"),
        "events",
    )
    summary = keyed.groupBy("located", "country_code").agg(
        F.sum("events").cast("bigint").alias("events"), F.count(F.lit(1)).alias("sources")
    )
    total = F.sum("events").over(Window.partitionBy())
    return summary.withColumn("share", F.col("events") / total)


def location_report(questions: DataFrame, blocks: DataFrame, top_n: int = LOCATION_TOP_N) -> DataFrame:
    """The busiest sources with country, coordinates, dominant class and map point.

    Only ``top_n`` sources are located: the top-n is computed first, the
    question rows are narrowed to those sources by a broadcast semi-join
    (top_n rows), and only then the dominant class is aggregated.
    """
    checkpoint_root(questions.sparkSession)
    top = reports.top_source_ips(questions, top_n)
    # The top list is top_n rows; checkpointing it computes the aggregate over
    # the question rows once for both uses below.
    ranked = reports.with_rank(top, F.desc("freq"), F.asc("src_ip")).checkpoint()
    mine = questions.join(F.broadcast(ranked.select("src_ip")), "src_ip", "left_semi")
    dominant = reports.dominant_classification(mine).select("src_ip", "classification")
    located = geo.locate(ranked, blocks)
    report = located.join(dominant, "src_ip", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "src_ip",
        F.when(F.col("matched"), F.col("country")).otherwise(F.lit("Unknown")).alias("country"),
        "lat",
        "lon",
        F.coalesce(F.col("classification"), F.lit("Unknown")).alias("classification"),
    )
    both = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return report.select(
        "*",
        F.when(both, F.col("lon")).alias("x"),
        F.when(both, F.col("lat")).alias("y"),
        geo.map_colour(F.col("classification")).alias("colour"),
    )


def source_location_report(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, questions: str | None = None
) -> DataFrame:
    """Locate the ten busiest sources of the question table; write geoip_info.csv.

    ``questions`` names another table than the one in ``base_dir``.
    The report is stored once as Parquet; the CSV file (src_ip, country,
    lat, lon, classification in rank order) and the returned table are
    read from it.
    """
    out_dir = out_dir or shared_dir(spark, "source_location_report")
    return write_location_report(question_table_scan(spark, base_dir, questions), _blocks(spark, base_dir), out_dir)


def write_location_report(questions: DataFrame, blocks: DataFrame, out_dir: str) -> DataFrame:
    """Locate the busiest sources of question rows; write the report as Parquet and as geoip_info.csv."""
    report = location_report(questions, blocks)
    stored = f"{out_dir.rstrip('/')}/location_report.parquet"
    report.write.mode("overwrite").parquet(stored)
    table = questions.sparkSession.read.parquet(stored)
    write_csv_report(
        table.orderBy("rank").select("src_ip", "country", "lat", "lon", "classification"), out_dir, "geoip_info"
    )
    return table


def geo_map_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Map points of the located sources of the location report, with class colours."""
    report = location_report(question_table_scan(spark, base_dir), _blocks(spark, base_dir))
    return geo.map_points(report)


def geo_blocks_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the location ranges: bounds, CIDR text, partial overlaps, missing fields."""
    return geo.block_problems(_blocks(spark, base_dir))


def report_csv_export(
    spark: SparkSession, base_dir: str, top_n: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write the four frequency reports and the location report as CSV; count their rows back.

    Each file has a header line and no index column; values with commas,
    quotes or newlines are quoted.  The returned row counts are read from
    the written files, so they also check that every file parses back.
    """
    from darkq.plans.questions import frequency_reports, write_report_csvs
    from darkq.sources.sinks import read_csv_report

    out_dir = (out_dir or shared_dir(spark, "report_csv_export")).rstrip("/")
    questions = question_table_scan(spark, base_dir)
    stored = f"{out_dir}/reports.parquet"
    frequency_reports(questions, top_n).write.mode("overwrite").parquet(stored)
    written = write_report_csvs(spark.read.parquet(stored), out_dir)
    report = location_report(questions, _blocks(spark, base_dir))
    written["geoip_info"] = write_csv_report(
        report.orderBy("rank").select("src_ip", "country", "lat", "lon", "classification"), out_dir, "geoip_info"
    )
    counts = None
    for name, path in written.items():
        rows = read_csv_report(spark, path).groupBy().count().select(
            F.lit(name).alias("report"), F.col("count").cast("bigint").alias("rows")
        )
        counts = rows if counts is None else counts.unionByName(rows)
    return counts


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input tables.
# ---------------------------------------------------------------------------

def _located_sql(sources: str) -> str:
    """CTE body locating ``src_ip`` of the relation ``sources`` in geo_blocks (narrowest range)."""
    return f"""ip AS (SELECT *, {IPV4_TO_LONG_SQL.format(col="src_ip")} AS n FROM {sources}),
m AS (
  SELECT ip.src_ip, g.network, g.country_code, g.country, g.lat, g.lon,
         row_number() OVER (PARTITION BY ip.src_ip ORDER BY g.ip_end - g.ip_start, g.ip_start, g.network) AS r
  FROM ip JOIN geo_blocks g ON ip.n BETWEEN g.ip_start AND g.ip_end
  WHERE g.ip_start >= 0 AND g.ip_end <= 4294967295),
loc AS (
  SELECT ip.*, m.network IS NOT NULL AS matched, m.network, m.country_code, m.country, m.lat, m.lon
  FROM ip LEFT JOIN m ON m.src_ip = ip.src_ip AND m.r = 1)"""


GEOIP_ENRICH_SQL = f"""
WITH {EVENTS_CTE},
src AS (SELECT src_ip, count(*) AS events FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip),
{_located_sql("src")}
SELECT src_ip, events, matched, network, country_code, country, lat, lon FROM loc
"""

COUNTRY_TRAFFIC_SUMMARY_SQL = f"""
WITH {EVENTS_CTE},
src AS (SELECT src_ip, count(*) AS events FROM e WHERE src_ip IS NOT NULL GROUP BY src_ip),
{_located_sql("src")},
s AS (
  SELECT matched AS located, CASE WHEN matched THEN country_code END AS country_code,
         sum(events)::BIGINT AS events, count(*) AS sources
  FROM loc GROUP BY 1, 2)
SELECT located, country_code, events, sources, events / sum(events) OVER () AS share FROM s
"""

SOURCE_LOCATION_REPORT_SQL = f"""
WITH q AS (SELECT * FROM query_log WHERE src_ip IS NOT NULL AND src_ip <> ''),
top AS (
  SELECT src_ip, row_number() OVER (ORDER BY count(*) DESC, src_ip) AS rank FROM q GROUP BY src_ip
  QUALIFY rank <= 10),
per AS (SELECT src_ip, classification, count(*) AS n FROM q WHERE src_ip IN (SELECT src_ip FROM top)
        AND classification IS NOT NULL GROUP BY src_ip, classification),
dom AS (SELECT src_ip, classification FROM per
        QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY n DESC, classification) = 1),
{_located_sql("top")},
r AS (
  SELECT CAST(loc.rank AS INTEGER) AS rank, loc.src_ip,
         CASE WHEN matched THEN country ELSE 'Unknown' END AS country, lat, lon,
         coalesce(dom.classification, 'Unknown') AS classification
  FROM loc LEFT JOIN dom ON dom.src_ip = loc.src_ip)
SELECT *, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lon END AS x,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN lat END AS y,
       CASE lower(classification) WHEN 'benign' THEN 'green' WHEN 'suspicious' THEN 'red' ELSE 'gray' END AS colour
FROM r
"""

GEO_MAP_POINTS_SQL = f"""
SELECT src_ip, x, y, classification, colour FROM ({SOURCE_LOCATION_REPORT_SQL}) WHERE x IS NOT NULL
"""

GEO_BLOCKS_VALIDATION_SQL = f"""
WITH b AS (
  SELECT *, ip_start IS NOT NULL AND ip_end IS NOT NULL AND ip_start >= 0 AND ip_end <= 4294967295
            AND ip_start <= ip_end AS ok_bounds,
         {IPV4_TO_LONG_SQL.format(col="split_part(network, '/', 1)")} AS base,
         CASE WHEN contains(network, '/') AND regexp_full_match(split_part(network, '/', 2), '(3[0-2]|[12]?[0-9])')
              THEN CAST(split_part(network, '/', 2) AS INTEGER) END AS plen
  FROM geo_blocks),
c AS (
  SELECT *, CASE WHEN base IS NOT NULL AND plen IS NOT NULL AND base % (1::BIGINT << (32 - plen)) = 0
                 THEN base END AS first,
            CASE WHEN base IS NOT NULL AND plen IS NOT NULL AND base % (1::BIGINT << (32 - plen)) = 0
                 THEN base + (1::BIGINT << (32 - plen)) - 1 END AS last
  FROM b),
pairs AS (
  SELECT x.network AS n1, y.network AS n2 FROM c x JOIN c y
    ON x.ip_start <= y.ip_end AND y.ip_start <= x.ip_end AND x.network <> y.network
  WHERE x.ok_bounds AND y.ok_bounds
    AND NOT ((x.ip_start <= y.ip_start AND y.ip_end <= x.ip_end) OR (y.ip_start <= x.ip_start AND x.ip_end <= y.ip_end)))
SELECT network, 'bad_bounds' AS problem, CAST(NULL AS VARCHAR) AS other FROM c WHERE NOT coalesce(ok_bounds, false)
UNION ALL SELECT network, 'network_mismatch', NULL FROM c
  WHERE NOT coalesce(first = ip_start AND last = ip_end, false)
UNION ALL SELECT network, 'no_country', NULL FROM c WHERE country IS NULL AND country_code IS NULL
UNION ALL SELECT network, 'no_location', NULL FROM c WHERE lat IS NULL OR lon IS NULL
UNION ALL SELECT n1, 'partial_overlap', min(n2) FROM pairs GROUP BY n1
"""
