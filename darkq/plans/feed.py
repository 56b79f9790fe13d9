"""Jobs over the decoded event feed (``dns_events``).

Every job counts each event once: copies of a redelivered event are
identical rows, so they are removed with a hash shuffle on ``event_id``
after projecting only the needed columns.  Reports then aggregate with a
map-side partial aggregate before their own shuffle, so a source or name
holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.functions.names import QTYPE_LABEL_SQL, RCODE_NAME_SQL, classify_name, rcode_name
from darkq.functions.names import qtype_label as qtype_label_column
from darkq.operators import reports
from darkq.operators.dims import broadcast_if_small
from darkq.operators.feed import distinct_events, spread, utc_day, utc_hour, with_name
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import shared_dir
from darkq.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "dns_events")


def _named(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct events with ``name`` (normalised qname) and the given columns."""
    return with_name(distinct_events(_events(spark, base_dir), "qname", *columns)).drop("qname")


# --------------------------------------------------------------------------
# Per-event columns
# --------------------------------------------------------------------------


def normalize_qname(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's normalised question name."""
    return _named(spark, base_dir).select("event_id", F.col("name").alias("query_name"))


def classify_queries(spark: SparkSession, base_dir: str, keywords=None) -> DataFrame:
    """Each event's normalised name and its keyword label."""
    named = _named(spark, base_dir)
    label = classify_name(F.col("name")) if keywords is None else classify_name(F.col("name"), keywords)
    return named.select("event_id", F.col("name").alias("query_name"), label.alias("classification"))


def qtype_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each type code seen in the feed with its name or decimal digits."""
    codes = _events(spark, base_dir).select("qtype").where(F.col("qtype").isNotNull()).distinct()
    return codes.select("qtype", qtype_label_column(F.col("qtype")).alias("label"))


# --------------------------------------------------------------------------
# Frequency reports
# --------------------------------------------------------------------------


def top_domains(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n most queried normalised names ('' left out), with rank."""
    named = _named(spark, base_dir).withColumnRenamed("name", "query_name")
    top = reports.top_domains(named, n)
    return reports.with_rank(top, F.desc("freq"), F.asc("query_name")).select(
        F.col("rank").cast("int"), "query_name", "freq"
    )


def top_source_ips(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n busiest source addresses (NULL and '' left out), with rank."""
    events = distinct_events(_events(spark, base_dir), "src_ip")
    top = reports.top_source_ips(events, n)
    return reports.with_rank(top, F.desc("freq"), F.asc("src_ip")).select(
        F.col("rank").cast("int"), "src_ip", "freq"
    )


def daily_top_domains(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The n most queried names of each UTC day.

    ``row_number() <= n`` over a per-day window lets Spark insert a partial
    per-day limit before the shuffle, so each task sends at most n names
    per day however many distinct names a day has.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    named = _named(spark, base_dir, "ts").where(F.col("name") != "")
    counted = named.groupBy(utc_day(F.col("ts")).alias("day"), "name").agg(F.count(F.lit(1)).alias("freq"))
    window = Window.partitionBy("day").orderBy(F.desc("freq"), F.asc("name"))
    ranked = counted.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)
    return ranked.select("day", F.col("rank").cast("int"), "name", "freq")


def hourly_query_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per UTC hour of capture time and label, with distinct sources and responses."""
    named = _named(spark, base_dir, "ts", "src_ip", "is_response")
    return named.groupBy(
        utc_hour(F.col("ts")).alias("hour"), classify_name(F.col("name")).alias("classification")
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("src_ip").alias("sources"),
        F.count(F.when(F.col("is_response"), 1)).alias("responses"),
    )


# Columns of the type pivot: output name and type code, in output order.
PIVOT_TYPES = (
    ("a", 1),
    ("aaaa", 28),
    ("any", 255),
    ("txt", 16),
    ("ptr", 12),
    ("mx", 15),
    ("ns", 2),
    ("soa", 6),
    ("cname", 5),
    ("srv", 33),
)


def qtype_hourly_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per UTC hour with event counts per common type, other, missing and total."""
    events = distinct_events(_events(spark, base_dir), "ts", "qtype")
    codes = [code for _, code in PIVOT_TYPES]
    qtype = F.col("qtype")
    aggs = [F.count(F.when(qtype == code, 1)).alias(name) for name, code in PIVOT_TYPES]
    aggs += [
        F.count(F.when(qtype.isNotNull() & ~qtype.isin(codes), 1)).alias("other"),
        F.count(F.when(qtype.isNull(), 1)).alias("missing"),
        F.count(F.lit(1)).alias("total"),
    ]
    return events.groupBy(utc_hour(F.col("ts")).alias("hour")).agg(*aggs)


def traffic_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct sources by sensor, UTC day and label with every subtotal (cube)."""
    named = _named(spark, base_dir, "sensor_id", "ts", "src_ip")
    keyed = named.select(
        "sensor_id",
        utc_day(F.col("ts")).alias("day"),
        classify_name(F.col("name")).alias("classification"),
        "src_ip",
    )
    # Counted by source first: the cube then expands these counts and not every event.
    keys = ("sensor_id", "day", "classification", "src_ip")
    keyed = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    keyed = spread(keyed, _events(spark, base_dir).count(), *keys)
    level = F.grouping("sensor_id") + F.grouping("day") + F.grouping("classification")
    return keyed.cube("sensor_id", "day", "classification").agg(
        level.cast("int").alias("level"),
        F.sum("n").alias("events"),
        F.count_distinct("src_ip").alias("sources"),
    )


def sensor_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day: events, responses, sources, names, IPv6 and missing sources."""
    named = _named(spark, base_dir, "sensor_id", "ts", "src_ip", "is_response")
    daily = named.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("is_response"), 1)).alias("responses"),
        F.count_distinct("src_ip").alias("sources"),
        F.count_distinct("name").alias("names"),
        F.count(F.when(F.col("src_ip").contains(":"), 1)).alias("ipv6_events"),
        F.count(F.when(F.col("src_ip").isNull(), 1)).alias("no_source"),
    )
    sensors = broadcast_if_small(read_table(spark, base_dir, "sensors").select("sensor_id", "sensor_name"))
    return daily.join(sensors, "sensor_id", "left").select(
        "sensor_id", "day", "sensor_name", "events", "responses", "sources", "names", "ipv6_events", "no_source"
    )


def response_code_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Response events per sensor and response code, with each code's share of the sensor."""
    events = distinct_events(_events(spark, base_dir), "sensor_id", "rcode", "is_response")
    counted = (
        events.where(F.col("is_response"))
        .groupBy("sensor_id", "rcode")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    per_sensor = Window.partitionBy("sensor_id")
    return counted.select(
        "sensor_id",
        "rcode",
        rcode_name(F.col("rcode")).alias("rcode_name"),
        "events",
        (F.col("events") / F.sum("events").over(per_sensor)).alias("share"),
    )


def lower_median_micros(values: DataFrame, keys: list[str], value: str, weight: str = "1") -> DataFrame:
    """Exact lower median (the value at rank ceil(n / 2)) of an integer microsecond column per group.

    Each row counts as often as the SQL expression ``weight`` says.

    No group is sorted whole in one task.  Values are first counted per
    whole second; a running count over a group's seconds (at most one row
    per second of the value range) finds the second holding the median
    and the rank inside it.  Then only that second's values are counted,
    at most one million distinct microseconds per group, and a second
    running count picks the value.
    """
    sec = F.floor(F.col(value) / 1_000_000)
    coarse = values.groupBy(*keys, sec.alias("_sec")).agg(F.sum(F.expr(weight)).alias("_n"))
    order = Window.partitionBy(*keys).orderBy("_sec")
    running = coarse.withColumn("_upto", F.sum("_n").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*keys))
    )
    target = F.ceil(F.col("_total") / 2)
    chosen = running.where((F.col("_upto") - F.col("_n") < target) & (F.col("_upto") >= target)).select(
        *keys, "_sec", (target - (F.col("_upto") - F.col("_n"))).alias("_rank")
    )
    # One row per group; adaptive execution broadcasts it when its measured size is small.
    inside = values.withColumn("_sec", sec).join(chosen, [*keys, "_sec"])
    fine = inside.groupBy(*keys, value, "_rank").agg(F.sum(F.expr(weight)).alias("_n"))
    order2 = Window.partitionBy(*keys).orderBy(value)
    running2 = fine.withColumn("_upto", F.sum("_n").over(order2.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        running2.where(F.col("_upto") >= F.col("_rank"))
        .groupBy(*keys)
        .agg(F.min(value).alias("median"))
    )


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor and UTC day of capture: how late events arrive (received_at minus ts).

    Both the counts and the median come from one stored table of lateness
    counts, so the feed is read and freed of copies once.
    """
    events = distinct_events(_events(spark, base_dir), "sensor_id", "ts", "received_at")
    counts = (
        events.groupBy(
            "sensor_id",
            utc_day(F.col("ts")).alias("day"),
            (F.unix_micros("received_at") - F.unix_micros("ts")).alias("lateness_us"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stored = shared_dir(spark, "late_arrival_report")
    counts.write.parquet(stored)
    counts = spark.read.parquet(stored)
    lateness = F.col("lateness_us") / F.lit(1_000_000.0)
    summary = counts.groupBy("sensor_id", "day").agg(
        F.sum("n").alias("events"),
        F.sum(F.when(lateness > 300, F.col("n")).otherwise(0)).alias("late"),
        F.sum(F.when(lateness > 3600, F.col("n")).otherwise(0)).alias("very_late"),
        F.max(lateness).alias("max_lateness"),
    )
    median = lower_median_micros(counts, ["sensor_id", "day"], "lateness_us", "n")
    return summary.join(median, ["sensor_id", "day"]).select(
        "sensor_id",
        "day",
        "events",
        "late",
        "very_late",
        "max_lateness",
        (F.col("median") / F.lit(1_000_000.0)).alias("median_lateness"),
    )


def event_redelivery_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: rows received, distinct events, redelivered rows, repeated ids, most copies."""
    per_event = (
        _events(spark, base_dir)
        .groupBy("sensor_id", "event_id")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return per_event.groupBy("sensor_id").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_ids"),
        F.max("copies").alias("max_copies"),
    )


# --------------------------------------------------------------------------
# Approximate summaries
# --------------------------------------------------------------------------


def approx_distinct_sources_daily(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct sources per sensor and UTC day by HyperLogLog++ (relative sd ``rsd``)."""
    events = distinct_events(_events(spark, base_dir), "sensor_id", "ts", "src_ip")
    return events.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(
        F.approx_count_distinct("src_ip", rsd).alias("sources_est"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_heavy_hitter_names(spark: SparkSession, base_dir: str, support: float = 0.001) -> DataFrame:
    """Names holding at least ``support`` of all events, with their estimated counts.

    One aggregate gives both the event count and a frequent-items sketch.  The
    sketch tracks enough names to overestimate a count by at most a quarter of
    the threshold, and at most ``1 / support`` names can reach the threshold,
    so none is missed and none below three quarters of it is reported.
    """
    tracked = 2 ** math.ceil(math.log2(16 / support))
    listed = math.ceil(2 / support)
    found = _named(spark, base_dir).agg(
        F.expr(f"approx_top_k(name, {listed}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total")
    )
    names = found.select("total", F.inline("top").alias("name", "freq_est"))
    return names.where(F.col("freq_est") >= support * F.col("total")).select("name", "freq_est")


def approx_name_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of name length per sensor (Greenwald-Khanna sketch)."""
    named = _named(spark, base_dir, "sensor_id").withColumn("len", F.length("name"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return named.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("events"), q.alias("q"), F.max("len").cast("int").alias("max_len")
    ).select(
        "sensor_id",
        "events",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
        "max_len",
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input tables.
# ---------------------------------------------------------------------------

NORMALIZE_QNAME_SQL = f"WITH {EVENTS_CTE} SELECT event_id, name AS query_name FROM e"

CLASSIFY_QUERIES_SQL = f"WITH {EVENTS_CTE} SELECT event_id, name AS query_name, classification FROM c"

QTYPE_LABELS_SQL = f"""
SELECT qtype, {QTYPE_LABEL_SQL.format(code="qtype")} AS label
FROM (SELECT DISTINCT qtype FROM dns_events WHERE qtype IS NOT NULL)
"""

TOP_DOMAINS_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(r AS INTEGER) AS rank, query_name, freq FROM (
  SELECT name AS query_name, count(*) AS freq, row_number() OVER (ORDER BY count(*) DESC, name) AS r
  FROM e WHERE name <> '' GROUP BY name) WHERE r <= 10
"""

TOP_SOURCE_IPS_SQL = f"""
WITH {EVENTS_CTE}
SELECT CAST(r AS INTEGER) AS rank, src_ip, freq FROM (
  SELECT src_ip, count(*) AS freq, row_number() OVER (ORDER BY count(*) DESC, src_ip) AS r
  FROM e WHERE src_ip IS NOT NULL AND src_ip <> '' GROUP BY src_ip) WHERE r <= 10
"""

DAILY_TOP_DOMAINS_SQL = f"""
WITH {EVENTS_CTE}
SELECT day, CAST(r AS INTEGER) AS rank, name, freq FROM (
  SELECT day, name, count(*) AS freq,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, name) AS r
  FROM e WHERE name <> '' GROUP BY day, name) WHERE r <= 10
"""

HOURLY_QUERY_VOLUME_SQL = f"""
WITH {EVENTS_CTE}
SELECT hour, classification, count(*) AS events, count(DISTINCT src_ip) AS sources,
       count(*) FILTER (WHERE is_response) AS responses
FROM c GROUP BY hour, classification
"""

QTYPE_HOURLY_PIVOT_SQL = f"""
WITH {EVENTS_CTE}
SELECT hour,
       {", ".join(f"count(*) FILTER (WHERE qtype = {code}) AS {name}" for name, code in PIVOT_TYPES)},
       count(*) FILTER (WHERE qtype IS NOT NULL AND qtype NOT IN ({", ".join(str(c) for _, c in PIVOT_TYPES)})) AS other,
       count(*) FILTER (WHERE qtype IS NULL) AS missing,
       count(*) AS total
FROM e GROUP BY hour
"""

TRAFFIC_ROLLUP_SQL = f"""
WITH {EVENTS_CTE}
SELECT sensor_id, day, classification,
       CAST(grouping(sensor_id) + grouping(day) + grouping(classification) AS INTEGER) AS level,
       count(*) AS events, count(DISTINCT src_ip) AS sources
FROM c GROUP BY CUBE (sensor_id, day, classification)
"""

SENSOR_DAILY_SUMMARY_SQL = f"""
WITH {EVENTS_CTE},
d AS (
  SELECT sensor_id, day, count(*) AS events, count(*) FILTER (WHERE is_response) AS responses,
         count(DISTINCT src_ip) AS sources, count(DISTINCT name) AS names,
         count(*) FILTER (WHERE contains(src_ip, ':')) AS ipv6_events,
         count(*) FILTER (WHERE src_ip IS NULL) AS no_source
  FROM e GROUP BY sensor_id, day)
SELECT d.sensor_id, d.day, s.sensor_name, events, responses, sources, names, ipv6_events, no_source
FROM d LEFT JOIN sensors s ON s.sensor_id = d.sensor_id
"""

RESPONSE_CODE_DISTRIBUTION_SQL = f"""
WITH {EVENTS_CTE},
r AS (SELECT sensor_id, rcode, count(*) AS events FROM e WHERE is_response GROUP BY sensor_id, rcode)
SELECT sensor_id, rcode, {RCODE_NAME_SQL.format(code="rcode")} AS rcode_name, events,
       events / sum(events) OVER (PARTITION BY sensor_id) AS share
FROM r
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {EVENTS_CTE},
l AS (
  SELECT sensor_id, day, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS lateness FROM e),
o AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, day ORDER BY lateness) AS rn,
         count(*) OVER (PARTITION BY sensor_id, day) AS n
  FROM l)
SELECT sensor_id, day, count(*) AS events, count(*) FILTER (WHERE lateness > 300) AS late,
       count(*) FILTER (WHERE lateness > 3600) AS very_late, max(lateness) AS max_lateness,
       max(lateness) FILTER (WHERE rn = (n + 1) // 2) AS median_lateness
FROM o GROUP BY sensor_id, day
"""

EVENT_REDELIVERY_AUDIT_SQL = """
WITH p AS (SELECT sensor_id, event_id, count(*) AS copies FROM dns_events GROUP BY sensor_id, event_id)
SELECT sensor_id, sum(copies)::BIGINT AS rows, count(*) AS events, (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE copies > 1) AS repeated_ids, max(copies) AS max_copies
FROM p GROUP BY sensor_id
"""
