"""Daily frequency reports that are revised when late events arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.functions.names import CLASSIFY_SQL, QTYPE_LABEL_SQL, classify_name, normalize_qname, qtype_label
from darkq.operators.feed import distinct_events, utc_day
from darkq.plans.sql_common import EVENTS_CTE
from darkq.session import path_exists, shared_dir
from darkq.sources.sinks import write_once
from darkq.sources.tables import read_table

REPORTS_SCHEMA = "report string, rank int, key string, freq bigint, editions bigint, day date"
_COUNTS_SCHEMA = "day date, report string, code int, key string, n bigint, delivery string"


def _counts(events: DataFrame) -> DataFrame:
    """(day, report, code, key, n): how often each key of each report occurs on each day of capture."""
    rows = distinct_events(events, "src_ip", "qname", "qtype", "ts").select(
        utc_day(F.col("ts")).alias("day"), "src_ip", normalize_qname(F.col("qname")).alias("name"), F.col("qtype").cast("int").alias("qtype")
    )
    no_code = F.lit(None).cast("int")
    entries = [
        ("top_domains", no_code, F.col("name"), F.col("name") != ""),
        ("top_ips", no_code, F.col("src_ip"), F.col("src_ip") != ""),
        ("query_types", F.col("qtype"), qtype_label(F.col("qtype")), F.col("qtype").isNotNull()),
        ("classification_stats", no_code, classify_name(F.col("name")), F.lit(True)),
    ]
    structs = [F.struct(F.lit(report).alias("report"), code.alias("code"), key.alias("key"), valid.alias("valid")) for report, code, key, valid in entries]
    return rows.select("day", F.inline(F.array(*structs))).where("valid").groupBy("day", "report", "code", "key").agg(F.count("*").alias("n"))


def _reports(counts: DataFrame, top_n: int) -> DataFrame:
    """The reports of each day from the counts of its deliveries."""
    editions = counts.groupBy("day").agg(F.count_distinct("delivery").alias("editions"))
    total = counts.groupBy("day", "report", "code", "key").agg(F.sum("n").alias("freq"))
    rank = F.row_number().over(Window.partitionBy("day", "report").orderBy(F.desc("freq"), "code", "key"))
    # The limit stands by itself, so that Spark keeps no more than top_n rows a task before it ranks.
    listed = total.where(F.col("report").isin("top_domains", "top_ips")).withColumn("rank", rank).where(F.col("rank") <= top_n)
    whole = total.where(~F.col("report").isin("top_domains", "top_ips")).withColumn("rank", rank)
    return listed.unionByName(whole).join(F.broadcast(editions), "day").select("report", "rank", "key", "freq", "editions", "day")


def deliver_events(events: DataFrame, delivery: dt.date, out_dir: str, top_n: int = 10) -> bool:
    """Take in the events that arrived on one date and revise the reports of their days of capture.

    Three things lie under ``out_dir``: ``counts`` with the counts that each
    delivery brought, ``reports`` with the reports by day, and ``done`` with a mark
    for each finished delivery.  Counts appear whole or not at all, and only the days that
    they touch are written again, from the counts of all deliveries.  So a delivery that
    broke off is made up for when it is repeated, and one that is done changes
    nothing any more.  Returns whether there was anything to do.
    """
    spark, out_dir = events.sparkSession, out_dir.rstrip("/")
    if path_exists(spark, f"{out_dir}/done/delivery={delivery}"):
        return False
    own = f"{out_dir}/counts/delivery={delivery}"
    write_once(_counts(events), own)
    days = [row.day for row in spark.read.parquet(own).select("day").distinct().collect()]
    counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{out_dir}/counts").where(F.col("day").isin(days))
    writer = _reports(counts, top_n).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(f"{out_dir}/reports")
    write_once(spark.createDataFrame([(day,) for day in days], "day date").coalesce(1), f"{out_dir}/done/delivery={delivery}")
    return True


def report_editions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The reports of all days as they stand, with the number of deliveries that each day's events came in."""
    found = spark.read.schema(REPORTS_SCHEMA).parquet(f"{out_dir.rstrip('/')}/reports")
    return found.select("day", "report", "rank", "key", "freq", "editions")


def daily_report_editions(spark: SparkSession, base_dir: str, out_dir: str | None = None, top_n: int = 10) -> DataFrame:
    """Deliver the event feed date by date of arrival, and return the reports of every day of capture."""
    out_dir = out_dir or shared_dir(spark, "daily_report_editions")
    events = read_table(spark, base_dir, "dns_events")
    dates = sorted(row.date for row in events.select(utc_day(F.col("received_at")).alias("date")).distinct().collect())
    for date in dates:
        start = dt.datetime.combine(date, dt.time(), dt.timezone.utc)
        arrived = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1)))
        deliver_events(events.where(arrived), date, out_dir, top_n)
    if not dates:
        return spark.createDataFrame([], REPORTS_SCHEMA).select("day", "report", "rank", "key", "freq", "editions")
    return report_editions(spark, out_dir)


# The same result stated in SQL (DuckDB dialect) over the table ``dns_events``.
DAILY_REPORT_EDITIONS_SQL = f"""
WITH {EVENTS_CTE},
ed AS (SELECT day, count(DISTINCT epoch_us(received_at) // 86400000000) AS editions FROM e GROUP BY day),
n AS (
  SELECT day, 'top_domains' AS report, NULL AS code, name AS key, count(*) AS freq FROM e WHERE name <> '' GROUP BY day, name
  UNION ALL SELECT day, 'top_ips', NULL, src_ip, count(*) FROM e WHERE src_ip <> '' GROUP BY day, src_ip
  UNION ALL SELECT day, 'query_types', qtype, {QTYPE_LABEL_SQL.format(code="qtype")}, count(*) FROM e WHERE qtype IS NOT NULL GROUP BY day, qtype
  UNION ALL SELECT day, 'classification_stats', NULL, {CLASSIFY_SQL.format(name="name")}, count(*) FROM e GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day, report ORDER BY freq DESC, code, key) AS rank FROM n)
SELECT day, report, CAST(rank AS INTEGER) AS rank, key, freq, editions FROM r JOIN ed USING (day)
WHERE rank <= 10 OR report IN ('query_types', 'classification_stats')
"""
