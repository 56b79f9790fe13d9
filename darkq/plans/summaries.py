"""Small stored summaries that answer how many sources any sensors saw over any days."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators.feed import distinct_events, utc_day
from darkq.session import shared_dir
from darkq.sources.tables import read_table

# A summary has at most 2**SKETCH_BITS bytes; its estimate is off by about 0.8 %, once in three times by more.
SKETCH_BITS = 14
_SUMMARIES = "sensor_id bigint, sources binary, events bigint, day date"


def store_summaries(events: DataFrame, path: str) -> None:
    """Store one summary per sensor and UTC day of ``events``, which hold all events of their days.

    Only the summaries of those days are written again.
    """
    days = distinct_events(events, "sensor_id", "src_ip", "ts").groupBy("sensor_id", utc_day(F.col("ts")).alias("day"))
    found = days.agg(F.hll_sketch_agg("src_ip", F.lit(SKETCH_BITS)).alias("sources"), F.count("*").alias("events"))
    found.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """(sensor_id, sources, events, day) as stored."""
    return spark.read.schema(_SUMMARIES).parquet(path)


def count_sources(summaries: DataFrame, *by: str) -> DataFrame:
    """Estimated distinct sources and exact events of the given summaries together, or per group.

    Filter the summaries to any days and any sensors first.
    """
    sources = F.hll_sketch_estimate(F.hll_union_agg("sources", F.lit(False))).alias("sources_est")
    return summaries.groupBy(*by).agg(sources, F.sum("events").alias("events"))


def distinct_sources_any_range(
    spark: SparkSession, base_dir: str, days: Iterable[int] = (1, 7, 30), path: str | None = None
) -> DataFrame:
    """Sources and events of ranges of days that end with each day with events, per sensor and over all (NULL)."""
    path = path or shared_dir(spark, "source_summaries")
    store_summaries(read_table(spark, base_dir, "dns_events"), path)
    summaries = read_summaries(spark, path)
    ends = summaries.select(F.col("day").alias("last_day")).distinct()
    lengths = F.explode(F.array(*map(F.lit, days))).alias("days")
    # A day takes part in the ranges that end on it or up to days - 1 later.
    spread = summaries.select("*", lengths).withColumn("last_day", F.explode(F.expr("sequence(day, date_add(day, days - 1))")))
    ranges = spread.join(F.broadcast(ends), "last_day", "left_semi")
    each = count_sources(ranges, "last_day", "days", "sensor_id")
    whole = count_sources(ranges, "last_day", "days").withColumn("sensor_id", F.lit(None).cast("long"))
    return each.unionByName(whole).select("last_day", "days", "sensor_id", "sources_est", "events")
