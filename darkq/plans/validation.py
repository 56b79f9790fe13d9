"""Quarantine of feed events that fail checks against the sensor table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.net import IPV4_TO_LONG_SQL, cidr_bounds, ipv4_to_long
from darkq.operators.dims import broadcast_if_small
from darkq.session import shared_dir
from darkq.sources.tables import read_table

# Checks in the order they are applied; an event gets the first that fails.
REASONS = ("unknown_sensor", "sensor_inactive", "dst_outside_prefix", "no_source", "no_name", "no_type")


def check_events(events: DataFrame, sensors: DataFrame) -> DataFrame:
    """Distinct events with ``reason``: the first failed check, NULL when all pass."""
    first, last = cidr_bounds(F.col("prefix"))
    dims = broadcast_if_small(
        sensors.select(
            "sensor_id",
            F.lit(True).alias("_known"),
            "started_at",
            "retired_at",
            first.alias("_lo"),
            last.alias("_hi"),
        )
    )
    joined = events.distinct().join(dims, "sensor_id", "left")
    dst = ipv4_to_long(F.col("dst_ip"))
    inactive = (F.col("ts") < F.col("started_at")) | (
        F.col("retired_at").isNotNull() & (F.col("ts") >= F.col("retired_at"))
    )
    outside = ~F.coalesce((dst >= F.col("_lo")) & (dst <= F.col("_hi")), F.lit(False))
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_sensor"))
        .when(F.coalesce(inactive, F.lit(True)), F.lit("sensor_inactive"))
        .when(outside, F.lit("dst_outside_prefix"))
        .when(F.col("src_ip").isNull() | (F.col("src_ip") == ""), F.lit("no_source"))
        .when(F.col("qname").isNull(), F.lit("no_name"))
        .when(F.col("qtype").isNull(), F.lit("no_type"))
    )
    return joined.withColumn("reason", reason).drop("_known", "started_at", "retired_at", "_lo", "_hi")


def event_feed_validation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Events failing a check, with the reason; quarantined and passing rows are stored apart."""
    out_dir = (out_dir or shared_dir(spark, "event_feed_validation")).rstrip("/")
    checked = check_events(read_table(spark, base_dir, "dns_events"), read_table(spark, base_dir, "sensors"))
    # One write, partitioned by reason: each reason is its own quarantine
    # folder and the NULL partition holds the rows that pass to ingest.
    checked.write.mode("overwrite").partitionBy("reason").parquet(f"{out_dir}/checked")
    stored = spark.read.parquet(f"{out_dir}/checked")
    return stored.where(F.col("reason").isNotNull()).select("event_id", "sensor_id", "reason")


def passed_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """Events of a validation run that passed every check (partition pruned read)."""
    stored = spark.read.parquet(f"{out_dir.rstrip('/')}/checked")
    return stored.where(F.col("reason").isNull()).drop("reason")


# The same result stated in SQL (DuckDB dialect) over dns_events and sensors.
EVENT_FEED_VALIDATION_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM dns_events),
s AS (
  SELECT *, {IPV4_TO_LONG_SQL.format(col="split_part(prefix, '/', 1)")} AS base,
         CASE WHEN contains(prefix, '/') AND regexp_full_match(split_part(prefix, '/', 2), '(3[0-2]|[12]?[0-9])')
              THEN CAST(split_part(prefix, '/', 2) AS INTEGER) END AS plen
  FROM sensors),
b AS (
  SELECT sensor_id, started_at, retired_at,
         CASE WHEN base % (1::BIGINT << (32 - plen)) = 0 THEN base END AS lo,
         CASE WHEN base % (1::BIGINT << (32 - plen)) = 0 THEN base + (1::BIGINT << (32 - plen)) - 1 END AS hi
  FROM s),
j AS (
  SELECT e.event_id, e.sensor_id,
    CASE WHEN b.sensor_id IS NULL THEN 'unknown_sensor'
         WHEN coalesce(e.ts < b.started_at OR (b.retired_at IS NOT NULL AND e.ts >= b.retired_at), true)
           THEN 'sensor_inactive'
         WHEN NOT coalesce({IPV4_TO_LONG_SQL.format(col="e.dst_ip")} BETWEEN b.lo AND b.hi, false)
           THEN 'dst_outside_prefix'
         WHEN e.src_ip IS NULL OR e.src_ip = '' THEN 'no_source'
         WHEN e.qname IS NULL THEN 'no_name'
         WHEN e.qtype IS NULL THEN 'no_type' END AS reason
  FROM e LEFT JOIN b ON b.sensor_id = e.sensor_id)
SELECT event_id, sensor_id, reason FROM j WHERE reason IS NOT NULL
"""
