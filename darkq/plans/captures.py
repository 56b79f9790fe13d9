"""Jobs over captured packets: decoding, filtering, counting and manifest checks.

The frame table holds one row per capture record (file, record_offset,
timestamp, link_type, orig_len, frame); ``capture_files`` is the delivery
manifest.  Decoding is pure Spark SQL (see ``darkq.operators.decode``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darkq.operators.decode import decode_frames
from darkq.operators.questions import spread
from darkq.sources.tables import read_table

DELIVERY_ATTRIBUTES = ("format", "byte_order", "ts_resolution", "link_type", "snaplen", "size_bytes")


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "capture_frames")


def decoded_frames(frames: DataFrame) -> DataFrame:
    """Frames with their decode outcome, spread over the cluster first."""
    return decode_frames(spread(frames))


def packet_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each frame's DNS status, source address, raw first question name, type and time."""
    return decoded_frames(_frames(spark, base_dir)).select(
        "file", "record_offset", "timestamp", "status", "src_ip", "raw_name", "query_type"
    )


def dns_packet_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frames holding a DNS message with a question ('ok' or 'malformed'), unchanged."""
    decoded = decoded_frames(_frames(spark, base_dir))
    return decoded.where(F.col("status").isin("ok", "malformed")).select(
        "file", "record_offset", "timestamp", "link_type", "orig_len", "frame"
    )


def malformed_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    """DNS frames whose first question cannot be extracted, kept aside instead of failing."""
    decoded = decoded_frames(_frames(spark, base_dir))
    return decoded.where(F.col("status") == "malformed").select(
        "file", "record_offset", "timestamp", "orig_len", F.length("frame").cast("int").alias("captured")
    )


def packet_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """All packets read, those that became question rows, and the rest."""
    decoded = decoded_frames(_frames(spark, base_dir))
    counts = decoded.agg(
        F.count(F.lit(1)).alias("packets"), F.count(F.when(F.col("status") == "ok", 1)).alias("dns_rows")
    )
    return counts.select("packets", "dns_rows", (F.col("packets") - F.col("dns_rows")).alias("dropped"))


def first_deliveries(manifest: DataFrame) -> DataFrame:
    """One manifest row per file: its earliest delivery (ties by the other attributes)."""
    order = Window.partitionBy("file").orderBy("received_at", *DELIVERY_ATTRIBUTES, "sensor_id")
    return manifest.withColumn("_n", F.row_number().over(order)).where(F.col("_n") == 1).drop("_n")


def capture_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listed capture file: packets read and how many were ok, not DNS, without question, malformed."""
    manifest = first_deliveries(read_table(spark, base_dir, "capture_files")).select(
        "file", "sensor_id", "format", "received_at"
    )
    decoded = decoded_frames(_frames(spark, base_dir))
    status = F.col("status")
    per_file = decoded.groupBy("file").agg(
        F.count(F.lit(1)).alias("packets"),
        F.count(F.when(status == "ok", 1)).alias("ok"),
        F.count(F.when(status == "not_dns", 1)).alias("not_dns"),
        F.count(F.when(status == "no_question", 1)).alias("no_question"),
        F.count(F.when(status == "malformed", 1)).alias("malformed"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    joined = manifest.join(per_file, "file", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return joined.select(
        "file",
        "sensor_id",
        "format",
        "received_at",
        *[zero(c) for c in ("packets", "ok", "not_dns", "no_question", "malformed")],
        "first_ts",
        "last_ts",
    )


def capture_manifest_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files missing from the records, unlisted, with a different link type or delivered twice."""
    manifest = read_table(spark, base_dir, "capture_files")
    frames = _frames(spark, base_dir)
    listed = manifest.groupBy("file").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.struct(*DELIVERY_ATTRIBUTES)).alias("variants"),
    )
    first = first_deliveries(manifest).select("file", F.col("link_type").alias("listed_link_type"))
    records = frames.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"), F.collect_set("link_type").alias("link_types")
    )
    joined = listed.join(first, "file", "left").join(records, "file", "full_outer")
    deliveries = F.coalesce(F.col("deliveries"), F.lit(0)).cast("bigint")
    nrecords = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    problems = F.array_compact(
        F.array(
            F.when(F.col("deliveries").isNotNull() & F.col("records").isNull(), F.lit("no_records")),
            F.when(F.col("deliveries").isNull() & F.col("records").isNotNull(), F.lit("unlisted")),
            F.when(
                F.col("deliveries").isNotNull()
                & F.exists("link_types", lambda lt: lt != F.col("listed_link_type")),
                F.lit("link_type_mismatch"),
            ),
            F.when((F.col("deliveries") > 1) & (F.col("variants") > 1), F.lit("conflicting_delivery")),
            F.when((F.col("deliveries") > 1) & (F.col("variants") == 1), F.lit("redelivered")),
        )
    )
    return joined.select(
        "file", F.explode(problems).alias("problem"), deliveries.alias("deliveries"), nrecords.alias("records")
    )
