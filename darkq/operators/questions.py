"""From decoded packets to rows of the question table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkq.functions.names import classify_name, normalize_qname


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    Decoding costs far more than reading, so a small input held in a few
    Parquet row groups is spread before the decode; large inputs already
    have many splits and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def questions_from_decoded(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Question rows from decoded frames: only status 'ok', name normalised and labelled."""
    ok = decoded.where(F.col("status") == "ok")
    name = normalize_qname(F.col("raw_name"))
    return ok.select(
        *[F.col(c) for c in keep],
        F.col("src_ip"),
        name.alias("query_name"),
        F.col("query_type").cast("int").alias("query_type"),
        F.col("timestamp").cast("double").alias("timestamp"),
        classify_name(name).alias("classification"),
    )
