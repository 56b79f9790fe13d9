"""Source networks of any size that send much of the traffic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.net import ipv4_to_long, long_to_ipv4
from darkq.operators.feed import distinct_events
from darkq.session import checkpoint_root
from darkq.sources.tables import read_table

_NETWORKS = "network string, events bigint, own_events bigint, sources bigint"


def busy_networks(addresses: DataFrame, least: int) -> DataFrame:
    """(length, first, events, sources) of all networks with at least ``least`` events.

    ``addresses`` has ip, an integer, and its events.  A busy network lies in busy
    networks only.  So addresses are first summed to the /16 networks, of which
    there are at most 65,536, and only those inside busy ones are looked at closer.
    """

    def totals(rows: DataFrame, shortest: int, longest: int) -> DataFrame:
        listed = rows.select("ip", "events", "sources", F.explode(F.sequence(F.lit(shortest), F.lit(longest))).alias("length"))
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), 32 - F.col("length"))
        summed = listed.groupBy("length", (F.col("ip") - F.pmod("ip", size)).alias("first"))
        return summed.agg(F.sum("events").alias("events"), F.sum("sources").alias("sources")).where(F.col("events") >= least)

    block = F.col("ip") - F.pmod("ip", F.lit(1 << 16))
    blocks = addresses.groupBy(block.alias("ip")).agg(F.sum("events").alias("events"), F.count("*").alias("sources")).checkpoint()
    # At most total / least blocks are busy, whatever the size of the feed.
    busy = F.broadcast(blocks.where(F.col("events") >= least).select(F.col("ip").alias("block")))
    inside = addresses.withColumn("block", block).join(busy, "block", "left_semi").withColumn("sources", F.lit(1).cast("bigint"))
    return totals(blocks, 0, 16).unionByName(totals(inside, 17, 32))


def heavy_source_networks(spark: SparkSession, base_dir: str, min_percent: float = 1) -> DataFrame:
    """Networks that send ``min_percent`` of all IPv4 events beyond what reported networks inside them send.

    Networks are reported from /32 to /0.  ``own_events`` are the events of
    addresses in no reported network inside, and each event is in those of at most
    one network.  At most 3,300 / ``min_percent`` networks have enough events to be
    considered, so that last step is done on the Spark driver.
    """
    if min_percent <= 0:
        raise ValueError(f"min_percent must be above zero, got {min_percent}")
    checkpoint_root(spark)
    events = distinct_events(read_table(spark, base_dir, "dns_events"), "src_ip")
    sent = events.where(F.col("src_ip").isNotNull()).groupBy("src_ip").agg(F.count("*").alias("events"))
    addresses = sent.select(ipv4_to_long(F.col("src_ip")).alias("ip"), "events").where("ip is not null").checkpoint()
    total = addresses.agg(F.sum("events")).first()[0]
    if not total:
        return spark.createDataFrame([], _NETWORKS)
    least = -(-Fraction(str(min_percent)) * total // 100)
    covered: dict[tuple[int, int], int] = {}
    found = []
    for row in sorted(busy_networks(addresses, int(max(least, 1))).collect(), reverse=True):
        inside = covered.get((row.length, row.first), 0)
        reported = row.events - inside >= least
        if reported:
            found.append((row.first, row.length, row.events, row.events - inside, row.sources))
        if row.length:
            around = row.length - 1, row.first >> (33 - row.length) << (33 - row.length)
            covered[around] = covered.get(around, 0) + (row.events if reported else inside)
    rows = spark.createDataFrame(found, "first bigint, length int, events bigint, own_events bigint, sources bigint")
    return rows.select(F.concat_ws("/", long_to_ipv4(F.col("first")), "length").alias("network"), "events", "own_events", "sources")
