"""Preparing the event feed for people outside."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import normalize_qname
from darkq.functions.pseudonyms import AddressPseudonyms, pseudonym
from darkq.operators.feed import distinct_events
from darkq.session import shared_dir, ship_package
from darkq.sources.sinks import replace_table
from darkq.sources.tables import read_table, stored_table

# Names below these zones spell out addresses.
ADDRESS_ZONES = ("in-addr.arpa", "ip6.arpa")


def anonymised_release(spark: SparkSession, base_dir: str, secret: str | None = None, out_path: str | None = None) -> DataFrame:
    """The event feed with pseudonyms in place of source and telescope addresses, as a table of its own.

    Networks stay recognisable: addresses of one network get pseudonyms of one
    network, with the same mapping for both columns.  The mapping depends on
    ``secret`` alone; with none given a random one is used and forgotten.  The secret is in
    neither the table nor the query plan.  Names that spell out addresses become NULL.
    """
    ship_package(spark)
    mapping = AddressPseudonyms(secret or secrets.token_hex(32))
    events = distinct_events(read_table(spark, base_dir, "dns_events"), "ts", "src_ip", "dst_ip", "is_response", "rcode", "qname", "qtype")
    name, addresses = F.col("query_name"), F.lit(False)
    for zone in ADDRESS_ZONES:
        addresses = addresses | name.contains(zone)
    release = events.withColumn("query_name", normalize_qname(F.col("qname"))).select(
        "event_id",
        "ts",
        pseudonym(F.col("src_ip"), mapping).alias("src_ip"),
        pseudonym(F.col("dst_ip"), mapping).alias("dst_ip"),
        "is_response",
        "rcode",
        F.when(~addresses, name).alias("query_name"),
        "qtype",
    )
    out_path = out_path or shared_dir(spark, "anonymised_release")
    replace_table(release, out_path)
    return stored_table(spark, out_path)
