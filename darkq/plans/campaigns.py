"""Campaigns: connected groups of sources that asked for the same rare names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators.feed import distinct_events, with_name
from darkq.session import checkpoint_root
from darkq.sources.tables import read_table


def linking_edges(events: DataFrame, max_sources: int = 20) -> DataFrame:
    """(src_ip, name) pairs of names asked by 2..max_sources distinct sources."""
    pairs = events.where((F.col("name") != "") & F.col("src_ip").isNotNull()).select("src_ip", "name").distinct()
    rare = (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .where((F.col("n") >= 2) & (F.col("n") <= max_sources))
        .select("name")
    )
    return pairs.join(rare, "name", "left_semi")


def connected_components(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Label each source with the lowest source of its component in the source-name graph.

    Parent-pointer rounds in the manner of Shiloach and Vishkin (the FastSV
    variant): every source points at a source of its component, initially
    itself.  Each round computes every source's grandparent (the pointer of
    its pointer), and for every source the lowest grandparent among the
    sources sharing a name with it.  That value then lowers the source's
    own pointer (aggressive hooking), the pointer of its parent (hooking
    the parent's whole tree at once), and the source's pointer is also
    lowered to its grandparent (shortcutting).  Trees merge and flatten
    together, so a long chain settles in a number of rounds near the
    logarithm of its length, not its length.  It stops when no pointer
    changes, and then every pointer is its component's lowest source.

    Every round reads the edges twice, so pass them materialised (as
    ``campaign_components`` does with a checkpoint).  The pointers are
    checkpointed every round so the lineage stays short.  A name links at most ``max_sources`` sources, so no name
    is a hot key; a parent shared by many sources is a hot key only in
    aggregates, which combine map-side, and in the grandparent join, which
    adaptive skew-join handling splits.
    """
    parent = edges.select("src_ip").distinct().withColumn("component", F.col("src_ip")).checkpoint()
    for _ in range(max_rounds):
        lookup = parent.select(F.col("src_ip").alias("_p"), F.col("component").alias("_gp"))
        with_gp = parent.join(lookup, parent["component"] == lookup["_p"], "left").select(
            "src_ip", "component", F.coalesce("_gp", "component").alias("gp")
        )
        name_min = edges.join(with_gp.select("src_ip", "gp"), "src_ip").groupBy("name").agg(
            F.min("gp").alias("name_gp")
        )
        near = edges.join(name_min, "name").groupBy("src_ip").agg(F.min("name_gp").alias("near"))
        stepped = with_gp.join(near, "src_ip", "left").select(
            "src_ip", "component", "gp", F.coalesce("near", "gp").alias("near")
        )
        # Hooking: a parent takes the lowest value found by any of its children.
        hooks = stepped.groupBy(F.col("component").alias("_node")).agg(F.min("near").alias("_hook"))
        updated = (
            stepped.join(hooks, stepped["src_ip"] == hooks["_node"], "left")
            .select(
                "src_ip",
                F.least("component", "gp", "near", F.coalesce("_hook", "component")).alias("component"),
                F.col("component").alias("_before"),
            )
            .checkpoint()
        )
        changed = updated.where(F.col("component") != F.col("_before")).limit(1).count()
        parent = updated.drop("_before")
        if changed == 0:
            return parent
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def campaign_components(spark: SparkSession, base_dir: str, max_sources: int = 20) -> DataFrame:
    """Sources in campaigns of at least two sources, with component, size and linking names."""
    events = with_name(distinct_events(read_table(spark, base_dir, "dns_events"), "src_ip", "qname"))
    checkpoint_root(spark)
    edges = linking_edges(events, max_sources).checkpoint()
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    names = edges.groupBy("src_ip").agg(F.count(F.lit(1)).alias("names"))
    return (
        components.join(sizes, "component")
        .join(names, "src_ip")
        .where(F.col("size") >= 2)
        .select("src_ip", "component", "size", "names")
    )
