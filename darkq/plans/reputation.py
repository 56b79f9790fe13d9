"""Rating names and sources by the analyst labels of the sources around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import normalize_qname
from darkq.plans.labels import current_labels
from darkq.session import checkpoint_root, shared_dir
from darkq.sources.tables import read_table

# One label in eight is wrong, so a label says as much and no more.
SCANNER_PRIOR, OTHER_PRIOR, NO_PRIOR = 0.875, 0.125, 0.5
# Scores are at most twice as far from the solution as the rules are from being fulfilled; all are at least 0.125.
LARGEST_GAP = 2e-8


def spread_scores(links: DataFrame, priors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(name, score) and (source, score) that fulfil both rules at once, to a relative 1e-6.

    A name's score is the mean score of its sources.  A source's score is half its
    prior plus half the mean score of its names.  ``links`` has distinct pairs of
    source and name, ``priors`` has source and prior for every linked source.

    A round is two aggregations of the links; means are summed in each task
    first, so a source with a third of all links is no burden.  Where applying the
    rules again and again would halve the error each time, Chebyshev's method
    divides it by almost six: the matrix of the equations has eigenvalues from 0.5 to 1.
    """
    sources = priors.select("source", "prior", F.col("prior").alias("score"), F.lit(0.0).alias("step"))
    keep, add, ratio = 0.0, 4 / 3, 1 / 3
    while True:
        names = links.join(sources.select("source", "score"), "source").groupBy("name").agg(F.avg("score").alias("score"))
        near = links.join(names, "name").groupBy("source").agg(F.avg("score").alias("near"))
        gap = (F.col("prior") + F.col("near")) / 2 - F.col("score")
        sources = sources.join(near, "source").select("source", "prior", "score", "step", gap.alias("gap")).checkpoint()
        if (sources.agg(F.max(F.abs("gap"))).first()[0] or 0.0) <= LARGEST_GAP:
            break
        step = keep * F.col("step") + add * F.col("gap")
        sources = sources.select("source", "prior", (F.col("score") + step).alias("score"), step.alias("step"))
        following = 1 / (6 - ratio)
        keep, add, ratio = following * ratio, 8 * following, following
    sources = sources.select("source", "score")
    return links.join(sources, "source").groupBy("name").agg(F.avg("score").alias("score")), sources


def name_reputation(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score each queried name from 0.125 (asked for by harmless sources) to 0.875 (by scanners).

    Labels spread through the network of sources and the names they ask for, so
    that names and sources far from any label are rated too.  ``sources`` counts
    a name's sources, ``labelled`` those with a label.  The scores of the sources
    are written to ``sources.parquet`` under ``out_dir``.
    """
    out_dir = (out_dir or shared_dir(spark, "name_reputation")).rstrip("/")
    checkpoint_root(spark)
    events = read_table(spark, base_dir, "dns_events").where("src_ip is not null").select("src_ip", "qname").distinct()
    links = events.select("src_ip", normalize_qname(F.col("qname")).alias("name")).where("name != ''").distinct().checkpoint()
    label = F.col("label")
    prior = F.when(label == "scanner", SCANNER_PRIOR).when(label.isNotNull(), OTHER_PRIOR).otherwise(NO_PRIOR)
    known = current_labels(read_table(spark, base_dir, "source_labels")).select("src_ip", "label")
    # Numbers stand for addresses and names, so that the rounds move no texts.
    number = F.monotonically_increasing_id()
    priors = links.select("src_ip").distinct().join(known, "src_ip", "left").select("src_ip", prior.alias("prior"), label.isNotNull().alias("labelled"))
    priors = priors.withColumn("source", number).checkpoint()
    texts = links.select(F.col("name").alias("text")).distinct().withColumn("name", number).checkpoint()
    links = links.withColumnRenamed("name", "text").join(priors, "src_ip").join(texts, "text").select("source", "name", "labelled").checkpoint()
    names, sources = spread_scores(links.select("source", "name"), priors.select("source", "prior"))
    sources.join(priors, "source").select("src_ip", "score").write.mode("overwrite").parquet(f"{out_dir}/sources.parquet")
    counts = links.groupBy("name").agg(F.count("*").alias("sources"), F.count_if("labelled").alias("labelled"))
    return names.join(counts, "name").join(texts, "name").select(F.col("text").alias("name"), "score", "sources", "labelled")
