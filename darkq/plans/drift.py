"""Days on which a source does not behave as its analyst label says."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.functions.names import classify_name
from darkq.operators.dims import broadcast_if_small
from darkq.operators.feed import distinct_events, utc_day, utc_hour, with_name
from darkq.plans.labels import current_labels
from darkq.plans.learning import save_json
from darkq.session import checkpoint_root, shared_dir
from darkq.sources.tables import read_table

# Sources are dealt to so many groups; each is judged by a model of the others.
GROUPS = 4

# Question types whose shares tell roles apart: addresses, ANY, TXT and PTR.
_TYPES = (1, 28, 255, 16, 12)
_CHAOS = 3


def day_behaviour(events: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per source and day of distinct events: n, and features whose names are returned too."""
    spread = {name: F.log1p(F.count_distinct(column)) for name, column in {
        "names": F.col("name"), "types": F.col("qtype"), "targets": F.col("dst_ip"), "sensors": F.col("sensor_id"), "hours": utc_hour(F.col("ts"))
    }.items()}
    conditions = {
        "responses": F.col("is_response"),
        **{f"type_{code}": F.col("qtype") == code for code in _TYPES},
        "chaos": F.col("qclass") == _CHAOS,
        "from_port_53": F.col("src_port") == 53,
        "tcp": F.col("transport") == "tcp",
        "known_services": classify_name(F.col("name")) == "benign",
    }
    shares = {name: F.avg(F.coalesce(condition, F.lit(False)).cast("double")) for name, condition in conditions.items()}
    features = {"volume": F.log1p(F.count("*")), **spread, **shares, "name_length": F.avg(F.length("name"))}
    days = events.groupBy("src_ip", utc_day(F.col("ts")).alias("day"))
    return days.agg(F.count("*").alias("n"), *[column.cast("double").alias(name) for name, column in features.items()]), list(features)


def source_role_drift(spark: SparkSession, base_dir: str, out_dir: str | None = None, trees: int = 30, seed: int = 17) -> DataFrame:
    """Per labelled source and day with events, its label and the role that its behaviour that day suggests.

    A source's own labels never shape its predictions: sources are dealt to groups by a
    hash of the address, and a group's days are judged by a random forest that learned
    from the other groups.  ``drifted`` marks the days to look at.  The share of
    agreeing days is written to ``agreement.json`` under ``out_dir``.
    """
    out_dir = (out_dir or shared_dir(spark, "source_role_drift")).rstrip("/")
    checkpoint_root(spark)
    labels = current_labels(read_table(spark, base_dir, "source_labels")).select("src_ip", "label").checkpoint()
    events = read_table(spark, base_dir, "dns_events").join(broadcast_if_small(labels), "src_ip", "left_semi")
    columns = ["src_ip", "ts", "qname", "qtype", "qclass", "dst_ip", "sensor_id", "is_response", "src_port", "transport"]
    days, features = day_behaviour(with_name(distinct_events(events, *columns)))
    group = F.pmod(F.xxhash64("src_ip"), F.lit(GROUPS)).cast("int").alias("group")
    # Rows in a fixed order, so that the forests draw the same ones on every run.
    days = days.join(labels, "src_ip").select("*", group).repartition(8, "src_ip").sortWithinPartitions("src_ip", "day").checkpoint()

    def judged(number: int) -> DataFrame:
        own, others = days.where(F.col("group") == number), days.where(F.col("group") != number)
        if others.isEmpty():
            return own.withColumn("predicted", F.lit(None).cast("string"))
        indexer = StringIndexer(inputCol="label", outputCol="target", stringOrderType="alphabetAsc").fit(others)
        stages = [
            VectorAssembler(inputCols=features, outputCol="features"),
            RandomForestClassifier(labelCol="target", featuresCol="features", numTrees=trees, maxDepth=8, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
        return Pipeline(stages=stages).fit(indexer.transform(others)).transform(own)

    found = reduce(DataFrame.unionByName, [judged(number).select("src_ip", "day", "label", "predicted", "n") for number in range(GROUPS)])
    found = found.select("src_ip", "day", "label", "predicted", (~F.col("predicted").eqNullSafe(F.col("label"))).alias("drifted"), F.col("n").alias("events")).checkpoint()
    agreeing = found.agg(F.avg((~F.col("drifted")).cast("double")).alias("share"), F.count("*").alias("days")).first()
    save_json(spark, f"{out_dir}/agreement.json", {"agreeing_share": agreeing["share"], "days": agreeing["days"]})
    return found
