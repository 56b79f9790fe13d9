"""Learned jobs: source clustering, role classification and machine-generated name scoring.

Features come from the per-source behaviour profile.  Training and scoring
run as Spark jobs (Spark ML estimators and DataFrame expressions); only
model parameters of bounded size (k centres, forest trees, a bigram table
over the character set) reach the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darkq.operators.dims import broadcast_if_small
from darkq.operators.feed import distinct_events, with_name
from darkq.plans.behaviour import source_profile
from darkq.plans.labels import current_labels
from darkq.session import checkpoint_root, shared_dir
from darkq.sources.tables import read_table

COUNT_FEATURES = ("events", "names", "qtypes", "targets", "sensors", "active_hours")
SHARE_FEATURES = ("response_share", "any_share", "mdns_share", "tcp_share", "mean_name_len")
FEATURES = COUNT_FEATURES + SHARE_FEATURES


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return source_profile(spark, base_dir)


def standardised_features(profile: DataFrame) -> DataFrame:
    """log(1 + x) for counts, then each feature to mean 0 and population sd 1 (sd 0 gives 0)."""
    raw = profile.select(
        "src_ip",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in COUNT_FEATURES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SHARE_FEATURES],
    )
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    cols = []
    for c in FEATURES:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        cols.append(((F.col(c) - mean) / sd).alias(c) if sd > 0 else F.lit(0.0).alias(c))
    return raw.select("src_ip", F.array(*cols).alias("x"))


def _assign(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Nearest centre of each point (ties to the lowest index) and its squared distance.

    Where the points have a cluster already, ``excess`` tells how much farther its centre is.
    """
    dists = [
        F.aggregate(
            F.zip_with(F.col("x"), F.array(*[F.lit(v) for v in centre]), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
        for centre in centres
    ]
    found = points.withColumn("_dists", F.array(*dists)).withColumn("_dist", F.array_min("_dists"))
    nearest = (F.array_position("_dists", F.col("_dist")) - 1).cast("int")
    columns = ["src_ip", "x", nearest.alias("cluster"), F.col("_dist").alias("dist")]
    if "cluster" in points.columns:
        columns.append((F.get("_dists", F.col("cluster")) - F.col("_dist")).alias("excess"))
    return found.select(*columns)


def settled_clusters(points: DataFrame, centres: list[list[float]], tolerance: float = 1e-6) -> DataFrame:
    """Lloyd rounds from the given centres until no other cluster's mean is nearer to a point than its own.

    Squared distances are compared, with ``tolerance``.  Every round lowers the
    sum of squared distances, so the rounds end, and there is no limit to
    them.  Emptied clusters are re-seeded with the distinct points farthest
    from their centres, one each; there must be as many distinct points as centres.

    Each round checkpoints the assignment and the excess of every point's
    distance over the least, so a settled round needs no join to be recognised.
    """
    assigned = _assign(points, centres).checkpoint()
    while True:
        means = (
            assigned.select("cluster", F.posexplode("x").alias("j", "v"))
            .groupBy("cluster", "j")
            .agg(F.avg("v").alias("m"))
            .collect()
        )
        centres = [list(c) for c in centres]
        for row in means:
            centres[row["cluster"]][row["j"]] = float(row["m"])
        if empty := sorted(set(range(len(centres))) - {row["cluster"] for row in means}):
            far = assigned.groupBy("x").agg(F.max("dist").alias("dist")).orderBy(F.desc("dist"), "x").limit(len(empty)).collect()
            for cluster, row in zip(empty, far):
                centres[cluster] = list(map(float, row["x"]))
        reassigned = _assign(assigned, centres).checkpoint()
        if not empty and reassigned.where(F.col("excess") > tolerance).isEmpty():
            return assigned.select("src_ip", "cluster")
        assigned = reassigned.drop("excess")


def kmeans_fixed_point(points: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """k-means clusters that are a fixed point of Lloyd's algorithm, all k clusters used.

    Spark ML's k-means gives the start, and :func:`settled_clusters` goes on from
    there.  With fewer distinct points than ``k``, each is a cluster.  The points
    are checkpointed once, so rounds never recompute them from the events.
    """
    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    k = min(k, points.select("x").distinct().count())
    if k == 0:
        return points.select("src_ip", F.lit(0).alias("cluster"))
    model = KMeans(k=k, seed=seed, featuresCol="features", maxIter=50).fit(
        points.withColumn("features", array_to_vector("x"))
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    # Fewer centres may come back than were asked for; a repeated one stays empty and is re-seeded.
    return settled_clusters(points, centres + [centres[0]] * (k - len(centres)))


def source_clustering(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Group sources into k behaviour clusters (k-means on standardised profiles)."""
    checkpoint_root(spark)
    return kmeans_fixed_point(standardised_features(profiles(spark, base_dir).checkpoint()), k)


def held_out_flag(address):
    """A fixed fifth of labelled sources, chosen by a hash of the address text, kept out of training."""
    return F.pmod(F.xxhash64(address), F.lit(5)) == 0


def source_role_classifier(
    spark: SparkSession, base_dir: str, model_dir: str | None = None, trees: int = 60, seed: int = 11
) -> DataFrame:
    """Predict a role (scanner, backscatter, misconfigured, research) for every source.

    A random forest learns from the current analyst labels of sources
    outside the held-out fifth; the model and its held-out accuracy are
    saved under ``model_dir``.
    """
    model_dir = (model_dir or shared_dir(spark, "source_role_classifier")).rstrip("/")
    profile = profiles(spark, base_dir)
    feats = profile.select(
        "src_ip",
        *[F.log1p(F.col(c).cast("double")).alias(c) for c in COUNT_FEATURES],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in SHARE_FEATURES],
    ).withColumn("held_out", held_out_flag(F.col("src_ip")))
    labels = current_labels(read_table(spark, base_dir, "source_labels")).select(
        "src_ip", F.col("label").alias("given")
    )
    data = feats.join(labels, "src_ip", "left").withColumn("held_out", F.col("held_out") & F.col("given").isNotNull()).checkpoint()
    train = data.where(F.col("given").isNotNull() & ~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="given", outputCol="target", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            RandomForestClassifier(
                labelCol="target", featuresCol="features", numTrees=trees, maxDepth=8, seed=seed
            ),
        ]
    )
    model = pipeline.fit(train)
    model.write().overwrite().save(f"{model_dir}/model")
    roles = model.stages[0].labelsArray[0]
    scored = model.stages[1].transform(data)
    scored = model.stages[2].transform(scored)
    role_map = F.create_map(*[x for i, r in enumerate(roles) for x in (F.lit(float(i)), F.lit(r))])
    result = scored.select(
        "src_ip",
        role_map[F.col("prediction")].alias("label"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
        "held_out",
        "given",
    ).checkpoint()
    accuracy = result.where(F.col("held_out")).agg(
        F.avg((F.col("label") == F.col("given")).cast("double")).alias("acc"), F.count(F.lit(1)).alias("n")
    ).first()
    save_json(spark, f"{model_dir}/held_out_accuracy.json", {"accuracy": accuracy["acc"], "sources": accuracy["n"]})
    return result.select("src_ip", "label", "confidence", "held_out")


def save_json(spark: SparkSession, path: str, payload: dict) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    out.write(bytearray(json.dumps(payload).encode("utf-8")))
    out.close()


def _bigrams(label_col: str) -> F.Column:
    """Character bigrams of a label with '^' and '$' as start and end marks."""
    padded = F.concat(F.lit("^"), F.col(label_col), F.lit("$"))
    return F.transform(
        F.sequence(F.lit(1), F.length(padded) - 1), lambda i: F.substring(padded, i, 2)
    )


def bigram_model(names: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Add-one smoothed log P(next char | char) from the leftmost labels of listed names."""
    labels = names.select(F.substring_index("name", ".", 1).alias("label")).where(F.col("label") != "")
    grams = labels.select(F.explode(_bigrams("label")).alias("g"))
    counts = grams.groupBy("g").agg(F.count(F.lit(1)).alias("n_ab")).withColumn("a", F.substring("g", 1, 1))
    firsts = counts.groupBy("a").agg(F.sum("n_ab").alias("n_a"))
    alphabet = counts.select(F.substring("g", 2, 1).alias("c")).union(counts.select("a")).distinct().count()
    return counts.join(firsts, "a").select(
        "g", "a", F.log((F.col("n_ab") + 1) / (F.col("n_a") + alphabet)).alias("logp")
    ), firsts.select("a", F.log(F.lit(1.0) / (F.col("n_a") + alphabet)).alias("unseen")), alphabet


def label_scores(names: DataFrame, model) -> DataFrame:
    """Mean negative bigram log-likelihood of each name's leftmost label (higher = more random)."""
    table, unseen, alphabet = model
    grams = names.select(
        "name", F.posexplode(_bigrams("label")).alias("pos", "g")
    ).withColumn("a", F.substring("g", 1, 1))
    scored = (
        grams.join(broadcast_if_small(table.select("g", "logp")), "g", "left")
        .join(broadcast_if_small(unseen), "a", "left")
        .select(
            "name",
            F.coalesce("logp", "unseen", F.lit(math.log(1.0 / max(alphabet, 1)))).alias("lp"),
        )
    )
    return scored.groupBy("name").agg((-F.avg("lp")).alias("score"))


def dga_name_scoring(spark: SparkSession, base_dir: str, quantile: float = 0.99) -> DataFrame:
    """Score every distinct queried name for how machine-generated its leftmost label looks.

    A character bigram model is learned from the popularity list; a name's
    score is the mean negative log-likelihood of its leftmost label's
    bigrams.  ``suspect`` marks scores above the given quantile of the
    listed names' own scores.  Names are counted first, so each distinct
    name is scored once however often it was asked.
    """
    popular = read_table(spark, base_dir, "popular_names").select("name")
    model = bigram_model(popular)
    events = with_name(distinct_events(read_table(spark, base_dir, "dns_events"), "qname"))
    names = (
        events.where(F.col("name") != "")
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("label", F.substring_index("name", ".", 1))
    )
    reference = label_scores(popular.withColumn("label", F.substring_index("name", ".", 1)), model)
    threshold = reference.agg(F.percentile_approx("score", quantile, 10000).alias("t")).first()["t"]
    scored = names.join(label_scores(names, model), "name")
    return scored.select(
        "name",
        "events",
        "label",
        F.length("label").alias("label_len"),
        "score",
        (F.col("score") > F.lit(threshold)).alias("suspect"),
    )
