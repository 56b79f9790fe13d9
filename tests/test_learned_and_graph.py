"""Approximate, learned and graph jobs: bounds, fixed points, accuracy and brute force."""

import datetime
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkq.plans import campaigns, feed, learning, labels


def _exact_names(spark, base):
    return feed.normalize_qname(spark, base)


def test_approx_distinct_within_error(spark, sf001):
    est = feed.approx_distinct_sources_daily(spark, sf001)
    from darkq.operators.feed import distinct_events, utc_day
    ev = distinct_events(spark.read.parquet(os.path.join(sf001, "dns_events.parquet")), "sensor_id", "ts", "src_ip")
    exact = ev.groupBy("sensor_id", utc_day(F.col("ts")).alias("day")).agg(F.count_distinct("src_ip").alias("n"))
    rows = est.join(exact, ["sensor_id", "day"]).collect()
    within = sum(1 for r in rows if abs(r.sources_est - r.n) <= 0.05 * r.n)
    assert within >= 0.95 * len(rows)


def test_heavy_hitters_bounds(spark, sf001):
    names = _exact_names(spark, sf001)
    total = names.count()
    true = {r.query_name: r.c for r in names.groupBy("query_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.name: r.freq_est for r in feed.approx_heavy_hitter_names(spark, sf001).collect()}
    for name, f in true.items():
        if f >= 0.001 * total:
            assert name in got
    for name, est in got.items():
        assert true[name] >= 0.0005 * total
        assert abs(est - true[name]) <= 0.0005 * total


def test_length_quantiles_rank_error(spark, sf001):
    q = {r.sensor_id: r for r in feed.approx_name_length_quantiles(spark, sf001).collect()}
    from darkq.operators.feed import distinct_events, with_name
    ev = with_name(distinct_events(spark.read.parquet(os.path.join(sf001, "dns_events.parquet")), "sensor_id", "qname"))
    lengths = {}
    for r in ev.select("sensor_id", F.length("name").alias("l")).collect():
        lengths.setdefault(r.sensor_id, []).append(r.l)
    for sensor, values in lengths.items():
        values.sort()
        n = len(values)
        row = q[sensor]
        assert row.events == n and row.max_len == values[-1]
        for p, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def _union_find(pairs, max_sources=20):
    """Brute-force campaigns: {src: (lowest source of its component, size, linking names)}."""
    by_name = {}
    for name, src in pairs:
        by_name.setdefault(name, set()).add(src)
    links = {n: s for n, s in by_name.items() if 2 <= len(s) <= max_sources}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for srcs in links.values():
        first, *rest = sorted(srcs)
        for s in rest:
            a, b = find(first), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for s in parent:
        members.setdefault(find(s), []).append(s)
    expected = {}
    for root, group in members.items():
        if len(group) >= 2:
            for s in group:
                expected[s] = (min(group), len(group), sum(1 for srcs in links.values() if s in srcs))
    return expected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, request, which):
    base = request.getfixturevalue(which)
    got = {r.src_ip: (r.component, r.size, r.names) for r in campaigns.campaign_components(spark, base).collect()}
    from darkq.operators.feed import distinct_events, with_name
    ev = with_name(distinct_events(spark.read.parquet(os.path.join(base, "dns_events.parquet")), "src_ip", "qname"))
    pairs = {(r.name, r.src_ip) for r in ev.where((F.col("name") != "") & F.col("src_ip").isNotNull()).collect()}
    assert got == _union_find(pairs)


def test_components_of_long_chains_and_stars(spark):
    import random

    rng = random.Random(7)
    ips = [f"10.{i // 250}.{i % 250}.1" for i in range(600)]
    rng.shuffle(ips)
    pairs = set()
    # A chain of 300 sources, each sharing one name with the next, in shuffled address order.
    for i in range(299):
        pairs |= {(f"chain{i}.test", ips[i]), (f"chain{i}.test", ips[i + 1])}
    # A star: one hub sharing a name with each of 50 leaves.
    for i in range(50):
        pairs |= {(f"star{i}.test", ips[300]), (f"star{i}.test", ips[301 + i])}
    # Two chains joined in the middle by a name of three sources.
    for i in range(99):
        pairs |= {(f"left{i}.test", ips[360 + i]), (f"left{i}.test", ips[361 + i])}
        pairs |= {(f"right{i}.test", ips[470 + i]), (f"right{i}.test", ips[471 + i])}
    pairs |= {("bridge.test", ips[410]), ("bridge.test", ips[520]), ("bridge.test", ips[599])}
    # A name of 25 sources is too common to link; a name of one source links nothing.
    pairs |= {("common.test", ip) for ip in ips[:25]} | {("alone.test", ips[580])}
    expected = _union_find(pairs)
    links = {n for n, _ in pairs}
    counts = {n: sum(1 for m, _ in pairs if m == n) for n in links}
    edges = spark.createDataFrame(
        [(src, name) for name, src in pairs if 2 <= counts[name] <= 20], "src_ip string, name string"
    )
    got = {r.src_ip: r.component for r in campaigns.connected_components(edges).collect()}
    assert {s: c for s, c in got.items() if s in expected} == {s: v[0] for s, v in expected.items()}
    assert set(got) == set(expected)


def test_clustering_is_a_fixed_point(spark, sf001):
    clusters = learning.source_clustering(spark, sf001, k=4)
    feats = learning.standardised_features(learning.profiles(spark, sf001))
    rows = clusters.join(feats, "src_ip").collect()
    assert {r.cluster for r in rows} == set(range(4))
    dims = len(rows[0].x)
    means = {}
    for c in range(4):
        pts = [r.x for r in rows if r.cluster == c]
        means[c] = [sum(p[j] for p in pts) / len(pts) for j in range(dims)]
    for r in rows:
        d = {c: sum((r.x[j] - m[j]) ** 2 for j in range(dims)) for c, m in means.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-6


def test_role_classifier_held_out_accuracy(spark, workdir):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    model_dir = os.path.join(workdir, "model")
    result = learning.source_role_classifier(spark, base, model_dir=model_dir)
    assert set(r.label for r in result.select("label").distinct().collect()) <= {
        "scanner", "backscatter", "misconfigured", "research"}
    with open(os.path.join(model_dir, "held_out_accuracy.json")) as f:
        acc = json.load(f)
    assert acc["accuracy"] >= 0.70, acc
    assert os.path.isdir(os.path.join(model_dir, "model"))


def test_dga_scores_random_labels_higher(spark, sf001):
    scored = learning.dga_name_scoring(spark, sf001)
    rows = {r.name: r.score for r in scored.collect()}
    assert rows
    words = [s for n, s in rows.items() if n.split(".")[0] in ("www", "mail", "login", "telemetry")]
    randoms = [s for n, s in rows.items() if len(n.split(".")[0]) >= 15 and any(ch.isdigit() for ch in n.split(".")[0])]
    assert words and randoms and sum(words) / len(words) < sum(randoms) / len(randoms)


def test_label_merges(spark):
    rows = [("1.1.1.1", "scanner", "a", "2026-03-20 00:00:00"), ("1.1.1.1", "research", "b", "2026-03-21 00:00:00"),
            ("2.2.2.2", "backscatter", "a", "2026-03-20 00:00:00")]
    schema = "src_ip string, label string, labelled_by string, labelled_at string"
    df = spark.createDataFrame(rows, schema).withColumn("labelled_at", F.to_timestamp("labelled_at"))
    new = spark.createDataFrame([("1.1.1.1", "scanner", "c", "2026-03-25 00:00:00")], schema).withColumn(
        "labelled_at", F.to_timestamp("labelled_at"))
    cur = labels.merge_current_labels(labels.current_labels(df), new)
    got = {r.src_ip: (r.label, r.labels) for r in labels.present_current(cur).collect()}
    assert got == {"1.1.1.1": ("scanner", 2), "2.2.2.2": ("backscatter", 1)}
    hist = labels.merge_label_history(labels.label_history(df), df, new)
    versions = sorted((r.src_ip, r.version, r.label, r.is_current) for r in hist.collect())
    assert versions == [("1.1.1.1", 1, "scanner", False), ("1.1.1.1", 2, "research", False),
                        ("1.1.1.1", 3, "scanner", True), ("2.2.2.2", 1, "backscatter", True)]


def test_labels_that_arrive_in_any_order_give_one_history(spark, workdir):
    rng = random.Random(5)
    schema = "src_ip string, label string, labelled_by string, labelled_at timestamp"
    start = datetime.datetime(2026, 3, 20)
    rows = [(rng.choice("abc"), rng.choice(["scanner", "research"]), rng.choice("xy"), start + datetime.timedelta(days=rng.randrange(9))) for _ in range(60)]
    # Every run finds all labels delivered so far; the order of delivery is random.
    rng.shuffle(rows)
    for run, count in enumerate((15, 40, 60)):
        base = f"{workdir}/{run}"
        spark.createDataFrame(rows[:count], schema).write.parquet(f"{base}/source_labels.parquet")
        history = labels.source_label_history(spark, base, f"{workdir}/out")
        current = labels.source_label_current(spark, base, f"{workdir}/out")
    table = spark.createDataFrame(rows, schema)
    assert sorted(history.collect()) == sorted(labels.label_history(table).collect())
    assert sorted(current.collect()) == sorted(labels.present_current(labels.current_labels(table)).collect())


def test_kmeans_with_few_distinct_points(spark):
    values = [[0.0, 0.0], [1.0, 0.0], [5.0, 5.0]]
    points = spark.createDataFrame([(str(i), values[i % 3]) for i in range(60)], "src_ip string, x array<double>")
    clusters = {(int(r.src_ip) % 3, r.cluster) for r in learning.kmeans_fixed_point(points, k=8).collect()}
    assert len(clusters) == 3 and {c for _, c in clusters} == {0, 1, 2}
    assert learning.kmeans_fixed_point(points.limit(0), k=8).count() == 0


def test_kmeans_ends_however_many_rounds_it_needs(spark):
    """Clusters along a line, all begun at one end, take over 100 rounds to spread."""
    points = spark.createDataFrame([(str(i), [float(i)]) for i in range(400)], "src_ip string, x array<double>").coalesce(1)
    start = [[float(i)] for i in range(10)]
    line, centres, rounds = np.arange(400, dtype=float), np.arange(10, dtype=float), 0
    while True:
        nearest = np.abs(line[:, None] - centres).argmin(axis=1)
        means = np.array([line[nearest == c].mean() for c in range(10)])
        if (means == centres).all():
            break
        centres, rounds = means, rounds + 1
    assert rounds > 100
    found = {int(row.src_ip): row.cluster for row in learning.settled_clusters(points, start).collect()}
    own = np.array([found[i] for i in range(400)])
    means = np.array([line[own == c].mean() for c in range(10)])
    squares = (line[:, None] - means) ** 2
    assert (squares[np.arange(400), own] <= squares.min(axis=1) + 1e-6).all()
