"""Heavy networks, name reputation and the comparison of question tables, against plain Python."""

import ipaddress
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkq.functions.names import normalize_qname, qtype_label
from darkq.plans import comparison, labels, networks, reputation


def plain_networks(counts: Counter, percent: int) -> set[tuple]:
    """Every network of every length looked at, from /32 to /0."""
    total, free, found = sum(counts.values()), dict(counts), set()
    for length in range(32, -1, -1):
        shift, groups = 32 - length, defaultdict(list)
        for address in counts:
            groups[address >> shift].append(address)
        for prefix, inside in groups.items():
            own = sum(free[address] for address in inside)
            if own and 100 * own >= percent * total:
                name = str(ipaddress.ip_network((prefix << shift, length)))
                found.add((name, sum(counts[address] for address in inside), own, len(inside)))
                free.update(dict.fromkeys(inside, 0))
    return found


@pytest.mark.parametrize("which,percent", [("sf001", 1), ("sf001", 7), ("odd", 1), ("odd", 100)])
def test_heavy_networks_equal_a_look_at_every_network(spark, request, which, percent):
    base = request.getfixturevalue(which)
    counts = Counter()
    for row in spark.read.parquet(os.path.join(base, "dns_events.parquet")).select("event_id", "src_ip").distinct().collect():
        try:
            counts[int(ipaddress.IPv4Address(row.src_ip))] += 1
        except (ipaddress.AddressValueError, TypeError):
            continue
    found = networks.heavy_source_networks(spark, base, percent).collect()
    assert {tuple(row) for row in found} == plain_networks(counts, percent) and len(found) == len({row.network for row in found})


def test_no_networks_without_events(spark, odd, workdir):
    events = spark.read.parquet(os.path.join(odd, "dns_events.parquet"))
    events.withColumn("src_ip", F.lit("2001:db8::1")).write.parquet(f"{workdir}/dns_events.parquet")
    assert networks.heavy_source_networks(spark, workdir).count() == 0
    with pytest.raises(ValueError, match="above zero"):
        networks.heavy_source_networks(spark, workdir, 0)


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_reputation_solves_both_rules(spark, request, workdir, which):
    """The scores equal the solution of the linear equations that the two rules are."""
    base = request.getfixturevalue(which)
    events = spark.read.parquet(os.path.join(base, "dns_events.parquet")).select("src_ip", normalize_qname(F.col("qname")).alias("name"))
    links = {(row.src_ip, row["name"]) for row in events.distinct().collect() if row.src_ip is not None and row["name"]}
    given = {row.src_ip: row.label for row in labels.current_labels(spark.read.parquet(os.path.join(base, "source_labels.parquet"))).collect()}
    sources, names = (sorted({link[side] for link in links}) for side in (0, 1))
    at_source, at_name = ({key: i for i, key in enumerate(keys)} for keys in (sources, names))
    linked = np.zeros((len(sources), len(names)))
    for source, name in links:
        linked[at_source[source], at_name[name]] = 1
    prior = np.array([0.5 if source not in given else 0.875 if given[source] == "scanner" else 0.125 for source in sources])
    to_names, to_sources = (linked / linked.sum(axis=0)).T, linked / linked.sum(axis=1, keepdims=True)
    source_scores = np.linalg.solve(np.eye(len(sources)) - to_sources @ to_names / 2, prior / 2)
    rows = {row["name"]: row for row in reputation.name_reputation(spark, base, workdir).collect()}
    assert sorted(rows) == names
    assert np.allclose([rows[name].score for name in names], to_names @ source_scores, rtol=1e-6, atol=0)
    assert [rows[name].sources for name in names] == linked.sum(axis=0).tolist()
    assert [rows[name].labelled for name in names] == (np.array([source in given for source in sources]) @ linked).tolist()
    stored = {row.src_ip: row.score for row in spark.read.parquet(f"{workdir}/sources.parquet").collect()}
    assert np.allclose([stored[source] for source in sources], source_scores, rtol=1e-6, atol=0)


def test_reputation_needs_few_rounds(spark, monkeypatch):
    """A long chain of sources, each sharing a name with the next, and one scanner at its end."""
    links = spark.range(60).selectExpr("id AS source", "explode(array(id, id + 1)) AS name")
    priors = spark.range(60).selectExpr("id AS source", "if(id = 0, 0.875D, 0.5D) AS prior")
    means, mean = [], F.avg
    monkeypatch.setattr(F, "avg", lambda column: means.append(column) or mean(column))
    names, _sources = reputation.spread_scores(links, priors)
    assert len(means) <= 2 * 16 + 1
    assert names.count() == 61


def test_comparison_counts_every_key_of_both_tables(spark, odd):
    rows = spark.read.parquet(os.path.join(odd, "query_log.parquet")).withColumn("label", qtype_label(F.col("query_type")))
    before, after = rows.where("coalesce(src_ip, '') < '5'"), rows.where("coalesce(query_name, '') > 'd'")
    keys = {"top_domains": "query_name", "top_ips": "src_ip", "query_types": "label", "classification_stats": "classification"}
    expected = set()
    for report, column in keys.items():
        old, new = (Counter(row[column] for row in table.collect()) for table in (before, after))
        for counts in (old, new):
            if report != "classification_stats":
                del counts[None]
            if report in ("top_domains", "top_ips"):
                del counts[""]
        for key in {*old, *new}:
            status = "new" if not old[key] else "gone" if not new[key] else "kept"
            expected.add((report, key, old[key], new[key], old[key] / old.total(), new[key] / new.total(), status))
    found = comparison.compare_tables(before, after).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert {row.status for row in found} == {"new", "gone", "kept"}
    empty = comparison.compare_tables(before.limit(0), after).collect()
    assert {(row.freq_before, row.share_before, row.status) for row in empty} == {(0, 0.0, "new")}
