"""Hints, look-alike names, beacons, levels, summaries and role drift."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from darkq.operators.feed import distinct_events, utc_day
from darkq.plans import drift, hints, lookalikes, summaries, timing
from tests.oracle import assert_same

CASES = [
    (hints.source_hint_report, hints.SOURCE_HINT_REPORT_SQL),
    (lookalikes.lookalike_names, lookalikes.LOOKALIKE_NAMES_SQL),
    (timing.beaconing_sources, timing.BEACONING_SOURCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_lookalikes_within_two_errors(spark):
    popular = spark.createDataFrame([("paypal.example", 3), ("paypal.example", 9), ("papal.example", 5), ("a", 7)], "name string, rank long")
    names = ["paypa1.example", "paypl.example", "apypal.example", "pppal.example", "pyapla.example", "b", "", "abc", "x" * 5000, "páypal.example"]
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    got = {row.name: tuple(row)[1:] for row in lookalikes.nearest_popular(rows, popular).collect()}
    assert got == {
        "paypa1.example": ("paypal.example", 3, 1),
        "paypl.example": ("paypal.example", 3, 1),
        "apypal.example": ("paypal.example", 3, 2),
        "pppal.example": ("papal.example", 5, 1),
        "b": ("a", 7, 1),
        "": ("a", 7, 1),
        "abc": ("a", 7, 2),
        "páypal.example": ("paypal.example", 3, 1),
    }
    assert lookalikes.nearest_popular(rows, popular.limit(0)).count() == 0


def errors_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lookalikes_equal_a_comparison_of_every_pair(spark):
    texts = ["".join(t) for n in range(7) for t in itertools.product("ab", repeat=n)]
    targets = texts[::9] + ["abcdefgh", "abcdefghi"]
    names = texts + ["bcdefg", "abefgh", "xabcdefghiy", "abcdefxxi", "xxabcdefgh", "abcxefgxi", "bacdefghi"]
    expected = {}
    for name in names:
        near = [(errors_between(name, target), rank, target) for rank, target in enumerate(targets)]
        if near := [n for n in near if 1 <= n[0] <= 2]:
            expected[name] = min(near)
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    popular = spark.createDataFrame(list(zip(targets, range(len(targets)))), "name string, rank long")
    got = lookalikes.nearest_popular(rows, popular).collect()
    assert {r.name: (r.distance, r.target_rank, r.target) for r in got} == expected


def test_keys_of_a_name_grow_with_its_length(spark):
    name = F.lit("".join(chr(200 + i) for i in range(200)))
    assert spark.range(1).select(F.size(lookalikes.name_keys(name))).first()[0] < 3 * 200


def test_segments_equal_all_ways_to_cut():
    rng = np.random.default_rng(4)
    series = [rng.integers(0, high, size) for high in (2, 5, 100) for size in (1, 2, 3, 7, 9) for _ in range(6)]
    series += [np.array([4] * 8), np.array([0, 0, 0, 50, 50, 50, 0, 0]), np.array([10**10] * 4 + [10**10 + 9] * 5)]
    for counts in series:
        total = len(counts)
        price = 2 * math.log(total) * np.mean(np.diff(counts) ** 2) / 2 if total > 1 else 0
        ways = []
        for size in range(total):
            for cuts in itertools.combinations(range(1, total), size):
                borders = [0, *cuts, total]
                parts = [counts[a:b].astype(float) for a, b in zip(borders, borders[1:])]
                ways.append((sum(((part - part.mean()) ** 2).sum() for part in parts) + price * len(parts), size, borders[:-1]))
        least = min(cost for cost, *_ in ways)
        assert timing.best_segments(counts) == min((size, starts) for cost, size, starts in ways if cost <= least * (1 + 1e-9))[1]


def test_levels_cover_the_whole_span(spark, sf0001):
    rows = timing.volume_change_points(spark, sf0001).collect()
    events = distinct_events(spark.read.parquet(os.path.join(sf0001, "dns_events.parquet")), "sensor_id")
    counts = {row.sensor_id: row["count"] for row in events.groupBy("sensor_id").count().collect()}
    for sensor, step in itertools.product(counts, ("hour", "day")):
        own = sorted((row for row in rows if (row.sensor_id, row.step) == (sensor, step)), key=lambda row: row.seq)
        assert all(a.segment_end == b.segment_start and abs(b.mean - a.mean - b.change) < 1e-9 for a, b in zip(own, own[1:]))
        length = 3600 if step == "hour" else 86400
        assert round(sum(row.mean * (row.segment_end - row.segment_start).total_seconds() / length for row in own)) == counts[sensor]


def test_summaries_answer_for_any_days_and_sensors(spark, sf001, workdir):
    events = spark.read.parquet(os.path.join(sf001, "dns_events.parquet"))
    rows = summaries.distinct_sources_any_range(spark, sf001, path=f"{workdir}/summaries").collect()
    known = [(r.event_id, r.day, r.sensor_id, r.src_ip) for r in events.select("event_id", utc_day(F.col("ts")).alias("day"), "sensor_id", "src_ip").distinct().collect()]
    close = 0
    for row in rows:
        own = [k for k in known if 0 <= (row.last_day - k[1]).days < row.days and row.sensor_id in (None, k[2])]
        assert row.events == len(own) > 0
        true = len({k[3] for k in own} - {None})
        close += abs(row.sources_est - true) <= 0.05 * true
    assert close >= 0.95 * len(rows)
    assert len(rows) == len({(r.last_day, r.days, r.sensor_id) for r in rows})
    # Storing one day again changes no other, and the answer for two sensors stays.
    stored = summaries.read_summaries(spark, f"{workdir}/summaries").where("sensor_id in (1, 2)")
    before = summaries.count_sources(stored).collect()
    day = min(k[1] for k in known)
    summaries.store_summaries(events.where(utc_day(F.col("ts")) == F.lit(day)), f"{workdir}/summaries")
    again = summaries.read_summaries(spark, f"{workdir}/summaries").where("sensor_id in (1, 2)")
    assert summaries.count_sources(again).collect() == before


def test_own_labels_do_not_shape_predictions(spark, sf001, workdir):
    found = {(r.src_ip, r.day): r for r in drift.source_role_drift(spark, sf001).collect()}
    assert len({source for source, _ in found}) >= 100
    assert sum(not row.drifted for row in found.values()) >= 0.6 * len(found)
    assert all(row.drifted == (row.predicted != row.label) for row in found.values())
    changed = min(source for source, _ in found)
    os.symlink(os.path.join(sf001, "dns_events.parquet"), f"{workdir}/dns_events.parquet")
    given = spark.read.parquet(os.path.join(sf001, "source_labels.parquet"))
    other = F.when(F.col("src_ip") == changed, F.when(F.col("label") == "research", "scanner").otherwise("research")).otherwise(F.col("label"))
    given.withColumn("label", other).write.parquet(f"{workdir}/source_labels.parquet")
    again = {(r.src_ip, r.day): r for r in drift.source_role_drift(spark, workdir).collect()}
    own = [key for key in found if key[0] == changed]
    assert [again[key].predicted for key in own] == [found[key].predicted for key in own]
    assert all(again[key].label != found[key].label for key in own)
