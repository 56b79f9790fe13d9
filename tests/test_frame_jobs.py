"""Frame-table jobs against the plain decoder, and plan shapes of the main jobs."""

import os
from collections import Counter
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darkq.plans import captures, feed, questions
from tests.frame_oracle import decode as oracle_decode


def _frames(spark, base):
    return spark.read.parquet(os.path.join(base, "capture_frames.parquet")).collect()


def test_status_jobs(spark, sf001):
    frames = _frames(spark, sf001)
    status = {(r.file, r.record_offset): oracle_decode(bytes(r.frame), r.link_type, r.orig_len)[0] for r in frames}
    kept = {(r.file, r.record_offset) for r in captures.dns_packet_filter(spark, sf001).collect()}
    assert kept == {k for k, s in status.items() if s in ("ok", "malformed")}
    bad = {(r.file, r.record_offset): r.captured for r in captures.malformed_packets(spark, sf001).collect()}
    assert set(bad) == {k for k, s in status.items() if s == "malformed"}
    count = captures.packet_count(spark, sf001).first()
    ok = sum(1 for s in status.values() if s == "ok")
    assert (count.packets, count.dns_rows, count.dropped) == (len(frames), ok, len(frames) - ok)


def test_inventory_adds_up(spark, sf001):
    frames = _frames(spark, sf001)
    per = Counter()
    for r in frames:
        per[(r.file, oracle_decode(bytes(r.frame), r.link_type, r.orig_len)[0])] += 1
    for row in captures.capture_file_inventory(spark, sf001).collect():
        assert row.packets == row.ok + row.not_dns + row.no_question + row.malformed
        assert row.ok == per[(row.file, "ok")] and row.malformed == per[(row.file, "malformed")]


def test_manifest_problems(spark, sf0001, workdir):
    """A manifest made up for the test, in which each file but one has its own problem."""
    frames = spark.read.parquet(os.path.join(sf0001, "capture_frames.parquet")).limit(1)
    manifest = spark.read.parquet(os.path.join(sf0001, "capture_files.parquet")).limit(1)

    def records(file):
        return frames.withColumns({"file": F.lit(file), "link_type": F.lit(1)})

    def listing(file, link_type=1, size=100):
        changes = {"file": F.lit(file), "link_type": F.lit(link_type), "size_bytes": F.lit(size).cast("long")}
        return manifest.withColumns(changes)

    held = ["fine", "unlisted", "other_link", "twice", "changed"]
    listings = [
        listing("fine"),
        listing("absent"),
        listing("other_link", link_type=101),
        listing("twice"),
        listing("twice"),
        listing("changed"),
        listing("changed", size=200),
    ]
    reduce(DataFrame.union, map(records, held)).write.parquet(f"{workdir}/capture_frames.parquet")
    reduce(DataFrame.union, listings).write.parquet(f"{workdir}/capture_files.parquet")
    got = {(r.file, r.problem, r.deliveries, r.records) for r in captures.capture_manifest_validation(spark, workdir).collect()}
    assert got == {
        ("absent", "no_records", 1, 0),
        ("unlisted", "unlisted", 0, 1),
        ("other_link", "link_type_mismatch", 1, 1),
        ("twice", "redelivered", 2, 1),
        ("changed", "conflicting_delivery", 2, 1),
    }


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plans(spark, sf001):
    top = _plan(questions.frequency_reports(questions.question_table_scan(spark, sf001), 10))
    assert "TakeOrderedAndProject" in top
    assert "PythonUDF" not in top and "ArrowEvalPython" not in top
    plan = _plan(feed.top_domains(spark, sf001))
    assert "ReadSchema: struct<event_id:bigint,qname:binary>" in plan
    assert "HashAggregate" in plan and "BatchEvalPython" not in plan


def test_filters_reach_the_scan(spark, sf001):
    from darkq.plans import behaviour

    plan = _plan(behaviour.chaos_probes(spark, sf001))
    assert "PushedFilters: [IsNotNull(qclass), EqualTo(qclass,3)]" in plan


def test_daily_top_uses_partial_limit(spark, sf001):
    plan = _plan(feed.daily_top_domains(spark, sf001))
    assert "WindowGroupLimit" in plan
