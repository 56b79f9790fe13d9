"""Streaming jobs: final results equal the same counts over the table at rest,
also when the feed arrives as several files and the job is stopped and resumed."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from darkq.streaming import jobs
from tests.oracle import assert_same

CASES = [
    ("event_feed_ingest", jobs.EVENT_FEED_INGEST_SQL),
    ("stream_minute_counts", jobs.STREAM_MINUTE_COUNTS_SQL),
    ("stream_sliding_top_sources", jobs.STREAM_SLIDING_TOP_SOURCES_SQL),
    ("stream_new_source_alerts", jobs.STREAM_NEW_SOURCE_ALERTS_SQL),
    ("stream_scanner_alerts", jobs.STREAM_SCANNER_ALERTS_SQL),
    ("stream_question_counts", jobs.STREAM_QUESTION_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, odd, name, sql):
    assert_same(getattr(jobs, name)(spark, odd), odd, sql)


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    """The sf0.01 feed cut into four arrival-ordered files, to run as several micro-batches."""
    folder = os.path.join(str(tmp_path_factory.mktemp("feed")), "parts")
    events = spark.read.parquet(os.path.join(sf001, "dns_events.parquet"))
    events.repartitionByRange(4, "received_at", "event_id").write.parquet(folder)
    return folder


def deliver(split_feed, staged, positions):
    """Add parts of the feed to the folder being watched, each newer than the one before."""
    os.makedirs(staged, exist_ok=True)
    parts = sorted(p for p in os.listdir(split_feed) if p.endswith(".parquet"))
    for position in positions:
        target = os.path.join(staged, parts[position])
        shutil.copy(os.path.join(split_feed, parts[position]), target)
        os.utime(target, (1_700_000_000 + 60 * position,) * 2)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_resume_in_batches(spark, sf001, split_feed, workdir, name, sql):
    staged, out = os.path.join(workdir, "arrivals"), os.path.join(workdir, "out")
    for positions in ((0, 1), (2, 3)):
        deliver(split_feed, staged, positions)
        result = getattr(jobs, f"{name}_from")(spark, staged, out, max_files_per_trigger=1)
    assert_same(result, sf001, sql)


@pytest.mark.parametrize(
    "name,keys,table,options",
    [
        ("stream_minute_counts", ["sensor_id", "minute"], "closed", {}),
        ("stream_sliding_top_sources", ["window_start", "rank"], "closed", {}),
        ("stream_scanner_alerts", ["src_ip", "hour"], "closed", {"min_targets": 3}),
        ("stream_new_source_alerts", ["src_ip"], "alerts", {}),
    ],
)
def test_written_rows_stay_and_do_not_repeat(spark, split_feed, workdir, name, keys, table, options):
    staged, out = os.path.join(workdir, "arrivals"), os.path.join(workdir, "out")
    before = set()
    for positions in ((0, 1), (2, 3)):
        deliver(split_feed, staged, positions)
        result = getattr(jobs, f"{name}_from")(spark, staged, out, max_files_per_trigger=1, **options)
        rows = spark.read.parquet(f"{out}/{table}").drop("batch").collect()
        assert before < set(rows)
        assert len({tuple(r[k] for k in keys) for r in rows}) == len(rows)
        before = set(rows)
    if table == "closed":
        assert before < set(result.collect())


@pytest.mark.parametrize(
    "name,sql",
    [c for c in CASES if c[0] in ("event_feed_ingest", "stream_new_source_alerts", "stream_question_counts")],
)
def test_events_count_however_late(spark, sf001, split_feed, workdir, name, sql):
    """The first days of the feed arrive last, many days behind the others."""
    staged, out = os.path.join(workdir, "arrivals"), os.path.join(workdir, "out")
    for positions in ((1, 2, 3), (0,)):
        deliver(split_feed, staged, positions)
        result = getattr(jobs, f"{name}_from")(spark, staged, out, max_files_per_trigger=1)
    assert_same(result, sf001, sql)


def test_rerun_adds_nothing(spark, odd, workdir):
    out = os.path.join(workdir, "out")
    first = jobs.event_feed_ingest(spark, odd, out).count()
    second = jobs.event_feed_ingest(spark, odd, out)
    assert second.count() == first == second.select("event_id").distinct().count()
    assert second.where(F.col("query_name").isNull()).count() == 0


@pytest.mark.parametrize("name", ["stream_minute_counts", "stream_sliding_top_sources", "stream_scanner_alerts"])
def test_windows_hold_no_state_in_memory(spark, odd, workdir, name):
    """Events wait in a table that tasks can spill, not in a state store that grows with them."""
    getattr(jobs, name)(spark, odd, workdir)
    assert os.path.isdir(os.path.join(workdir, "checkpoint", "offsets"))
    assert not os.path.exists(os.path.join(workdir, "checkpoint", "state"))


def test_copy_in_a_later_batch_counts_once(spark, workdir):
    """Made-up events: one is redelivered in the next file, and a day later its window closes."""
    staged, out = os.path.join(workdir, "arrivals"), os.path.join(workdir, "out")
    row = "{id}L AS event_id, TIMESTAMP '{ts}' AS ts, '192.0.2.{ip}' AS src_ip"
    files = [[(1, "2026-03-01 10:05:00", 1)], [(1, "2026-03-01 10:05:00", 1), (2, "2026-03-01 10:06:00", 1)], [(3, "2026-03-04 00:00:00", 2)]]
    for rows in files:
        events = spark.sql(" UNION ALL ".join("SELECT " + row.format(id=i, ts=t, ip=a) for i, t, a in rows))
        events.coalesce(1).write.mode("append").parquet(staged)
        jobs.stream_sliding_top_sources_from(spark, staged, out)
    closed = spark.read.parquet(f"{out}/closed").collect()
    assert len(closed) == 6 and {(r.src_ip, r.events) for r in closed} == {("192.0.2.1", 2)}
