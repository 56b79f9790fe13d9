"""Behaviour jobs over the feed, each compared with its SQL statement."""

import pytest

from darkq.plans import behaviour
from tests.oracle import assert_same

CASES = [
    ("source_first_last_seen", behaviour.SOURCE_FIRST_LAST_SEEN_SQL),
    ("new_sources_per_day", behaviour.NEW_SOURCES_PER_DAY_SQL),
    ("source_sessions", behaviour.SOURCE_SESSIONS_SQL),
    ("source_profile", behaviour.SOURCE_PROFILE_SQL),
    ("backscatter_sources", behaviour.BACKSCATTER_SOURCES_SQL),
    ("nxdomain_ratio_per_source", behaviour.NXDOMAIN_RATIO_PER_SOURCE_SQL),
    ("scanner_sources", behaviour.SCANNER_SOURCES_SQL),
    ("mdns_leakage", behaviour.MDNS_LEAKAGE_SQL),
    ("chaos_probes", behaviour.CHAOS_PROBES_SQL),
    ("tunnel_suspects", behaviour.TUNNEL_SUSPECTS_SQL),
    ("random_subdomain_names", behaviour.RANDOM_SUBDOMAIN_NAMES_SQL),
    ("suffix_rollup", behaviour.SUFFIX_ROLLUP_SQL),
    ("resolver_traffic", behaviour.RESOLVER_TRAFFIC_SQL),
    ("popular_name_share", behaviour.POPULAR_NAME_SHARE_SQL),
    ("sensor_source_overlap", behaviour.SENSOR_SOURCE_OVERLAP_SQL),
    ("hourly_volume_anomalies", behaviour.HOURLY_VOLUME_ANOMALIES_SQL),
    ("sensor_coverage_gaps", behaviour.SENSOR_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(behaviour, name)(spark, base), base, sql)


def _events_at(base_dir, template_dir, rows):
    """Write a dns_events table of (src_ip, dst_ip, microseconds) rows, other columns from one template row."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    template = pq.read_table(os.path.join(template_dir, "dns_events.parquet")).slice(0, 1).to_pylist()[0]
    records = []
    for i, (src, dst, micros) in enumerate(rows):
        ts = pa.scalar(micros, pa.timestamp("us", tz="UTC")).as_py()
        records.append({**template, "event_id": i + 1, "src_ip": src, "dst_ip": dst, "ts": ts, "received_at": ts})
    schema = pq.read_schema(os.path.join(template_dir, "dns_events.parquet"))
    pq.write_table(pa.Table.from_pylist(records, schema=schema), os.path.join(base_dir, "dns_events.parquet"))


def test_sessions_break_exactly_at_the_gap(spark, odd, workdir):
    gap = 30 * 60 * 1_000_000
    t0 = 1_767_225_600_000_000  # 2026-01-01T00:00:00Z, a chunk border
    rows = [
        # One gap less a microsecond apart, inside one chunk, then across the next border.
        ("10.0.0.1", "a", t0),
        ("10.0.0.1", "b", t0 + gap - 1),
        ("10.0.0.1", "a", t0 + 2 * gap - 2),
        # Exactly one gap of silence starts a new session.
        ("10.0.0.1", "c", t0 + 3 * gap - 2),
        # A gap and a microsecond: new session; one microsecond across a chunk border stays in it.
        ("10.0.0.1", "c", t0 + 4 * gap - 1),
        ("10.0.0.1", "d", t0 + 4 * gap),
        # Same instant twice, then a long silence.
        ("10.0.0.2", "a", t0 + 5),
        ("10.0.0.2", "b", t0 + 5),
        ("10.0.0.2", "a", t0 + 10 * gap),
        # Before 1970: chunk starts must still be multiples of the gap.
        ("10.0.0.3", "a", -1),
        ("10.0.0.3", "a", gap - 1),
        ("10.0.0.3", "b", 2 * gap - 2),
        ("10.0.0.3", "b", -gap - 1),
    ]
    _events_at(workdir, odd, rows)
    got = behaviour.source_sessions(spark, workdir)
    assert got.count() == 8
    assert_same(got, workdir, behaviour.SOURCE_SESSIONS_SQL)


def test_sensors_without_an_active_span_have_no_gaps(spark, workdir):
    events = "2026-03-02 10:00:00", "2026-03-02 12:00:00"
    rows = ", ".join(f"({i}, 1, timestamp'{ts}', 'a')" for i, ts in enumerate(events))
    spark.sql(f"select * from values {rows} as t(event_id, sensor_id, ts, src_ip)").write.parquet(f"{workdir}/dns_events.parquet")
    spark.sql("""select * from values
        (1, timestamp'2026-03-02 10:00:00', null),
        (2, timestamp'2026-03-05 00:00:00', null),
        (3, timestamp'2026-03-02 11:00:00', timestamp'2026-03-01 11:00:00')
        as t(sensor_id, started_at, retired_at)""").write.parquet(f"{workdir}/sensors.parquet")
    assert [(r.sensor_id, r.seconds) for r in behaviour.sensor_coverage_gaps(spark, workdir).collect()] == [(1, 7200)]
