"""Event-feed jobs, each compared with its SQL statement over the same tables."""

import pytest

from darkq.plans import feed
from tests.oracle import assert_same

CASES = [
    ("normalize_qname", feed.NORMALIZE_QNAME_SQL),
    ("classify_queries", feed.CLASSIFY_QUERIES_SQL),
    ("qtype_label", feed.QTYPE_LABELS_SQL),
    ("top_domains", feed.TOP_DOMAINS_SQL),
    ("top_source_ips", feed.TOP_SOURCE_IPS_SQL),
    ("daily_top_domains", feed.DAILY_TOP_DOMAINS_SQL),
    ("hourly_query_volume", feed.HOURLY_QUERY_VOLUME_SQL),
    ("qtype_hourly_pivot", feed.QTYPE_HOURLY_PIVOT_SQL),
    ("traffic_rollup", feed.TRAFFIC_ROLLUP_SQL),
    ("sensor_daily_summary", feed.SENSOR_DAILY_SUMMARY_SQL),
    ("response_code_distribution", feed.RESPONSE_CODE_DISTRIBUTION_SQL),
    ("late_arrival_report", feed.LATE_ARRIVAL_REPORT_SQL),
    ("event_redelivery_audit", feed.EVENT_REDELIVERY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(feed, name)(spark, base), base, sql)
