"""Location, label and validation jobs, each compared with its SQL statement."""

import pytest

from darkq.plans import labels, location, validation
from tests.oracle import assert_same

CASES = [
    (location, "geoip_enrich", location.GEOIP_ENRICH_SQL),
    (location, "country_traffic_summary", location.COUNTRY_TRAFFIC_SUMMARY_SQL),
    (location, "source_location_report", location.SOURCE_LOCATION_REPORT_SQL),
    (location, "geo_map_points", location.GEO_MAP_POINTS_SQL),
    (location, "geo_blocks_validation", location.GEO_BLOCKS_VALIDATION_SQL),
    (labels, "source_label_current", labels.SOURCE_LABEL_CURRENT_SQL),
    (labels, "source_label_history", labels.SOURCE_LABEL_HISTORY_SQL),
    (labels, "label_coverage", labels.LABEL_COVERAGE_SQL),
    (validation, "event_feed_validation", validation.EVENT_FEED_VALIDATION_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, module, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(module, name)(spark, base), base, sql)
