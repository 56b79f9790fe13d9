"""Jobs over the stored question table, each compared with its SQL statement."""

import pytest

from darkq.plans import questions
from tests.oracle import assert_same

CASES = [
    ("question_table_scan", questions.QUESTION_TABLE_SCAN_SQL),
    ("valid_key_filter", questions.VALID_KEY_FILTER_SQL),
    ("query_type_distribution", questions.QUERY_TYPE_DISTRIBUTION_SQL),
    ("classification_stats", questions.CLASSIFICATION_STATS_SQL),
    ("category_share", questions.CATEGORY_SHARE_SQL),
    ("dominant_classification", questions.DOMINANT_CLASSIFICATION_SQL),
    ("classification_audit", questions.CLASSIFICATION_AUDIT_SQL),
    ("question_table_reports", questions.QUESTION_TABLE_REPORTS_SQL),
    ("question_table_write", questions.QUESTION_TABLE_WRITE_SQL),
    ("question_table_merge", questions.QUESTION_TABLE_MERGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, name, sql):
    base = request.getfixturevalue(which)
    assert_same(getattr(questions, name)(spark, base), base, sql)
