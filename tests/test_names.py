"""Name normalisation, keyword labels and code labels."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from darkq.functions import classify_name, normalize_qname, qtype_label, rcode_name


def python_rule(raw):
    """The normalisation rule, stated with Python's own string methods."""
    if raw is None:
        return ""
    return raw.decode(errors="ignore").strip().lower().rstrip(".")


EDGE_CASES = [
    (None, "", "suspicious"),
    (b".", "", "suspicious"),
    (b".A.com...", ".a.com", "suspicious"),
    (b"\t A.com. \n", "a.com", "suspicious"),
    (b"a.com .", "a.com ", "suspicious"),
    (b"\xc2\xa0a.com.\x1f", "a.com", "suspicious"),
    (b"goo\xffgle.com.", "google.com", "benign"),
    (b"a\xef\xbf\xbdb.", "a�b", "suspicious"),
    (b"\xc3\x89.test.", "\xe9.test", "suspicious"),
    (b"XN--BCHER-KVA.test.", "xn--bcher-kva.test", "suspicious"),
    (b"WWW.Google.com.", "www.google.com", "benign"),
    (b"microsoft.evil.test.", "microsoft.evil.test", "benign"),
    (b"\xe2\x80\x8bz.", "​z", "suspicious"),
    (b"a\x85", "a", "suspicious"),
]


def _normalise(spark, values):
    df = spark.createDataFrame([(None if v is None else bytearray(v),) for v in values], "q binary")
    name = normalize_qname(F.col("q"))
    return [(r[0], r[1]) for r in df.select(name, classify_name(name)).collect()]


def test_edge_cases(spark):
    got = _normalise(spark, [c[0] for c in EDGE_CASES])
    assert got == [(c[1], c[2]) for c in EDGE_CASES]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=40), min_size=1, max_size=40))
def test_random_bytes_follow_python(spark, values):
    got = [n for n, _ in _normalise(spark, values)]
    assert got == [python_rule(v) for v in values]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=20), min_size=1, max_size=30))
def test_random_text_follows_python(spark, values):
    raw = [v.encode("utf-8") for v in values]
    got = [n for n, _ in _normalise(spark, raw)]
    assert got == [python_rule(v) for v in raw]


@pytest.mark.parametrize(
    "code,label",
    [(1, "A"), (2, "NS"), (5, "CNAME"), (6, "SOA"), (12, "PTR"), (15, "MX"), (16, "TXT"),
     (28, "AAAA"), (33, "SRV"), (255, "ANY"), (65, "65"), (0, "0"), (-1, "-1"), (None, None)],
)
def test_qtype_label(spark, code, label):
    df = spark.createDataFrame([(code,)], "c int")
    assert df.select(qtype_label(F.col("c"))).first()[0] == label


def test_rcode_name(spark):
    df = spark.createDataFrame([(0,), (3,), (5,), (9,), (None,)], "c int")
    assert [r[0] for r in df.select(rcode_name(F.col("c"))).collect()] == [
        "NOERROR", "NXDOMAIN", "REFUSED", "9", None]


def test_classify_is_a_substring_rule(spark):
    df = spark.createDataFrame([("notmozilla.test",), ("example.org",), ("",), (None,)], "n string")
    got = [r[0] for r in df.select(classify_name(F.col("n"))).collect()]
    assert got == ["benign", "suspicious", "suspicious", "suspicious"]
