"""Hand-written cases for the classic reports, location, CSV files and question tables."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from darkq.operators import geo, reports
from darkq.plans import location, questions
from darkq.schema import QUESTION_SCHEMA
from darkq.sources.sinks import write_question_table
from darkq.sources.tables import read_question_table

# A small question table (made up for the tests): input rows and the rows the
# rule gives.
GOLDEN = [
    ("192.0.2.1", "www.google.com", 1, 1.0, "benign"),
    ("192.0.2.1", "www.google.com", 28, 2.0, "benign"),
    ("192.0.2.1", "version.bind", 16, 3.0, "suspicious"),
    ("192.0.2.1", "example.org", 1, 4.0, "suspicious"),
    ("192.0.2.1", "version.bind", 0, 5.0, "suspicious"),
    ("198.51.100.7", "version.bind", 16, 6.0, "suspicious"),
    ("198.51.100.7", "microsoft.evil.test", 1, 7.0, "benign"),
    ("203.0.113.9", "", 255, 8.0, "suspicious"),
    (None, "www.google.com", 65, 9.0, "benign"),
    (None, "www.google.com", 1, 10.0, "benign"),
]


@pytest.fixture()
def golden(spark):
    return spark.createDataFrame(GOLDEN, QUESTION_SCHEMA)


def test_frequency_reports_in_order(golden):
    rows = [tuple(r) for r in questions.frequency_reports(golden, 10).orderBy("report", "rank").collect()]
    by = {}
    for report, rank, key, freq in rows:
        by.setdefault(report, []).append((key, freq))
    assert by["top_domains"] == [("www.google.com", 4), ("version.bind", 3), ("example.org", 1), ("microsoft.evil.test", 1)]
    assert by["top_ips"] == [("192.0.2.1", 5), ("198.51.100.7", 2), ("203.0.113.9", 1)]
    assert by["query_types"] == [("A", 4), ("TXT", 2), ("0", 1), ("AAAA", 1), ("65", 1), ("ANY", 1)]
    assert by["classification_stats"] == [("benign", 5), ("suspicious", 5)]


def test_top_n_zero_and_negative(golden):
    assert reports.top_domains(golden, 0).count() == 0
    with pytest.raises(ValueError):
        reports.top_domains(golden, -1)


def test_dominant_class_tie_goes_to_lowest(golden):
    got = {r.src_ip: r.classification for r in reports.dominant_classification(golden).collect()}
    assert got == {"192.0.2.1": "suspicious", "198.51.100.7": "benign", "203.0.113.9": "suspicious"}


def test_shares_add_up(golden):
    types = reports.share_of_total(reports.query_type_distribution(golden))
    assert abs(sum(r.pct for r in types.collect()) - 100.0) < 1e-9
    assert {r.qtype: r.pct for r in types.collect()}["A"] == 40.0


BLOCKS = [
    ("192.0.2.0/24", 3221225984, 3221226239, "AA", "Alpha", 10.0, 20.0),
    ("198.51.100.0/25", 3325256704, 3325256831, None, None, 0.0, 0.0),
    ("198.18.0.0/15", 3323068416, 3323199487, "BB", "Beta", None, None),
    ("198.18.7.0/24", 3323070208, 3323070463, "GG", "Gamma", -5.0, 30.0),
]
BLOCK_SCHEMA = "network string, ip_start bigint, ip_end bigint, country_code string, country string, lat double, lon double"


def test_location_cases(spark):
    sources = ["192.0.2.0", "192.0.2.255", "198.51.100.7", "198.51.100.128", "198.19.0.1", "198.18.7.1",
               "not-an-ip", "192.0.1.256", "2001:db8::1"]
    blocks = spark.createDataFrame(BLOCKS, BLOCK_SCHEMA)
    located = geo.locate(spark.createDataFrame([(s,) for s in sources], "src_ip string"), blocks)
    got = {r.src_ip: (r.matched, r.country, r.lat, r.lon) for r in located.collect()}
    assert got == {
        "192.0.2.0": (True, "Alpha", 10.0, 20.0),
        "192.0.2.255": (True, "Alpha", 10.0, 20.0),
        "198.51.100.7": (True, None, 0.0, 0.0),
        "198.51.100.128": (False, None, None, None),
        "198.19.0.1": (True, "Beta", None, None),
        "198.18.7.1": (True, "Gamma", -5.0, 30.0),
        "not-an-ip": (False, None, None, None),
        "192.0.1.256": (False, None, None, None),
        "2001:db8::1": (False, None, None, None),
    }


def test_location_report_and_points(spark):
    rows = [("198.51.100.7", "a", 1, 0.0, "benign"), ("198.51.100.128", "a", 1, 0.0, None),
            ("198.18.7.1", "a", 1, 0.0, "BENIGN"), ("198.18.7.1", "b", 1, 0.0, None)]
    q = spark.createDataFrame(rows, QUESTION_SCHEMA)
    report = location.location_report(q, spark.createDataFrame(BLOCKS, BLOCK_SCHEMA))
    got = {r.src_ip: (r.rank, r.country, r.classification, r.x, r.y, r.colour) for r in report.collect()}
    assert got == {
        "198.18.7.1": (1, "Gamma", "BENIGN", 30.0, -5.0, "green"),
        "198.51.100.128": (2, "Unknown", "Unknown", None, None, "gray"),
        "198.51.100.7": (3, None, "benign", 0.0, 0.0, "green"),
    }
    points = geo.map_points(report)
    assert sorted(r.src_ip for r in points.collect()) == ["198.18.7.1", "198.51.100.7"]


def test_no_nested_loop_in_range_join(spark):
    blocks = spark.createDataFrame(BLOCKS, BLOCK_SCHEMA)
    located = geo.locate(spark.createDataFrame([("192.0.2.1",)], "src_ip string"), blocks)
    plan = located._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_csv_values_survive(spark, workdir):
    # Odd names made up for the test: commas, quotes, spaces, newlines, non-ASCII.
    odd = [("a,b", "x"), ('say "hi"', "y"), ("trailing ", "z"), ("line\nbreak", "w"), ("é", None), ("", "v")]
    rows = [("10.0.0.1", n, 1, 0.0, c) for n, c in odd]
    table = questions.frequency_reports(spark.createDataFrame(rows, QUESTION_SCHEMA), 10)
    written = questions.write_report_csvs(table, workdir)
    with open(written["top_domains"].replace("file:", ""), newline="", encoding="utf-8") as f:
        got = list(csv.reader(f))
    assert got[0] == ["query_name", "freq"]
    assert sorted(r[0] for r in got[1:]) == sorted(n for n, _ in odd if n)
    with open(written["classification_stats"].replace("file:", ""), newline="", encoding="utf-8") as f:
        classes = list(csv.reader(f))
    assert ["", "1"] in classes


def test_empty_reports_have_headers(spark, workdir):
    empty = spark.createDataFrame([], QUESTION_SCHEMA)
    written = questions.write_report_csvs(questions.frequency_reports(empty, 10), workdir)
    for name, header in [("top_domains", "query_name,freq"), ("query_types", "query_type,freq")]:
        with open(written[name].replace("file:", "")) as f:
            assert f.read().strip() == header


def test_question_table_scan_merges_files(spark, workdir):
    a = os.path.join(workdir, "t", "a")
    b = os.path.join(workdir, "t", "b")
    spark.createDataFrame([("1.1.1.1", "A.com", 1, 0.0, "BENIGN", "x")],
                          "src_ip string, query_name string, query_type int, timestamp double, classification string, extra string").write.parquet(a)
    spark.createDataFrame([("", "a.com", None, "benign")],
                          "src_ip string, query_name string, query_type int, classification string").write.parquet(b)
    got = read_question_table(spark, [a, b])
    assert got.columns == [f.name for f in QUESTION_SCHEMA.fields]
    assert sorted(tuple(r) for r in got.collect()) == sorted(
        [("1.1.1.1", "A.com", 1, 0.0, "BENIGN"), ("", "a.com", None, None, "benign")])


def test_question_table_scan_rejects_incompatible_type(spark, workdir):
    bad = os.path.join(workdir, "bad")
    spark.createDataFrame([("x", "n", "one")], "src_ip string, query_name string, query_type string").write.parquet(bad)
    with pytest.raises(TypeError):
        read_question_table(spark, bad)


def test_write_replaces_and_keeps_empty_schema(spark, workdir):
    path = os.path.join(workdir, "q")
    write_question_table(spark.createDataFrame(GOLDEN, QUESTION_SCHEMA), path)
    write_question_table(spark.createDataFrame(GOLDEN[:2], QUESTION_SCHEMA), path)
    assert read_question_table(spark, path).count() == 2
    write_question_table(spark.createDataFrame([], QUESTION_SCHEMA), path)
    back = read_question_table(spark, path)
    assert back.count() == 0 and back.schema == QUESTION_SCHEMA


def test_report_csv_export_counts(spark, sf0001):
    got = {r.report: r.rows for r in location.report_csv_export(spark, sf0001).collect()}
    assert set(got) == {"top_domains", "top_ips", "query_types", "classification_stats", "geoip_info"}
    assert got["top_domains"] == 10 and got["geoip_info"] == 10
    q = spark.read.parquet(os.path.join(sf0001, "query_log.parquet"))
    assert got["classification_stats"] == q.select("classification").distinct().count()
    assert got["query_types"] == q.where(F.col("query_type").isNotNull()).select("query_type").distinct().count()
