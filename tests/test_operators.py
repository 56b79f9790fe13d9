"""Building blocks tested against brute force on rows the tests build."""

import math
import os
import re
from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from darkq.operators import feed
from darkq.plans import behaviour, learning
from darkq.plans.feed import lower_median_micros, traffic_rollup
from darkq.schema import QUESTION_SCHEMA
from darkq.sources.sinks import replace_table, write_question_table
from darkq.sources.tables import stored_table, table_folder


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.one_of(st.integers(-5_000_000, 5_000_000), st.integers(0, 2_000))),
        min_size=1,
        max_size=80,
    )
)
def test_lower_median_matches_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: r.median for r in lower_median_micros(df, ["g"], "v").collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    expected = {g: sorted(vs)[math.ceil(len(vs) / 2) - 1] for g, vs in groups.items()}
    assert got == expected


def test_a_failed_replacement_keeps_the_earlier_table(spark, workdir):
    path = f"{workdir}/table"
    rows = spark.createDataFrame([("1.1.1.1", "a.example", 1, 0.5, "benign")], QUESTION_SCHEMA)
    write_question_table(rows, path)
    with pytest.raises(Exception, match="broken"):
        write_question_table(rows.withColumn("src_ip", F.raise_error(F.lit("broken"))), path)
    assert stored_table(spark, path).collect() == rows.collect()
    # The new rows may come from the table that they replace.
    write_question_table(stored_table(spark, path).unionAll(rows), path)
    assert stored_table(spark, path).count() == 2


def test_a_table_is_replaced_in_one_step_and_keeps_two_copies(spark, workdir):
    path = f"{workdir}/table"
    for n in range(1, 6):
        before = stored_table(spark, path) if n > 1 else None
        replace_table(spark.range(n), path)
        assert stored_table(spark, path).count() == n
        if before is not None:
            # Who began to read before still finds every row.
            assert before.count() == n - 1
    assert sorted(name for name in os.listdir(path) if not name.endswith(".crc")) == ["_current", "copy=0", "copy=1"]
    # A stop between writing the rows and naming them leaves the table as it was.
    spark.range(99).write.mode("overwrite").parquet(f"{path}/copy={'1' if table_folder(spark, path).endswith('0') else '0'}")
    assert stored_table(spark, path).count() == 5
    replace_table(spark.range(6), path)
    assert stored_table(spark, path).count() == 6


@pytest.mark.parametrize("job", [behaviour.source_profile, learning.profiles, traffic_rollup])
def test_rows_a_task_are_bounded_where_rows_multiply(spark, odd, monkeypatch, capsys, job):
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 10)
    events = spark.read.parquet(f"{odd}/dns_events.parquet").count()
    job(spark, odd).explain()
    assert f", {-(-events // 10)}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_distinct_values_of_a_source_are_counted_in_bounded_tasks(spark, workdir, monkeypatch, capsys):
    columns = "event_id long, sensor_id long, ts timestamp, src_ip string, src_port int, dst_ip string, dst_port int, transport string, is_response boolean, qname binary, qtype int"
    start = datetime(2026, 3, 1, 12)
    rows = [
        (i, i % 3, start + timedelta(minutes=i), "192.0.2.1", 5353 if i % 4 == 0 else 9, f"198.51.100.{i % 50}", 53, "tcp" if i % 5 == 0 else "udp", i % 2 == 0, None if i % 10 == 0 else b"ab%d." % (i % 7), 255 if i % 8 == 0 else None)
        for i in range(200)
    ]
    spark.createDataFrame(rows + rows[:30], columns).write.parquet(f"{workdir}/dns_events.parquet")
    monkeypatch.setattr(feed, "ROWS_PER_TASK", 10)
    profile = behaviour.source_profile(spark, workdir)
    profile.explain()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), \w+", capsys.readouterr().out)
    assert {int(tasks) for keys, tasks in exchanges if "," in keys} == {23}
    (row,) = profile.drop("first_ts", "last_ts").collect()
    assert row.asDict() == {
        "src_ip": "192.0.2.1", "events": 200, "names": 8, "qtypes": 1, "targets": 50, "sensors": 3, "active_hours": 4,
        "response_share": 0.5, "any_share": 0.125, "mdns_share": 0.25, "tcp_share": 0.2, "mean_name_len": 2.7,
    }
