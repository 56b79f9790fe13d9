"""Pseudonyms, daily report editions and evidence captures."""

import datetime as dt
import ipaddress
import os
import random

import pytest
from pyspark.sql import functions as F

from darkq.functions.pseudonyms import AddressPseudonyms
from darkq.operators.decode import decode_frames
from darkq.plans import editions, evidence, labels, release
from tests.oracle import assert_same


def _common_bits(a, b, size):
    return size - (int(a) ^ int(b)).bit_length()


@pytest.mark.parametrize("kind,size", [(ipaddress.IPv4Address, 32), (ipaddress.IPv6Address, 128)])
def test_pseudonyms_keep_exactly_the_common_prefix(kind, size):
    rng, mapping = random.Random(size), AddressPseudonyms("made up for this test")
    addresses = [kind(rng.getrandbits(size)) for _ in range(40)]
    # Neighbours that differ in one bit and all below it, for every length of prefix.
    addresses += [kind(int(addresses[0]) ^ (1 << bit) ^ rng.getrandbits(bit or 1) % (1 << bit)) for bit in range(size)]
    mapped = [kind(mapping.text(str(a))) for a in addresses]
    for a, x in zip(addresses[:60], mapped):
        for b, y in zip(addresses, mapped):
            assert _common_bits(a, b, size) == _common_bits(x, y, size)


def test_pseudonyms_depend_on_address_and_secret_only():
    one, same, other = AddressPseudonyms("a"), AddressPseudonyms("a"), AddressPseudonyms("b")
    assert one.text("2001:DB8::1") == same.text("2001:0db8:0:0:0:0:0:1") != other.text("2001:db8::1")
    strange = [None, "", "1.2.3", "1.2.3.4 ", "01.2.3.4", "256.1.1.1", "1.2.3.4\0", "::g", "host", "1.2.3.4\n", "\ud800:", "٣.1.1.1"]
    assert [one.text(text) for text in strange] == [None] * len(strange)


def test_release_maps_both_columns_alike_and_hides_the_secret(spark, odd, workdir):
    secret = "made up for this test"
    found = release.anonymised_release(spark, odd, secret, f"{workdir}/release")
    assert found.columns == ["event_id", "ts", "src_ip", "dst_ip", "is_response", "rcode", "query_name", "qtype"]
    events = spark.read.parquet(os.path.join(odd, "dns_events.parquet")).distinct()
    mapping, given = AddressPseudonyms(secret), {row.event_id: row for row in events.collect()}
    rows = found.collect()
    assert len(rows) == len(given)
    for row in rows:
        assert (row.src_ip, row.dst_ip) == (mapping.text(given[row.event_id].src_ip), mapping.text(given[row.event_id].dst_ip))
        assert row.query_name is None or ".arpa" not in row.query_name
    for folder, _, names in os.walk(workdir):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                data = file.read()
            assert secret.encode() not in data and mapping.key not in data


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_editions_equal_a_single_run(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(editions.daily_report_editions(spark, base), base, editions.DAILY_REPORT_EDITIONS_SQL)


def test_deliveries_revise_their_days_once(spark, workdir):
    schema = "event_id long, ts timestamp, received_at timestamp, src_ip string, qname binary, qtype int"
    day = dt.datetime(2026, 3, 1, 12)

    def events(*rows):
        # Event, days until capture and until arrival.
        return spark.createDataFrame([(i, day + dt.timedelta(days=t), day + dt.timedelta(days=r), "192.0.2.1", b"A.example.", 1) for i, t, r in rows], schema)

    def state():
        found = editions.report_editions(spark, workdir).where("report = 'top_domains'")
        return {(row.day.day, row.freq, row.editions) for row in found.collect()}

    first, second = events((1, 0, 0), (2, 0, 0), (2, 0, 0)), events((3, 1, 1), (4, 0, 1))
    assert editions.deliver_events(first, dt.date(2026, 3, 1), workdir)
    assert state() == {(1, 2, 1)}
    # A run that broke off after its counts were stored is made up for.
    editions.write_once(editions._counts(second), f"{workdir}/counts/delivery=2026-03-02")
    assert editions.deliver_events(second, dt.date(2026, 3, 2), workdir)
    assert state() == {(1, 3, 2), (2, 1, 1)}
    assert not editions.deliver_events(second, dt.date(2026, 3, 2), workdir)
    assert editions.deliver_events(events(), dt.date(2026, 3, 3), workdir)
    assert state() == {(1, 3, 2), (2, 1, 1)}


def test_evidence_files_hold_the_labelled_packets_in_order(spark, odd, workdir):
    base = spark.read.parquet(os.path.join(odd, "capture_frames.parquet"))
    current = labels.current_labels(spark.read.parquet(os.path.join(odd, "source_labels.parquet"))).select("src_ip", "label")
    # Labels that no file name could hold as they are.
    named = current.withColumn("label", F.when(F.col("label") == "scanner", "../a b+%é\n").otherwise(F.col("label")))
    groups = {}
    for row in sorted(decode_frames(base).join(named, "src_ip").collect(), key=lambda r: (r.timestamp, r.file, r.record_offset)):
        groups.setdefault((row.label, row.link_type), []).append((round(row.timestamp * 1e6) / 1e6, row.orig_len, bytes(row.frame)))
    expected = [(*group, i, *packet) for group, packets in groups.items() for i, packet in enumerate(packets, 1)]
    assert len(groups) > 1

    def written():
        return [(r.label, r.link_type, r.position, r.timestamp, r.orig_len, bytes(r.frame)) for r in evidence.read_evidence(spark, workdir).collect()]

    evidence.write_evidence(base, named, workdir)
    assert sorted(written()) == sorted(expected)
    # A later run takes the place of the earlier one, also when it has nothing to write.
    evidence.write_evidence(base, named.where("label = 'research'"), workdir)
    assert sorted(written()) == sorted(row for row in expected if row[0] == "research")
    evidence.write_evidence(base, named.limit(0), workdir)
    assert written() == []
