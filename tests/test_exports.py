"""Exports for outside analysts and the event table."""

import hashlib
import hmac
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loglens.functions.pseudonyms import pseudonymiser
from loglens.plans import access, firewall, jobs

KEY = b"made up for this test only"


def test_pseudonyms_are_keyed_digests_and_hide_the_key(spark):
    for key in (KEY, KEY * 5):
        ips = spark.createDataFrame([("10.0.0.1",), ("10.0.0.2",), (None,)], "ip string")
        found = ips.select("ip", pseudonymiser(spark, key)(F.col("ip")).alias("p"))
        assert {r["ip"]: r["p"] for r in found.collect()} == {
            ip: ip and hmac.new(key, ip.encode(), hashlib.sha256).hexdigest() for ip in ("10.0.0.1", "10.0.0.2", None)}
        plan = found._jdf.queryExecution().toString()
        pad = bytes(b ^ 0x36 for b in KEY)
        assert KEY.decode() not in plan and pad.decode() not in plan and pad.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonymiser(spark, b"short")


def test_shareable_visits_keep_links_between_addresses(spark, odd_tables, scratch):
    lines, out = firewall.firewall_lines(spark, odd_tables), os.path.join(scratch, "out")
    jobs.export_shareable_visits(lines, out, KEY)

    def named(ip):
        return hmac.new(KEY, ip.encode(), hashlib.sha256).hexdigest()

    want = sorted((named(r[0]), r[1], named(r[2]), *r[3:]) for r in firewall.firewall_visits(spark, odd_tables).collect())
    assert sorted(map(tuple, spark.read.parquet(out).collect()), key=str) == sorted(want, key=str)
    with pytest.raises(AnalysisException):
        jobs.export_shareable_visits(lines, out, KEY)


def test_events_load_once(spark, odd_tables, scratch):
    store = os.path.join(scratch, "events")
    logs = firewall.firewall_lines(spark, odd_tables), access.access_lines(spark, odd_tables)
    part = [lines.where("line_no % 2 = 0") for lines in logs]
    jobs.load_events(*part, store, "one")
    jobs.load_events(*logs, store, "two")
    stored = sorted(map(tuple, jobs.events(spark, store).collect()), key=str)
    jobs.load_events(*logs, store, "three")
    jobs.load_events(*part, store, "one")
    assert sorted(map(tuple, jobs.events(spark, store).collect()), key=str) == stored
    assert stored == sorted(map(tuple, jobs.log_event_load(spark, odd_tables).collect()), key=str)
    everything = jobs.read_event_store(spark, store)
    assert everything.select("log", "source_file", "line_no").distinct().count() == everything.count()
    assert everything.where("rejected AND value IS NULL").count() == 0
    report = jobs.event_load_report(spark, store).collect()
    assert all(r["read"] == r["copied"] + r["loaded"] + r["rejected"] for r in report)


def test_event_load_carries_only_stored_texts(spark, scratch):
    # Log lines made up for this test.
    good = ("2024-05-06T08:00:00.5Z 10.9.9.9 fw: SrcIPAddr(1)=10.0.0.1;SrcPort(2)=5;DstIPAddr(3)=10.0.0.2;DstPort(4)=80;"
            "Protocol(5)=TCP;Event(6)=Deny")
    request = '10.0.0.7 - - [06/May/2024:08:00:00 +0800] "GET /a HTTP/1.1" 200 5 "-" "made up"'
    schema = "source_file string, line_no long, value string"
    logs = (spark.createDataFrame([("f", 1, good), ("f", 1, good), ("f", 2, "no record"), ("f", 3, None), (None, 4, good)], schema),
            spark.createDataFrame([("w", 1, request), ("w", 2, "no request"), ("w", 2, "no request")], schema))
    carried = jobs._stored_texts(jobs._event_rows(*logs))
    assert carried.where("event_time IS NOT NULL AND value IS NOT NULL").count() == 0
    assert carried.where("event_time IS NULL AND coalesce(address, target, outcome) IS NOT NULL").count() == 0

    store = os.path.join(scratch, "events")
    jobs.load_events(*logs, store, "one")
    found = jobs.read_event_store(spark, store).select(
        "log", "source_file", "line_no", "value", "address", "target", "outcome", "copies", "rejected").collect()
    event = (None, "10.0.0.1", "10.0.0.2:80", "Deny")
    assert sorted(map(tuple, found), key=str) == sorted([
        ("firewall", "f", 1, *event, 2, False), ("firewall", None, 4, *event, 1, False),
        ("firewall", "f", 2, "no record", None, None, None, 1, True), ("firewall", "f", 3, None, None, None, None, 1, True),
        ("web", "w", 1, None, "10.0.0.7", "/a", "200", 1, False),
        ("web", "w", 2, "no request", None, None, None, 2, True)], key=str)
